"""A quality classifier without hand-made training sets, from overlapping heuristic labellers.

Each labeller looks at one sign of junk or of abuse and votes bad, good or not
at all. Which words are abusive is learned from reviewed labels: they stand
clearly more often in toxic documents than in others. For junk and abuse apart,
expectation-maximisation over the counts of all vote patterns estimates how far
each labeller can be trusted. Reviewed labels, where there are any, hold their
documents' posteriors in place. The posterior labels of all documents on which
labellers voted then train a linear scorer on hashed words, word beginnings and
votes, which judges every document.

Defined cases: a null or empty text casts no votes, has no features and gets
the scorer's base rate; labels with nulls or repeated doc_ids count once, as
the worst given; without toxic ones among them nothing tells abuse; equal rows
give equal results, one each; an empty table gives an empty result; other
columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, ByteType, DoubleType, StructType

from coachlens.llm.quality_rules import repeats
from coachlens.llm.texts import WORD, RollingHash, checkpointed, covered, read_corpus, release_finished, word_codes, written

#: Abusive words stand in this share of the toxic documents at least, so many times more often than in others,
#: and beyond chance. The most telling ones are kept.
LEAST_SHARE, LEAST_RATIO = 0.02, 5
LEXICON_WORDS = 2_000

#: The linear scorer's size, and how many standard deviations a feature's share of bad documents must be off.
FEATURES = 2**18
UPPER = np.arange(2**16, FEATURES, 2**16)
LEAST_DEVIATIONS = 5
#: How many other documents a reviewed one counts for.
REVIEWED_WEIGHT = 10
JUNK_VOTES, ABUSE_VOTES = 5, 2
MARKS = ".,;:!?*#$%&|"


def distinct_words(words: set[str]) -> set[str]:
    return {w.strip(MARKS).lower() for w in words}


def look(text: str, abusive: frozenset[str]) -> tuple[list[int], set[str]]:
    """The votes on a text (1 bad, -1 good, 0 none) and its distinct words without marks, in lower case.

    The votes are on symbols, capitals, tables, repetition and sentences; then on abusive words and several of them.
    """
    words = WORD.findall(text)
    n = len(words)
    if not n:
        return [0] * (JUNK_VOTES + ABUSE_VOTES), set()
    distinct = set(words)
    seen = distinct_words(distinct)
    symbols = sum(map(text.count, "#*$%&|<>")) / n
    capitals = sum(map(str.isupper, distinct)) / len(distinct)
    windows = RollingHash(word_codes(words)).windows(8)
    repeated = covered(repeats(windows)[0], 8, n).mean() if len(windows) else 0.0
    sentences = sum(map(text.count, ".?!")) / n
    insults, clean = len(seen & abusive), -1 if abusive else 0

    def between(x: float, good: float, bad: float) -> int:
        return 1 if x >= bad else -1 if x <= good else 0
    return [between(symbols, 0.02, 0.2), between(capitals, 0.1, 0.3), between(text.count("|") / n, 0.0, 0.1),
            between(repeated, 0.05, 0.3), 0 if n < 20 else 1 if sentences > 0.5 or not sentences else -1,
            1 if insults else clean, 1 if insults > 1 else 0 if insults else clean], seen


def features(votes: list[int], seen: set[str]) -> np.ndarray:
    """The hashed features present in a text: its words, the first five letters of longer ones, and the votes."""
    parts = seen | {w[:5] + "-" for w in seen if len(w) > 5} | {f"vote {i} {v}" for i, v in enumerate(votes) if v}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, parts), np.uint32, len(parts)) % np.uint32(FEATURES)).astype(np.int32)


def packed(features: np.ndarray) -> bytes:
    """Ascending features in two bytes each, after the places where their upper bits change."""
    return np.searchsorted(features, UPPER).astype(np.uint32).tobytes() + features.astype(np.uint16).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    found = np.frombuffer(data, np.uint16, offset=4 * len(UPPER)).astype(np.int32)
    for start in np.frombuffer(data, np.uint32, len(UPPER)):
        found[start:] += 2**16
    return found


def bad_posterior(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of bad for each vote pattern, by expectation-maximisation over the pattern counts.

    The last column holds reviewed labels. They are taken as right and count ``REVIEWED_WEIGHT`` times.
    """
    patterns, reviewed = patterns[:, :-1], patterns[:, -1]
    counts = counts * np.where(reviewed != 0, REVIEWED_WEIGHT, 1)
    bad = np.where((patterns > 0).any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        bad = np.where(reviewed != 0, reviewed > 0, bad)
        share = np.clip((bad * counts).sum() / counts.sum(), 1e-4, 1 - 1e-4)
        odds = np.full(len(counts), np.log(share / (1 - share)))
        for j in range(patterns.shape[1]):
            for vote in (-1, 1):
                cast = patterns[:, j] == vote
                voted = patterns[:, j] != 0
                of_bad = ((bad * counts)[cast].sum() + 0.5) / ((bad * counts)[voted].sum() + 1)
                of_good = (((1 - bad) * counts)[cast].sum() + 0.5) / (((1 - bad) * counts)[voted].sum() + 1)
                odds[cast] += np.log(of_bad / of_good)
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return np.where(reviewed != 0, reviewed > 0, bad)


def train_scorer(rows: DataFrame, rounds: int = 30, shrink: float = 1e-4) -> np.ndarray:
    """Weights (the last is the base rate) of a logistic scorer on present features.

    ``rows`` has each document's packed features, its probability of bad and its
    weight. Only features that bad documents have clearly more or less often
    than others get a weight.
    """
    whole = rows.agg(F.count("bad").alias("n"), F.sum("bad").alias("bad")).first()
    share = float(np.clip(whole.bad / whole.n if whole.n else 0.5, 1e-3, 1 - 1e-3))
    full = np.zeros(FEATURES + 1)
    full[-1] = np.log(share / (1 - share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, of_bad = np.zeros(FEATURES, np.int64), np.zeros(FEATURES)
        for batch in batches:
            for bad, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = unpacked(data)
                times[found] += 1
                of_bad[found] += bad
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(times[some]), pa.array(of_bad[some])], names=["feature", "times", "of_bad"])

    counts = (rows.select("bad", "features").mapInArrow(count, "feature int, times long, of_bad double").groupBy("feature")
              .agg(F.sum("times").alias("times"), F.sum("of_bad").alias("of_bad")))
    off = F.abs(F.col("of_bad") - F.col("times") * share)
    telling = counts.where(off >= LEAST_DEVIATIONS * F.sqrt(F.col("times") * share * (1 - share))).select("feature")
    names = np.sort(telling.toArrow().column(0).to_numpy())
    if not len(names) or not 0 < whole.bad < whole.n:
        return full
    places = np.full(FEATURES, -1, np.int32)
    places[names] = np.arange(len(names))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document as a bad and as a good one, weighted by the probability of either in whole percents."""
        for batch in batches:
            each = [places[unpacked(data)] for data in batch.column("features").to_pylist()]
            each = [found[found >= 0] for found in each]
            starts, found = np.cumsum([0, *map(len, each)]), np.concatenate([*each, np.empty(0, np.int32)])
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(len(batch), np.int8)), pa.array(np.full(len(batch), len(names), np.int32)),
                 pa.ListArray.from_arrays(starts.astype(np.int32), found), pa.ListArray.from_arrays(starts.astype(np.int32), np.ones(len(found)))],
                names=["type", "size", "indices", "values"])
            bad, weight = batch.column("bad").to_numpy().round(2), batch.column("weight").to_numpy()
            for label, likely in ((1.0, bad), (0.0, 1 - bad)):
                some = np.flatnonzero(likely > 0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), label)), pa.array((likely * weight)[some]), vectors.take(pa.array(some))],
                                                 names=["label", "weight", "features"])

    schema = StructType().add("label", DoubleType()).add("weight", DoubleType()).add("features", VectorUDT())
    # Training keeps the examples in executor memory. Arrays of blocks of the default size, 1 MB, would each take a whole region of a small heap.
    scorer = LogisticRegression(weightCol="weight", maxIter=rounds, regParam=shrink, standardization=False, maxBlockSizeInMB=0.25)
    model = scorer.fit(rows.select("features", "bad", "weight").mapInArrow(examples, schema))
    full[names], full[-1] = model.coefficients.toArray(), model.intercept
    return full


def text_of_each(docs: DataFrame, chosen: DataFrame, column: str = "text") -> DataFrame:
    """The columns of ``chosen`` (doc_id and others), with the text of each, or another column made from it.

    Rows that share a doc_id give one text.
    """
    chosen = chosen.withColumnRenamed("doc_id", "chosen_id")
    return (docs.select(docs["doc_id"], docs[column]).join(chosen, F.col("doc_id") == F.col("chosen_id"))
            .groupBy(*chosen.columns).agg(F.min(column).alias(column)))


def abusive_words(docs: DataFrame, labels: DataFrame) -> frozenset[str]:
    """The words that mark toxic documents, from all reviewed ones."""
    reviewed = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # The empty word counts the documents.
                found.update((word, toxic) for word in distinct_words(set(WORD.findall(text.as_py() or ""))) | {""})
            words, toxic = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32()), pa.array(found.values(), pa.int64())],
                                             names=["word", "toxic", "n"])

    counts = (text_of_each(docs, reviewed.where("toxic in (0, 1)")).select(F.col("toxic").cast("int"), "text")
              .mapInArrow(count, "word string, toxic int, n long").groupBy("word")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("every")))
    counts = checkpointed(counts)
    whole = counts.where("word = ''").first()
    if whole is None or not 0 < whole.bad < whole.every:
        return frozenset()
    share = whole.bad / whole.every
    beyond = (F.col("bad") - share * F.col("every")) / F.sqrt(F.col("every") * share * (1 - share))
    of_others = F.greatest(F.col("every") - F.col("bad"), F.lit(0.5)) / (whole.every - whole.bad)
    of_toxic = F.col("bad") / whole.bad
    telling = counts.where((beyond >= LEAST_DEVIATIONS) & (of_toxic >= F.greatest(F.lit(LEAST_SHARE), LEAST_RATIO * of_others)) & (F.col("word") != ""))
    return frozenset(r.word for r in telling.orderBy(beyond.desc(), "word").limit(LEXICON_WORDS).collect())


def with_labels(cast: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, votes, junk_label and abuse_label (1 bad, -1 good, 0 unknown) of every document."""
    verdict = lambda bad: F.max(F.when(bad, 1).when(~bad, -1)).alias
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        verdict(F.col("quality") == 0)("junk_label"), verdict(F.col("toxic") == 1)("abuse_label"))
    return (cast.join(known, F.col("doc_id") == F.col("labelled_id"), "left")
            .select("doc_id", "votes", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("junk_label", "abuse_label")]))


def fit(docs: DataFrame, labels: DataFrame, abusive: frozenset[str], keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """What is judged of each document (the columns ``keep``, its votes and packed features), and the scorer's weights.

    The driver sees vote patterns (at most 3 ** 9 of them) and the weights.
    """
    # Only texts go to Python, and only what is judged of them comes back; the other columns stay where they are.
    @F.arrow_udf(StructType().add("votes", ArrayType(ByteType())).add("features", "binary"))
    def judged_by(texts: pa.Array) -> pa.Array:
        every, found = [], []
        for text in texts:
            votes, seen = look(text.as_py() or "", abusive)
            every.append(votes)
            found.append(packed(features(votes, seen)))
        return pa.StructArray.from_arrays([pa.array(every, pa.list_(pa.int8())), pa.array(found, pa.binary())], names=["votes", "features"])

    columns = ["doc_id", *(c for c in keep or [] if c != "doc_id")]
    looked = written(docs.select(*columns, judged_by("text").alias("judged")).select(*columns, "judged.*"), "judged-documents")
    cast = checkpointed(with_labels(looked, labels))
    patterns = cast.groupBy("votes", "junk_label", "abuse_label").count().collect()
    if not patterns:
        return looked, np.zeros(FEATURES + 1)
    seen = np.array([[*r.votes, r.junk_label, r.abuse_label] for r in patterns])
    counts = np.array([r["count"] for r in patterns], float)
    last = JUNK_VOTES + ABUSE_VOTES
    junk = bad_posterior(seen[:, [*range(JUNK_VOTES), last]], counts)
    abuse = bad_posterior(seen[:, [*range(JUNK_VOTES, last), last + 1]], counts)
    # From an Arrow table, which takes no Python workers on the executors.
    schema = StructType([cast.schema[c] for c in ("votes", "junk_label", "abuse_label")]).add("bad", DoubleType())
    posterior = docs.sparkSession.createDataFrame(pa.Table.from_arrays(
        [*(pa.array([r[c] for r in patterns], kind) for c, kind in zip(schema.names, to_arrow_schema(schema).types[:-1])), pa.array(1 - (1 - junk) * (1 - abuse), pa.float64())],
        names=schema.names), schema)

    known = (F.col("junk_label") != 0) | (F.col("abuse_label") != 0)
    told = lambda first, count, label: (label != 0) | F.exists(F.slice("votes", first, count), lambda vote: vote != 0)
    judged = told(1, JUNK_VOTES, F.col("junk_label")) & told(JUNK_VOTES + 1, ABUSE_VOTES, F.col("abuse_label"))
    chosen = (cast.where(judged).join(F.broadcast(posterior), ["votes", "junk_label", "abuse_label"])
              .groupBy("doc_id").agg(F.max("bad").alias("bad"), F.max(F.when(known, float(REVIEWED_WEIGHT)).otherwise(1.0)).alias("weight")))
    rows = checkpointed(text_of_each(looked, chosen, "features"))
    release_finished(docs.sparkSession)
    return looked, train_scorer(rows)


def classify(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (doc_id by default), then votes, bad_score (0 to 1) and kept (score under one half)."""
    keep = keep or ["doc_id"]
    abusive = abusive_words(docs, labels)
    release_finished(docs.sparkSession)
    looked, trained = fit(docs, labels, abusive, keep)
    weights = docs.sparkSession.sparkContext.broadcast(trained.astype(np.float32))

    @F.arrow_udf(StructType().add("bad_score", DoubleType()).add("kept", "boolean"))
    def judge(packs: pa.Array) -> pa.Array:
        score = np.array([weights.value[unpacked(data.as_py())].sum() + weights.value[-1] for data in packs], float)
        return pa.StructArray.from_arrays([pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30)))), pa.array(score < 0)], names=["bad_score", "kept"])

    return looked.select(*keep, "votes", judge("features").alias("judged")).select(*keep, "votes", "judged.*")


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps."""
    rows = docs.select(F.struct("*").alias("doc"), docs["doc_id"], docs["text"])
    return classify(rows, labels, keep=["doc"]).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier fitted on and applied to the whole documents table."""
    return classify(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels"))
