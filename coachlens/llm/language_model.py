"""A hierarchical Pitman-Yor language model, fitted to a corpus and used to score it.

Every context has a restaurant whose customers are the words seen after it.
All restaurants share one parent, whose customers are their tables, and the
parent backs off to the even distribution over the vocabulary and one unknown
word. The context is the word before, by ``CLASSES`` hash classes: frequent
words practically have a class of their own, and what tasks share keeps its
size. How customers sit is sampled by Gibbs: in turn, the tables of each word
are drawn given the parent, and the parent's given them. A word's probability
is averaged over the samples.

The work is dealt out by word, so that all restaurants' counts of a word meet
in one task. Words that make up ``FREQUENT_SHARE`` or more of the corpus (so at
most 1 / ``FREQUENT_SHARE`` of them) are dealt by word and context instead,
which keeps every task's part small. Blocks of texts exchange one packet with
each part, so the volume grows with the words, not with texts times parts.

Defined cases: a null or empty text is one end token; a null doc_id is learned
from; equal rows count as separate texts and get equal results, one each; if
there is nothing to learn from, every token is unknown; an empty table gives an
empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm.texts import checkpointed, mix64, read_corpus

CLASS_BITS = 20
CLASSES = 2**CLASS_BITS
FREQUENT_SHARE = 1 / 500
#: Tokens in one part of the model, and in one block of texts.
PART_TOKENS, BLOCK_TOKENS = 2_000_000, 1_500_000
DISCOUNT, STRENGTH = 0.8, 1.0
BURN_IN, SAMPLES = 3, 4
#: Counts up to this one have their tables drawn from the exact distribution.
EXACT_COUNT = 64
END = xxhash.xxh64_intdigest(b"\n")


def tokens_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes of all texts, the class of the word before each, and the text's index. Every text ends with one end token."""
    words = [text.encode().lower().split() for text in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for own in words for w in (*own, b"\n")), np.uint64, int(sizes.sum()))
    # The end token of one text stands before the next one, so every first word follows an end.
    before = np.concatenate([np.full(1, END, np.uint64), hashes[:-1]])
    return hashes, (before >> np.uint64(64 - CLASS_BITS)).astype(np.int64), np.repeat(np.arange(len(texts)), sizes)


@dataclass
class Totals:
    """What all tasks share: the size of the vocabulary and of the corpus, each class's customers and tables, and the frequent words."""
    types: float
    tokens: float
    customers: np.ndarray
    tables: np.ndarray
    root_tables: float
    frequent: np.ndarray
    #: Of the frequent words: how often they stand in the corpus, and their customers in the parent.
    counts: np.ndarray
    parents: np.ndarray


@cache
def partition_weights() -> np.ndarray:
    """log S(c, t): the weight of all ways to seat c customers at t tables under the discount."""
    weights = np.full((EXACT_COUNT + 1, EXACT_COUNT + 1), -np.inf)
    weights[0, 0] = 0
    for c in range(EXACT_COUNT):
        t = np.arange(c + 2)
        stay = np.where(c - t * DISCOUNT > 0, np.log(np.maximum(c - t * DISCOUNT, 1e-300)), -np.inf) if c else -np.inf
        weights[c + 1, : c + 2] = np.logaddexp(weights[c, : c + 2] + stay, np.append(-np.inf, weights[c, : c + 1]))
    return weights


def draw_tables(counts: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The number of tables of each dish, given its customers and the weight of opening a table.

    Customers beyond ``EXACT_COUNT`` are seated in groups that double in size.
    """
    tables = np.minimum(counts, 1).astype(float)
    first = np.minimum(counts, EXACT_COUNT)
    for c in np.unique(first[first > 1]):
        at = np.flatnonzero(first == c)
        scores = partition_weights()[c, 1 : c + 1] + np.arange(1, c + 1) * np.log(weight[at])[:, None]
        tables[at] = 1 + np.argmax(scores + rng.gumbel(size=scores.shape), axis=1)
    seated = EXACT_COUNT
    while (more := np.flatnonzero(counts > seated)).size:
        group = np.minimum(counts[more] - seated, seated)
        opens = weight[more] / (weight[more] + seated - DISCOUNT * tables[more])
        tables[more] += rng.binomial(group, np.clip(opens, 0, 1))
        seated *= 2
    return tables


class Seating:
    """The restaurants' tables for some of the words, given their learned tokens as indices into ``words`` and classes."""

    def __init__(self, words: np.ndarray, word: np.ndarray, classes: np.ndarray, totals: Totals, share: float | None = None):
        """share: the part of the vocabulary that the words are, if the totals' tables are still unknown."""
        self.words, self.totals = words, totals
        self.cells, counts = np.unique(word << CLASS_BITS | classes, return_counts=True)
        self.word, self.of_class = self.cells >> CLASS_BITS, self.cells & CLASSES - 1
        place = np.minimum(np.searchsorted(totals.frequent, words), max(len(totals.frequent) - 1, 0))
        self.often = totals.frequent[place] == words if len(totals.frequent) else np.zeros(len(words), bool)
        self.counts = np.bincount(self.word, counts, len(words))
        place = place[self.often]
        rng = np.random.default_rng(int(words[0] & np.uint64(2**32 - 1)) if len(words) else 0)
        tables, root_tables = np.ones(len(self.cells)), (self.counts > 0).astype(float)
        own, self.parent = np.zeros(len(self.cells)), np.zeros(len(words))
        for turn in range(BURN_IN + SAMPLES):
            if share:
                totals.tables = np.minimum(np.bincount(self.of_class, tables, CLASSES) / share, totals.customers)
                totals.root_tables = root_tables.sum() / share
            customers = self.parent_customers(tables, place, share)
            chance = (customers - DISCOUNT * root_tables + self.spread()) / (STRENGTH + totals.tables.sum())
            if turn >= BURN_IN:
                own += (counts - DISCOUNT * tables) / SAMPLES
                self.parent += chance / SAMPLES
            tables = draw_tables(counts, self.open_weight(self.of_class) * chance[self.word], rng)
            customers = np.round(self.parent_customers(tables, place, share)).astype(np.int64)
            root_tables = draw_tables(customers, np.full(len(customers), self.spread()), rng)
        self.tables, self.root_tables, self.own = tables, root_tables, own
        if not share:
            self.counts[self.often] = totals.counts[place]

    def parent_customers(self, tables: np.ndarray, place: np.ndarray, share: float | None) -> np.ndarray:
        """The tables of each word in all restaurants. Frequent words stand in other parts too."""
        customers = np.bincount(self.word, tables, len(self.words))
        customers[self.often] = customers[self.often] / share if share else self.totals.parents[place]
        return customers

    def spread(self) -> float:
        """The parent's weight for any one word, seen or not."""
        return (STRENGTH + DISCOUNT * self.totals.root_tables) / (self.totals.types + 1)

    def open_weight(self, classes: np.ndarray) -> np.ndarray:
        return STRENGTH + DISCOUNT * self.totals.tables[classes]

    def score(self, word: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Each token's log10 probability."""
        cells = word << CLASS_BITS | classes
        own = np.zeros(len(cells))
        if len(self.cells):
            at = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
            own = np.where(self.cells[at] == cells, self.own[at], 0.0)
        chance = own + self.open_weight(classes) * self.parent[word]
        return np.log10(chance / (STRENGTH + self.totals.customers[classes]))


def packed(values: np.ndarray, width: int) -> bytes:
    """Integers of ``width`` bytes byte plane by byte plane, so that compression finds equal high bytes."""
    return np.ascontiguousarray(np.asarray(values).astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    planes = np.zeros((len(data) // width, 8), np.uint8)
    planes[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return planes.view(np.uint64).ravel()


#: Class totals travel in slices of this length.
SLICE = 2**14
SUMS = "kind string, first long, numbers binary"


def sums(**arrays: np.ndarray) -> pa.RecordBatch:
    """Arrays of whole numbers in slices, as rows of ``SUMS``."""
    rows = [(kind, i, packed(numbers[i : i + SLICE], 6)) for kind, numbers in arrays.items() for i in range(0, len(numbers), SLICE)]
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()))], names=["kind", "first", "numbers"])


def summed(rows: DataFrame) -> DataFrame:
    """The slices added up, with their first number as ``n``."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(unpacked(x, 6) for x in table.column("numbers").to_pylist())
        return pa.table([*table.slice(0, 1).columns[:2], pa.array([packed(total, 6)], pa.binary()), pa.array(total[:1].astype(np.int64))],
                        names=["kind", "first", "numbers", "n"])

    return checkpointed(rows.groupBy("kind", "first").applyInArrow(add, SUMS + ", n long"))


def arrays_of(found: DataFrame) -> dict[str, np.ndarray]:
    """The summed arrays on the driver. Their lengths are the same for every corpus."""
    slices: dict[str, list[np.ndarray]] = {}
    for row in found.orderBy("kind", "first").collect():
        slices.setdefault(row.kind, []).append(unpacked(row.numbers, 6).astype(float))
    return {kind: np.concatenate(parts) for kind, parts in slices.items()}


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows of the batches in blocks that end with the text that reaches ``BLOCK_TOKENS`` words, and their texts (the last column)."""
    for batch in batches:
        first, texts, size = 0, [], 0
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            texts.append(text.as_py() or "")
            size += texts[-1].count(" ") + 1
            if size >= BLOCK_TOKENS or i + 1 == batch.num_rows:
                yield batch.slice(first, len(texts)), texts
                first, texts, size = i + 1, [], 0


def count_corpus(learned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The customers of each class, and the frequent words, in order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers = np.zeros(CLASSES, np.int64)
        for _, texts in text_blocks(batches):
            words, classes, _ = tokens_of(texts)
            customers += np.bincount(classes, minlength=CLASSES)
            distinct, counts = np.unique(words, return_counts=True)
            often = counts >= len(words) * FREQUENT_SHARE / 2
            yield pa.RecordBatch.from_arrays([pa.array(["word"] * int(often.sum()), pa.string()), pa.array(distinct[often].view(np.int64)),
                                              pa.array([packed([n], 6) for n in counts[often]], pa.binary())], names=["kind", "first", "numbers"])
        yield sums(customers=customers)

    found = summed(learned.select("text").mapInArrow(count, SUMS))
    customers = arrays_of(found.where("kind = 'customers'")).get("customers", np.zeros(CLASSES))
    least = max(1.0, float(customers.sum()) * FREQUENT_SHARE)
    words = found.where((F.col("kind") == "word") & (F.col("n") >= least)).select("first").collect()
    return customers, np.sort(np.array([r[0] for r in words], np.int64).view(np.uint64))


PACKET = "part int, block long, learned int, words binary, sizes binary, classes binary, owners binary, texts binary"


def dealt(docs: DataFrame, frequent: np.ndarray, parts: int, owned: bool) -> DataFrame:
    """One packet for each block of texts and part of the model that it has words in.

    docs: doc_id, held_out and text. A packet has its distinct words, how often
    each stands there, and every occurrence's class. If ``owned``, it also says
    which text each occurrence is from, and one packet of each block describes
    the texts. Texts to learn from come first; ``learned`` is their number.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (block, texts) in enumerate(text_blocks(batches)):
            held = block.column(1).to_numpy(zero_copy_only=False).astype(bool)
            turn = np.argsort(held, kind="stable")
            words, classes, owners = tokens_of([texts[i] for i in turn])
            distinct, word = np.unique(words, return_inverse=True)
            often = np.isin(distinct, frequent)[word]
            words[often] = mix64(words[often] ^ classes[often].astype(np.uint64))
            part = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part * len(distinct) + word)
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            about = pa.RecordBatch.from_arrays([block.column(0).take(pa.array(turn)), pa.array(held[turn]), pa.array(np.bincount(owners))],
                                               names=["doc_id", "held_out", "n_tokens"])
            rows = []
            for p in np.flatnonzero(np.diff(edges)).tolist():
                own = order[edges[p] : edges[p + 1]]
                first = np.flatnonzero(np.append(True, word[own][1:] != word[own][:-1]))
                rows.append((p, task << 32 | number, int((~held).sum()), packed(distinct[word[own[first]]], 8), packed(np.diff(np.append(first, len(own))), 4),
                             packed(classes[own], 3), packed(owners[own], 3) if owned else None, written_batch(about) if owned and not rows else None))
            types = [pa.int32(), pa.int64(), pa.int32()] + [pa.binary()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in PACKET.split(", ")])

    return docs.select("doc_id", "held_out", "text").mapInArrow(deal, PACKET)


def written_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def received(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of packets, and each occurrence's index among them and class."""
    column = lambda name, width: np.concatenate([unpacked(x, width) for x in packets.column(name).to_pylist()])
    words, word = np.unique(column("words", 8), return_inverse=True)
    return words, np.repeat(word, column("sizes", 4).astype(np.int64)), column("classes", 3).astype(np.int64)


def seat_corpus(learned: DataFrame, customers: np.ndarray, frequent: np.ndarray, parts: int) -> Totals:
    """The totals over all words, from a first seating of each part by itself."""
    def seat(packets: pa.Table) -> pa.Table:
        words, word, classes = received(packets)
        totals = Totals(len(words) * parts, customers.sum(), customers, np.zeros(CLASSES), 0.0, frequent, np.zeros(0), np.zeros(0))
        seating = Seating(words, word, classes, totals, share=1 / parts)
        place = np.searchsorted(frequent, words[seating.often])
        of_frequent = lambda values: np.bincount(place, values[seating.often], len(frequent)).astype(np.int64)
        return pa.Table.from_batches([sums(
            tables=np.bincount(seating.of_class, seating.tables, CLASSES).astype(np.int64), types=np.array([(~seating.often).sum()]),
            roots=np.array([seating.root_tables[~seating.often].sum()], np.int64), counts=of_frequent(seating.counts),
            parents=of_frequent(np.bincount(seating.word, seating.tables, len(words))))])

    found = arrays_of(summed(dealt(learned, frequent, parts, owned=False).groupBy("part").applyInArrow(seat, SUMS)))
    of = lambda kind, size: found.get(kind, np.zeros(size))
    totals = Totals(of("types", 1)[0] + len(frequent), customers.sum(), customers, of("tables", CLASSES), of("roots", 1)[0], frequent,
                    of("counts", len(frequent)), of("parents", len(frequent)))
    spread = (STRENGTH + DISCOUNT * totals.root_tables) / (totals.types + 1)
    totals.root_tables += draw_tables(totals.parents.astype(np.int64), np.full(len(frequent), spread), np.random.default_rng(0)).sum()
    return totals


SCORES = ["known", "base", "score"]


def block_scores(docs: DataFrame, totals: Totals, parts: int) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, base_score and score of every row of ``docs``: its block's packets, scored and added up."""
    shared = docs.sparkSession.sparkContext.broadcast(totals)

    def score(packets: pa.Table) -> pa.Table:
        words, word, classes = received(packets)
        owners = [unpacked(x, 3).astype(np.int64) for x in packets.column("owners").to_pylist()]
        learned = np.concatenate([own < n for own, n in zip(owners, packets.column("learned").to_pylist())])
        seating = Seating(words, word[learned], classes[learned], shared.value)
        counts = seating.counts[word]
        values = [counts > 0, np.log10((counts + 1) / (shared.value.tokens + shared.value.types + 1)), seating.score(word, classes)]
        rows, start = [], 0
        for own in owners:
            texts, at = np.unique(own, return_inverse=True)
            rows.append((packed(texts, 3), *(np.bincount(at, v[start : start + len(own)], len(texts)).tobytes() for v in values)))
            start += len(own)
        return pa.table([packets.column("block"), *(pa.array(c, pa.binary()) for c in zip(*rows)), packets.column("texts")],
                        names=["block", "owners", *SCORES, "texts"])

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("owners")
        texts = pa.ipc.open_stream(next(x for x in table.column("texts").to_pylist() if x)).read_all()
        owners = np.concatenate([unpacked(x, 3) for x in table.column("owners").to_pylist()]).astype(np.int64)
        known, base, score = (np.bincount(owners, np.frombuffer(b"".join(table.column(c).to_pylist())), len(texts)) for c in SCORES)
        return pa.table([*texts.columns, pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = dealt(docs, totals.frequent, parts, owned=True).groupBy("part").applyInArrow(
        score, "block long, owners binary, " + ", ".join(f"{c} binary" for c in SCORES) + ", texts binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return scored.groupBy("block").applyInArrow(
        add_up, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text with a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the model has
    seen), train_tokens, base_score (even add-one word counts), score (the
    model's log10 probability of the text) and perplexity.
    """
    docs = docs.select(docs["doc_id"], F.coalesce(held_out, F.lit(False)).alias("held_out"), docs["text"].alias("text"))
    learned = docs.where(~F.col("held_out"))
    customers, frequent = count_corpus(learned)
    parts = max(8, int(customers.sum() // PART_TOKENS))
    totals = seat_corpus(learned, customers, frequent, parts)
    return (block_scores(docs, totals, parts)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(totals.tokens)).cast("long").alias("train_tokens"), "base_score", "score",
                    F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole documents table; a seventh of the documents is held out from learning."""
    docs = read_corpus(spark, data_dir)
    return score_texts(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 2)
