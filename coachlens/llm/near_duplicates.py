"""Near-duplicate documents by BagMinHash signatures of five-word shingles.

A text is the bag of its five-word shingles (of all its words if it has fewer).
For each shingle, Poisson processes over the weight intervals (0,1], (1,2],
(2,4], ... throw points at the signature's components, and each component keeps
its earliest point below the shingle's count. Two texts agree on a component
with a probability equal to their weighted Jaccard similarity. The intervals
double, so a shingle that stands n times costs about log n processes.

Texts that agree on a whole band of components meet in a bucket. In each
bucket, members are first compared with its best connected ones, which links
most of a group without trying all its pairs. Where a bucket then still holds
several classes, texts of different classes are compared too, in blocks of
bounded size, so no link that could join two classes is lost. A block returns
only the links that join its classes, so what it gives grows with its texts,
not with their pairs. Candidates are verified on the two bags themselves, and
linked texts form classes.

Defined cases: equal texts are always one class, a null text counting as empty;
a text without words is like no other text; equal rows give equal results, one
each; the class id is the smallest doc_id of the class (null if it has none);
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlens.llm.components import connected_components
from coachlens.llm.texts import WORD, RollingHash, checkpointed, mix64, read_corpus, written

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 25, 5
COMPONENTS = BANDS * ROWS
#: Members of a bucket that all others are compared with first.
HUBS = 3
#: Texts on each side of a block of signature comparisons, on average at most.
BLOCK = 256
#: Share of equal components from which two texts are compared exactly: 0.8 less five standard errors.
LEAST_AGREEMENT = 0.62


def shingle_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a text and how often each stands in it."""
    words = WORD.findall(text)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))
    length = min(SHINGLE_WORDS, len(words))
    shingles = RollingHash(hashes).windows(length) if length else hashes
    return np.unique(shingles, return_counts=True)


def bag_overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two bags; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / max(1, int(a[1].sum() + b[1].sum()) - common)


def bag_signature(shingles: np.ndarray, counts: np.ndarray, size: int = COMPONENTS) -> np.ndarray:
    """The earliest point of each component, as 64-bit patterns; empty for an empty bag."""
    if not len(shingles):
        return np.empty(0, np.uint64)
    keys, rates, lows, limits = [shingles], [np.ones(len(shingles))], [np.zeros(len(shingles))], [counts.astype(float)]
    low, level = 1, 1
    while (more := counts > low).any():
        keys.append(mix64(shingles[more] + np.uint64(level)))
        rates.append(np.full(more.sum(), float(low)))
        lows.append(np.full(more.sum(), float(low)))
        limits.append(counts[more].astype(float))
        low, level = low * 2, level + 1
    key, rate, low, limit = map(np.concatenate, (keys, rates, lows, limits))

    earliest, time, step = np.full(size, np.inf), np.zeros(len(key)), 0
    while len(key):
        block = max(1, 2 * size // len(key))
        draws = mix64(key[:, None] + mix64(np.arange(step, step + block, dtype=np.uint64)))
        gaps = -np.log((draws >> np.uint64(11)).astype(float) / 2.0**53 + 2.0**-54) / rate[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        second = mix64(draws)
        component = ((second >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        weight = low[:, None] + (second & np.uint64(0xFFFFFFFF)).astype(float) / 2.0**32 * rate[:, None]
        counted = weight < limit[:, None]
        np.minimum.at(earliest, component[counted].astype(np.int64), times[counted])
        open_ = times[:, -1] < earliest.max()
        key, rate, low, limit, time = key[open_], rate[open_], low[open_], limit[open_], times[open_, -1]
        step += block
    return earliest.view(np.uint64)


def text_key(text: Column) -> Column:
    """16 bytes that identify a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def signatures(texts: DataFrame) -> DataFrame:
    """node, signature (two bytes per component) and bands (one hash per band) of texts (node, text) that have words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks, bands = [], [], []
            for i, text in enumerate(batch.column(1)):
                signature = bag_signature(*shingle_bag(text.as_py() or ""))
                if len(signature):
                    mixed = mix64(signature)
                    band = mix64(RollingHash(mixed).windows(ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64))
                    rows.append(i)
                    marks.append(mixed.astype(np.uint16).tobytes())
                    bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(marks, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["node", "signature", "bands"])

    return texts.select("node", "text").mapInArrow(sign, "node binary, signature binary, bands array<long>")


def shared_bands(signed: DataFrame) -> DataFrame:
    """node, place (of the band in the signature), band and size of every bucket that holds two texts or more."""
    members = signed.select("node", F.posexplode("bands").alias("place", "band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "band")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that share a band, each text with the best connected of its buckets."""
    degrees = shared.groupBy("node").agg(F.sum("size").alias("degree"))
    best = Window.partitionBy("band").orderBy(F.desc("degree"), "node")
    hubs = (shared.join(degrees, "node").withColumn("place", F.row_number().over(best)).where(F.col("place") <= HUBS)
            .select("band", F.col("node").alias("hub")))
    return (shared.join(hubs, "band").where("node != hub")
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def marks_of(signatures: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, COMPONENTS)


def close_pairs(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row text of a block with the column texts of other classes that it must be compared with.

    A pair that shares several bands is compared in the first of them only.
    """
    marks, is_row, place = marks_of(table.column("signature")), table.column("is_row").to_numpy(), table.column("place")[0].as_py()
    classes = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
    columns = np.flatnonzero(~is_row)
    for i in np.flatnonzero(is_row):
        other = columns[classes[columns] != classes[i]]
        equal = marks[other] == marks[i]
        first = equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
        yield int(i), other[(equal.mean(axis=1) >= LEAST_AGREEMENT) & (first == place)]


def links_between_classes(shared: DataFrame, signed: DataFrame, texts: DataFrame, classes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Verified links (a, b) that join the classes (node, class) of texts that share a band.

    In each bucket, the texts outside its largest class meet all others. Both
    sides are cut into blocks, so a task holds two blocks at a time however
    large the bucket is. Texts are fetched only for blocks where they have a
    partner that comes close.
    """
    members = shared.join(classes, "node", "left").select("node", "place", "band", F.coalesce("class", "node").alias("class"))
    mixed = (members.groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("size")).where("size > largest.n")
             .select("band", F.col("largest.class").alias("largest"), F.ceil((F.col("size") - F.col("largest.n")) / block).alias("rows"),
                     F.ceil(F.col("size") / block).alias("columns")))
    placed = members.join(mixed, "band").join(signed.select("node", "signature"), "node")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    value, cell = ["node", "place", "class", "signature"], ["band", "row", "column"]
    rows = placed.where("class != largest").select("band", *value, F.lit(True).alias("is_row"), own("rows").alias("row"), every("columns").alias("column"))
    columns = placed.select("band", *value, F.lit(False).alias("is_row"), every("rows").alias("row"), own("columns").alias("column"))

    def with_partners(table: pa.Table) -> pa.Table:
        keep = np.zeros(table.num_rows, bool)
        for i, partners in close_pairs(table):
            keep[partners] = True
            keep[i] |= len(partners) > 0
        return table.filter(pa.array(keep))

    def link(table: pa.Table) -> pa.Table:
        bags = [shingle_bag(text.as_py()) for text in table.column("text")]
        joined = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False).copy()
        found = []
        for i, partners in close_pairs(table):
            for j in partners:
                if joined[i] != joined[j] and bag_overlap(bags[i], bags[j]) >= LEAST_SIMILARITY:
                    joined[joined == joined[j]] = joined[i]
                    found.append((i, j))
        a, b = (pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1))
        nodes = table.column("node").combine_chunks()
        return pa.Table.from_arrays([nodes.take(a), nodes.take(b)], names=["a", "b"])

    blocks = rows.unionByName(columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    near = checkpointed(blocks.groupBy(*cell).applyInArrow(with_partners, fields))
    links = near.join(texts.select("node", "text"), "node").groupBy(*cell).applyInArrow(link, "a binary, b binary")
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified_links(pairs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bags overlap by ``LEAST_SIMILARITY`` or more."""
    def side(table: DataFrame, name: str, value: str) -> DataFrame:
        return table.select(F.col("node").alias(name), F.col(value).alias(f"{value}_{name}"))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = marks_of(batch.column(2)), marks_of(batch.column(3))
            close = (a == b).mean(axis=1) >= LEAST_AGREEMENT
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(close)) for i in (0, 1)], names=["a", "b"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [bag_overlap(shingle_bag(x.as_py()), shingle_bag(y.as_py())) >= LEAST_SIMILARITY
                     for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(alike, pa.bool_())) for i in (0, 1)], names=["a", "b"])

    close = (pairs.join(side(signed, "a", "signature"), "a").join(side(signed, "b", "signature"), "b")
             .select("a", "b", "signature_a", "signature_b").mapInArrow(agree, "a binary, b binary"))
    close = checkpointed(close)
    return (close.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(overlap, "a binary, b binary"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links (the verified links that joined this text to others) of every document.

    text_key names its text, and class the class, also where doc_ids are null.
    """
    keyed = docs.select(docs["doc_id"], text_key(docs["text"]).alias("node"), docs["text"].alias("text"))
    firsts = keyed.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    texts = keyed.dropDuplicates(["node"])
    signed = written(signatures(texts), "signatures")
    shared = checkpointed(shared_bands(signed))
    links = checkpointed(verified_links(hub_pairs(shared), signed, texts))
    links = checkpointed(links.union(links_between_classes(shared, signed, texts, connected_components(links))))
    classes = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    ids = (firsts.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")).join(degree, "node", "left"))
    class_ids = ids.groupBy("class").agg(F.min("first_id").alias("class_id"))
    ids = ids.join(class_ids, "class").select(F.col("node").alias("text_key"), "class", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return keyed.select("doc_id", F.col("node").alias("text_key")).join(ids, "text_key")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the document with the smallest doc_id stays."""
    classes = near_duplicate_classes(docs)
    chosen = classes.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("chosen"))
    rows = docs.select(F.struct("*").alias("doc"), text_key(docs["text"]).alias("text_key"))
    return (rows.join(chosen.select("chosen.*").withColumnRenamed("doc_id", "chosen_id"), "text_key")
            .where(F.col("doc.doc_id").eqNullSafe(F.col("chosen_id"))).dropDuplicates(["text_key"]).select("doc.*"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate classes of the whole documents table."""
    return near_duplicate_classes(read_corpus(spark, data_dir)).select("doc_id", "class_id", "n_links")
