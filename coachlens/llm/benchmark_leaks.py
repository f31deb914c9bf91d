"""Documents that hold benchmark items, verbatim or reworded, by latent semantic retrieval.

Words are weighted by how rare they are in the whole corpus. A randomised
singular value decomposition of all weighted passages gives each word a place
in a small latent space. Spark tasks add the passages up, with random signs, to
a matrix of few rows that has about the same leading singular vectors. Every stretch of every text is
then compared with all items there by cosine. Stretches that come near an item
are checked on the words themselves: the longest common subsequence with the
item, and with the item's answer, must be long enough.

The word weights, the latent space, the search and the checks cover all texts.

Defined cases: a null or empty text and an item without words match nothing; a
document that holds several items gives one row for each; equal rows give equal
results, one each; no items or no documents give an empty result; columns other
than doc_id and text are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm.texts import mix64, read_corpus

TERMS = 2**15
RANK, OVERSAMPLING = 64, 8
#: Rows to which the passages of the corpus are added up before the decomposition.
SKETCH_ROWS = 2 * RANK
#: The length of each item's vector in the decomposition if that of the whole corpus is 1, so that the space tells items apart.
ITEM_WEIGHT = 0.13
PASSAGE_WORDS = 64
STRIDE = 8
#: Shares of the item's and of its answer's words that must stand in the text in the same order.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.5
#: Items that share a latent space, and spaces searched in one scan of the corpus.
ITEM_BLOCK, SCAN_BLOCKS = 2_000, 4
#: Words embedded at a time. Longer texts are searched in parts that overlap by the longest item.
WORD_BLOCK = 100_000
#: Words counted at a time.
COUNT_BLOCK = 1_000_000


def terms_of(text: str) -> np.ndarray:
    """The hash of each word in lower case and without punctuation."""
    words = text.encode().lower().translate(None, b".,;:!?\"'()").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def columns_of(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(TERMS)).astype(np.int64)


@dataclass
class Item:
    """A benchmark item's words and the last sentence, or the given answer, as its answer."""
    item_id: object
    text: str
    answer: str | None
    terms: np.ndarray = field(init=False)
    places: list[tuple[dict[int, int], int]] = field(init=False)

    def __post_init__(self):
        self.terms = terms_of(self.text)
        answer = terms_of(self.answer or "")
        if not len(answer):
            answer = self.terms[-max(1, len(self.terms) // 4):]
        self.places = []
        for terms in (self.terms, answer):
            masks: dict[int, int] = {}
            for i, term in enumerate(terms.tolist()):
                masks[term] = masks.get(term, 0) | 1 << i
            self.places.append((masks, len(terms)))

    def may_match(self, terms: list[int]) -> bool:
        """Whether the terms, in any order, hold enough words of the item and of its answer."""
        for (masks, size), least in zip(self.places, (LEAST_COMMON, LEAST_ANSWER)):
            if sum([masks[term].bit_count() for term in masks.keys() & terms]) / size < least:
                return False
        return True

    def common_shares(self, terms: list[int]) -> list[float]:
        """The longest common subsequence with the item and with its answer, as shares of their words."""
        shares = []
        for masks, size in self.places:
            free = whole = (1 << size) - 1
            for term in terms:
                if taken := free & masks.get(term, 0):
                    free = (free + taken | free - taken) & whole
            shares.append((size - free.bit_count()) / size)
        return shares

    def window(self) -> int:
        """Strides that hold the item wherever it begins."""
        return (len(self.terms) + 2 * STRIDE - 2) // STRIDE

    def least_cosine(self) -> float:
        """The cosine of a stretch that holds just ``LEAST_COMMON`` of the item's words and else unrelated ones."""
        return LEAST_COMMON * (len(self.terms) / (self.window() * STRIDE)) ** 0.5


def passage_sums(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each term column occurs in all documents, and the passages' counts added up to ``SKETCH_ROWS`` rows.

    A hash of the document's id and the passage's number picks the passage's row and sign.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SKETCH_ROWS + 1, TERMS), np.int64)
        columns, picks, held = [], [], 0

        def add() -> None:
            column, pick = np.concatenate([*columns, np.empty(0, np.int64)]), np.concatenate([*picks, np.empty(0, np.uint64)])
            cells = (pick >> np.uint64(1)).astype(np.int64) % SKETCH_ROWS * TERMS + column
            signs = 1.0 - 2.0 * (pick & np.uint64(1))
            sums[:-1] += np.bincount(cells, signs, SKETCH_ROWS * TERMS).astype(np.int64).reshape(SKETCH_ROWS, TERMS)
            sums[-1] += np.bincount(column, minlength=TERMS)

        for batch in batches:
            for seed, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                words = columns_of(terms_of(text.as_py() or ""))
                passages = mix64(np.arange(-(-len(words) // PASSAGE_WORDS), dtype=np.uint64) + seed.astype(np.uint64))
                columns.append(words)
                picks.append(np.repeat(passages, PASSAGE_WORDS)[: len(words)])
                held += len(words)
                if held > COUNT_BLOCK:
                    add()
                    columns, picks, held = [], [], 0
        add()
        yield from packed(dict(enumerate(sums)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[row] = sums.get(row, 0) + np.frombuffer(part.as_py(), np.int64)
        yield from packed({row: values.astype(np.float32) for row, values in sums.items()})

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([values.tobytes()], pa.binary())], names=["row", "part"])

    fields = "row int, part binary"
    parts = docs.select(F.xxhash64("doc_id"), "text").mapInArrow(count, fields)
    sums = np.zeros((SKETCH_ROWS + 1, TERMS), np.float32)
    for row, part in parts.repartition("row").mapInArrow(total, fields).collect():
        sums[row] = np.frombuffer(part, np.float32)
    return sums[-1], sums[:-1]


def word_weights(counts: np.ndarray) -> np.ndarray:
    """The inverse passage frequency of each term column.

    It is the log odds that a passage lacks the term, and 0 for terms that most passages have.
    """
    present = 1 - np.exp(-PASSAGE_WORDS * (counts + 1) / (counts.sum() + TERMS))
    return np.log(np.maximum(1 / present - 1, 1)).astype(np.float32)


def gathered(passages: list[np.ndarray], scale: np.ndarray, weights: np.ndarray, basis: np.ndarray, back: bool) -> np.ndarray:
    """With A the weighted passages by terms: A'A basis, or the Gram matrix of A basis."""
    owner = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    columns = np.concatenate([*passages, np.empty(0, np.int64)])
    cells, counts = np.unique(owner * TERMS + columns, return_counts=True)
    owner, columns = cells // TERMS, cells % TERMS
    values = (counts * weights[columns]).astype(np.float32)
    norms = np.sqrt(np.bincount(owner, values**2, len(passages))) + 1e-9
    values = values * (scale / norms).astype(np.float32)[owner]
    projected = np.zeros((len(passages), basis.shape[1]), np.float32)
    np.add.at(projected, owner, values[:, None] * basis[columns])
    if not back:
        return projected.T @ projected
    result = np.zeros_like(basis)
    np.add.at(result, columns, values[:, None] * projected[owner])
    return result


def latent_space(sketch: np.ndarray, items: list[Item], weights: np.ndarray) -> np.ndarray:
    """The place of each term: its weight times its row of the leading right singular vectors."""
    queries = [columns_of(i.terms) for i in items]
    corpus = sketch * weights
    corpus /= np.linalg.norm(corpus) + 1e-9

    def spread(basis: np.ndarray, back: bool) -> np.ndarray:
        projected = corpus @ basis
        own = gathered(queries, np.full(len(queries), ITEM_WEIGHT), weights, basis, back)
        return own + (corpus if back else projected).T @ projected

    basis = np.random.default_rng(5).standard_normal((TERMS, RANK + OVERSAMPLING)).astype(np.float32)
    basis = np.linalg.qr(spread(basis, back=True))[0].astype(np.float32)
    values, turn = np.linalg.eigh(spread(basis, back=False))
    leading = basis @ turn[:, np.argsort(-values)[:RANK]].astype(np.float32)
    return leading * weights[:, None]


def parts_of(terms: np.ndarray, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text's words in parts of bounded size, with the place where each begins."""
    for start in range(0, max(len(terms), 1), WORD_BLOCK):
        yield start, terms[start : start + WORD_BLOCK + overlap]


def search(docs: DataFrame, blocks: list[tuple[list[Item], np.ndarray]]) -> DataFrame:
    """doc_id, text_hash, block and item (their indices), first_word, cosine, common and answer for each document and item that match.

    Each block of items comes with its latent space.
    """
    shared = docs.sparkSession.sparkContext.broadcast([(items, np.vstack([space, np.zeros((1, RANK), np.float32)])) for items, space in blocks])

    def near(terms: np.ndarray, items: list[Item], places: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Stretches near an item: first word, item and cosine. Texts in ``terms`` are parted by zeros to whole strides."""
        strides = np.vstack([np.zeros((1, RANK), np.float32), places[terms].reshape(-1, STRIDE, RANK).sum(axis=1)])
        sums = np.cumsum(strides, axis=0, dtype=np.float64).astype(np.float32)
        windows = sorted({i.window() for i in items})
        ends = np.pad(sums[1:], ((0, windows[-1]), (0, 0)), "edge")
        for window in windows:
            own = [k for k, i in enumerate(items) if i.window() == window]
            targets = np.stack([places[columns_of(items[k].terms)].sum(axis=0) for k in own])
            targets /= np.linalg.norm(targets, axis=1, keepdims=True) + 1e-9
            stretches = ends[window - 1 : window - 2 + len(sums)] - sums[:-1]
            cosines = stretches @ targets.T
            cosines /= np.linalg.norm(stretches, axis=1, keepdims=True) + 1e-6
            least = np.array([items[k].least_cosine() for k in own])
            # Searching the flat array is many times faster than np.argwhere on two dimensions.
            for cell in np.flatnonzero(cosines >= least).tolist():
                at, k = divmod(cell, len(own))
                yield at * STRIDE, own[k], float(cosines[at, k])

    def matches(parts: list[tuple[int, int, np.ndarray]], best: dict[tuple[int, int, int], tuple]) -> None:
        """Keeps the best match (common, answer, cosine, first word) of each text, block and item. Parts are (text, first word, words)."""
        starts = np.cumsum([0, *(-(-len(words) // STRIDE) * STRIDE for _, _, words in parts)])
        terms = np.full(starts[-1], TERMS)
        for (_, _, words), start in zip(parts, starts):
            terms[start : start + len(words)] = columns_of(words)
        firsts = starts.tolist()
        for b, (items, places) in enumerate(shared.value if len(terms) else ()):
            for at, k, cosine in near(terms, items, places):
                p = bisect_right(firsts, at) - 1
                first, (text, offset, words) = at - firsts[p], parts[p]
                stretch = words[first : first + items[k].window() * STRIDE].tolist()
                if not items[k].may_match(stretch):
                    continue
                common, answer = items[k].common_shares(stretch)
                if common >= LEAST_COMMON and answer >= LEAST_ANSWER:
                    best[text, b, k] = max(best.get((text, b, k), (0.0,)), (common, answer, cosine, -first - offset))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = STRIDE * max(item.window() for items, _ in shared.value for item in items)
        for batch in batches:
            best, parts, held = {}, [], 0
            for i, text in enumerate(batch.column(2)):
                for offset, words in parts_of(terms_of(text.as_py() or ""), overlap):
                    parts.append((i, offset, words))
                    held += len(words)
                    if held > WORD_BLOCK:
                        matches(parts, best)
                        parts, held = [], 0
            matches(parts, best)
            found = [(i, b, k, -first, cosine, common, answer) for (i, b, k), (common, answer, cosine, first) in best.items()]
            at, *rest = zip(*found) if found else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), batch.column(1).take(pa.array(at, pa.int64())),
                 *[pa.array(list(c), t) for c, t in zip(rest, [pa.int32(), pa.int32(), pa.int64()] + [pa.float64()] * 3)]],
                names=["doc_id", "text_hash", "block", "item", "first_word", "cosine", "common", "answer"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_hash(docs["text"]).alias("text_hash"), "text").mapInArrow(
        scan, f"doc_id {kind}, text_hash binary, block int, item int, first_word long, cosine double, common double, answer double")


def text_hash(text: Column) -> Column:
    """16 bytes that identify a text."""
    return F.unhex(F.md5(text.cast("binary")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, text_hash, item_id and how well they match.

    benchmark has item_id, text and, if known, answer. It is the set of
    queries: it passes through the driver and is searched in blocks.
    """
    docs = docs.select(docs["doc_id"], docs["text"])
    answer = benchmark["answer"] if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null").collect()
    items = [i for i in (Item(*r) for r in rows) if len(i.terms)]
    kinds = [f"{c} {table.schema[c].dataType.simpleString()}" for table, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    if not items:
        return docs.sparkSession.createDataFrame([], f"{kinds[0]}, text_hash binary, {kinds[1]}, first_word long, cosine double, common double, answer double")
    counts, sketch = passage_sums(docs)
    weights = word_weights(counts)
    blocks = [items[start : start + ITEM_BLOCK] for start in range(0, len(items), ITEM_BLOCK)]
    result = None
    for start in range(0, len(blocks), SCAN_BLOCKS):
        together = blocks[start : start + SCAN_BLOCKS]
        ids = docs.sparkSession.createDataFrame([(b, k, i.item_id) for b, block in enumerate(together) for k, i in enumerate(block)],
                                                f"block int, item int, {kinds[1]}")
        found = search(docs, [(block, latent_space(sketch, block, weights)) for block in together]).join(F.broadcast(ids), ["block", "item"])
        result = found if result is None else result.unionByName(found)
    return result.select("doc_id", "text_hash", "item_id", "first_word", "cosine", "common", "answer")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    leaks = find_leaks(docs, benchmark).select(F.col("text_hash").alias("leaked_text")).distinct()
    return docs.join(leaks, text_hash(docs["text"]) == F.col("leaked_text"), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in the whole documents table."""
    return find_leaks(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")).drop("text_hash")
