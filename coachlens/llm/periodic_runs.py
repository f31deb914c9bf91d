"""Stretches of a text that repeat the same words over and over, found by internal pattern matching.

A run is a stretch of words that repeats with some period at least ``REPEATS``
times and can't be made longer. Its period q lies between half of some power of
two and that power. The run then holds a dyadic block of that many words, and
the block's next or previous occurrence is just q words away. So each block
asks for its nearest occurrences: a suffix array keeps the equal blocks side by
side, and a wavelet tree over it gives the next smaller and larger position
within that range. Where these stand at the right distance, the run is extended
to both sides by comparing stretches whose lengths are powers of two.

Texts are searched many at a time. Each has word numbers of its own, so nothing
is found across texts. A task holds some 300 bytes for each word of the longest text.

Defined cases: a null or empty text has no words and no runs; equal rows give
equal results, one each; an empty table gives an empty result; columns other
than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.llm.texts import WORD, word_codes

#: A run has its period this often, and so many words at least.
REPEATS, LEAST_WORDS = 4, 6
#: Texts are searched together until they hold this many words.
WORDS_TOGETHER = 200_000


class WaveletTree:
    """Ranks and order statistics of the values in any range of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.zeros, self.bits = [], int(values.max(initial=0)).bit_length()
        for bit in reversed(range(self.bits)):
            high = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~high)]))
            values = np.concatenate([values[~high], values[high]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values at ``low`` to ``high`` (exclusive) are under ``limit``, which is some value of the array."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (limit >> bit & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """The value at ``low`` to ``high`` (exclusive) that has ``nth`` others before it in order."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[low], zeros[high]
            one = nth >= b - a
            value |= one.astype(np.int64) << bit
            nth = np.where(one, nth - (b - a), nth)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def ranked_suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The suffix array of ``codes``, with what each doubling of the compared length shows.

    ranks[k] numbers the stretches of 2**k codes by position: equal stretches
    share the place of their first suffix. blocks[k] has one column for each
    stretch that begins at a multiple of its length and stands elsewhere too:
    its position and the range of its suffixes.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    tied, own, after = np.arange(n), codes[order].astype(np.int64), np.zeros(n, np.int64)
    rank = np.full(n + 1, -1, np.int32)
    ranks, blocks = [], []
    while True:
        heads = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (after[1:] != after[:-1]))[: len(tied)])
        sizes = np.diff(np.append(heads, len(tied)))
        first, size = np.repeat(tied[heads], sizes), np.repeat(sizes, sizes)
        rank[order[tied]] = first
        ranks.append(rank.copy())
        tied, first, size = tied[size > 1], first[size > 1], size[size > 1]
        length = 1 << len(ranks) - 1
        at = order[tied]
        block = at % length == 0
        blocks.append(np.stack([at[block], first[block], first[block] + size[block]]))
        if not len(tied):
            return order, ranks, blocks
        after = rank[np.minimum(at + length, n)].astype(np.int64)
        turn = np.argsort(first * (n + 1) + after + 1, kind="stable")
        order[tied], own, after = at[turn], first[turn], after[turn]


def periodic_stretches(codes: np.ndarray) -> np.ndarray:
    """The runs of ``codes``, one row each: start, length and smallest period, in this order."""
    order, ranks, blocks = ranked_suffixes(codes)
    found = [np.empty((2, 0), np.int64)]
    # Only suffixes that share their first two codes with others are ever asked for.
    used = np.zeros(len(codes) + 1, np.int64)
    if len(ranks) > 1:
        shared = np.bincount(ranks[1][:-1], minlength=len(codes))
        heads = np.flatnonzero(shared > 1)
        np.add.at(used, heads, 1)
        np.subtract.at(used, heads + shared[heads], 1)
    used = np.cumsum(used) > 0
    place, tree = np.concatenate([[0], np.cumsum(used)]), WaveletTree(order[used[:-1]])
    for level, (at, low, high) in enumerate(blocks[1:], 1):
        low, high = place[low], place[high]
        before = tree.count_below(low, high, at)
        for step in (-1, 1):
            inside = (before + step >= 0) & (before + step < high - low)
            other = tree.smallest(low[inside], high[inside], before[inside] + step)
            period = np.abs(other - at[inside])
            near = (period >= 1 << level - 1) & (period < 1 << level)
            found.append(np.stack([np.minimum(other, at[inside])[near], period[near]]))
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)

    left, right = start.copy(), start + period
    for level in reversed(range(len(ranks))):
        length, rank = 1 << level, ranks[level]
        right += np.where(rank[right] == rank[right - period], length, 0)
        back = np.maximum(left - length, 0)
        left -= np.where((left >= length) & (rank[back] == rank[back + period]), length, 0)
    runs = np.unique(np.stack([left, right - left, period], axis=1), axis=0)
    return runs[runs[:, 1] >= np.maximum(LEAST_WORDS, REPEATS * runs[:, 2])]


def without_repeats(words: list[str], runs: np.ndarray) -> str:
    """The words joined by one blank, each run cut to its first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(steps, runs[:, 0] + runs[:, 1], 1)
        words = [word for word, repeats in zip(words, np.cumsum(steps)) if not repeats]
    return " ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period in words, in this order) and collapsed, the text with each run cut to one period."""
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(texts: list[list[str]]) -> Iterator[tuple[list[dict], str]]:
        sizes = [len(words) for words in texts]
        starts = np.cumsum([0, *sizes])
        codes = np.concatenate([word_codes(words) + start for words, start in zip(texts, starts)])
        runs = periodic_stretches(codes)
        edges = np.searchsorted(runs[:, 0], starts)
        for words, start, a, b in zip(texts, starts, edges, edges[1:]):
            own = runs[a:b] - [start, 0, 0]
            yield [dict(start=s, length=n, period=q) for s, n, q in own.tolist()], without_repeats(words, own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, held = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append(WORD.findall(text.as_py() or ""))
                held += len(texts[-1])
                if held >= WORDS_TOGETHER or i + 1 == batch.num_rows:
                    found, collapsed = zip(*search(texts))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(found, run_type), pa.array(collapsed, pa.string())],
                                                     names=["doc_id", "runs", "collapsed"])
                    first, texts, held = i + 1, [], 0

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: n_runs, its longest run with exponent_milli (how often it repeats, in thousandths), and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("short"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.short")).alias("length"), F.col("longest.period").alias("period"),
                    F.expr("-1000 * longest.short div longest.period").alias("exponent_milli"),
                    F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
