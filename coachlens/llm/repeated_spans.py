"""Removal of long byte strings that stand more than once in the corpus, by suffix arrays.

A string of ``LENGTH`` bytes that also starts anywhere else is a repeat, and all
bytes that repeats cover are removed. Suffix arrays of the whole corpus would
have to be merged in every order, so equal strings are first brought together:

1. Every string belongs to its anchor, the smallest hash of its ``ANCHOR``-byte
   substrings. Equal strings have equal anchors. The strings of one anchor in a
   text start side by side and form a piece of a few hundred bytes.
2. Anchors that occur once have no repeats. Pieces with an equal twin are all
   repeats. Only pieces that share an anchor but differ go on.
3. These are dealt by anchor to shards of bounded size. Each shard gets a suffix
   array by Larsson-Sadakane refinement and common prefixes by Kasai's scan.
4. If an anchor has more pieces than a shard holds, its shards are merged: each
   gives its strings' hashes, and binary search finds those of others.

Defined cases: a null text is empty; texts under ``LENGTH`` bytes stay whole;
equal rows repeat each other; a null doc_id is a value like any other; an empty
table gives an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm.texts import RollingHash, covered, read_corpus, release_finished, written

LENGTH = 200
ANCHOR = 50
#: Pieces in one suffix array: about 280 bytes each.
SHARD_PIECES = 12_000
PLACE = np.uint64(2**20 - 1)
#: Starts of a text that are handled at once, which bounds the memory of very long texts.
BLOCK = 2**20 - LENGTH


def pieces_of(data: bytes, block: int = BLOCK) -> tuple[np.ndarray, ...]:
    """anchor, piece (a hash of its bytes), first and last start of the strings of each piece of a text.

    Blocks of starts overlap in their bytes, so each string lies in one block
    whole. A piece ends where its block ends, and its anchor goes on in the next.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    found = []
    for start in range(0, len(data) - LENGTH + 1, block):
        anchor, piece, first, last = block_pieces(data[start : start + block + LENGTH - 1])
        found.append((anchor, piece, first + start, last + start))
    return tuple(np.concatenate(c) for c in zip(*found))


def block_pieces(data: bytes) -> tuple[np.ndarray, ...]:
    rolling = RollingHash(np.frombuffer(data, np.uint8))
    hashes = rolling.windows(ANCHOR)
    # The place breaks ties, so that the leftmost of equal hashes is the anchor.
    marked = (hashes & ~PLACE) | (np.arange(len(hashes), dtype=np.uint64) & PLACE)
    width, count = LENGTH - ANCHOR + 1, len(data) - LENGTH + 1
    blocks = np.full(-(-len(marked) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(marked)] = marked
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(right[:count], left[width - 1 : width - 1 + count])
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    last = np.append(first[1:], count) - 1
    whole = (rolling.sums[last + LENGTH] - rolling.sums[first]) * rolling.up[first] + (last - first).astype(np.uint64)
    return (smallest[first] & ~PLACE).view(np.int64), whole.view(np.int64), first, last


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array of the bytes, by Larsson-Sadakane refinement.

    Suffixes start sorted by eight bytes. Each round sorts the groups that are
    still tied by the rank of what follows, which doubles the bytes compared.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    suffixes = np.argsort(keys, kind="stable")
    keys = keys[suffixes]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    rank = np.empty(len(data) + 1, np.int64)
    rank[suffixes] = np.repeat(heads, np.diff(np.append(heads, len(data)))) + 1
    rank[-1] = 0
    known = 8
    while known < 2 * len(data):
        ranks = rank[suffixes]
        same = np.append(ranks[1:] == ranks[:-1], False)
        tied = np.flatnonzero(same | np.append(False, same[:-1]))
        if not len(tied):
            break
        own, after = ranks[tied], rank[np.minimum(suffixes[tied] + known, len(data))]
        turn = np.argsort(own * (len(data) + 1) + after)
        own, after, suffixes[tied] = own[turn], after[turn], suffixes[tied][turn]
        heads = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (after[1:] != after[:-1])))
        rank[suffixes[tied]] = np.repeat(tied[heads] + 1, np.diff(np.append(heads, len(tied))))
        known *= 2
    return suffixes


def common_prefixes(data: np.ndarray, before: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many bytes, up to ``LENGTH``, each start has in common with the start ``before`` it in suffix order.

    Kasai's scan: the next start of a piece has at most one byte less in common,
    so no byte is compared again. All pieces are scanned side by side.
    """
    common = np.zeros(len(data), np.int64)
    final = np.zeros(len(data) + 1, bool)
    final[last] = True
    at, end, found = first.copy(), last, np.zeros(len(first), np.int64)
    while len(at):
        other = before[at]
        longer = (other >= 0) & (found < LENGTH)
        longer[longer] = data[at[longer] + found[longer]] == data[other[longer] + found[longer]]
        found = found + longer
        done = ~longer
        common[at[done]] = found[done]
        found[done] = np.where((other[done] < 0) | final[other[done]], 0, np.maximum(found[done] - 1, 0))
        at = at + done
        open_ = at <= end
        at, end, found = at[open_], end[open_], found[open_]
    return common


def repeated_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For pieces laid end to end: where each begins, and at which bytes a string starts that also starts elsewhere."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts)])
    first, last = begins[:-1], begins[1:] - LENGTH
    starts = np.zeros(len(data), bool)
    starts[np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])] = True
    order = suffix_order(data)
    order = order[starts[order]]
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    same = common_prefixes(data, before, first, last) >= LENGTH
    repeated = same.copy()
    repeated[before[same]] = True
    return begins, repeated


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """The first and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


STARTS = "anchor long, piece long, starts array<struct<low:int,high:int>>"


def shard_repeats(pieces: DataFrame) -> DataFrame:
    """STARTS within each shard, and the hashes of all strings for anchors with several shards.

    pieces: anchor, piece, shards (of its anchor), shard and data. A shard's
    anchors share one suffix array, as equal strings have equal anchors.
    """
    def search(table: pa.Table) -> pa.Table:
        anchors, names, shards = (table.column(c).to_numpy() for c in ("anchor", "piece", "shards"))
        begins, repeated = repeated_starts(table.column("data").to_pylist())
        starts = [[dict(low=a, high=b) for a, b in runs(repeated[x : y - LENGTH + 1])] for x, y in zip(begins, begins[1:])]
        hashes = []
        for i in np.flatnonzero(shards > 1):
            data = np.frombuffer(table.column("data")[int(i)].as_py(), np.uint8)
            hashes.append((i, RollingHash(data).windows(LENGTH).tobytes()))
        strings = dict(hashes)
        return pa.Table.from_arrays(
            [pa.array(anchors), pa.array(names), pa.array(starts, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))),
             table.column("shards"), table.column("shard"), pa.array([strings.get(i) for i in range(len(names))], pa.binary())],
            names=["anchor", "piece", "starts", "shards", "shard", "strings"])

    return pieces.groupBy("shard").applyInArrow(search, STARTS + ", shards long, shard long, strings binary")


def merged_repeats(found: DataFrame) -> DataFrame:
    """STARTS of strings that stand in several shards of one anchor.

    The strings' hashes are dealt by value to as many ranges as the anchor has
    shards, so a range holds about as many strings as a shard. There, each
    shard's strings are looked up among all by binary search.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, shards, shard, strings in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = np.frombuffer(strings, np.uint64)
                part = (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
                own = np.unique(part)
                at = [np.flatnonzero(part == p) for p in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x] * len(own), pa.int64()) for x in (anchor, piece, shard)]
                    + [pa.array(own.astype(np.int64)), pa.array([hashes[a].tobytes() for a in at]), pa.array([a.astype(np.int32).tobytes() for a in at])],
                    names=["anchor", "piece", "shard", "part", "hashes", "offsets"])

    def merge(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        hashes, row = np.concatenate(lists), np.repeat(np.arange(len(lists)), list(map(len, lists)))
        offsets = np.frombuffer(b"".join(table.column("offsets").to_pylist()), np.int32)
        order = np.sort(hashes)
        twice = np.searchsorted(order, hashes, "right") - np.searchsorted(order, hashes, "left") > 1
        starts = [[dict(low=int(o), high=int(o)) for o in offsets[twice & (row == r)]] for r in np.unique(row[twice])]
        at = pa.array(np.unique(row[twice]))
        return pa.Table.from_arrays([table.column("anchor").combine_chunks().take(at), table.column("piece").combine_chunks().take(at),
                                     pa.array(starts, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))],
                                    names=["anchor", "piece", "starts"])

    dealt = (found.where("strings is not null").select("anchor", "piece", "shards", "shard", "strings")
             .mapInArrow(deal, "anchor long, piece long, shard long, part long, hashes binary, offsets binary"))
    return dealt.groupBy("anchor", "part").applyInArrow(merge, STARTS)


def cut_pieces(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes (data) of places (text_key, anchor, piece, shards, shard, first, last) in texts (text_key, text)."""
    wanted = places.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "piece", "shards", "shard", "first", "last")).alias("wanted"))
    # A text may stand in several rows; one of them gives the pieces.
    rows = texts.join(wanted, "text_key").select("text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted_ in zip(batch.column(0), batch.column(1)):
                data, cuts = text.as_py().encode(), wanted_.as_py()
                columns = [pa.array([w[c] for w in cuts], pa.int64()) for c in ("anchor", "piece", "shards", "shard")]
                yield pa.RecordBatch.from_arrays(columns + [pa.array([data[w["first"] : w["last"] + LENGTH] for w in cuts], pa.binary())],
                                                 names=["anchor", "piece", "shards", "shard", "data"])

    return rows.mapInArrow(cut, "anchor long, piece long, shards long, shard long, data binary").dropDuplicates(["anchor", "piece"])


def repeated_spans(docs: DataFrame, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """text_key and starts: where in the text (first and last start of each run) strings begin that stand elsewhere too."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces_of((t.as_py() or "").encode()) for t in batch.column(1)]
            keys = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(c) for c in columns[:2]), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                                             names=["text_key", "anchor", "piece", "first", "last"])

    pieces = texts.mapInArrow(split, "text_key long, anchor long, piece long, first int, last int")
    common = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Spark splits the pieces of a frequent anchor among tasks if both sides of the join come from tables.
    common = written(common, "common-anchors").hint("merge")
    shared = written(pieces.join(common, "anchor"), "shared-pieces")
    release_finished(docs.sparkSession)

    kinds = shared.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("place"))
    kinds = written(kinds, "kinds-of-pieces")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("n_pieces")).where("n_pieces > 1")
    total = mixed.agg(F.sum("n_pieces")).first()[0] or 0
    shards = F.ceil(F.col("n_pieces") / shard_pieces)
    shard = F.when(shards > 1, F.xxhash64("anchor", F.pmod("piece", shards))).otherwise(
        F.pmod(F.xxhash64("anchor"), F.lit(2 * total // shard_pieces + 1)))
    places = kinds.join(mixed, "anchor").select("place.*", "anchor", "piece", shards.alias("shards"), shard.alias("shard"))
    found = written(shard_repeats(cut_pieces(texts, places)), "repeated-starts")
    release_finished(docs.sparkSession)

    twins = kinds.where("n > 1").select("anchor", "piece", F.array(F.struct(
        F.lit(0).alias("low"), (F.col("place.last") - F.col("place.first")).alias("high"))).alias("starts"))
    starts = twins.unionByName(found.select("anchor", "piece", "starts").where(F.size("starts") > 0)).unionByName(merged_repeats(found))
    return (shared.join(starts, ["anchor", "piece"]).select("text_key", "first", F.inline("starts"))
            .groupBy("text_key").agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"),
                                                            (F.col("first") + F.col("high")).alias("high"))).alias("starts")))


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document, and what is left of its bytes if asked for."""
    docs = docs.select(docs["doc_id"], docs["text"])
    spans = repeated_spans(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.withColumn("text_key", F.xxhash64("text")).join(spans, "text_key", "left").select("doc_id", "text", "starts")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                data, gone = (text.as_py() or "").encode(), np.zeros(0, bool)
                if starts.is_valid:
                    begins = np.zeros(len(data), bool)
                    for s in starts.as_py():
                        begins[s["low"] : s["high"] + 1] = True
                    gone = covered(begins, LENGTH, len(data))
                left = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(gone) else data
                out.append((len(data), len(data) - len(left), len(runs(gone)), hashlib.sha256(left).hexdigest(), left if with_text else None))
            columns = zip(*out) if out else [[]] * 5
            types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = rows.mapInArrow(strip, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if with_text else result.drop("kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document of the documents table."""
    return remove_repeats(read_corpus(spark, data_dir))
