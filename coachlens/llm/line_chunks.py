"""Removal of multi-line chunks that repeat anywhere in the corpus.

Any two neighbouring lines are a chunk, so a repeated block of two or more
lines is found whole, whatever stands around it. A chunk stays at its first
place (smallest doc_id, then earliest in the text) and goes everywhere else.
Chunks are found by 64-bit hashes, then compared by their bytes; those that
differ although their hashes are equal stay. Blank lines
don't count as lines of a chunk; those between its two lines belong to it. What
would go stays if it has fewer than ``LEAST_WORDS`` words from end to end, so
short headings and list marks that happen to follow each other are left alone.

Defined cases: a null text has no lines; rows equal in doc_id and text are one
document and get equal results, one each; a null doc_id comes first; an empty
table gives an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm.texts import WORD, checkpointed, read_corpus, release_finished, written

LEAST_WORDS = 8


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"), docs["text"].alias("text"))


def with_places(keyed: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """The texts with the column ``places`` of their document."""
    d, p = keyed.alias("d"), places.alias("p")
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.text_hash") == F.col("p.text_hash"))
    return d.join(p, same, how).select("d.*", "p.places")


def line_chunks(keyed: DataFrame) -> DataFrame:
    """One row per chunk: doc_id, text_hash, first_line, last_line and chunk_hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, last, hashes = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                lines = (text.as_py() or "").encode().split(b"\n")
                filled = [k for k, line in enumerate(lines) if line.strip()]
                for a, b in zip(filled, filled[1:]):
                    rows.append(i)
                    first.append(a)
                    last.append(b)
                    hashes.append(xxhash.xxh64_intdigest(b"\n".join(lines[a : b + 1])))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                 pa.array(np.array(hashes, np.uint64).view(np.int64))], names=["doc_id", "text_hash", "first_line", "last_line", "chunk_hash"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(cut, f"doc_id {kind}, text_hash long, first_line int, last_line int, chunk_hash long")


def chunk_bytes(placed: DataFrame) -> DataFrame:
    """The chunks at the ``places`` of each text: chunk_hash and bytes, equal ones once for each batch of texts."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = set()
            for text, here in zip(batch.column(0), batch.column(1)):
                lines = text.as_py().encode().split(b"\n")
                chunks |= {(place["chunk_hash"], b"\n".join(lines[place["first_line"] : place["last_line"] + 1])) for place in here.as_py()}
            hashes, texts = zip(*chunks) if chunks else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(texts, pa.binary())], names=["chunk_hash", "chunk"])

    return placed.where("places is not null").select("text", "places").mapInArrow(fetch, "chunk_hash long, chunk binary")


def ambiguous_hashes(chunks: DataFrame) -> DataFrame:
    """The hashes that stand for chunks of different bytes."""
    return chunks.distinct().groupBy("chunk_hash").count().where("count > 1").select("chunk_hash")


def without_hashes(placed: DataFrame, hashes: DataFrame) -> DataFrame:
    """The texts without those places whose chunk has one of the ``hashes``."""
    places = (placed.select("doc_id", "text_hash", F.explode("places").alias("place")).where("place is not null")
              .withColumn("chunk_hash", F.col("place.chunk_hash")).join(hashes, "chunk_hash", "left_anti")
              .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))
    return with_places(placed.drop("places"), places, "left")


def texts_with_repeats(keyed: DataFrame) -> DataFrame:
    """All texts with ``places``: their repeated chunks (first_line, last_line, chunk_hash, is_first), or null.

    Hashes alone show which chunks repeat; the texts are then written beside
    their places once, for the comparison of bytes and for the removal.
    """
    chunks = line_chunks(keyed)
    place = F.struct("doc_id", "text_hash", "first_line")
    hashes = (chunks.groupBy("chunk_hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where(F.col("first") != F.col("last")).select("chunk_hash", "first"))
    places = (chunks.join(hashes, "chunk_hash").withColumn("is_first", place.eqNullSafe(F.col("first")))
              .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first_line", "last_line", "chunk_hash", "is_first")).alias("places")))
    placed = written(with_places(keyed, places, "left"), "line-chunks")
    release_finished(keyed.sparkSession)
    ambiguous = checkpointed(ambiguous_hashes(chunk_bytes(placed)))
    return placed if ambiguous.isEmpty() else without_hashes(placed, ambiguous)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed_lines, n_removed_bytes (without line ends at the edges) and the remaining text of every document."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                lines = [] if text is None else text.split("\n")
                gone = np.zeros(len(lines) + 1, bool)
                for place in places or []:
                    if not place["is_first"]:
                        gone[place["first_line"] : place["last_line"] + 1] = True
                edges = np.flatnonzero(np.diff(np.append(False, gone).astype(np.int8)))
                for first, end in zip(edges[::2], edges[1::2]):
                    gone[first:end] = sum(len(WORD.findall(line)) for line in lines[first:end]) >= LEAST_WORDS
                blocks = int((gone[:-1] & ~gone[1:]).sum())
                n_bytes = sum(len(line.encode()) + 1 for line, g in zip(lines, gone) if g) - blocks
                kept = "\n".join(line for line, g in zip(lines, gone) if not g) if places else text
                rows.append((len(lines), int(gone.sum()), n_bytes, kept))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(list(c), t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])]],
                names=["doc_id", "n_lines", "n_removed_lines", "n_removed_bytes", "text"])

    keyed = keyed_texts(docs)
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return texts_with_repeats(keyed).mapInArrow(
        remove, f"doc_id {kind}, n_lines long, n_removed_lines long, n_removed_bytes long, text string")


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts, what goes, and the SHA-256 of the text that stays."""
    return remove_repeated_chunks(read_corpus(spark, data_dir)).withColumn(
        "kept_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)).drop("text")
