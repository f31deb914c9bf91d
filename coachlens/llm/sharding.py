"""Extendible hashing: documents are dealt to shards of at most a given number of text bytes.

Every document has a string of hash bits. The directory starts with one bucket.
Only buckets over the limit are split on their next bit, until each shard fits
or holds a single document. One grouped sum over ``STEP`` more bits settles all
splits within those bits, so a table needs one pass for each ``STEP`` bits.

The first 32 bits come from the document, the others from its row number. Equal
rows therefore part as soon as the bits of their content are used up, and even
a table of copies splits evenly.

Defined cases: a null text has 0 bytes; a document over the limit gets a shard
of its own; equal rows are separate documents; an empty table gives an empty
result; columns may have any names, as kept columns travel in one struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlens.llm.texts import checkpointed, read_corpus, written

SHARD_BYTES = 64 * 2**20
STEP = 10
MOST_BITS = 64


def hash_bits(content: Column, row: Column) -> Column:
    """64 characters 0 or 1: 32 from the content, then 32 from the row number."""
    return F.concat(*[F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(x), 32)), 32, "0") for x in (content, row)])


def split_buckets(cells: DataFrame, depth: int, deepest: int, limit: int) -> DataFrame:
    """The shard of each cell (a hash prefix of ``deepest`` bits): its shortest prefix that fits, else null.

    Only prefixes longer than ``depth`` are tried, or all of them at depth 0.
    A prefix has at most 2 ** ``STEP`` cells, so its window is small.
    """
    bucket = Window.partitionBy("shard")
    fits = (F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1) | F.lit(deepest == MOST_BITS)
    tried = (cells.withColumn("used", F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(deepest))))
             .withColumn("shard", F.expr("substring(cell, 1, used)"))
             .withColumn("shard_bytes", F.sum("cell_bytes").over(bucket))
             .withColumn("shard_docs", F.sum("cell_docs").over(bucket)))
    entry = F.struct("used", "shard", "shard_bytes", "shard_docs")
    return tried.groupBy("cell").agg(F.min(F.when(fits, entry)).alias("entry"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (doc_id by default), then n_bytes, shard (its hash bits), shard_bytes and shard_docs."""
    keep = keep or ["doc_id"]
    rows = written(docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"),
                               F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long").alias("n_bytes"),
                               hash_bits(F.struct(docs["doc_id"], docs["text"]),
                                         F.monotonically_increasing_id()).alias("bits")), "shard-rows")
    placed, still_open, depth = rows, rows.select("bits", "n_bytes"), 0
    entries = []
    while depth < MOST_BITS:
        deepest = min(depth + STEP, MOST_BITS)
        cell = F.substring("bits", 1, deepest)
        cells = still_open.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("cell_bytes"),
                                                           F.count("*").alias("cell_docs"))
        directory = checkpointed(split_buckets(cells, depth, deepest, limit))
        name = f"entry_{deepest}"
        placed = placed.join(directory.where("entry is not null").select(F.col("cell").alias(name + "_cell"),
                                                                         F.col("entry").alias(name)),
                             cell == F.col(name + "_cell"), "left")
        entries.append(F.col(name))
        over = directory.where("entry is null").select(F.col("cell").alias("over"))
        if over.isEmpty():
            break
        still_open = still_open.join(over, cell == F.col("over"), "left_semi")
        depth = deepest
    entry = F.coalesce(*entries)
    return placed.select("doc.*", "n_bytes", *[entry[c].alias(c) for c in ("shard", "shard_bytes", "shard_docs")])


def sharded_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their shard; columns of ``docs`` named like the new ones give way."""
    return assign_shards(docs, keep=[c for c in docs.columns if c not in ("n_bytes", "shard", "shard_bytes", "shard_docs")])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shards of the whole documents table."""
    return assign_shards(read_corpus(spark, data_dir))
