"""Contiguous row ids (1..N) that depend on the rows alone.

The rows are sorted by a hash of all columns (then by the columns), which Spark
does by range partitioning. So the same rows always get the same ids, whatever
the number of partitions. They are then written to the checkpoint folder with
``monotonically_increasing_id``, whose upper bits are the partition index and
whose lower 33 bits count rows inside the partition. The saved rows no longer
depend on task order, so a lost executor cannot renumber them. Counting the
rows of each partition gives a table with one row per partition; its running
sum is each partition's first id, and that small table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlens.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def with_contiguous_ids(df: DataFrame, id_col: str = "review_id") -> DataFrame:
    """``df`` with ``id_col`` = 1..N as its first column in the order of the rows' hashes."""
    shared_dir(df.sparkSession)
    staged = df.orderBy(F.xxhash64(*df.columns), *df.columns).withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("__mid"), 33)
    sizes = staged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__start"))
    numbered = staged.join(F.broadcast(offsets), part == F.col("__part"))
    ident = (F.col("__start") + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")
    return numbered.select(ident.alias(id_col), *df.columns)
