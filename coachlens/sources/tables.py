"""Parquet table access with the fixed schemas of ``coachlens.schema``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coachlens.schema import TABLES
from coachlens.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` (``<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_store")


def reviews_for_operator(store: DataFrame, operator: str) -> DataFrame:
    """The data-source selector: the reviews of one operator, all columns unchanged.

    The review table carries the operator as a column, so selecting an
    operator is a filter that Parquet can push down (and prune partitions when
    the table is partitioned by operator).
    """
    from pyspark.sql import functions as F
    return store.where(F.col("operator") == F.lit(operator))


def bounded_scan(store: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` rows for a quick look; each task stops early, nothing is sorted."""
    return store.limit(n)


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for CPU-heavy row work on a narrow input.

    Only an input with fewer splits than the session's default parallelism is
    repartitioned (a few small files). A large table already has more splits
    than cores and passes through unchanged, so no shuffle is added at scale.
    Call it on a scan or a projection of one, before any shuffle.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < target
    except Exception:
        # Sessions without direct access to partitions (remote clients) keep the input as it is.
        return df
    return df.repartition(target) if narrow else df
