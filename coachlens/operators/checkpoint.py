"""The capture checkpoint: review rows appended route by route, resumable.

A restarted capture must never repeat a route. The processed routes are the
distinct route texts already in the checkpoint; new rows of those routes are
dropped with an anti join and the rest is appended.

Every append writes a folder of its own. Spark puts the ``_SUCCESS`` file there
after all others, and only folders that have it are read, so an append shows
all of its routes at once or, if it was cut off, none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coachlens.schema import RAW_COLUMNS, REVIEW_ROWS

CHECKPOINT_COLUMNS = ["operator", *RAW_COLUMNS, "captured_at"]


def complete_folders(spark: SparkSession, path: str, name: str = "*") -> list[str]:
    """The folders under ``path`` whose names match ``name`` and whose write was completed, by name."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the new content of the table at ``path`` and return it as read back.

    Each version has a folder of its own, and the last complete one is the
    table, so readers see the old content or the new one, never a mix.
    """
    version = f"{path}/{len(complete_folders(spark, path)):09d}-{uuid.uuid4().hex}"
    rows.write.parquet(version)
    return read_folders(spark, [version], rows.schema)


def read_checkpoint(spark: SparkSession, path: str, schema: StructType = REVIEW_ROWS) -> DataFrame:
    """The checkpoint rows at ``path``; an absent checkpoint holds no rows."""
    return read_folders(spark, complete_folders(spark, path), schema)


def unprocessed(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """New rows whose route text (exact, case and blanks matter) the checkpoint does not hold."""
    processed = existing.select("route").distinct()
    return new_rows.join(processed, "route", "left_anti")


def resume_capture_by_route(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Checkpoint content after a resumed capture: every existing row plus the unprocessed routes."""
    return existing.select(*CHECKPOINT_COLUMNS).unionByName(
        unprocessed(new_rows.select(*CHECKPOINT_COLUMNS), existing))


def append_new_routes(spark: SparkSession, new_rows: DataFrame, path: str) -> None:
    """Append the rows of routes not yet in the checkpoint at ``path``.

    The checkpoint keeps the columns of ``new_rows``, which must include ``route``.
    """
    existing = read_checkpoint(spark, path, new_rows.schema)
    unprocessed(new_rows, existing).write.parquet(f"{path}/{uuid.uuid4().hex}")


def append_streamed_routes(spark: SparkSession, batch: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Append a micro-batch of ``stream`` without the routes that others have put into the checkpoint.

    A route may come in several micro-batches, so the stream's own routes stay
    open. A micro-batch that is repeated after a failure adds nothing if its
    first write was completed.
    """
    if complete_folders(spark, path, f"{stream}-{batch_id}-*"):
        return
    own = set(complete_folders(spark, path, f"{stream}-*"))
    others = [f for f in complete_folders(spark, path) if f not in own]
    rows = unprocessed(batch, read_folders(spark, others, batch.schema))
    rows.write.parquet(f"{path}/{stream}-{batch_id}-{uuid.uuid4().hex}")
