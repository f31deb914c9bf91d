"""Streaming views of the capture checkpoint that survive stops and restarts.

Checkpoint rows are read as a file stream with an explicit schema. Each job
is a stateful streaming aggregation in update mode: Spark keeps the running
totals in its state store and, per micro-batch, emits the keys that changed
with their new totals. ``foreachBatch`` writes those rows to a folder named by
the batch id, overwriting it if the batch is replayed after a failure, so the
output is exactly-once. The table's current content is, for every key, the
row of the latest batch that touched it.

Late rows need no special care: their key's totals simply change again. No job
uses a watermark, so files may arrive in any order and no row is ever dropped.
The state is one row per key (operator and month or day, route and label, or
distinct checkpoint row).
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.functions.text import mdy_date, ustrip
from coachlens.operators.checkpoint import append_streamed_routes
from coachlens.operators.sentiment import label, lexicon_entries, lexicon_sum, literal_lookup
from coachlens.schema import RAW_COLUMNS, REVIEW_ROWS

ROW_KEY = ["operator", *RAW_COLUMNS]


def table_row_stream(spark: SparkSession, path: str) -> DataFrame:
    """Checkpoint rows of the Parquet table at ``path``, be it a single file or a folder of part files."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return checkpoint_row_stream(spark, path)
    return checkpoint_row_stream(spark, location.getParent().toString(), location.getName())


def checkpoint_row_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                          files_per_batch: int = 1000) -> DataFrame:
    """Checkpoint rows of the Parquet files in ``source_dir`` as a stream, oldest file first."""
    return (spark.readStream.schema(REVIEW_ROWS)
            .option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Rows per operator and month of the review date (null month for unreadable dates)."""
    month = F.date_format(mdy_date("date_of_review"), "yyyy-MM")
    return rows.groupBy("operator", month.alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def daily_capture_counts(rows: DataFrame) -> DataFrame:
    """Rows per operator and UTC capture day, with the first and last capture time."""
    return (rows.groupBy("operator", utc_day(F.col("captured_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("captured_at").alias("first_capture"),
                 F.max("captured_at").alias("last_capture")))


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def route_sentiment_counts(rows: DataFrame, words: dict[str, float]) -> DataFrame:
    """Rows per stripped route and lexicon label of the review text as written."""
    total = lexicon_sum("review_text", literal_lookup(words))
    score = F.round(total / F.sqrt(total * total + F.lit(15.0)), 4)
    return (rows.select(ustrip("route").alias("route"), label(F.when(F.col("review_text").isNotNull(), score)).alias("label"))
            .groupBy("route", "label").agg(F.count(F.lit(1)).alias("rows")))


def store_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct checkpoint row (captured_at ignored): first capture time and copies."""
    return (rows.groupBy(*ROW_KEY)
            .agg(F.min("captured_at").alias("first_captured_at"), F.count(F.lit(1)).alias("copies")))


def word_valences(lexicon: DataFrame) -> dict[str, float]:
    """The lexicon's word valences, to place in a streaming plan."""
    return lexicon_entries(lexicon, "word")


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a store.

    The review-store stream keeps one state row per distinct checkpoint row,
    which outgrows executor memory with the default in-memory store.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def run_update_stream(agg: DataFrame, keys: list[str], work_dir: str, available_now: bool = True):
    """Start ``agg`` in update mode writing one folder per micro-batch under ``work_dir``."""
    sink = f"{work_dir}/batches"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, work_dir: str, keys: list[str], schema) -> DataFrame:
    """For every key, the row of the latest micro-batch that emitted it."""
    try:
        batches = spark.read.parquet(f"{work_dir}/batches")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stream_to_table(spark: SparkSession, agg: DataFrame, keys: list[str], work_dir: str) -> DataFrame:
    """Run ``agg`` over everything available now, then return the current table."""
    query = run_update_stream(agg, keys, work_dir)
    query.awaitTermination()
    return current_table(spark, work_dir, keys, agg.schema)


def stream_routes_into_checkpoint(rows: DataFrame, checkpoint_path: str, work_dir: str, available_now: bool = True):
    """Append streamed review rows to the capture checkpoint, skipping routes that others have put there.

    All rows of a route are kept, however many micro-batches they come in.
    ``work_dir`` names the stream: started again with it, the stream goes on
    where it stopped and neither repeats nor loses a row.
    """
    spark = rows.sparkSession
    stream = f"stream-{hashlib.md5(work_dir.encode()).hexdigest()}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_streamed_routes(spark, batch, checkpoint_path, stream, batch_id)

    writer = (rows.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
