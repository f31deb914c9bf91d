import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coachlens.plans import streams
from coachlens.sources.tables import read_table
from coachlens.streaming import jobs
from tests.compare import assert_same_rows

CASES = [
    (streams.run_stream_monthly_reviews, streams.STREAM_MONTHLY_REVIEWS_SQL),
    (streams.run_stream_capture_daily_counts, streams.STREAM_CAPTURE_DAILY_COUNTS_SQL),
    (streams.run_stream_route_sentiment_counts, streams.STREAM_ROUTE_SENTIMENT_COUNTS_SQL),
    (streams.run_stream_review_rows_to_store, streams.STREAM_REVIEW_ROWS_TO_STORE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def _capture_order_slices(src_dir, parts):
    """The checkpoint table cut into slices in capture-time order."""
    table = pq.read_table(os.path.join(src_dir, "review_rows.parquet")).sort_by("captured_at")
    step = (table.num_rows + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)]


def _arrive(folder, slices, first):
    """Write slices as new files, each newer than the last, as a capture would."""
    for i, piece in enumerate(slices, start=first):
        path = os.path.join(folder, f"rows-{i:03d}.parquet")
        pq.write_table(piece, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("build,keys", [
    (jobs.monthly_counts, ["operator", "month"]),
    (jobs.daily_capture_counts, ["operator", "day"]),
    (jobs.store_rows, jobs.ROW_KEY),
])
def test_stop_and_restart_neither_loses_nor_doubles(spark, odd_dir, build, keys):
    slices = _capture_order_slices(odd_dir, 6)
    src = tempfile.mkdtemp(prefix="coachlens-stream-src-")
    work = tempfile.mkdtemp(prefix="coachlens-stream-work-")
    _arrive(src, slices[:3], 0)
    agg = build(jobs.checkpoint_row_stream(spark, src, "*.parquet", files_per_batch=1))
    jobs.run_update_stream(agg, keys, work).awaitTermination()
    _arrive(src, slices[3:], 3)
    agg = build(jobs.checkpoint_row_stream(spark, src, "*.parquet", files_per_batch=1))
    jobs.run_update_stream(agg, keys, work).awaitTermination()
    # a third start finds nothing new and must not change the table
    agg = build(jobs.checkpoint_row_stream(spark, src, "*.parquet", files_per_batch=1))
    jobs.run_update_stream(agg, keys, work).awaitTermination()
    got = jobs.current_table(spark, work, keys, agg.schema)
    expected = build(read_table(spark, odd_dir, "review_rows"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_route_sentiment_stream_labels_empty_text_neutral(spark, small_dir):
    words = jobs.word_valences(read_table(spark, small_dir, "lexicon"))
    rows = spark.createDataFrame([("OP", " R ", "")], "operator string, route string, review_text string")
    out = jobs.route_sentiment_counts(rows, words).collect()
    assert [(r.route, r.label, r.rows) for r in out] == [("R", "Neutral", 1)]


def test_streamed_routes_enter_the_checkpoint_whole_and_once(spark, odd_dir):
    from coachlens.operators.checkpoint import append_new_routes, read_checkpoint
    from coachlens.schema import REVIEW_ROWS
    slices = _capture_order_slices(odd_dir, 4)
    src = tempfile.mkdtemp(prefix="coachlens-stream-src-")
    work = tempfile.mkdtemp(prefix="coachlens-stream-work-")
    target = os.path.join(work, "checkpoint-table")
    rows = read_table(spark, odd_dir, "review_rows").select(*REVIEW_ROWS.names)
    known = F.col("route") == rows.agg(F.min("route")).first()[0]
    append_new_routes(spark, rows.where(known).limit(1), target)
    _arrive(src, slices[:2], 0)
    jobs.stream_routes_into_checkpoint(jobs.checkpoint_row_stream(spark, src, "*.parquet", 1), target, work).awaitTermination()
    _arrive(src, slices[2:], 2)
    jobs.stream_routes_into_checkpoint(jobs.checkpoint_row_stream(spark, src, "*.parquet", 1), target, work).awaitTermination()
    got = read_checkpoint(spark, target, REVIEW_ROWS)
    # The route that was there before stays as it was; all rows of the others arrive, whichever file they came in.
    assert got.where(known).count() == 1
    assert got.where(~known).exceptAll(rows.where(~known)).isEmpty() and rows.where(~known).exceptAll(got).isEmpty()


def test_a_write_that_was_cut_off_stays_invisible(spark, odd_dir, tmp_path):
    from coachlens.operators.checkpoint import append_new_routes, read_checkpoint
    from coachlens.schema import REVIEW_ROWS
    rows = read_table(spark, odd_dir, "review_rows").select(*REVIEW_ROWS.names)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        append_new_routes(spark, rows.limit(5), str(tmp_path))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert list(tmp_path.glob("*/*.parquet")) and read_checkpoint(spark, str(tmp_path)).isEmpty()
    append_new_routes(spark, rows, str(tmp_path))
    assert read_checkpoint(spark, str(tmp_path)).count() == rows.count()


def test_merging_twice_changes_nothing(spark, odd_dir, tmp_path):
    from coachlens.operators.store import upsert_review_store
    stored = read_table(spark, odd_dir, "review_store")
    source = stored.limit(50).withColumn("Star_Rating", F.lit(3))
    once = upsert_review_store(spark, stored, source, str(tmp_path))
    twice = upsert_review_store(spark, stored, source, str(tmp_path))
    assert once.count() and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_daily_counts_take_rows_thirty_days_late(spark):
    import datetime as dt

    import pyarrow as pa

    from coachlens.schema import RAW_COLUMNS, REVIEW_ROWS

    # Made-up checkpoint rows: the second file arrives later but was captured 30 days earlier.
    def rows(ts):
        cols = {"operator": ["OP"], **{c: ["x"] for c in RAW_COLUMNS},
                "captured_at": pa.array([ts], type=pa.timestamp("us", tz="UTC"))}
        return pa.table(cols)

    src = tempfile.mkdtemp(prefix="coachlens-stream-late-")
    work = tempfile.mkdtemp(prefix="coachlens-stream-work-")
    first = dt.datetime(2025, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
    _arrive(src, [rows(first)], 0)
    query = jobs.run_update_stream(jobs.daily_capture_counts(jobs.checkpoint_row_stream(spark, src, "*.parquet", 1)),
                                   ["operator", "day"], work)
    query.awaitTermination()
    _arrive(src, [rows(first - dt.timedelta(days=30))], 1)
    query = jobs.run_update_stream(jobs.daily_capture_counts(jobs.checkpoint_row_stream(spark, src, "*.parquet", 1)),
                                   ["operator", "day"], work)
    query.awaitTermination()
    schema = jobs.daily_capture_counts(spark.createDataFrame([], REVIEW_ROWS)).schema
    got = sorted((str(r.day), r.rows) for r in jobs.current_table(spark, work, ["operator", "day"], schema).collect())
    assert got == [("2025-12-01", 1), ("2025-12-31", 1)]
