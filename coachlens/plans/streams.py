"""Streaming jobs over the checkpoint table of ``data_dir``, run to the end of the input.

Each run streams the review_rows table with its own state and output folder
under the shared folder; a second run over the same folder would resume.
"""

from __future__ import annotations

from coachlens.functions.text import WS_CLASS
from coachlens.session import new_work_path, table_path
from coachlens.sources.tables import read_table
from coachlens.streaming import jobs


def run_stream_monthly_reviews(spark, data_dir):
    rows = jobs.table_row_stream(spark, table_path(data_dir, "review_rows"))
    return jobs.stream_to_table(spark, jobs.monthly_counts(rows), ["operator", "month"],
                                new_work_path(spark, "stream_monthly_reviews"))


def run_stream_capture_daily_counts(spark, data_dir):
    rows = jobs.table_row_stream(spark, table_path(data_dir, "review_rows"))
    return jobs.stream_to_table(spark, jobs.daily_capture_counts(rows), ["operator", "day"],
                                new_work_path(spark, "stream_capture_daily_counts"))


def run_stream_route_sentiment_counts(spark, data_dir):
    words = jobs.word_valences(read_table(spark, data_dir, "lexicon"))
    rows = jobs.table_row_stream(spark, table_path(data_dir, "review_rows"))
    return jobs.stream_to_table(spark, jobs.route_sentiment_counts(rows, words), ["route", "label"],
                                new_work_path(spark, "stream_route_sentiment_counts"))


def run_stream_review_rows_to_store(spark, data_dir):
    """Stream the checkpoint into the de-duplicated store, then write the store as one table."""
    jobs.use_disk_backed_state(spark)
    work = new_work_path(spark, "stream_review_store")
    rows = jobs.table_row_stream(spark, table_path(data_dir, "review_rows"))
    jobs.stream_to_table(spark, jobs.store_rows(rows), jobs.ROW_KEY, work).write.parquet(f"{work}/store")
    return spark.read.parquet(f"{work}/store")


_KEY_SQL = ", ".join(jobs.ROW_KEY)


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"

STREAM_MONTHLY_REVIEWS_SQL = (
    "SELECT operator, strftime(try_strptime(date_of_review, '%m-%d-%Y'), '%Y-%m') AS month, count(*) AS rows "
    "FROM review_rows GROUP BY 1, 2")

STREAM_CAPTURE_DAILY_COUNTS_SQL = (
    "SELECT operator, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(*) AS rows, "
    "timezone('UTC', min(captured_at)) AS first_capture, timezone('UTC', max(captured_at)) AS last_capture "
    "FROM review_rows GROUP BY 1, 2")

STREAM_ROUTE_SENTIMENT_COUNTS_SQL = (
    "SELECT route, CASE WHEN sc >= 0.05 THEN 'Positive' WHEN sc <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS label, "
    "count(*) AS rows FROM (SELECT " + _strip_sql("route") + " AS route, round(s / sqrt(s * s + 15), 4) AS sc FROM ("
    "SELECT route, (SELECT coalesce(sum(l.valence), 0) FROM unnest(regexp_extract_all(lower(review_text), '[a-z'']+')) "
    "AS u(tok) JOIN lexicon l ON l.token = u.tok AND l.kind = 'word') AS s FROM review_rows)) GROUP BY 1, 2")

STREAM_REVIEW_ROWS_TO_STORE_SQL = (
    f"SELECT {_KEY_SQL}, timezone('UTC', min(captured_at)) AS first_captured_at, count(*) AS copies "
    f"FROM review_rows GROUP BY {_KEY_SQL}")
