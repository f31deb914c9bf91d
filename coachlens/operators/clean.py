"""Cleaning of checkpoint rows into the typed review table.

The order of steps is part of the result: missing-value tokens become null,
fares and dates are parsed, missing ratings become 0 and missing texts get
their fill-in words, exact repeats are dropped, sentiment is scored, and only
then are the texts stripped (so rows differing only by blanks both survive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.text import NUMBER, WS_CLASS, mdy_date, na_to_null, parse_price, truncated_int, ustrip
from coachlens.operators.ids import with_contiguous_ids
from coachlens.operators.sentiment import score_reviews
from coachlens.schema import METRICS, NA_TOKENS, RAW_METRICS, STORE_COLUMNS

UNKNOWN_PASSENGER = "Unknown Passenger"
NO_REVIEW = "No Review Provided"
STRIPPED = ["Route", "Bus_Name", "Bus_Type", "Name_of_passenger", "Review_Text"]


def _nulled(rows: DataFrame) -> DataFrame:
    """Step 1: cells a pandas CSV read would make missing become null."""
    cols = ["operator", "route", "bus_name", "bus_type", "price", *RAW_METRICS,
            "name_of_passenger", "date_of_review", "star_rating", "review_text"]
    return rows.select(*[na_to_null(c).alias(c) for c in cols])


def cleaning_fill_report(rows: DataFrame) -> DataFrame:
    """Missing rating cells per column before and after the zero fill (repeats counted)."""
    nulled = _nulled(rows)
    stats = nulled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_METRICS])
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("missing_before"),
                        F.lit(0).cast("bigint").alias("missing_after")) for c in RAW_METRICS]
    return stats.select(F.inline(F.array(*entries)))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Steps 1 to 5: null tokens, fares, dates, zero-filled ratings and text fill-ins."""
    n = _nulled(rows)
    return n.select(
        "operator",
        F.col("route").alias("Route"),
        F.col("bus_name").alias("Bus_Name"),
        F.col("bus_type").alias("Bus_Type"),
        parse_price("price").alias("Price"),
        *[F.when(F.col(raw).isNull(), F.lit(0)).otherwise(truncated_int(raw)).alias(m)
          for raw, m in zip(RAW_METRICS, METRICS)],
        F.coalesce("name_of_passenger", F.lit(UNKNOWN_PASSENGER)).alias("Name_of_passenger"),
        mdy_date("date_of_review").alias("Date_of_Review"),
        truncated_int("star_rating").alias("Star_Rating"),
        F.coalesce("review_text", F.lit(NO_REVIEW)).alias("Review_Text"),
    )


def clean_reviews(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Typed, de-duplicated, scored and stripped review rows with review_id 1..N.

    De-duplication keeps one row per exact combination; Spark combines copies
    inside each task before the shuffle, so a heavily repeated row costs one
    row per task. Ids are assigned after the rows are saved to the checkpoint
    folder (see ``with_contiguous_ids``).
    """
    deduped = typed_rows(rows).dropDuplicates()
    scored = score_reviews(deduped, lexicon)
    stripped = scored.select(*[ustrip(c).alias(c) if c in STRIPPED else F.col(c) for c in scored.columns])
    return with_contiguous_ids(stripped).select(*STORE_COLUMNS)


def na_sql(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in ["", *NA_TOKENS])
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _int_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{NUMBER}') THEN try_cast(trunc(CAST({c} AS DOUBLE)) AS INTEGER) END")


PRICE_SQL = _int_sql(_strip_sql("replace(replace(price, '₹', ''), ',', '')"))
DATE_SQL = "CAST(try_strptime(date_of_review, '%m-%d-%Y') AS DATE)"

_RAW_17 = ["operator", "route", "bus_name", "bus_type", "price", *RAW_METRICS,
           "name_of_passenger", "date_of_review", "star_rating", "review_text"]

# DuckDB text of the cleaned rows without review_id (the id order is left open).
CLEAN_ROWS_SQL = (
    "WITH n AS (SELECT " + ", ".join(f"{na_sql(c)} AS {c}" for c in _RAW_17) + " FROM review_rows), "
    "t AS (SELECT DISTINCT operator, route AS Route, bus_name AS Bus_Name, bus_type AS Bus_Type, "
    + PRICE_SQL + " AS Price, "
    + ", ".join(f"CASE WHEN {raw} IS NULL THEN 0 ELSE {_int_sql(raw)} END AS {m}" for raw, m in zip(RAW_METRICS, METRICS))
    + ", coalesce(name_of_passenger, 'Unknown Passenger') AS Name_of_passenger, "
    + DATE_SQL + " AS Date_of_Review, " + _int_sql("star_rating") + " AS Star_Rating, coalesce(review_text, 'No Review Provided') AS Review_Text FROM n), "
    "s AS (SELECT t.*, (SELECT coalesce(sum(l.valence), 0) FROM unnest(regexp_extract_all(lower(Review_Text), '[a-z'']+')) AS u(tok) "
    "JOIN lexicon l ON l.token = u.tok AND l.kind = 'word') AS v FROM t) "
    "SELECT operator, " + _strip_sql("Route") + " AS Route, " + _strip_sql("Bus_Name") + " AS Bus_Name, "
    + _strip_sql("Bus_Type") + " AS Bus_Type, Price, " + ", ".join(METRICS) + ", "
    + _strip_sql("Name_of_passenger") + " AS Name_of_passenger, Date_of_Review, Star_Rating, "
    + _strip_sql("Review_Text") + " AS Review_Text, round(v / sqrt(v * v + 15), 4) AS Sentiment_Score, "
    "CASE WHEN round(v / sqrt(v * v + 15), 4) >= 0.05 THEN 'Positive' WHEN round(v / sqrt(v * v + 15), 4) <= -0.05 "
    "THEN 'Negative' ELSE 'Neutral' END AS Sentiment_Label FROM s")

CLEANING_FILL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count_if(({na_sql(c)}) IS NULL) AS missing_before, CAST(0 AS BIGINT) AS missing_after "
    "FROM review_rows" for c in RAW_METRICS)
