"""Read-side repair: the dashboard's view of the loaded review table.

Texts are stripped and the strings 'nan', 'None' and '' become null in the six
text columns; sentiment labels are title-cased; Price, Star_Rating and
Sentiment_Score are doubles. Every dashboard query starts from this view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.functions.text import WS_CLASS, blank_to_null, title_case
from coachlens.schema import METRICS

TEXT_COLUMNS = ["Route", "Bus_Name", "Bus_Type", "Name_of_passenger", "Review_Text", "Sentiment_Label"]


def read_side_repair(store: DataFrame) -> DataFrame:
    """One row per stored row, review_id kept, values repaired as the dashboard reads them."""
    return store.select(
        F.col("review_id").cast("bigint").alias("review_id"),
        F.col("operator"),
        blank_to_null("Route").alias("Route"),
        blank_to_null("Bus_Name").alias("Bus_Name"),
        blank_to_null("Bus_Type").alias("Bus_Type"),
        F.col("Price").cast("double").alias("Price"),
        *[F.col(m).cast("int").alias(m) for m in METRICS],
        blank_to_null("Name_of_passenger").alias("Name_of_passenger"),
        F.col("Date_of_Review").cast("date").alias("Date_of_Review"),
        F.col("Star_Rating").cast("double").alias("Star_Rating"),
        blank_to_null("Review_Text").alias("Review_Text"),
        F.col("Sentiment_Score").cast("double").alias("Sentiment_Score"),
        title_case(blank_to_null("Sentiment_Label")).alias("Sentiment_Label"),
    )


def _strip_sql(c: str) -> str:
    return (f"CASE WHEN regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') IN ('nan', 'None', '') "
            f"THEN NULL ELSE regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g') END")


# DuckDB text of the repaired view, used as the first CTE of the SQL checks.
REPAIRED_REVIEWS_CTE = (
    "R AS (SELECT CAST(review_id AS BIGINT) AS review_id, operator, "
    + ", ".join(f"{_strip_sql(c)} AS {c}" for c in ["Route", "Bus_Name", "Bus_Type"])
    + ", CAST(Price AS DOUBLE) AS Price, "
    + ", ".join(f"CAST({m} AS INTEGER) AS {m}" for m in METRICS)
    + f", {_strip_sql('Name_of_passenger')} AS Name_of_passenger"
    + ", CAST(Date_of_Review AS DATE) AS Date_of_Review, CAST(Star_Rating AS DOUBLE) AS Star_Rating"
    + f", {_strip_sql('Review_Text')} AS Review_Text"
    + ", CAST(Sentiment_Score AS DOUBLE) AS Sentiment_Score"
    + f", upper(left(({_strip_sql('Sentiment_Label')}), 1)) || lower(substr(({_strip_sql('Sentiment_Label')}), 2)) AS Sentiment_Label"
    + " FROM review_store)"
)

READ_SIDE_REPAIR_SQL = f"WITH {REPAIRED_REVIEWS_CTE} SELECT * FROM R"
