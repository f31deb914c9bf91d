"""One table of review totals that dashboards read instead of scanning all reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.operators.checkpoint import replace_table
from coachlens.plans.dashboard import is_negative, repaired_reviews
from coachlens.plans.sqltext import over_repaired
from coachlens.session import new_work_path

GROUPS = ["operator", "Route", "month"]


def dashboard_totals(r: DataFrame) -> DataFrame:
    """Totals for every combination of operator, route and month, alone and combined; grouped_by names the columns used.

    Reviews are first summed up per operator, route, month and bus. Only these
    sums are repeated for the eight groupings, so the reviews cross the network once.
    """
    per_bus = (r.withColumn("month", F.date_format("Date_of_Review", "yyyy-MM")).groupBy(*GROUPS, "Bus_Name")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("Star_Rating").alias("stars"), F.count("Star_Rating").alias("rated"),
                    F.sum("Price").alias("fares"), F.count("Price").alias("priced"), F.count_if(is_negative()).alias("negative")))
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS])
    return (per_bus.cube(*GROUPS)
            .agg(used.alias("grouped_by"), F.sum("n").alias("reviews"), (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_rating"),
                 F.countDistinct("Bus_Name").alias("buses"), (F.sum("fares") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_price"),
                 F.sum("negative").alias("negative_reviews"))
            .where("reviews > 0")
            .select("grouped_by", *GROUPS, "reviews", "avg_rating", "buses", "avg_price", "negative_reviews"))


DASHBOARD_TOTALS_SQL = over_repaired(
    "SELECT concat_ws(',', CASE WHEN grouping(operator) = 0 THEN 'operator' END, CASE WHEN grouping(Route) = 0 THEN 'Route' END, "
    "CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by, operator, Route, month, count(*) AS reviews, avg(Star_Rating) AS avg_rating, "
    "count(DISTINCT Bus_Name) AS buses, avg(Price) AS avg_price, count(*) FILTER (lower(Sentiment_Label) = 'negative') AS negative_reviews "
    "FROM (SELECT *, strftime(Date_of_Review, '%Y-%m') AS month FROM R) GROUP BY CUBE (operator, Route, month)")


def refresh_dashboard_totals(spark: SparkSession, r: DataFrame, path: str) -> DataFrame:
    """Replace the totals table at ``path`` as a whole and return it."""
    return replace_table(spark, dashboard_totals(r), path)


def run_dashboard_totals(spark, data_dir):
    return refresh_dashboard_totals(spark, repaired_reviews(spark, data_dir), new_work_path(spark, "dashboard_totals"))
