"""Headline numbers and distributions of the dashboard's home page and footer.

All of them are one scan of the repaired review table with a grouped or global
aggregate. Spark plans partial aggregation in every task before the shuffle,
so a hot route or bus name costs one row per task, not one row per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.operators.ranking import share, top_k
from coachlens.operators.repair import read_side_repair
from coachlens.plans.sqltext import over_repaired, ranked
from coachlens.schema import METRICS
from coachlens.sources.tables import review_store


def repaired_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored review table of ``data_dir`` as the dashboard reads it."""
    return read_side_repair(review_store(spark, data_dir))


def is_negative(label="Sentiment_Label"):
    return F.lower(F.col(label)) == "negative"


def overview_kpis(r: DataFrame) -> DataFrame:
    """Total reviews, mean stars, distinct routes and buses, mean fare."""
    return r.agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("Star_Rating").alias("avg_rating"),
        F.countDistinct("Route").alias("routes"),
        F.countDistinct("Bus_Name").alias("buses"),
        F.avg("Price").alias("avg_price"),
    )


OVERVIEW_KPIS_SQL = over_repaired(
    "SELECT count(*) AS total_reviews, avg(Star_Rating) AS avg_rating, count(DISTINCT Route) AS routes, "
    "count(DISTINCT Bus_Name) AS buses, avg(Price) AS avg_price FROM R")


def star_distribution(r: DataFrame) -> DataFrame:
    """Reviews per star value (0 = not parsed is a value of its own)."""
    return (r.where(F.col("Star_Rating").isNotNull())
            .groupBy(F.col("Star_Rating").cast("int").alias("Star_Rating"))
            .agg(F.count(F.lit(1)).alias("review_count")))


STAR_DISTRIBUTION_SQL = over_repaired(
    "SELECT CAST(Star_Rating AS INTEGER) AS Star_Rating, count(*) AS review_count FROM R "
    "WHERE Star_Rating IS NOT NULL GROUP BY 1")


def star_share(r: DataFrame) -> DataFrame:
    """Each star value's percent of all rated reviews."""
    return share(star_distribution(r), "review_count")


STAR_SHARE_SQL = over_repaired(
    "SELECT Star_Rating, review_count, review_count / sum(review_count) OVER () * 100 AS percentage FROM ("
    "SELECT CAST(Star_Rating AS INTEGER) AS Star_Rating, count(*) AS review_count FROM R "
    "WHERE Star_Rating IS NOT NULL GROUP BY 1)")


def monthly_reviews(r: DataFrame) -> DataFrame:
    """Reviews per calendar month (yyyy-MM) of the review date."""
    return (r.where(F.col("Date_of_Review").isNotNull())
            .groupBy(F.date_format("Date_of_Review", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("review_count")))


MONTHLY_REVIEWS_SQL = over_repaired(
    "SELECT strftime(Date_of_Review, '%Y-%m') AS month, count(*) AS review_count FROM R "
    "WHERE Date_of_Review IS NOT NULL GROUP BY 1")


def peak_month(r: DataFrame) -> DataFrame:
    """The month with most reviews, the earliest on ties."""
    return top_k(monthly_reviews(r), [F.desc("review_count"), F.asc("month")], 1, rank=None)


PEAK_MONTH_SQL = over_repaired(
    "SELECT strftime(Date_of_Review, '%Y-%m') AS month, count(*) AS review_count FROM R "
    "WHERE Date_of_Review IS NOT NULL GROUP BY 1 ORDER BY review_count DESC, month ASC LIMIT 1")


def top_buses_by_reviews(r: DataFrame, k: int = 10) -> DataFrame:
    """The k bus names with most reviews, ties by name."""
    g = r.where(F.col("Bus_Name").isNotNull()).groupBy("Bus_Name").agg(F.count(F.lit(1)).alias("total_reviews"))
    return top_k(g, [F.desc("total_reviews"), F.asc("Bus_Name")], k)


TOP_BUSES_BY_REVIEWS_SQL = over_repaired(ranked(
    "SELECT Bus_Name, count(*) AS total_reviews FROM R WHERE Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "total_reviews DESC, Bus_Name ASC", 10))


def top_routes_by_reviews(r: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with most reviews, ties by route; rank 1 is the default route of the insights."""
    g = r.where(F.col("Route").isNotNull()).groupBy("Route").agg(F.count(F.lit(1)).alias("total_reviews"))
    return top_k(g, [F.desc("total_reviews"), F.asc("Route")], k)


TOP_ROUTES_BY_REVIEWS_SQL = over_repaired(ranked(
    "SELECT Route, count(*) AS total_reviews FROM R WHERE Route IS NOT NULL GROUP BY Route",
    "total_reviews DESC, Route ASC", 10))


def table_stats(r: DataFrame) -> DataFrame:
    """Footer numbers: records, distinct routes and buses, first and last review date."""
    return r.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("Route").alias("routes"),
        F.countDistinct("Bus_Name").alias("buses"),
        F.date_format(F.min("Date_of_Review"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("Date_of_Review"), "yyyy-MM-dd").alias("last_date"),
    )


TABLE_STATS_SQL = over_repaired(
    "SELECT count(*) AS total_records, count(DISTINCT Route) AS routes, count(DISTINCT Bus_Name) AS buses, "
    "strftime(min(Date_of_Review), '%Y-%m-%d') AS first_date, strftime(max(Date_of_Review), '%Y-%m-%d') AS last_date FROM R")


def filter_bounds(r: DataFrame, cap: int = 500) -> DataFrame:
    """Ranges of the search form: whole-number price range and per-rating slider maximum."""
    return r.agg(
        F.min("Price").cast("int").alias("price_min"),
        F.max("Price").cast("int").alias("price_max"),
        *[F.least(F.lit(cap), F.max(m)).cast("int").alias(f"max_{m.lower()}") for m in METRICS],
    )


FILTER_BOUNDS_SQL = over_repaired(
    "SELECT CAST(trunc(min(Price)) AS INTEGER) AS price_min, CAST(trunc(max(Price)) AS INTEGER) AS price_max, "
    + ", ".join(f"CAST(least(500, max({m})) AS INTEGER) AS max_{m.lower()}" for m in METRICS) + " FROM R")


def route_list(r: DataFrame) -> DataFrame:
    """Distinct routes offered by the search form."""
    return r.where(F.col("Route").isNotNull()).select("Route").distinct()


ROUTE_LIST_SQL = over_repaired("SELECT DISTINCT Route FROM R WHERE Route IS NOT NULL")


def sentiment_counts(r: DataFrame) -> DataFrame:
    """Reviews per (repaired) sentiment label."""
    return (r.where(F.col("Sentiment_Label").isNotNull())
            .groupBy("Sentiment_Label").agg(F.count(F.lit(1)).alias("cnt")))


SENTIMENT_COUNTS_SQL = over_repaired(
    "SELECT Sentiment_Label, count(*) AS cnt FROM R WHERE Sentiment_Label IS NOT NULL GROUP BY 1")


def sentiment_share(r: DataFrame) -> DataFrame:
    """Reviews per sentiment label with their percent share."""
    return share(sentiment_counts(r), "cnt")


SENTIMENT_SHARE_SQL = over_repaired(
    "SELECT Sentiment_Label, cnt, cnt / sum(cnt) OVER () * 100 AS percentage FROM ("
    "SELECT Sentiment_Label, count(*) AS cnt FROM R WHERE Sentiment_Label IS NOT NULL GROUP BY 1)")


def negative_share(r: DataFrame) -> DataFrame:
    """Negative reviews, all reviews and the negative percent (0 for an empty table)."""
    agg = r.agg(F.count_if(is_negative()).alias("negative_reviews"), F.count(F.lit(1)).alias("total_reviews"))
    pct = F.when(F.col("total_reviews") > 0,
                 F.col("negative_reviews").cast("double") / F.col("total_reviews") * F.lit(100.0)
                 ).otherwise(F.lit(0.0))
    return agg.withColumn("negative_pct", pct)


NEGATIVE_SHARE_SQL = over_repaired(
    "SELECT negative_reviews, total_reviews, CASE WHEN total_reviews > 0 THEN negative_reviews / total_reviews * 100 "
    "ELSE 0.0 END AS negative_pct FROM (SELECT count_if(lower(Sentiment_Label) = 'negative') AS negative_reviews, "
    "count(*) AS total_reviews FROM R)")


def run_overview_kpis(spark, data_dir):
    return overview_kpis(repaired_reviews(spark, data_dir))


def run_star_distribution(spark, data_dir):
    return star_distribution(repaired_reviews(spark, data_dir))


def run_star_share(spark, data_dir):
    return star_share(repaired_reviews(spark, data_dir))


def run_monthly_reviews(spark, data_dir):
    return monthly_reviews(repaired_reviews(spark, data_dir))


def run_peak_month(spark, data_dir):
    return peak_month(repaired_reviews(spark, data_dir))


def run_top_buses_by_reviews(spark, data_dir):
    return top_buses_by_reviews(repaired_reviews(spark, data_dir))


def run_top_routes_by_reviews(spark, data_dir):
    return top_routes_by_reviews(repaired_reviews(spark, data_dir))


def run_table_stats(spark, data_dir):
    return table_stats(repaired_reviews(spark, data_dir))


def run_filter_bounds(spark, data_dir):
    return filter_bounds(repaired_reviews(spark, data_dir))


def run_route_list(spark, data_dir):
    return route_list(repaired_reviews(spark, data_dir))


def run_sentiment_counts(spark, data_dir):
    return sentiment_counts(repaired_reviews(spark, data_dir))


def run_sentiment_share(spark, data_dir):
    return sentiment_share(repaired_reviews(spark, data_dir))


def run_negative_share(spark, data_dir):
    return negative_share(repaired_reviews(spark, data_dir))


def run_read_side_repair(spark, data_dir):
    """The repaired view every dashboard query starts from."""
    return repaired_reviews(spark, data_dir)
