"""The named query catalogue of the dashboard's query page.

Each entry is a filter, an optional grouped aggregate with a HAVING test and
a top-k with deterministic ties (the group key or review_id ascending).
``run_named_query`` picks one by name and binds its parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.operators.ranking import top_k
from coachlens.operators.repair import read_side_repair
from coachlens.plans.dashboard import (repaired_reviews, is_negative, sentiment_counts, top_buses_by_reviews,
                                       top_routes_by_reviews)
from coachlens.plans.sqltext import over_repaired, ranked
from coachlens.sources.tables import review_store


def top_buses_by_metric(r: DataFrame, metric: str, min_reviews: int = 5, k: int = 10) -> DataFrame:
    """Bus names with the highest mean of one rating among those with enough reviews."""
    out = f"avg_{metric.lower()}"
    g = (r.where(F.col("Bus_Name").isNotNull() & F.col(metric).isNotNull())
         .groupBy("Bus_Name")
         .agg(F.avg(metric).alias(out), F.count(F.lit(1)).alias("reviews"))
         .where(F.col("reviews") >= min_reviews))
    return top_k(g, [F.desc(out), F.asc("Bus_Name")], k)


def top_buses_by_metric_sql(metric: str) -> str:
    out = f"avg_{metric.lower()}"
    return over_repaired(ranked(
        f"SELECT Bus_Name, avg({metric}) AS {out}, count(*) AS reviews FROM R "
        f"WHERE Bus_Name IS NOT NULL AND {metric} IS NOT NULL GROUP BY Bus_Name HAVING count(*) >= 5",
        f"{out} DESC, Bus_Name ASC", 10))


TOP_BUSES_PUNCTUALITY_SQL = top_buses_by_metric_sql("Punctuality")
TOP_BUSES_CLEANLINESS_SQL = top_buses_by_metric_sql("Cleanliness")
TOP_BUSES_SEAT_COMFORT_SQL = top_buses_by_metric_sql("Seat_comfort")
TOP_BUSES_AC_SQL = top_buses_by_metric_sql("AC")
TOP_BUSES_DRIVING_SQL = top_buses_by_metric_sql("Driving")

REVIEW_LIST = ["review_id", "Bus_Name", "Route", "Star_Rating", "Sentiment_Label", "Review_Text", "Date_of_Review"]


def latest_positive_reviews(r: DataFrame, k: int = 20) -> DataFrame:
    """Positive reviews, most stars first, newest first within a star value."""
    rows = r.where(F.col("Sentiment_Label") == "Positive").select(*REVIEW_LIST)
    return top_k(rows, [F.desc_nulls_last("Star_Rating"), F.desc_nulls_last("Date_of_Review"), F.asc("review_id")], k)


LATEST_POSITIVE_REVIEWS_SQL = over_repaired(ranked(
    f"SELECT {', '.join(REVIEW_LIST)} FROM R WHERE Sentiment_Label = 'Positive'",
    "Star_Rating DESC NULLS LAST, Date_of_Review DESC NULLS LAST, review_id ASC", 20))


def latest_negative_reviews(r: DataFrame, k: int = 20) -> DataFrame:
    """The newest negative reviews."""
    rows = r.where(is_negative()).select(*REVIEW_LIST)
    return top_k(rows, [F.desc_nulls_last("Date_of_Review"), F.asc("review_id")], k)


LATEST_NEGATIVE_REVIEWS_SQL = over_repaired(ranked(
    f"SELECT {', '.join(REVIEW_LIST)} FROM R WHERE lower(Sentiment_Label) = 'negative'",
    "Date_of_Review DESC NULLS LAST, review_id ASC", 20))


def top_rated_routes(r: DataFrame, min_reviews: int = 10, k: int = 10) -> DataFrame:
    """Routes with the highest mean stars among those with enough rated reviews."""
    g = (r.where(F.col("Route").isNotNull() & F.col("Star_Rating").isNotNull())
         .groupBy("Route").agg(F.avg("Star_Rating").alias("avg_rating"), F.count(F.lit(1)).alias("reviews"))
         .where(F.col("reviews") >= min_reviews))
    return top_k(g, [F.desc("avg_rating"), F.asc("Route")], k)


TOP_RATED_ROUTES_SQL = over_repaired(ranked(
    "SELECT Route, avg(Star_Rating) AS avg_rating, count(*) AS reviews FROM R "
    "WHERE Route IS NOT NULL AND Star_Rating IS NOT NULL GROUP BY Route HAVING count(*) >= 10",
    "avg_rating DESC, Route ASC", 10))


def cheapest_buses(r: DataFrame, min_reviews: int = 5, k: int = 10) -> DataFrame:
    """Bus names with the lowest mean fare among those with enough priced reviews."""
    g = (r.where(F.col("Bus_Name").isNotNull() & F.col("Price").isNotNull())
         .groupBy("Bus_Name").agg(F.avg("Price").alias("avg_price"), F.count(F.lit(1)).alias("reviews"))
         .where(F.col("reviews") >= min_reviews))
    return top_k(g, [F.asc("avg_price"), F.asc("Bus_Name")], k)


CHEAPEST_BUSES_SQL = over_repaired(ranked(
    "SELECT Bus_Name, avg(Price) AS avg_price, count(*) AS reviews FROM R "
    "WHERE Bus_Name IS NOT NULL AND Price IS NOT NULL GROUP BY Bus_Name HAVING count(*) >= 5",
    "avg_price ASC, Bus_Name ASC", 10))


def routes_most_negative(r: DataFrame, k: int = 10) -> DataFrame:
    """Routes with most negative reviews, with their total review count."""
    g = (r.where(F.col("Route").isNotNull()).groupBy("Route")
         .agg(F.count_if(is_negative()).alias("negative_count"), F.count(F.lit(1)).alias("total_reviews")))
    return top_k(g, [F.desc("negative_count"), F.asc("Route")], k)


ROUTES_MOST_NEGATIVE_SQL = over_repaired(ranked(
    "SELECT Route, count_if(lower(Sentiment_Label) = 'negative') AS negative_count, count(*) AS total_reviews "
    "FROM R WHERE Route IS NOT NULL GROUP BY Route",
    "negative_count DESC, Route ASC", 10))

TOP_STAR_LIST = ["review_id", "Bus_Name", "Route", "Star_Rating", "Review_Text", "Date_of_Review"]


def top_star_reviews(r: DataFrame, k: int = 20) -> DataFrame:
    """The highest-rated reviews, newest first within a star value."""
    rows = r.where(F.col("Star_Rating").isNotNull()).select(*TOP_STAR_LIST)
    return top_k(rows, [F.desc("Star_Rating"), F.desc_nulls_last("Date_of_Review"), F.asc("review_id")], k)


TOP_STAR_REVIEWS_SQL = over_repaired(ranked(
    f"SELECT {', '.join(TOP_STAR_LIST)} FROM R WHERE Star_Rating IS NOT NULL",
    "Star_Rating DESC, Date_of_Review DESC NULLS LAST, review_id ASC", 20))


def buses_most_five_star(r: DataFrame, k: int = 10) -> DataFrame:
    """Bus names with most five-star reviews, with their total reviews."""
    g = (r.where(F.col("Bus_Name").isNotNull()).groupBy("Bus_Name")
         .agg(F.count_if(F.col("Star_Rating") == 5).alias("five_star_count"),
              F.count(F.lit(1)).alias("total_reviews")))
    return top_k(g, [F.desc("five_star_count"), F.asc("Bus_Name")], k)


BUSES_MOST_FIVE_STAR_SQL = over_repaired(ranked(
    "SELECT Bus_Name, count_if(Star_Rating = 5) AS five_star_count, count(*) AS total_reviews "
    "FROM R WHERE Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "five_star_count DESC, Bus_Name ASC", 10))


def catalog() -> dict:
    """Query label -> function of (repaired reviews, **params)."""
    return {
        "Top 10 buses by number of reviews": top_buses_by_reviews,
        "Top 10 buses by punctuality": lambda r, min_reviews=5, k=10: top_buses_by_metric(r, "Punctuality", min_reviews, k),
        "Top 10 buses by cleanliness": lambda r, min_reviews=5, k=10: top_buses_by_metric(r, "Cleanliness", min_reviews, k),
        "Latest 20 positive reviews": latest_positive_reviews,
        "Latest 20 negative reviews": latest_negative_reviews,
        "Top rated routes": top_rated_routes,
        "Top 10 routes by number of reviews": top_routes_by_reviews,
        "Cheapest buses": cheapest_buses,
        "Top buses by seat comfort": lambda r, min_reviews=5, k=10: top_buses_by_metric(r, "Seat_comfort", min_reviews, k),
        "Top buses by AC": lambda r, min_reviews=5, k=10: top_buses_by_metric(r, "AC", min_reviews, k),
        "Routes with most negative reviews": routes_most_negative,
        "Sentiment distribution": sentiment_counts,
        "Top 20 reviews by star rating": top_star_reviews,
        "Buses with most 5-star reviews": buses_most_five_star,
        "Top buses by driving": lambda r, min_reviews=5, k=10: top_buses_by_metric(r, "Driving", min_reviews, k),
    }


def run_named_query(store: DataFrame, name: str, **params) -> DataFrame:
    """Run the catalogue query ``name`` over the repaired table with bound parameters."""
    queries = catalog()
    if name not in queries:
        raise KeyError(f"unknown query {name!r}; known: {sorted(queries)}")
    return queries[name](read_side_repair(store), **params)


def run_top_buses_punctuality(spark, data_dir):
    return top_buses_by_metric(repaired_reviews(spark, data_dir), "Punctuality")


def run_top_buses_cleanliness(spark, data_dir):
    return top_buses_by_metric(repaired_reviews(spark, data_dir), "Cleanliness")


def run_top_buses_seat_comfort(spark, data_dir):
    return top_buses_by_metric(repaired_reviews(spark, data_dir), "Seat_comfort")


def run_top_buses_ac(spark, data_dir):
    return top_buses_by_metric(repaired_reviews(spark, data_dir), "AC")


def run_top_buses_driving(spark, data_dir):
    return top_buses_by_metric(repaired_reviews(spark, data_dir), "Driving")


def run_latest_positive_reviews(spark, data_dir):
    return latest_positive_reviews(repaired_reviews(spark, data_dir))


def run_latest_negative_reviews(spark, data_dir):
    return latest_negative_reviews(repaired_reviews(spark, data_dir))


def run_top_rated_routes(spark, data_dir):
    return top_rated_routes(repaired_reviews(spark, data_dir))


def run_cheapest_buses(spark, data_dir):
    return cheapest_buses(repaired_reviews(spark, data_dir))


def run_routes_most_negative(spark, data_dir):
    return routes_most_negative(repaired_reviews(spark, data_dir))


def run_top_star_reviews(spark, data_dir):
    return top_star_reviews(repaired_reviews(spark, data_dir))


def run_buses_most_five_star(spark, data_dir):
    return buses_most_five_star(repaired_reviews(spark, data_dir))


def run_named_query_runner(spark, data_dir, name: str = "Top 10 buses by punctuality", **params):
    """The query page's default pick, run by name over the whole table."""
    return run_named_query(review_store(spark, data_dir), name, **params)
