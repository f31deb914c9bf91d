"""Scale-friendly estimates and similarity over the review table.

Distinct passengers per route use HyperLogLog++ sketches and fare
percentiles use mergeable quantile summaries; both combine partial results
from every task, so a hot route is summarised in pieces, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.operators.similarity import near_duplicate_reviews
from coachlens.plans.dashboard import repaired_reviews
from coachlens.sources.tables import spread

# Relative standard deviation of the distinct-count sketch (1%; the bound asked is 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_distinct_passengers_by_route(r: DataFrame) -> DataFrame:
    """Estimated distinct passenger names per route (exact text)."""
    return (r.where(F.col("Route").isNotNull()).groupBy("Route")
            .agg(F.approx_count_distinct("Name_of_passenger", DISTINCT_RSD).cast("double").alias("passengers_estimate")))


def approx_price_percentiles_by_route(r: DataFrame) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile fare of each route with a fare."""
    q = F.percentile_approx("Price", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (r.where(F.col("Route").isNotNull() & F.col("Price").isNotNull()).groupBy("Route")
            .agg(q.alias("q"))
            .select("Route", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p10", "p50", "p90"])]))


def run_approx_distinct_passengers_by_route(spark, data_dir):
    return approx_distinct_passengers_by_route(repaired_reviews(spark, data_dir))


def run_approx_price_percentiles_by_route(spark, data_dir):
    return approx_price_percentiles_by_route(repaired_reviews(spark, data_dir))


def run_near_duplicate_reviews(spark, data_dir):
    return near_duplicate_reviews(spread(repaired_reviews(spark, data_dir)))
