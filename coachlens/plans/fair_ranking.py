"""Bus services ranked so that a handful of reviews neither lifts nor sinks one.

The mean stars of a service are drawn towards the mean of all reviews, the more
so the fewer reviews it has. How far is estimated from the reviews themselves:
the less services differ beyond the spread within each, the stronger the pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlens.plans.dashboard import repaired_reviews
from coachlens.plans.history import SERVICE
from coachlens.plans.sqltext import over_repaired


def star_spread(services: DataFrame) -> DataFrame:
    """One row: the mean of all reviews, the variance within services, and that between them (null where it can't be told)."""
    reviews, groups, stars = F.sum("reviews"), F.count(F.lit(1)), F.sum("stars")
    explained = F.sum(F.col("stars") * F.col("stars") / F.col("reviews"))
    within = F.try_divide(F.sum("squares") - explained, reviews - groups)
    between = F.try_divide(explained - F.try_divide(stars * stars, reviews), groups - 1)
    per_service = F.try_divide(reviews - F.try_divide(F.sum(F.col("reviews") * F.col("reviews")), reviews), groups - 1)
    return services.agg(F.try_divide(stars, reviews).alias("mean"), within.alias("within"),
                        F.greatest(F.try_divide(between - within, per_service), F.lit(0.0)).alias("between"))


def fair_operator_ranking(r: DataFrame) -> DataFrame:
    """Every rated bus service with its plain and its fair mean stars, and its rank on its route by the fair ones.

    Where the reviews can't tell services apart, all have the mean of all reviews.
    """
    rated = r.where(F.col("Route").isNotNull() & F.col("Bus_Name").isNotNull() & F.col("Star_Rating").between(1, 5))
    services = rated.groupBy(*SERVICE).agg(F.count(F.lit(1)).alias("reviews"), F.sum("Star_Rating").alias("stars"),
                                           F.sum(F.col("Star_Rating") * F.col("Star_Rating")).alias("squares"))
    overall = star_spread(services).select(F.struct("*")).scalar()
    own, spread = F.col("stars") / F.col("reviews"), F.col("reviews") * F.col("overall.between")
    weight = F.coalesce(F.try_divide(spread, spread + F.col("overall.within")), F.lit(0.0))
    fair = F.round(F.col("overall.mean") + weight * (own - F.col("overall.mean")), 6)
    best = Window.partitionBy("Route").orderBy(F.desc("fair_rating"), F.desc("reviews"), "operator", "Bus_Name")
    return (services.withColumn("overall", overall).select(*SERVICE, "reviews", own.alias("avg_rating"), fair.alias("fair_rating"))
            .withColumn("route_rank", F.row_number().over(best)))


FAIR_OPERATOR_RANKING_SQL = over_repaired(
    "SELECT *, row_number() OVER (PARTITION BY Route ORDER BY fair_rating DESC, reviews DESC, operator, Bus_Name) AS route_rank FROM ("
    "SELECT operator, Route, Bus_Name, n AS reviews, s / n AS avg_rating, "
    "round(m + coalesce(n * b / nullif(n * b + w, 0), 0) * (s / n - m), 6) AS fair_rating FROM ("
    "SELECT operator, Route, Bus_Name, count(*) AS n, sum(Star_Rating) AS s FROM R "
    "WHERE Route IS NOT NULL AND Bus_Name IS NOT NULL AND Star_Rating BETWEEN 1 AND 5 GROUP BY 1, 2, 3), ("
    "SELECT sum(s) / sum(n) AS m, (sum(q) - sum(s * s / n)) / nullif(sum(n) - count(*), 0) AS w, "
    "greatest(((sum(s * s / n) - sum(s) * sum(s) / sum(n)) / nullif(count(*) - 1, 0) - w) "
    "/ nullif((sum(n) - sum(n * n) / sum(n)) / nullif(count(*) - 1, 0), 0), 0) AS b FROM ("
    "SELECT count(*) AS n, sum(Star_Rating) AS s, sum(Star_Rating * Star_Rating) AS q FROM R "
    "WHERE Route IS NOT NULL AND Bus_Name IS NOT NULL AND Star_Rating BETWEEN 1 AND 5 GROUP BY operator, Route, Bus_Name)))")


def run_fair_operator_ranking(spark, data_dir):
    return fair_operator_ranking(repaired_reviews(spark, data_dir))
