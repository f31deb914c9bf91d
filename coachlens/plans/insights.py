"""Route, operator and rating insights and the recommendation lists.

Top-k sets (most-reviewed buses, the busiest route) are computed first and
joined back to the reviews. Their size is fixed by k, so the join broadcasts
them without any size guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlens.operators.ranking import top_k, top_k_per_group
from coachlens.plans.dashboard import repaired_reviews, is_negative, top_buses_by_reviews, top_routes_by_reviews
from coachlens.plans.sqltext import over_repaired, ranked
from coachlens.schema import METRICS



def ranking_order():
    """Mean stars descending (null last), then reviews descending, then name."""
    return [F.desc_nulls_last("avg_rating"), F.desc("reviews"), F.asc("Bus_Name")]

RANKING_ORDER_SQL = "avg_rating DESC NULLS LAST, reviews DESC, Bus_Name ASC"


def _operator_stats(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.avg("Star_Rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("Price").alias("avg_price"))


def _route_rows(r: DataFrame, route: str | None) -> DataFrame:
    """Rows of one route; without a route, the busiest route (a one-row broadcast join)."""
    named = r.where(F.col("Bus_Name").isNotNull())
    if route is not None:
        return named.where(F.col("Route") == F.lit(route))
    busiest = top_routes_by_reviews(r, 1).select("Route")
    return named.join(F.broadcast(busiest), "Route")


def route_operator_ranking(r: DataFrame, route: str | None = None, k: int = 10) -> DataFrame:
    """Bus services of one route by mean stars, then reviews; rank 1 is the best operator."""
    stats = _operator_stats(_route_rows(r, route), "Bus_Name")
    return top_k(stats, ranking_order(), k)


def _default_route_sql() -> str:
    return ("(SELECT Route FROM R WHERE Route IS NOT NULL GROUP BY Route "
            "ORDER BY count(*) DESC, Route ASC LIMIT 1)")


ROUTE_OPERATOR_RANKING_SQL = over_repaired(ranked(
    "SELECT Bus_Name, avg(Star_Rating) AS avg_rating, count(*) AS reviews, avg(Price) AS avg_price FROM R "
    f"WHERE Bus_Name IS NOT NULL AND Route = {_default_route_sql()} GROUP BY Bus_Name",
    RANKING_ORDER_SQL, 10))


def all_routes_operator_ranking(r: DataFrame, k: int = 10) -> DataFrame:
    """The top k bus services of every route at once."""
    stats = _operator_stats(r.where(F.col("Route").isNotNull() & F.col("Bus_Name").isNotNull()), "Route", "Bus_Name")
    ranked_rows = top_k_per_group(stats, ["Route"], ranking_order(), k)
    return ranked_rows.select("Route", "rank", "Bus_Name", "avg_rating", "reviews", "avg_price")


ALL_ROUTES_OPERATOR_RANKING_SQL = over_repaired(
    "SELECT Route, rank, Bus_Name, avg_rating, reviews, avg_price FROM ("
    f"SELECT *, CAST(row_number() OVER (PARTITION BY Route ORDER BY {RANKING_ORDER_SQL}) AS INTEGER) AS rank FROM ("
    "SELECT Route, Bus_Name, avg(Star_Rating) AS avg_rating, count(*) AS reviews, avg(Price) AS avg_price FROM R "
    "WHERE Route IS NOT NULL AND Bus_Name IS NOT NULL GROUP BY Route, Bus_Name)) WHERE rank <= 10")


def route_mean_operator_price(r: DataFrame, route: str | None = None) -> DataFrame:
    """Unweighted mean of the listed operators' mean fares on one route."""
    stats = _operator_stats(_route_rows(r, route), "Route", "Bus_Name")
    listed = top_k(stats, ranking_order(), 10, rank=None)
    # The busiest route is named even if none of its buses is.
    route_col = F.lit(route) if route is not None else top_routes_by_reviews(r, 1).select("Route").scalar()
    return listed.agg(F.avg("avg_price").alias("mean_operator_price")).select(route_col.alias("route"), "mean_operator_price")


ROUTE_MEAN_OPERATOR_PRICE_SQL = over_repaired(
    f"SELECT {_default_route_sql()} AS route, avg(avg_price) AS mean_operator_price FROM ("
    "SELECT Bus_Name, avg(Star_Rating) AS avg_rating, count(*) AS reviews, avg(Price) AS avg_price FROM R "
    f"WHERE Bus_Name IS NOT NULL AND Route = {_default_route_sql()} GROUP BY Bus_Name "
    f"ORDER BY {RANKING_ORDER_SQL} LIMIT 10)")


def top_operator_sentiment_mix(r: DataFrame, k: int = 10) -> DataFrame:
    """Sentiment label counts of the k most-reviewed bus names."""
    top = top_buses_by_reviews(r, k).select("Bus_Name")
    return (r.where(F.col("Sentiment_Label").isNotNull())
            .join(F.broadcast(top), "Bus_Name")
            .groupBy("Bus_Name", "Sentiment_Label").agg(F.count(F.lit(1)).alias("count_reviews")))


def _top_names_sql(k: int) -> str:
    return (f"(SELECT Bus_Name FROM R WHERE Bus_Name IS NOT NULL GROUP BY Bus_Name "
            f"ORDER BY count(*) DESC, Bus_Name ASC LIMIT {k})")


TOP_OPERATOR_SENTIMENT_MIX_SQL = over_repaired(
    "SELECT Bus_Name, Sentiment_Label, count(*) AS count_reviews FROM R "
    f"WHERE Sentiment_Label IS NOT NULL AND Bus_Name IN {_top_names_sql(10)} GROUP BY 1, 2")


def metric_means(r: DataFrame) -> DataFrame:
    """Mean of each rating over all reviews, from weakest to strongest."""
    wide = r.agg(*[F.avg(m).alias(m) for m in METRICS])
    long = wide.unpivot([], METRICS, "Metric", "Average_Rating").where(F.col("Average_Rating").isNotNull())
    order = [F.asc("Average_Rating"), F.asc("Metric")]
    return long.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("rank", "Metric", "Average_Rating")


_METRIC_LONG_SQL = " UNION ALL ".join(f"SELECT '{m}' AS Metric, avg({m}) AS Average_Rating FROM R" for m in METRICS)

METRIC_MEANS_SQL = over_repaired(ranked(
    f"SELECT * FROM ({_METRIC_LONG_SQL}) WHERE Average_Rating IS NOT NULL", "Average_Rating ASC, Metric ASC", None))


def metric_strengths_weaknesses(r: DataFrame) -> DataFrame:
    """Each rating marked weak (below the median of the rating means) or strong."""
    means = metric_means(r)
    median = F.percentile(F.col("Average_Rating"), F.lit(0.5)).over(Window.partitionBy())
    return (means.withColumn("median", median)
            .withColumn("strength", F.when(F.col("Average_Rating") < F.col("median"), "weak").otherwise("strong"))
            .select("Metric", "Average_Rating", "median", "strength"))


METRIC_STRENGTHS_WEAKNESSES_SQL = over_repaired(
    "SELECT Metric, Average_Rating, median, CASE WHEN Average_Rating < median THEN 'weak' ELSE 'strong' END AS strength "
    f"FROM (SELECT *, median(Average_Rating) OVER () AS median FROM ({_METRIC_LONG_SQL}) WHERE Average_Rating IS NOT NULL)")


def top_strengths(r: DataFrame, k: int = 3) -> DataFrame:
    """The first k strong ratings in ascending order of their mean, as the insight panel lists them."""
    strong = metric_strengths_weaknesses(r).where(F.col("strength") == "strong").select("Metric", "Average_Rating")
    return top_k(strong, [F.asc("Average_Rating"), F.asc("Metric")], k)


TOP_STRENGTHS_SQL = over_repaired(ranked(
    "SELECT Metric, Average_Rating FROM (SELECT *, median(Average_Rating) OVER () AS median FROM "
    f"({_METRIC_LONG_SQL}) WHERE Average_Rating IS NOT NULL) WHERE Average_Rating >= median",
    "Average_Rating ASC, Metric ASC", 3))


def top5_operator_metrics(r: DataFrame, k: int = 5) -> DataFrame:
    """Rating means of the k most-reviewed bus names."""
    top = top_buses_by_reviews(r, k).select("Bus_Name")
    return (r.join(F.broadcast(top), "Bus_Name").groupBy("Bus_Name")
            .agg(*[F.avg(m).alias(f"avg_{m}") for m in METRICS]))


TOP5_OPERATOR_METRICS_SQL = over_repaired(
    "SELECT Bus_Name, " + ", ".join(f"avg({m}) AS avg_{m}" for m in METRICS)
    + f" FROM R WHERE Bus_Name IN {_top_names_sql(5)} GROUP BY Bus_Name")


def _most_negative(r: DataFrame, key: str) -> DataFrame:
    g = (r.where(F.col(key).isNotNull() & is_negative()).groupBy(key)
         .agg(F.count(F.lit(1)).alias("neg_count")))
    return top_k(g, [F.desc("neg_count"), F.asc(key)], 1, rank=None)


def bus_most_negative(r: DataFrame) -> DataFrame:
    """The bus name with most negative reviews (full name)."""
    return _most_negative(r, "Bus_Name")


def route_most_negative(r: DataFrame) -> DataFrame:
    """The route with most negative reviews."""
    return _most_negative(r, "Route")


def _most_negative_sql(key: str) -> str:
    return over_repaired(
        f"SELECT {key}, count(*) AS neg_count FROM R WHERE {key} IS NOT NULL AND lower(Sentiment_Label) = 'negative' "
        f"GROUP BY {key} ORDER BY neg_count DESC, {key} ASC LIMIT 1")


BUS_MOST_NEGATIVE_SQL = _most_negative_sql("Bus_Name")
ROUTE_MOST_NEGATIVE_SQL = _most_negative_sql("Route")


def budget_picks(r: DataFrame, k: int = 5) -> DataFrame:
    """Cheapest buses on average among reviews with at least 3.5 stars (a bus without price first)."""
    g = (r.where((F.col("Star_Rating") >= 3.5) & F.col("Bus_Name").isNotNull()).groupBy("Bus_Name")
         .agg(F.avg("Star_Rating").alias("avg_rating"), F.avg("Price").alias("avg_price")))
    return top_k(g, [F.asc_nulls_first("avg_price"), F.desc("avg_rating"), F.asc("Bus_Name")], k)


BUDGET_PICKS_SQL = over_repaired(ranked(
    "SELECT Bus_Name, avg(Star_Rating) AS avg_rating, avg(Price) AS avg_price FROM R "
    "WHERE Star_Rating >= 3.5 AND Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "avg_price ASC NULLS FIRST, avg_rating DESC, Bus_Name ASC", 5))


def comfort_picks(r: DataFrame, k: int = 5) -> DataFrame:
    """Best seat comfort among reviews with seat-comfort and AC counts of at least four."""
    g = (r.where((F.col("Seat_comfort") >= 4) & (F.col("AC") >= 4) & F.col("Bus_Name").isNotNull())
         .groupBy("Bus_Name")
         .agg(F.avg("Seat_comfort").alias("avg_seat_comfort"), F.avg("AC").alias("avg_AC"),
              F.avg("Star_Rating").alias("avg_rating")))
    return top_k(g, [F.desc("avg_seat_comfort"), F.desc_nulls_last("avg_rating"), F.asc("Bus_Name")], k)


COMFORT_PICKS_SQL = over_repaired(ranked(
    "SELECT Bus_Name, avg(Seat_comfort) AS avg_seat_comfort, avg(AC) AS avg_AC, avg(Star_Rating) AS avg_rating "
    "FROM R WHERE Seat_comfort >= 4 AND AC >= 4 AND Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "avg_seat_comfort DESC, avg_rating DESC NULLS LAST, Bus_Name ASC", 5))


def reliability_picks(r: DataFrame, k: int = 5) -> DataFrame:
    """Highest punctuality among reviews with a punctuality count of at least four."""
    g = (r.where((F.col("Punctuality") >= 4) & F.col("Bus_Name").isNotNull()).groupBy("Bus_Name")
         .agg(F.avg("Punctuality").alias("avg_punctuality"), F.avg("Star_Rating").alias("avg_rating"),
              F.count(F.lit(1)).alias("reviews_count")))
    return top_k(g, [F.desc("avg_punctuality"), F.desc("reviews_count"), F.asc("Bus_Name")], k)


RELIABILITY_PICKS_SQL = over_repaired(ranked(
    "SELECT Bus_Name, avg(Punctuality) AS avg_punctuality, avg(Star_Rating) AS avg_rating, count(*) AS reviews_count "
    "FROM R WHERE Punctuality >= 4 AND Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "avg_punctuality DESC, reviews_count DESC, Bus_Name ASC", 5))


def operator_comparison(r: DataFrame) -> DataFrame:
    """Headline numbers and negative share per operator, side by side."""
    return (r.groupBy("operator").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("Star_Rating").alias("avg_rating"),
        F.countDistinct("Route").alias("routes"),
        F.countDistinct("Bus_Name").alias("buses"),
        F.avg("Price").alias("avg_price"),
        F.count_if(is_negative()).alias("negative_reviews"))
        .withColumn("negative_pct", F.col("negative_reviews").cast("double") / F.col("total_reviews") * F.lit(100.0)))


OPERATOR_COMPARISON_SQL = over_repaired(
    "SELECT operator, count(*) AS total_reviews, avg(Star_Rating) AS avg_rating, count(DISTINCT Route) AS routes, "
    "count(DISTINCT Bus_Name) AS buses, avg(Price) AS avg_price, count_if(lower(Sentiment_Label) = 'negative') AS negative_reviews, "
    "count_if(lower(Sentiment_Label) = 'negative') / count(*) * 100 AS negative_pct FROM R GROUP BY operator")


def monthly_sentiment_trend(r: DataFrame) -> DataFrame:
    """Per operator and month: reviews, mean score, positive and negative reviews."""
    return (r.where(F.col("Date_of_Review").isNotNull())
            .groupBy("operator", F.date_format("Date_of_Review", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("Sentiment_Score").alias("avg_score"),
                 F.count_if(F.lower("Sentiment_Label") == "positive").alias("positive_reviews"),
                 F.count_if(is_negative()).alias("negative_reviews")))


MONTHLY_SENTIMENT_TREND_SQL = over_repaired(
    "SELECT operator, strftime(Date_of_Review, '%Y-%m') AS month, count(*) AS reviews, avg(Sentiment_Score) AS avg_score, "
    "count_if(lower(Sentiment_Label) = 'positive') AS positive_reviews, count_if(lower(Sentiment_Label) = 'negative') AS negative_reviews "
    "FROM R WHERE Date_of_Review IS NOT NULL GROUP BY 1, 2")


def run_route_operator_ranking(spark, data_dir):
    return route_operator_ranking(repaired_reviews(spark, data_dir))


def run_all_routes_operator_ranking(spark, data_dir):
    return all_routes_operator_ranking(repaired_reviews(spark, data_dir))


def run_route_mean_operator_price(spark, data_dir):
    return route_mean_operator_price(repaired_reviews(spark, data_dir))


def run_top_operator_sentiment_mix(spark, data_dir):
    return top_operator_sentiment_mix(repaired_reviews(spark, data_dir))


def run_metric_means(spark, data_dir):
    return metric_means(repaired_reviews(spark, data_dir))


def run_metric_strengths_weaknesses(spark, data_dir):
    return metric_strengths_weaknesses(repaired_reviews(spark, data_dir))


def run_top_strengths(spark, data_dir):
    return top_strengths(repaired_reviews(spark, data_dir))


def run_top5_operator_metrics(spark, data_dir):
    return top5_operator_metrics(repaired_reviews(spark, data_dir))


def run_bus_most_negative(spark, data_dir):
    return bus_most_negative(repaired_reviews(spark, data_dir))


def run_route_most_negative(spark, data_dir):
    return route_most_negative(repaired_reviews(spark, data_dir))


def run_budget_picks(spark, data_dir):
    return budget_picks(repaired_reviews(spark, data_dir))


def run_comfort_picks(spark, data_dir):
    return comfort_picks(repaired_reviews(spark, data_dir))


def run_reliability_picks(spark, data_dir):
    return reliability_picks(repaired_reviews(spark, data_dir))


def run_operator_comparison(spark, data_dir):
    return operator_comparison(repaired_reviews(spark, data_dir))


def run_monthly_sentiment_trend(spark, data_dir):
    return monthly_sentiment_trend(repaired_reviews(spark, data_dir))


def route_best_operator(r: DataFrame, route: str | None = None) -> DataFrame:
    """The first operator of the route ranking (the busiest route by default)."""
    return route_operator_ranking(r, route, k=1).select("Bus_Name", "avg_rating", "reviews", "avg_price")


ROUTE_BEST_OPERATOR_SQL = over_repaired(
    "SELECT Bus_Name, avg(Star_Rating) AS avg_rating, count(*) AS reviews, avg(Price) AS avg_price FROM R "
    f"WHERE Bus_Name IS NOT NULL AND Route = {_default_route_sql()} GROUP BY Bus_Name "
    f"ORDER BY {RANKING_ORDER_SQL} LIMIT 1")


def metric_means_wide(r: DataFrame) -> DataFrame:
    """One row: the mean of each of the eight ratings over all reviews."""
    return r.agg(*[F.avg(m).alias(f"avg_{m}") for m in METRICS])


METRIC_MEANS_WIDE_SQL = over_repaired("SELECT " + ", ".join(f"avg({m}) AS avg_{m}" for m in METRICS) + " FROM R")

# The four ratings the operator comparison chart shows.
COMPARED_METRICS = ["Punctuality", "Cleanliness", "Seat_comfort", "AC"]


def top5_metric_comparison(r: DataFrame) -> DataFrame:
    """The comparison chart's input: four rating means of the five most-reviewed bus names, long form."""
    wide = top5_operator_metrics(r).select("Bus_Name", *[F.col(f"avg_{m}").alias(m) for m in COMPARED_METRICS])
    return wide.unpivot(["Bus_Name"], COMPARED_METRICS, "Metric", "Average_Rating")


TOP5_METRIC_COMPARISON_SQL = over_repaired(" UNION ALL ".join(
    f"SELECT Bus_Name, '{m}' AS Metric, avg({m}) AS Average_Rating FROM R WHERE Bus_Name IN {_top_names_sql(5)} "
    "GROUP BY Bus_Name" for m in COMPARED_METRICS))


def run_route_best_operator(spark, data_dir):
    return route_best_operator(repaired_reviews(spark, data_dir))


def run_metric_means_wide(spark, data_dir):
    return metric_means_wide(repaired_reviews(spark, data_dir))


def run_top5_metric_comparison(spark, data_dir):
    return top5_metric_comparison(repaired_reviews(spark, data_dir))
