"""The search page: filter form, per-bus summary, ranking and paging.

``FilterSpec`` holds the form values; ``filtered_search`` applies every set
test as one conjunctive filter, which Catalyst pushes into the Parquet scan
where it can. The default price range comes from a scalar subquery over the
same table, evaluated once, so nothing is collected by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlens.functions.categories import BUS_CATEGORY_SQL_EXPR, bus_category, rating_band, round2_half_even
from coachlens.operators.ranking import top_k
from coachlens.plans.dashboard import repaired_reviews
from coachlens.plans.sqltext import over_repaired, ranked
from coachlens.schema import BUS_CATEGORIES, METRICS

PAGE_SIZE = 10


@dataclass
class FilterSpec:
    """Values of the search form. ``None`` price bounds mean the table's whole-number range."""
    route: str | None = None
    categories: list[str] = field(default_factory=lambda: list(BUS_CATEGORIES))
    price_min: float | None = None
    price_max: float | None = None
    min_stars: float = 3.0
    metric_min: dict[str, float] = field(default_factory=dict)
    name_like: str | None = None
    route_regex: str | None = None


def with_bus_category(r: DataFrame) -> DataFrame:
    return r.withColumn("Bus_Category", bus_category("Bus_Type"))


def filtered_search(r: DataFrame, spec: FilterSpec | None = None) -> DataFrame:
    """Repaired rows (plus Bus_Category) that pass every applied test of the form."""
    spec = spec or FilterSpec()
    rows = with_bus_category(r)
    tests = []
    if spec.route not in (None, "", "All Routes"):
        tests.append(F.col("Route") == F.lit(spec.route))
    if spec.categories:
        tests.append(F.col("Bus_Category").isin(list(spec.categories)))
    bounds = r.agg(F.struct(F.min("Price").cast("int").alias("lo"), F.max("Price").cast("int").alias("hi"))).scalar()
    lo = F.lit(spec.price_min) if spec.price_min is not None else bounds["lo"]
    hi = F.lit(spec.price_max) if spec.price_max is not None else bounds["hi"]
    tests.append(F.col("Price").between(lo, hi))
    tests.append(F.col("Star_Rating") >= F.lit(spec.min_stars))
    for metric, minimum in spec.metric_min.items():
        if minimum and minimum > 0:
            tests.append(F.col(metric) >= F.lit(minimum))
    if spec.name_like:
        tests.append(F.col("Bus_Name").like(spec.name_like))
    if spec.route_regex:
        tests.append(F.col("Route").rlike(spec.route_regex))
    for test in tests:
        rows = rows.where(test)
    return rows


def _search_rows_sql() -> str:
    return (f"SELECT *, {BUS_CATEGORY_SQL_EXPR} AS Bus_Category FROM R "
            "WHERE Price BETWEEN (SELECT CAST(trunc(min(Price)) AS INTEGER) FROM R) "
            "AND (SELECT CAST(trunc(max(Price)) AS INTEGER) FROM R) AND Star_Rating >= 3.0")


FILTERED_SEARCH_SQL = over_repaired(_search_rows_sql())


def search_bus_stats(rows: DataFrame) -> DataFrame:
    """Per bus name of the search result: reviews, mean stars, and whole-number means."""
    def whole(c):
        return F.rint(round2_half_even(F.avg(c))).cast("bigint").alias(c)

    return (rows.where(F.col("Bus_Name").isNotNull()).groupBy("Bus_Name")
            .agg(F.count(F.lit(1)).alias("Total_Reviews"),
                 round2_half_even(F.avg("Star_Rating")).alias("Star_Rating"),
                 whole("Price"), *[whole(m) for m in METRICS]))


def _whole_sql(c: str) -> str:
    return f"CAST(round_even(round_even(avg({c}) * 100, 0) / 100, 0) AS BIGINT) AS {c}"


SEARCH_BUS_STATS_SQL = over_repaired(
    "SELECT Bus_Name, count(*) AS Total_Reviews, round_even(avg(Star_Rating) * 100, 0) / 100 AS Star_Rating, "
    + ", ".join(_whole_sql(c) for c in ["Price", *METRICS])
    + f" FROM ({_search_rows_sql()}) WHERE Bus_Name IS NOT NULL GROUP BY Bus_Name")


def search_top_buses(rows: DataFrame, k: int = 20) -> DataFrame:
    """Buses of a search by mean stars then reviews; the first ten feed the comparison chart."""
    stats = search_bus_stats(rows)
    return top_k(stats, [F.desc_nulls_last("Star_Rating"), F.desc("Total_Reviews"), F.asc("Bus_Name")], k)


SEARCH_TOP_BUSES_SQL = over_repaired(ranked(
    "SELECT Bus_Name, count(*) AS Total_Reviews, round_even(avg(Star_Rating) * 100, 0) / 100 AS Star_Rating, "
    + ", ".join(_whole_sql(c) for c in ["Price", *METRICS])
    + f" FROM ({_search_rows_sql()}) WHERE Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "Star_Rating DESC NULLS LAST, Total_Reviews DESC, Bus_Name ASC", 20))

PAGE_COLUMNS = ["review_id", "Bus_Name", "Route", "Star_Rating", "Price", "Date_of_Review", "Review_Text"]


def search_review_page(rows: DataFrame, page: int = 1) -> DataFrame:
    """Reviews at positions (page-1)*10+1 .. page*10 of the best-stars-first order."""
    order = [F.desc_nulls_last("Star_Rating"), F.asc("review_id")]
    start = (page - 1) * PAGE_SIZE
    part = rows.select(*PAGE_COLUMNS).orderBy(*order).offset(start).limit(PAGE_SIZE)
    pos = (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("bigint")
    return part.select(pos.alias("position"), *PAGE_COLUMNS)


SEARCH_REVIEW_PAGE_SQL = over_repaired(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY Star_Rating DESC NULLS LAST, review_id ASC) AS BIGINT) AS position, "
    f"{', '.join(PAGE_COLUMNS)} FROM ({_search_rows_sql()})) WHERE position BETWEEN 1 AND 10")


def search_page_count(rows: DataFrame, page: int = 1) -> DataFrame:
    """Number of result pages and the range of reviews shown on ``page``."""
    n = F.col("total_rows")
    return (rows.agg(F.count(F.lit(1)).alias("total_rows"))
            .select(n,
                    F.greatest(F.lit(1), F.floor((n - 1) / PAGE_SIZE) + 1).cast("bigint").alias("pages"),
                    F.lit((page - 1) * PAGE_SIZE + 1).cast("bigint").alias("shown_from"),
                    F.least(F.lit(page * PAGE_SIZE), n).cast("bigint").alias("shown_to")))


SEARCH_PAGE_COUNT_SQL = over_repaired(
    "SELECT total_rows, CAST(greatest(1, floor((total_rows - 1) / 10) + 1) AS BIGINT) AS pages, "
    "CAST(1 AS BIGINT) AS shown_from, CAST(least(10, total_rows) AS BIGINT) AS shown_to "
    f"FROM (SELECT count(*) AS total_rows FROM ({_search_rows_sql()}))")


def bus_category_of_reviews(store: DataFrame) -> DataFrame:
    """Each review's bus category, from the bus type as stored."""
    return store.select(F.col("review_id").cast("bigint").alias("review_id"),
                        bus_category("Bus_Type").alias("Bus_Category"))


BUS_CATEGORY_OF_REVIEWS_SQL = f"SELECT CAST(review_id AS BIGINT) AS review_id, {BUS_CATEGORY_SQL_EXPR} AS Bus_Category FROM review_store"


def review_display(r: DataFrame) -> DataFrame:
    """Rating band and one line of the available rating counts per review."""
    parts = [F.when(F.col(m).isNotNull(),
                    F.concat(F.lit(m.replace("_", " ") + ": "), F.format_string("%.1f", F.col(m).cast("double"))))
             for m in METRICS]
    any_metric = F.greatest(*[F.col(m).isNotNull() for m in METRICS])
    text = F.when(any_metric, F.concat_ws(" | ", *parts)).otherwise(F.lit("No quality metrics available"))
    return r.select("review_id", rating_band("Star_Rating").alias("rating_band"), text.alias("metrics_text"))


REVIEW_DISPLAY_SQL = over_repaired(
    "SELECT review_id, CASE WHEN Star_Rating IS NULL THEN 'unknown' WHEN Star_Rating >= 4 THEN 'high' "
    "WHEN Star_Rating >= 3 THEN 'mid' ELSE 'low' END AS rating_band, "
    "CASE WHEN " + " AND ".join(f"{m} IS NULL" for m in METRICS) + " THEN 'No quality metrics available' ELSE concat_ws(' | ', "
    + ", ".join(f"CASE WHEN {m} IS NOT NULL THEN '{m.replace('_', ' ')}: ' || printf('%.1f', CAST({m} AS DOUBLE)) END" for m in METRICS)
    + ") END AS metrics_text FROM R")


def run_filtered_search(spark, data_dir):
    return filtered_search(repaired_reviews(spark, data_dir))


def run_search_bus_stats(spark, data_dir):
    return search_bus_stats(filtered_search(repaired_reviews(spark, data_dir)))


def run_search_top_buses(spark, data_dir):
    return search_top_buses(filtered_search(repaired_reviews(spark, data_dir)))


def run_search_review_page(spark, data_dir):
    return search_review_page(filtered_search(repaired_reviews(spark, data_dir)))


def run_search_page_count(spark, data_dir):
    return search_page_count(filtered_search(repaired_reviews(spark, data_dir)))


def run_bus_category_of_reviews(spark, data_dir):
    from coachlens.sources.tables import review_store
    return bus_category_of_reviews(review_store(spark, data_dir))


def run_review_display(spark, data_dir):
    return review_display(repaired_reviews(spark, data_dir))


def search_chart_buses(rows: DataFrame, k: int = 10) -> DataFrame:
    """The comparison chart's bars: the first k buses of the search ranking with their mean stars."""
    return search_top_buses(rows, k).select("rank", "Bus_Name", "Star_Rating")


SEARCH_CHART_BUSES_SQL = over_repaired(ranked(
    "SELECT Bus_Name, round_even(avg(Star_Rating) * 100, 0) / 100 AS Star_Rating, count(*) AS Total_Reviews "
    f"FROM ({_search_rows_sql()}) WHERE Bus_Name IS NOT NULL GROUP BY Bus_Name",
    "Star_Rating DESC NULLS LAST, Total_Reviews DESC, Bus_Name ASC", 10)).replace(
    "SELECT * FROM (SELECT CAST(row_number()", "SELECT rank, Bus_Name, Star_Rating FROM (SELECT CAST(row_number()", 1)


def run_search_chart_buses(spark, data_dir):
    return search_chart_buses(filtered_search(repaired_reviews(spark, data_dir)))
