"""How routes, bus services and passengers develop over time.

A bus service is an operator, a route and a bus name. All jobs first sum up
reviews per day or month, so what is put in order afterwards is bounded by the
calendar, however many reviews one service has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachlens.operators.clean import UNKNOWN_PASSENGER
from coachlens.plans.dashboard import is_negative, repaired_reviews
from coachlens.plans.sqltext import over_repaired

SERVICE = ["operator", "Route", "Bus_Name"]
#: How much of the spread of a service's stars a change must explain to count (stars squared times reviews).
LEAST_GAIN = 15.0


def month_of(date: str = "Date_of_Review"):
    return F.date_format(date, "yyyy-MM")


def route_rating_trend(r: DataFrame) -> DataFrame:
    """Per operator, route and month: mean stars and share of negative reviews, beside those of the month before."""
    months = (r.where(F.col("Route").isNotNull() & F.col("Date_of_Review").isNotNull()).groupBy("operator", "Route", month_of().alias("month"))
              .agg(F.count(F.lit(1)).alias("reviews"), F.avg("Star_Rating").alias("avg_rating"), F.count_if(is_negative()).alias("negative_reviews"))
              .withColumn("negative_pct", F.col("negative_reviews") / F.col("reviews") * 100))
    earlier = Window.partitionBy("operator", "Route").orderBy("month")
    return months.select("*", F.lag("avg_rating").over(earlier).alias("previous_avg_rating"),
                         F.lag("negative_pct").over(earlier).alias("previous_negative_pct"))


ROUTE_RATING_TREND_SQL = over_repaired(
    "SELECT *, lag(avg_rating) OVER w AS previous_avg_rating, lag(negative_pct) OVER w AS previous_negative_pct FROM ("
    "SELECT operator, Route, strftime(Date_of_Review, '%Y-%m') AS month, count(*) AS reviews, avg(Star_Rating) AS avg_rating, "
    "count_if(coalesce(lower(Sentiment_Label) = 'negative', false)) AS negative_reviews, "
    "count_if(coalesce(lower(Sentiment_Label) = 'negative', false)) / count(*) * 100 AS negative_pct "
    "FROM R WHERE Route IS NOT NULL AND Date_of_Review IS NOT NULL GROUP BY 1, 2, 3) "
    "WINDOW w AS (PARTITION BY operator, Route ORDER BY month)")


def passenger_review_history(r: DataFrame) -> DataFrame:
    """Per named passenger: reviews, the buses and routes reviewed, and the mean stars given."""
    given = F.when(F.col("Star_Rating").between(1, 5), F.col("Star_Rating"))
    return (r.where(F.col("Name_of_passenger").isNotNull() & (F.col("Name_of_passenger") != UNKNOWN_PASSENGER)).groupBy("Name_of_passenger")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sort_array(F.collect_set("Bus_Name")).alias("buses"),
                 F.sort_array(F.collect_set("Route")).alias("routes"), F.avg(given).alias("avg_stars")))


PASSENGER_REVIEW_HISTORY_SQL = over_repaired(
    "SELECT Name_of_passenger, count(*) AS reviews, "
    "coalesce(list_sort(list(DISTINCT Bus_Name) FILTER (Bus_Name IS NOT NULL)), []) AS buses, "
    "coalesce(list_sort(list(DISTINCT Route) FILTER (Route IS NOT NULL)), []) AS routes, "
    "avg(CASE WHEN Star_Rating BETWEEN 1 AND 5 THEN Star_Rating END) AS avg_stars "
    "FROM R WHERE Name_of_passenger IS NOT NULL AND Name_of_passenger <> 'Unknown Passenger' GROUP BY 1")


def fare_at_review(r: DataFrame) -> DataFrame:
    """Each dated review with the last fare known for its bus service on that day, and the day the fare is from.

    A service's fare of a day is the lowest one among that day's reviews. A
    review without a fare thus gets the latest earlier one; null if there is none.
    """
    named = r.where(F.col("Route").isNotNull() & F.col("Bus_Name").isNotNull() & F.col("Date_of_Review").isNotNull())
    days = named.groupBy(*SERVICE, "Date_of_Review").agg(F.min("Price").alias("fare"))
    so_far = Window.partitionBy(*SERVICE).orderBy("Date_of_Review")
    known = F.last(F.when(F.col("fare").isNotNull(), F.struct("fare", F.col("Date_of_Review").alias("fare_date"))), ignorenulls=True)
    days = days.select(*SERVICE, "Date_of_Review", known.over(so_far).alias("known"))
    return (named.join(days, [*SERVICE, "Date_of_Review"])
            .select("review_id", *SERVICE, "Date_of_Review", "Price", "known.fare", "known.fare_date"))


FARE_AT_REVIEW_SQL = over_repaired(
    "SELECT v.review_id, v.operator, v.Route, v.Bus_Name, v.Date_of_Review, v.Price, f.fare, f.fare_date FROM "
    "(SELECT * FROM R WHERE Route IS NOT NULL AND Bus_Name IS NOT NULL AND Date_of_Review IS NOT NULL) v ASOF LEFT JOIN "
    "(SELECT operator, Route, Bus_Name, Date_of_Review AS fare_date, min(Price) AS fare FROM R WHERE Price IS NOT NULL GROUP BY 1, 2, 3, 4) f "
    "ON v.operator = f.operator AND v.Route = f.Route AND v.Bus_Name = f.Bus_Name AND v.Date_of_Review >= f.fare_date")


def lasting_changes(counts: np.ndarray, stars: np.ndarray, least_gain: float) -> list[int]:
    """Where a series of months splits into periods, in order: reviews and sum of stars are given per month.

    A period splits before the month that explains most of its spread, if that
    is enough, and both parts are treated alike.
    """
    n, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(stars))
    splits, open_ = [], [(0, len(counts))]
    while open_:
        low, high = open_.pop()
        if high - low > 1:
            at = np.arange(low + 1, high)
            before, after = n[at] - n[low], n[high] - n[at]
            shift = (total[at] - total[low]) / before - (total[high] - total[at]) / after
            gains = np.round(before * after / (before + after) * shift**2, 6)
            if gains.max() >= least_gain:
                split = int(at[gains.argmax()])
                splits.append(split)
                open_ += [(low, split), (split, high)]
    return sorted(splits)


def rating_change_months(r: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """The months in which a bus service's stars shifted for good, with the reviews and mean stars of the periods on both sides."""
    rated = r.where(F.col("Route").isNotNull() & F.col("Bus_Name").isNotNull() & F.col("Date_of_Review").isNotNull() & F.col("Star_Rating").between(1, 5))
    months = rated.groupBy(*SERVICE, month_of().alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum("Star_Rating").alias("stars"))
    services = months.groupBy(*SERVICE).agg(F.sort_array(F.collect_list(F.struct("month", "n", "stars"))).alias("months"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for i, series in enumerate(batch.column(3).to_pylist()):
                counts, stars = (np.array([m[c] for m in series]) for c in ("n", "stars"))
                splits = lasting_changes(counts, stars, least_gain)
                edges = [0, *splits, len(series)]
                periods = [(int(counts[a:b].sum()), float(stars[a:b].sum())) for a, b in zip(edges, edges[1:])]
                for at, (n, total), (n_after, total_after) in zip(splits, periods, periods[1:]):
                    owner.append(i)
                    rows.append((series[at]["month"], n, total / n, n_after, total_after / n_after))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
            at = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in range(3)), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=[*SERVICE, "month", "reviews_before", "avg_before", "reviews_after", "avg_after"])

    return services.mapInArrow(split, "operator string, Route string, Bus_Name string, month string, "
                                      "reviews_before long, avg_before double, reviews_after long, avg_after double")


def fare_periods(r: DataFrame) -> DataFrame:
    """From when to when each fare of a bus service held: runs of days with the same fare.

    A day's fare is the lowest one among its reviews. ``next_from`` is the first
    day known to have another fare; null for the latest period.
    """
    priced = r.where(F.col("Route").isNotNull() & F.col("Bus_Name").isNotNull() & F.col("Date_of_Review").isNotNull() & F.col("Price").isNotNull())
    days = priced.groupBy(*SERVICE, "Date_of_Review").agg(F.min("Price").alias("fare"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*SERVICE).orderBy("Date_of_Review")
    changed = F.coalesce(F.col("fare") != F.lag("fare").over(in_order), F.lit(False)).cast("int")
    periods = (days.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order)).groupBy(*SERVICE, "period")
               .agg(F.first("fare").alias("fare"), F.min("Date_of_Review").alias("first_day"), F.max("Date_of_Review").alias("last_day"), F.sum("n").alias("reviews")))
    return periods.withColumn("next_from", F.lead("first_day").over(Window.partitionBy(*SERVICE).orderBy("period"))).drop("period")


FARE_PERIODS_SQL = over_repaired(
    "SELECT operator, Route, Bus_Name, min(fare) AS fare, min(d) AS first_day, max(d) AS last_day, sum(n)::BIGINT AS reviews, "
    "lead(min(d)) OVER (PARTITION BY operator, Route, Bus_Name ORDER BY min(d)) AS next_from FROM ("
    "SELECT *, row_number() OVER (PARTITION BY operator, Route, Bus_Name ORDER BY d) "
    "- row_number() OVER (PARTITION BY operator, Route, Bus_Name, fare ORDER BY d) AS run FROM ("
    "SELECT operator, Route, Bus_Name, Date_of_Review AS d, min(Price) AS fare, count(*) AS n FROM R WHERE Route IS NOT NULL "
    "AND Bus_Name IS NOT NULL AND Date_of_Review IS NOT NULL AND Price IS NOT NULL GROUP BY 1, 2, 3, 4)) GROUP BY operator, Route, Bus_Name, fare, run")


def review_bursts(r: DataFrame, least_reviews: int = 5, least_rise: float = 3.0) -> DataFrame:
    """Unusually dense runs of reviews of one bus service, a sign of an incident or of reviews written to order.

    A run has no more than one day without a review between two with some. It
    counts if it has ``least_reviews`` and, per day, ``least_rise`` times as many
    reviews as the service has from its first to its last day.
    """
    dated = r.where(F.col("Route").isNotNull() & F.col("Bus_Name").isNotNull() & F.col("Date_of_Review").isNotNull())
    days = dated.groupBy(*SERVICE, "Date_of_Review").agg(F.count(F.lit(1)).alias("n"), F.sum("Star_Rating").alias("stars"), F.count("Star_Rating").alias("rated"))
    length = F.datediff("last_day", "first_day") + 1
    # 60 hours reach two days ahead, not three, also when clocks change.
    runs = (days.groupBy(*SERVICE, F.session_window(F.col("Date_of_Review").cast("timestamp"), "60 hours"))
            .agg(F.min("Date_of_Review").alias("first_day"), F.max("Date_of_Review").alias("last_day"), F.sum("n").alias("reviews"),
                 F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"))
            .select(*SERVICE, "first_day", "last_day", "reviews", "avg_rating", (F.col("reviews") / length).alias("per_day")))
    service = Window.partitionBy(*SERVICE)
    usual = F.sum("reviews").over(service) / (F.datediff(F.max("last_day").over(service), F.min("first_day").over(service)) + 1)
    return (runs.withColumn("usual_per_day", usual)
            .where((F.col("reviews") >= least_reviews) & (F.col("per_day") >= least_rise * F.col("usual_per_day"))))


def run_route_rating_trend(spark, data_dir):
    return route_rating_trend(repaired_reviews(spark, data_dir))


def run_passenger_review_history(spark, data_dir):
    return passenger_review_history(repaired_reviews(spark, data_dir))


def run_fare_at_review(spark, data_dir):
    return fare_at_review(repaired_reviews(spark, data_dir))


def run_rating_change_months(spark, data_dir):
    return rating_change_months(repaired_reviews(spark, data_dir))


def run_fare_periods(spark, data_dir):
    return fare_periods(repaired_reviews(spark, data_dir))


def run_review_bursts(spark, data_dir):
    return review_bursts(repaired_reviews(spark, data_dir))
