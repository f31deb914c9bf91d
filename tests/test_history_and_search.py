import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coachlens.operators.checkpoint import complete_folders, read_folders
from coachlens.plans import fair_ranking, history, insights, text_search, totals
from coachlens.plans.dashboard import repaired_reviews
from tests.compare import assert_same_rows

CASES = [
    (history.run_route_rating_trend, history.ROUTE_RATING_TREND_SQL),
    (history.run_passenger_review_history, history.PASSENGER_REVIEW_HISTORY_SQL),
    (history.run_fare_at_review, history.FARE_AT_REVIEW_SQL),
    (history.run_fare_periods, history.FARE_PERIODS_SQL),
    (fair_ranking.run_fair_operator_ranking, fair_ranking.FAIR_OPERATOR_RANKING_SQL),
    (text_search.run_review_text_search, text_search.REVIEW_TEXT_SEARCH_SQL),
    (totals.run_dashboard_totals, totals.DASHBOARD_TOTALS_SQL),
    (insights.run_route_mean_operator_price, insights.ROUTE_MEAN_OPERATOR_PRICE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(run(spark, d), d, sql)


@pytest.mark.parametrize("least_gain", [1.0, 15.0])
def test_rating_changes_are_those_of_every_split_tried(spark, small_dir, least_gain):
    r = repaired_reviews(spark, small_dir)
    # Made-up services: one that turns bad, recovers and turns bad again, one that never changes.
    stars = [5] * 10 + [1] * 8 + [4] * 9 + [2] * 12
    made = [("OP", "A to B", "turns", f"2024-{1 + i // 4:02d}-{1 + i % 4:02d}", float(s)) for i, s in enumerate(stars)]
    made += [("OP", "A to B", "steady", f"2024-{1 + i // 4:02d}-05", 3.0) for i in range(40)] + [("OP", None, "x", "2024-01-01", 5.0)]
    columns = ["operator", "Route", "Bus_Name", "Date_of_Review", "Star_Rating"]
    rows = r.select(*columns).union(spark.createDataFrame(made, columns).withColumn("Date_of_Review", F.to_date("Date_of_Review")))

    def periods(months):
        """Splits by plain means over the months' lists of stars."""
        best = None
        for i in range(1, len(months)):
            a, b = sum((s for _, s in months[:i]), []), sum((s for _, s in months[i:]), [])
            gain = round(len(a) * len(b) / (len(a) + len(b)) * (sum(a) / len(a) - sum(b) / len(b)) ** 2, 6)
            if gain >= least_gain and (best is None or gain > best[0]):
                best = gain, i
        return periods(months[: best[1]]) + periods(months[best[1] :]) if best else [months]

    services = collections.defaultdict(lambda: collections.defaultdict(list))
    for x in rows.collect():
        if x.Route is not None and x.Bus_Name is not None and x.Date_of_Review and 1 <= (x.Star_Rating or 0) <= 5:
            services[x.operator, x.Route, x.Bus_Name][x.Date_of_Review.strftime("%Y-%m")].append(x.Star_Rating)
    expected = {}
    for service, months in services.items():
        found = periods(sorted(months.items()))
        for before, after in zip(found, found[1:]):
            a, b = (sum((s for _, s in p), []) for p in (before, after))
            expected[(*service, after[0][0])] = (len(a), pytest.approx(sum(a) / len(a)), len(b), pytest.approx(sum(b) / len(b)))
    got = {tuple(x)[:4]: tuple(x)[4:] for x in history.rating_change_months(rows, least_gain).collect()}
    assert got == expected and any(service[2] == "turns" for service in got)


def test_bursts_are_those_found_day_by_day(spark, small_dir):
    # Made-up services: one with a burst after quiet months, one reviewed evenly.
    made = [("OP", "A to B", "burst", f"2024-03-{d:02d}", 1.0) for d in (10, 10, 10, 12, 12, 13, 16)]
    made += [("OP", "A to B", "burst", f"2024-{m:02d}-01", None) for m in (1, 2, 5, 9)] + [("OP", "A to B", "even", f"2024-01-{d:02d}", 4.0) for d in range(1, 29)]
    columns = ["operator", "Route", "Bus_Name", "Date_of_Review", "Star_Rating"]
    rows = repaired_reviews(spark, small_dir).select(*columns).union(
        spark.createDataFrame(made, columns).withColumn("Date_of_Review", F.to_date("Date_of_Review")))
    services = collections.defaultdict(list)
    for x in rows.collect():
        if x.Route is not None and x.Bus_Name is not None and x.Date_of_Review:
            services[x.operator, x.Route, x.Bus_Name].append(x.Date_of_Review)
    expected = {}
    for service, dates in services.items():
        dates.sort()
        runs = [[dates[0]]]
        for day in dates[1:]:
            runs[-1].append(day) if (day - runs[-1][-1]).days <= 2 else runs.append([day])
        usual = len(dates) / ((dates[-1] - dates[0]).days + 1)
        for run in runs:
            if len(run) >= 5 and len(run) / ((run[-1] - run[0]).days + 1) >= 3 * usual:
                expected[(*service, run[0], run[-1])] = len(run)
    got = {tuple(x)[:5]: x.reviews for x in history.review_bursts(rows).collect()}
    assert got == expected and {s[2]: n for s, n in got.items() if s[1] == "A to B"} == {"burst": 6}


@pytest.mark.parametrize("stars", [[], [5.0], [5.0, 1.0]])
def test_fair_stars_of_too_few_reviews_are_the_overall_mean(spark, stars):
    r = spark.createDataFrame([("OP", "A to B", f"bus {i}", s) for i, s in enumerate(stars)], "operator string, Route string, Bus_Name string, Star_Rating double")
    assert [x.fair_rating for x in fair_ranking.fair_operator_ranking(r).collect()] == [sum(stars) / len(stars) for _ in stars]


def test_search_in_other_scripts_and_without_words(spark):
    # Made-up reviews.
    rows = [(1, "बस समय पर नहीं आई"), (2, "Bus was late, LATE again"), (3, "late"), (4, None), (5, "No Review Provided"), (6, "on time")]
    r = spark.createDataFrame(rows, "review_id long, Review_Text string").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (("Bus_Name", "string"), ("Route", "string"), ("Star_Rating", "double"), ("Date_of_Review", "date"))])
    found = lambda text: [(x["rank"], x.review_id) for x in text_search.review_text_search(r, text).collect()]
    assert found("समय") == [(1, 1)] and found("Late!") == [(1, 3), (2, 2)] and found("?!") == []


def test_totals_are_replaced_whole(spark, odd_dir):
    r, path = repaired_reviews(spark, odd_dir), os.path.join(tempfile.mkdtemp(prefix="coachlens-test-"), "totals")
    totals.refresh_dashboard_totals(spark, r.limit(10), path)
    table = totals.refresh_dashboard_totals(spark, r, path)
    latest = read_folders(spark, complete_folders(spark, path)[-1:], table.schema)
    sums = latest.groupBy("grouped_by").agg(F.sum("reviews").alias("n")).collect()
    assert len(sums) == 8 and {x.n for x in sums} == {r.count()}


def test_busiest_route_is_named_even_without_named_buses(spark, odd_dir):
    r = repaired_reviews(spark, odd_dir)
    # Made-up reviews of a route whose buses have no names.
    more = r.limit(1).withColumn("Route", F.lit("Unnamed Road")).withColumn("Bus_Name", F.lit(None).cast("string"))
    crowd = more.withColumn("review_id", F.explode(F.sequence(F.lit(10**9), F.lit(10**9 + r.count()))))
    assert [tuple(x) for x in insights.route_mean_operator_price(r.unionByName(crowd.select(*r.columns))).collect()] == [("Unnamed Road", None)]
