import pytest

from coachlens.plans import catalog as c
from coachlens.plans import insights as i
from tests.compare import assert_same_rows

CASES = [
    (c.run_top_buses_punctuality, c.TOP_BUSES_PUNCTUALITY_SQL),
    (c.run_top_buses_cleanliness, c.TOP_BUSES_CLEANLINESS_SQL),
    (c.run_top_buses_seat_comfort, c.TOP_BUSES_SEAT_COMFORT_SQL),
    (c.run_top_buses_ac, c.TOP_BUSES_AC_SQL),
    (c.run_top_buses_driving, c.TOP_BUSES_DRIVING_SQL),
    (c.run_latest_positive_reviews, c.LATEST_POSITIVE_REVIEWS_SQL),
    (c.run_latest_negative_reviews, c.LATEST_NEGATIVE_REVIEWS_SQL),
    (c.run_top_rated_routes, c.TOP_RATED_ROUTES_SQL),
    (c.run_cheapest_buses, c.CHEAPEST_BUSES_SQL),
    (c.run_routes_most_negative, c.ROUTES_MOST_NEGATIVE_SQL),
    (c.run_top_star_reviews, c.TOP_STAR_REVIEWS_SQL),
    (c.run_buses_most_five_star, c.BUSES_MOST_FIVE_STAR_SQL),
    (i.run_route_operator_ranking, i.ROUTE_OPERATOR_RANKING_SQL),
    (i.run_all_routes_operator_ranking, i.ALL_ROUTES_OPERATOR_RANKING_SQL),
    (i.run_route_mean_operator_price, i.ROUTE_MEAN_OPERATOR_PRICE_SQL),
    (i.run_top_operator_sentiment_mix, i.TOP_OPERATOR_SENTIMENT_MIX_SQL),
    (i.run_metric_means, i.METRIC_MEANS_SQL),
    (i.run_metric_strengths_weaknesses, i.METRIC_STRENGTHS_WEAKNESSES_SQL),
    (i.run_top_strengths, i.TOP_STRENGTHS_SQL),
    (i.run_top5_operator_metrics, i.TOP5_OPERATOR_METRICS_SQL),
    (i.run_bus_most_negative, i.BUS_MOST_NEGATIVE_SQL),
    (i.run_route_most_negative, i.ROUTE_MOST_NEGATIVE_SQL),
    (i.run_budget_picks, i.BUDGET_PICKS_SQL),
    (i.run_comfort_picks, i.COMFORT_PICKS_SQL),
    (i.run_reliability_picks, i.RELIABILITY_PICKS_SQL),
    (i.run_operator_comparison, i.OPERATOR_COMPARISON_SQL),
    (i.run_monthly_sentiment_trend, i.MONTHLY_SENTIMENT_TREND_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), data_dir, sql)


def test_named_query_runner_runs_every_catalogue_entry(spark, small_dir):
    from coachlens.sources.tables import review_store
    store = review_store(spark, small_dir)
    for name in c.catalog():
        assert c.run_named_query(store, name).count() >= 0
    with pytest.raises(KeyError):
        c.run_named_query(store, "no such query")


def test_weak_and_strong_cover_all_metrics(spark, odd_dir):
    rows = i.run_metric_strengths_weaknesses(spark, odd_dir).collect()
    means = i.run_metric_means(spark, odd_dir).collect()
    assert {r.Metric for r in rows} == {r.Metric for r in means}
