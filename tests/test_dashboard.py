import pytest

from coachlens.plans import dashboard as d
from tests.compare import assert_same_rows

CASES = [
    (d.run_overview_kpis, d.OVERVIEW_KPIS_SQL),
    (d.run_star_distribution, d.STAR_DISTRIBUTION_SQL),
    (d.run_star_share, d.STAR_SHARE_SQL),
    (d.run_monthly_reviews, d.MONTHLY_REVIEWS_SQL),
    (d.run_peak_month, d.PEAK_MONTH_SQL),
    (d.run_top_buses_by_reviews, d.TOP_BUSES_BY_REVIEWS_SQL),
    (d.run_top_routes_by_reviews, d.TOP_ROUTES_BY_REVIEWS_SQL),
    (d.run_table_stats, d.TABLE_STATS_SQL),
    (d.run_filter_bounds, d.FILTER_BOUNDS_SQL),
    (d.run_route_list, d.ROUTE_LIST_SQL),
    (d.run_sentiment_counts, d.SENTIMENT_COUNTS_SQL),
    (d.run_sentiment_share, d.SENTIMENT_SHARE_SQL),
    (d.run_negative_share, d.NEGATIVE_SHARE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(run(spark, data_dir), data_dir, sql)


def test_shares_sum_to_100(spark, odd_dir):
    rows = d.run_star_share(spark, odd_dir).collect()
    assert abs(sum(r.percentage for r in rows) - 100.0) < 1e-9
    rows = d.run_sentiment_share(spark, odd_dir).collect()
    assert abs(sum(r.percentage for r in rows) - 100.0) < 1e-9
