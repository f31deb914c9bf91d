import pytest

from coachlens.plans import insights as i
from coachlens.plans import search as s
from tests.compare import assert_same_rows

CASES = [
    (i.run_route_best_operator, i.ROUTE_BEST_OPERATOR_SQL),
    (i.run_metric_means_wide, i.METRIC_MEANS_WIDE_SQL),
    (i.run_top5_metric_comparison, i.TOP5_METRIC_COMPARISON_SQL),
    (s.run_search_chart_buses, s.SEARCH_CHART_BUSES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(run(spark, d), d, sql)
