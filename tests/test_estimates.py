import math
import re
from collections import defaultdict

import pytest

from coachlens.operators.repair import read_side_repair
from coachlens.plans import estimates
from coachlens.sources.tables import review_store


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_passengers_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    rows = read_side_repair(review_store(spark, d)).select("Route", "Name_of_passenger").collect()
    exact = defaultdict(set)
    for route, name in rows:
        if route is not None:
            exact[route]
            if name is not None:
                exact[route].add(name)
    got = {r.Route: r.passengers_estimate for r in estimates.run_approx_distinct_passengers_by_route(spark, d).collect()}
    assert set(got) == set(exact)
    for route, names in exact.items():
        assert abs(got[route] - len(names)) <= 0.05 * len(names), route


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_price_percentiles_within_one_percent_rank(spark, request, which):
    d = request.getfixturevalue(which)
    rows = read_side_repair(review_store(spark, d)).select("Route", "Price").collect()
    prices = defaultdict(list)
    for route, price in rows:
        if route is not None and price is not None:
            prices[route].append(price)
    got = {r.Route: r for r in estimates.run_approx_price_percentiles_by_route(spark, d).collect()}
    assert set(got) == set(prices)
    for route, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            exact_pos = max(1, math.ceil(q * n))
            allowed = set(values[max(0, exact_pos - 1 - slack): exact_pos + slack])
            assert getattr(got[route], name) in allowed, (route, name)


def _brute_pairs(rows):
    sets = {}
    for rid, text in rows:
        if text is not None:
            sets[rid] = (text, frozenset(re.findall(r"[a-z']+", text.lower())))
    ids = sorted(rid for rid, (_, s) in sets.items() if len(s) >= 12)
    out = {}
    for i, a in enumerate(ids):
        ta, sa = sets[a]
        for b in ids[i + 1:]:
            tb, sb = sets[b]
            if ta == tb:
                continue
            j = len(sa & sb) / len(sa | sb)
            if 5 * len(sa & sb) >= 4 * len(sa | sb):
                out[(a, b)] = j
    return out
