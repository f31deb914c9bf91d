import pytest

from coachlens.functions.categories import BUS_CATEGORY_SQL_EXPR
from coachlens.operators.repair import read_side_repair
from coachlens.plans import search as s
from coachlens.plans.search import FilterSpec
from coachlens.plans.sqltext import over_repaired
from coachlens.sources.tables import review_store
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def repaired(spark, odd_dir):
    return read_side_repair(review_store(spark, odd_dir)).cache()


def _sql(where: str) -> str:
    return over_repaired(f"SELECT *, {BUS_CATEGORY_SQL_EXPR} AS Bus_Category FROM R WHERE {where}")


SPECS = [
    (FilterSpec(route="Sonapet to Mandraur", price_min=0, price_max=10**6, min_stars=0),
     "Route = 'Sonapet to Mandraur' AND Price BETWEEN 0 AND 1000000 AND Star_Rating >= 0"),
    (FilterSpec(categories=["AC Sleeper"], price_min=0, price_max=10**6, min_stars=0),
     f"({BUS_CATEGORY_SQL_EXPR}) IN ('AC Sleeper') AND Price BETWEEN 0 AND 1000000 AND Star_Rating >= 0"),
    (FilterSpec(categories=[], price_min=800, price_max=1200, min_stars=0),
     "Price BETWEEN 800 AND 1200 AND Star_Rating >= 0"),
    (FilterSpec(price_min=0, price_max=10**6, min_stars=4, metric_min={"Punctuality": 10, "AC": 0}),
     "Price BETWEEN 0 AND 1000000 AND Star_Rating >= 4 AND Punctuality >= 10"),
    (FilterSpec(price_min=0, price_max=10**6, min_stars=0, name_like="VLRTC - S%"),
     "Price BETWEEN 0 AND 1000000 AND Star_Rating >= 0 AND Bus_Name LIKE 'VLRTC - S%'"),
    (FilterSpec(price_min=0, price_max=10**6, min_stars=0, name_like="Swarnika"),
     "Price BETWEEN 0 AND 1000000 AND Star_Rating >= 0 AND Bus_Name LIKE 'Swarnika'"),
    (FilterSpec(price_min=0, price_max=10**6, min_stars=0, route_regex="^Sona|pet to"),
     "Price BETWEEN 0 AND 1000000 AND Star_Rating >= 0 AND regexp_matches(Route, '^Sona|pet to')"),
    (FilterSpec(route="All Routes", categories=["AC Seater", "Non-AC Sleeper"], price_min=500, price_max=1500,
                min_stars=3.0, metric_min={"Seat_comfort": 5}, name_like="%Express%", route_regex="a"),
     f"({BUS_CATEGORY_SQL_EXPR}) IN ('AC Seater', 'Non-AC Sleeper') AND Price BETWEEN 500 AND 1500 AND "
     "Star_Rating >= 3.0 AND Seat_comfort >= 5 AND Bus_Name LIKE '%Express%' AND regexp_matches(Route, 'a')"),
]


@pytest.mark.parametrize("spec,where", SPECS)
def test_each_filter_matches_sql(repaired, odd_dir, spec, where):
    assert_same_rows(s.filtered_search(repaired, spec), odd_dir, _sql(where))


def test_filters_only_narrow(repaired):
    everything = s.filtered_search(repaired, FilterSpec(categories=[], price_min=-10**9, price_max=10**9, min_stars=-1))
    for spec, _ in SPECS:
        assert s.filtered_search(repaired, spec).exceptAll(everything).count() == 0


def test_pages_are_disjoint_and_cover_the_result(repaired):
    rows = s.filtered_search(repaired, FilterSpec(min_stars=4)).cache()
    count = s.search_page_count(rows).first()
    seen = []
    for page in range(1, count.pages + 2):
        got = s.search_review_page(rows, page).collect()
        if page > count.pages:
            assert got == []
        else:
            assert [r.position for r in got] == list(range((page - 1) * 10 + 1, (page - 1) * 10 + 1 + len(got)))
        seen.extend(r.review_id for r in got)
    assert len(seen) == len(set(seen)) == rows.count()


def test_page_count_of_empty_result(repaired):
    none = s.filtered_search(repaired, FilterSpec(route="no such route"))
    row = s.search_page_count(none, page=1).first()
    assert (row.total_rows, row.pages, row.shown_from, row.shown_to) == (0, 1, 1, 0)
