import pandas as pd
import pytest

from coachlens.operators import capture as c
from coachlens.sources.tables import read_table
from tests import brute


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request, spark):
    d = request.getfixturevalue(request.param)
    return {n: read_table(spark, d, n) for n in ["listing_pages", "bus_cards", "rating_labels", "review_cards"]}


def test_route_links_match_html_parser(tables):
    pages = [(r.page_id, r.html) for r in tables["listing_pages"].collect()]
    got = sorted(tuple(r) for r in c.extract_route_links(tables["listing_pages"]).collect())
    assert got == sorted(brute.route_links(pages))


def test_route_links_markup_variants(spark):
    html = ("<a class='route_link' HREF='/r/1'>A &amp; B</a>"
            "<A CLASS=\"route_link\" href=\"/r/2\"><span>  C\n to  D </span></A>"
            "<a class=\"route_link\">no href</a><a href=\"/x\">plain</a>"
            "<a class=\"route_link other\" href=\"/y\">two classes</a>"
            "<a class=\"route_link\" href=\"/r/3\" title=\"a > b\">  </a>")
    pages = spark.createDataFrame([(7, html)], "page_id long, html string")
    got = [tuple(r) for r in c.extract_route_links(pages).orderBy("route_idx").collect()]
    assert got == [(7, 1, "/r/1", "A & B"), (7, 2, "/r/2", "C\n to  D"), (7, 3, "/r/3", "")]
    assert c.extract_route_links(pages, start=3).count() == 1


def test_rating_categories_match_python(tables):
    bus_ids = sorted({r.bus_id for r in tables["bus_cards"].select("bus_id").collect()})
    labels = [tuple(r) for r in tables["rating_labels"].collect()]
    expected = brute.rating_categories(bus_ids, labels)
    got = {r[0]: tuple(r[1:]) for r in c.bus_rating_categories(tables["bus_cards"], tables["rating_labels"]).collect()}
    assert got == expected


def test_completeness_matches_python(tables):
    cards = tables["bus_cards"].toPandas().drop_duplicates("bus_id")
    reviews = tables["review_cards"].toPandas()
    captured = reviews.groupby("bus_id")["card_pos"].nunique()
    got = {r.bus_id: (r.declared, r.captured, r.complete)
           for r in c.capture_completeness(tables["bus_cards"], tables["review_cards"]).collect()}
    for row in cards.itertuples():
        d = brute.declared(row.review_header)
        n = int(captured.get(row.bus_id, 0))
        assert got[row.bus_id] == (d, n, None if d is None else n >= d)
    assert len(got) == len(cards)


def _s(v):
    return "" if v is None or (isinstance(v, float) and pd.isna(v)) else v.strip()


def test_review_rows_match_python(tables):
    cards = tables["bus_cards"].toPandas().drop_duplicates("bus_id")
    cards["route_key"] = cards["route"].fillna("").map(str.strip)
    cards = cards.sort_values(["route_key", "card_pos", "bus_id"])
    cards = cards.groupby("route_key").head(100)
    bus_ids = sorted(cards.bus_id)
    labels = [tuple(r) for r in tables["rating_labels"].collect()]
    cats = brute.rating_categories(sorted(tables["bus_cards"].toPandas().bus_id.unique()), labels)
    reviews = tables["review_cards"].toPandas().drop_duplicates(["bus_id", "card_pos"])
    reviews = reviews[reviews.bus_id.isin(bus_ids)].merge(cards.drop(columns=["card_pos", "captured_at"]), on="bus_id")
    expected = set()
    for r in reviews.itertuples():
        expected.add((r.bus_id, r.card_pos, r.operator, r.route_key, _s(r.bus_name), _s(r.bus_type), brute.price(*[None if pd.isna(x) else x for x in (r.price_a, r.price_b, r.price_c)]), *cats[r.bus_id],
                      _s(r.passenger),
                      brute.date_text(None if pd.isna(r.date_text) else r.date_text),
                      brute.stars(None if pd.isna(r.aria_label) else r.aria_label),
                      _s(r.review_text)))
    got = {tuple(r) for r in c.capture_to_review_rows(tables["bus_cards"], tables["rating_labels"],
                                                      tables["review_cards"]).collect()}
    assert got == expected


def test_date_and_star_rules(spark):
    rows = [(" 3 Sept 2025",), ("05 March 2025",), ("5  mar  2025",), ("31 Feb 2025",), ("yesterday",),
            (None,), ("05 Mar. 2025",), ("1 JANUARY 2024",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(c.review_date_text("t")).collect()]
    assert got == [brute.date_text(r[0]) for r in rows]
    labels = [("Rated 4 stars",), ("rated 4.0 star",), ("5 Stars out of 5",), ("rating",), (None,), ("",)]
    df = spark.createDataFrame(labels, "a string")
    assert [r[0] for r in df.select(c.star_text("a")).collect()] == [brute.stars(x[0]) for x in labels]


def test_routes_without_buses(tables):
    got = {tuple(r) for r in c.routes_without_buses(tables["listing_pages"], tables["bus_cards"]).collect()}
    pages = [(r.page_id, r.html) for r in tables["listing_pages"].collect()]
    carded = {(r.route or "").strip() for r in tables["bus_cards"].collect() if r.route is not None}
    first = {}
    for page_id, _, _, route in brute.route_links(pages):
        if route and route not in carded:
            first[route] = min(first.get(route, page_id), page_id)
    assert got == set(first.items())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_capture_queries_match_sql(spark, request, which):
    from coachlens.plans import ingest
    from tests.compare import assert_same_rows
    d = request.getfixturevalue(which)
    assert_same_rows(ingest.run_extract_route_links(spark, d), d, c.EXTRACT_ROUTE_LINKS_SQL)
    assert_same_rows(ingest.run_routes_without_buses(spark, d), d, c.ROUTES_WITHOUT_BUSES_SQL)
    assert_same_rows(ingest.run_bus_rating_categories(spark, d), d, c.BUS_RATING_CATEGORIES_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_review_rows_and_resume_match_sql(spark, request, which):
    from coachlens.plans import ingest
    from tests.compare import assert_same_rows
    d = request.getfixturevalue(which)
    cards, labels, reviews = (read_table(spark, d, n) for n in ["bus_cards", "rating_labels", "review_cards"])
    assert_same_rows(c.capture_to_review_rows(cards, labels, reviews), d, c.CAPTURE_TO_REVIEW_ROWS_SQL)
    assert_same_rows(ingest.run_resume_capture_by_route(spark, d), d, c.RESUME_CAPTURE_BY_ROUTE_SQL)


def test_declared_totals_with_and_without_commas(spark):
    df = spark.createDataFrame([("1,249 reviews",), ("Showing 152  reviews",), ("87 Reviews",), ("Ratings",), (None,)],
                               "h string")
    plain = [r[0] for r in df.select(c.declared_reviews("h")).collect()]
    commas = [r[0] for r in df.select(c.declared_reviews("h", strip_commas=True)).collect()]
    assert plain == [249, 152, 87, None, None]
    assert commas == [1249, 152, 87, None, None]
