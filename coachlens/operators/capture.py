"""Extraction from stored page captures: route links, rating categories, review rows.

The capture loop of a scraper reads listing pages, bus cards, rating labels and
review cards. These jobs apply the same parsing rules to captured tables, so
a capture can be stored once and turned into checkpoint rows by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachlens.functions.text import MONTHS, WS_CLASS, col, day_month_year_to_mdy, ustrip
from coachlens.schema import METRICS, RAW_COLUMNS

# An <a ...>...</a> element; attribute values may hold '>' inside quotes. The possessive
# quantifiers keep long tags from recursing once per character.
_OPEN_TAG = r"""<a\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
ANCHOR = rf"(?is){_OPEN_TAG}.*?</a\s*>"
OPEN_TAG = rf"(?is)^({_OPEN_TAG})"
CONTENT = rf"(?is)^{_OPEN_TAG}(.*)</a\s*>$"
ROUTE_CLASS = r"""(?is)\sclass\s*=\s*(?-i:"route_link"|'route_link'|route_link(?=[\s/>]))"""
HREF = r"""(?is)\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
HREF_PRESENT = r"""(?is)\shref(?=[\s=/>])"""

# Entities decoded in link text; '&amp;' goes last so '&amp;lt;' becomes '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _is_route_link(anchor: Column) -> Column:
    tag = F.regexp_extract(anchor, OPEN_TAG, 1)
    return tag.rlike(ROUTE_CLASS) & tag.rlike(HREF_PRESENT)


def _link_text(anchor: Column) -> Column:
    text = F.regexp_replace(F.regexp_extract(anchor, CONTENT, 1), "<[^>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return ustrip(text)


def extract_route_links(pages: DataFrame, start: int = 1) -> DataFrame:
    """(page_id, route_idx, href, route) for every route link of every page, in page order.

    A route link is an a-element with class exactly 'route_link' and an href.
    The anchors of a page are found with one regular expression, filtered in
    the row and numbered by ``posexplode``: no shuffle, and every page stays in
    the task that read it.
    """
    anchors = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR), 0)
    links = pages.select("page_id", F.filter(anchors, _is_route_link).alias("links"))
    exploded = links.select("page_id", F.posexplode("links").alias("pos", "anchor"))
    raw = F.regexp_extract(F.regexp_extract(F.col("anchor"), OPEN_TAG, 1), HREF, 1)
    quoted = raw.startswith('"') | raw.startswith("'")
    href = F.when(quoted, F.expr("substring(__r, 2, length(__r) - 2)")).otherwise(F.col("__r"))
    return (exploded
            .withColumn("__r", raw)
            .select("page_id", (F.col("pos") + 1).cast("int").alias("route_idx"),
                    href.alias("href"), _link_text(F.col("anchor")).alias("route"))
            .where(F.col("route_idx") >= start))


# Category names as the review page spells them, mapped to the stored columns,
# tested in this order as case-sensitive substrings.
CATEGORY_RULES = [
    (("Staff behavior", "Staff behaviour"), "Staff_Behaviour"),
    (("Seat / Sleep Comfort", "Seat comfort"), "Seat_comfort"),
    (("Punctuality",), "Punctuality"),
    (("Cleanliness",), "Cleanliness"),
    (("Driving",), "Driving"),
    (("AC",), "AC"),
    (("Rest stop hygiene",), "Rest_stop_hygiene"),
    (("Live tracking",), "Live_tracking"),
]

# A label: the shortest name, optional white space, then '(' digits ')'.
LABEL = rf"(?d)^(.+?){WS_CLASS}*\(([0-9]+)\)"


def category_of(name) -> Column:
    name = col(name)
    out = None
    for needles, target in CATEGORY_RULES:
        test = None
        for n in needles:
            t = name.contains(n)
            test = t if test is None else (test | t)
        out = F.when(test, target) if out is None else out.when(test, target)
    return out


def bus_rating_categories(bus_cards: DataFrame, rating_labels: DataFrame) -> DataFrame:
    """Eight category counts per distinct bus of the cards, 'N/A' where no label gave one.

    A bus's labels come from its first page layout (smallest container_rank)
    that has a non-blank label; a category shown twice keeps the label with
    the larger position. Both steps are grouped aggregates, so a bus with very
    many labels is combined inside each task before the shuffle.
    """
    text = ustrip("label_text")
    first_layout = (rating_labels.where(text != "")
                    .groupBy("bus_id").agg(F.min("container_rank").alias("container_rank")))
    parsed = (rating_labels.join(first_layout, ["bus_id", "container_rank"], "left_semi")
              .select("bus_id", "pos", text.alias("t"))
              .where(F.col("t").rlike(LABEL))
              .select("bus_id", "pos",
                      category_of(ustrip(F.regexp_extract("t", LABEL, 1))).alias("category"),
                      F.regexp_extract("t", LABEL, 2).alias("count")))
    wide = (parsed.where(F.col("category").isNotNull())
            .groupBy("bus_id").pivot("category", METRICS).agg(F.max_by("count", "pos")))
    buses = bus_cards.select("bus_id").distinct()
    return (buses.join(wide, "bus_id", "left")
            .select("bus_id", *[F.coalesce(F.col(m), F.lit("N/A")).alias(m) for m in METRICS]))


def declared_reviews(header, strip_commas: bool = False) -> Column:
    """The review total a bus page declares: digits directly followed by white space and 'reviews'.

    Digits only, as the capture reads it, so '1,249 reviews' gives 249;
    ``strip_commas=True`` reads thousands separators and gives 1249.
    """
    pattern = rf"([0-9]+){WS_CLASS}+reviews"
    text = F.lower(col(header))
    if strip_commas:
        text = F.regexp_replace(text, r"([0-9]),(?=[0-9]{3})", "$1")
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits != "", digits.try_cast("int"))


def capture_completeness(bus_cards: DataFrame, review_cards: DataFrame) -> DataFrame:
    """Declared review total of each bus page against the review cards captured for it."""
    buses = bus_cards.dropDuplicates(["bus_id"]).select("bus_id", declared_reviews("review_header").alias("declared"))
    captured = review_cards.groupBy("bus_id").agg(F.countDistinct("card_pos").alias("captured"))
    return (buses.join(captured, "bus_id", "left")
            .select("bus_id", "declared", F.coalesce("captured", F.lit(0)).cast("bigint").alias("captured"))
            .withColumn("complete", F.when(F.col("declared").isNotNull(), F.col("captured") >= F.col("declared"))))


def _strip_or_empty(c) -> Column:
    return F.coalesce(ustrip(c), F.lit(""))


def star_text(aria_label) -> Column:
    """Stars from an aria label: the first digit run followed by optional white space and 'star', else '0'."""
    digits = F.regexp_extract(F.lower(col(aria_label)), rf"([0-9]+){WS_CLASS}*star", 1)
    return F.when(F.coalesce(digits, F.lit("")) != "", digits).otherwise(F.lit("0"))


def first_price(*spots) -> Column:
    """First non-empty stripped price text of the card, else ''."""
    stripped = [F.when(_strip_or_empty(s) != "", _strip_or_empty(s)) for s in spots]
    return F.coalesce(*stripped, F.lit(""))


def review_date_text(date_text) -> Column:
    """'05 Mar 2025' style dates as MM-dd-yyyy; anything else stays as the stripped text."""
    s = _strip_or_empty(date_text)
    return F.coalesce(day_month_year_to_mdy(s), s)


def build_review_rows(bus_cards: DataFrame, rating_labels: DataFrame, review_cards: DataFrame,
                      per_route: int | None = 100) -> DataFrame:
    """Scraper review rows from the captures, with bus_id, card_pos and the card's captured_at.

    Per stripped route only the first ``per_route`` buses by page position are
    kept (ties by bus_id), or all if it is None. The row_number filter lets Spark cut each task's
    rows to ``per_route`` per route before the shuffle.
    """
    kept = (bus_cards.dropDuplicates(["bus_id"])
            .withColumn("route_key", _strip_or_empty("route")))
    if per_route is not None:
        w = Window.partitionBy("route_key").orderBy("card_pos", "bus_id")
        kept = kept.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= per_route)
    categories = bus_rating_categories(bus_cards, rating_labels)
    reviews = review_cards.dropDuplicates(["bus_id", "card_pos"])
    joined = reviews.join(kept.select("bus_id", "operator", "route_key", "bus_name", "bus_type",
                                      "price_a", "price_b", "price_c"), "bus_id").join(categories, "bus_id")
    return joined.select(
        "bus_id", "card_pos", "operator",
        F.col("route_key").alias("route"),
        _strip_or_empty("bus_name").alias("bus_name"),
        _strip_or_empty("bus_type").alias("bus_type"),
        first_price("price_a", "price_b", "price_c").alias("price"),
        *[F.col(m).alias(m.lower()) for m in METRICS],
        _strip_or_empty("passenger").alias("name_of_passenger"),
        review_date_text("date_text").alias("date_of_review"),
        star_text("aria_label").alias("star_rating"),
        _strip_or_empty(F.col("review_text")).alias("review_text"),
        "captured_at")


REVIEW_ROW_COLUMNS = ["bus_id", "card_pos", "operator", *RAW_COLUMNS]


def capture_to_review_rows(bus_cards: DataFrame, rating_labels: DataFrame, review_cards: DataFrame) -> DataFrame:
    """The sixteen-column review rows of the captures, keyed by (bus_id, card_pos)."""
    return build_review_rows(bus_cards, rating_labels, review_cards).select(*REVIEW_ROW_COLUMNS)


def routes_without_buses(pages: DataFrame, bus_cards: DataFrame) -> DataFrame:
    """Listed route texts with no captured bus card, and the first page listing each."""
    links = (extract_route_links(pages).where(F.col("route") != "")
             .groupBy("route").agg(F.min("page_id").alias("first_page_id")))
    carded = bus_cards.select(ustrip("route").alias("route")).where(F.col("route").isNotNull()).distinct()
    return links.join(carded, "route", "left_anti")


CAPTURE_COMPLETENESS_SQL = (
    "WITH b AS (SELECT DISTINCT bus_id, review_header FROM bus_cards), "
    "c AS (SELECT bus_id, count(DISTINCT card_pos) AS captured FROM review_cards GROUP BY bus_id) "
    f"SELECT b.bus_id, CASE WHEN regexp_extract(lower(review_header), '([0-9]+){WS_CLASS}+reviews', 1) <> '' "
    f"THEN try_cast(regexp_extract(lower(review_header), '([0-9]+){WS_CLASS}+reviews', 1) AS INTEGER) END AS declared, "
    "coalesce(c.captured, 0) AS captured FROM b LEFT JOIN c USING (bus_id)")
CAPTURE_COMPLETENESS_SQL = (
    "SELECT bus_id, declared, captured, CASE WHEN declared IS NULL THEN NULL ELSE captured >= declared END AS complete "
    f"FROM ({CAPTURE_COMPLETENESS_SQL})")


def sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def sql_quote(pattern: str) -> str:
    return pattern.replace("'", "''")


SQL_OPEN = r"""<a\b(?:[^>"']|"[^"]*"|'[^']*')*>"""

# DuckDB text of the route links: anchors found by one pattern, route links kept in page order.
EXTRACT_ROUTE_LINKS_SQL = (
    "WITH a AS (SELECT page_id, list_filter(regexp_extract_all(html, '" + sql_quote(rf"(?is){SQL_OPEN}.*?</a\s*>") + "'), "
    "lambda x: regexp_matches(regexp_extract(x, '" + sql_quote(rf"(?is)^({SQL_OPEN})") + "', 1), '"
    + sql_quote(r"""(?is)\sclass\s*=\s*(?-i:"route_link"|'route_link'|route_link[\s/>])""") + "') "
    "AND regexp_matches(regexp_extract(x, '" + sql_quote(rf"(?is)^({SQL_OPEN})") + "', 1), '"
    + sql_quote(r"(?is)\shref[\s=/>]") + "')) AS links FROM listing_pages), "
    "u AS (SELECT page_id, unnest(links) AS anchor, CAST(generate_subscripts(links, 1) AS INTEGER) AS route_idx FROM a), "
    "h AS (SELECT page_id, route_idx, anchor, regexp_extract(regexp_extract(anchor, '" + sql_quote(rf"(?is)^({SQL_OPEN})")
    + "', 1), '" + sql_quote(r"""(?is)\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""") + "', 1) AS raw FROM u) "
    "SELECT page_id, route_idx, CASE WHEN left(raw, 1) IN ('\"', '''') THEN substr(raw, 2, length(raw) - 2) ELSE raw END AS href, "
    + sql_strip("replace(replace(replace(replace(replace(regexp_replace(regexp_extract(anchor, '"
                 + sql_quote(rf"(?is)^{SQL_OPEN}(.*)</a\s*>$") + "', 1), '<[^>]*>', '', 'g'), "
                 "'&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&')") + " AS route FROM h")

ROUTES_WITHOUT_BUSES_SQL = (
    f"WITH links AS ({EXTRACT_ROUTE_LINKS_SQL}) SELECT route, min(page_id) AS first_page_id FROM links "
    "WHERE route <> '' AND route NOT IN (SELECT " + sql_strip("route") + " FROM bus_cards WHERE route IS NOT NULL) "
    "GROUP BY route")

SQL_LABEL = rf"^(.+?){WS_CLASS}*\(([0-9]+)\)"


def sql_category(name: str) -> str:
    parts = []
    for needles, target in CATEGORY_RULES:
        test = " OR ".join(f"contains({name}, '{n}')" for n in needles)
        parts.append(f"WHEN {test} THEN '{target}'")
    return "CASE " + " ".join(parts) + " END"


BUS_RATING_CATEGORIES_SQL = (
    f"WITH lab AS (SELECT bus_id, container_rank, pos, {sql_strip('label_text')} AS t FROM rating_labels), "
    "fl AS (SELECT bus_id, min(container_rank) AS cr FROM lab WHERE t <> '' GROUP BY bus_id), "
    f"parsed AS (SELECT l.bus_id, l.pos, {sql_strip(f'regexp_extract(t, {chr(39)}{SQL_LABEL}{chr(39)}, 1)')} AS name, "
    f"regexp_extract(t, '{SQL_LABEL}', 2) AS cnt FROM lab l JOIN fl ON l.bus_id = fl.bus_id AND l.container_rank = fl.cr "
    f"WHERE regexp_matches(t, '{SQL_LABEL}')), "
    f"cat AS (SELECT bus_id, pos, cnt, {sql_category('name')} AS category FROM parsed), "
    "wide AS (SELECT bus_id, " + ", ".join(f"max_by(cnt, pos) FILTER (WHERE category = '{m}') AS {m}" for m in METRICS)
    + " FROM cat GROUP BY bus_id) "
    "SELECT b.bus_id, " + ", ".join(f"coalesce(w.{m}, 'N/A') AS {m}" for m in METRICS)
    + " FROM (SELECT DISTINCT bus_id FROM bus_cards) b LEFT JOIN wide w ON b.bus_id = w.bus_id")


def _sql_or_empty(c: str) -> str:
    return f"coalesce({sql_strip(c)}, '')"


_SQL_DMY = rf"^([0-9]{{1,2}}){WS_CLASS}+([A-Za-z]+){WS_CLASS}+([0-9]{{4}})$"
_SQL_MONTH = ("CASE lower(regexp_extract(s, '" + _SQL_DMY + "', 2)) "
              + " ".join(f"WHEN '{k}' THEN {v}" for k, v in MONTHS.items()) + " END")
_SQL_DATE = (
    f"CASE WHEN regexp_matches(s, '{_SQL_DMY}') AND {_SQL_MONTH} IS NOT NULL THEN strftime(try_strptime("
    f"regexp_extract(s, '{_SQL_DMY}', 3) || '-' || lpad(CAST({_SQL_MONTH} AS VARCHAR), 2, '0') || '-' || "
    f"lpad(regexp_extract(s, '{_SQL_DMY}', 1), 2, '0'), '%Y-%m-%d'), '%m-%d-%Y') END")

# DuckDB text of the review rows built from the captures, with the review card's captured_at.
CAPTURE_ROWS_SQL = (
    "WITH cards AS (SELECT *, " + _sql_or_empty("route") + " AS route_key FROM (SELECT DISTINCT * FROM bus_cards)), "
    "kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY route_key ORDER BY card_pos, bus_id) AS rn "
    "FROM cards) WHERE rn <= 100), "
    f"cats AS ({BUS_RATING_CATEGORIES_SQL}), "
    "rc AS (SELECT *, " + _sql_or_empty("date_text") + " AS s FROM (SELECT DISTINCT * FROM review_cards)) "
    "SELECT rc.bus_id, rc.card_pos, k.operator, k.route_key AS route, " + _sql_or_empty("k.bus_name") + " AS bus_name, "
    + _sql_or_empty("k.bus_type") + " AS bus_type, coalesce(nullif(" + _sql_or_empty("k.price_a") + ", ''), nullif("
    + _sql_or_empty("k.price_b") + ", ''), nullif(" + _sql_or_empty("k.price_c") + ", ''), '') AS price, "
    + ", ".join(f"cats.{m} AS {m.lower()}" for m in METRICS) + ", "
    + _sql_or_empty("rc.passenger") + " AS name_of_passenger, coalesce(" + _SQL_DATE + ", s) AS date_of_review, "
    "CASE WHEN regexp_extract(lower(rc.aria_label), '([0-9]+)" + WS_CLASS + "*star', 1) <> '' "
    "THEN regexp_extract(lower(rc.aria_label), '([0-9]+)" + WS_CLASS + "*star', 1) ELSE '0' END AS star_rating, "
    + _sql_or_empty("rc.review_text") + " AS review_text, rc.captured_at "
    "FROM rc JOIN kept k ON rc.bus_id = k.bus_id JOIN cats ON rc.bus_id = cats.bus_id")

CAPTURE_TO_REVIEW_ROWS_SQL = (
    "SELECT bus_id, card_pos, operator, " + ", ".join(RAW_COLUMNS) + f" FROM ({CAPTURE_ROWS_SQL})")

RESUME_CAPTURE_BY_ROUTE_SQL = (
    "SELECT operator, " + ", ".join(RAW_COLUMNS) + ", captured_at FROM review_rows UNION ALL "
    "SELECT operator, " + ", ".join(RAW_COLUMNS) + f", captured_at FROM ({CAPTURE_ROWS_SQL}) "
    "WHERE route NOT IN (SELECT route FROM review_rows WHERE route IS NOT NULL)")
