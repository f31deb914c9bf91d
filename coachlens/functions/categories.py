"""Bus category and rating band of a review."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlens.functions.text import col


# Keywords whose presence (as plain substrings of the upper-cased type) decides the category.
KEYWORDS = ("AC", "SEATER", "SEMI", "SLEEPER")


def category_of_keywords(found: set[str]) -> str:
    """The search filter's rule, tested in this order, for the set of keywords a bus type contains."""
    ac, sleeper, semi, seater = "AC" in found, "SLEEPER" in found, "SEMI" in found, "SEATER" in found
    if ac and sleeper and semi:
        return "AC Semi-Sleeper"
    if ac and sleeper:
        return "AC Sleeper"
    if ac and semi:
        return "AC Semi-Sleeper"
    if ac and seater:
        return "AC Seater"
    if sleeper and semi:
        return "Non-AC Semi-Sleeper"
    if sleeper:
        return "Non-AC Sleeper"
    if semi:
        return "Non-AC Semi-Sleeper"
    return "Non-AC Seater"


# Category of every keyword combination, keyed by the sorted keywords joined with '+'.
CATEGORY_BY_KEYWORDS = {"+".join(sub): category_of_keywords(set(sub))
                        for size in range(len(KEYWORDS) + 1) for sub in combinations(KEYWORDS, size)}


def bus_category(bus_type) -> Column:
    """One of six categories from plain substring tests on the upper-cased bus type.

    'AC' is a bare substring, as the search page tests it: 'NON AC SLEEPER' is
    an AC Sleeper and 'PUSH BACK' contains AC. Null and unmatched types are
    'Non-AC Seater'. One regular-expression pass lists the keywords present
    (no keyword can hide inside another's match), and a 16-entry map built
    from the rule above gives the category, so the type is read once per row.
    """
    found = F.regexp_extract_all(F.upper(col(bus_type)), F.lit("|".join(KEYWORDS)), 0)
    key = F.array_join(F.array_sort(F.array_distinct(found)), "+")
    table = F.create_map(*[x for k, v in CATEGORY_BY_KEYWORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, key), F.lit("Non-AC Seater"))


BUS_CATEGORY_SQL_EXPR = (
    "CASE WHEN contains(upper(Bus_Type), 'AC') AND contains(upper(Bus_Type), 'SLEEPER') AND contains(upper(Bus_Type), 'SEMI') THEN 'AC Semi-Sleeper' "
    "WHEN contains(upper(Bus_Type), 'AC') AND contains(upper(Bus_Type), 'SLEEPER') THEN 'AC Sleeper' "
    "WHEN contains(upper(Bus_Type), 'AC') AND contains(upper(Bus_Type), 'SEMI') THEN 'AC Semi-Sleeper' "
    "WHEN contains(upper(Bus_Type), 'AC') AND contains(upper(Bus_Type), 'SEATER') THEN 'AC Seater' "
    "WHEN contains(upper(Bus_Type), 'SLEEPER') AND contains(upper(Bus_Type), 'SEMI') THEN 'Non-AC Semi-Sleeper' "
    "WHEN contains(upper(Bus_Type), 'SLEEPER') THEN 'Non-AC Sleeper' "
    "WHEN contains(upper(Bus_Type), 'SEMI') THEN 'Non-AC Semi-Sleeper' "
    "ELSE 'Non-AC Seater' END")


def rating_band(stars) -> Column:
    """Colour band of a star rating: high (4+), mid (3+), low, or unknown for null."""
    s = col(stars)
    return (F.when(s.isNull(), "unknown").when(s >= 4, "high").when(s >= 3, "mid").otherwise("low"))


def round2_half_even(c) -> Column:
    """100 x value to the nearest integer, halves to even, divided by 100."""
    return F.rint(col(c) * 100) / 100
