"""One small frame per text rule, with odd values."""

from coachlens.functions import categories as c
from coachlens.functions import text as t


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_unicode_strip(spark):
    # No-break space, ideographic space, newline and tab around text; inner blanks kept.
    got = _one(spark, ["  a  b\n", "　x\t", "", None, "​z"], t.ustrip)
    assert got == ["a  b", "x", "", None, "​z"]


def test_missing_tokens(spark):
    values = ["N/A", "NA", "nan", "None", "", "null", "n/a", "#N/A N/A", "-nan", "<NA>", "Na", " N/A", "none", "ok"]
    got = _one(spark, values, t.na_to_null)
    assert got == [None] * 10 + ["Na", " N/A", "none", "ok"]


def test_price_parsing(spark):
    values = ["₹1,299", " ₹ 849 ", "Starts from ₹999", "12d", "NaN", "inf", "1e3", ".5", "-3.9", "", None, "99999999999"]
    got = _one(spark, values, t.parse_price)
    assert got == [1299, 849, None, None, None, None, 1000, 0, -3, None, None, None]


def test_month_day_year_dates(spark):
    import datetime as dt
    got = _one(spark, ["08-04-2025", "8-4-2025", "13-01-2025", "02-30-2024", "2025-08-04", "yesterday", None], t.mdy_date)
    assert got == [dt.date(2025, 8, 4), dt.date(2025, 8, 4), None, None, None, None, None]


def test_bus_categories(spark):
    values = ["AC Sleeper (2+1)", "NON AC Sleeper (2+1)", "A/C Seater / Sleeper (2+1)", "Semi Sleeper Push Back",
              "Indra AC", "Volvo AC Seater (2+2)", "Super Luxury Seater", "Non A/C Semi Sleeper", None, ""]
    got = _one(spark, values, c.bus_category)
    assert got == ["AC Sleeper", "AC Sleeper", "Non-AC Sleeper", "AC Semi-Sleeper", "Non-AC Seater", "AC Seater",
                   "Non-AC Seater", "Non-AC Semi-Sleeper", "Non-AC Seater", "Non-AC Seater"]


def test_rating_band(spark):
    got = _one(spark, [5.0, 4.0, 3.5, 3.0, 2.0, 0.0, None], c.rating_band, "double")
    assert got == ["high", "high", "mid", "mid", "low", "low", "unknown"]


def test_half_even_rounding(spark):
    # 0.125 and 0.375 are exact halves at two decimals: they go to the even neighbour.
    got = _one(spark, [0.125, 0.375, 2.344, 2.346, None], c.round2_half_even, "double")
    assert got == [0.12, 0.38, 2.34, 2.35, None]
