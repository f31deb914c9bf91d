"""Text cleaning expressions: Unicode strip, missing-value tokens, numbers, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachlens.schema import NA_TOKENS

# Characters that Python's str.strip() removes: the Unicode white space set.
WHITESPACE = ("\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# The same set as a regular-expression class, usable by Java and RE2 engines.
WS_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# English month names and their three-letter abbreviations, as date parsing accepts them.
MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6, "jul": 7, "aug": 8,
          "sep": 9, "oct": 10, "nov": 11, "dec": 12,
          "january": 1, "february": 2, "march": 3, "april": 4, "june": 6, "july": 7,
          "august": 8, "september": 9, "october": 10, "november": 11, "december": 12}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove Unicode white space at both ends (null stays null)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def na_to_null(c) -> Column:
    """Empty cells and pandas missing-value tokens become null; other text is kept as is."""
    c = col(c)
    return F.when((c == "") | c.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c, tokens=("nan", "None", "")) -> Column:
    """Strip, then the given exact texts become null (the dashboard's read repair)."""
    s = ustrip(c)
    return F.when(s.isin(list(tokens)), F.lit(None).cast("string")).otherwise(s)


def number_or_null(c) -> Column:
    """Double value of a text holding a plain decimal number, else null."""
    c = col(c)
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def truncated_int(c) -> Column:
    """Text number truncated toward zero as int; non-numbers and overflow give null."""
    return number_or_null(c).try_cast("int")


def parse_price(c) -> Column:
    """Fare text to int: drop the rupee sign and commas, strip, then a plain number truncated."""
    cleaned = ustrip(F.regexp_replace(col(c), "[₹,]", ""))
    return truncated_int(cleaned)


def mdy_date(c) -> Column:
    """Month-day-year text with '-' separators (one or two digit month and day) as a date."""
    return F.try_to_date(col(c), "M-d-yyyy")


def day_month_year_to_mdy(c) -> Column:
    """Text like '05 Mar 2025' or '5 MARCH 2025' written as 'MM-dd-yyyy'; else null.

    Day, English month abbreviation or full name in any case, four-digit year,
    separated by runs of white space. Impossible dates (31 Feb) give null.
    """
    s = col(c)
    pattern = rf"^([0-9]{{1,2}}){WS_CLASS}+([A-Za-z]+){WS_CLASS}+([0-9]{{4}})$"
    day = F.regexp_extract(s, pattern, 1)
    month_name = F.lower(F.regexp_extract(s, pattern, 2))
    year = F.regexp_extract(s, pattern, 3)
    month_map = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    month = F.element_at(month_map, month_name)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    parsed = F.when(s.rlike(pattern) & month.isNotNull(), F.try_to_date(iso, "yyyy-M-d"))
    return F.date_format(parsed, "MM-dd-yyyy")


def title_case(c) -> Column:
    """First letter of each word upper case, the rest lower case."""
    return F.initcap(col(c))
