"""Parsing of report cell text.

Report cells arrive exactly as extracted from workbooks. Text is stripped of surrounding
white space (tabs and other Unicode spaces included) and a blank cell is null. Dates are
``yyyy-mm-dd`` or ``m/d/yyyy``; numbers are plain decimal text. Anything else becomes null
instead of failing the job, which matters because Spark runs with ANSI casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a cell: the characters Python's str.strip() treats
# as white space (ASCII controls 0x09-0x0D and 0x1C-0x1F, space, NEL, no-break space and
# the Unicode space separators).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
              "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
_US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (no regular expression).

    Most cells begin and end with a printable ASCII character. Two comparisons show that, and
    cost far less than looking both ends up among the white space characters.
    """
    c = _c(col)
    last = F.substring(c, -1, 1)
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def clean_text(col: Column | str) -> Column:
    """Stripped text, with a blank cell turned into null."""
    s = strip_ws(col)
    return F.when(s != "", s)


def parse_date(col: Column | str, cleaned: bool = False) -> Column:
    """Date from ``yyyy-mm-dd`` or ``m/d/yyyy`` text; anything else is null.

    ``cleaned`` says the input is already stripped text, which keeps the plan small.
    """
    s = _c(col) if cleaned else clean_text(col)
    return F.coalesce(
        F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-M-d")),
        F.when(s.rlike(_US_DATE), F.try_to_date(s, "M/d/yyyy")),
    )


def parse_number(col: Column | str, cleaned: bool = False) -> Column:
    """Double from decimal text such as ``480`` or ``480.0``; junk such as ``n/a`` is null."""
    s = _c(col) if cleaned else clean_text(col)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_timestamp_ntz(col: Column | str, cleaned: bool = False) -> Column:
    """Zone-less timestamp from ``yyyy-mm-dd hh:mm:ss`` text, else null."""
    s = _c(col) if cleaned else clean_text(col)
    return F.when(
        s.rlike(_DATETIME),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )


def date_key(col: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date column."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(col: Column | str) -> Column:
    """Date of an integer ``yyyymmdd`` key; 0 and null give null."""
    k = _c(col)
    return F.when(
        k > 0,
        F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd"),
    )
