"""Column helpers for names, dates and scores shared by every job."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# ICU root collation at primary strength: equal ignoring case and accents,
# ordered as Unicode root collation orders them.  White space still counts.
CI_AI = "UNICODE_CI_AI"

# Patterns are anchored with \A and \z: in Java regex "$" would also match
# before a trailing line break.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A score after trimming spaces: optional plus sign, leading zeros, one digit 1..5.
VALID_STARS = r"\A\+?0*([1-5])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str, exact: bool = False) -> Column:
    """The value two names are matched on: collated ignoring case and accents, or as spelled."""
    return _col(c) if exact else F.collate(_col(c), CI_AI)


def sort_name(c: Column | str) -> Column:
    """Ordering of names in rankings: Unicode root collation ignoring case and accents."""
    return F.collate(_col(c), CI_AI)


def strict_date(c: Column | str) -> Column:
    """Date of text written exactly yyyy-MM-dd naming a real calendar day, else null."""
    c = _col(c)
    real_year = F.substring(c, 1, 4) != F.lit("0000")
    return F.when(c.rlike(DATE_TEXT) & real_year, F.try_to_date(c, "yyyy-MM-dd"))


def star_value(c: Column | str) -> Column:
    """Integer score 1..5 of raw score text, or null.

    Surrounding spaces are removed; what is left must be an optional sign and
    ASCII digits whose value lies in 1..5 (so ``03`` and ``+3`` are 3).
    """
    digit = F.regexp_extract(F.trim(_col(c)), VALID_STARS, 1)
    return F.when(digit != "", digit.cast("int"))


def too_long(c: Column | str, n: int) -> Column:
    return F.char_length(_col(c)) > n


def bad_name(c: Column | str, n: int) -> Column:
    """Null or longer than ``n`` Unicode characters."""
    c = _col(c)
    return c.isNull() | too_long(c, n)


def bad_name_list(c: Column | str, n: int) -> Column:
    """A null list, or one holding a null or over-long entry."""
    c = _col(c)
    return c.isNull() | F.exists(c, lambda x: x.isNull() | (F.char_length(x) > n))


def year_bounds(lo: int, hi: int) -> tuple[Column, Column]:
    """First and last day of an inclusive year range, as far as dates go (years 1..9999).

    A range outside those years gives bounds that no day lies between.

    Comparing dates with these literals lets Parquet min/max statistics prune
    row groups, which ``year(d) BETWEEN`` would not.
    """
    lo_c, hi_c = (max(lo, 1), min(hi, 9999)) if lo <= 9999 and hi >= 1 else (9999, 1)
    return F.make_date(F.lit(lo_c), F.lit(1), F.lit(1)), F.make_date(F.lit(hi_c), F.lit(12), F.lit(31))


def utc_day(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


@F.pandas_udf(StringType())
def plain_letters(names: pd.Series) -> pd.Series:
    """Text without case and accents, character by character, for comparisons that count edits."""
    def plain(name: str | None) -> str | None:
        if name is None or name.isascii():
            return name and name.lower()
        parts = unicodedata.normalize("NFD", name)
        return "".join(c for c in parts if not unicodedata.combining(c)).casefold()

    return names.map(plain)
