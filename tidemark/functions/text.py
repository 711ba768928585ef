"""Text parsing and normalisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would also match before a final line break.
# A business time as the source writes it: date, one separator (space, '-' or
# ':'), time, and an optional fraction of one to six digits.
TIMEVAR_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ :-])([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TWENTY_DIGITS = r"^[0-9]{20}\z"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR_NAMES = {" ": "space", "-": "hyphen", ":": "colon"}


def simple_lower(col: Column) -> Column:
    """Lower case by the Unicode simple mapping, one character at a time.

    Spark's ``lower`` follows Java's full, context-sensitive mapping, which
    differs from the simple one only for capital dotted I (to 'i' plus a
    combining dot) and for a final capital sigma (to the final form). Both are
    mapped to their simple lower case first.
    """
    return F.lower(F.translate(col, "İΣ", "iσ"))


def parse_date(col_name: str) -> Column:
    """The date written as exactly ``yyyy-MM-dd`` on the Gregorian calendar, year 1 or later; else NULL."""
    col = F.col(col_name)
    well_formed = col.rlike(DATE_PATTERN) & (F.substring(col, 1, 4) != F.lit("0000"))
    return F.when(well_formed, F.expr(f"try_to_date(`{col_name}`, 'yyyy-MM-dd')"))


def parse_timevar(col_name: str) -> tuple[Column, Column]:
    """(timestamp, separator name) of a business time text, both NULL when not accepted.

    The text must match ``TIMEVAR_PATTERN`` with no surrounding white space and
    name a real calendar date and time (hour 00-23, minute and second 00-59,
    year 1 or later).
    """
    col = F.col(col_name)

    def part(i: int) -> Column:
        return F.regexp_extract(col, TIMEVAR_PATTERN, i)

    matched = col.rlike(TIMEVAR_PATTERN)
    year, month, day = part(1).cast("int"), part(2).cast("int"), part(3).cast("int")
    hour, minute, second = part(5).cast("int"), part(6).cast("int"), part(7)
    fraction = F.when(part(9) == "", F.lit("0")).otherwise(part(9))
    seconds = F.concat(second, F.lit("."), fraction).cast("decimal(8,6)")
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (second.cast("int") <= 59)
    ts = F.call_function("try_make_timestamp_ntz", year, month, day, hour, minute, seconds)
    parsed = F.when(matched & in_range, ts)
    sep = part(4)
    name = (F.when(sep == " ", F.lit("space")).when(sep == "-", F.lit("hyphen"))
            .when(sep == ":", F.lit("colon")))
    return parsed, F.when(parsed.isNotNull(), name)


def mask_quoted(col: Column) -> Column:
    """Replace every double-quoted part, quotes included, by ``"?"``."""
    return F.regexp_replace(col, r'"[^"]*"', '"?"')


def leading_keyword(col: Column) -> Column:
    """The first run of non-white-space characters, upper-cased; '' for blank text."""
    return F.upper(F.regexp_extract(col, r"^\s*(\S+)", 1))
