"""Date parsing and labelling as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

# Compact date text in the count feed: exactly eight ASCII digits, yyyyMMdd.
COMPACT_DATE_PATTERN = "^[0-9]{8}$"
COMPACT_DATE_FORMAT = "yyyyMMdd"
# Month label as shown in reports: 'January, 2017'; the year is not padded.
MONTH_LABEL_FORMAT = "MMMM, y"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_to_date(text: Column | str) -> Column:
    """yyyyMMdd text to a date; anything that names no real day gives NULL.

    Nothing is trimmed: ' 20180401', '2017-03-01', '20190230' and '' all
    give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(COMPACT_DATE_PATTERN),
                  F.try_to_date(t, COMPACT_DATE_FORMAT))


def choose(index: Column | str, *values: str) -> Column:
    """1-based pick from a list of values; NULL when out of range or NULL."""
    return F.get(F.array(*[F.lit(v) for v in values]), _col(index) - 1)


def month_name(d: Column | str) -> Column:
    """English name of the date's month."""
    return choose(F.month(_col(d)), *MONTH_NAMES)


def month_label(d: Column | str) -> Column:
    """'January, 2017' style label of a date; NULL for NULL."""
    return F.date_format(_col(d), MONTH_LABEL_FORMAT)


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def parse_month_label(label: Column | str) -> Column:
    """'March, 2017' (any letter case) to midnight of the 1st, no time zone.

    Text that is not a month name, a comma, a space and a year raises an
    error instead of giving NULL, so a bad label stops the job.
    """
    t = _col(label)
    parsed = F.try_to_timestamp(t, F.lit(MONTH_LABEL_FORMAT)).cast("timestamp_ntz")
    return F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a month label: "), t))
        .cast("timestamp_ntz")).otherwise(parsed)
