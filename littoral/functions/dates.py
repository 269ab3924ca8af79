"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else gives NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def iso_date_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")
