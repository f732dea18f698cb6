"""Expressions for parsing manually entered day-first dates and assigning dates to field seasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnflow.functions.text import trim_whitespace
from firnflow.settings import DEFAULTS, Settings

SEASON_START_MONTH = 9

_SHORT_YEAR_DATE = r"\A[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_FULL_YEAR_DATE = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
_SECONDS_PER_DAY = 86_400


def normalize_date(raw_date: Column, settings: Settings = DEFAULTS) -> Column:
    """Trim whitespace and replace slashes with dashes. Add the century only to exact ``dd-mm-yy`` matches."""
    text = F.replace(trim_whitespace(raw_date), F.lit("/"), F.lit("-"))
    short_year = F.substring(text, 7, 2)
    century = F.when(short_year.try_cast("int") < settings.year_pivot, "20").otherwise(
        "19"
    )
    return F.when(
        text.rlike(_SHORT_YEAR_DATE),
        F.concat(F.substring(text, 1, 6), century, short_year),
    ).otherwise(text)


def parse_date(normalized: Column) -> Column:
    """Parse normalised text as day-month-year with a four-digit year. Invalid input returns null and never raises."""
    return F.try_to_date(
        F.when(normalized.rlike(_FULL_YEAR_DATE), normalized), "d-M-yyyy"
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def season_year(date: Column | str) -> Column:
    """Return the start year of the date's field season. Seasons run from September to August."""
    return F.year(date) - (F.month(date) < SEASON_START_MONTH).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
