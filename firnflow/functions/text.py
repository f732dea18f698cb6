"""Trimming, number parsing and phrase matching for manually entered cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this also removes tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_number(text: Column) -> Column:
    """Parse trimmed text as a finite double, or null if invalid (e.g. decimal commas, units, ``NaN``, ``1e999``)."""
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.cast("double"))
    # Infinity times 0 is NaN. Unlike a condition on the number, this lets Spark parse the text only once.
    return F.nanvl(number + number * 0.0, F.lit(None))


def escape_java_regex(phrase: str) -> str:
    """Return a Java regular expression that matches ``phrase`` literally."""
    return r"\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E"


def contains_ignore_case(text: Column, phrase: str) -> Column:
    """Check whether the text contains the phrase, ignoring case. Returns false for null."""
    return text.isNotNull() & text.rlike("(?iu)" + escape_java_regex(phrase))
