"""Expressions that derive the campaign from a file name and the glacier from a stake id."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from firnflow.functions.text import escape_java_regex
from firnflow.settings import DEFAULTS, Settings

UNKNOWN = "unknown"


def _extract_survey_code(file_name: Column | str, settings: Settings) -> Column:
    """Extract the four digits and optional letter after the keyword, such as ``2324a``, or null if absent."""
    pattern = f"(?i){escape_java_regex(settings.file_keyword)}([0-9]{{4}}[a-z]?)"
    return F.get(F.regexp_extract_all(file_name, F.lit(pattern)), 0)


def parse_campaign(file_name: Column | str, settings: Settings = DEFAULTS) -> Column:
    """The campaign that a file name gives: ``2023-2024`` for ``stakes2324a.xlsx``, null if it gives none."""
    code = _extract_survey_code(file_name, settings)
    return F.concat(
        F.lit("20"), F.substring(code, 1, 2), F.lit("-20"), F.substring(code, 3, 2)
    )


def parse_phase(file_name: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Return the lower-cased phase letter after the campaign digits, or null if absent."""
    letter = F.nullif(
        F.substring(_extract_survey_code(file_name, settings), 5, 1), F.lit("")
    )
    return F.translate(letter, string.ascii_uppercase, string.ascii_lowercase)


def parse_campaign_start_year(
    file_name: Column | str, settings: Settings = DEFAULTS
) -> Column:
    """Return the start year of the file's campaign, or null if absent."""
    return (
        F.substring(_extract_survey_code(file_name, settings), 1, 2).cast("int") + 2000
    )


def parse_source_order(
    file_name: Column | str, settings: Settings = DEFAULTS
) -> Column:
    """Build the survey sort key: ten times the campaign start year, plus 1 for phase a or 2 for phase b."""
    letter = F.substring(_extract_survey_code(file_name, settings), 5, 1)
    phase_order = (
        F.when(letter.isin("a", "A"), 1).when(letter.isin("b", "B"), 2).otherwise(0)
    )
    return (
        parse_campaign_start_year(file_name, settings).cast("long") * 10 + phase_order
    )


def source_order_to_year(source_order: Column) -> Column:
    """Extract the campaign start year from a survey sort key."""
    return F.floor(source_order / 10).cast("int")


def file_labels(file_name: Column | str, settings: Settings = DEFAULTS) -> list[Column]:
    """Derive the ``campaign``, ``phase`` and ``source_order`` columns from a file name."""
    return [
        parse_campaign(file_name, settings).alias("campaign"),
        parse_phase(file_name, settings).alias("phase"),
        parse_source_order(file_name, settings).alias("source_order"),
    ]


def glacier_of(
    stake_id: Column | str, settings: Settings = DEFAULTS, otherwise: str | None = None
) -> Column:
    """Map a stake id to its glacier using the first matching prefix."""
    glacier = F.lit(otherwise).cast("string")
    for prefix, name in reversed(settings.glacier_prefixes):
        glacier = F.when(F.startswith(stake_id, F.lit(prefix)), name).otherwise(glacier)
    return glacier


def glacier_group(settings: Settings = DEFAULTS) -> Column:
    """Build the ``glacier`` grouping column for reports, mapping unmatched prefixes to ``unknown``."""
    return glacier_of("stake_id", settings, UNKNOWN).alias("glacier")
