"""Immutable configuration for processing a stake network."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Override defaults with ``Settings(max_speed=2)`` or ``dataclasses.replace``.

    Attributes:
        target_date: Date for which positions are predicted.
        max_speed: Speed in metres per day above which a fix is an outlier.
        min_segments: Minimum number of cleaned segments required to compute a stake's velocity.
        days_per_year: Conversion factor from daily to yearly rates.
        recent_campaigns: Number of latest campaigns that count as recent.
        crs: Coordinate reference system. Only waypoints are reprojected, which requires a WGS 84 UTM zone.
        crs_definition: The CRS as a PROJJSON string. Map layers need it unless the CRS is a WGS 84 UTM zone.
        glacier_prefixes: Pairs of case-sensitive stake id prefix and glacier name.
        file_keyword: File name keyword that precedes the campaign's pair of two-digit years.
        year_pivot: Two-digit years below this value are parsed as 20yy, all others as 19yy.
        sheets: Names of the workbook sheets that contain survey data.
        header_row: Sheet row containing the column headers (1-based).
        first_data_row: First sheet row containing data (1-based).
        headers: Required headers of the id, date, x, y and z columns, in that order.
        comment_header: Header of the optional comment column.
        lost_marker: Phrase that crews use to report a lost stake.
        new_marker: Phrase that crews use to report a newly installed stake.
        replaces_marker: Phrase that precedes the id of the stake being replaced.
        crowded_rows: Skew threshold: the maximum rows per stake or group to collect in one task. Larger groups are
            distributed across the cluster. The value affects speed and memory, never results.
        crowded_stakes: Ids of the stakes above the skew threshold, if known. Avoids counting rows per stake.
        table_buckets: Number of buckets for a new incrementally updated table. An update rewrites every affected
            bucket, so a large archive needs many, of about a gigabyte each.
    """

    target_date: dt.date = dt.date(2025, 12, 20)
    max_speed: float = 5.0
    min_segments: int = 2
    days_per_year: float = 365.0
    recent_campaigns: int = 2
    crs: str = "EPSG:32720"
    crs_definition: str | None = None

    # Workbook conventions used by the field crews.
    glacier_prefixes: tuple[tuple[str, str], ...] = (("EH", "hurd"), ("EJ", "johnson"))
    file_keyword: str = "stakes"
    year_pivot: int = 50
    sheets: tuple[str, ...] = ("Stakes Hurd", "Stakes Johnsons")
    header_row: int = 2
    first_data_row: int = 5
    headers: tuple[str, ...] = (
        "Id. estaca",
        "Fecha",
        "X (E-UTM)",
        "Y (N-UTM)",
        "Z (WGS84)",
    )
    comment_header: str = "Comentarios sobre medida GPS"
    lost_marker: str = "ESTACA PERDIDA"
    new_marker: str = "ESTACA NUEVA"
    replaces_marker: str = "sustituye a "

    crowded_rows: int = 100_000
    crowded_stakes: tuple[str, ...] | None = None
    table_buckets: int = 8

    def __post_init__(self) -> None:
        for name in (
            "max_speed",
            "min_segments",
            "days_per_year",
            "recent_campaigns",
            "crowded_rows",
            "table_buckets",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive")
        if len(self.headers) != 5:
            raise ValueError("headers must name the id, date, x, y and z columns")
        if not 0 < self.header_row < self.first_data_row:
            raise ValueError("header_row must lie above first_data_row")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, where dates are ISO strings and tuples are lists or objects."""
        unknown_keys = sorted(set(values) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        converted = {name: _lists_to_tuples(value) for name, value in values.items()}
        if isinstance(converted.get("target_date"), str):
            converted["target_date"] = dt.date.fromisoformat(converted["target_date"])
        return cls(**converted)

    def to_json(self) -> str:
        """Serialize the settings to JSON. Once parsed, the result round-trips through ``from_mapping``."""
        return json.dumps(asdict(self), default=dt.date.isoformat)


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, Mapping):
        return tuple(value.items())
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULTS = Settings()
