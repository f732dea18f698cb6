"""Ice flow and surface elevation change metrics computed from cleaned tracks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.functions.dates import season_year
from firnflow.functions.labels import glacier_group
from firnflow.functions.numeric import distance, grid_cell
from firnflow.functions.tracks import days_between_points, speed_between
from firnflow.operators.motion import get_measured_velocities
from firnflow.operators.trajectories import get_consecutive_fix_pairs
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.workspace import checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

# Widen the clipping bounds slightly so floating-point error does not exclude a value exactly on a bound.
_CLIP_TOLERANCE_FACTOR = 1 + 1e-12


def glacier_speed_by_season(
    tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean and median segment speed per glacier, season year and season (summer, winter or multi-year)."""
    start, end = F.col("start"), F.col("end")
    n_winters = season_year(end["fix_date"]) - season_year(start["fix_date"])
    segments = get_consecutive_fix_pairs(tracks).select(
        glacier_group(settings),
        season_year(end["fix_date"]).alias("season_year"),
        F.when(n_winters == 0, "summer")
        .when(n_winters == 1, "winter")
        .otherwise("multi_year")
        .alias("season"),
        "stake_id",
        distance(start, end).alias("length"),
        days_between_points(start, end).alias("days"),
        (speed_between(start, end) * settings.days_per_year).alias("speed"),
    )
    # Flag one segment per stake and group to count distinct stakes without another shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("stake_id", "season_year", "season").orderBy("days")
    )
    return aggregate_with_medians(
        segments.withColumn("counts_stake", row_number == 1).drop("stake_id"),
        ["glacier", "season_year", "season"],
        {"median_speed_m_per_year": "speed"},
        F.count("*").alias("n_segments"),
        F.count_if("counts_stake").alias("n_stakes"),
        (settings.days_per_year * F.sum("length") / F.sum("days")).alias(
            "mean_speed_m_per_year"
        ),
        max_gathered=settings.crowded_rows,
    )


def speed_changes(
    tracks: DataFrame, lookback: int = 4, factor: float = 2.0, min_speed: float = 0.02
) -> DataFrame:
    """Return segments faster than both ``min_speed`` m/day and ``factor`` times the baseline speed.

    The baseline is the time-weighted mean speed of the previous ``lookback`` segments.
    """
    start, end = F.col("start"), F.col("end")
    segments = get_consecutive_fix_pairs(tracks).select(
        "stake_id",
        start["fix_date"].alias("date_start"),
        end["fix_date"].alias("date_end"),
        distance(start, end).alias("length"),
        days_between_points(start, end).alias("days"),
    )
    window = (
        Window.partitionBy("stake_id").orderBy("date_end").rowsBetween(-lookback, -1)
    )
    baseline = F.when(
        F.count("*").over(window) == lookback,
        F.sum("length").over(window) / F.sum("days").over(window),
    )
    speed = F.col("length") / F.col("days")
    speeds = segments.select(
        "stake_id",
        "date_start",
        "date_end",
        speed.alias("speed"),
        baseline.alias("usual_speed"),
    )
    return speeds.filter(
        (F.col("speed") > min_speed) & (F.col("speed") > factor * F.col("usual_speed"))
    )


def yearly_positions(tracks: DataFrame) -> DataFrame:
    """Interpolate each stake's position on every 1 January within its track, with the year-over-year displacement."""
    start, end = F.col("start"), F.col("end")
    # Segments exclude their start date. Prepend a zero-length segment to cover tracks that start on 1 January.
    padded_tracks = tracks.withColumn(
        "track", F.array_prepend("track", F.col("track")[0])
    )
    starts_on_jan_1 = (days_between_points(start, end) == 0) & (
        F.dayofyear(start["fix_date"]) == 1
    )
    first_year = F.year(start["fix_date"]) + (~starts_on_jan_1).cast("int")
    last_year = F.year(end["fix_date"])
    year_start = F.make_date("year", F.lit(1), F.lit(1))

    def interpolate_position(axis: str) -> Column:
        numerator = (end[axis] - start[axis]) * F.datediff(
            year_start, start["fix_date"]
        )
        interpolated = start[axis] + F.try_divide(
            numerator, days_between_points(start, end)
        )
        return (
            F.when(end["fix_date"] == year_start, end[axis])
            .otherwise(interpolated)
            .alias(axis)
        )

    year_window = Window.partitionBy("stake_id").orderBy("year")
    return (
        get_consecutive_fix_pairs(padded_tracks)
        .filter(first_year <= last_year)
        .withColumn("year", F.explode(F.sequence(first_year, last_year)))
        .select(
            "stake_id", "year", interpolate_position("x"), interpolate_position("y")
        )
        .withColumns(
            {f"d{axis}_m": F.col(axis) - F.lag(axis).over(year_window) for axis in "xy"}
        )
    )


def height_change_by_band(
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    band_m: int = 100,
    max_change_m: float = 25.0,
) -> DataFrame:
    """Compute the annual surface elevation change per glacier and elevation band.

    Segments whose height changes by more than ``max_change_m`` are excluded. Heights that overflow a long
    are reported under a null ``band_m``.
    """
    start, end = F.col("start"), F.col("end")
    dz = end["z"] - start["z"]
    return (
        get_consecutive_fix_pairs(tracks)
        .filter(F.abs(dz) <= max_change_m)
        .groupBy(
            "stake_id",
            F.try_multiply(grid_cell(start["z"], band_m), F.lit(band_m)).alias(
                "band_m"
            ),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(dz).alias("change"),
            F.sum(days_between_points(start, end)).alias("days"),
        )
        .groupBy(glacier_group(settings), "band_m")
        .agg(
            F.sum("n").alias("n_segments"),
            F.count("*").alias("n_stakes"),
            (settings.days_per_year * F.sum("change") / F.sum("days")).alias(
                "dz_m_per_year"
            ),
        )
    )


@dataclass(frozen=True)
class _ClipState:
    """Sigma-clipping state for one glacier: the current speed bounds and the number of completed iterations."""

    low: float = float("-inf")
    high: float = float("inf")
    passes: int = 0


def clipped_glacier_speed(
    tracks: DataFrame, settings: Settings = DEFAULTS, sigmas: float = 3.0
) -> DataFrame:
    """Compute each glacier's mean speed after iterative sigma clipping at ``sigmas`` standard deviations.

    The retained speeds always form an interval, so each iteration is one aggregation returning a row per glacier.
    """
    speeds = checkpoint_rows(
        get_measured_velocities(tracks, settings).select(
            glacier_group(settings), F.col("speed_m_per_year").alias("speed")
        )
    )
    clip_states: dict[str, _ClipState] = {}
    while True:
        summary = _summarize_clipped_speeds(speeds, clip_states)
        updated_states = {}
        for row in summary.collect():
            max_deviation = sigmas * row["std_speed"] * _CLIP_TOLERANCE_FACTOR
            low = row["mean_speed"] - max_deviation
            high = row["mean_speed"] + max_deviation
            if row["slowest"] < row["fastest"] and (
                row["slowest"] < low or row["fastest"] > high
            ):
                bounds = max(low, row["slowest"]), min(high, row["fastest"])
                updated_states[row["glacier"]] = _ClipState(
                    *bounds, passes=row["n_rounds"] + 1
                )
        if not updated_states:
            return summary.drop("slowest", "fastest")
        clip_states |= updated_states


def _summarize_clipped_speeds(
    speeds: DataFrame, clip_states: dict[str, _ClipState]
) -> DataFrame:
    def lookup_state(field: str) -> Column:
        value = F.lit(getattr(_ClipState(), field))
        for glacier, state in clip_states.items():
            value = F.when(
                F.col("glacier") == glacier, getattr(state, field)
            ).otherwise(value)
        return value

    retained_speed = F.when(
        F.col("speed").between(lookup_state("low"), lookup_state("high")),
        F.col("speed"),
    )
    return speeds.groupBy("glacier").agg(
        F.count("*").alias("n_stakes"),
        F.count(retained_speed).alias("n_remaining"),
        lookup_state("passes").alias("n_rounds"),
        F.avg(retained_speed).alias("mean_speed"),
        F.stddev_pop(retained_speed).alias("std_speed"),
        F.min(retained_speed).alias("slowest"),
        F.max(retained_speed).alias("fastest"),
    )
