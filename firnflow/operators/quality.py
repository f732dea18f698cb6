"""Data quality reports that flag suspect files and fixes for field crews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.dates import SEASON_START_MONTH, days_between, season_year
from firnflow.functions.geometry import vertex
from firnflow.functions.labels import parse_campaign, parse_campaign_start_year
from firnflow.functions.numeric import distance, planar_length
from firnflow.functions.tracks import array_median, bind, speed_between
from firnflow.operators.verdicts import DUPLICATE_DATE, KEPT, OUTLIER, verdict_counts
from firnflow.scale.crowding import split_skewed_keys
from firnflow.scale.medians import aggregate_with_medians
from firnflow.scale.neighbours import find_pairs_within_radius
from firnflow.scale.workspace import prepare_lookup, checkpoint_rows
from firnflow.settings import DEFAULTS, Settings

_STAKE_DAY_KEYS = ["stake_id", "fix_date"]


def file_quality(verdicts: DataFrame) -> DataFrame:
    """Summarize cleaning results per source file. ``verdicts`` must include ``z`` and ``source_file``."""
    return verdicts.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("stake_id").alias("n_stakes"),
        *verdict_counts(),
        F.count_if(F.isnull("z")).alias("n_without_height"),
        F.min("fix_date").alias("first_date"),
        F.max("fix_date").alias("last_date"),
    )


def copied_files(fixes: DataFrame) -> DataFrame:
    """Find duplicate files, which contain exactly the same set of fixes as a file received earlier.

    Sets are compared by size and an order-independent 192-bit fingerprint, which avoids collecting
    file contents or comparing files pairwise.
    """
    fix_cols = ["stake_id", "fix_date", "x", "y", "z"]
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), *fix_cols)).alias(f"h{seed}")
            for seed in range(3)
        )
    )
    files = checkpoint_rows(
        fixes.groupBy("source_file", *fix_cols)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_fixes"),
            fingerprint.alias("fingerprint"),
            F.min("received_at").alias("arrival"),
        )
    )
    originals = prepare_lookup(
        files.groupBy("n_fixes", "fingerprint")
        .agg(
            F.min(F.struct("arrival", "source_file"))["source_file"].alias(
                "original_file"
            ),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    return (
        files.join(originals, ["n_fixes", "fingerprint"])
        .filter(F.col("source_file") != F.col("original_file"))
        .select("source_file", "original_file", "n_fixes")
    )


def same_day_spread(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize the distances from the median position for each stake and day with multiple distinct fixes."""
    regular, skewed = split_skewed_keys(
        fixes.select(*_STAKE_DAY_KEYS, "fix_id", "x", "y"),
        "stake_id",
        settings.crowded_rows,
    )
    spread = _compute_small_day_spread(regular)
    return (
        spread
        if skewed is None
        else spread.unionByName(_compute_large_day_spread(skewed, settings))
    )


def _compute_small_day_spread(fixes: DataFrame) -> DataFrame:
    positions = F.col("spots")
    centre = vertex(array_median(positions["x"]), array_median(positions["y"]))
    return (
        fixes.repartition(*_STAKE_DAY_KEYS)
        .groupBy(_STAKE_DAY_KEYS)
        .agg(F.collect_set(F.struct("fix_id", "x", "y")).alias("spots"))
        .filter(F.size(positions) > 1)
        .withColumn(
            "offsets",
            bind(
                centre,
                lambda median: F.transform(
                    positions, lambda pos: distance(median, pos)
                ),
            ),
        )
        .select(
            *_STAKE_DAY_KEYS,
            F.size("offsets").cast("long").alias("n_fixes"),
            array_median(F.col("offsets")).alias("median_offset_m"),
            F.array_max("offsets").alias("max_offset_m"),
        )
    )


def _compute_large_day_spread(fixes: DataFrame, settings: Settings) -> DataFrame:
    positions = checkpoint_rows(fixes.distinct().drop("fix_id"))
    skew_threshold = settings.crowded_rows
    centres = prepare_lookup(
        aggregate_with_medians(
            positions,
            _STAKE_DAY_KEYS,
            {"centre_x": "x", "centre_y": "y"},
            max_gathered=skew_threshold,
        )
    )
    offset = planar_length(
        F.col("x") - F.col("centre_x"), F.col("y") - F.col("centre_y")
    )
    return aggregate_with_medians(
        positions.join(centres, _STAKE_DAY_KEYS).select(
            *_STAKE_DAY_KEYS, offset.alias("offset")
        ),
        _STAKE_DAY_KEYS,
        {"median_offset_m": "offset"},
        F.count("*").alias("n_fixes"),
        F.max("offset").alias("max_offset_m"),
        max_gathered=skew_threshold,
    ).filter(F.col("n_fixes") > 1)


def campaign_date_mismatches(
    fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fixes dated outside the season in their file name. ``days_outside`` is negative before the season."""
    start_year = parse_campaign_start_year("source_file", settings)
    season_start = F.make_date(start_year, F.lit(SEASON_START_MONTH), F.lit(1))
    clamped_date = F.least(
        F.greatest("fix_date", season_start),
        F.date_sub(F.add_months(season_start, 12), 1),
    )
    return (
        fixes.filter(season_year("fix_date") != start_year)
        .select("fix_id", "stake_id", "fix_date", "source_file")
        .distinct()
        .withColumn("campaign", parse_campaign("source_file", settings))
        .withColumn("days_outside", days_between(clamped_date, "fix_date"))
    )


def height_jumps(tracks: DataFrame, max_deviation_m: float = 25.0) -> DataFrame:
    """Find kept fixes over ``max_deviation_m`` from their stake's median height, given at least three heights."""
    heights = F.array_compact(F.col("track.z"))
    median = F.when(F.size(heights) >= 3, array_median(heights))
    return (
        tracks.withColumn("median_z", median)
        .select("stake_id", "median_z", F.inline("track"))
        .select("fix_id", "stake_id", "fix_date", "z", "median_z")
        .withColumn("deviation_m", F.col("z") - F.col("median_z"))
        .filter(F.abs("deviation_m") > max_deviation_m)
    )


def swapped_axis_fixes(verdicts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find outliers that would pass the speed check with x and y swapped.

    The coordinates of either the outlier or its anchor were entered in the wrong columns. If many outliers
    share one anchor, the anchor is the likely error.
    """
    swapped = F.struct("fix_date", F.col("y").alias("x"), F.col("x").alias("y"))
    return (
        verdicts.filter(F.col("verdict") == OUTLIER)
        .select(
            "fix_id",
            "stake_id",
            "fix_date",
            F.col("anchor.fix_id").alias("anchor_fix_id"),
            "speed",
            speed_between(F.col("anchor"), swapped).alias("swapped_speed"),
        )
        .filter(F.col("swapped_speed") <= settings.max_speed)
        .distinct()
    )


def mislabelled_fixes(
    verdicts: DataFrame, max_distance_m: float = 2.0, max_days: int = 7
) -> DataFrame:
    """Match outliers to the nearest kept fix of another stake within ``max_distance_m`` and ``max_days``."""
    fix = F.struct("fix_id", "stake_id", "fix_date", "x", "y")
    classified = checkpoint_rows(
        verdicts.filter(F.col("verdict") != DUPLICATE_DATE).select(
            fix.alias("fix"), "verdict"
        )
    )
    date = F.col("fix.fix_date")
    candidate_days = F.explode(
        F.sequence(F.unix_date(date) - max_days, F.unix_date(date) + max_days)
    )
    outliers = classified.filter(F.col("verdict") == OUTLIER).distinct()
    kept_fixes = classified.filter(F.col("verdict") == KEPT)

    # A stake has at most one kept fix per day, so at least one of a day's two nearest belongs to another stake.
    pairs = find_pairs_within_radius(
        outliers.select(F.col("fix").alias("query"), candidate_days.alias("day")),
        kept_fixes.select(F.col("fix").alias("target"), F.unix_date(date).alias("day")),
        max_distance_m,
        same=["day"],
        nearest=2,
    )
    return (
        pairs.filter(F.col("query.stake_id") != F.col("target.stake_id"))
        .groupBy("query.fix_id", "query.stake_id", "query.fix_date")
        .agg(F.min(F.struct("distance", "target")).alias("best"))
        .select(
            "fix_id",
            "stake_id",
            "fix_date",
            F.col("best.target.stake_id").alias("likely_stake_id"),
            F.col("best.target.fix_id").alias("match_fix_id"),
            F.col("best.distance").alias("distance_m"),
        )
    )
