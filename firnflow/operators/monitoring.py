"""Lost-stake reports and replacement chains extracted from the visit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnflow.functions.labels import parse_source_order
from firnflow.functions.text import contains_ignore_case, escape_java_regex
from firnflow.scale.crowding import skew_aware_left_join
from firnflow.scale.workspace import checkpoint_with_metrics
from firnflow.schemas import require_columns
from firnflow.settings import DEFAULTS, Settings

NOTE_COLUMNS = ("stake_id", "gps_comment", "source_file")


def get_lost_reports(notes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the notes that report a lost stake, with the ``source_order`` of their file."""
    require_columns(notes, NOTE_COLUMNS, "visit notes")
    return notes.filter(
        contains_ignore_case(F.col("gps_comment"), settings.lost_marker)
    ).withColumn("source_order", parse_source_order("source_file", settings))


def first_lost_reports(notes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each stake's first lost report by survey order, date and id, sorting null orders and dates last."""
    report = F.struct(
        F.isnull("source_order").alias("lacks_order"),
        "source_order",
        F.isnull("visit_date").alias("lacks_date"),
        "visit_date",
        "note_id",
        "source_file",
        "gps_comment",
    )
    fields = ("note_id", "source_order", "visit_date", "source_file", "gps_comment")
    return (
        get_lost_reports(notes, settings)
        .groupBy("stake_id")
        .agg(
            F.min(report).alias("first"), F.count_distinct("note_id").alias("n_reports")
        )
        .select("stake_id", *(f"first.{name}" for name in fields), "n_reports")
    )


def extract_replacement_links(
    notes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each newly installed stake's ``predecessor_id`` from the first of its notes that names one."""
    require_columns(notes, ["note_id", "stake_id", "gps_comment"], "visit notes")
    comment = F.col("gps_comment")
    predecessor = F.regexp_extract(
        comment,
        rf"(?iu){escape_java_regex(settings.replaces_marker)}([\p{{L}}\p{{Nd}}]+)",
        1,
    )
    return (
        notes.filter(contains_ignore_case(comment, settings.new_marker))
        .withColumn("named", predecessor)
        .filter(F.col("named") != "")
        .groupBy("stake_id")
        .agg(F.min_by("named", "note_id").alias("predecessor_id"))
    )


def replacement_chains(notes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trace each replacement stake back to ``root_id``, the original stake at its location, ``depth`` links away.

    Pointer jumping resolves a chain of n links in about log2(n) iterations. If an iteration resolves no paths,
    all remaining paths lead into cycles. The join is skew-aware, so when many paths point to one stake (e.g. a
    note copied down a whole sheet), they are not shuffled to a single task.
    """
    initial_state = {
        "root_id": F.col("predecessor_id"),
        "depth": F.lit(1).cast("long"),
        "is_done": F.lit(False),
    }
    paths, metrics = checkpoint_with_metrics(
        extract_replacement_links(notes, settings).withColumns(initial_state),
        n_open=F.count("*"),
    )
    while metrics["n_open"]:
        n_unresolved = metrics["n_open"]
        paths, metrics = checkpoint_with_metrics(
            _jump_pointers(paths, settings.crowded_rows),
            n_open=F.count_if(~F.col("is_done")),
        )
        if metrics["n_open"] == n_unresolved:
            break

    is_done = F.col("is_done")
    return paths.select(
        "stake_id",
        "predecessor_id",
        F.when(is_done, F.col("root_id")).alias("root_id"),
        F.when(is_done, F.col("depth")).alias("depth"),
        (~is_done).alias("has_loop"),
    )


def _jump_pointers(paths: DataFrame, skew_threshold: int) -> DataFrame:
    """Extend each unresolved path with the path of its current ancestor.

    A path is resolved if the ancestor has no path of its own or the ancestor's path is already resolved.
    """
    ancestors = paths.select(
        F.col("stake_id").alias("root_id"),
        F.struct("root_id", "depth", "is_done").alias("onward"),
    )
    extended = skew_aware_left_join(
        paths.filter(~F.col("is_done")), ancestors, "root_id", skew_threshold
    ).select(
        "stake_id",
        "predecessor_id",
        F.coalesce("onward.root_id", "root_id").alias("root_id"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.is_done", F.lit(True)).alias("is_done"),
    )
    return paths.filter("is_done").unionByName(extended)
