"""Jointly estimate each survey file's systematic position offset and the motion of all stakes.

A fix is modelled as stake motion plus file offset plus noise. The two are fitted alternately: motions to the
offset-corrected kept fixes, grouped by stake, and offsets to the motion residuals, grouped by file. The motion
model includes acceleration and an annual cycle; otherwise the summer speed-up shared by a site's stakes would
be mistaken for an offset. Both fits are robust to outliers. Offsets that are indistinguishable from noise
shrink to 0, which also anchors the solution to the original coordinates.

Each stake contributes one observation per file, its first fix in that file, regardless of repeat measurements
or duplicate deliveries. This observation is called a *visit*.

Fixes are shuffled once into blocks partitioned by stake, and files are partitioned into separate blocks. Each
iteration refits only the stakes whose offsets changed, and blocks exchange only changed residuals and offsets.
"""

import logging
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.track_batches import (
    group_tracks_by_length,
    estimate_initial_motion,
)
from firnflow.functions.tracks import POINT_FIELDS, point
from firnflow.models.convergence import iterations, fit_tracks_irls
from firnflow.operators.verdicts import KEPT
from firnflow.scale import blocks
from firnflow.scale.workspace import prepare_lookup_with_count, staged_and_measured

logger = logging.getLogger(__name__)

MAX_TURNS = 12
# Stakes with more rows than this are salted across blocks, in chunks of 256 rows so that duplicates are split too.
MAX_ROWS_TOGETHER = 50_000
_LOT_BITS = 8

_DAYS_PER_CYCLE = 365.25
_FIX_SD_M = 0.05

# Prior scales of the quadratic, sine and cosine coefficients, as fractions of the annual displacement.
_SHAPE_PRIORS = np.array([0.02, 0.05, 0.05])

# A line fits any two fixes exactly, leaving no residual from which to estimate an offset. A median needs
# at least three stakes to reject an outlier.
_MIN_FIXES_PER_STAKE = 3
_MIN_STAKES_PER_FILE = 3

# Residuals are quantized to 1 mm (0.1% for large values), so each is stored as a small integer bin index, or band.
_RESOLUTION = 1e-3
_INFINITE_BAND = 2**20

# Standard error of the median of n normally distributed values, in units of IQR / sqrt(n).
_MEDIAN_ERROR = 0.93

_LABELS = ["fix_id", "stake_id", "fix_date", "source_file"]
_OFFSETS = ["offset_x_m", "offset_y_m"]
_ADJUSTED = [*_OFFSETS, "x_adjusted", "y_adjusted", "vx", "vy", "residual_m"]
_FILES = "source_file string, n_fixes long, n_stakes long, offset_x_m double, offset_y_m double, offset_se_m double"


class SurveyAdjustment(NamedTuple):
    """Per-file offset estimates and the offset-corrected fixes."""

    files: DataFrame
    fixes: DataFrame


def adjust_surveys(verdicts: DataFrame, max_turns: int = MAX_TURNS) -> SurveyAdjustment:
    """Fit file offsets and stake motions until no offset changes by more than its standard error.

    ``verdicts`` must include a ``source_file`` column.

    ``files`` contains the distinct fix count ``n_fixes``, the contributing stake count ``n_stakes``, ``offset_x_m``,
    ``offset_y_m`` and their standard error ``offset_se_m``. The last three are null for a file with too few stakes
    to distinguish an offset from an outlier, and its fixes are left unadjusted. ``fixes`` has one row per input row,
    with the adjusted position, the stake's mean velocity in m/day and ``residual_m``, the distance from the fitted
    motion. Velocity and residual are null for a stake with one kept fix. Duplicate rows do not affect the estimates.
    """
    spark = verdicts.sparkSession
    fixes = verdicts.select(
        *_LABELS, "x", "y", (F.col("verdict") == KEPT).alias("is_kept")
    )
    fixes = fixes.withColumn(
        "lot", F.hash(F.shiftright(F.monotonically_increasing_id(), _LOT_BITS))
    )
    fixes, metrics = staged_and_measured(fixes, "fixes", n_rows=F.count("*"))
    n_blocks = blocks.choose_block_count(spark, metrics.get("n_rows", 0))
    rows = blocks.partition_into_blocks(_assign_blocks(fixes, n_blocks), n_blocks)
    stakes = blocks.map_and_persist_blocks("stakes", _build_stake_block, rows)
    files = blocks.map_and_persist_blocks(
        "files", _build_file_block, blocks.shuffle_messages(stakes)
    )

    motions = shifts = None
    for _ in iterations("The shifts of the survey files", max_turns):
        previous_rdds = [] if motions is None else [motions, shifts]
        update_inputs = (
            [motions, blocks.shuffle_messages(shifts)] if previous_rdds else []
        )
        motions = blocks.map_and_persist_blocks(
            "motions", _fit_motions, stakes, *update_inputs
        )
        shifts = blocks.map_and_persist_blocks(
            "shifts",
            _fit_shifts,
            files,
            *previous_rdds[1:],
            blocks.shuffle_messages(motions),
        )
        n_unconverged_files = shifts.values().map(lambda block: block[1].n_moving).sum()
        for rdd in previous_rdds:
            rdd.unpersist()
        if not n_unconverged_files:
            break
    if (
        n_unconverged_stakes := motions.values()
        .map(lambda block: int((~block[1].is_settled).sum()))
        .sum()
    ):
        logger.warning(
            "The motion of %d stakes did not settle; their last estimate is used",
            n_unconverged_stakes,
        )

    schema = fixes.select(
        *_LABELS, *(F.lit(None).cast("double").alias(name) for name in _ADJUSTED)
    ).schema
    return SurveyAdjustment(
        blocks.blocks_to_dataframe(
            spark, _FILES, _build_file_offsets_table, files, shifts
        ),
        blocks.blocks_to_dataframe(
            spark,
            schema,
            _build_adjusted_fixes_table,
            rows,
            stakes,
            motions,
            blocks.shuffle_messages(shifts),
        ),
    )


def _assign_blocks(fixes: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each fix a stake ``block`` and a ``file_block``, salting skewed stakes.

    A row contributes ``n_fixes`` to its visit, belongs to the track if ``is_kept``, and appears in the output if
    ``is_input``. A skewed stake has separate rows for each role: its input rows and visits are salted across several
    blocks, and its track is replicated to each of them. Track length is bounded by the number of calendar days.
    """

    def add_block_columns(
        rows: DataFrame, salt: Column, **literal_columns: object
    ) -> DataFrame:
        rows = rows.withColumns(
            {name: F.lit(value) for name, value in literal_columns.items()}
        )
        return rows.select(
            *(*_LABELS, "x", "y", "is_kept", "is_input", "n_fixes"),
            F.pmod(F.hash("stake_id").cast("long") + salt, F.lit(n_blocks))
            .cast("int")
            .alias(blocks.BLOCK_COLUMN),
            F.pmod(F.hash("source_file"), F.lit(n_blocks)).alias("file_block"),
        )

    n_parts = F.least(F.ceil(F.count("*") / MAX_ROWS_TOGETHER), F.lit(n_blocks))
    skewed_stakes, n_skewed = prepare_lookup_with_count(
        fixes.groupBy("stake_id").agg(n_parts.alias("n_parts")).where("n_parts > 1")
    )
    unskewed = add_block_columns(
        fixes.join(skewed_stakes, "stake_id", "left_anti"),
        F.lit(0),
        is_input=True,
        n_fixes=1,
    )
    if not n_skewed:
        return unskewed

    skewed = fixes.join(skewed_stakes, "stake_id")
    visits = skewed.groupBy("stake_id", "n_parts", "source_file")
    visits = visits.agg(
        F.min(point()).alias("first"), F.count_distinct("fix_id").alias("n_fixes")
    )
    visits = visits.select("*", "first.*")
    tracks = skewed.where("is_kept").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    return (
        unskewed.union(
            add_block_columns(
                visits,
                F.pmod(F.xxhash64("source_file"), "n_parts"),
                is_kept=False,
                is_input=False,
            )
        )
        .union(add_block_columns(tracks, F.col("part"), is_input=False, n_fixes=0))
        .union(
            add_block_columns(
                skewed,
                F.pmod("lot", "n_parts"),
                is_kept=False,
                is_input=True,
                n_fixes=0,
            )
        )
    )


def _factorize_last_column(
    rows: pa.Table, *order: str
) -> tuple[np.ndarray, np.ndarray]:
    """Integer-encode the last ``order`` column in sort order. Return each row's code and one row index per code."""
    codes = rows[order[-1]].combine_chunks().dictionary_encode(null_encoding="encode")
    row_indices = np.empty(len(codes.dictionary), np.int64)
    row_indices[codes.indices.to_numpy()] = np.arange(len(rows))
    sort_order = pc.sort_indices(
        rows.select(order).take(row_indices), [(name, "ascending") for name in order]
    ).to_numpy()
    return (
        np.argsort(sort_order).astype(np.int32)[codes.indices.to_numpy()],
        row_indices[sort_order],
    )


def _extract_days_and_positions(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    positions = np.column_stack([rows[axis].to_numpy() for axis in "xy"]).astype(
        np.float64, copy=False
    )
    return rows["fix_date"].cast(pa.int32()).to_numpy(), positions


def _build_stake_block(rows: bytes) -> SimpleNamespace:
    """Index a block's tracks and contributing visits, and build the messages registering them with the file blocks."""
    table = blocks.deserialize_block(rows)
    (stake_codes, stake_rows), (file_codes, file_rows) = _factorize_last_column(
        table, "stake_id"
    ), _factorize_last_column(table, "file_block", "source_file")
    days, positions = _extract_days_and_positions(table)
    points = table.select(POINT_FIELDS).add_column(0, "stake", [stake_codes])
    sorted_rows = pc.sort_indices(
        points, [(name, "ascending") for name in points.column_names]
    ).to_numpy()
    sorted_rows = sorted_rows.astype(np.int32)

    kept_rows = sorted_rows[table["is_kept"].to_numpy()[sorted_rows]]
    n_kept = np.bincount(stake_codes[kept_rows], minlength=len(stake_rows))
    visit_keys = file_codes.astype(np.int64) * len(stake_rows) + stake_codes
    counted_rows = sorted_rows[table["n_fixes"].to_numpy()[sorted_rows] > 0]
    visit_rows = counted_rows[np.unique(visit_keys[counted_rows], return_index=True)[1]]
    visit_rows = visit_rows[n_kept[stake_codes[visit_rows]] >= _MIN_FIXES_PER_STAKE]

    distinct = (
        table.select(["fix_id", "n_fixes"])
        .append_column("visit", [visit_keys])
        .flatten()
    )
    distinct = distinct.group_by(distinct.column_names, use_threads=False).aggregate([])
    n_fixes = np.bincount(
        distinct["visit"].to_numpy() // len(stake_rows),
        distinct["n_fixes"].to_numpy(),
        len(file_rows),
    )
    counts = np.column_stack(
        [
            n_fixes.astype(np.int64),
            np.bincount(file_codes[visit_rows], minlength=len(file_rows)),
        ]
    )
    names = table["source_file"].take(file_rows).to_numpy()
    file_block_ids = table["file_block"].to_numpy()
    file_slices = blocks.get_block_slices(file_block_ids[file_rows])
    return SimpleNamespace(
        stake=stake_codes,
        file=file_codes,
        days=days,
        positions=positions,
        kept=kept_rows,
        n_kept=n_kept,
        visits=visit_rows,
        n_files=len(file_rows),
        shared_files=file_slices,
        shared_visits=blocks.get_block_slices(file_block_ids[visit_rows]),
        outbox={
            block_id: (names[file_slice].tolist(), *counts[file_slice].T.tolist())
            for block_id, file_slice in file_slices.items()
        },
    )


def _build_file_block(inbox: dict[int, tuple[list, list, list]]) -> SimpleNamespace:
    """Aggregate per-file counts from the stake blocks, and map each incoming entry and visit to its file."""
    senders = sorted(inbox)
    names, n_fixes, n_visits = (
        [value for sender in senders for value in inbox[sender][i]] for i in range(3)
    )
    senders = np.repeat(senders, [len(inbox[sender][0]) for sender in senders])
    file_entries = pa.table({"source_file": pa.array(names, pa.string())})
    file_codes, file_rows = _factorize_last_column(file_entries, "source_file")
    return SimpleNamespace(
        names=file_entries["source_file"].take(file_rows),
        n_fixes=np.bincount(file_codes, n_fixes).astype(np.int64),
        n_stakes=np.bincount(file_codes, n_visits).astype(np.int64),
        mentioned=file_codes,
        visited=np.repeat(file_codes, n_visits),
        shared_files=blocks.get_block_slices(senders),
        shared_visits=blocks.get_block_slices(np.repeat(senders, n_visits)),
    )


def _fit_motions(
    stakes: SimpleNamespace,
    motions: SimpleNamespace | None = None,
    inbox: blocks.Messages | None = None,
) -> SimpleNamespace:
    """Refit stakes whose offsets changed (all on the first iteration) and send changed residuals to the file blocks."""
    n_stakes = len(stakes.n_kept)
    kept_rows = stakes.kept
    needs_refit = (stakes.n_kept > 0) & (motions is None)
    motions = motions or SimpleNamespace(
        offsets=np.zeros((stakes.n_files, 2)),
        middles=np.zeros(n_stakes),
        terms=np.zeros((n_stakes, 5, 2)),
        is_settled=np.ones(n_stakes, bool),
        bands=np.zeros((len(stakes.visits), 2), np.int32),
    )
    previous_offsets = np.nan_to_num(motions.offsets)
    motions.offsets = blocks.apply_inbox_changes(
        motions.offsets, inbox, stakes.shared_files
    )
    offsets = np.nan_to_num(motions.offsets)
    needs_refit[
        stakes.stake[
            kept_rows[(offsets != previous_offsets).any(axis=1)[stakes.file[kept_rows]]]
        ]
    ] = True

    refit_indices = np.flatnonzero(needs_refit)
    kept_rows = kept_rows[np.repeat(needs_refit, stakes.n_kept)]
    for stake_indices, point_indices in group_tracks_by_length(
        np.r_[0, np.cumsum(stakes.n_kept[refit_indices])]
    ):
        stake_indices = refit_indices[stake_indices]
        point_indices = kept_rows[point_indices]
        years = stakes.days[point_indices] / _DAYS_PER_CYCLE
        corrected = (
            stakes.positions[point_indices] - offsets[stakes.file[point_indices]]
        )
        motions.middles[stake_indices] = years.mean(axis=1)
        motions.terms[stake_indices], motions.is_settled[stake_indices] = (
            _fit_motion_coefficients(years, corrected)
        )

    bands = motions.bands.copy()
    is_refitted = needs_refit[stakes.stake[stakes.visits]]
    bands[is_refitted] = _bin_residuals(
        _compute_residuals(stakes, motions, stakes.visits[is_refitted], 0.0)
    )
    motions.outbox, motions.bands = (
        blocks.changes(motions.bands, bands, stakes.shared_visits),
        bands,
    )
    return motions


def _compute_residuals(
    stakes: SimpleNamespace,
    motions: SimpleNamespace,
    rows: np.ndarray,
    offsets: np.ndarray | float,
) -> np.ndarray:
    """Subtract offsets and fitted motion from the rows' positions, using the basis of ``_fit_motion_coefficients``."""
    stake_codes = stakes.stake[rows]
    years = stakes.days[rows, None] / _DAYS_PER_CYCLE
    time = years - motions.middles[stake_codes, None]
    basis = (
        1.0,
        time,
        time * time,
        np.sin(2 * np.pi * years),
        np.cos(2 * np.pi * years),
    )
    fitted = sum(
        motions.terms[stake_codes, term] * value for term, value in enumerate(basis)
    )
    return stakes.positions[rows] - offsets - fitted


def _bin_residuals(residuals: np.ndarray) -> np.ndarray:
    """Quantize the inverse hyperbolic sine of each residual into bins of width ``_RESOLUTION``."""
    with np.errstate(all="ignore"):
        bands = np.rint(
            np.log(residuals + np.sqrt(residuals * residuals + 1)) / _RESOLUTION
        )
    return np.nan_to_num(
        bands, nan=_INFINITE_BAND, posinf=_INFINITE_BAND, neginf=-_INFINITE_BAND
    ).astype(np.int32)


def _compute_quartiles(
    bands: np.ndarray, files: SimpleNamespace, wanted: np.ndarray
) -> np.ndarray:
    """Compute exact quartiles of the binned residuals along one axis, with a column per file selected by ``wanted``."""
    stride = 4 * _INFINITE_BAND
    counts = files.n_stakes
    sorted_bands = (
        np.sort(files.visited.astype(np.int64) * stride + bands + _INFINITE_BAND)
        % stride
        - _INFINITE_BAND
    )
    ranks = (np.cumsum(counts) - counts)[wanted] + np.array([[0.25], [0.5], [0.75]]) * (
        counts[wanted] - 1
    )
    lower_ranks = np.floor(ranks)
    upper_ranks = np.ceil(ranks)
    low, high = (
        np.sinh(sorted_bands[rank.astype(np.int64)] * _RESOLUTION)
        for rank in (lower_ranks, upper_ranks)
    )
    return np.where(
        low == high, low, (upper_ranks - ranks) * low + (ranks - lower_ranks) * high
    )


def _fit_shifts(
    files: SimpleNamespace,
    shifts: SimpleNamespace | None = None,
    inbox: blocks.Messages | None = None,
) -> SimpleNamespace:
    """Estimate each file's offset (NaN if it has too few stakes) and send changed offsets to the stake blocks."""
    n_files = len(files.n_stakes)
    has_enough_stakes = files.n_stakes >= _MIN_STAKES_PER_FILE
    if shifts is None:
        shifts = SimpleNamespace(
            bands=np.zeros((len(files.visited), 2), np.int32),
            offsets=np.zeros((n_files, 2)),
        )
    bands = blocks.apply_inbox_changes(shifts.bands, inbox, files.shared_visits)
    offsets = np.full((n_files, 2), np.nan)
    std_errors = np.full(n_files, np.nan)
    with np.errstate(all="ignore"):
        q1, median, q3 = np.dstack(
            [
                _compute_quartiles(axis_bands, files, has_enough_stakes)
                for axis_bands in bands.T
            ]
        )
        iqr = np.maximum(np.linalg.norm(q3 - q1, axis=1), _FIX_SD_M)
        magnitude = np.linalg.norm(median, axis=1)
        std_error = _MEDIAN_ERROR * iqr / np.sqrt(files.n_stakes[has_enough_stakes])
        shrinkage_factor = np.where(
            magnitude > std_error, 1 - (std_error / magnitude) ** 2, 0.0
        )
        offsets[has_enough_stakes], std_errors[has_enough_stakes] = (
            shrinkage_factor[:, None] * median + 0.0,
            std_error,
        )
    offset_changes = np.linalg.norm(
        np.nan_to_num(offsets) - np.nan_to_num(shifts.offsets), axis=1
    )
    return SimpleNamespace(
        bands=bands,
        offsets=offsets,
        errors=std_errors,
        n_moving=int((offset_changes > std_errors).sum()),
        outbox=blocks.changes(
            shifts.offsets[files.mentioned],
            offsets[files.mentioned],
            files.shared_files,
        ),
    )


def _build_file_offsets_table(
    files: SimpleNamespace, shifts: SimpleNamespace
) -> pa.Table:
    estimates = (
        pa.array(values, from_pandas=True)
        for values in (*shifts.offsets.T, shifts.errors)
    )
    names = ["source_file", "n_fixes", "n_stakes", *_OFFSETS, "offset_se_m"]
    return pa.table([files.names, files.n_fixes, files.n_stakes, *estimates], names)


def _build_adjusted_fixes_table(
    rows: bytes,
    stakes: SimpleNamespace,
    motions: SimpleNamespace,
    inbox: blocks.Messages | None = None,
) -> pa.Table:
    table = blocks.deserialize_block(rows)
    input_rows = np.flatnonzero(table["is_input"].to_numpy())
    table = table.select(_LABELS).take(input_rows)
    stake_codes = stakes.stake[input_rows]
    offsets = blocks.apply_inbox_changes(motions.offsets, inbox, stakes.shared_files)[
        stakes.file[input_rows]
    ]
    applied_offsets = np.nan_to_num(offsets)
    residuals = np.linalg.norm(
        _compute_residuals(stakes, motions, input_rows, applied_offsets), axis=1
    )
    fitted = np.column_stack(
        [motions.terms[stake_codes, 1] / _DAYS_PER_CYCLE, residuals]
    )
    fitted[stakes.n_kept[stake_codes] <= 1] = np.nan
    estimates = (
        *offsets.T,
        *(stakes.positions[input_rows] - applied_offsets).T,
        *fitted.T,
    )
    return pa.table(
        [*table.columns, *(pa.array(values, from_pandas=True) for values in estimates)],
        _LABELS + _ADJUSTED,
    )


def _fit_motion_coefficients(
    years: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit equal-length tracks to the basis (1, t, t^2, sin, cos). Return the coefficients and convergence flags."""
    time = years - years.mean(axis=1, keepdims=True)
    basis = np.dstack(
        [
            np.ones_like(time),
            time,
            time**2,
            np.sin(2 * np.pi * years),
            np.cos(2 * np.pi * years),
        ]
    )
    origin = np.median(positions, axis=1, keepdims=True)
    identity = np.eye(basis.shape[-1])
    displacements = positions - origin
    coefficients = np.zeros((len(years), len(identity), 2))
    is_converged = np.ones(len(years), bool)
    if years.shape[1] > 1:
        speed, initial_residuals = estimate_initial_motion(years, displacements)
        prior_precision = np.zeros(coefficients.shape[:2])
        prior_precision[:, 2:] = (_SHAPE_PRIORS * (speed[:, None] + _FIX_SD_M)) ** -2.0

        def refit(indices: np.ndarray, residuals: np.ndarray) -> np.ndarray:
            weighted_basis = basis[indices].mT / (_FIX_SD_M**2 + residuals**2)[:, None]
            normal_matrix = (
                weighted_basis @ basis[indices]
                + prior_precision[indices][..., None] * identity
            )
            coefficients[indices] = np.linalg.solve(
                normal_matrix * (1 + 1e-12 * identity),
                weighted_basis @ displacements[indices],
            )
            return np.linalg.norm(
                displacements[indices] - basis[indices] @ coefficients[indices], axis=-1
            )

        is_converged = fit_tracks_irls(refit, initial_residuals)
    coefficients[:, :1] += origin
    return coefficients, is_converged
