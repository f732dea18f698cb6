"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

The 64 bits of a fingerprint form a ring of m segments. If two fingerprints are within Hamming distance d, there is
a starting segment from which every chain of l consecutive segments has at most l * d / m differing bits. With
m = d + 1, the first segment of such a chain matches exactly and the second differs in at most one bit.

These two conditions define the shuffle keys: for d = 3, fingerprints are compared only if they share a 28-bit key.
Candidate pairs are then filtered on the longer chains, and finally on the full Hamming distance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.llm.batches import (
    WordWindow,
    owners,
    apply_text_udf,
    concat_ranges,
    iter_word_windows,
)
from firnflow.llm.components import find_component_roots
from firnflow.llm.documents import select_texts
from firnflow.scale.crowding import repartition_for_compute
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    prepare_lookup_with_count,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 1_024
HASH_SEED = 42

_PARTS_PER_SEGMENT = 4


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a long. Each bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle is joined with spaces, hashed with XXH64
    and weighted by its frequency. A text with fewer than ``shingle_words`` words is a single shingle; a null text
    or one with no words hashes to zero. Long texts are processed in windows, which does not affect the result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null texts and texts with no words have fingerprint zero, which is
    matched like any other. Rows with a null id still connect other rows, but ``component_id`` is null only if every
    id in the component is null. Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    fingerprints = select_texts(docs).select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(checkpoint_rows(fingerprints), max_distance).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties are broken by text hash. If both id and text are equal, one row is kept arbitrarily.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    simhash = fingerprint(F.col("text"), shingle_words)
    fingerprints = docs.select(
        "doc_id", row_key.alias("row"), simhash.alias("fingerprint")
    )
    fingerprints = checkpoint_rows(
        fingerprints.groupBy("doc_id", "row", "fingerprint").count()
    )
    grouped = checkpoint_rows(group_fingerprints(fingerprints, max_distance))
    keys_to_keep = grouped.groupBy("root").agg(F.min("row").alias("row"))
    keys_to_drop = prepare_lookup(
        grouped.join(keys_to_keep, "row", "left_anti").select("row")
    )
    keyed_docs = docs.select(F.struct("*").alias("columns"), row_key.alias("row")).join(
        keys_to_drop, "row", "left_anti"
    )
    duplicate_keys, n_duplicate_keys = prepare_lookup_with_count(
        grouped.filter(F.col("count") > 1).select("row")
    )
    if n_duplicate_keys:
        deduplicated = keyed_docs.join(
            duplicate_keys, "row", "left_semi"
        ).dropDuplicates(["row"])
        keyed_docs = keyed_docs.join(duplicate_keys, "row", "left_anti").unionByName(
            deduplicated
        )
    return keyed_docs.select("columns.*")


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add each group's minimum ``fingerprint`` as ``root`` and its minimum ``doc_id`` as ``component_id``.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the search.
    """
    nodes = checkpoint_rows(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    roots = find_component_roots(
        find_spanning_edges(nodes.select("fingerprint"), max_distance, tile_size)
    )
    nodes = nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    components = nodes.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("size")
    )
    membership = nodes.join(
        prepare_lookup(components.filter(F.col("size") > 1)), "root"
    )
    return df.join(
        prepare_lookup(membership.select("fingerprint", "root", "component_id")),
        "fingerprint",
        "left",
    ).select(
        *df.columns,
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all near-duplicate pairs.

    To limit skew, a bucket with more than ``tile_size`` fingerprints is split into tiles, and each pair of tiles is
    compared in its own cell. A cell emits at most one edge per fingerprint, no matter how many of its pairs match.
    """
    key_masks, chain_masks = _build_probe_masks(max_distance)
    keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
            for mask in key_masks.tolist()
        )
    )
    entries = nodes.select("fingerprint", F.posexplode(keys).alias("probe", "bits"))
    tile_counts = entries.groupBy("probe", "bits").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    entries = entries.join(
        prepare_lookup(tile_counts.filter(F.col("n_tiles") > 1)),
        ["probe", "bits"],
        "left",
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    cells = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).select(
        F.xxhash64(
            "probe", "bits", F.least(tile, "other"), F.greatest(tile, "other")
        ).alias("cell"),
        F.col("probe").cast("long"),
        "fingerprint",
    )
    find_edges = partial(
        _link_cells, chain_masks=chain_masks, max_distance=max_distance
    )
    return (
        repartition_for_compute(cells, ["cell"])
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "one long, other long")
    )


def _build_probe_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit masks for each probe's key and for its chains of 1, 2, ... segments.

    A key covers one full segment and all but one part of the next, since a single differing bit affects only one part.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    segments = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance + 1
    )
    key_masks, chain_masks = [], []
    for start in range(len(segments)):
        ring = segments[start:] + segments[:start]
        chain = np.cumsum([segment.sum() for segment in ring])
        second_idx = min(1, max_distance)
        for part in np.array_split(ring[second_idx], _PARTS_PER_SEGMENT):
            key_masks.append(chain[0] | (chain[second_idx] - part.sum()))
            chain_masks.append(chain)
    return np.array(key_masks).view(np.int64), np.array(chain_masks)


def _link_cells(
    batches: Iterator[pa.RecordBatch], chain_masks: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by cell, buffering the last cell since it may continue in the next batch."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _spanning_forest(*complete, chain_masks, max_distance)
    yield _spanning_forest(*pending, chain_masks, max_distance)


def _spanning_forest(
    cells: np.ndarray,
    probes: np.ndarray,
    fingerprints: np.ndarray,
    chain_masks: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Compare all pairs within each cell, merge matches with union-find, and return the edges to each root."""
    n_segments = chain_masks.shape[1]
    n_following = (
        np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    )
    rows = np.arange(len(cells))
    root = np.arange(len(cells))
    for offset in range(1, n_following.max(initial=0) + 1):
        left = rows = rows[n_following[rows] >= offset]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        for length in range(2, n_segments):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[probes[left], length - 1]
            )
            is_candidate = chain_distance <= length * max_distance // n_segments
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        while (left := left[root[left] != root[left + offset]]).size:
            pair_roots = root[left], root[left + offset]
            root[np.maximum(*pair_roots)] = np.minimum(*pair_roots)
            while (root != root[root]).any():
                root = root[root]
    has_parent = root != np.arange(len(cells))
    return pa.record_batch(
        {"one": fingerprints[has_parent], "other": fingerprints[root[has_parent]]}
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64))
    for window in iter_word_windows(texts, context=shingle_words):
        bit_votes[window.rows] += _sum_bit_votes(*_hash_shingles(window, shingle_words))
    return pa.array(
        np.packbits(bit_votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    window: WordWindow, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the shingles ending in this window and the shingle count per text.

    Windows overlap by a full shingle, so the last window is shorter than a shingle only if the entire text is.
    """
    words = window.words
    all_words = pa.ListArray.from_arrays(
        [0, len(words.values)], words.values.cast(pa.binary())
    )
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(words.values).to_numpy() + 1)]
    )

    width = np.clip(words.counts, 1 if window.is_last else shingle_words, shingle_words)
    n_counted = window.n_carried // shingle_words
    n_shingles = np.maximum(words.counts - width + 1 - n_counted, 0)
    text_idx = owners(n_shingles)
    start_idx = concat_ranges(words.starts + n_counted, n_shingles)
    bounds = zip(
        memoryview(offsets[start_idx]),
        memoryview(offsets[start_idx + width[text_idx]] - 1),
    )
    digest = xxhash.xxh64_intdigest
    return (
        np.fromiter(
            (digest(joined[start:stop], HASH_SEED) for start, stop in bounds),
            "<u8",
            len(start_idx),
        ),
        n_shingles,
    )


def _sum_bit_votes(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Return, per text and bit position, the number of hashes with the bit set minus the number with it unset."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = 256 * owners(n_shingles)
    set_bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(n_shingles)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return 2 * set_bit_counts - n_shingles[:, None]
