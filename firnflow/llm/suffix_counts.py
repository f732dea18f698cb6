"""Count phrases using a multikey three-way quicksort of suffix pointers (Bentley and Sedgewick, 1997).

A partition contains pointers to suffixes that share their first ``depth`` words. It is split on the next word into
parts less than, equal to and greater than a pivot. The equal part contains every occurrence of a phrase one word
longer, so its size is that phrase's count, and only this part advances to the next word. Parts too small to contain
a frequent phrase are pruned without sorting. All partitions at one recursion level are split in one vectorized pass.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from firnflow.llm.batches import concat_ranges

END_SENTINEL = -1


class PhraseCounts(NamedTuple):
    """Parallel arrays holding, for each phrase, a pointer to one occurrence, its length in words and its count."""

    pointers: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def find_frequent_prefixes(
    word_ids: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    min_count: int,
    required_depths: np.ndarray,
) -> Iterator[PhraseCounts]:
    """Yield each distinct phrase that is a prefix of suffixes with a total weight of at least ``min_count``.

    Args:
        word_ids: Integer-encoded words. A suffix ends at the next ``END_SENTINEL``, which also bounds the sort depth.
        pointers: Start offset of each suffix.
        weights: Number of occurrences each suffix represents.
        required_depths: For each suffix, the length in words up to which its prefixes are emitted regardless of
            ``min_count``, because they have additional occurrences outside this input.
    """
    rng = np.random.default_rng(0)
    suffixes, keys = np.arange(len(pointers), dtype=np.int32), word_ids[pointers]
    sizes = np.array([len(suffixes)])
    depths = np.array([0])
    while len(suffixes):
        bounds = np.append(0, np.cumsum(sizes))
        pivots = keys[bounds[:-1] + rng.integers(sizes)]
        suffix_pivots = np.repeat(pivots, sizes)

        # Order all equal parts first, then all less-than and greater-than parts, so each part stays contiguous.
        sides = [
            np.flatnonzero(compare(keys, suffix_pivots))
            for compare in (np.equal, np.less, np.greater)
        ]
        order = np.concatenate(sides)
        sizes = np.concatenate(
            [np.diff(np.searchsorted(side, bounds)) for side in sides]
        )
        starts = np.cumsum(sizes) - sizes
        depths = np.tile(depths, 3)
        is_equal = np.arange(len(sizes)) < len(pivots)
        is_active = (sizes > 0) & ~(is_equal & np.tile(pivots == END_SENTINEL, 3))

        # Sum weights only for parts whose count may be emitted, or that have too few pointers to be frequent unweighted.
        parts_to_sum = np.flatnonzero(is_active & (is_equal | (sizes < min_count)))
        members = suffixes[
            order[concat_ranges(starts[parts_to_sum], sizes[parts_to_sum])]
        ]
        offsets = np.cumsum(sizes[parts_to_sum]) - sizes[parts_to_sum]
        counts = np.add.reduceat(weights[members], offsets, dtype=np.int64)
        is_required = (
            np.maximum.reduceat(required_depths[members], offsets)
            > depths[parts_to_sum]
        )
        is_active[parts_to_sum] = (counts >= min_count) | is_required
        emit_mask = (is_active & is_equal)[parts_to_sum]
        depths = depths + is_equal
        yield PhraseCounts(
            pointers[members[offsets[emit_mask]]],
            depths[parts_to_sum[emit_mask]],
            counts[emit_mask],
        )

        order = order.compress(np.repeat(is_active, sizes))
        suffixes, keys = suffixes.take(order), keys.take(order)
        next_depths = np.repeat(
            depths[parts_to_sum[emit_mask]], sizes[parts_to_sum[emit_mask]]
        )
        keys[: len(next_depths)] = word_ids[
            pointers[suffixes[: len(next_depths)]] + next_depths
        ]
        sizes = sizes[is_active]
        depths = depths[is_active]
