"""Vectorized text processing within a task, with memory bounded by the batch size or the longest document."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
WINDOW_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def split_spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into ``(start, stop)`` spans that exceed ``limit`` by at most their last item."""
    groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise([*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), len(sizes)])


def split_text_spans(
    text: str | bytes | memoryview, boundary: re.Pattern, size: int
) -> Iterator[tuple[int, int]]:
    """Split a text into ``(start, stop)`` spans, each ending at the first boundary at or after ``start + size``."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + size)
        stop = match.start() if match else len(text)
        yield start, stop
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``max_bytes`` of text. The ``text`` column must be non-null."""
    for batch in batches:
        for start, stop in split_spans_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)
    # Python workers are reused across stages, and NumPy cannot use memory retained by Arrow's pool.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in size-bounded batches. Nulls are treated as empty strings."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in rebatch_by_text_size([pa.record_batch({"text": texts})])
            ]
        )

    return apply(F.coalesce(text, F.lit("")))


def sum_over_text_batches(
    texts: DataFrame, func: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to each batch of the ``text`` column and sum the resulting fixed-shape arrays.

    Each task computes a partial sum. These are aggregated by cell index, so the driver collects only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in rebatch_by_text_size(batches):
            total += func(batch["text"])
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    totals = texts.select("text").mapInArrow(sum_partition, "cell long, value double")
    totals = totals.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    values = token_lists.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_word), offsets))
    return WordBatch(values if is_word.all() else values.filter(is_word), counts)


class WordWindow(NamedTuple):
    """The words of one or more complete texts, or of one chunk of a long text.

    Attributes:
        rows: The input rows that the words come from.
        n_carried: Number of leading context words carried over from the end of the previous window.
        is_last: Whether this is the final window for these rows.
    """

    rows: slice
    words: WordBatch
    n_carried: int = 0
    is_last: bool = True


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, bool]]:
    """Group consecutive short texts, and split long ones at ASCII whitespace into chunks of about ``WINDOW_BYTES``.

    Yields the row slice, its complete texts or single chunk, and whether this is the final chunk for those rows.
    """
    start = 0
    for row in np.flatnonzero(
        pc.binary_length(texts).to_numpy() > WINDOW_BYTES
    ).tolist():
        if start < row:
            yield slice(start, row), texts[start:row], True
        data = memoryview(texts[row].as_buffer())
        start = row + 1
        for begin, end in split_text_spans(data, _WHITE_SPACE, WINDOW_BYTES):
            yield slice(row, start), pa.array(
                [bytes(data[begin:end])], texts.type
            ), end == len(data)
    if start < len(texts):
        yield slice(start, len(texts)), texts[start:], True


def iter_word_windows(texts: pa.Array, context: int = 0) -> Iterator[WordWindow]:
    """ASCII-lowercase and tokenize ``iter_text_chunks``, prepending up to ``context`` earlier words of a split text."""
    carried = empty = pa.array([], texts.type)
    for rows, chunk, is_last in iter_text_chunks(texts):
        words = split_words(pc.ascii_lower(chunk))
        values = (
            pa.concat_arrays([carried, words.values]) if len(carried) else words.values
        )
        if is_last or len(words.values):
            yield WordWindow(
                rows,
                WordBatch(values, words.counts + len(carried)),
                len(carried),
                is_last,
            )
        carried = empty if is_last else values[max(len(values) - context, 0) :]


def code_points(texts: Iterable[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def map_characters(codes: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map ``func`` over the characters using a lookup table, calling it once per distinct code point."""
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(codes.max(initial=0) + 1, np.int32)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup[codes]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in _MIXING_STEPS:
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """Compute ``mix64`` for a single integer, avoiding the much higher cost of a NumPy call."""
    value %= 2**64
    for shift, factor in _MIXING_STEPS:
        value = (value ^ value >> shift) * factor & (2**64 - 1)
    return value ^ value >> 31


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
