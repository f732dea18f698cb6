"""Compute exact token counts, encoding large documents in overlapping chunks and merging the results.

A tokenizer splits text into pre-tokens from left to right, then encodes each one independently. A chunk that is
aligned with the full text's tokenization therefore stays aligned until just before its end, and a chunk starting at
an arbitrary offset is aligned from the first true pre-token boundary it shares. Adjacent chunks are merged where
both contain the same two complete pre-tokens, with equal ids and offsets, away from any special token that a chunk
edge could have truncated. If an overlap has no such boundary, the document is retried with larger overlaps.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from firnflow.llm.batches import (
    owners,
    apply_text_udf,
    split_words,
    rebatch_by_text_size,
)
from firnflow.llm.documents import select_texts
from firnflow.scale.crowding import repartition_for_compute
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_with_count,
    stage_to_parquet,
)

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
WIDENING_FACTOR = 8
MAX_CACHED_WORDS = 500_000

_WORDS_PER_CALL = 200
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_CHUNK_OVERLAP_SCHEMA = "doc_id long, text_hash long, seam long, before map<long, long>, after map<long, long>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    drops_whitespace: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks merged) for each input row.

    Counts match encoding the full text in one call, without added special tokens, truncation or padding.
    Null texts are treated as empty. Null and duplicate ids are passed through, and each row is counted separately.
    Empty input returns no rows. Other columns are ignored regardless of their names.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, read on the driver.
        chunk_chars: Number of characters between split points. Shorter texts form one chunk and are never shuffled.
        overlap_chars: Initial number of characters by which a chunk extends past each split point.
        drops_whitespace: Set only if whitespace does nothing but separate tokens. Text outside the overlaps
            is then counted from its distinct words, which is several times faster.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_word = _WordCounter(tokenizer) if drops_whitespace else None
    count_unchunked = by_word or partial(_count_tokens_per_text, tokenizer=tokenizer)

    text = F.col("text")
    is_large = F.length(text) > chunk_chars
    rows = select_texts(docs).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        apply_text_udf(count_unchunked, "long", F.when(~is_large, text)).alias(
            "n_tokens"
        ),
        F.when(is_large, F.struct("doc_id", F.xxhash64(text).alias("text_hash"))).alias(
            "huge"
        ),
        F.when(is_large, text).alias("text"),
    )
    rows = stage_to_parquet(rows, "token-counts")
    large_docs = rows.filter(F.col("huge").isNotNull())
    encode = partial(_encode_chunks, tokenizer=tokenizer, by_word=by_word)
    chunked_counts = _count_chunked_tokens(
        large_docs.select("huge", "text"), encode, chunk_chars, overlap_chars
    )
    small_docs = rows.filter(F.col("huge").isNull()).withColumn(
        "n_chunks", F.lit(1).cast("long")
    )
    counts = small_docs.unionByName(
        large_docs.drop("n_tokens").join(chunked_counts, "huge")
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "n_chunks")


def _count_chunked_tokens(
    pending: DataFrame, encode: Callable, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens per ``huge`` key, retrying texts whose chunks do not align with a larger overlap.

    Retries always terminate because a text eventually fits in a single chunk.
    """
    completed = []
    while True:
        # A chunk's leading and trailing overlaps must not intersect, or its merge points could be out of order.
        chunk_params = {"step": max(chunk_chars, 2 * overlap), "overlap": overlap}
        chunks = pending.select("huge.*", "text").mapInArrow(
            partial(_split_into_chunks, **chunk_params),
            "doc_id long, text_hash long, chunk long, is_last boolean, text string",
        )
        chunks = repartition_for_compute(
            chunks.withColumn("origin", F.spark_partition_id()),
            ["doc_id", "chunk", "origin"],
        )
        boundaries = chunks.mapInArrow(
            partial(encode, **chunk_params), _CHUNK_OVERLAP_SCHEMA
        )
        counts, n_failed = checkpoint_with_count(
            _merge_chunk_counts(boundaries), ~F.col("aligned")
        )
        completed.append(counts.filter("aligned").drop("aligned"))
        if not n_failed:
            return reduce(DataFrame.unionByName, completed)
        pending = pending.join(
            prepare_lookup(counts.filter(~F.col("aligned")).select("huge")),
            "huge",
            "left_semi",
        )
        overlap *= WIDENING_FACTOR


def _merge_chunk_counts(boundaries: DataFrame) -> DataFrame:
    """Merge chunk token counts into a total per document.

    Each overlap adds the left chunk's token count before a shared boundary and subtracts the right chunk's.
    """
    overlaps = boundaries.groupBy("doc_id", "text_hash", "seam").agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("before", "after"))
    )
    shared_key = F.array_min(
        F.array_intersect(F.map_keys("before"), F.map_keys("after"))
    )
    overlaps = overlaps.withColumn(
        "gain",
        F.try_element_at("before", shared_key) - F.try_element_at("after", shared_key),
    )
    return overlaps.groupBy(F.struct("doc_id", "text_hash").alias("huge")).agg(
        F.sum("gain").alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.bool_and(F.col("gain").isNotNull()).alias("aligned"),
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        chunks = [
            (
                row,
                offset // step,
                offset + step >= len(text),
                text[max(offset - overlap, 0) : offset + step + overlap],
            )
            for row, text in enumerate(batch["text"].to_pylist())
            for offset in range(0, len(text), step)
        ]
        rows, *columns = map(pa.array, zip(*chunks))
        keys = batch.select(["doc_id", "text_hash"]).take(rows)
        yield pa.record_batch(
            [*keys.columns, *columns], [*keys.column_names, "chunk", "is_last", "text"]
        )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    by_word: "_WordCounter | None",
    step: int,
    overlap: int,
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk and emit candidate merge boundaries for both overlaps. The end of the text always aligns."""
    radius = overlap - max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    for batch in rebatch_by_text_size(batches):
        texts = batch["text"].to_pylist()
        segments = [
            _split_head_middle_tail(text, 2 * overlap) if by_word else (text, "", "")
            for text in texts
        ]
        middle_counts = (
            by_word(pa.array([middle for _, middle, _ in segments])).to_pylist()
            if by_word
            else [0] * len(texts)
        )
        records = []
        for row, (chunk_idx, is_last) in enumerate(
            zip(batch["chunk"].to_pylist(), batch["is_last"].to_pylist())
        ):
            (head, middle, tail), start = segments[row], max(
                chunk_idx * step - overlap, 0
            )
            encoding = tokenizer.encode(head + tail, add_special_tokens=False)
            if chunk_idx:
                records.append(
                    (
                        row,
                        chunk_idx,
                        None,
                        _find_stable_boundaries(
                            encoding, start, 0, chunk_idx * step, radius
                        ),
                    )
                )
            if is_last:
                records.append(
                    (
                        row,
                        chunk_idx + 1,
                        {0: len(encoding) + middle_counts[row]},
                        {0: 0},
                    )
                )
            else:
                end_boundaries = _find_stable_boundaries(
                    encoding,
                    start + len(middle),
                    middle_counts[row],
                    (chunk_idx + 1) * step,
                    radius,
                )
                records.append((row, chunk_idx + 1, end_boundaries, None))
        rows, overlap_ids, before, after = zip(*records)
        keys = batch.select(["doc_id", "text_hash"]).take(pa.array(rows))
        columns = (
            pa.array(overlap_ids),
            pa.array(before, _BOUNDARIES_TYPE),
            pa.array(after, _BOUNDARIES_TYPE),
        )
        yield pa.record_batch(
            [*keys.columns, *columns], [*keys.column_names, "seam", "before", "after"]
        )


def _split_head_middle_tail(text: str, min_chars: int) -> tuple[str, str, str]:
    """Split text at two spaces into head, middle and tail, with at least ``min_chars`` characters at each end."""
    start = text.find(" ", min_chars)
    stop = text.rfind(" ", 0, -min_chars)
    return (
        (text[:start], text[start:stop], text[stop:])
        if 0 < start < stop
        else (text, "", "")
    )


def _find_stable_boundaries(
    encoding: Encoding, shift: int, n_skipped: int, split_point: int, radius: int
) -> dict[int, int]:
    """Map each pre-token boundary within ``radius`` of ``split_point`` to the chunk's token count before it.

    A boundary is keyed by a hash of the ids and offsets of its two adjacent pre-tokens. The chunk's first and last
    pre-tokens are excluded because they may be truncated. ``shift`` converts offsets near the split point to offsets
    in the full text. ``n_skipped`` is the number of tokens before the split point that the encoding omits.
    """
    ids, offsets = encoding.ids, encoding.offsets
    pretoken_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
    boundaries = {}
    for prev_start, start, stop in zip(
        pretoken_starts[1:], pretoken_starts[2:], pretoken_starts[3:]
    ):
        if abs(shift + offsets[start][0] - split_point) <= radius:
            signature = [
                (ids[t], shift + offsets[t][0], shift + offsets[t][1], t - start)
                for t in range(prev_start, stop)
            ]
            boundaries[xxhash.xxh3_64_intdigest(repr(signature).encode()) >> 1] = (
                n_skipped + start
            )
    return boundaries


def _count_tokens_per_text(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    return pa.array(
        [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in texts.to_pylist()
        ],
        pa.int64(),
    )


class _WordCounter:
    """Counts tokens word by word, caching the token counts of the first words each task sees."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        spaced, plain = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in (" a \t\n b\r\v\f", "a b")
        )
        if spaced.ids != plain.ids:
            raise ValueError("This tokenizer does not drop white space")
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        vocabulary, word_ids = words.distinct()
        vocabulary = vocabulary.to_numpy(zero_copy_only=False)
        token_counts = np.array(
            [self._known.get(word, -1) for word in vocabulary], np.int64
        )
        cache_misses = np.flatnonzero(token_counts < 0)
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = vocabulary[batch_indices].tolist()
            token_counts[batch_indices] = self._encoded_sizes(new_words)
            if len(self._known) < MAX_CACHED_WORDS:
                self._known.update(zip(new_words, token_counts[batch_indices].tolist()))
        return pa.array(
            np.bincount(
                owners(words.counts), token_counts[word_ids], len(texts)
            ).astype(np.int64)
        )

    def _encoded_sizes(self, words: list[str]) -> np.ndarray:
        """Return the token count of each word, attributing each token to the word it starts in.

        The words are encoded as one space-separated string, which is faster than encoding them individually.
        """
        offsets = self._tokenizer.encode(
            " ".join(words), add_special_tokens=False
        ).offsets
        word_ends = np.cumsum([len(word) + 1 for word in words])
        return np.bincount(
            np.searchsorted(word_ends, [start for start, _ in offsets], side="right"),
            minlength=len(words),
        )
