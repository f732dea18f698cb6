"""Mining the phrases whose words occur together far more often than apart, from exact counts over a whole corpus.

Texts are lower-cased in A to Z and cut into pieces at ``.,;:!?`` and line breaks; no phrase crosses a cut. Words lie
between spaces and tabs. Every word starts a suffix of its piece, cut off at the longest phrase. Suffixes are routed
by their two leading words, so all occurrences of a phrase meet in one shard, where ``suffix_counts`` counts them.

Two things keep shards even. Equal suffixes travel as one with a weight, which absorbs copied documents. And while
the leading words are all very common ones, the route takes in one word more, so that "of the" is spread over all
shards. Only the counts of such phrases are partial, and they are added up afterwards.

The commonest words travel as two-byte numbers and the others spelled out, so no count rests on a hash.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnflow.llm.batches import (
    split_text_spans,
    hash_strings,
    concat_ranges,
    mix64,
    split_words,
    rebatch_by_text_size,
)
from firnflow.llm.language_id import UNDETERMINED
from firnflow.llm.suffix_counts import END_SENTINEL, find_frequent_prefixes
from firnflow.scale.workspace import (
    prepare_lookup,
    checkpoint_rows,
    stage_to_parquet,
    staged_and_measured,
)

MAX_WORDS = 4
MIN_COUNT = 30
NESTED_PERCENT = 80
SCORE_SCALE = 1_000_000
WORDS_PER_SHARD = 1_000_000
MAX_NUMBERED_WORDS = 65_534
MAX_NUMBERED_BYTES = 256
WINDOW_BYTES = 4 << 20

_BREAKS = b".,;:!?\n\v\f\r"
_NORMALISED = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _BREAKS,
    string.ascii_lowercase.encode() + b" " + b"." * len(_BREAKS),
)
_BETWEEN_WORDS = re.compile(rb"[ .]")
# No word is empty, so the empty one can carry the count of them all.
_ANY_WORD = ""
# The two numbers that no word has: for a word that is spelled out, and for the end of a suffix.
_SPELLED, _CLOSER = 65_534, 65_535
_COUNTS = "lang string, phrase string, count long"
_SUFFIXES = (
    "shard long, lang string, numbers array<short>, spelled string, weights array<int>"
)
_COMMON_WORDS_PER_SHARD = 4
_SHARDS_PER_TASK = 2
_BANDS_PER_DOUBLING = 8
_RANKING_LANES = 256
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Every word and phrase of up to ``max_words`` that occurs at least ``min_count`` times in one language.

    Reads ``text`` and, if there is one, ``lang``; other columns are ignored whatever their names. Returns ``lang``,
    the space-joined ``phrase``, its ``count`` with overlapping occurrences, and ``lang_words``, the count of all the
    language's words. A null or absent language is ``und``, a null text is empty, repeated rows count as often as they
    stand, and an empty table gives no rows. A long text is read in windows, with the same counts.

    Args:
        words_per_shard: About how many suffixes are sorted at once. It affects memory, never results.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    lang = F.coalesce(
        F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None),
        F.lit(UNDETERMINED),
    )
    texts = docs.select(lang.alias("lang"), "text").where(F.isnotnull("text"))
    is_total = F.col("phrase") == _ANY_WORD
    is_frequent = F.col("count") >= min_count

    words = _sum_phrase_counts(texts.mapInArrow(_count_words, _COUNTS)).where(
        is_total | is_frequent
    )
    words, corpus = staged_and_measured(
        words, "words", n_words=F.sum(F.when(is_total, F.col("count")))
    )
    totals = words.where(is_total).select("lang", F.col("count").alias("lang_words"))
    words = words.where(~is_total)

    commonest = words.where(F.octet_length("phrase") <= MAX_NUMBERED_BYTES).orderBy(
        F.desc("count"), "phrase"
    )
    commonest = commonest.select("phrase", "count").limit(MAX_NUMBERED_WORDS).toArrow()
    common = commonest.filter(
        pc.field("count") > words_per_shard // _COMMON_WORDS_PER_SHARD
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        (corpus.get("n_words") or 0) // words_per_shard, _SHARDS_PER_TASK * cores
    )
    router = _SuffixPartitioner(
        commonest["phrase"].unique(),
        len(common["phrase"].unique()),
        n_shards,
        max_words,
        min_count,
    )

    shards = texts.mapInArrow(router.route, _SUFFIXES).repartition(
        n_shards // _SHARDS_PER_TASK, "shard"
    )
    phrases = _sum_phrase_counts(
        shards.groupBy("shard").applyInArrow(lambda shard: router.count(shard), _COUNTS)
    )
    return stage_to_parquet(
        words.union(phrases.where(is_frequent)).join(prepare_lookup(totals), "lang"),
        "phrases",
    )


def score_collocations(
    counts: DataFrame, nested_percent: int = NESTED_PERCENT
) -> DataFrame:
    """Score the phrases of two or more words in ``count_phrases`` by how well their weakest cut holds together.

    Adds ``left_count`` and ``right_count``, those of the two parts at that cut, and ``score``, their Dice coefficient
    in millionths, rounded down exactly. Of equally weak cuts the first counts. A phrase is left out as a mere fragment
    if a longer frequent phrase around it has at least ``nested_percent`` of its count.
    """
    key = ["lang", "phrase"]
    phrase = F.col("phrase")
    cut = F.col("cut")
    words = F.split(phrase, " ")
    candidates = counts.where(phrase.contains(" "))

    def before(n_words: Column) -> Column:
        return F.array_join(F.slice(words, 1, n_words), " ")

    def after(n_words: Column) -> Column:
        return F.array_join(F.slice(words, n_words + 1, F.size(words)), " ")

    # No phrase is more frequent than its parts, so the most frequent one around a phrase is just one word longer.
    inner = F.explode(F.array(before(F.size(words) - 1), after(F.lit(1))))
    around = (
        candidates.select("lang", inner.alias("phrase"), "count")
        .groupBy(key)
        .agg(F.max("count").alias("around"))
    )
    is_fragment = _widen_count("around") * 100 >= _widen_count("count") * nested_percent
    whole = candidates.join(around, key, "left").where(~is_fragment.eqNullSafe(True))

    parts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    for side, part in (("left", before(cut)), ("right", after(cut))):
        known = counts.select(
            "lang", phrase.alias("part"), F.col("count").alias(f"{side}_count")
        )
        parts = parts.withColumn("part", part).join(known, ["lang", "part"])
    dice = F.call_function(
        "div",
        _widen_count("count") * (2 * SCORE_SCALE),
        _widen_count("left_count") + _widen_count("right_count"),
    )
    weakest = F.min(
        F.struct(dice.alias("score"), cut, "left_count", "right_count")
    ).alias("weakest")
    scored = parts.groupBy(*key, "count", "lang_words").agg(weakest)
    return scored.select(
        *key,
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "lang_words",
        "weakest.score",
    )


def top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Each language's best rows of ``score_collocations`` with their ``rank``: by score, count, then phrase in bytes.

    No language is sorted as a whole. A histogram of the scores tells which bands of them can hold a winner, and how
    many rows precede each. Those bands are ranked one by one, at first in many lanes, as copies make many scores equal.
    """
    banded = checkpoint_rows(scored).withColumn(
        "band", F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("score") + 1))
    )
    higher = (
        Window.partitionBy("lang")
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_better = F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("n_better")
    bands = banded.groupBy("lang", "band").count().select("lang", "band", n_better)
    contenders = banded.join(
        prepare_lookup(bands.where(F.col("n_better") < per_language)), ["lang", "band"]
    )

    def leaders(rows: DataFrame, *lane: Column) -> DataFrame:
        in_band = Window.partitionBy("lang", "band", *lane).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        ranked = rows.withColumn(
            "rank", F.col("n_better") + F.row_number().over(in_band)
        )
        return ranked.where(F.col("rank") <= per_language)

    return leaders(
        leaders(contenders, F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_LANES)))
    ).drop("band", "n_better")


class _WordWindow(NamedTuple):
    """Words of one language, and after how many each piece stops. Those beyond ``n_own`` only complete suffixes."""

    lang: str
    vocabulary: pa.Array
    codes: np.ndarray
    piece_stops: np.ndarray
    n_own: int


@dataclass(frozen=True)
class _SuffixPartitioner:
    """The two sides of the shuffle of suffixes. The first ``n_common`` numbered words lengthen a route."""

    numbered: pa.Array
    n_common: int
    n_shards: int
    max_words: int
    min_count: int

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each window and shard, a row with the distinct suffixes end to end, and how often each occurs."""
        for window in _iter_windows(batches, self.max_words - 1):
            numbers = (
                pc.index_in(window.vocabulary, self.numbered)
                .fill_null(_SPELLED)
                .to_numpy()
            )
            numbers = np.append(numbers, _CLOSER).astype(np.uint16)
            words, weights, shards = self._suffixes(
                window, is_common=numbers < self.n_common
            )
            if not len(shards):
                continue
            lengths = sum(column != END_SENTINEL for column in words) + 1
            codes = np.column_stack([*words, np.full_like(words[0], END_SENTINEL)])
            codes = codes.ravel().compress(
                (np.arange(self.max_words + 1) < lengths[:, None]).ravel()
            )
            numbers = numbers[codes]
            rare = np.flatnonzero(numbers == _SPELLED)

            bounds = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(shards))
            word_bounds = np.append(0, np.cumsum(lengths))[bounds]
            spelled = pa.ListArray.from_arrays(
                np.searchsorted(rare, word_bounds), window.vocabulary.take(codes[rare])
            )
            yield pa.record_batch(
                {
                    "shard": shards[bounds[:-1]],
                    "lang": pa.repeat(window.lang, len(spelled)),
                    "numbers": pa.ListArray.from_arrays(
                        word_bounds, numbers.view(np.int16)
                    ),
                    "spelled": pc.binary_join(spelled, " "),
                    "weights": pa.ListArray.from_arrays(bounds, weights),
                }
            )

    def count(self, shard: pa.Table) -> pa.Table:
        """The phrases that are frequent in a shard, and its share of the counts of those that are spread."""
        spelled, rare_codes = split_words(shard["spelled"].combine_chunks()).distinct()
        vocabulary = pa.concat_arrays([self.numbered, spelled])
        numbers = pc.list_flatten(shard["numbers"]).to_numpy().view(np.uint16)
        words = numbers.astype(np.int32)
        ends = np.flatnonzero(numbers == _CLOSER)
        words[ends], words[numbers == _SPELLED] = (
            END_SENTINEL,
            len(self.numbered) + rare_codes,
        )
        pointers = np.append(0, ends[:-1] + 1)
        weights = pc.list_flatten(shard["weights"]).to_numpy()
        leading = [
            numbers.take(pointers + depth, mode="clip") < self.n_common
            for depth in range(self.max_words - 1)
        ]
        n_spread = sum(accumulate(leading, np.logical_and), np.int16(0))

        sizes = pc.list_value_length(shard["weights"]).to_numpy()
        firsts, tables = np.cumsum(sizes) - sizes, []
        for lang, rows in _group_by_language(shard["lang"]):
            own = concat_ranges(firsts[rows], sizes[rows])
            levels = find_frequent_prefixes(
                words, pointers[own], weights[own], self.min_count, n_spread[own]
            )
            found = np.hstack([np.stack(level) for level in levels])
            starts, lengths, counts = found[:, found[1] > 1]
            parts = vocabulary.take(words[concat_ranges(starts, lengths)])
            phrases = pc.binary_join(
                pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), parts), " "
            )
            tables.append(
                pa.table(
                    {
                        "lang": pa.repeat(lang, len(phrases)),
                        "phrase": phrases,
                        "count": counts,
                    }
                )
            )
        return pa.concat_tables(tables)

    def _suffixes(
        self, window: _WordWindow, is_common: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The suffixes of two or more words, by shard: their codes at each depth, their weights and their shards."""
        n_left = np.repeat(
            window.piece_stops, np.diff(window.piece_stops, prepend=0)
        ) - np.arange(len(window.codes))
        starts = np.flatnonzero(n_left[: window.n_own] > 1)
        n_left, codes = n_left[starts], window.codes
        words = [
            np.where(n_left > at, codes.take(starts + at, mode="clip"), END_SENTINEL)
            for at in range(self.max_words)
        ]

        hashes = np.append(hash_strings(window.vocabulary), np.uint64(0))
        route = whole = hashes[words[0]] * _HASH_FACTOR + hashes[words[1]]
        is_spread = is_common[words[0]]
        for depth in range(2, self.max_words):
            is_spread &= is_common[words[depth - 1]]
            whole = whole * _HASH_FACTOR + hashes[words[depth]]
            route = np.where(is_spread, whole, route)
        shards = (mix64(route) >> 32) * np.uint64(self.n_shards) >> 32

        # One sort of longs orders by shard and brings equal suffixes together. Their words decide if they are merged.
        place_bits = len(starts).bit_length()
        shard_bits = self.n_shards.bit_length()
        keys = (
            shards << (64 - shard_bits)
            | whole >> (shard_bits + place_bits) << place_bits
        )
        keys = np.sort(keys | np.arange(len(starts), dtype=np.uint64))
        order = (keys & ((1 << place_bits) - 1)).view(np.int64)
        is_first = np.zeros(len(starts), bool)
        words = [column.take(order) for column in words]
        for column in words:
            is_first |= np.diff(column, prepend=np.int32(END_SENTINEL)) != 0
        firsts = np.flatnonzero(is_first)
        weights = np.diff(firsts, append=len(starts)).astype(np.int32)
        return (
            [column[firsts] for column in words],
            weights,
            (keys[firsts] >> (64 - shard_bits)).view(np.int64),
        )


def _iter_windows(
    batches: Iterator[pa.RecordBatch], n_ahead: int = 0
) -> Iterator[_WordWindow]:
    """The texts in windows of bounded size, each followed by the next words of its last piece."""
    ahead = re.compile(rb"(?: +[^ .]+){0,%d}" % n_ahead)
    for part in rebatch_by_text_size(batches, WINDOW_BYTES):
        for lang, rows in _group_by_language(part["lang"]):
            text = b".".join(
                part["text"].take(rows).cast(pa.large_binary()).to_pylist()
            ).translate(_NORMALISED)
            for start, stop in split_text_spans(text, _BETWEEN_WORDS, WINDOW_BYTES):
                stretch = text[start : ahead.match(text, stop).end()]
                data = np.frombuffer(stretch, np.uint8)
                is_break = data == ord(".")
                in_word = ~is_break & (data != ord(" "))
                starts, stops = (
                    np.flatnonzero(np.diff(in_word, prepend=False, append=False))
                    .reshape(-1, 2)
                    .T
                )
                buffers = np.append(0, np.cumsum(stops - starts)).astype(
                    np.int32
                ), stretch.translate(None, b" .")
                words = pa.StringArray.from_buffers(
                    len(starts), *map(pa.py_buffer, buffers)
                ).dictionary_encode()
                piece_stops = np.append(
                    np.searchsorted(starts, np.flatnonzero(is_break)), len(starts)
                )
                n_own = np.searchsorted(starts, stop - start)
                yield _WordWindow(
                    lang, words.dictionary, words.indices.to_numpy(), piece_stops, n_own
                )


def _group_by_language(
    langs: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[str, np.ndarray]]:
    codes, names = pd.factorize(pd.arrays.ArrowExtensionArray(langs))
    return zip(
        names, np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for window in _iter_windows(batches):
        words = pa.concat_arrays([window.vocabulary, pa.array([_ANY_WORD])])
        counts = np.append(np.bincount(window.codes), window.n_own)
        yield pa.record_batch(
            {
                "lang": pa.repeat(window.lang, len(words)),
                "phrase": words,
                "count": counts,
            }
        )


def _sum_phrase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _widen_count(count: str) -> Column:
    """A count in a type in which products and sums cannot overflow."""
    return F.col(count).cast("decimal(19, 0)")
