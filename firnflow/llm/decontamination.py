"""Finding benchmark items in a corpus, copied or paraphrased, by latent semantic retrieval.

Every passage of every document is compared by cosine with the benchmark, in the corpus's latent space. A hit is
only a candidate. It becomes a leak if the text around it shares a long enough common subsequence with the item,
or a shorter one together with the item's answer. Words count by their IDF, so that the common words of a language
do not add up to a match, and swapping them does not hide one. Each passage of a long item can leak by itself.

No single cosine suits all pairs, so the threshold follows from the leak rule. A passage that holds a share of an item
has, in expectation, that share times the ratio of their latent lengths as its cosine. Every pair that comes within a
margin of that is a hit. So a short item, or a much-quoted one that the space scales down, asks for less.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firnflow.llm.batches import rebatch_by_text_size
from firnflow.llm.documents import select_texts
from firnflow.llm.latent_space import (
    N_TERMS,
    PASSAGE_STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from firnflow.scale.workspace import prepare_lookup, checkpoint_rows

BENCHMARK_BLOCK_CHARS = 8 << 20

_ITEM_OVERHEAD_CHARS = 256
_ITEM_STRIDE = 2 * PASSAGE_STRIDE
_ROWS_PER_PRODUCT = 1_024
_QUERIES_PER_PRODUCT = 512
_PAIRS_PER_RESCORING = 8_192
_SIGNATURE_BITS = 1_024
_PASSAGE_WORDS = 2 * PASSAGE_STRIDE
_STEPS_PER_WINDOW = 4
_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, "
    "first_word long, last_word long, overlap double, answer_found boolean, cosine double"
)


@dataclass(frozen=True)
class LeakThresholds:
    """What makes a leak, and how widely the search looks for one.

    Attributes:
        overlap: The share of an item's weight that a text must have in the item's order.
        overlap_with_answer: The share that is enough if the answer stands there too.
        closing_words: How many of its last words answer an item that has no answer.
        max_chance: Shared words are evidence only if all of the corpus's passages together would hold them at most
            this often by chance. So a short item must be quoted more fully, and one of a few common words never leaks.
        margin: By how many standard deviations of a chance cosine a hit may fall short of the weakest leak's.
        copy_margin: The same for a whole copy's cosine. It matters for items whose vector is weak.
    """

    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    closing_words: int = 3
    max_chance: float = 1e-6
    margin: float = 0.75
    copy_margin: float = 5.0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    space: LatentSpace | None = None,
    block_chars: int = BENCHMARK_BLOCK_CHARS,
) -> DataFrame:
    """One row for each input row and benchmark item that it leaks, at the best place in its whole text.

    Returns ``doc_id`` and ``text_hash``, which tells rows of one id apart; ``item_id``; the ``first_word`` and
    ``last_word`` of the window that holds the leak; its ``overlap``, ``answer_found`` and best ``cosine``.
    The overlap is a share of the whole item or, if that is larger, of one 64-word passage of a longer item.
    Null and wordless texts match nothing, on either side. Null and repeated ids are passed through, an empty table
    gives no rows, and other columns are ignored whatever their names.

    Args:
        benchmark: ``item_id``, ``text`` and optionally ``answer``. An item without an answer is taken for a
            completion task, which is answered by its closing words.
        space: By default it is fitted on the documents.
        block_chars: The benchmark is sent to the tasks in blocks of about this size, with one scan for each.
    """
    space = space or fit_latent_space(docs)
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    leaks = [
        checkpoint_rows(
            texts.mapInArrow(
                _BenchmarkIndex(items, space, thresholds).leaks, _LEAKS_SCHEMA
            )
        )
        for items in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    return (
        reduce(DataFrame.union, leaks)
        if leaks
        else docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``contaminated``, ``n_items`` and the worst leak's columns, or nulls.

    The worst leak has the largest overlap, and then the smallest ``item_id``.
    """
    details = [
        "item_id",
        "first_word",
        "last_word",
        "overlap",
        "answer_found",
        "cosine",
    ]
    worst = leaks.groupBy(F.struct("doc_id", "text_hash").alias("row")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct((-F.col("overlap")).alias("order"), *details)).alias("worst"),
    )
    rows = select_texts(docs).select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    )
    return rows.join(prepare_lookup(worst), "row", "left").select(
        "row.doc_id",
        F.col("worst").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"worst.{name}" for name in details),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows without a leak, with all their columns. A clean row stays even if it shares a leaking row's id."""
    leaking = prepare_lookup(
        leaks.select(F.struct("doc_id", "text_hash").alias("row")).distinct()
    )
    row = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    packed = docs.select(F.struct("*").alias("columns"), row.alias("row"))
    return packed.join(leaking, "row", "left_anti").select("columns.*")


def common_subsequence_weight(
    words: np.ndarray, weights: np.ndarray, other: np.ndarray
) -> float:
    """The longest common subsequence of two sequences, with each word of the first as long as its weight."""
    best = np.zeros(len(other) + 1)
    for word, weight in zip(words, weights):
        best[1:] = np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weight * (other == word))
        )
    return float(best[-1])


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Fetch the distinct items in blocks of bounded size, one block at a time."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(F.col("item_id").cast("long"), "text", answer).toDF(
        "item_id", "text", "answer"
    )
    items = checkpoint_rows(items.fillna("").distinct())
    size = (
        items.agg(
            F.sum(F.length("text") + F.length("answer") + _ITEM_OVERHEAD_CHARS)
        ).first()[0]
        or 0
    )
    n_blocks = -(-size // block_chars)
    for block in range(n_blocks):
        if rows := items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block
        ).collect():
            yield rows


def _encode_query_terms(terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """One number for each term of a row together with the row's passage of the benchmark."""
    return queries[:, None] * (N_TERMS + 1) + terms


def _split_item_passages(words: np.ndarray) -> list[np.ndarray]:
    """The passages of an item that has several. The last reaches back, so that a short tail is no easy match."""
    last = len(words) - 2 * _ITEM_STRIDE
    starts = [*range(0, last, _ITEM_STRIDE), last] if last > 0 else []
    return [words[start : start + 2 * _ITEM_STRIDE] for start in starts]


class _MatchTarget(NamedTuple):
    """An item or a part of one: word hashes, their weights, which sum to 1, and the overlaps that make a leak.

    ``needed`` goes with the answer. Either overlap may exceed 1, in which case only a quotation can count.
    """

    words: np.ndarray
    weights: np.ndarray
    needed: float
    needed_alone: float
    is_quotable: bool

    @property
    def step(self) -> int:
        """How many words apart its windows start."""
        return (len(self.words) + 1) // 2


def _could_match(target: _MatchTarget, window: np.ndarray) -> bool:
    present = set(window.tolist())
    unordered = sum(
        weight
        for word, weight in zip(target.words.tolist(), target.weights.tolist())
        if word in present
    )
    return round(unordered, 6) >= min(target.needed, 1)


class _Match(NamedTuple):
    first_word: int
    last_word: int
    overlap: float
    answer_found: bool
    cosine: float


class _CosineSearch:
    """Compares passages with the benchmark's, which are the queries, each pair against its own threshold.

    A pair is a hit if ``(cosine + margin) * the passage's length`` reaches the length of the query's weakest leak.
    That is linear on both sides, so with two more coordinates the matrix product itself says by how much it does.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        leak_lengths: np.ndarray,
        copy_lengths: np.ndarray,
        rule: LeakThresholds,
    ):
        deviation = vectors.shape[1] ** -0.5
        self._margin = rule.margin * deviation
        self._copy_bonus = (rule.copy_margin - rule.margin) * deviation
        self._queries = np.column_stack(
            [vectors, np.ones(len(vectors)), -leak_lengths]
        ).astype("f4")
        self._copy_surplus = (copy_lengths - leak_lengths).astype("f4")

    def hits(
        self, vectors: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For one range of queries after the other, the passage and the place in that range of every hit."""
        lengths = lengths[:, None]
        passages = np.hstack(
            [vectors * lengths, self._margin * lengths, np.ones_like(lengths)]
        )
        for start in range(0, len(self._queries), _QUERIES_PER_PRODUCT):
            queries = slice(start, start + _QUERIES_PER_PRODUCT)
            surplus = passages @ self._queries[queries].T
            is_hit = surplus >= 0
            surplus += self._copy_bonus * lengths
            is_hit |= surplus >= self._copy_surplus[queries]
            yield queries, *np.divmod(np.flatnonzero(is_hit), is_hit.shape[1])

    def between(self, vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """The cosine of each vector with its own query."""
        return np.einsum("ij,ij->i", vectors, self._queries[queries, :-2])


class _SharedTermFilter:
    """Tells which hits share terms as well. In few dimensions, many passages come close by chance alone.

    A query's signature has a bit for each of its terms. It can only overstate what is shared, and it settles nearly
    all hits without a search among the terms themselves.
    """

    def __init__(self, terms: np.ndarray, least_weights: np.ndarray) -> None:
        queries = np.arange(len(terms))
        bits = np.zeros((len(terms), _SIGNATURE_BITS), bool)
        bits[queries[:, None], terms % _SIGNATURE_BITS] = True
        self._signatures = np.packbits(bits, axis=1)
        self._least_weights = least_weights
        self._terms = pd.Index(np.unique(_encode_query_terms(terms, queries)))

    def confirmed(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        hits: Iterable[tuple[slice, np.ndarray, np.ndarray]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The passages and queries of the hits that share enough, given a row of terms and weights per passage."""
        own_bits = terms % _SIGNATURE_BITS
        for span, all_rows, all_places in hits:
            bits = np.unpackbits(self._signatures[span])
            for start in range(0, len(all_rows), _PAIRS_PER_RESCORING):
                rows, places = (
                    values[start : start + _PAIRS_PER_RESCORING]
                    for values in (all_rows, all_places)
                )
                may_be_shared = bits.take(
                    own_bits.take(rows, axis=0) + places[:, None] * _SIGNATURE_BITS
                )
                rows, queries = self._heavy(
                    rows, span.start + places, weights, may_be_shared
                )
                is_shared = (
                    self._terms.get_indexer(
                        _encode_query_terms(terms[rows], queries).ravel()
                    )
                    >= 0
                )
                yield self._heavy(
                    rows, queries, weights, is_shared.reshape(-1, terms.shape[1])
                )

    def _heavy(
        self,
        rows: np.ndarray,
        queries: np.ndarray,
        weights: np.ndarray,
        is_shared: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        shared = np.einsum(
            "ij,ij->i", weights.take(rows, axis=0), is_shared.astype(weights.dtype)
        )
        is_enough = shared >= self._least_weights[queries]
        return rows[is_enough], queries[is_enough]


class _BenchmarkIndex:
    """A block of the benchmark, embedded for the tasks. Its passages are twice as long as the corpus's."""

    def __init__(
        self, items: list[Row], space: LatentSpace, thresholds: LeakThresholds
    ) -> None:
        self._space, self._thresholds = space, thresholds
        self._item_ids = pa.array([item.item_id for item in items], pa.int64())
        self._items = Passages(pa.array([item.text for item in items]), _ITEM_STRIDE)
        self._answers = Passages(pa.array([item.answer for item in items]))
        # The answer belongs to the whole item, so it does not lower what a part needs.
        least = min(thresholds.overlap, thresholds.overlap_with_answer)
        self._targets = [
            [
                self._target(words, least),
                *(
                    self._target(part, thresholds.overlap)
                    for part in _split_item_passages(words)
                ),
            ]
            for words in map(self._items.words_of, range(len(items)))
        ]

        vectors, lengths = space.embed(self._items)
        needed = np.minimum([whole.needed for whole, *_ in self._targets], 1)[
            self._items.text
        ]
        n_words = np.minimum(
            np.diff(self._items.offsets)[self._items.text] - self._items.first_word,
            2 * _ITEM_STRIDE,
        )
        copy_lengths = lengths * np.minimum(
            _PASSAGE_WORDS / (n_words + PASSAGE_STRIDE / 2), 1
        )
        self._cosines = _CosineSearch(
            vectors, needed * copy_lengths, copy_lengths, thresholds
        )

        terms = self._items.terms_of(slice(None))
        # Every word lies in two passages, so one of those that a leak touches has at least this much of its weight.
        least_weights = (
            needed
            * space.idf[terms].sum(axis=1)
            * _PASSAGE_WORDS
            / (n_words + _PASSAGE_WORDS)
        )
        self._shared_terms = _SharedTermFilter(terms, least_weights)

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search and check the documents of a task."""
        for part in rebatch_by_text_size(batches):
            passages = Passages(part["text"])
            hits = defaultdict(list)
            found = []
            for text, item, *hit in self._close_passages(passages):
                hits[text, item].append(hit)
            for (text, item), close in sorted(hits.items()):
                matches = self._matches(passages.words_of(text), item, close)
                if best := max(
                    matches,
                    key=lambda match: (match.overlap, match.answer_found),
                    default=None,
                ):
                    found.append((text, item, *best))
            if found:
                texts, items, *details = map(pa.array, zip(*found))
                columns = [
                    part["doc_id"].take(texts),
                    part["text_hash"].take(texts),
                    self._item_ids.take(items),
                ]
                yield pa.record_batch(
                    columns + details,
                    ["doc_id", "text_hash", "item_id", *_Match._fields],
                )

    def _target(self, words: np.ndarray, needed: float) -> _MatchTarget:
        """An IDF is the surprise at finding a word in a passage. Finding it right after another is a greater one."""
        weights = self._space.weights_of(words)
        total = weights.sum() or 1.0
        evidence = math.log((self._space.n_passages + 1) / self._thresholds.max_chance)
        is_quotable = total + (len(words) - 1) * math.log(_PASSAGE_WORDS) >= evidence
        overlaps = (
            max(share, evidence / total) for share in (needed, self._thresholds.overlap)
        )
        return _MatchTarget(words, weights / total, *overlaps, is_quotable)

    def _close_passages(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, float]]:
        """The text, item, first word and cosine of every passage that is close to a passage of an item."""
        for some in passages.in_groups(_ROWS_PER_PRODUCT):
            (vectors, lengths), terms = self._space.embed(some), some.terms_of(
                slice(None)
            )
            hits = self._cosines.hits(vectors, lengths)
            for rows, queries in self._shared_terms.confirmed(
                terms, self._space.idf[terms], hits
            ):
                cosines = self._cosines.between(vectors[rows], queries)
                columns = (
                    some.text[rows],
                    self._items.text[queries],
                    some.first_word[rows],
                    cosines,
                )
                yield from zip(*(values.tolist() for values in columns))

    def _matches(
        self, words: np.ndarray, item: int, hits: list[tuple[int, float]]
    ) -> Iterator[_Match]:
        """Check the windows that touch a close passage, each with the best cosine of those.

        A window is twice as long as its target and they start half a target apart, so a paraphrase that has grown
        by half lies whole in one. The answer may stand in the window or in the passage after it.
        """
        answer = self._answers.words_of(item)
        answer = (
            answer
            if len(answer)
            else self._items.words_of(item)[-self._thresholds.closing_words :]
        )
        for target in self._targets[item]:
            width = _STEPS_PER_WINDOW * target.step
            cosines = {}
            for first, cosine in sorted(hits, key=lambda hit: hit[1]):
                earliest = (
                    max(first - width + target.step, 0) // target.step * target.step
                )
                cosines |= dict.fromkeys(
                    range(earliest, first + _PASSAGE_WORDS, target.step),
                    round(cosine, 3),
                )
            for start, cosine in sorted(cosines.items()):
                window = words[start : start + width]
                if not _could_match(target, window):
                    continue
                overlap = round(
                    common_subsequence_weight(target.words, target.weights, window), 6
                )
                answer_found = (
                    answer.tobytes()
                    in words[
                        start : start + width + _PASSAGE_WORDS + len(answer)
                    ].tobytes()
                )
                is_quoted = (
                    target.is_quotable and target.words.tobytes() in window.tobytes()
                )
                if is_quoted or overlap >= (
                    target.needed if answer_found else target.needed_alone
                ):
                    yield _Match(
                        start, start + len(window) - 1, overlap, answer_found, cosine
                    )
