"""Distributed n-gram language model with Katz backoff (Katz, 1987). Its tables are never collected to the driver.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count. For an unseen
n-gram, it is the context's backoff weight times the lower-order probability. The backoff weight is the leftover
mass from discounting divided by the lower-order mass of the unseen words, so the probabilities for each context
sum to exactly one. The leftover unigram mass is the probability of an out-of-vocabulary word.

The tables grow with the corpus, so n-grams are sharded by predicted word, which co-locates a token's entire backoff
chain. To avoid skew, n-grams of the most frequent words are also partitioned by the preceding word, and the unigram
counts of those words are sent to every task (Brants et al., 2007). Frequent words use their rank as their ID; all
other words use a 63-bit hash.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.llm import shards
from firnflow.llm.batches import (
    WordWindow,
    hash_strings,
    owners,
    concat_ranges,
    mix64,
    sum_over_text_batches,
    rebatch_by_text_size,
    iter_word_windows,
)
from firnflow.llm.documents import select_keyed_texts, select_texts
from firnflow.llm.shards import Batches
from firnflow.scale.crowding import repartition_for_compute, repeat_rows
from firnflow.scale.workspace import prepare_lookup, new_scratch_path, stage_to_parquet

ORDER = 2
MAX_DISCOUNTED_COUNT = 5
COMMON_WORDS = 1 << 18
TOKENS_PER_SHARD = 2_500_000
MIN_SHARDS = 64

_BEGIN, _END = 0, 1
_HASHED_FLAG = np.uint64(1 << 63)
_WORD_SLICE_BYTES = 8 << 20
_LOAD_SAMPLE_FRACTION = 0.05
_SHARDS_PER_TASK = 2
_CANDIDATES_PER_SLOT = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
}
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_SCORE_TERMS_SCHEMA = pa.schema(
    {"key": "int64", "context": "int64", "backed_off": "bool"}
    | {
        "n_tokens": "int64",
        "n_known": "int64",
        "base_score": "double",
        "score": "double",
    }
)


@dataclass(frozen=True)
class NgramLayout:
    """Encodes tokens as n-gram records (last word first) and assigns the records to shards."""

    order: int
    n_shards: int
    common_words: pd.Index

    def records(
        self, texts: pa.Array, keys: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield records of the n-gram ending at each token, followed by the text's key (if given) and the count.

        Records are unique within each array. Long texts are processed in windows, with one array per window.
        """
        for window in iter_word_windows(texts, context=self.order - 1):
            yield self._window_records(
                window, None if keys is None else keys[window.rows]
            )

    def _window_records(
        self, window: WordWindow, keys: np.ndarray | None
    ) -> np.ndarray:
        words = window.words
        vocabulary, codes = words.distinct()
        hashes = _hash_words(vocabulary)
        ranks = self.common_words.get_indexer(hashes)
        word_ids, inverse = np.unique(
            np.append(np.where(ranks < 0, hashes, ranks), [_BEGIN, _END]),
            return_inverse=True,
        )

        sizes = words.counts + self.order
        starts = np.cumsum(sizes) - words.counts - 1
        padded = np.full(sizes.sum(), inverse[-2])
        padded[concat_ranges(starts, words.counts)] = inverse[codes]
        padded[starts + words.counts] = inverse[-1]
        n_tokens = words.counts - window.n_carried + window.is_last
        positions = concat_ranges(starts + window.n_carried, n_tokens)
        ngrams = [padded[positions - lag] for lag in range(self.order)]
        text_idx = [] if keys is None else [owners(n_tokens)]
        records = shards.sum_by_key(
            np.stack([*ngrams, *text_idx, np.ones_like(positions)])
        )
        for field, lookup in zip(records[:-1], [*[word_ids] * self.order, keys]):
            field[:] = lookup[field]
        return records

    def shard_of(self, records: np.ndarray) -> np.ndarray:
        """Return the shard ID of each record."""
        word, prev_word = records[:2]
        hashes = mix64(mix64(word).view(np.int64) + np.where(word < 0, 0, prev_word))
        return (hashes % self.n_shards).view(np.int64)


@dataclass(frozen=True)
class GlobalStats:
    """Corpus statistics sent to every task. ``discounts[n - 1, c]`` is the discount ratio for n-grams with count c."""

    n_tokens: int
    n_distinct: int
    common_counts: np.ndarray
    discounts: np.ndarray
    freed: float

    @property
    def divisor(self) -> float:
        """The count of the empty context. As with any context, a pseudocount of 1 is added if no mass is left over."""
        return self.n_tokens + (not self.freed)

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given length."""
        return counts * self.discounts[length - 1].take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A persisted model: ``ngrams`` has one block per shard, and ``contexts`` has log counts and log backoff weights."""

    layout: NgramLayout
    totals: GlobalStats
    ngrams: DataFrame
    contexts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model from a directory written by ``train_katz``."""
        row = spark.read.parquet(f"{path}/summary").first()
        return cls(
            NgramLayout(row.order, row.n_shards, pd.Index(row.common_words)),
            GlobalStats(
                row.n_tokens,
                row.n_distinct,
                np.array(row.common_counts),
                np.array(row.discounts),
                row.freed,
            ),
            spark.read.parquet(f"{path}/ngrams").select("shard", "block"),
            spark.read.parquet(f"{path}/contexts"),
        )


def train_katz(
    docs: DataFrame,
    path: str | None = None,
    order: int = ORDER,
    n_common_words: int = COMMON_WORDS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KatzModel:
    """Train a model on all n-grams, without truncation or pruning, and write it to a new directory.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null texts are
    treated as empty, and rows are not deduplicated. Empty input gives a model in which every token is out of
    vocabulary, with probability 1. ``n_common_words`` and ``tokens_per_shard`` affect only the table layout, not
    the probabilities.
    """
    if order < 2 or n_common_words < 2:
        raise ValueError("The order and the number of common words must be at least 2")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    path = path or new_scratch_path(spark, "katz")
    with _shuffle_cleanup_enabled(spark):
        words = texts.mapInArrow(_count_words, "word long, count long").groupBy("word")
        words.agg(F.sum("count").alias("count")).write.parquet(f"{path}/words")
        words = spark.read.parquet(f"{path}/words")
        spectrum_expr = F.array(
            *(
                F.count_if(F.col("count") == count)
                for count in range(MAX_DISCOUNTED_COUNT + 2)
            )
        )
        total_expr = F.coalesce(F.sum("count"), F.lit(0))
        n_tokens, n_distinct, word_spectrum = words.agg(
            total_expr, F.count("*"), spectrum_expr
        ).first()
        common_counts = _get_common_word_counts(words, n_tokens, n_common_words)
        layout = NgramLayout(
            order,
            max(MIN_SHARDS, n_tokens // tokens_per_shard),
            pd.Index(common_counts),
        )

        blocks = shards.partition_into_shards(
            texts,
            partial(_count_ngrams, layout=layout),
            layout.shard_of,
            layout.n_shards,
        )
        n_tasks = n_tokens // (_SHARDS_PER_TASK * tokens_per_shard)
        by_shard = repartition_for_compute(blocks, ["shard"], n_tasks).groupBy("shard")
        by_shard.applyInArrow(
            _merge_shard, f"{shards.BLOCKS}, spectra array<long>"
        ).write.parquet(f"{path}/ngrams")
        ngrams = spark.read.parquet(f"{path}/ngrams")
        spectra = np.zeros((order, MAX_DISCOUNTED_COUNT + 2))
        spectra[0] = word_spectrum
        for flat_idx, n_grams in (
            ngrams.select(F.posexplode("spectra")).groupBy("pos").sum("col").collect()
        ):
            spectra[1:].flat[flat_idx] = n_grams
        discounts = np.array([good_turing_discounts(spectrum) for spectrum in spectra])
        leftover_mass = float(
            np.arange(spectra.shape[1]) * spectra[0] @ (1 - discounts[0])
        )
        totals = GlobalStats(
            n_tokens,
            n_distinct,
            np.array(list(common_counts.values())),
            discounts,
            leftover_mass,
        )

        _compute_context_weights(ngrams, order, totals).write.parquet(
            f"{path}/contexts"
        )
    summary = {
        name: [np.asarray(value).tolist()]
        for name, value in (asdict(layout) | asdict(totals)).items()
    }
    spark.createDataFrame(pa.table(summary)).write.parquet(f"{path}/summary")
    return KatzModel.load(spark, path)


def score_documents(
    docs: DataFrame, model: KatzModel, tokens_per_task: int = 2 * TOKENS_PER_SHARD
) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as ``score``.

    The other columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the
    log10 probability under a unigram model with add-one smoothing. A null text is treated as empty and has only the
    end-of-text token. Null and duplicate IDs are preserved, and each row is scored on its own text. Scores are
    always finite.

    Tokens are shuffled to the shard that holds their n-gram. To handle skew, a shard expected to receive more than
    ``tokens_per_task`` tokens is salted and replicated per salt value (``lane``), which spreads hot n-grams across
    tasks. The task count scales with the tokens in both the input and the model, regardless of the session's
    partition count.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    layout = model.layout
    totals = model.totals
    loads = _estimate_shard_loads(texts, layout)
    salts = pa.table(
        {
            "shard": np.arange(layout.n_shards),
            "n_lanes": (loads // tokens_per_task).astype(int) + 1,
        }
    )
    n_salted_keys = pc.sum(salts["n_lanes"]).as_py()
    n_tasks = min(
        int(max(loads.sum(), totals.n_tokens)) // tokens_per_task, n_salted_keys
    )
    salts = prepare_lookup(spark.createDataFrame(salts))
    to_requests = partial(_build_lookup_records, layout=layout)
    requests = shards.partition_into_shards(
        texts.select("key", "text"), to_requests, layout.shard_of, layout.n_shards
    )
    requests = requests.join(salts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64("block"), "n_lanes")
    )
    replicas = model.ngrams.join(salts, "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), salts.n_lanes - 1))
    )

    common = model.contexts.where(F.col("context") >= 0).toArrow()
    weights = np.zeros((2, len(layout.common_words)))
    weights[:, common["context"].to_numpy()] = (
        -common["log_count"].to_numpy(),
        common["log_backoff"].to_numpy(),
    )
    # Re-alias the grouping keys to avoid ambiguous column references, since both sides derive from the salt table.
    requests, replicas = (
        repartition_for_compute(
            df.select("shard", "lane", "block").toDF("shard", "lane", "block"),
            ["shard", "lane"],
            n_tasks,
        )
        for df in (requests, replicas)
    )
    terms = (
        requests.groupBy("shard", "lane").cogroup(replicas.groupBy("shard", "lane"))
    ).applyInArrow(
        lambda asked, ngram_table: _score_shard(
            asked, ngram_table, layout.order, totals, weights
        ),
        "key long, context long, backed_off boolean, n_tokens long, n_known long, base_score double, score double",
    )
    with _shuffle_cleanup_enabled(spark):
        terms = stage_to_parquet(terms, "katz-terms", **_PARQUET_WRITE_OPTIONS)

    weight = F.when(F.col("backed_off"), F.col("log_backoff")).otherwise(
        -F.col("log_count")
    )
    context_scores = terms.join(model.contexts, "context").select(
        "key", (F.col("n_tokens") * weight).alias("score")
    )
    partial_scores = terms.where(F.col("context").isNull()).unionByName(
        context_scores, allowMissingColumns=True
    )
    sums = partial_scores.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    key_counts = texts.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    per_row_cols = [
        (F.col(name) / F.col("copies")).cast(dtype).alias(name)
        for name, dtype in sums.dtypes
        if name in _SUM_COLUMNS
    ]
    return repeat_rows(
        key_counts.join(sums, "key").select("doc_id", *per_row_cols, "copies"), "copies"
    ).drop("copy")


def good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Return the discount ratio for each count, given the number of n-grams seen 0, 1, ... k + 1 times.

    Counts above k are not discounted. Neither are counts whose estimated ratio is outside (0, 1), which can happen
    on very small datasets.
    """
    counts = np.arange(1, len(spectrum) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (len(spectrum) - 1) * spectrum[-1] / spectrum[1]
        ratios = (
            (counts + 1) * spectrum[2:] / (counts * spectrum[1:-1]) - correction
        ) / (1 - correction)
    return np.concatenate([[1], np.where((ratios > 0) & (ratios < 1), ratios, 1), [1]])


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write completes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _get_common_word_counts(
    words: DataFrame, n_tokens: int, limit: int
) -> dict[int, int]:
    """Return the counts of the two boundary tokens, followed by those of the most frequent words.

    Filtering on a minimum relative frequency bounds the number of rows that the final top-k has to merge.
    """
    is_end = F.col("word") == _END
    candidates = words.where(
        is_end | (F.col("count") >= n_tokens // (_CANDIDATES_PER_SLOT * limit))
    )
    ranked = (
        candidates.orderBy(~is_end, F.desc("count"), "word").limit(limit - 1).toArrow()
    )
    return {_BEGIN: 0, _END: 0} | dict(
        zip(ranked["word"].to_pylist(), ranked["count"].to_pylist())
    )


def _compute_context_weights(
    ngrams: DataFrame, order: int, totals: GlobalStats
) -> DataFrame:
    sums = ngrams.select("block").mapInArrow(
        partial(_sum_by_context, order=order, totals=totals),
        "context long, shorter long, count double, freed double, shorter_kept double",
    )
    sums = sums.groupBy("context", "shorter").agg(
        *(F.sum(name).alias(name) for name in sums.columns[2:])
    )
    pseudocount = (F.col("freed") == 0).cast("double")
    sums = sums.withColumns(
        {"count": F.col("count") + pseudocount, "freed": F.col("freed") + pseudocount}
    )
    lower_order_count = F.lit(totals.divisor)
    if order > 2:
        sums = stage_to_parquet(sums, "katz-contexts")
        sums = sums.join(
            sums.select("context", "count").toDF("shorter", "shorter_count"),
            "shorter",
            "left",
        )
        lower_order_count = F.coalesce("shorter_count", lower_order_count)
    backoff = (F.col("freed") / F.col("count")) / (
        1 - F.col("shorter_kept") / lower_order_count
    )
    return sums.select(
        "context",
        F.log10("count").alias("log_count"),
        F.log10(backoff).alias("log_backoff"),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return (hash_strings(words) | _HASHED_FLAG).view(np.int64)


def _compute_ngram_ids(ngrams: np.ndarray) -> np.ndarray:
    """Return an ID for each n-gram. Only common-word unigrams have non-negative IDs."""
    ids = ngrams[0]
    for words in ngrams[1:]:
        ids = (mix64(mix64(ids).view(np.int64) + words) | _HASHED_FLAG).view(np.int64)
    return ids


class _NgramLevel:
    """A shard's distinct n-grams of one length, with counts aggregated from the stored highest-order n-grams."""

    def __init__(self, records: np.ndarray, length: int) -> None:
        is_first = np.ones(records.shape[1], bool)
        is_first[1:] = (records[:length, 1:] != records[:length, :-1]).any(axis=0)
        starts = np.flatnonzero(is_first)
        self.grams = records[:length].take(starts, axis=1)
        self.counts = np.add.reduceat(records[-1], starts)


class _ShardIndex:
    """Count lookup for one shard's n-grams of any length."""

    def __init__(
        self, records: np.ndarray, max_length: int, totals: GlobalStats
    ) -> None:
        levels = (_NgramLevel(records, length) for length in range(1, max_length + 1))
        self._levels = [
            (pd.Index(_compute_ngram_ids(level.grams)), np.append(level.counts, 0))
            for level in levels
        ]
        self._common_counts = totals.common_counts

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the training count of each n-gram."""
        index, counts = self._levels[len(ngrams) - 1]
        shard_counts = counts[index.get_indexer(_compute_ngram_ids(ngrams))]
        if len(ngrams) > 1:
            return shard_counts
        return np.where(
            ngrams[0] < 0,
            shard_counts,
            self._common_counts.take(ngrams[0], mode="clip"),
        )


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, _WORD_SLICE_BYTES):
        for window in iter_word_windows(batch["text"]):
            words, counts = window.words.values.value_counts().flatten()
            yield pa.record_batch({"word": _hash_words(words), "count": counts})
        yield pa.record_batch({"word": [_END], "count": [len(batch)]})


def _count_ngrams(batches: Batches, layout: NgramLayout) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(batches):
        yield from layout.records(batch["text"])


def _merge_shard(
    shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's blocks and compute the low-count frequency spectrum for each n-gram length."""
    records = shards.sum_parts_by_key(shards.gulps(batches))
    n_bins = MAX_DISCOUNTED_COUNT + 2
    counts = (_NgramLevel(records, length).counts for length in range(2, len(records)))
    spectra = np.concatenate(
        [np.bincount(count[count < n_bins], minlength=n_bins) for count in counts]
    )
    yield pa.record_batch(
        {
            "shard": [shard[0].as_py()],
            "block": [shards.pack_records(records)],
            "spectra": [spectra],
        }
    )


def _sum_by_context(batches: Batches, order: int, totals: GlobalStats) -> Batches:
    """Yield per-shard partial sums of each context's count, leftover mass and lower-order discounted counts."""
    for block in (block for batch in batches for block in batch["block"]):
        records = shards.unpack_records(block.as_py())
        shard = _ShardIndex(records, order - 1, totals)
        for length in range(2, order + 1):
            level = _NgramLevel(records, length)
            context_idx, contexts = pd.factorize(_compute_ngram_ids(level.grams[1:]))
            example_idx = np.empty(len(contexts), np.int64)
            example_idx[context_idx] = np.arange(len(context_idx))
            lower_order_ids = (
                _compute_ngram_ids(level.grams[1:-1, example_idx])
                if length > 2
                else pa.nulls(len(contexts), pa.int64())
            )
            measures = {
                "count": level.counts,
                "freed": level.counts - totals.discounted(length, level.counts),
                "shorter_kept": totals.discounted(
                    length - 1, shard.counts(level.grams[:-1])
                ),
            }
            sums = {
                name: np.bincount(context_idx, values)
                for name, values in measures.items()
            }
            yield pa.record_batch(
                {"context": contexts, "shorter": lower_order_ids, **sums}
            )


def _estimate_shard_loads(texts: DataFrame, layout: NgramLayout) -> np.ndarray:
    """Estimate the number of lookup records per shard. A sample is enough, as the estimate does not affect scores."""

    def count_by_shard(batch: pa.Array) -> np.ndarray:
        windows = layout.records(batch, np.arange(len(batch)))
        return sum(
            np.bincount(layout.shard_of(records), minlength=layout.n_shards)
            for records in windows
        )

    return (
        sum_over_text_batches(
            texts.sample(_LOAD_SAMPLE_FRACTION, seed=0),
            count_by_shard,
            (layout.n_shards,),
        )
        / _LOAD_SAMPLE_FRACTION
    )


def _build_lookup_records(
    batches: Batches, layout: NgramLayout
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(batches):
        yield from layout.records(batch["text"], batch["key"].to_numpy())


def _back_off(
    ngrams: np.ndarray,
    token_idx: np.ndarray,
    shard: _ShardIndex,
    totals: GlobalStats,
    log_scores: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Back off each token to its longest seen n-gram and write the log discounted count to ``log_scores`` in place.

    Each step yields the token indices, their context IDs and whether each token backs off. If it does, the caller
    must multiply its probability by the context's backoff weight, and otherwise divide it by the context count.
    Unigram counts are normalized here.
    """
    counts = shard.counts(ngrams)
    discounted = totals.discounted(len(ngrams), counts)
    is_seen = counts > 0
    if len(ngrams) == 1:
        log_scores[token_idx] = np.log10(
            np.where(is_seen, discounted, totals.freed or 1) / totals.divisor
        )
        return
    log_scores[token_idx[is_seen]] = np.log10(discounted[is_seen])
    yield token_idx, _compute_ngram_ids(ngrams[1:]), ~is_seen
    yield from _back_off(
        ngrams[:-1, ~is_seen], token_idx[~is_seen], shard, totals, log_scores
    )


def _score_shard(
    asked: pa.Table,
    ngram_table: pa.Table,
    order: int,
    totals: GlobalStats,
    weights: np.ndarray,
) -> pa.Table:
    """Return a shard's partial sums per document, plus rows for uncommon contexts whose weights are joined later."""
    stored = (
        shards.unpack_records(ngram_table["block"][0].as_py())
        if len(ngram_table)
        else np.empty((order + 1, 0), np.int64)
    )
    shard = _ShardIndex(stored, order, totals)
    terms = [_SCORE_TERMS_SCHEMA.empty_table()]
    for records in shards.gulps(asked.to_batches()):
        ngrams, (keys, freqs) = records[:order], records[order:]
        log_scores = np.zeros(len(keys))
        for token_idx, contexts, backed_off in list(
            _back_off(ngrams, np.arange(len(keys)), shard, totals, log_scores)
        ):
            is_common = contexts >= 0
            log_scores[token_idx[is_common]] += weights[
                backed_off[is_common].astype(int), contexts[is_common]
            ]
            lookups = {
                "key": keys[token_idx],
                "context": contexts,
                "backed_off": backed_off,
                "n_tokens": freqs[token_idx],
            }
            terms.append(pa.table(lookups).filter(~is_common).sort_by("key"))

        counts = shard.counts(ngrams[:1])
        base_log_scores = np.log10(
            (counts + 1) / (totals.n_tokens + totals.n_distinct + 1)
        )
        doc_idx, doc_keys = pd.factorize(keys, sort=True)
        sums = (
            np.bincount(doc_idx, freqs * values)
            for values in (1, counts > 0, base_log_scores, log_scores)
        )
        columns = {
            name: pa.array(values, _SCORE_TERMS_SCHEMA.field(name).type)
            for name, values in zip(_SUM_COLUMNS, sums)
        }
        terms.append(pa.table({"key": doc_keys, **columns}))
    return pa.concat_tables(terms, promote_options="default")
