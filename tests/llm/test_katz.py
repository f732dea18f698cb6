"""Test the sharded Katz model against a dictionary-based reference whose distributions are checked to sum to one."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from firnflow.llm import batches, katz, queries, shards
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SPARSE_TEXTS, documents, generate_text

BEGIN, END, UNKNOWN = "begin", "end", "unknown"
TRAINING_DOCS = (
    [(n, generate_text(n, 5 * n)) for n in range(40)]
    + [(99, "always the same")] * 9
    + [(None, None)]
)


def extract_ngrams(text, order):
    tokens = [*[BEGIN] * (order - 1), *(text or "").encode().lower().split(), END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for *context, word in (
            ngram for text in texts for ngram in extract_ngrams(text, order)
        ):
            for start in range(order):
                self.followers[tuple(context[start:])][word] += 1
        self.spectra = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.spectra[len(context)].update(counts.values())
        self.distribution = cache(self._distribution)

    def discount(self, context, count):
        n = self.spectra[len(context)]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        ratio = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    def _distribution(self, context):
        counts = self.followers[context]
        discounted = {
            word: count * self.discount(context, count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: value / total for word, value in discounted.items()}
        normalizer = (
            1 - math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 1
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / normalizer

    def probability(self, context, word):
        seen_probs, backoff = self.distribution(context)
        return seen_probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        ngrams = extract_ngrams(text, self.order)
        counts = self.followers[()]
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            math.fsum(
                math.log10((counts[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
            ),
            math.fsum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


@pytest.mark.parametrize("order", [2, 3])
def test_reference_distributions_sum_to_one(order):
    reference = ReferenceKatz([text for _, text in TRAINING_DOCS], order)
    vocabulary = [*reference.followers[()], UNKNOWN]
    for context in [
        *list(reference.followers)[::40],
        (b"always",),
        (b"never seen",) * (order - 1),
    ]:
        assert math.fsum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    ("order", "n_common_words"), [(2, katz.COMMON_WORDS), (2, 2), (3, 20), (4, 100)]
)
def test_scores_match_reference(spark, tmp_path, order, n_common_words):
    katz.train_katz(
        documents(spark, TRAINING_DOCS), str(tmp_path / "model"), order, n_common_words
    )
    model = katz.KatzModel.load(spark, str(tmp_path / "model"))
    reference = ReferenceKatz([t for _, t in TRAINING_DOCS], order)
    rows = (
        EDGE_CASE_ROWS
        + TRAINING_DOCS
        + [(100, "always the other"), (101, "ta ne " * 5000)]
    )
    scores = katz.score_documents(documents(spark, rows), model, tokens_per_task=40)
    assert_same_rows(
        scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("order", [2, 4])
@pytest.mark.parametrize("window_bytes", [1, 7, 100])
def test_counts_are_independent_of_window_size(monkeypatch, window_bytes, order):
    texts = pa.array([*SPARSE_TEXTS, "", generate_text(1, 300), "x" * 500])
    layout = katz.NgramLayout(order, 4, pd.Index([0, 1]))
    keys = np.arange(len(texts)) * 7
    expected = shards.sum_parts_by_key(layout.records(texts, keys))
    monkeypatch.setattr(batches, "WINDOW_BYTES", window_bytes)
    assert (
        shards.sum_parts_by_key(layout.records(texts, keys)).tolist()
        == expected.tolist()
    )


def test_multi_window_text_scales_shard_count_and_matches_reference(spark):
    rows = [
        (1, "before it"),
        (2, generate_text("huge", batches.WINDOW_BYTES // 2)),
        (3, "and after it"),
    ]
    docs = documents(spark, rows, partitions=1)
    reference = ReferenceKatz([text for _, text in rows], katz.ORDER)
    model = katz.train_katz(docs, tokens_per_shard=10_000)
    assert len(model.ngrams.inputFiles()) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_rows(
        katz.score_documents(docs, model),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_discounted_mass_equals_singleton_mass():
    count_of_counts = np.array([0, 5000, 1400, 650, 380, 250, 175])
    discounted_mass = (
        np.arange(7)
        * count_of_counts
        @ (1 - katz.good_turing_discounts(count_of_counts))
    )
    assert discounted_mass == pytest.approx(count_of_counts[1])


def test_handles_empty_training_and_scoring_input(spark):
    empty_model = katz.train_katz(documents(spark, []))
    assert_same_rows(
        katz.score_documents(documents(spark, [(1, "two words")]), empty_model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert katz.score_documents(documents(spark, []), empty_model).isEmpty()


def test_sample_corpus_is_scored_by_model_fit_on_training_split(spark, sample_folder):
    rows = collect_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatz(
        [text for doc_id, text in rows if not held_out[doc_id]], katz.ORDER
    )
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    scores = queries.language_model_scores(spark, sample_folder)
    totals = {doc_id: reference.scores(text) for doc_id, text in rows}
    perplexities = [
        (doc_id, 10 ** (-score / n_tokens))
        for doc_id, (n_tokens, *_, score) in totals.items()
    ]
    assert_same_rows(scores.select("doc_id", "perplexity"), perplexities)
    assert_same_rows(
        scores.select(columns),
        [
            (
                doc_id,
                held_out[doc_id],
                reference.followers[()].total(),
                *reference.scores(text),
            )
            for doc_id, text in rows
        ],
    )


def test_sum_parts_by_key_aggregates_and_sorts_wide_records(monkeypatch):
    monkeypatch.setattr(shards, "RECORDS_PER_GULP", 100)
    rng = np.random.default_rng(2)
    keys = (
        rng.integers(-(2**63), 2**63, (9, 700))
        >> np.array([62, 0, 62, *[50] * 6])[:, None]
    )
    records = np.vstack([keys[:, rng.integers(700, size=5000)], np.ones(5000, int)])
    expected = sorted(
        [*key, n] for key, n in Counter(map(tuple, records[:-1].T.tolist())).items()
    )
    assert shards.sum_parts_by_key(np.hsplit(records, 10)).T.tolist() == expected


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_single_and_multi_stage_shuffles_route_records_to_correct_shard(spark, fan_out):
    def to_records(record_batches):
        return (
            np.array([batch["id"], -batch["id"].to_numpy() << 50])
            for batch in record_batches
        )

    blocks = shards.partition_into_shards(
        spark.range(0, 500, numPartitions=4),
        to_records,
        lambda records: records[0] % 20,
        20,
        fan_out,
    )
    actual = [
        (shard, *record)
        for shard, block in collect_rows(blocks)
        for record in shards.unpack_records(block).T.tolist()
    ]
    assert_same_rows(actual, [(n % 20, n, -n << 50) for n in range(500)])
