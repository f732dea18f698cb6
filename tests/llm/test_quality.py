"""Test the label model on simulated labelling functions, and the classifier on synthetic junk and held-out labels."""

import math
import random

import numpy as np
import pytest

from firnflow.llm import quality, queries, weak_labels
from firnflow.llm.weak_labels import ABSTAIN, GOOD, JUNK
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TEXT_CORRUPTIONS = [
    lambda words: [word for word in words[::20] for _ in range(20)],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word}###" for word in words],
    lambda words: [f"{word} |" for word in words],
]


def junk(seed):
    return " ".join(
        TEXT_CORRUPTIONS[seed % len(TEXT_CORRUPTIONS)](generate_text(seed, 120).split())
    )


CLEAN_DOCS = [(n, generate_text(n, 30 + n)) for n in range(200)]
CORPUS = CLEAN_DOCS + [(n, junk(n)) for n in range(200, 260)]


@pytest.fixture(scope="module")
def model(spark):
    return quality.train_quality_model(documents(spark, CORPUS + EDGE_CASE_ROWS))


@pytest.fixture(scope="module")
def simulated():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.55, 0.9])
    is_good = rng.random(100_000) < 0.7
    votes = np.where(
        is_good[:, None] == (rng.random((len(is_good), 8)) < accuracies), GOOD, JUNK
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    return accuracies, is_good, votes


def test_label_model_recovers_accuracies_and_beats_majority_vote(simulated):
    accuracies, is_good, votes = simulated
    fitted = weak_labels.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.accuracies == pytest.approx(accuracies, abs=0.01)
    assert fitted.shares[1] == pytest.approx(0.7, abs=0.01)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    assert (
        np.mean((fitted.posterior(votes) > 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.01
    )


def test_label_model_is_fixed_point_of_reference_em_step(simulated):
    votes = simulated[2][:300]
    fitted = weak_labels.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    posteriors = fitted.posterior(votes)
    pseudocount = weak_labels.PRIOR_SHARE * 300 + weak_labels.PRIOR_TEXTS

    def joint_likelihood(row, weights, prior):
        likelihoods = (
            (weights[column == vote].sum() + pseudocount * prior[vote])
            / (weights[column != ABSTAIN].sum() + pseudocount)
            for column, vote in zip(votes.T, row)
            if vote != ABSTAIN
        )
        return (weights.sum() + 1) * math.prod(likelihoods)

    for row, posterior in zip(votes, posteriors):
        joint_junk, joint_good = (
            joint_likelihood(row, *params)
            for params in zip((1 - posteriors, posteriors), weak_labels.PRIOR_VOTES)
        )
        assert (
            0
            < posterior
            == pytest.approx(joint_good / (joint_junk + joint_good), abs=1e-6)
        )


def test_logistic_regression_matches_reference_gradient_descent():
    rng = np.random.default_rng(2)
    features = rng.random((40, 6))
    targets = rng.random(40)
    columns = np.arange(6) + quality._N_HASHED - 4
    weights = prior = quality.PRIOR_WEIGHT_OF_EXCESS * (columns >= quality._N_HASHED)
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-features @ weights)) - targets
        weights = weights - 0.02 * (
            features.T @ errors + quality.RIDGE * (weights - prior)
        )
    fitted = quality._fit_logistic_regression(
        np.repeat(np.arange(40), 6), np.tile(columns, 40), features.ravel(), targets
    )
    assert fitted[columns] == pytest.approx(weights, abs=0.01)


def test_non_convergence_is_logged(simulated, monkeypatch, caplog):
    monkeypatch.setattr(weak_labels, "MAX_ITERATIONS", 1)
    weak_labels.fit_label_model(*np.unique(simulated[2], axis=0, return_counts=True))
    assert "did not settle" in caplog.text


def test_filter_drops_unseen_junk_and_keeps_unseen_prose(spark, model):
    docs = documents(
        spark,
        [
            (n, junk(n) if n % 3 else generate_text(n, n % 200 + 10))
            for n in range(1000, 1120)
        ],
    )
    filtered = quality.filter_by_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(filtered.select("doc_id"), [(n,) for n in range(1002, 1120, 3)])


@pytest.mark.parametrize("is_seen", [False, True])
def test_filter_drops_unspaced_and_repetitive_junk_whether_seen_or_unseen(
    spark, model, is_seen
):
    texts = [
        "a" * 100_000,
        random.Random(0).randbytes(20_000).hex(),
        "冰" * 5_000,
        "点击这里购买" * 1_000,
        "buy now " * 1_000,
    ]
    thai = " ".join(
        "".join(map(chr, random.Random(n).choices(range(0x0E01, 0x0E2F), k=120)))
        for n in range(60)
    )
    docs = documents(spark, [*CORPUS, *enumerate([thai, *texts], 1000)])
    filtered = quality.filter_by_quality(
        docs, quality.train_quality_model(docs) if is_seen else model
    )
    assert_same_rows(filtered.select("doc_id", "text"), [*CLEAN_DOCS, (1000, thai)])


def test_edge_case_rows_are_scored_independently(spark, model):
    scored = collect_rows(
        quality.classify_quality(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scored)
    assert {doc_id for doc_id, score, _ in scored if score == 0} == {-1, -2, -3, None}
    assert {doc_id for doc_id, _, keep in scored if keep} >= {-7, -8, -9, None}
    assert len({score for doc_id, score, _ in scored if doc_id == -8}) == 1


def test_non_ascii_prose_is_not_misclassified_as_symbols(spark):
    texts = [
        "भारत एक विशाल देश है। यहाँ अनेक भाषाएँ बोली जाती हैं, और लोग मिलकर रहते हैं।",
        "ذهب الولد إلى المدرسة، ثم عاد إلى البيت، هل رأيته؟",
        "冰川每年都在移动，科学家用标杆测量它的速度。测量结果显示，冰层正在变薄。明年再测。",
        "ธารน้ำแข็งเคลื่อนที่ทุกปี นักวิทยาศาสตร์วัดความเร็วด้วยเสา",
        "Er sagte „gut“ und ging – langsam… nach Hause, wo schon alle auf ihn warteten.",
    ]
    multilingual_rows = list(enumerate(texts, 1000))
    docs = documents(spark, CORPUS + multilingual_rows)
    filtered = quality.filter_by_quality(docs, quality.train_quality_model(docs))
    assert_same_rows(filtered.select("doc_id", "text"), CLEAN_DOCS + multilingual_rows)


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    docs = documents(spark, CLEAN_DOCS)
    assert quality.filter_by_quality(
        docs, quality.train_quality_model(docs)
    ).count() == len(CLEAN_DOCS)


def test_heavily_duplicated_junk_does_not_mask_other_junk(spark):
    docs = documents(spark, CORPUS + [(n, junk(2)[:300]) for n in range(1000, 1400)])
    filtered = quality.filter_by_quality(docs, quality.train_quality_model(docs))
    assert_same_rows(filtered.select("doc_id", "text"), CLEAN_DOCS)


def test_training_sample_is_independent_of_partitioning(spark):
    first, second = (
        quality.train_quality_model(
            documents(spark, CORPUS[::step], partitions), max_training_docs=100
        )
        for step, partitions in ((1, 2), (-1, 5))
    )
    assert np.array_equal(first.weights, second.weights)


def test_empty_training_data_gives_neutral_scores(spark):
    empty_model = quality.train_quality_model(documents(spark, []))
    assert quality.classify_quality(documents(spark, []), empty_model).isEmpty()
    assert_same_rows(
        quality.classify_quality(documents(spark, [(1, "a text")]), empty_model),
        [(1, 0.5, True)],
    )


def test_sample_corpus_predictions_agree_with_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions = queries.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    keep_rate = predictions.toPandas().groupby("quality")["keep"].mean()
    assert keep_rate[0] < 0.05 and keep_rate[1] > 0.99
