"""Test language profiles against a per-letter bind-and-bundle reference and on held-out documents."""

import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from firnflow.llm import language_id, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

TRAINING_DOCS = [
    (n, generate_text(n, 200, language), language)
    for n in range(20)
    for language in SYLLABLES
]
UNUSABLE_DOCS = [
    (1, None, "dd"),
    (2, "123 ...", "ee"),
    (3, generate_text(1, 5000, "bb"), None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return language_id.learn_profiles(documents(spark, TRAINING_DOCS + UNUSABLE_DOCS))


def reference_prediction(text, profiles):
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    if not words:
        return "und", 0.0
    code_points, indices = np.unique(
        [ord(char) for char in f" {' '.join(words)} "], return_inverse=True
    )
    vectors = language_id.letter_vectors(
        code_points, language_id.DIMENSIONS, profiles.seed
    ).astype(np.int64)
    first = np.roll(vectors, 2, axis=1)
    second = np.roll(vectors, 1, axis=1)
    bundle = sum(
        first[a] * second[b] * vectors[c]
        for a, b, c in zip(indices, indices[1:], indices[2:])
    )
    similarities = profiles.prototypes @ bundle / np.linalg.norm(bundle)
    return profiles.languages[similarities.argmax()], max(
        float(similarities.max()), 0.0
    )


def test_prototype_matches_reference_bundle_of_weighted_trigrams(profiles):
    weights = Counter()
    for text in (text for _, text, language in TRAINING_DOCS if language == "bb"):
        letters = f" {' '.join(''.join(char if char.isalpha() else ' ' for char in text.lower()).split())} "
        counts = Counter(zip(letters, letters[1:], letters[2:]))
        weights.update(
            {trigram: count.bit_length() for trigram, count in counts.items()}
        )
    bundle = np.zeros(language_id.DIMENSIONS)
    for trigram, weight in weights.items():
        a, b, c = language_id.letter_vectors(
            np.array([*map(ord, trigram)]), language_id.DIMENSIONS, profiles.seed
        )
        bundle += math.ceil(weight**0.5) * (np.roll(a, 2) * np.roll(b, 1) * c).astype(
            float
        )
    assert profiles.prototypes[1] == pytest.approx(bundle / np.linalg.norm(bundle))


def test_windowed_predictions_match_reference_on_edge_cases(
    spark, profiles, monkeypatch
):
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 997)
    assert profiles.languages == tuple(SYLLABLES)
    rows = EDGE_CASE_ROWS + [(n, generate_text(-n, n % 9, "cc")) for n in range(400)]
    expected = [
        (doc_id, *reference_prediction(text, profiles)) for doc_id, text in rows
    ]
    assert_same_rows(
        language_id.identify_languages(documents(spark, rows, partitions=1), profiles),
        expected,
    )


def test_large_or_duplicated_documents_do_not_dominate_profiles(spark):
    spam_rows = [(0, "buy now " * 100, "aa")] * 30 + [
        (1, "click here " * 100_000, "bb")
    ]
    profiles = language_id.learn_profiles(documents(spark, TRAINING_DOCS + spam_rows))
    unseen = [
        (n, generate_text(-n - 1, 12, language))
        for n, language in enumerate([*SYLLABLES] * 30)
    ]
    predicted = language_id.identify_languages(documents(spark, unseen), profiles)
    assert_same_rows(predicted.drop("score"), enumerate([*SYLLABLES] * 30))


def test_profiles_are_independent_of_partitioning(spark, profiles):
    retrained = language_id.learn_profiles(
        documents(spark, TRAINING_DOCS[::-1], partitions=7)
    )
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predicted = language_id.identify_languages(docs, language_id.learn_profiles(docs))
    assert_same_rows(predicted, [(1, "yy", 1.0), (2, "yy", 1.0)])


def test_filter_keeps_known_languages_and_preserves_schema(spark, profiles):
    unknown_rows = [
        (1, "αυτό το κείμενο είναι σε άλλη γλώσσα"),
        (2, None),
        (3, "1 2 3"),
    ]
    docs = documents(
        spark,
        [
            *unknown_rows,
            (4, generate_text(99, 4, "bb")),
            (None, generate_text(98, 300, "cc")),
        ],
    )
    filtered = language_id.keep_known_languages(docs, profiles)
    assert filtered.dtypes == docs.dtypes
    assert_same_rows(filtered.select("doc_id"), [(4,), (None,)])


@pytest.mark.parametrize("n_labelled", [2, 7, 20])
def test_filter_drops_unknown_language_with_same_alphabet(spark, n_labelled):
    # The unknown language and the random-letter texts are synthetic.
    def generate_words(seed, pieces):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(pieces, k=rng.randint(1, 4)))
            for _ in range(60 + 10 * seed)
        )

    syllables = [
        "ta",
        "ne",
        "gor",
        "vi",
        "sha",
        "bu",
        "wen",
        "ol",
        "dri",
        "ce",
        "fo",
        "ith",
    ]
    unknown_rows = [
        (-1, generate_words(n, pieces), None)
        for n in range(30)
        for pieces in (syllables, string.ascii_lowercase)
    ]
    unlabelled = [
        (100 + n, generate_text(-n, n, language), None)
        for n in (4, 10, 40, 200, 5000)
        for language in SYLLABLES
    ]
    labelled = TRAINING_DOCS[: n_labelled * len(SYLLABLES)]
    docs = documents(spark, labelled + unlabelled + unknown_rows)
    filtered = language_id.keep_known_languages(docs, language_id.learn_profiles(docs))
    assert_same_rows(filtered.select("doc_id", "text", "lang"), labelled + unlabelled)


def test_language_is_undetermined_without_training_data(spark, profiles):
    empty_profiles = language_id.learn_profiles(documents(spark, []))
    docs = documents(spark, [(1, "text"), (2, "42")])
    assert_same_rows(
        language_id.identify_languages(docs, empty_profiles),
        [(1, "und", 0.0), (2, "und", 0.0)],
    )
    assert_same_rows(
        language_id.keep_known_languages(docs, empty_profiles).select("doc_id"), [(1,)]
    )
    assert language_id.identify_languages(documents(spark, []), profiles).isEmpty()


def test_held_out_sample_documents_are_identified(spark, data_root):
    folder = str(data_root / "sf0.01")
    ground_truth = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = (
        queries.document_languages(spark, folder)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    is_correct = [
        predicted == language
        for predicted, language in collect_rows(held_out.select("lang_pred", "lang"))
    ]
    expected_ids = [
        (n,)
        for (n,) in collect_rows(ground_truth.select("doc_id"))
        if zlib.crc32(b"%d" % n) % 5 == 0
    ]
    assert_same_rows(held_out.select("doc_id"), expected_ids)
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.99
