"""Test that phrase counts and scores match a reference implementation, regardless of suffix partitioning."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firnflow.llm import collocations, queries, queries_sql
from firnflow.llm.collocations import (
    count_phrases,
    score_collocations,
    top_collocations,
)
from firnflow.llm.suffix_counts import END_SENTINEL, find_frequent_prefixes
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, run_duckdb_query

COUNTS_SCHEMA = "lang string, phrase string, count long, lang_words long"


def reference_counts(rows, max_words):
    """Count n-grams, keyed by ``(lang, words)``. The empty n-gram holds the language's total word count."""
    counts = Counter()
    for _, text, *lang in rows:
        lang = "und" if lang in ([], [None]) else lang[0]
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    return counts


def reference_ranking(counts, min_count, per_language):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:stop]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], [
            (words[:k], words[k:]) for k in range(1, len(words))
        ]
        split_counts = [
            (counts[lang, left], counts[lang, right]) for left, right in splits
        ]
        weakest_split = min(
            split_counts, key=lambda pair, count=count: 2_000_000 * count // sum(pair)
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
        )
    ranks = Counter()
    for row in sorted(scored, key=lambda row: (-row[-1], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        if ranks[row[0]] <= per_language:
            yield *row, ranks[row[0]]


def generate_skewed_text(seed, n_words):
    """Generate a single unpunctuated segment in which every third bigram is the same."""
    rng = random.Random(seed)
    return " ".join(f"Of\tthe  w{rng.randrange(2_000)}" for _ in range(n_words // 3))


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=4), st.integers(1, 3)),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 8),
)
def test_finds_exactly_the_frequent_and_cross_shard_prefixes(suffixes, min_count):
    expected = Counter()
    for words, weight in suffixes:
        expected.update(
            {tuple(words[: size + 1]): weight for size in range(len(words))}
        )
    tokens = np.array(
        [word for words, _ in suffixes for word in (*words, END_SENTINEL)]
    )
    offsets = np.cumsum([0, *(len(words) + 1 for words, _ in suffixes[:-1])])
    leading_zeros = np.array(
        [[*map(bool, words), True].index(True) for words, _ in suffixes]
    )
    levels = find_frequent_prefixes(
        tokens,
        offsets,
        np.array([weight for _, weight in suffixes]),
        min_count,
        leading_zeros,
    )
    actual = [
        (tuple(tokens[start : start + size]), count)
        for level in levels
        for start, size, count in zip(*level)
    ]
    assert sorted(actual) == sorted(
        (key, n) for key, n in expected.items() if n >= min_count or not any(key)
    )


@pytest.mark.parametrize(
    ("max_words", "words_per_shard", "limits"),
    [(4, 10**6, {}), (5, 400, {"WINDOW_BYTES": 5_000, "MAX_NUMBERED_WORDS": 50})],
)
def test_counts_and_ranks_match_reference(
    spark, monkeypatch, max_words, words_per_shard, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id % 40, 150, "cc"), "cc")
            for doc_id in range(60)
        ),
        (1, generate_skewed_text(1, 9_000), "a b"),
        (2, "la " * 40 + "É é\x1cz 𝔘 ￿;" * 5, ""),
        (3, "alone", "single"),
    ]
    counts = count_phrases(documents(spark, rows), max_words, 4, words_per_shard)
    expected = reference_counts(rows, max_words)
    frequent = [
        (lang, " ".join(words), n, expected[lang, ()])
        for (lang, words), n in expected.items()
        if n >= 4
    ]
    assert_same_rows(counts, [row for row in frequent if row[1]])
    assert_same_rows(
        top_collocations(score_collocations(counts), 300),
        list(reference_ranking(expected, 4, 300)),
    )


def test_skewed_bigram_is_balanced_across_shards():
    batch = pa.record_batch({"lang": ["aa"], "text": [generate_skewed_text(2, 90_000)]})

    def get_max_shard_fraction(*common_words):
        (partitioned,) = collocations._SuffixPartitioner(
            pa.array(common_words, pa.string()), len(common_words), 20, 4, 30
        ).route([batch])
        shard_loads = [sum(weights) for weights in partitioned["weights"].to_pylist()]
        return max(shard_loads) / sum(shard_loads)

    assert (
        get_max_shard_fraction() > 0.33 and get_max_shard_fraction("of", "the") < 0.07
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base = 2**62
    counts = {
        "a": base + 3,
        "b": base + 1,
        "c": base + 2,
        "a b": base + 1,
        "b c": base + 1,
        "a b c": base,
    }
    counts_df = spark.createDataFrame(
        [("aa", *pair, 2**63 - 1) for pair in counts.items()], COUNTS_SCHEMA
    )
    assert_same_rows(
        score_collocations(counts_df),
        [("aa", "a b c", base, base + 3, base + 1, 2**63 - 1, 999_999)],
    )


def test_handles_empty_input_blank_text_and_missing_lang_column(spark):
    for rows in ([], EDGE_CASE_ROWS[:3]):
        assert top_collocations(
            score_collocations(count_phrases(documents(spark, rows))), 5
        ).isEmpty()
    counts = count_phrases(documents(spark, [(1, "x x x")]).drop("lang"), min_count=2)
    assert_same_rows(counts, [("und", "x", 3, 3), ("und", "x x", 2, 3)])


def test_query_matches_sql(spark, sample_folder):
    expected = run_duckdb_query(queries_sql.PHRASE_COLLOCATIONS, sample_folder)
    assert_same_rows(queries.phrase_collocations(spark, sample_folder), expected)
    assert expected
