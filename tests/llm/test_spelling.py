"""Test that the chunk join finds exactly the same word pairs as a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import pytest

from firnflow.llm import queries, queries_sql, spelling
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb_query,
    with_clashing_columns,
)


def one_edit_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def make_word_counts_df(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


@pytest.mark.parametrize("max_bucket_words", [3, 1_000])
def test_every_near_pair_is_found_once(spark, max_bucket_words):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for size in range(1, 8)
        for letters in product("aé", repeat=size)
    }
    words |= {"".join(rng.choices("aab𝔘", k=rng.randrange(1, 12))) for _ in range(700)}
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    expected = [
        (a, 1, b, 1) for a, b in combinations(sorted_words, 2) if one_edit_apart(a, b)
    ]
    assert_same_rows(
        spelling.find_near_pairs(
            make_word_counts_df(spark, dict.fromkeys(words, 1)), max_bucket_words
        ),
        expected,
    )


def test_oversized_buckets_are_split_when_all_words_share_prefix(spark):
    words = spark.range(20_000).selectExpr(
        "concat('commonprefix', lpad(string(id), 5, '0')) AS middle", "1 AS n"
    )
    entries = words.selectExpr("'' AS head", "middle", "'' AS tail", "17 AS size", "n")
    bucket_sizes = (
        spelling._split_oversized_buckets(entries, 100)
        .groupBy("head", "tail", "size")
        .count()
    )
    assert bucket_sizes.groupBy().max("count").first()[0] <= 100


def test_variants_require_frequency_ratio_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    chain_counts = {"a" * size: 10 ** (size - 1) for size in range(1, 8)}
    other_counts = {
        "xb": 20,
        "xÀ": 20,
        "xc": 2,
        "xd": 3,
        "zzz": 2**62,
        "zzy": 2**62,
        None: 5,
        "": 5,
        "uncounted": None,
    }
    grouped = spelling.group_variants(
        with_clashing_columns(make_word_counts_df(spark, chain_counts | other_counts))
    )
    root = "a" * 7
    assert_same_rows(
        grouped,
        [
            *(
                (word, word + "a", root, n, 1 + (n > 1), 10 * n)
                for word, n in chain_counts.items()
                if word != root
            ),
            (root, None, root, 10**6, 1, None),
            ("xc", "xb", "xb", 2, 3, 20),
            *(
                (word, None, word, other_counts[word], 3, None)
                for word in ("xb", "xÀ", "xd")
            ),
            *((word, None, word, 2**62, 1, None) for word in ("zzz", "zzy")),
        ],
    )


def test_handles_edge_cases_and_very_long_words(spark):
    long_word = "ab" * 2_500
    rows = [
        *EDGE_CASE_ROWS[:6],
        (1, "ÉCOLIERS-Écoliers×2 " * 2),
        *[(None, f"{long_word} " * 10 + long_word[1:])] * 2,
    ]
    grouped = spelling.group_variants(
        spelling.count_words(spelling.word_occurrences(documents(spark, rows)))
    )
    short_word_rows = [
        (word, None, word, 2, 1, None) for word in ("Écoliers", "Écoliers×")
    ]
    assert_same_rows(
        grouped,
        [
            *short_word_rows,
            (long_word, None, long_word, 20, 1, None),
            (long_word[1:], long_word, long_word, 2, 1, 20),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert spelling.group_variants(
        spelling.count_words(spelling.word_occurrences(documents(spark, [])))
    ).isEmpty()


def test_query_matches_duckdb(spark, sample_folder):
    expected = run_duckdb_query(queries_sql.SPELLING_VARIANTS, sample_folder)
    assert_same_rows(queries.spelling_variants(spark, sample_folder), expected)
    assert any(form for _, form, *_ in expected)
