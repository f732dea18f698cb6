"""Test that chunked and per-word token counts match the counts from encoding each full text."""

import random

import pytest
from tokenizers import Tokenizer

from firnflow.llm import queries
from firnflow.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

# Synthetic fragments that affect how adjacent text is tokenised, or that a chunk boundary could split.
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "'s",
        "'ll",
        "'",
        "it",
        "Σ",
        "İ",
        "ß",
        "e\u0301",
        "\u0323\u0301",
    ),
    *(
        " ",
        "   ",
        "\n\n",
        "\t",
        "\xa0",
        "\u2003",
        "\x1c",
        "\u1100\u1161\u11a8",
        "中文",
        "🙂",
        "1234",
        "?!",
        "word",
    ),
]


def reference_counts(path, rows):
    tokenizer = Tokenizer.from_file(path)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts
    ]


def generate_random_texts(n_texts, n_fragments):
    return [
        (n, "".join(random.Random(n).choices(FRAGMENTS, k=n_fragments)))
        for n in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", False),
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
    ],
)
def test_chunked_counts_match_full_text_counts(spark, name, by_word):
    path = queries.tokenizer_file(name)
    rows = EDGE_CASE_ROWS + generate_random_texts(150, 400)
    counts = count_tokens(
        documents(spark, rows),
        path,
        chunk_chars=131,
        overlap_chars=48,
        drops_whitespace=by_word,
    )
    assert_same_rows(counts.drop("n_chunks"), reference_counts(path, rows))
    assert counts.filter("n_chunks > 5").count() > 100


def test_overlaps_expand_until_they_contain_token_boundary(spark):
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    padding = generate_text(1, 2000)
    rows = [
        (1, padding * 2),
        (2, padding + "x" * 300 + padding),
        (3, padding + " " * 300 + padding),
        (4, "ab" * 9000),
    ]
    counts = count_tokens(
        documents(spark, rows), path, chunk_chars=100, overlap_chars=40
    )
    assert_same_rows(counts.drop("n_chunks"), reference_counts(path, rows))
    chunk_counts = dict(collect_rows(counts.select("doc_id", "n_chunks")))
    assert (
        chunk_counts[1] > chunk_counts[2] > chunk_counts[4] == 1
        and chunk_counts[1] > chunk_counts[3] > 1
    )


def test_per_word_counts_match_full_text_counts(spark):
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    rows = EDGE_CASE_ROWS + generate_random_texts(500, 30)
    counts = count_tokens(documents(spark, rows), path, drops_whitespace=True)
    assert_same_rows(counts.drop("n_chunks"), reference_counts(path, rows))


def test_drops_whitespace_raises_if_tokenizer_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(
            documents(spark, []),
            queries.tokenizer_file("byte_bpe_50k.json"),
            drops_whitespace=True,
        )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), queries.tokenizer_file(queries.WORD_TOKENIZER)
    ).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_folder):
    rows = collect_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    expected = [
        (*row, row[2] > 2048)
        for row in reference_counts(
            queries.tokenizer_file(queries.WORD_TOKENIZER), rows
        )
    ]
    assert_same_rows(
        queries.document_token_counts(spark, sample_folder).drop("n_chunks"), expected
    )
