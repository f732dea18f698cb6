"""Test merge dropout against SentencePiece and a reference encoder, and check that round trips are lossless."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from firnflow.llm import merge_dropout, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

# Synthetic texts with long unbroken runs, tied merge scores and strings that look like special tokens.
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    " " * 150,
    "=" * 333,
    "international" * 30,
    "<s><unk><0x41></s>",
    "aaaa\n\n\ta",
]


@pytest.fixture(scope="module")
def model():
    return merge_dropout.PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )


def reference_encoding(text, key, dropout, library):
    """Encode the whole text using a single list of merge candidates, rebuilt at every step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped = set()
    while True:
        pieces = [
            (offset, library.piece_to_id(a + b))
            for (offset, a), (_, b) in zip(symbols, symbols[1:])
        ]
        candidates = [
            (-library.get_score(c[1]), n, c)
            for n, c in enumerate(pieces)
            if c[1] > 258 and c not in skipped
        ]
        if not candidates:
            break
        _, n, (offset, piece) = min(candidates)
        if merge_dropout.is_merge_dropped(
            np.array([key + offset * len(library)]), np.array([piece]), dropout
        )[0]:
            skipped.add((offset, piece))
        else:
            symbols[n : n + 2] = [(offset, symbols[n][1] + symbols[n + 1][1])]
    symbol_pieces = (
        [s] if library.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [library.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces]


@pytest.mark.parametrize("window_chars", [1, 23, 10**6])
@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_vectorized_windowed_encoding_matches_reference(
    model, library, monkeypatch, dropout, window_chars
):
    monkeypatch.setattr(merge_dropout, "_WINDOW_CHARS", window_chars)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40),
        generate_text(2, 30, "bb"),
        "🙂 中文 \U0010fffd",
    ]
    keys = np.arange(len(texts)) * 987_654_321_987
    expected = [
        reference_encoding(text, key, dropout, library)
        for text, key in zip(texts, keys)
    ]
    assert model.encode(pa.array(texts), keys, dropout).to_pylist() == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("▁ ab\0"), min_size=1, max_size=5), st.floats(0, 1))
def test_any_text_round_trips_with_model_and_sentencepiece_decoders(
    model, library, texts, dropout
):
    ids = model.encode(pa.array(texts), np.arange(len(texts)), dropout)
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert [library.decode(piece_ids) for piece_ids in ids.to_pylist()] == texts


def test_zero_dropout_matches_sentencepiece(spark, model, library):
    rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS))
    encoded = merge_dropout.encode_pieces(documents(spark, rows), model, dropout=0)
    assert_same_rows(
        encoded,
        [
            (n, ids, len(ids), True)
            for n, text in rows
            for ids in [library.encode(text or "")]
        ],
    )


def test_edge_cases_round_trip_through_spark(spark, model):
    encoded = merge_dropout.encode_pieces(
        documents(spark, EDGE_CASE_ROWS), model, dropout=0.3
    )
    assert_same_rows(
        merge_dropout.decode_pieces(encoded, model),
        [(n, text or "") for n, text in EDGE_CASE_ROWS],
    )


def test_segmentations_vary_with_seed_and_document_but_not_with_partitioning(
    spark, model
):
    rows = [(n, generate_text(1, 100)) for n in range(20)]
    baseline, repartitioned, reseeded = (
        sorted(
            collect_rows(
                merge_dropout.encode_pieces(
                    documents(spark, rows, partitions), model, seed=seed
                )
            )
        )
        for partitions, seed in ((1, 7), (5, 7), (1, 8))
    )
    assert (
        baseline == repartitioned
        and len({tuple(row[1]) for row in baseline + reseeded}) == 40
    )


def test_merges_are_skipped_at_dropout_rate():
    skipped = merge_dropout.is_merge_dropped(
        np.arange(200_000) * 32_000, np.full(200_000, 300), 0.1
    )
    assert skipped.mean() == pytest.approx(0.1, abs=0.003)


def test_decode_handles_invalid_and_special_piece_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [
        None,
        [None],
        [-1],
        [32_000],
        [],
        [1, *word_ids, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    ).coalesce(1)
    assert_same_rows(
        merge_dropout.decode_pieces(encoded, model),
        enumerate([*[None] * 4, "", "word", "\ufffd"]),
    )


def test_empty_input_returns_no_rows(spark, model):
    assert merge_dropout.decode_pieces(
        merge_dropout.encode_pieces(documents(spark, []), model), model
    ).isEmpty()


def test_sentencepiece_decodes_sample_corpus(spark, sample_folder, library):
    encoded = collect_rows(queries.sampled_pieces(spark, sample_folder))
    assert all(lossless for *_, lossless in encoded)
    texts = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_same_rows(
        [(doc_id, library.decode(ids)) for doc_id, ids, *_ in encoded], texts
    )
