"""Test end to end that each pipeline stage applies its filter, including on edge cases and after task failures."""

import pytest

import corpus_pipeline
from firnflow.llm import merge_dropout, queries
from firnflow.scale.workspace import stage_to_parquet
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_quality import junk
from tests.test_lost_tasks import fail_first_attempt

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = [
    (n, generate_text(n, 60 + n, language), language)
    for n, language in enumerate(["aa", "bb"] * 60)
]
REJECTED_DOCS_BY_STAGE = {
    "quality_classifier": [
        (200, None, "aa"),
        (201, "", None),
        *((n, junk(n), "aa") for n in range(202, 240)),
    ],
    "language_id": [(300, generate_text(1, 80, "cc"), None)],
    "simhash_near_dedup": [
        (400, *CLEAN_DOCS[0][1:]),
        (401, CLEAN_DOCS[2][1].lower(), "aa"),
    ],
    "benchmark_decontamination": [
        (500, f"{generate_text('host', 90)} {BENCHMARK_ITEM}", "aa")
    ],
}
CORPUS = CLEAN_DOCS + [row for rows in REJECTED_DOCS_BY_STAGE.values() for row in rows]


def write_corpus(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_despite_task_failures(spark, tmp_path):
    folder, expected = write_corpus(spark, tmp_path, CORPUS), CORPUS
    docs = original = spark.read.parquet(f"{folder}/documents.parquet").drop("a.b")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(stage(spark, fail_first_attempt(docs), folder), name)
        expected = [row for row in expected if row not in REJECTED_DOCS_BY_STAGE[name]]
        assert docs.dtypes == original.dtypes
        assert_same_rows(docs.select("doc_id", "text", "lang"), expected)


def test_output_decodes_to_clean_documents(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, CORPUS))
    model = merge_dropout.PieceModel(queries.tokenizer_file(queries.PIECE_MODEL))
    assert_same_rows(
        merge_dropout.decode_pieces(encoded, model), [row[:2] for row in CLEAN_DOCS]
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (EDGE_CASE_ROWS, [-9, -9, -8, -7, None])]
)
def test_handles_empty_input_and_edge_cases(spark, tmp_path, rows, kept):
    result = collect_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).select(
            "doc_id", "lossless"
        )
    )
    assert_same_rows(
        [row for row in result if row[0] in (-1, -2, -3, -5, *kept)],
        [(n, True) for n in kept],
    )
