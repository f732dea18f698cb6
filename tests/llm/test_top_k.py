"""Compare branch-and-bound top-k search with brute-force scoring of every pair."""

import math

import duckdb
import numpy as np
import pytest

from firnflow.llm import queries, queries_sql, top_k
from tests.compare import assert_same_rows
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(3)
    )


def reference_top_k(asked, candidates, k, skip_own_id=True):
    for query_id, query in asked:
        eligible = [
            row for row in candidates if not (skip_own_id and row[0] == query_id)
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(
    ("largest", "block_rows", "step"),
    [(1, 8192, 4), (256, 30, 5), (3 * 10**8, 200, 16)],
)
def test_matches_brute_force_with_ties_duplicates_and_large_values(
    spark, largest, block_rows, step
):
    values = np.random.default_rng(largest).integers(-largest, largest + 1, (400, 21))
    values[::3] = values[0]
    rows = [
        *enumerate(values.tolist()),
        (400, [0] * 21),
        (410, []),
        (420, [largest] * 3),
    ]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    rows += [rows[0]] * 9
    result_df = top_k.top_inner_products(
        make_vectors_df(spark, query_rows * 2),
        make_vectors_df(spark, rows),
        5,
        True,
        block_rows,
        step,
    )
    assert_same_rows(result_df, reference_top_k(query_rows, rows, 5))


def test_task_output_is_bounded_with_many_blocks_and_query_batches(spark, monkeypatch):
    n_hits = spark.sparkContext.accumulator(0)
    rows = [*enumerate(np.random.default_rng(0).integers(-9, 9, (6_000, 8)).tolist())]
    rows[::3] = [(vec_id, rows[0][1]) for vec_id, _ in rows[::3]]

    def search_and_count_hits(batches, search=top_k._search, **kwargs):
        for hits in search(batches, **kwargs):
            n_hits.add(len(hits))
            yield hits

    monkeypatch.setattr(top_k, "_search", search_and_count_hits)
    monkeypatch.setattr(top_k, "QUERY_BATCH_BYTES", 8_000)
    result_df = top_k.top_inner_products(
        make_vectors_df(spark, rows[::50]),
        make_vectors_df(spark, rows),
        2,
        block_rows=24,
    )
    assert_same_rows(result_df, reference_top_k(rows[::50], rows, 2))
    assert n_hits.value < 2 * len(rows)


def test_includes_candidate_with_query_id_when_skip_own_id_is_false(spark):
    query_rows = [(1, [1, 1])]
    rows = [(1, [5, 5]), (2, [-1, 0])]
    result_df = top_k.top_inner_products(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, rows),
        5,
        skip_own_id=False,
    )
    assert_same_rows(result_df, [(1, 1, 1, 10), (1, 2, 2, -1)])


def test_bounds_prune_most_products_when_leading_dimensions_dominate():
    columns = np.round(
        np.random.default_rng(1).normal(size=(64, 5000))
        * 300
        * 0.9 ** np.arange(64)[:, None]
    )
    block = top_k.ColumnBlock(columns, dimensions_per_step=8)
    positions, scores = block.search(columns[:, 0], 5)
    products = columns[:, 0] @ columns
    assert scores.tolist() == sorted(products)[:-6:-1] == products[positions].tolist()
    assert block.n_products < columns.size / 5


def test_invalid_vectors_are_excluded_and_scores_saturate_on_overflow(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (2, [math.nan, 1.0]),
        (3, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (4, [-1e30, 0.0]), *invalid_rows]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, str(tmp_path)),
        [(0, 1, 1, 255 * 128), (0, 2, 4, -(2**63))],
    )


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert all(
        top_k.top_inner_products(*inputs, 3).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )


def test_nearest_embeddings_matches_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "embeddings.parquet")).create(
            "embeddings"
        )
        assert_same_rows(
            queries.nearest_embeddings(spark, str(data_dir)),
            connection.sql(queries_sql.NEAREST_EMBEDDINGS),
        )
