"""Test SimHash grouping and connected components against brute-force references."""

import itertools
import random

import pyarrow as pa
import pytest
import xxhash

from firnflow.llm import batches, queries, simhash
from firnflow.llm.components import find_component_roots
from firnflow.scale import workspace
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SPARSE_TEXTS, documents, generate_text


def reference_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_groups(fingerprints, max_distance=3):
    """Return ``(doc_id, fingerprint, component_id)`` rows by comparing all ``(doc_id, fingerprint)`` rows pairwise."""
    values = {value for _, value in fingerprints}
    pairs = itertools.combinations_with_replacement(values, 2)
    roots = reference_components(
        [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )
    min_doc_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(
            (row for row in fingerprints if row[0] is not None)
        )[::-1]
    }
    return [
        (doc_id, to_signed_int64(value), min_doc_ids.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def generate_fingerprint_clusters(seed):
    """Generate clusters by flipping 0-7 bits of earlier fingerprints, covering both sides of small Hamming thresholds."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        )
    return list(enumerate(rng.sample(values, len(values))))


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(0, 1024), (3, 1024), (3, 8), (6, 64)]
)
def test_ring_filter_has_no_false_negatives(spark, max_distance, tile_size):
    fingerprints = generate_fingerprint_clusters(max_distance)
    df = spark.createDataFrame(
        [(n, to_signed_int64(value)) for n, value in fingerprints],
        "doc_id long, fingerprint long",
    )
    groups = simhash.group_fingerprints(df, max_distance, tile_size)
    assert_same_rows(
        groups.select("doc_id", "fingerprint", "component_id"),
        reference_groups(fingerprints, max_distance),
    )


def test_dense_cluster_yields_sparse_spanning_edges(spark):
    edges = collect_rows(
        simhash.find_spanning_edges(spark.range(4096).toDF("fingerprint")).distinct()
    )
    assert len(edges) < 40 * 4096 and reference_components(edges) == dict.fromkeys(
        range(4096), 0
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_and_groups_match_reference_on_edge_cases(spark, width):
    expected = reference_groups(
        [
            (doc_id, reference_fingerprint(text, width))
            for doc_id, text in EDGE_CASE_ROWS
        ]
    )
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, EDGE_CASE_ROWS), width),
        expected,
    )


def test_sample_corpus_matches_reference(spark, sample_folder):
    rows = collect_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    groups = reference_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_folder), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    original = generate_text(1, 3000)
    duplicates = [
        (12, original),
        (11, original.upper() + " and more"),
        (None, original),
        (13, original),
        (13, original),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + duplicates)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (-3, -4, -5, -6, -7, -8, -9, -9, None, 2**63 - 1, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        simhash.find_near_duplicate_groups(empty_df).isEmpty()
        and simhash.drop_near_duplicates(empty_df).isEmpty()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, workspace.BROADCAST_BYTES])
def test_connected_components_handle_long_paths_hubs_and_cycles(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", broadcast_bytes)
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((900, leaf) for leaf in range(500, 1000)),
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame([*edges, (None, 5), (600, None)], "a long, b long")
    expected = [
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    ]
    assert_same_rows(find_component_roots(edges_df), expected)


def test_long_chain_forms_single_component(spark):
    roots = find_component_roots(spark.range(20_000).selectExpr("id", "id + 1"))
    assert_same_rows(roots.groupBy("root").count(), [(0, 20_000)])


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("window_bytes", [1, 7, 100])
def test_fingerprints_are_independent_of_window_size(monkeypatch, window_bytes, width):
    monkeypatch.setattr(batches, "WINDOW_BYTES", window_bytes)
    texts = [
        *SPARSE_TEXTS,
        "",
        generate_text(1, 300),
        "x" * 500,
        generate_text(2, 9, "cc"),
    ]
    actual = simhash._compute_fingerprints(pa.array(texts), width).to_pylist()
    assert actual == [
        to_signed_int64(reference_fingerprint(text, width)) for text in texts
    ]


def test_multi_window_text_fingerprint_includes_all_shingles(spark):
    rows = [
        (1, "before it"),
        (2, generate_text("huge", batches.WINDOW_BYTES // 2)),
        (3, "and after it"),
    ]
    groups = simhash.find_near_duplicate_groups(documents(spark, rows, partitions=1))
    assert_same_rows(
        groups,
        reference_groups(
            [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
        ),
    )
