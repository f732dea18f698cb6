"""Test detection of injected copies and paraphrases, search recall against exact alignment, and SVD accuracy."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firnflow.llm import decontamination, latent_space, queries
from firnflow.llm.decontamination import LeakThresholds
from firnflow.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text

BENCHMARK_ITEMS = {
    item_id: generate_text(f"item {item_id}", n_words)
    for item_id, n_words in enumerate([8, 15, 30, 40, 60, 300])
}
CLEAN_DOCS = [
    (n, generate_text(n, 20 + 3 * n, [*SYLLABLES][n % 3])) for n in range(150)
]


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def embed_passage(seed, passage):
    return f"{generate_text(f'before {seed}', seed % 97)} {passage} {generate_text(f'after {seed}', seed % 53)}"


def paraphrase(seed, text, edit_rate):
    """Randomly edit a fraction of the words by replacing each, deleting it or inserting a new word after it."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), int(edit_rate * len(words))):
        words[i] = rng.choice([f"new{i}", "", f"{words[i]} extra{i}"])
    return " ".join(words)


def read_tokenized_texts(spark, folder, table, key):
    return [
        text.split()
        for _, text in sorted(
            collect_rows(read_table(spark, str(folder), table).select(key, "text"))
        )
    ]


def test_detects_copies_at_any_position_and_preserves_clean_rows(spark):
    injected = [
        (1000 + n, embed_passage(n, BENCHMARK_ITEMS[n % 6].upper().replace(",", ";")))
        for n in range(60)
    ]
    injected += [
        (
            2000,
            generate_text(1, 30_000)
            + " "
            + BENCHMARK_ITEMS[2]
            + " "
            + BENCHMARK_ITEMS[1],
        ),
        (-9, BENCHMARK_ITEMS[3]),
        *[(None, BENCHMARK_ITEMS[4])] * 2,
    ]
    docs = documents(spark, CLEAN_DOCS + EDGE_CASE_ROWS + injected)
    leaks = decontamination.find_leaks(
        docs,
        benchmark(
            spark,
            [*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1]), (7, None), (8, "?!")],
        ),
    )

    flags = decontamination.flag_contaminated(docs, leaks)
    assert_same_rows(
        flags.select("doc_id", "contaminated", "n_items", "item_id", "overlap"),
        [(doc_id, False, 0, None, None) for doc_id, _ in CLEAN_DOCS + EDGE_CASE_ROWS]
        + [(1000 + n, True, 1, n % 6, 1.0) for n in range(60)]
        + [
            (2000, True, 2, 1, 1.0),
            (-9, True, 1, 3, 1.0),
            *[(None, True, 1, 4, 1.0)] * 2,
        ],
    )
    clean_df = decontamination.drop_contaminated(docs, leaks)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), CLEAN_DOCS + EDGE_CASE_ROWS)


def test_detects_items_in_cjk_text_without_spaces(spark):
    def generate_cjk_text(seed, length):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=length))
        )

    item = generate_cjk_text("item", 60)
    edited = item[:20] + generate_cjk_text("edit", 4) + item[25:]
    injected = [
        (1000 + n, generate_cjk_text(n, 77) + text + generate_cjk_text(n + 2, 90))
        for n, text in enumerate([item, edited])
    ]
    docs = documents(
        spark, [(n, generate_cjk_text(n, 400)) for n in range(100)] + injected
    )
    leaks = decontamination.find_leaks(docs, benchmark(spark, [(1, item)]))
    assert_same_rows(leaks.select("doc_id", "item_id"), [(1000, 1), (1001, 1)])


def test_half_question_is_flagged_only_when_answer_is_present(spark):
    question = " ".join(f"term{n}" for n in range(30))
    half = " ".join(question.split()[:15])
    docs = documents(
        spark,
        CLEAN_DOCS
        + [(1000, f"{half}? It is Lake Nowhere."), (1001, f"{half}? Nobody knows.")],
    )
    items = spark.createDataFrame(
        [(None, question, "lake nowhere")], "item_id long, text string, answer string"
    )
    leaks = decontamination.find_leaks(docs, items)
    assert_same_rows(
        leaks.select("doc_id", "item_id", "answer_found"), [(1000, None, True)]
    )


def test_splitting_benchmark_into_blocks_finds_same_leaks(spark):
    docs = documents(
        spark,
        CLEAN_DOCS
        + [(1000 + n, embed_passage(n, text)) for n, text in BENCHMARK_ITEMS.items()],
    )
    leaks = decontamination.find_leaks(
        docs, benchmark(spark, BENCHMARK_ITEMS.items()), block_chars=2_000
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(1000 + n, n) for n in BENCHMARK_ITEMS]
    )


def reference_leaks(rows, injected):
    """Yield each injected pair that meets the leak thresholds, with its overlap.

    Uses exact IDF weights and aligns each item only with its own paraphrase.
    """

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    texts = [tokenize(text) for _, text in rows]
    passages = [
        set(words[i : i + 32])
        for words in texts
        for i in range(0, max(len(words) - 16, 1), 16)
    ]
    frequencies = Counter(word for passage in passages for word in passage)
    for pair, (item, copy) in injected.items():
        item, copy = tokenize(item), tokenize(copy)
        weights = [
            math.log1p((len(passages) + 1) / (frequencies[word] + 1)) for word in item
        ]
        scores = [0] * (len(copy) + 1)
        for word, weight in zip(item, weights):
            candidates = (
                max(up, diag + weight * (word == other))
                for diag, up, other in zip(scores, scores[1:], copy)
            )
            scores = [*itertools.accumulate(candidates, max, initial=0)]
        min_overlap = 0.4 if " ".join(item[-3:]) in " ".join(copy) else 0.6
        if scores[-1] >= max(
            min_overlap * sum(weights), math.log((len(passages) + 1) * 1e6)
        ):
            yield pair, scores[-1] / sum(weights)


def replace_half_of_words(seed, text, replacements):
    """Replace half of the words at random, leaving the last three unchanged."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words) - 3), len(words) // 2):
        words[i] = rng.choice(replacements) if replacements else f"new{seed}x{i}"
    return " ".join(words)


def find_leaked_pairs(spark, rows, items, *thresholds):
    leaks = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, enumerate(items)), *thresholds
    )
    return set(collect_rows(leaks.select("doc_id", "item_id")))


@pytest.mark.parametrize("edit", ["light", "common words", "rare words"])
def test_cosine_search_recalls_paraphrases_found_by_reference_alignment(
    spark, data_root, edit
):
    tokenized_docs = read_tokenized_texts(
        spark, data_root / "sf0.01", "documents", "doc_id"
    )
    items = [
        *map(
            " ".join,
            read_tokenized_texts(spark, data_root / "sf0.1", "benchmark", "item_id"),
        )
    ]
    injected = {}
    for n, (doc_words, item) in enumerate(zip(tokenized_docs, items)):
        edited = replace_half_of_words(
            n, item, doc_words if edit == "common words" else None
        )
        injected[n, n] = item, (
            paraphrase(n, item, n % 5 / 10) if edit == "light" else edited
        )
        doc_words.insert(n % 50, injected[n, n][1])
    rows = list(enumerate(map(" ".join, tokenized_docs)))
    overlaps = dict(reference_leaks(rows, injected))
    expected = {
        pair for pair, overlap in overlaps.items() if edit == "light" or overlap < 0.6
    }
    actual = find_leaked_pairs(spark, rows, items) & injected.keys()
    assert len(expected) > 0.8 * len(items) and len(actual & expected) >= 0.95 * len(
        expected
    )
    assert len(actual - overlaps.keys()) <= 0.02 * len(items)


def test_detects_item_quoted_by_one_third_of_documents(spark, data_root):
    tokenized_docs = [
        words
        for words in read_tokenized_texts(
            spark, data_root / "sf0.1", "documents", "doc_id"
        )
        if len(words) <= 150
    ]
    item = " ".join(
        min(
            read_tokenized_texts(spark, data_root / "sf0.1", "benchmark", "item_id"),
            key=len,
        )
    )
    quotes = {
        n: paraphrase(n, item, 0.2 * (n % 2)) for n in range(0, len(tokenized_docs), 3)
    }
    rows = [
        (n, " ".join([*words[: n % 50], quotes.get(n, ""), *words[n % 50 :]]))
        for n, words in enumerate(tokenized_docs)
    ]
    expected = dict(
        reference_leaks(rows, {(n, 0): (item, quote) for n, quote in quotes.items()})
    )
    actual = find_leaked_pairs(spark, rows, [item])
    assert all((n, 0) in actual for n, quote in quotes.items() if quote == item)
    assert len(actual & expected.keys()) >= 0.98 * len(expected)


def test_finds_no_leaks_when_cosine_search_returns_no_candidates(spark):
    rows = CLEAN_DOCS + [
        (1000 + n, embed_passage(n, text)) for n, text in BENCHMARK_ITEMS.items()
    ]
    assert not find_leaked_pairs(
        spark,
        rows,
        BENCHMARK_ITEMS.values(),
        LeakThresholds(margin=-100, copy_margin=-100),
    )


def test_cosine_search_returns_pairs_meeting_either_threshold():
    rng = np.random.default_rng(5)
    thresholds = LeakThresholds()
    rank = 100
    passages, items = (rng.standard_normal((n, rank), np.float32) for n in (200, 1_300))
    passages, items = (
        vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for vectors in (passages, items)
    )
    passage_norms, copy_norms = (
        rng.uniform(5, 30, len(vectors)).astype("f4") for vectors in (passages, items)
    )
    hits = decontamination._CosineSearch(
        items, 0.4 * copy_norms, copy_norms, thresholds
    ).hits(passages, passage_norms)
    actual = {
        pair for span, rows, offsets in hits for pair in zip(rows, span.start + offsets)
    }

    ratios = copy_norms / passage_norms[:, None]
    min_cosines = np.minimum(
        0.4 * ratios - thresholds.margin / rank**0.5,
        ratios - thresholds.copy_margin / rank**0.5,
    )
    required, allowed = (
        set(zip(*np.nonzero(passages @ items.T >= min_cosines + eps)))
        for eps in (1e-5, -1e-5)
    )
    assert len(required) > 1_000 and required <= actual <= allowed


def test_signature_filter_keeps_all_hits_with_enough_shared_terms():
    rng = np.random.default_rng(6)
    vocabulary = rng.choice(latent_space.N_TERMS // 8, 400) * 8
    terms = rng.choice(vocabulary, (150, 32))
    item_terms = rng.choice(vocabulary, (90, 64))
    weights = rng.integers(1, 9, terms.shape).astype("f4")
    min_weights = rng.integers(15, 40, 90)
    pairs = list(itertools.product(range(150), range(70)))
    hits = [(slice(20, 90), *np.array(pairs).T)]
    batches = decontamination._SharedTermFilter(item_terms, min_weights).confirmed(
        terms, weights, hits
    )
    shared_weights = {
        (row, 20 + n): weights[row] @ np.isin(terms[row], item_terms[20 + n])
        for row, n in pairs
    }
    expected = [
        pair
        for pair, weight in shared_weights.items()
        if weight >= min_weights[pair[1]]
    ]
    assert (
        0 < len(expected) < len(pairs)
        and [pair for batch in batches for pair in zip(*batch)] == expected
    )


def test_short_items_produce_no_false_positives(spark, data_root):
    tokenized_docs = read_tokenized_texts(
        spark, data_root / "sf0.01", "documents", "doc_id"
    )
    items = read_tokenized_texts(spark, data_root / "sf0.01", "benchmark", "item_id")
    items, rows = [" ".join(words[: 3 + n % 5]) for n, words in enumerate(items)], list(
        enumerate(map(" ".join, tokenized_docs))
    )
    actual = find_leaked_pairs(spark, rows, items)

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    assert len(actual) > 10 and all(
        normalize(items[item_id]) in normalize(rows[n][1]) for n, item_id in actual
    )


def test_detects_partial_copies_of_long_item(spark):
    words = BENCHMARK_ITEMS[5].split()
    excerpts = [" ".join(part) for part in (words[:150], words[110:174], words[-64:])]
    excerpts.append(paraphrase(1, " ".join(words[100:200]), 0.2))
    too_short = [" ".join(part) for part in (words[:15], words[-28:])]
    docs = documents(
        spark,
        CLEAN_DOCS
        + [
            (1000 + n, embed_passage(n, part))
            for n, part in enumerate(excerpts + too_short)
        ],
    )
    leaks = decontamination.find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS.items()))
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(1000 + n, 5) for n in range(len(excerpts))]
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_root
):
    folder = str(data_root / "sf0.01")
    items = [
        " ".join(text.split())
        for _, text in collect_rows(read_table(spark, folder, "benchmark"))
    ]
    texts = collect_rows(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, any(item in " ".join(text.split()) for item in items))
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, folder).select("doc_id", "contaminated"),
        expected,
    )


def test_empty_inputs_produce_no_leaks(spark):
    for rows, items in (
        ([], BENCHMARK_ITEMS.items()),
        (CLEAN_DOCS[:3], []),
        ([(1, None)], [(1, None)]),
    ):
        docs = documents(spark, rows)
        flags = decontamination.flag_contaminated(
            docs, decontamination.find_leaks(docs, benchmark(spark, items))
        )
        assert_same_rows(
            flags.select("doc_id", "contaminated"),
            [(doc_id, False) for doc_id, _ in rows],
        )


def test_distributed_svd_matches_dense_svd(spark):
    space = latent_space.fit_latent_space(
        documents(spark, CLEAN_DOCS), rank=24, power_iterations=3
    )
    passages = latent_space.Passages(pa.array([text for _, text in CLEAN_DOCS]))
    matrix = passages.times(space.idf, np.eye(latent_space.N_COLUMNS, dtype=np.float32))
    _, values, vectors = np.linalg.svd(matrix, full_matrices=False)
    assert space.singular_values[:3] == pytest.approx(values[:3], rel=1e-3)
    assert np.linalg.norm(vectors[:3] @ space.basis[:, :3], axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_common_subsequence_weight_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(100):
        words, weights, other = (
            rng.integers(4, size=7),
            rng.random(7),
            rng.integers(5, size=rng.integers(9)),
        )
        subsets = (
            list(subset)
            for n in range(8)
            for subset in itertools.combinations(range(7), n)
        )
        expected = max(
            weights[idx].sum()
            for idx in subsets
            for rest in [iter(other)]
            if all(w in rest for w in words[idx])
        )
        assert decontamination.common_subsequence_weight(
            words, weights, other
        ) == pytest.approx(expected)
