"""Test license scans against hand-computed cases and a brute-force comparison of all blocks and templates."""

import random
import re
from fractions import Fraction

import pytest

from firnflow.llm import licenses, queries
from firnflow.llm.license_texts import (
    PHRASES,
    TEMPLATES,
    LicenseNotice,
    collect_notices,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_matches(rows, templates, threshold):
    for doc_id, text in rows:
        words = words_of(text)
        for template_index, template in enumerate(templates):
            template_words = words_of(template.text)
            for start in range(
                0, max(len(words) - len(template_words), 1), len(template_words)
            ):
                block = words[start : start + 2 * len(template_words)]
                containment = Fraction(
                    len(set(template_words) & set(block)), len(set(template_words))
                )
                if containment >= Fraction(str(threshold)) and (
                    len(template_words) >= 8
                    or find_phrase_offsets(template_words, block)
                ):
                    yield doc_id, start, template_index, template.label, float(
                        containment
                    )


def find_phrase_offsets(phrase_words, words):
    return [
        i for i in range(len(words)) if words[i : i + len(phrase_words)] == phrase_words
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1])
def test_candidate_filters_do_not_drop_or_duplicate_matches(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)]
    weights = [1 / (n + 2) for n in range(60)]
    templates = [
        LicenseNotice(
            f"t{n % 9}", " ".join(rng.choices(vocabulary, weights, k=n % 12 + 2))
        )
        for n in range(25)
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(300))))
        for n in range(120)
    ]
    rows += [(None, None), rows[1], (1, rows[2][1]), (None, templates[9].text)]
    expected = list(reference_matches(rows, templates, threshold))
    assert len(expected) > 50
    assert_same_rows(
        licenses.find_matching_blocks(documents(spark, rows), templates, threshold),
        expected,
    )


def test_detects_phrases_and_templates_in_hand_computed_cases(spark, tmp_path):
    rows = [
        (1, "UNDER the MIT\nLicense; see also cc_by_nc and CC BY-NC."),
        (2, "Apache License, Version 20"),
        (
            3,
            "permission is granted, free of charge, to\nany person who obtains a copy of this software",
        ),
        (4, "Version 2 of the Apache License"),
        (5, "under the mit\xa0license é"),
        (
            6,
            generate_text(1, 20_000) + " all rights reserved. Apache License Version 2",
        ),
        *[(7, "cc by nc")] * 2,
        (7, "no notice"),
        (None, "GNU General Public License"),
        (None, None),
        (8, ""),
        (9, "All seats are reserved for members, who have voting rights"),
        (10, "reserved rights, all"),
        *((11, notice.text) for notice in TEMPLATES if notice.family == "gnu"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.license_scan(spark, str(tmp_path)),
        [
            (1, 13, 3, 0, 10, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
            (2, 4, 0, None, None, "", "", 0.0),
            (3, 16, 0, None, None, "", "mit", 13 / 15),
            (4, 6, 0, None, None, "", "apache-2", 1.0),
            (5, 4, 0, None, None, "", "", 0.0),
            (
                6,
                20_007,
                1,
                20_003,
                20_003,
                "apache-2",
                "all-rights-reserved,apache-2",
                1.0,
            ),
            *[(7, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)] * 2,
            (7, 2, 0, None, None, "", "", 0.0),
            (None, 4, 0, None, None, "", "gpl", 1.0),
            (None, 0, 0, None, None, "", "", 0.0),
            (8, 0, 0, None, None, "", "", 0.0),
            (9, 10, 0, None, None, "", "", 0.0),
            (10, 3, 0, None, None, "", "", 0.0),
            *(
                (11, n_words, 0, None, None, "", label, 1.0)
                for n_words, label in ((27, "gpl"), (28, "lgpl"), (28, "agpl"))
            ),
        ],
    )


def test_long_template_from_table_does_not_affect_other_labels(spark):
    clause = " ".join(f"term{n}" for n in range(10))
    full_text = generate_text("license", 170, "bb")
    templates_df = spark.createDataFrame(
        [("short", clause), ("long", full_text), (None, "x")],
        "label string, text string",
    )
    rows = [
        (1, clause.replace(" ", f" {generate_text(1, 10)} ")),
        (2, f"{generate_text(2, 1_300)} {full_text} {clause}"),
    ]
    scan = licenses.scan_licenses(
        documents(spark, rows), templates=collect_notices(templates_df)
    )
    assert_same_rows(scan.select("doc_id", "labels"), [(1, []), (2, ["long", "short"])])


def test_scans_edge_cases_without_python_udfs_or_cross_joins(spark, capsys):
    scan = licenses.scan_licenses(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        scan,
        [(doc_id, len(words_of(text)), [], [], 0.0) for doc_id, text in EDGE_CASE_ROWS],
    )
    for result in (
        scan,
        licenses.find_matching_blocks(documents(spark, EDGE_CASE_ROWS)),
    ):
        result.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_folder):
    def reference_scan(doc_id, text):
        words = words_of(text)
        matches = list(reference_matches([(doc_id, text)], TEMPLATES, 0.8))
        hits = {
            offset: phrase.label
            for phrase in PHRASES
            for offset in find_phrase_offsets(words_of(phrase.text), words)
        }
        labels = (
            ",".join(sorted(label_set))
            for label_set in (set(hits.values()), {match[3] for match in matches})
        )
        return (
            doc_id,
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            *labels,
        )

    rows = collect_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    expected = [reference_scan(*row) for row in rows]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.license_scan(spark, sample_folder).drop("score"), expected)
