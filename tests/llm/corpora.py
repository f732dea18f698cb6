"""Small test corpora. All texts are synthetic, including the malformed and low-quality ones."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ta", "ne", "ri", "so", "ma", "lu", "ke", "an", "to", "mi", "pa", "el"],
    "bb": ["zü", "brch", "ßo", "gw", "äd", "schv", "up", "fj", "öx", "hy", "dz", "qu"],
    "cc": ["да", "ни", "ро", "ст", "ве", "ль", "му", "ка", "же", "по", "ый", "че"],
}

# Column names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "columns",
    "count",
    "score",
    "words",
    "label",
    "fingerprint",
    "root",
    "n_tokens",
    "text_hash",
    "draw",
    "huge",
    "host",
    "path",
    "address",
    "verdict",
    "block",
    "rank",
    "item_id",
    "prediction",
    "a.b",
)


def generate_text(seed, n_words, language="aa"):
    """Generate sentences of synthetic words, in which short words recur frequently."""
    rng = random.Random(f"{language}{seed}")
    words, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(
            rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 2, 3, 3, 4]))
        )
        punctuation = rng.choices(["", ",", ".", ".\n"], [82, 8, 7, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = "." in punctuation
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r"),
    (-4, "One"),
    (-5, "12 + 34 = ?"),
    (
        -6,
        "İstanbul \u212aelvin ÉCOLE e\u0301cole \xa0no-break\u2003em \x00 \x1c 𝔘𝔫𝔦 🙂 中文文本",
    ),
    (-7, generate_text("long", 30_000)),
    (-8, generate_text("twice", 40)),
    (-8, generate_text("twice", 40)),
    (-9, generate_text("one text", 30)),
    (-9, generate_text("another text under the same id", 50)),
    (None, generate_text("no id", 25)),
    (None, None),
    (2**63 - 1, generate_text("largest id", 20)),
]


# Texts with few words and lots of whitespace, so that small windows are empty or hold less than one n-gram.
SPARSE_TEXTS = [
    sep.join(["", *"One two É three four".split()[:n], ""])
    for n in range(6)
    for sep in (" ", " \n" * 40)
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text[, lang])`` rows, with extra columns that collide with operator columns."""
    schema = pa.schema({"doc_id": "int64", "text": "string", "lang": "string"})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def run_duckdb_query(sql, folder):
    """Run a DuckDB query against the folder's documents table and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create("documents")
        return connection.sql(sql).fetchall()
