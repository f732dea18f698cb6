"""Predefined corpus queries. Each takes a SparkSession and a folder of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnflow.llm import (
    collocations,
    decontamination,
    katz,
    language_id,
    licenses,
    merge_dropout,
    quality,
    simhash,
    spelling,
    token_counts,
    top_k,
    url_filter,
)
from firnflow.sources.tables import read_table

CONTEXT_TOKENS = 2_048
PHRASES_PER_LANGUAGE = 2_000
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a copy or paraphrase of a benchmark item, with evidence for the worst leak in each."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, benchmark)
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses mentioned in each document, by exact phrase or template match."""
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(
        docs, tokenizer_file(WORD_TOKENIZER), drops_whitespace=True
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a Katz model trained with one of seven folds held out.

    Document length dominates the total, so use the per-token ``perplexity`` to compare documents.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = katz.train_katz(docs.filter(~held_out))
    train_tokens = F.lit(model.totals.n_tokens).cast("long").alias("train_tokens")
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return katz.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, by a direct rule match or through an alias."""
    return url_filter.filter_urls(
        read_table(spark, folder, "pages"),
        url_filter.build_rule_table(spark, URL_RULES),
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids with merge-dropout and flag whether the round trip is lossless."""
    model = merge_dropout.PieceModel(tokenizer_file(PIECE_MODEL))
    return merge_dropout.encode_pieces(read_table(spark, folder, "documents"), model)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    predictions = language_id.identify_languages(
        docs, language_id.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantising to steps of 1/256."""
    vectors = top_k.quantise_embeddings(
        read_table(spark, folder, "embeddings"), scale=256
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability and keep flag, using a model trained on the unlabelled corpus."""
    docs = read_table(spark, folder, "documents")
    return quality.classify_quality(docs, quality.train_quality_model(docs))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts for the phrase, its two parts and all words."""
    scored = collocations.score_collocations(
        collocations.count_phrases(read_table(spark, folder, "documents"))
    )
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    top_phrases = collocations.top_collocations(scored, PHRASES_PER_LANGUAGE)
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases, "score"
    ).withColumnsRenamed(count_aliases)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sufficiently long word to the much more frequent spelling it is a variant of, if any."""
    occurrences = spelling.word_occurrences(read_table(spark, folder, "documents"))
    return spelling.group_variants(spelling.count_words(occurrences))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
