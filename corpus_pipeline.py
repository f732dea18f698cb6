"""Pipeline that filters, deduplicates, decontaminates and encodes raw documents into training tokens.

Each stage fits any model it needs on the output of the previous stage. All stages except the last return a subset
of their input rows with the schema unchanged. Texts that are null, empty or have no letters are dropped, duplicate
rows are kept once, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from firnflow.llm import decontamination, language_id, merge_dropout, quality, simhash
from firnflow.llm.queries import PIECE_MODEL, tokenizer_file
from firnflow.scale.workspace import stage_to_parquet
from firnflow.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no words, or are rated low quality by the weakly supervised classifier."""
    return quality.filter_by_quality(docs, quality.train_quality_model(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the corpus's language profiles."""
    return language_id.keep_known_languages(docs, language_id.learn_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the smallest id with nulls last."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item of the ``benchmark`` table. Texts that are null or have no words are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece ids with merge-dropout and verify the round trip. Null is treated as empty."""
    return merge_dropout.encode_pieces(
        docs, merge_dropout.PieceModel(tokenizer_file(PIECE_MODEL))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
