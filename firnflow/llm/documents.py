"""Helpers for the ``doc_id`` and ``text`` columns that operators read from a documents table."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.scale.workspace import prepare_lookup_with_count


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``select_texts`` with a ``key`` column for regrouping the chunks of a text after a shuffle.

    The key is never null, and rows share it only if they have the same ID and text. A unique ID is used directly as
    the key, since IDs compress far better than hashes.
    """
    texts = select_texts(docs)
    ambiguous = (
        texts.groupBy("doc_id")
        .count()
        .filter((F.col("count") > 1) | F.col("doc_id").isNull())
    )
    ambiguous, n_ambiguous = prepare_lookup_with_count(
        ambiguous.toDF("ambiguous_id", "n_rows")
    )
    if not n_ambiguous:
        return texts.withColumn("key", F.col("doc_id"))
    key = F.when(F.col("n_rows").isNull(), F.col("doc_id")).otherwise(
        F.xxhash64("doc_id", "text")
    )
    joined = texts.join(
        ambiguous, F.col("doc_id").eqNullSafe(F.col("ambiguous_id")), "left"
    )
    return joined.select("doc_id", "text", key.alias("key"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
