"""Map rare spelling variants to a frequent word at edit distance 1, using only Spark SQL.

Candidate pairs are generated with asymmetric chunk signatures (Qin et al., 2011). One word is split into two disjoint
chunks, and a single edit can affect only one of them. The other chunk is therefore a positional q-gram of the similar
word, at the same position or shifted by one. Chunks are joined with q-grams, and each candidate pair is verified by
the edit distance of the unmatched substrings.

A word is represented as ``head``, ``middle`` and ``tail``. The head and tail are the chunks or q-grams matched so far,
and the middle is the substring that must contain the edit. ``size`` is the length of the middle in the chunked word.
Oversized join buckets are neither capped nor salted: their middles are split in two again, which preserves all pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.llm.documents import ascii_lower, select_texts
from firnflow.scale.workspace import (
    checkpoint_rows,
    checkpoint_with_count,
    prepare_lookup_with_count,
    stage_to_parquet,
)

# ASCII letters, plus the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
MAX_BUCKET_WORDS = 256

# Edit distance takes time quadratic in string length, so longer middles are split as if their bucket were oversized.
_MAX_COMPARED_LETTERS = 1_024
_BUCKET_KEYS = ["head", "tail", "size"]


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, char_class: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no words, duplicate rows are not deduplicated, and other columns are ignored
    regardless of their names. ``char_class`` is a Java regex character class, such as ``\\p{L}``.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{char_class}{{{max(min_length, 1)},}}"), 0
    )
    return (
        select_texts(docs)
        .select("doc_id", F.explode(matches).alias("word"))
        .withColumn("word", ascii_lower(F.col("word")))
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    words: DataFrame,
    min_ratio: int = MIN_RATIO,
    max_bucket_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word`` from ``count_words``.

    ``n_near`` is the number of words that differ by exactly one inserted, deleted or substituted code point. The most
    frequent of these (ties broken by code-point order) is the word's preferred ``form`` if it is at least ``min_ratio``
    times as frequent. Otherwise ``form`` and ``form_n`` are null. ``root`` is the result of resolving forms
    transitively, or the word itself if it has no form. Rows with a null or empty word or a null count are dropped.
    Empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    words = checkpoint_rows(
        words.select("word", F.col("n").cast("long"))
        .dropna()
        .filter(F.col("word") != "")
    )

    def build_edge(src_prefix: str, dst_prefix: str) -> Column:
        n = F.col(f"{src_prefix}n")
        other_n = F.col(f"{dst_prefix}n")
        form = F.struct(
            (-other_n).alias("order"), F.col(f"{dst_prefix}word").alias("word")
        )
        meets_ratio = other_n >= n.cast("decimal(19, 0)") * min_ratio
        return F.struct(
            F.col(f"{src_prefix}word").alias("word"),
            n.alias("n"),
            F.when(meets_ratio, form).alias("form"),
        )

    both_directions = F.inline(
        F.array(build_edge("", "other_"), build_edge("other_", ""))
    )
    edges = find_near_pairs(words, max_bucket_words).select(
        both_directions, F.lit(True).alias("is_link")
    )
    variants = (
        edges.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("is_link").alias("n_near"), F.min("form").alias("best"))
        .select(
            "word",
            F.col("best.word").alias("form"),
            "n",
            "n_near",
            (-F.col("best.order")).alias("form_n"),
        )
    )
    variants = stage_to_parquet(variants, "variants")
    # Exclude the many words without a form from the join, since their null keys would all be shuffled to one task.
    resolved = variants.filter(F.isnotnull("form")).join(
        _resolve_form_roots(variants), "form", "left"
    )
    resolved = resolved.unionByName(
        variants.filter(F.isnull("form")), allowMissingColumns=True
    )
    return resolved.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_near_pairs(
    words: DataFrame, max_bucket_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Return ``word``, ``n``, ``other_word`` and ``other_n`` once for each pair of words at edit distance 1.

    ``word`` is the shorter of the two, or the lexicographically smaller if their lengths are equal.
    ``max_bucket_words`` affects performance only, not results.
    """
    # Each word provides chunks at its own length, and q-grams for both that length and (shifted by one) length - 1.
    length = F.length("word")
    initial_entries = words.select(
        F.lit("").alias("head"),
        F.col("word").alias("middle"),
        F.lit("").alias("tail"),
        F.explode(F.array(length, length - 1)).alias("size"),
        "n",
    )
    entries = _split_oversized_buckets(
        _split_entries(initial_entries), max_bucket_words
    )
    middle = F.col("middle")
    other_middle = F.col("other_middle")
    chunks = entries.filter(F.length(middle) == F.col("size"))
    qgrams = entries.withColumnsRenamed({"middle": "other_middle", "n": "other_n"})

    # Avoid duplicate pairs: an insertion that could also be in the tail is emitted by the bucket whose middle covers it.
    should_emit = F.when(
        F.length(other_middle) == F.col("size"), middle < other_middle
    ).otherwise((F.col("tail") == "") | ~other_middle.startswith(middle))
    pairs = chunks.join(qgrams, _BUCKET_KEYS).filter(
        should_emit & (F.levenshtein(middle, other_middle, 1) == 1)
    )
    return pairs.select(
        F.concat("head", middle, "tail").alias("word"),
        "n",
        F.concat("head", other_middle, "tail").alias("other_word"),
        "other_n",
    )


def _split_entries(entries: DataFrame) -> DataFrame:
    """Split each entry with ``size`` > 1 in two: one keyed on the first half of its middle, and one on the second."""
    head, middle, tail, size = (
        F.col(name) for name in ("head", "middle", "tail", "size")
    )
    first_size = F.shiftright(size, 1)
    second_start = first_size + F.length(middle) - size

    def build_entry(*fields: Column) -> Column:
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("head", "middle", "tail", "size"))
            )
        )

    halves = F.array(
        build_entry(
            F.concat(head, F.left(middle, first_size)),
            F.substr(middle, first_size + 1),
            tail,
            size - first_size,
        ),
        build_entry(
            head,
            F.left(middle, second_start),
            F.concat(F.substr(middle, second_start + 1), tail),
            first_size,
        ),
    )
    return entries.select(
        F.inline(
            F.when(size > 1, halves).otherwise(
                F.array(build_entry(head, middle, tail, size))
            )
        ),
        "n",
    )


def _split_oversized_buckets(entries: DataFrame, max_bucket_words: int) -> DataFrame:
    """Split oversized buckets until none remain. Buckets with single-letter middles are bounded by the alphabet size."""
    bucket = F.xxhash64(*_BUCKET_KEYS)
    size = F.col("size")
    count = F.col("count")
    is_oversized = (count > max_bucket_words) | (
        (count > 1) & (size > _MAX_COMPARED_LETTERS)
    )
    completed = []
    while True:
        bucket_counts = (
            entries.filter(size > 1).groupBy(bucket.alias("bucket"), size).count()
        )
        oversized, n_oversized = prepare_lookup_with_count(
            bucket_counts.filter(is_oversized).select("bucket")
        )
        if not n_oversized:
            return reduce(DataFrame.union, completed, entries)
        completed.append(
            entries.join(oversized, bucket == F.col("bucket"), "left_anti")
        )
        entries = _split_entries(
            stage_to_parquet(
                entries.join(oversized, bucket == F.col("bucket"), "left_semi"),
                "chunks",
            )
        )


def _resolve_form_roots(variants: DataFrame) -> DataFrame:
    """Use pointer jumping to find the ``root`` of each ``form`` that has a form of its own.

    Counts grow geometrically along a chain, so chains are short.
    """
    edges = variants.select(
        F.col("word").alias("form"), F.col("form").alias("root")
    ).dropna()
    roots, n_updated = checkpoint_with_count(
        edges.join(variants.select("form").distinct(), "form", "left_semi")
    )
    while n_updated:
        next_hops = roots.join(roots.toDF("root", "further"), "root", "left")
        next_hops, n_updated = checkpoint_with_count(next_hops, F.isnotnull("further"))
        roots = next_hops.select("form", F.coalesce("further", "root").alias("root"))
    return roots
