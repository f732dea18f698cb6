"""Detect license notices with an exact set-similarity join of text blocks and templates. Uses no Python UDFs.

A block matches a template if it contains at least a given fraction of the template's distinct words. Both sides sort
their words by ascending corpus frequency. A matching block must contain one of the template's rarest words (prefix
filter), be long enough (length filter), and have enough words remaining after the first shared word (positional
filter). The intersection is computed only for pairs that pass all three filters.

Block size is set per template, so adding a template does not affect the matches of the others. The corpus is still
scanned once: it is split into segments that cover the blocks of all templates and keep only words in the template
vocabulary. The filters run on segments, and only a segment that matches a template is split into that template's blocks.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.functions.tracks import bind
from firnflow.llm.documents import ascii_lower, select_texts
from firnflow.llm.license_texts import PHRASES, TEMPLATES, WORD_PATTERN, LicenseNotice
from firnflow.scale.workspace import prepare_lookup, stage_to_parquet

MIN_CONTAINMENT = 0.8
MIN_CLAUSE_WORDS = 8

# Distance between segment starts, as a multiple of the longest template's length.
_STRIDES_PER_SEGMENT = 8
_LABELLING_COLUMNS = ("key", "family", "stride")
_POSTINGS_SCHEMA = (
    "array<struct<token: long, template: int, label: string, family: string, wanted: array<long>, needed: int, "
    "wording: array<string>, stride: int>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[LicenseNotice] = PHRASES,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan the full text of each document for licenses, returning one row per input row.

    Returns ``doc_id``, ``n_words``, ``places`` (the zero-based starting ``word`` and ``label`` of each exact phrase
    match, in order), ``labels`` (the sorted, distinct labels of all phrase and template matches) and ``score`` (1 if
    a phrase matches, otherwise the highest containment of a matching template, or 0). Null text is treated as empty.
    Null and duplicate ids are passed through, and each row is scanned independently. Empty input returns no rows,
    and extra columns are ignored regardless of name. Within a template family, only the match with the highest
    containment is kept, with ties going to the longest template.
    """
    summaries = _build_doc_summaries(docs, phrases, templates)
    best = F.max(F.struct("containment", "stride", "label")).alias("best")
    matches = (
        _find_matching_blocks(summaries, templates, min_containment)
        .groupBy("key", "family")
        .agg(best)
        .groupBy("key")
    )
    matches = matches.agg(
        F.collect_set("best.label").alias("matched"),
        F.max("best.containment").alias("containment"),
    )
    return summaries.join(matches, "key", "left").select(
        "doc_id",
        "n_words",
        "places",
        F.sort_array(
            F.array_union("places.label", F.coalesce("matched", F.array()))
        ).alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return every (block, template) pair that meets the containment threshold, once per input row.

    Blocks are twice the template length and overlap by half, so a notice always fits in a single block regardless
    of its position or line wrapping. A template shorter than ``MIN_CLAUSE_WORDS`` is treated as a license name,
    where word order matters, so it must also appear in the block as an exact phrase.

    Returns ``doc_id``, the block's ``first_word``, the index of the ``template``, its ``label`` and ``containment``.
    """
    return _find_matching_blocks(
        _build_doc_summaries(docs, (), templates), templates, min_containment
    ).drop(*_LABELLING_COLUMNS)


def _build_doc_summaries(
    docs: DataFrame,
    phrases: Sequence[LicenseNotice],
    templates: Sequence[LicenseNotice],
) -> DataFrame:
    """Stage one Parquet row per input row: ``doc_id``, a unique ``key``, ``n_words``, ``places`` and ``segments``."""
    if not templates or not all(notice.words for notice in (*phrases, *templates)):
        raise ValueError(
            "At least one template is needed, and every phrase and template must have a word"
        )
    vocabulary = _build_vocabulary(templates)
    max_template_words = max(len(template.words) for template in templates)
    step = _STRIDES_PER_SEGMENT * max_template_words

    def index_known_word(word: Column, pos: Column) -> Column:
        return F.when(
            word.isin(vocabulary), F.struct(pos.alias("at"), word.alias("word"))
        )

    def build_segments(known_words: Column) -> Column:
        def build_segment(start: Column) -> Column:
            positions = F.sequence(
                start,
                F.least(start + step + 2 * max_template_words, F.size(known_words)),
            )
            segment_words = F.array_compact(
                F.transform(positions, lambda pos: F.get(known_words, pos))
            )
            return F.struct(
                start.cast("long").alias("start"),
                (start + step).alias("stop"),
                segment_words.alias("placed"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(known_words), F.lit(step)), build_segment
        )

    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    matches = F.flatten(
        F.array(
            F.array().cast("array<struct<word: long, label: string>>"),
            *map(_find_phrase_positions, phrases)
        )
    )
    tokenised = select_texts(docs).select("doc_id", words.alias("words"))
    summaries = tokenised.select(
        "doc_id",
        F.monotonically_increasing_id().alias("key"),
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(matches).alias("places"),
        bind(F.transform("words", index_known_word), build_segments).alias("segments"),
    )
    return stage_to_parquet(summaries, "license-blocks")


def _slice_words(start: Column, length: int) -> Column:
    """Return ``length`` words from ``start``, padded with nulls. ``slice`` would copy the whole document each time."""
    return F.array(*(F.get("words", start + offset) for offset in range(length)))


def _find_phrase_positions(phrase: LicenseNotice) -> Column:
    words, phrase_words = F.col("words"), phrase.words
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words)),
        lambda pos: _slice_words(pos, len(phrase_words)) == F.lit(phrase_words),
    )
    matches = F.transform(
        starts,
        lambda pos: F.struct(
            pos.cast("long").alias("word"), F.lit(phrase.label).alias("label")
        ),
    )
    return F.when(
        F.forall(F.lit(phrase_words), lambda word: F.array_contains(words, word)),
        matches,
    ).otherwise(F.array())


def _find_matching_blocks(
    summaries: DataFrame, templates: Sequence[LicenseNotice], min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    segments = summaries.select("doc_id", "key", "n_words", F.inline("segments"))
    segments = segments.withColumn("known", F.array_distinct("placed.word"))
    vocabulary = _sort_by_segment_frequency(segments, _build_vocabulary(templates))
    postings = _build_prefix_postings(templates, vocabulary, min_containment)
    index = summaries.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(postings)), _POSTINGS_SCHEMA))
    )

    tokens = F.transform(
        "known",
        lambda word: len(vocabulary) - F.array_position(F.lit(vocabulary), word),
    )
    n_tokens = F.size("tokens")
    prefix = F.slice(
        "tokens",
        1,
        F.greatest(
            n_tokens - min(posting["needed"] for posting in postings) + 1, F.lit(0)
        ),
    )
    candidates = (
        segments.withColumn("tokens", F.sort_array(tokens))
        .select("*", F.posexplode(prefix).alias("position", "token"))
        .join(prepare_lookup(index), "token")
        .filter(n_tokens >= F.col("needed"))
        .filter(n_tokens - F.col("position") >= F.col("needed"))
    )
    overlap = F.array_intersect("wanted", "tokens")
    # Emit each pair only for its first shared token, so deduplication needs no shuffle.
    matches = candidates.filter(
        (F.size(overlap) >= F.col("needed")) & (F.array_min(overlap) == F.col("token"))
    )
    return _split_into_blocks(matches).select(
        "doc_id", "first_word", "template", "label", "containment", *_LABELLING_COLUMNS
    )


def _split_into_blocks(matches: DataFrame) -> DataFrame:
    """Explode each (segment, template) pair into the matching blocks that start in that segment."""
    stride = F.col("stride")
    first_word = F.col("first_word")
    template_words = F.col("wording")
    starts = F.sequence(
        F.col("start") - F.col("start") % stride, F.col("stop") - 1, stride
    )
    blocks = matches.withColumn("first_word", F.explode(starts))
    blocks = blocks.filter(
        (first_word >= F.col("start"))
        & ((first_word == 0) | (first_word + stride < F.col("n_words")))
    )
    block_words = F.filter(
        "placed",
        lambda word: word["at"].between(first_word, first_word + 2 * stride - 1),
    )

    def starts_exact_match(word: Column, index: Column) -> Column:
        is_contiguous = (
            F.get("placed", index + stride - 1)["at"] == word["at"] + stride - 1
        )
        return is_contiguous & (
            F.slice("placed.word", index + 1, stride) == template_words
        )

    n_shared = F.size(F.array_intersect(template_words, "placed.word"))
    passes_order_check = (stride >= MIN_CLAUSE_WORDS) | (
        F.size(F.filter("placed", starts_exact_match)) > 0
    )
    blocks = blocks.withColumn("placed", block_words).filter(
        (n_shared >= F.col("needed")) & passes_order_check
    )
    return blocks.withColumn("containment", n_shared / F.size("wanted"))


def _build_vocabulary(templates: Sequence[LicenseNotice]) -> list[str]:
    return sorted({word for template in templates for word in template.words})


def _sort_by_segment_frequency(segments: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by descending segment frequency. Collects at most one row per word to the driver."""
    counts = dict(
        segments.select(F.explode("known").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _build_prefix_postings(
    templates: Sequence[LicenseNotice], vocabulary: list[str], min_containment: float
) -> list[dict]:
    """Build postings for each template's prefix: enough of its rarest words that any matching block contains one.

    A word's token is its global frequency rank, starting at 0 for the rarest.
    """
    word_to_token = {word: token for token, word in enumerate(reversed(vocabulary))}
    postings = []
    for template_id, template in enumerate(templates):
        tokens = sorted({word_to_token[word] for word in template.words})
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(tokens))
        entry = {
            "template": template_id,
            "label": template.label,
            "wanted": tokens,
            "needed": min_overlap,
        }
        entry |= {
            "wording": template.words,
            "stride": len(template.words),
            "family": repr(template.family or template_id),
        }
        postings += [
            {"token": token, **entry}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return postings
