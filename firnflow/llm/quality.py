"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristics vote on every document. Expectation-maximisation over the corpus's vote patterns estimates
each heuristic's accuracy. The resulting soft labels train a logistic regression on hashed words and word shapes, which
makes the final prediction and also covers texts on which the heuristics abstain or disagree. Additional features
measure how far each heuristic's signal is on the junk side. These have a negative prior weight, so junk that is too
rare to appear in the training sample is still rejected.
"""

import logging
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.llm.batches import (
    code_points,
    hash_strings,
    map_characters,
    owners,
    apply_text_udf,
    mix64,
    split_words,
)
from firnflow.llm.documents import select_texts
from firnflow.llm.weak_labels import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from firnflow.llm.word_hashes import in_unspaced_script

MIN_SCORE = 0.5
MAX_TRAINING_DOCS = 8_192
MAX_LABELLERS = 12
WORD_BUCKETS = 1_024
SHAPE_BUCKETS = 4_096
RIDGE = 0.1
PRIOR_WEIGHT_OF_EXCESS = -8.0
TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 50

_N_HASHED = WORD_BUCKETS + SHAPE_BUCKETS
_N_FEATURES = _N_HASHED + MAX_LABELLERS
_MAX_EXCESS = 1.5
_LONG_WORD_CHARS = 100
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
# Punctuation of the major scripts. Full-width marks are not followed by a space.
_SENTENCE_TERMINATORS = ".!?…։؟۔।॥።。！？"
_CLAUSE_PUNCTUATION = ",;:'\"()-¿¡،؛፣，、；："
_FULL_WIDTH_MARKS = "[。！？，、；：]+"
_QUOTES_AND_DASHES = ("Pi", "Pf", "Ps", "Pe", "Pd")
_JOINERS = "\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
_FEATURES_SCHEMA = "struct<buckets: array<short>, values: array<float>>"

_log = logging.getLogger(__name__)


class Labeller(NamedTuple):
    """A labelling function that votes at or beyond its ``good`` and ``junk`` thresholds and abstains between them."""

    signal: str
    good: float
    junk: float
    min_words: int = 5

    def votes(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        """Return the vote for each text, abstaining on texts shorter than ``min_words``."""
        scaled_signal = self._position(signals)
        return np.select(
            [scaled_signal >= 1, scaled_signal <= 0], [GOOD, JUNK], ABSTAIN
        )

    def excess(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        """Return how far each signal is past the threshold midpoint towards junk, relative to the threshold gap."""
        return np.clip(0.5 - self._position(signals), 0, _MAX_EXCESS)

    def _position(self, signals: dict[str, np.ndarray]) -> np.ndarray:
        scaled_signal = (signals[self.signal] - self.junk) / (self.good - self.junk)
        return np.where(signals["words"] < self.min_words, 0.5, scaled_signal)


LABELLERS = (
    Labeller("symbols_per_word", good=0.1, junk=0.3, min_words=1),
    Labeller("alphanumeric_share", good=0.9, junk=0.75),
    Labeller("capital_share", good=0.15, junk=0.5),
    Labeller("plain_word_share", good=0.85, junk=0.6),
    Labeller("stutter_share", good=0.05, junk=0.3),
    Labeller("distinct_pair_share", good=0.8, junk=0.4, min_words=10),
    Labeller("top_word_share", good=0.15, junk=0.3, min_words=20),
    Labeller("sentences_per_word", good=0.03, junk=0.01, min_words=50),
    # These signals are character-based, so they also apply to long texts with few spaces.
    Labeller("compressed_share", good=0.3, junk=0.15, min_words=1),
    Labeller("long_word_share", good=0.2, junk=0.6, min_words=1),
    Labeller("chars_per_word", good=20, junk=60, min_words=1),
)


@dataclass(frozen=True)
class QualityModel:
    """The labellers, the fitted label model and the logistic regression weights."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good quality. Null texts and texts with no words score 0."""
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        batch = _TextBatch(texts)
        rows, buckets, values = batch.features(self.labellers)
        log_odds = np.bincount(rows, values * self.weights[buckets], len(texts))
        return pa.array(np.where(batch.counts, sigmoid(log_odds), 0.0))


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on at most ``max_training_docs`` of them.

    Texts are deduplicated for both fits. Sampling uses a hash of the text, so it does not depend on partitioning.
    The data collected to the driver is bounded: one row per vote pattern, plus the hashed features of the sample.
    Empty input produces a model that scores every text containing words at 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"From 1 to {MAX_LABELLERS} labellers are needed")
    texts, text = select_texts(docs), F.col("text")
    pattern = apply_text_udf(
        partial(_encode_votes, labellers=labellers), "long", text
    ).alias("pattern")
    hashed = texts.withColumn("draw", F.xxhash64(text))
    patterns = (
        hashed.select(pattern, "draw")
        .distinct()
        .groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(
        _decode_votes(patterns["pattern"], len(labellers)), counts
    )

    hashed = hashed.filter(
        (F.col("draw") / 2.0**64 + 0.5) * int(counts.sum()) <= max_training_docs
    )
    features = apply_text_udf(
        partial(_extract_features, labellers=labellers), _FEATURES_SCHEMA, text
    ).alias("features")
    sample = (
        hashed.select("draw", pattern, features)
        .select("draw", "pattern", "features.*")
        .dropDuplicates(["draw"])
    )
    sample = sample.orderBy("draw").limit(max_training_docs).toArrow()
    weights = _fit_logistic_regression(
        owners(pc.list_value_length(sample["buckets"]).to_numpy()),
        pc.list_flatten(sample["buckets"]).to_numpy().astype(np.int64),
        pc.list_flatten(sample["values"]).to_numpy(),
        label_model.posterior(_decode_votes(sample["pattern"], len(labellers))),
    )
    return QualityModel(tuple(labellers), label_model, weights)


def classify_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, the quality ``score`` and a ``keep`` flag for each input row.

    Ids may be null or duplicated. Null texts and texts with no words score 0. Empty input returns no rows, and extra
    columns are ignored regardless of name.
    """
    scored = select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= min_score)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) >= min_score)


class _TextBatch:
    """A batch of texts flattened into one word sequence, with character class counts for each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(
            pc.replace_substring_regex(texts, _FULL_WIDTH_MARKS, r"\0 ")
        )
        self.counts = words.counts
        self.text = owners(words.counts)
        self.vocabulary, self.codes = words.distinct()
        self.follows = np.diff(self.text, prepend=-1) == 0
        self.stutters = self.follows & (self.codes == np.roll(self.codes, 1))

        lengths = pc.utf8_length(self.vocabulary).to_numpy()
        points = code_points(self.vocabulary.to_numpy(zero_copy_only=False))
        char_classes = map_characters(points, _classify_char)
        self.kinds = np.bincount(
            char_classes * len(lengths) + owners(lengths), minlength=6 * len(lengths)
        ).reshape(6, -1)
        # In scripts without spaces between words, a space ends a clause and long unbroken runs are normal.
        ends = np.cumsum(lengths) - 1
        is_unspaced = in_unspaced_script(points)
        self.ends_sentence = (char_classes[ends] == _STOP) | is_unspaced[ends]
        self.spaced_chars = lengths - np.add.reduceat(
            is_unspaced, ends + 1 - lengths, dtype=np.int64
        )
        self.compressed_share = np.array(
            [_compression_ratio(text.as_buffer()) for text in texts]
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the per-text quality signals used by the labellers."""
        class_counts = self.kinds
        n_words = np.maximum(self.counts, 1)
        letters = class_counts[_LOWER] + class_counts[_UPPER]
        alphanumerics = letters + class_counts[_DIGIT]
        is_plain = (
            (alphanumerics > 0)
            & (class_counts[_UPPER] <= 1)
            & (class_counts[_SYMBOL] == 0)
            & (class_counts[_STOP] <= 1)
        )
        rows, word_ids, counts = _count_pairs(
            self.text, self.codes, len(self.vocabulary)
        )

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return np.bincount(rows, per_word[word_ids] * counts, len(n_words))

        top_word_count = np.zeros(len(n_words), np.int64)
        n_chars = np.maximum(sum_per_text(class_counts.sum(axis=0)), 1)
        np.maximum.at(top_word_count, rows, counts)
        bigrams = (
            np.roll(self.codes, 1).astype(np.int64) * len(self.vocabulary) + self.codes
        )
        bigram_rows = _count_pairs(
            self.text[self.follows], bigrams[self.follows], len(self.vocabulary) ** 2
        )[0]
        return {
            "words": self.counts,
            "symbols_per_word": sum_per_text(class_counts[_SYMBOL]) / n_words,
            "alphanumeric_share": sum_per_text(alphanumerics) / n_chars,
            "capital_share": sum_per_text(class_counts[_UPPER])
            / np.maximum(sum_per_text(letters), 1),
            "plain_word_share": np.bincount(
                self.text, is_plain[self.codes] & ~self.stutters, len(n_words)
            )
            / n_words,
            "stutter_share": np.bincount(
                self.text[self.stutters], minlength=len(n_words)
            )
            / n_words,
            "distinct_pair_share": np.bincount(bigram_rows, minlength=len(n_words))
            / np.maximum(n_words - 1, 1),
            "top_word_share": top_word_count / n_words,
            "sentences_per_word": sum_per_text(is_plain & self.ends_sentence) / n_words,
            "compressed_share": self.compressed_share,
            "long_word_share": sum_per_text(
                self.spaced_chars * (self.spaced_chars > _LONG_WORD_CHARS)
            )
            / n_chars,
            "chars_per_word": sum_per_text(self.spaced_chars) / n_words,
        }

    def features(
        self, labellers: Sequence[Labeller]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build a sparse feature matrix in COO format, as arrays of text index, bucket and value.

        Each word is hashed into three buckets: for the word, its shape, and the shape bigram with the previous word.
        The value is the square root of the bucket count divided by the word count. The last buckets hold each
        labeller's ``excess``.
        """
        shapes = 3 ** np.arange(6) @ np.minimum(self.kinds, 2)
        shapes = 2 * shapes[self.codes] + self.stutters
        shape_bigrams = (
            np.where(self.follows, np.roll(shapes, 1), 0) + 1
        ) * 2 * 3**6 + shapes
        word_buckets = (hash_strings(self.vocabulary) % WORD_BUCKETS + SHAPE_BUCKETS)[
            self.codes
        ]
        buckets = np.concatenate(
            [
                word_buckets,
                mix64(np.concatenate([shapes, shape_bigrams])) % SHAPE_BUCKETS,
            ]
        )
        rows, cols, counts = _count_pairs(
            np.tile(self.text, 3), buckets.view(np.int64), _N_FEATURES
        )
        signals = self.signals()
        excess = np.column_stack([labeller.excess(signals) for labeller in labellers])
        excess_rows, excess_cols = np.nonzero(excess)
        hashed = rows, cols, np.sqrt(counts / self.counts[rows]).astype(np.float32)
        positions = np.searchsorted(rows, excess_rows)
        extra = (excess_rows, _N_HASHED + excess_cols, excess[excess_rows, excess_cols])
        return tuple(
            np.insert(column, positions, values)
            for column, values in zip(hashed, extra)
        )


def _compression_ratio(text: pa.Buffer) -> float:
    """Return compressed size over original size. LZ4 only removes repeats, so alphabet size does not affect the ratio."""
    return pa.compress(text, "lz4_raw").size / max(text.size, 1)


def _classify_char(char: str) -> int:
    """Return the character class. Combining marks and joiners count as letters, as many scripts use them for vowels."""
    category = unicodedata.category(char)
    if category[0] in "LM" or char in _JOINERS:
        return _UPPER if char.isupper() else _LOWER
    if char.isdigit():
        return _DIGIT
    if char in _SENTENCE_TERMINATORS:
        return _STOP
    return (
        _PAUSE
        if char in _CLAUSE_PUNCTUATION
        or (category in _QUOTES_AND_DASHES and not char.isascii())
        else _SYMBOL
    )


def _count_pairs(
    rows: np.ndarray, values: np.ndarray, n_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, value) pairs and their counts."""
    keys, counts = np.unique(rows * n_values + values, return_counts=True)
    return *np.divmod(keys, n_values), counts


def _encode_votes(texts: pa.Array, labellers: Sequence[Labeller]) -> pa.Array:
    """Encode each text's votes as a base-3 integer with one digit per labeller."""
    signals = _TextBatch(texts).signals()
    return pa.array(
        sum(
            labeller.votes(signals) * 3**digit
            for digit, labeller in enumerate(labellers)
        )
    )


def _decode_votes(patterns: pa.ChunkedArray, n_labellers: int) -> np.ndarray:
    return patterns.to_numpy()[:, None] // 3 ** np.arange(n_labellers) % 3


def _extract_features(texts: pa.Array, labellers: Sequence[Labeller]) -> pa.Array:
    rows, buckets, values = _TextBatch(texts).features(labellers)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    lists = [
        pa.ListArray.from_arrays(offsets, column)
        for column in (buckets.astype(np.int16), values)
    ]
    return pa.StructArray.from_arrays(lists, ["buckets", "values"])


def _fit_logistic_regression(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Minimise soft-label cross-entropy with an L2 penalty centred on the prior, using Newton-CG on a sparse matrix."""

    def forward(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[buckets], len(targets))

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.bincount(buckets, values * errors[rows], _N_FEATURES)

    def apply_hessian(direction: np.ndarray, variances: np.ndarray) -> np.ndarray:
        return backward(variances * forward(direction)) + RIDGE * direction

    prior = PRIOR_WEIGHT_OF_EXCESS * (np.arange(_N_FEATURES) >= _N_HASHED)

    def loss(weights: np.ndarray) -> float:
        log_odds = forward(weights)
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + RIDGE / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = prior.copy()
    for _ in range(MAX_NEWTON_STEPS):
        predicted = sigmoid(forward(weights))
        gradient = backward(predicted - targets) + RIDGE * (weights - prior)
        if np.abs(gradient).max() < TOLERANCE:
            return weights
        step = _solve_conjugate_gradient(
            partial(apply_hessian, variances=predicted * (1 - predicted)), gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    _log.warning("The quality scorer did not settle in %d steps", MAX_NEWTON_STEPS)
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient, stopping at a relative residual norm of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
