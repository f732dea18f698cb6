"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 derived from its code point, so no fixed alphabet is needed. A
trigram is encoded by binding its letter vectors: the elementwise product of the first rotated twice, the second
rotated once and the third. A text is encoded by bundling (summing) its trigram vectors, and a language by bundling
those of its training texts. The two are compared by cosine similarity. The model stores one vector per language,
regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnflow.llm.batches import (
    code_points,
    map_characters,
    owners,
    apply_text_udf,
    mix64,
    rebatch_by_text_size,
)
from firnflow.llm.documents import select_texts

UNDETERMINED = "und"
DIMENSIONS = 2_048
MAX_LANGUAGES = 2_000
# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1 / sqrt(dimensions).
SIGNIFICANT_DEVIATIONS = 3
# A text is rejected if its mean trigram affinity is significantly below this fraction of the nearest language's mean.
FOREIGN_SHARE = 0.6
WINDOW_CHARS = 1 << 20

_GAP = ord(" ")
_LETTER_BITS = 21
_TEXTS_PER_PRODUCT = 128
_TRIGRAMS_PER_PRODUCT = 1_024
_BUNDLES_PER_LANGUAGE = 16
_TRAINING_SLICE_BYTES = 768 << 10
# Relative trigram frequencies are summed as fixed-point integers, so the result is independent of summation order.
_UNITS_PER_TEXT = 1 << 24


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages in alphabetical order, their unit-norm prototypes, and the seed for the letter vectors.

    A trigram's affinity is the dot product of its vector and a prototype. ``affinities`` holds the mean affinity over
    each language's training texts. Unlike cosine similarity, it is independent of text length.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    affinities: np.ndarray
    seed: int

    def predict(self, text: Column) -> Column:
        """Return a struct of the nearest language (``lang_pred``) and the full text's cosine similarity (``score``).

        Scores range from 0 to 1, and ties resolve to the first language. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        return apply_text_udf(
            self._predict, "struct<lang_pred: string, score: double>", text
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_idx, cosines, _, _ = self._nearest(texts)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays(
            [labels, cosines.round(12).clip(0, 1)], ["lang_pred", "score"]
        )

    def _is_known(self, texts: pa.Array) -> pa.Array:
        """Return whether each text matches a trained language.

        A trigram's affinity has a variance of roughly its squared mean, plus 1 for noise from the random vectors.
        """
        lang_idx, cosines, norms, n_trigrams = self._nearest(texts)
        mean = np.append(self.affinities, 0)[lang_idx]
        threshold = (
            FOREIGN_SHARE * mean * n_trigrams
            - SIGNIFICANT_DEVIATIONS * np.sqrt((mean**2 + 1) * n_trigrams)
        )
        is_significant = (
            cosines >= SIGNIFICANT_DEVIATIONS / self.prototypes.shape[1] ** 0.5
        )
        return pa.array(is_significant & (cosines * norms >= threshold))

    def _nearest(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, cosine similarity, profile norm and trigram count."""
        lang_idx, (cosines, norms, n_trigrams) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((3, len(texts)))
        for start in range(0, len(texts) if self.languages else 0, _TEXTS_PER_PRODUCT):
            batch = texts[start : start + _TEXTS_PER_PRODUCT]
            text_idx, trigrams, counts = _count_trigrams(batch)
            nonempty = np.unique(text_idx)
            profiles = _bundle(
                text_idx,
                trigrams,
                counts,
                (len(batch), self.prototypes.shape[1]),
                self.seed,
            )[nonempty]
            similarities = _normalize_vectors(profiles) @ self.prototypes.T
            rows = start + nonempty
            lang_idx[rows], cosines[rows] = similarities.round(12).argmax(
                axis=1
            ), similarities.max(axis=1)
            norms[rows], n_trigrams[rows] = (
                np.linalg.norm(profiles, axis=1),
                np.bincount(text_idx, counts)[nonempty],
            )
        return lang_idx, cosines, norms, n_trigrams


def learn_profiles(
    training_df: DataFrame, dimensions: int = DIMENSIONS, seed: int = 0
) -> LanguageProfiles:
    """Train one prototype per ``lang`` value from all of its ``text``. Rows with a null in either column are ignored.

    Each trigram is weighted by the square root of the sum of its per-document log counts, so that frequent words,
    very large documents and heavily duplicated documents do not dominate the prototype.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    training_df = training_df.select("lang", "text").dropna()
    counts = training_df.mapInArrow(
        _count_by_language, "lang string, trigram long, n long, units long"
    )
    weight = F.ceil(F.sqrt(F.sum("n"))).alias("weight")
    weights = counts.groupBy("lang", "trigram").agg(
        weight, F.sum("units").alias("units")
    )
    bundles = (
        weights.withColumn(
            "part", F.pmod(F.xxhash64("trigram"), F.lit(_BUNDLES_PER_LANGUAGE))
        )
        .groupBy("lang", "part")
        .applyInArrow(
            lambda table: _bundle_partition(table, dimensions, seed),
            "lang string, vector array<double>",
        )
    )
    add_vectors = partial(F.zip_with, f=lambda x, y: x + y)
    zeros = F.array_repeat(F.lit(0.0), 2 * dimensions + 1)
    total = F.aggregate(
        F.collect_list("vector"), zeros, lambda acc, x: add_vectors(acc, x)
    )
    rows = (
        bundles.groupBy("lang")
        .agg(total.alias("vector"))
        .orderBy("lang")
        .head(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sums = np.array([row.vector for row in rows]).reshape(len(rows), 2 * dimensions + 1)
    prototypes = _normalize_vectors(sums[:, :dimensions])
    mean_trigrams = sums[:, dimensions:-1] / sums[:, -1:]
    return LanguageProfiles(
        tuple(row.lang for row in rows),
        prototypes,
        (prototypes * mean_trigrams).sum(axis=1),
        seed,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id`` and a language prediction for each input row, based only on that row's text.

    Null and duplicate IDs are preserved. Empty input returns no rows. Other columns are ignored regardless of name.
    """
    predictions = select_texts(docs).select(
        "doc_id", profiles.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def keep_known_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Filter to rows whose affinity to the nearest language is comparable to that of its training texts.

    Languages with the same alphabet share trigrams, so above-chance similarity is not enough. The same rule applies
    to any text length and training set size, with a wider tolerance for short texts. All columns are preserved.
    Texts that are null or have no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(apply_text_udf(profiles._is_known, "boolean", F.col("text")))


def letter_vectors(letters: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return a seeded random vector of +1 and -1 for each code point."""
    letter_seeds = mix64(mix64(letters) + mix64(np.array([seed])))
    packed_bits = mix64(
        letter_seeds[:, None] + np.arange(dimensions // 64, dtype=np.uint64)
    ).astype("<u8")
    return np.unpackbits(packed_bits.view(np.uint8), axis=1).view(np.int8) * 2 - 1


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, trigram (packed into a long) and count, with equal trigrams contiguous."""
    total = None
    for text_idx, letters in _iter_letter_windows(texts):
        packed = (
            (letters[:-2] << 2 * _LETTER_BITS)
            | (letters[1:-1] << _LETTER_BITS)
            | letters[2:]
        )
        is_same_text = text_idx[:-2] == text_idx[2:]
        codes, trigrams = pd.factorize(
            packed[is_same_text], size_hint=4 * _TRIGRAMS_PER_PRODUCT
        )
        keys = (codes * len(texts) + text_idx[2:][is_same_text]).astype(
            np.min_scalar_type(len(trigrams) * len(texts))
        )
        keys, counts = np.unique(keys, return_counts=True)
        trigram_idx, text_idx = np.divmod(keys.astype(np.int64), len(texts))
        window_df = pd.DataFrame(
            {"trigram": trigrams[trigram_idx], "text": text_idx, "count": counts}
        )
        total = (
            window_df
            if total is None
            else pd.concat([total, window_df])
            .groupby(["trigram", "text"], as_index=False)
            .sum()
        )
    return (
        total["text"].to_numpy(),
        total["trigram"].to_numpy(),
        total["count"].to_numpy(),
    )


def _iter_letter_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and code point of each letter, in bounded windows that overlap by two characters.

    Letters are lowercased, each text is padded with spaces, and each run of non-letters collapses to one space.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = np.cumsum([0, *map(len, padded)])
    text_idx = letters = np.empty(0, np.int32)
    for start in range(0, len(joined), WINDOW_CHARS):
        points = code_points([joined[start : start + WINDOW_CHARS]])
        normalized = map_characters(
            points, lambda char: ord(char.lower()[0]) if char.isalpha() else _GAP
        )
        text_idx = np.append(
            text_idx[-2:], owners(np.diff(offsets.clip(start, start + WINDOW_CHARS)))
        )
        letters = np.append(letters[-2:], normalized)
        keep_mask = np.append(
            True,
            (letters[1:] != _GAP)
            | (letters[:-1] != _GAP)
            | (text_idx[1:] != text_idx[:-1]),
        )
        text_idx = text_idx[keep_mask]
        letters = letters[keep_mask]
        yield text_idx, letters.astype(np.int64)


def _bundle(
    rows: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
    seed: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors for each output row. Equal trigrams must be contiguous."""
    is_first = np.diff(trigrams, prepend=-1) != 0
    columns = np.cumsum(is_first) - 1
    distinct = trigrams[is_first]
    bundles = np.zeros(shape)
    for start in range(0, len(distinct), _TRIGRAMS_PER_PRODUCT):
        block = distinct[start : start + _TRIGRAMS_PER_PRODUCT]
        trigram_vectors = np.ones((len(block), shape[1]), np.int8)
        for shift in range(3):
            letters, inverse = np.unique(
                (block >> shift * _LETTER_BITS) % (1 << _LETTER_BITS),
                return_inverse=True,
            )
            trigram_vectors *= np.roll(
                letter_vectors(letters, shape[1], seed), shift, axis=1
            )[inverse]
        entries = slice(*np.searchsorted(columns, [start, start + len(block)]))
        weight_matrix = np.zeros((shape[0], len(block)), np.float32)
        weight_matrix[rows[entries], columns[entries] - start] = weights[entries]
        bundles += weight_matrix @ trigram_vectors.astype(np.float32)
    return bundles


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TRAINING_SLICE_BYTES):
        text_idx, trigrams, counts = _count_trigrams(batch["text"])
        scaled_freqs = np.ceil(
            _UNITS_PER_TEXT * counts / np.bincount(text_idx, counts)[text_idx]
        ).astype(np.int64)
        langs = batch["lang"].take(text_idx)
        stats = pa.table(
            {
                "lang": langs,
                "trigram": trigrams,
                "n": np.frexp(counts)[1],
                "units": scaled_freqs,
            }
        )
        sums = stats.group_by(["lang", "trigram"], use_threads=False).aggregate(
            [("n", "sum"), ("units", "sum")]
        )
        yield from sums.rename_columns(stats.column_names).to_batches()


def _bundle_partition(table: pa.Table, dimensions: int, seed: int) -> pa.Table:
    """Concatenate three sums: trigram vectors weighted by ``weight``, the same by ``units``, and total ``units``."""
    table = table.sort_by("trigram")
    rows = np.zeros(len(table), int)
    trigrams = table["trigram"].to_numpy()
    sums = [
        _bundle(rows, trigrams, table[name].to_numpy(), (1, dimensions), seed)[0]
        for name in ("weight", "units")
    ]
    return pa.table(
        {
            "lang": table["lang"][:1],
            "vector": [np.append(sums, table["units"].to_numpy().sum())],
        }
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
