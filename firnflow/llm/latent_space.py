"""Latent semantic analysis of passages: TF-IDF reduced by a distributed randomized SVD (Halko et al., 2011).

The TF-IDF matrix A has one row per passage in the corpus, so it is never materialized. Each task builds its rows
from the texts, and only the small product A'AW is aggregated across the cluster. That product yields the right
singular vectors of A's projection onto the range of AW, which span the latent space.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firnflow.llm.batches import owners, concat_ranges, sum_over_text_batches
from firnflow.llm.documents import select_texts
from firnflow.llm.word_hashes import hash_words

PASSAGE_STRIDE = 16
RANK = 160
OVERSAMPLING = 8
# Words are hashed to terms, each with its own IDF. Terms map to the columns of A by signed feature hashing.
N_TERMS = 1 << 17
N_COLUMNS = 1 << 11

_NO_TERM = N_TERMS
_BLOCKS_PER_PRODUCT = 32
_PASSAGES_PER_SUM = 32_768
# Singular values below this fraction of the largest reflect only the stabilizing shift, not the data.
_NEGLIGIBLE_THRESHOLD = 0.01


class Passages:
    """Texts split into blocks of ``stride`` words. Each pair of adjacent blocks in a text forms a passage.

    Terms are deduplicated within each block so that repeated words do not dominate.

    Attributes:
        words: The word hashes of all texts, concatenated.
        offsets: The start offset of each text in ``words``, followed by the end offset of the last text.
        text, first_word: Each passage's text index and its starting word offset within that text.
    """

    def __init__(self, texts: pa.Array, stride: int = PASSAGE_STRIDE) -> None:
        self.words, self.offsets = hash_words(texts)
        n_words = np.diff(self.offsets)
        n_passages = np.where(n_words, np.maximum((n_words - 1) // stride, 1), 0)
        n_blocks = n_passages + (n_passages > 0)
        first_block = np.cumsum(n_blocks) - n_blocks
        self._terms = np.full((n_blocks.sum(), stride), _NO_TERM, np.int32)
        self._terms.ravel()[concat_ranges(first_block * stride, n_words)] = (
            self.words & (N_TERMS - 1)
        )
        self._terms.sort(axis=1)
        self._terms[:, 1:][self._terms[:, 1:] == self._terms[:, :-1]] = _NO_TERM
        self._block = concat_ranges(first_block, n_passages)
        self.text = owners(n_passages)
        self.first_word = (self._block - first_block[self.text]) * stride

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def in_groups(self, batch_size: int) -> Iterator["Passages"]:
        """Yield views of the same texts with at most ``batch_size`` passages each, regardless of text length."""
        for start in range(0, len(self._block), batch_size):
            batch = copy.copy(self)
            rows = slice(start, start + batch_size)
            blocks, batch.text, batch.first_word = (
                self._block[rows],
                self.text[rows],
                self.first_word[rows],
            )
            batch._block, batch._terms = (
                blocks - blocks[0],
                self._terms[blocks[0] : blocks[-1] + 2],
            )
            yield batch

    def terms_of(self, passage_idx: np.ndarray | slice) -> np.ndarray:
        """Return one row of terms per selected passage, padded with a zero-IDF term."""
        return np.hstack(
            [
                self._terms.take(self._block[passage_idx] + offset, axis=0)
                for offset in range(2)
            ]
        )

    def frequencies(self) -> np.ndarray:
        """Return the number of passages containing each term, followed by the total passage count."""
        counts = np.zeros(N_TERMS + 1, np.int64)
        for batch in self.in_groups(_PASSAGES_PER_SUM):
            terms = np.sort(batch.terms_of(slice(None)), axis=1)
            counts += np.bincount(
                terms[np.diff(terms, axis=1, prepend=-1) != 0], minlength=N_TERMS + 1
            )
        counts[_NO_TERM] = len(self._block)
        return counts

    def times(self, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix`` for these passages. Each block is multiplied once and reused by both its passages."""
        weights = _signed_idf(idf, self._terms)
        columns = self._terms & (N_COLUMNS - 1)
        blocks = np.empty((len(columns), 1, matrix.shape[1]), np.float32)
        for start in range(0, len(columns), _BLOCKS_PER_PRODUCT):
            rows = slice(start, start + _BLOCKS_PER_PRODUCT)
            np.matmul(
                weights[rows, None],
                matrix.take(columns[rows], axis=0),
                out=blocks[rows],
            )
        return (blocks[:-1, 0] + blocks[1:, 0]).take(self._block, axis=0)

    def transposed_times(self, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ matrix`` for these passages, where ``matrix`` has one row per passage."""
        blocks = np.zeros((len(self._terms) + 1, matrix.shape[1]), np.float32)
        blocks[self._block + 1] = matrix
        blocks = blocks[:-1] + blocks[1:]
        valid_idx = np.flatnonzero(self._terms != _NO_TERM)
        columns = (self._terms.ravel()[valid_idx] & (N_COLUMNS - 1)).astype(np.uint16)
        order = valid_idx[np.argsort(columns, kind="stable")]
        weights = _signed_idf(idf, self._terms.ravel()[order])
        rows = order // self._terms.shape[1]
        sizes = np.bincount(columns, minlength=N_COLUMNS)
        offsets = [0, *np.cumsum(sizes).tolist()]
        product = np.zeros((N_COLUMNS, matrix.shape[1]), np.float32)
        for column in np.flatnonzero(sizes).tolist():
            entries = slice(offsets[column], offsets[column + 1])
            weights[entries].dot(
                blocks.take(rows[entries], axis=0), out=product[column]
            )
        return product


@dataclass(frozen=True)
class LatentSpace:
    """A fitted model: the passage count, per-term IDF, and the leading right singular vectors and values of A."""

    n_passages: int
    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's unit-norm embedding and its norm before normalization.

        Components above the median singular value are scaled down to the median; otherwise all passages in the same
        language would look similar. Components with negligible singular values are zeroed out.
        """
        is_significant = (
            self.singular_values >= _NEGLIGIBLE_THRESHOLD * self.singular_values[0]
        )
        scales = is_significant * np.minimum(
            np.median(self.singular_values[is_significant]) / self.singular_values, 1
        )
        vectors = passages.times(self.idf, self.basis * scales.astype(np.float32))
        norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-10)
        vectors /= norms[:, None]
        return vectors, norms

    def weights_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each word hash. Values are always positive."""
        return self.idf[word_hashes % N_TERMS].astype(float)


def fit_latent_space(
    docs: DataFrame, rank: int = RANK, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Fit the latent space on all passages, using two scans plus one per power iteration and no text shuffle.

    Power iterations emphasize the leading topics. Without them the space retains more information about rare words,
    which duplicate passage detection relies on. Null texts produce no passages. If the corpus spans fewer than
    ``rank`` dimensions, the remaining components are random and have near-zero singular values.
    """
    if not 0 < rank <= N_COLUMNS - OVERSAMPLING:
        raise ValueError(f"rank must be from 1 to {N_COLUMNS - OVERSAMPLING}")
    texts = select_texts(docs)
    frequencies = sum_over_text_batches(
        texts, lambda batch: Passages(batch).frequencies(), (N_TERMS + 1,)
    )
    idf = np.log1p((frequencies[_NO_TERM] + 1) / (frequencies + 1)).astype(np.float32)
    idf[_NO_TERM] = 0

    sketch = np.random.default_rng(seed).standard_normal(
        (N_COLUMNS, rank + OVERSAMPLING)
    )
    for _ in range(power_iterations + 1):
        probe = np.linalg.qr(sketch).Q
        sketch = sum_over_text_batches(
            texts,
            partial(_gram_product, idf=idf, matrix=probe.astype(np.float32)),
            probe.shape,
        )

    # A small spectral shift keeps the factorization stable when A has low rank (Tropp et al., 2017).
    shift = 1e-5 * np.linalg.norm(sketch) or 1.0
    sketch += shift * probe
    projected = np.linalg.solve(np.linalg.cholesky(probe.T @ sketch), sketch.T)
    _, singular_values, right_vectors = np.linalg.svd(projected, full_matrices=False)
    basis = np.ascontiguousarray(right_vectors[:rank].T, np.float32)
    return LatentSpace(int(frequencies[_NO_TERM]), idf, basis, singular_values[:rank])


def _gram_product(texts: pa.Array, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    batches = Passages(texts).in_groups(_PASSAGES_PER_SUM)
    return sum(
        passages.transposed_times(idf, passages.times(idf, matrix))
        for passages in batches
    )


def _signed_idf(idf: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's IDF with a hash-derived sign, so that collisions in a column cancel out on average."""
    return idf.take(terms) * (
        1 - (terms & N_COLUMNS).astype(np.float32) * (2 / N_COLUMNS)
    )
