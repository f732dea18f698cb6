"""Exact top-k inner product search using columnar branch-and-bound (de Vries et al., 2002).

Each task holds a block of candidates in columnar layout, with one row per dimension. A query's scores are accumulated
a few dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the two remaining
norms, so candidates that cannot reach the current k-th best score are pruned and the rest are compacted.

Candidates are stored once and never replicated; queries are sent to them in size-bounded batches. Each query batch
scans random candidate batches of increasing size, carrying the current k-th best score forward as a threshold. This
enables pruning from the first dimension and limits each candidate batch to a few output rows per query, regardless of
how many blocks it contains.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnflow.scale.crowding import ensure_min_parallelism
from firnflow.scale.workspace import (
    checkpoint_rows,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

BLOCK_ROWS = 8_192
DIMENSIONS_PER_STEP = 16
QUERY_BATCH_BYTES = 16 << 20

_WAVE_GROWTH = 16
_HITS = "query_id long, row long, vec_id long, score long"
_EXACT_DOUBLES = 2.0**52
_ROUNDING = 1e-12
_LONG = np.iinfo(np.int64)


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each ``embedding`` with only finite values."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    vector = F.transform(
        "embedding", lambda value: F.floor(scale * value.cast("double"))
    )
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    dimensions_per_step: int = DIMENSIONS_PER_STEP,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id. Rows with a null id,
    vector or component are dropped, and shorter vectors are zero-padded. Query rows are deduplicated, while
    duplicate candidate rows are ranked separately. Scores are exact within the range of a long and are clamped to
    that range on overflow.

    The result is empty if either input is empty. Extra columns are ignored regardless of their names.
    """
    if min(k, block_rows, dimensions_per_step) < 1:
        raise ValueError("k, block_rows and dimensions_per_step must be at least 1")
    queries, metrics = checkpoint_with_metrics(
        _filter_valid_vectors(queries).distinct(),
        n_bytes=F.sum(8 * (F.size("vector").cast("long") + 5)),
    )
    candidates, n_candidates = checkpoint_with_count(
        ensure_min_parallelism(_filter_valid_vectors(candidates))
    )
    n_batches = (metrics.get("n_bytes") or 0) // QUERY_BATCH_BYTES + 1
    search = partial(
        _search,
        k=k,
        skip_own_id=skip_own_id,
        block_rows=block_rows,
        step=dimensions_per_step,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    )

    def search_query_batch(query_batch: DataFrame) -> DataFrame:
        top_k = query_batch.sparkSession.createDataFrame(
            [], f"{_HITS}, rank int"
        ).limit(0)
        for candidate_batch in _iter_candidate_batches(
            candidates, n_candidates, block_rows
        ):
            thresholds = (
                top_k.filter(F.col("rank") == k)
                .drop("rank")
                .toDF("vec_id", "row", "last_id", "last_score")
            )
            query_table = query_batch.join(
                thresholds, ["vec_id", "row"], "left"
            ).toArrow()
            hits = top_k.drop("rank").union(
                candidate_batch.mapInArrow(partial(search, asked=query_table), _HITS)
            )
            top_k = checkpoint_rows(
                hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
        return top_k.select("query_id", "rank", "vec_id", "score")

    query_batches = (
        queries.filter(F.pmod("row", F.lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    )
    return reduce(DataFrame.union, map(search_query_batch, query_batches))


class ColumnBlock:
    """A block of candidates stored as ``columns[dimension, candidate]``, with remaining norms precomputed per step."""

    def __init__(self, columns: np.ndarray, dimensions_per_step: int) -> None:
        self._columns = columns
        self._step = dimensions_per_step
        self._remaining = self._remaining_norms(columns)
        self._longest = self._remaining[0].max()
        self.n_products = 0

    def search(
        self, query: np.ndarray, k: int, threshold: float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top k candidates, ordered by descending score and then by position.

        Candidates that score below ``threshold`` may be pruned.
        """
        columns = self._columns
        candidate_norms = self._remaining
        positions = np.arange(self._columns.shape[1])
        query_norms = self._remaining_norms(query)
        margin = _ROUNDING * query_norms[0] * self._longest
        scores = np.zeros(len(positions), columns.dtype)
        for step in range(1, len(candidate_norms)):
            scores = scores + query[: self._step] @ columns[: self._step]
            self.n_products += columns[: self._step].size
            query = query[self._step :]
            columns = columns[self._step :]
            if len(positions) <= k:
                continue
            # Fully score the current top k; their minimum is a lower bound on every score in the result.
            top_indices = np.argpartition(scores, -k)[-k:]
            threshold = max(
                threshold, (scores[top_indices] + query @ columns[:, top_indices]).min()
            )
            unpruned = np.flatnonzero(
                scores + query_norms[step] * candidate_norms[step] >= threshold - margin
            )
            if 2 * len(unpruned) <= len(positions):
                positions = positions[unpruned]
                scores = scores[unpruned]
                columns = columns.take(unpruned, axis=1)
                candidate_norms = candidate_norms.take(unpruned, axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return positions[top_k], scores[top_k]

    def _remaining_norms(self, values: np.ndarray) -> np.ndarray:
        squared_norms = np.add.reduceat(
            values.astype(float) ** 2, np.arange(0, len(values), self._step)
        )
        return np.sqrt(
            np.cumsum(
                np.concatenate([squared_norms, 0 * squared_norms[:1]])[::-1], axis=0
            )
        )[::-1]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    return rows.withColumn("row", F.xxhash64("vec_id", "vector"))


def _iter_candidate_batches(
    candidates: DataFrame, n_candidates: int, initial_size: int
) -> Iterator[DataFrame]:
    """Split the candidates into disjoint random batches of geometrically increasing size."""
    bucket = F.pmod(F.xxhash64("row"), F.lit(n_candidates + 1))
    start = 0
    stop = initial_size
    while start <= n_candidates:
        yield candidates.filter(bucket.between(start, stop - 1))
        start, stop = stop, stop * _WAVE_GROWTH


def _search(
    batches: Iterable[pa.RecordBatch],
    asked: pa.Table,
    k: int,
    skip_own_id: bool,
    block_rows: int,
    step: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top k candidates per block and query, excluding any ranked below the query's current k-th result."""
    query_states = list(
        zip(
            *(
                asked[name].to_pylist()
                for name in ("vec_id", "row", "last_id", "last_score")
            )
        )
    )
    blocks = (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )
    for block in (block.sort_by("vec_id") for block in blocks if query_states):
        ids, results = block["vec_id"].to_numpy(), []
        queries, candidates = _to_matrices(asked["vector"], block["vector"])
        column_block = ColumnBlock(np.ascontiguousarray(candidates.T), step)
        for (query_id, row_hash, kth_id, kth_score), query in zip(
            query_states, queries
        ):
            self_matches = (
                range(
                    np.searchsorted(ids, query_id),
                    np.searchsorted(ids, query_id, "right"),
                )
                if skip_own_id
                else ()
            )
            threshold = -np.inf if kth_score in (None, _LONG.min) else kth_score
            positions, scores = column_block.search(
                query, k + len(self_matches), threshold
            )
            hits = zip(
                positions.tolist(),
                (min(max(int(score), _LONG.min), _LONG.max) for score in scores),
            )
            for vec_id, score in [
                (ids.item(pos), score) for pos, score in hits if pos not in self_matches
            ][:k]:
                if kth_id is None or (-score, vec_id) <= (-kth_score, kth_id):
                    results.append((query_id, row_hash, vec_id, score))
        yield pa.record_batch(
            list(np.array(results, np.int64).reshape(-1, 4).T),
            ["query_id", "row", "vec_id", "score"],
        )


def _to_matrices(*arrays: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices of equal width, as doubles if all sums stay exact, else Python ints."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in arrays]
    width = max(length.max(initial=1) for length in lengths)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in arrays]
    for matrix, vectors, length in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(vectors).to_numpy()
    score_bound = np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in matrices])
    return [
        matrix.astype(float if score_bound < _EXACT_DOUBLES else object)
        for matrix in matrices
    ]
