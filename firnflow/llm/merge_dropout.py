"""SentencePiece BPE encoding with seeded merge-dropout (Provilkov et al., 2020), and lossless decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a piece and always merges the best-ranked pair, breaking
ties from the left. With dropout, a popped candidate is skipped if a hash of the seed, document, position and piece
falls below the dropout rate. There is no RNG state, so the output for a seed is deterministic regardless of
partitioning or task retries, and each new seed samples another segmentation.

A merge never spans two characters that are not adjacent in any piece. These boundaries split the text into
independent runs, each with its own queue, and the runs in a batch are merged together in vectorised steps. Long texts
are also split into windows at these boundaries, so the memory used for merging does not grow with text length.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from firnflow.llm.batches import code_points, mix64, mix64_scalar, rebatch_by_text_size
from firnflow.llm.documents import select_texts

DROPOUT = 0.1

_SLICE_BYTES = 256 << 10
_WINDOW_CHARS = 512 << 10
_MAX_RUN_IN_STEP = 48
_SPACE_MARK = "▁"
_NO_SYMBOL, _RAW_BYTES = -1, -2
_EMPTY = np.iinfo(np.int64).max
_POSITION_BITS = 32


class PieceModel:
    """The vocabulary and merge rules of a SentencePiece BPE model with byte fallback and no normalisation.

    Other models are rejected because they cannot encode losslessly.
    """

    def __init__(self, model_path: str) -> None:
        processor = SentencePieceProcessor(model_file=model_path)
        self.size = processor.get_piece_size()
        self.adds_space = processor.normalize("a") != "a"
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.control_ids = [
            piece for piece in range(self.size) if processor.is_control(piece)
        ]
        reserved = {processor.unk_id(), *self.control_ids, *self.byte_ids.tolist()}
        ids = {
            processor.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in range(self.size)
            if piece not in reserved
        }

        surfaces = {piece: text.encode() for text, piece in ids.items()} | {
            processor.unk_id(): " ⁇ ".encode()
        }
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in range(self.size)]
        )
        scores = np.array([processor.get_score(piece) for piece in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

        characters = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self.character_ids = np.full(max(characters) + 2, _RAW_BYTES, np.int32)
        self.character_ids[list(characters)] = list(characters.values())
        splits = [(text[:i], text[i:]) for text in ids for i in range(1, len(text))]
        self.merges = {
            self.pair(ids[a], ids[b]): ids[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self.merge_pairs, self.merge_results = pd.Index(self.merges), np.array(
            [*self.merges.values(), _NO_SYMBOL]
        )
        self.joints = pd.Index(
            {
                self.pair(ids[a[-1]], ids[b[0]])
                for a, b in splits
                if a[-1] in ids and b[0] in ids
            }
        )

        probe = "  Unreasonably ﬁne\tpieces,  1234 \U0010fffd "
        if self.encode(pa.array([probe]), np.zeros(1, np.int64), 0.0).to_pylist() != [
            processor.encode(probe)
        ]:
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and without normalisation"
            )

    @staticmethod
    def pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Combine two symbol ids into a single integer lookup key."""
        return left * 0x1000193 + right

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, using its key to determine which merges are dropped."""
        prefix = " " * self.adds_space
        strings = [f"{prefix}{text}\0" if text else "\0" for text in texts.to_pylist()]
        joined = "".join(strings)
        bounds = np.cumsum([0, *map(len, strings)])
        ids, offsets, start, n_emitted = [], [[0]], 0, 0
        while start < len(joined):
            points, symbols, ends = self._window(joined, start, bounds[1:] - 1)
            positions = start + np.arange(len(points))
            rows = np.repeat(
                np.arange(len(strings)), np.diff(bounds.clip(start, positions[-1] + 1))
            )
            _SymbolMerger(
                self,
                symbols,
                keys[rows] + (positions - bounds[rows]) * self.size,
                dropout,
            ).work_through()
            window_ids, cumulative_counts = self._spelled(symbols[:-1], points)
            ids.append(window_ids)
            offsets.append(n_emitted + cumulative_counts[ends])
            start = start + len(points)
            n_emitted = n_emitted + len(window_ids)
        return pa.ListArray.from_arrays(np.concatenate(offsets), np.concatenate(ids))

    def is_joint(self, symbols: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent symbols occurs within any piece."""
        return self.joints.get_indexer(self.pair(symbols[:-1], symbols[1:])) >= 0

    def _window(
        self, joined: str, start: int, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read the next window, extending it to a boundary that no merge can span.

        Returns its code points, its symbols with a trailing sentinel, and the offsets of the text ends within it.
        """
        stop = start + _WINDOW_CHARS
        while stop < len(joined):
            is_mergeable = self.is_joint(
                self._symbols_of(code_points([joined[stop - 1 : stop + _WINDOW_CHARS]]))
            )
            if not is_mergeable.all():
                stop += int(is_mergeable.argmin())
                break
            stop += len(is_mergeable)
        points = code_points([joined[start:stop]])
        ends = ends[(start <= ends) & (ends < stop)] - start
        symbols = np.append(self._symbols_of(points), _NO_SYMBOL)
        symbols[ends] = _NO_SYMBOL
        return points, symbols, ends

    def _symbols_of(self, points: np.ndarray) -> np.ndarray:
        return self.character_ids.take(points, mode="clip").astype(np.int64)

    def _spelled(
        self, symbols: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids, with byte fallback for unknown characters, and the cumulative id count at each position."""
        is_raw = symbols == _RAW_BYTES
        n_ids = (symbols != _NO_SYMBOL).astype(np.int64)
        n_ids[is_raw] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], points[is_raw], side="right"
        )
        ids = np.repeat(symbols.astype(np.int32), n_ids)
        raw_bytes = points[is_raw].tobytes().decode("utf-32-le").encode()
        ids[ids == _RAW_BYTES] = self.byte_ids[np.frombuffer(raw_bytes, np.uint8)]
        return ids, np.cumsum(n_ids)

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A list containing a null or out-of-range id decodes to null."""
        ids = piece_ids.flatten()
        ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size)), ids, None
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(piece_ids).fill_null(0).to_numpy())
        )
        surfaces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(ids), mask=piece_ids.is_null()
        )
        joined = pc.binary_join(surfaces, b"")
        if not self.adds_space:
            return joined
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Encode each document with merge-dropout, returning one row per input row.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the pieces decode to the original text).
    Null text is treated as empty and yields no pieces. Ids may be null or duplicated; rows with the same id and text
    get the same pieces. Without dropout the output matches SentencePiece, except that a literal U+2581 is encoded as
    bytes, because SentencePiece would convert it to a space.
    Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    keyed = select_texts(docs).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    encode = partial(_encode_batches, model=model, dropout=dropout)
    return keyed.mapInArrow(
        encode, "doc_id long, piece_ids array<int>, n_pieces long, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Control pieces are omitted, and invalid UTF-8 is replaced with U+FFFD. The text is null if the list is null or
    contains a null or out-of-range id.
    """

    @F.arrow_udf("binary")
    def decode(piece_ids: pa.Array) -> pa.Array:
        return model.decode(piece_ids)

    return encoded.select(
        "doc_id", F.make_valid_utf8(decode("piece_ids").cast("string")).alias("text")
    )


def is_merge_dropped(
    position_keys: np.ndarray, pieces: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Return whether each merge is dropped. A position key is ``document key + position * vocabulary size``."""
    return mix64(position_keys + pieces) >> 11 < int(dropout * 2**53)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel, dropout: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        piece_ids = model.encode(batch["text"], batch["key"].to_numpy(), dropout)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "piece_ids": piece_ids,
                "n_pieces": piece_ids.value_lengths().cast(pa.int64()),
                "lossless": pc.equal(
                    model.decode(piece_ids), batch["text"].cast(pa.binary())
                ),
            }
        )


class _SymbolMerger:
    """Applies BPE merges in place to a linked list of symbols, tracking each one's candidate merge with the next.

    A candidate packs the piece's rank into the high bits and its position into the low bits, so the minimum
    candidate in a run is the next merge.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ) -> None:
        self._model = model
        self._symbols = symbols
        self._sites = position_keys
        self._dropout = dropout
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1) % len(symbols)
        self._next[-1] = 0
        self._pieces = np.full(len(symbols), _NO_SYMBOL)
        self._candidates = np.full(len(symbols), _EMPTY)

    def work_through(self) -> None:
        """Process merge candidates until none remain."""
        is_mergeable = self._model.is_joint(self._symbols)
        self._offer(np.flatnonzero(is_mergeable))
        runs = np.flatnonzero(
            np.diff(is_mergeable, prepend=False, append=False)
        ).reshape(-1, 2)
        is_long = runs[:, 1] - runs[:, 0] > _MAX_RUN_IN_STEP
        self._work_in_step(runs[~is_long])
        for first, last in runs[is_long]:
            _merge_long_run(
                self._model,
                self._symbols[first : last + 1],
                self._sites[first : last + 1],
                self._dropout,
            )

    def _work_in_step(self, runs: np.ndarray) -> None:
        """Process the best candidate of every run in one vectorised step, repeating until none remain."""
        while len(runs):
            best = np.minimum.reduceat(self._candidates, runs.ravel())[::2]
            has_candidate = best != _EMPTY
            runs = runs.compress(has_candidate, axis=0)
            left = best[has_candidate] & ((1 << _POSITION_BITS) - 1)
            self._candidates[left] = _EMPTY
            self._merge(
                left[
                    ~is_merge_dropped(
                        self._sites[left], self._pieces[left], self._dropout
                    )
                ]
            )

    def _merge(self, left: np.ndarray) -> None:
        right = self._next[left]
        successor = self._next[right]
        self._symbols[left], self._symbols[right] = self._pieces[left], _NO_SYMBOL
        self._candidates[right] = _EMPTY
        self._next[left], self._previous[successor] = successor, left
        self._offer(np.concatenate([self._previous[left], left]))

    def _offer(self, left: np.ndarray) -> None:
        model = self._model
        pairs = model.pair(self._symbols[left], self._symbols[self._next[left]])
        self._pieces[left] = pieces = model.merge_results[
            model.merge_pairs.get_indexer(pairs)
        ]
        self._candidates[left] = np.where(
            pieces == _NO_SYMBOL, _EMPTY, model.ranks[pieces] << _POSITION_BITS | left
        )


def _merge_long_run(
    model: PieceModel, run: np.ndarray, position_keys: np.ndarray, dropout: float
) -> None:
    """Merge one run in place using a heap, since rescanning its candidates for each merge would take quadratic time."""
    symbols = [*run.tolist(), _NO_SYMBOL]
    heap = []
    position_keys = position_keys.tolist()
    threshold = int(dropout * 2**53)
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))

    def push_candidate(left: int, right: int) -> None:
        if (
            piece := model.merges.get(model.pair(symbols[left], symbols[right]))
        ) is not None:
            heapq.heappush(
                heap,
                (model.ranks.item(piece), left, piece, symbols[left], symbols[right]),
            )

    for left in range(len(run)):
        push_candidate(left, left + 1)
    while heap:
        _, left, piece, *expected_pair = heapq.heappop(heap)
        right = next_index[left]
        if (
            expected_pair == [symbols[left], symbols[right]]
            and mix64_scalar(position_keys[left] + piece) >> 11 >= threshold
        ):
            symbols[left], symbols[right] = piece, _NO_SYMBOL
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            push_candidate(prev_index[left], left)
            push_candidate(left, next_index[left])
    run[:] = symbols[:-1]
