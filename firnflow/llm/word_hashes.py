"""Vectorised word hashing over raw text bytes, without allocating a string per word."""

import unicodedata

import numpy as np
import pyarrow as pa

from firnflow.llm.batches import code_points, concat_ranges, mix64, iter_text_chunks

_SPACE = ord(" ")
_LANE_BYTES = 8
# Half-open Unicode ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = {
    "Thai and Lao": (0x0E00, 0x0F00),
    "Myanmar": (0x1000, 0x10A0),
    "Khmer": (0x1780, 0x1800),
    "kana": (0x3040, 0x3100),
    "ideographs": (0x3400, 0xA000),
    "compatibility ideographs": (0xF900, 0xFB00),
    "rare ideographs": (0x20000, 0x40000),
}


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets that delimit each text.

    Words are lowercased runs of letters, marks and digits. In scripts without spaces, each character is a word.
    Long texts are processed in chunks, so only their hashes are materialised in full.
    """
    hash_chunks = [np.empty(0, np.uint64)]
    word_counts = np.zeros(len(texts) + 1, np.int64)
    for rows, chunk, _ in iter_text_chunks(texts):
        hashes, offsets = _hash_words_batch(chunk)
        hash_chunks.append(hashes)
        word_counts[1:][rows] += np.diff(offsets)
    return np.concatenate(hash_chunks), np.cumsum(word_counts)


def _hash_words_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = _normalize_text_bytes(b" ".join([b"", *encoded_texts, b" " * _LANE_BYTES]))
    starts, stops = (np.flatnonzero(np.diff(data != _SPACE)) + 1).reshape(-1, 2).T
    if len(boundaries := _find_unspaced_boundaries(data)):
        starts = np.union1d(starts, boundaries)
        stops = np.union1d(stops, boundaries)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])

    uint64_view = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))

    def read_lane(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (
            8 * np.maximum(start + _LANE_BYTES - stop, 0)
        ).view(np.uint64)

    hashes = read_lane(starts, stops)
    # For words longer than one 8-byte lane, hash each extra lane with its offset and add it to the word's hash.
    n_extra_lanes = (stops - starts - 1) // _LANE_BYTES
    long_words = np.flatnonzero(n_extra_lanes)
    group_starts = np.cumsum(n_extra_lanes[long_words]) - n_extra_lanes[long_words]
    word_idx = np.repeat(long_words, n_extra_lanes[long_words])
    offsets = _LANE_BYTES * (
        1
        + np.arange(len(word_idx))
        - np.repeat(group_starts, n_extra_lanes[long_words])
    )
    hashes[long_words] += np.add.reduceat(
        mix64(read_lane(starts[word_idx] + offsets, stops[word_idx]) ^ mix64(offsets)),
        group_starts,
    )
    return mix64(hashes), np.searchsorted(starts, text_starts)


def in_unspaced_script(codes: np.ndarray) -> np.ndarray:
    """Return whether each code point belongs to a script written without spaces between words."""
    return (
        np.searchsorted(
            np.ravel([*_UNSPACED_SCRIPT_RANGES.values()]), codes, side="right"
        )
        % 2
        == 1
    )


def _find_unspaced_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets within runs of letters where a character from an unspaced script starts or ends."""
    starts = np.flatnonzero(data >= 0xE0)
    byte_lengths = 3 + (data[starts] >= 0xF0)
    codes = code_points([data[concat_ranges(starts, byte_lengths)].tobytes().decode()])
    is_unspaced = in_unspaced_script(codes)
    boundaries = np.concatenate(
        [starts[is_unspaced], (starts + byte_lengths)[is_unspaced]]
    )
    return boundaries[(data[boundaries - 1] != _SPACE) & (data[boundaries] != _SPACE)]


def _normalize_text_bytes(text: bytes) -> np.ndarray:
    """Apply ``_normalize_char`` to every character of UTF-8 text, decoding only the non-ASCII bytes."""
    ascii_table = "".join(
        _normalize_char(chr(code)) for code in range(128)
    ).encode() + bytes(range(128, 256))
    data = np.frombuffer(bytearray(text.translate(ascii_table)), np.uint8)
    non_ascii_offsets = np.flatnonzero(data >= 128)
    non_ascii_text = data[non_ascii_offsets].tobytes().decode()
    normalized = non_ascii_text.translate(
        {ord(char): _normalize_char(char) for char in set(non_ascii_text)}
    )
    data[non_ascii_offsets] = np.frombuffer(normalized.encode(), np.uint8)
    return data


def _normalize_char(char: str) -> str:
    """Lowercase a word character or replace any other with spaces, always preserving the UTF-8 byte length."""
    byte_length = len(char.encode())
    if unicodedata.category(char)[0] not in "LMN":
        return " " * byte_length
    return char.lower() if len(char.lower().encode()) == byte_length else char
