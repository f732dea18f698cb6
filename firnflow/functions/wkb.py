"""Vectorised big-endian well-known binary (WKB) codec for points and lines that writes directly to Arrow buffers.

Vertices are lists of structs with fields ``x`` and ``y``. A point has one vertex. A null list is a null geometry.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POINT, LINE = "Point", "LineString"

# WKB type code and header size per geometry type. The header holds the byte order, type and, for lines, vertex count.
_TYPE_CODES = {POINT: 1, LINE: 2}
_HEADER_BYTES = {POINT: 5, LINE: 9}
_HEADER = np.dtype([("order", "u1"), ("type", ">u4"), ("count", ">u4")])
_VERTEX_BYTES = 16


def encode(vertices: pa.ListArray, kind: str) -> pa.BinaryArray:
    """Encode each list of vertices as a WKB geometry of type ``kind``."""
    counts = pc.list_value_length(vertices).fill_null(0).to_numpy()
    header_size = _HEADER_BYTES[kind]
    headers = np.zeros(len(counts), _HEADER)
    headers["type"], headers["count"] = _TYPE_CODES[kind], counts
    offsets = np.append(
        0, np.cumsum(header_size + _VERTEX_BYTES * counts.astype(np.int64))
    )
    header_indices = offsets[:-1, None] + np.arange(header_size)

    data = np.empty(offsets[-1], np.uint8)
    vertex_mask = np.ones(offsets[-1], bool)
    data[header_indices], vertex_mask[header_indices] = (
        headers.view(np.uint8).reshape(-1, _HEADER.itemsize)[:, :header_size],
        False,
    )
    data[vertex_mask] = (
        _extract_coordinates(vertices).astype(">f8").view(np.uint8).ravel()
    )
    binary = pa.Array.from_buffers(
        pa.large_binary(),
        len(counts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return pc.if_else(vertices.is_valid(), binary.cast(pa.binary()), None)


def decode(binary: pa.BinaryArray) -> pa.ListArray:
    """Decode points or lines written by ``encode`` into lists of vertices."""
    sizes = pc.binary_length(binary).fill_null(0).to_numpy()
    counts, header_sizes = np.divmod(sizes, _VERTEX_BYTES)
    run_lengths = np.column_stack([header_sizes, sizes - header_sizes]).ravel()
    vertex_mask = np.repeat(np.tile([False, True], len(sizes)), run_lengths)
    data = np.frombuffer(b"".join(binary.drop_null().to_pylist()), np.uint8)
    x, y = data[vertex_mask].view(">f8").astype(float).reshape(-1, 2).T
    points = pa.StructArray.from_arrays([x, y], ["x", "y"])
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), points, mask=binary.is_null()
    )


def compute_bounding_boxes(vertices: pa.ListArray) -> np.ndarray:
    """Return one row of (min x, min y, max x, max y) for each non-empty list of vertices."""
    counts = pc.list_value_length(vertices).to_numpy()
    coordinates = _extract_coordinates(vertices)
    return np.hstack(
        [
            ufunc.reduceat(coordinates, np.cumsum(counts) - counts)
            for ufunc in (np.minimum, np.maximum)
        ]
    )


def _extract_coordinates(vertices: pa.ListArray) -> np.ndarray:
    points = vertices.flatten()
    return np.column_stack(
        [pc.struct_field(points, axis).to_numpy(zero_copy_only=False) for axis in "xy"]
    )
