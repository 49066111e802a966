"""NumPy and Arrow steps that several operators take inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Column = pa.Array | pa.ChunkedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these sizes begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its size."""
    is_bound = np.empty(len(values) + 1, bool)
    is_bound[0] = is_bound[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_bound[1:-1])
    bounds = is_bound.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to ``size - 1``, the smallest node that the links connect it with."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := root[root], root):
            root = above
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return root


def whole(column: Column) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_binary_array(texts: Column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets that divide them."""
    texts = whole(texts).cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``. The bytes aren't copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(column: Column) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of non-null lists end to end, and the offsets that divide them."""
    column = whole(column)
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().to_numpy()
    )


def build_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``items_of``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_matrix(vectors: Column) -> np.ndarray:
    """One or more vectors of one length, as the rows of a matrix of doubles."""
    items, offsets = flatten_list_array(vectors)
    return items.astype(np.float64, copy=False).reshape(len(vectors), offsets[1])


def iter_chunk_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Divide rows into stretches ``(first, stop)`` of at most ``size`` in offsets. A larger row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1, first + 1
        )
        yield first, stop
        first = stop
