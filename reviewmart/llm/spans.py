"""Vectorised operations on byte strings stored as a single NumPy buffer with offsets."""

import numpy as np
import pyarrow as pa

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def flatten(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array of any item size into binary values at the given item offsets. Inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy short, possibly overlapping spans into a binary array."""
    max_length = int(lengths.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    return split(
        windows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_groups(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for contiguous groups of the given sizes."""
    group_idx = np.repeat(np.arange(len(group_sizes), dtype=np.int32), group_sizes)
    return (
        group_idx,
        np.arange(len(group_idx), dtype=np.int32)
        - lengths_to_offsets(group_sizes).astype(np.int32)[group_idx],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_integers(data: np.ndarray, dtype: str, beyond: int = 0) -> np.ndarray:
    """Read an integer at every byte offset, plus ``beyond`` offsets past the end. The input is zero-padded."""
    padded = np.pad(data, (0, beyond + np.dtype(dtype).itemsize))
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each non-empty span."""
    chunks = sliding_integers(data, "<u8")

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return _splitmix64_finalise(
            (chunks[positions] & _PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.astype("u8") * ODD_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_span_idx = np.flatnonzero(lengths > 8)
    if len(long_span_idx):
        n_extra_chunks = (lengths[long_span_idx] - 1) // 8
        span_idx, chunk_idx = expand_groups(n_extra_chunks)
        chunk_offsets = 8 * (chunk_idx + 1)
        span_idx = long_span_idx[span_idx]
        chunk_hashes = hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_span_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return hashes


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values
