"""Word shingle sets per document, ordered by ascending frequency for prefix filtering in a similarity join."""

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.blocks import BlockStore
from reviewmart.llm.frequencies import count_keys, decode_frequencies
from reviewmart.llm.spans import (
    IS_SPACE,
    ODD_MULTIPLIER,
    expand_groups,
    flatten,
    hash_spans,
    lengths_to_offsets,
    run_start_mask,
)
from reviewmart.llm.tasks import materialize_and_clean_shuffle

_SCHEMA = (
    "row_id long, doc_id long, row_key binary, size long, n_shared long, rarity double, "
    "fingerprint binary, prefix array<long>, suffix array<long>"
)
_BYTES_PER_WORD = 6


def build_shingle_sets(
    blocks: BlockStore, words: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per document with its ``row_id``, ``doc_id``, ``row_key`` and shingle set ``size``.

    Shingles are 64-bit hashes, ordered by corpus-wide frequency. Two sets can meet the threshold only if they
    share a shingle among the first ``size - ceil(threshold * size) + 1`` of each. Shingles that occur once sort
    first and can never match, so only the other ``n_shared`` are stored: those within that prefix length as
    ``prefix``, and the rest as ``suffix``. A set with an empty prefix has no near-duplicates, so its suffix is
    left empty and its ``fingerprint`` null. Equal sets have equal fingerprints.

    ``rarity`` is the mean inverse shingle frequency. Among near-duplicates, the most representative has the lowest.
    """
    counts = count_keys(
        blocks, lambda rows: _hash_shingles(rows, words)[1], _BYTES_PER_WORD
    ).drop("repeated")
    return materialize_and_clean_shuffle(
        blocks.visit(counts, partial(_build_ordered_sets, words, threshold), _SCHEMA)
    )


def _hash_shingles(rows: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle in a block, including duplicates."""
    text, offsets = flatten(rows["text"])
    text = np.frombuffer(text.tobytes().lower(), np.uint8)
    is_space = IS_SPACE.take(text)
    is_boundary = np.append(run_start_mask(is_space), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = ~is_space[boundaries[:-1]]
    word_starts = boundaries[:-1][is_word]
    word_hashes = hash_spans(text, word_starts, np.diff(boundaries)[is_word])

    word_offsets = np.searchsorted(word_starts, offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that one shorter than the shingle size yields a single shingle without special handling.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], words - 1), 0)
    hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for shift in range(words):
        hashes *= ODD_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    row_idx, positions = expand_groups(np.maximum(n_words - words + 1, n_words > 0))
    return (
        row_idx,
        hashes[
            (word_offsets[:-1] + np.arange(len(rows)) * (words - 1))[row_idx]
            + positions
        ],
    )


def _build_ordered_sets(
    words: int, threshold: Fraction, block_id: int, rows: pa.Table, counts: pa.Table
) -> pa.Table:
    row_idx, hashes = _hash_shingles(rows, words)
    keys, inverse = np.unique(hashes, return_inverse=True)
    frequency = decode_frequencies(counts)
    shared_idx = np.flatnonzero(frequency > 1)
    sorted_idx = shared_idx[np.argsort(frequency[shared_idx], kind="stable")]
    rank = np.full(len(keys), -1)
    rank[sorted_idx] = np.arange(len(sorted_idx))
    rank = rank[inverse]

    entries = np.sort(row_idx[rank >= 0].astype(np.int64) << 32 | rank[rank >= 0])
    entries = entries[run_start_mask(entries)]
    shared_hashes = keys[sorted_idx[entries & 0xFFFFFFFF]].view(np.int64)
    n_shared = np.bincount(entries >> 32, minlength=len(rows))
    size = n_shared + np.bincount(row_idx[rank < 0], minlength=len(rows))
    inverse_freq_sum = (
        size
        - n_shared
        + np.bincount(
            entries >> 32, (1 / frequency[sorted_idx])[entries & 0xFFFFFFFF], len(rows)
        )
    )
    min_overlap = np.maximum(-(-size * threshold.numerator // threshold.denominator), 1)
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    n_suffix = np.where(n_prefix > 0, n_shared - n_prefix, 0)

    row_ids = block_id + np.arange(len(rows))
    offsets = lengths_to_offsets(n_shared)
    fingerprints = [None] * len(rows)
    for i in np.flatnonzero(n_prefix):
        content = (
            shared_hashes[offsets[i] : offsets[i + 1]]
            if size[i] == n_shared[i]
            else f"row {row_ids[i]}".encode()
        )
        fingerprints[i] = blake2b(content, digest_size=16).digest()
    shared_row_idx, positions = expand_groups(n_shared)
    prefix_len = n_prefix[shared_row_idx]
    columns = {
        "row_id": row_ids,
        "doc_id": rows["doc_id"].cast(pa.int64()),
        "row_key": rows["row_key"],
        "size": size,
        "n_shared": n_shared,
        "rarity": inverse_freq_sum / np.maximum(size, 1),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(n_prefix), shared_hashes[positions < prefix_len]
        ),
        "suffix": pa.ListArray.from_arrays(
            lengths_to_offsets(n_suffix),
            shared_hashes[(positions >= prefix_len) & (prefix_len > 0)],
        ),
    }
    return pa.table(columns)
