"""Vectorized 64-bit hashing of words and n-grams for batches of texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


def build_byte_mask(characters: str) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NON_ASCII_BYTES = np.arange(256) >= 128
_SPACE = ord(" ")
_WORD_BYTES = build_byte_mask(string.ascii_letters + string.digits) | NON_ASCII_BYTES
_PUNCTUATION_TO_SPACE = np.where(_WORD_BYTES, np.arange(256), _SPACE).astype(np.uint8)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


class ByteRuns(NamedTuple):
    """Contiguous byte ranges. The runs of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def find_runs(texts: RaggedArray, mask: np.ndarray) -> ByteRuns:
    """Find the maximal runs of bytes where `mask` is true, splitting at text boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_indices = np.flatnonzero(mask[boundaries[:-1]])
    starts = boundaries[run_indices]
    return ByteRuns(
        starts,
        boundaries[run_indices + 1] - starts,
        np.searchsorted(starts, texts.offsets),
    )


def hash_runs(texts: RaggedArray, runs: ByteRuns) -> RaggedArray:
    """Hash the full contents of each run and return the hashes grouped by text."""
    n_chunks = (runs.lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, n_chunks)
    remaining_bytes = (np.repeat(runs.lengths, n_chunks) - chunk_offsets).view(
        np.uint64
    )
    chunks = sliding_uint64_windows(texts.values)[
        np.repeat(runs.starts, n_chunks) + chunk_offsets
    ]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_GAMMA)),
        ]
    )
    return RaggedArray(np.diff(prefix_sums[lengths_to_offsets(n_chunks)]), runs.offsets)


def normalize_texts(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return each text as lowercase bytes, replacing everything except letters, marks and digits with spaces."""
    lowercased = RaggedArray.of_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    return RaggedArray(_PUNCTUATION_TO_SPACE[lowercased.values], lowercased.offsets)


def hash_words(normalized_texts: RaggedArray) -> RaggedArray:
    """Split the output of `normalize_texts` on spaces and hash each word."""
    return hash_runs(
        normalized_texts, find_runs(normalized_texts, normalized_texts.values != _SPACE)
    )


def hash_ngrams(word_hashes: RaggedArray, positions: Sequence[int]) -> RaggedArray:
    """Hash the n-grams defined by relative word `positions`: (0, 1) gives bigrams and (0, 2) gives skip-grams."""
    ngram_counts = np.maximum(word_hashes.lengths - positions[-1], 0)
    n_starts = max(len(word_hashes.values) - positions[-1], 0)
    combined = np.zeros(n_starts, np.uint64)
    for position in positions:
        combined = (
            combined * GOLDEN_GAMMA + word_hashes.values[position : position + n_starts]
        )
    return RaggedArray(
        mix64(combined[concat_ranges(word_hashes.offsets[:-1], ngram_counts)]),
        lengths_to_offsets(ngram_counts),
    )
