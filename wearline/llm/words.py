"""Tokenise batches of texts into words by splitting on ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wearline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_strings,
    concat_ranges,
    to_offsets_and_bytes,
)


class Words(NamedTuple):
    """A tokenised batch. Word indices are batch-wide; text `i` spans `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    byte_starts: np.ndarray
    """The byte offset of each word within its text."""
    digests: np.ndarray
    """Two 64-bit hashes of each word."""

    def windows(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and first word index, given per-text window `counts`."""
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def digests(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit XXH3 hash of each string as two 64-bit integers."""
    digest_bytes = b"".join(map(xxhash.xxh3_128_digest, to_byte_strings(strings)))
    return np.frombuffer(digest_bytes, "<u8").reshape(-1, 2)


def split_words(texts: pa.Array) -> Words:
    offsets, data = to_offsets_and_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = to_binary_array(
        lengths_to_offsets(ends - starts), data[in_word]
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(bounds))
    return Words(
        bounds, relative_starts, digests(words.dictionary).take(words.indices, axis=0)
    )
