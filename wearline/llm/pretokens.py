r"""Pre-tokenization for byte-level tokenizers. BPE merges never cross pre-token boundaries.

Pre-tokens are the matches of this regular expression:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from wearline.llm.batches import to_binary_array, to_offsets_and_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_UNICODE_PLANE_SIZE = 0x10000


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_char_class_table(filter_chars: Callable[[str, str], str]) -> np.ndarray:
    """Build a lookup table from code point to character class.

    `filter_chars(pattern, text)` must return the matching characters. Python, Java and tokenizer
    libraries each use a different Unicode version, so only the target tokenizer's library can
    determine what counts as a letter.
    """
    class_table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane_start in range(0, len(class_table), _UNICODE_PLANE_SIZE):
        code_points = np.arange(
            plane_start, plane_start + _UNICODE_PLANE_SIZE, dtype="<u4"
        )
        characters = code_points.tobytes().decode("utf-32-le", "ignore")
        for char_class, pattern in _CLASS_PATTERNS.items():
            class_table[_code_points(filter_chars(pattern, characters))] = char_class
    return class_table


def classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    classes = class_table[data]
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    char_idx = np.cumsum(non_ascii_bytes >= 0xC0) - 1
    classes[non_ascii_idx] = class_table[
        _code_points(non_ascii_bytes.tobytes().decode())
    ][char_idx]
    return classes


def split_pretokens(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split texts into pre-tokens, returning per-text offsets and the flat array they index."""
    offsets, data = to_offsets_and_bytes(texts)
    classes = classify_bytes(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before other text. If it is a space, it prefixes that text.
    is_last_space = (classes == SPACE) & is_start[1:] & ~is_text_boundary[1:]
    is_start[:-1] |= is_last_space & (data < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data >= 0x80))
    is_start[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True
    is_start[1:] &= ~(is_last_space & (data == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True

    pretoken_offsets = np.flatnonzero(is_start)
    return np.searchsorted(pretoken_offsets, offsets), to_binary_array(
        pretoken_offsets, data
    )
