"""A byte-level BPE tokenizer as a deterministic transducer that emits token counts.

The transducer composes three state machines: special token matching, pre-tokenization and BPE
merging. Each transition consumes one byte and emits the change in token count, which is negative
when the byte causes earlier tokens to merge. The state space is finite but large, so transitions
are compiled into the table on first use, as in lazy DFA regex engines.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from itertools import permutations
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

from wearline.llm.pretokens import (
    CONTRACTIONS,
    LETTER,
    OTHER,
    SPACE,
    classify_bytes,
    build_char_class_table,
)

# Each byte maps to one symbol, except UTF-8 lead bytes, which have one per character class.
_LEAD, _CLASSES = 0xC0, 4
END_OF_TEXT = _LEAD + (0x100 - _LEAD) * _CLASSES
START = 0

_QUOTE, _CUT = "quote", None
_NO_WORD = (b"", ())
_START_STATE = (b"", (None, b""), _NO_WORD)

# Most states see only a few symbols, so table rows are allocated in pages. Page 0 stays empty.
_PAGE_BITS = 4
_PAGE = 1 << _PAGE_BITS
_PAGES_PER_STATE = END_OF_TEXT // _PAGE + 1
_TRANSITION = np.dtype([("target", np.int32), ("tokens", np.int32)])
_NOT_COMPILED = -1


@cache
def _unicode_classes() -> np.ndarray:
    def filter_chars(pattern: str, text: str) -> str:
        return normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(text)

    return build_char_class_table(filter_chars)


def _byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Only non-printable bytes are remapped, to U+0100+."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    unprintable = sorted(set(range(0x100)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(0x100 + i): b for i, b in enumerate(unprintable)
    }


def compile_tokenizer(path: str) -> CountingTransducer:
    """Compile a `tokenizers` JSON file into a transducer.

    Raises `ValueError` if exact counts cannot be guaranteed for this tokenizer.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    special_tokens = [token["content"].encode() for token in added_tokens]
    if (
        any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or not all(token.isascii() for token in special_tokens)
        or any(inner in outer for inner, outer in permutations(special_tokens, 2))
    ):
        raise ValueError(
            f"The added tokens of {path} are not plain, separate ASCII strings."
        )

    alphabet = _byte_alphabet()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [tuple(bytes(map(alphabet.get, side)) for side in pair) for pair in pairs]
    vocab = {bytes([byte]) for byte in range(0x100)}
    for left, right in merges:
        if left not in vocab or right not in vocab or left + right in vocab:
            raise ValueError(
                f"The merges of {path} do not build each token once, parts first."
            )
        vocab.add(left + right)
    return CountingTransducer(merges, special_tokens, _unicode_classes())


def _pretokenize_step(state: tuple, byte: int, char_class: int) -> tuple[tuple, list]:
    """Pre-tokenize one byte and return the next state with any finalized bytes and boundaries.

    The state holds the current run's character class and the pending bytes whose pre-token depends
    on later input: the most recent whitespace character, or the prefix of a contraction.
    """
    run_class, pending = state
    current = bytes([byte])
    if 0x80 <= byte < _LEAD:
        return (
            ((run_class, pending + current), [])
            if run_class == SPACE
            else (state, [byte])
        )
    if run_class == SPACE and char_class == SPACE:
        return (SPACE, current), [*pending]
    if run_class == SPACE and pending == b" ":
        return (char_class, b""), [_CUT, *pending, byte]
    if run_class == _QUOTE and pending + current in CONTRACTIONS:
        return (None, b""), [*pending, byte, _CUT]
    if run_class == _QUOTE and any(
        word.startswith(pending + current) for word in CONTRACTIONS
    ):
        return (_QUOTE, pending + current), []

    run_class, flushed = (
        (None, [_CUT, *pending]) if run_class == SPACE else _flush_pending_bytes(state)
    )
    if char_class == run_class:
        return (run_class, b""), [*flushed, byte]
    if char_class == SPACE or current == b"'":
        return (SPACE if char_class == SPACE else _QUOTE, current), [*flushed, _CUT]
    return (char_class, b""), [*flushed, _CUT, byte]


def _flush_pending_bytes(state: tuple) -> tuple[int | None, list]:
    """Flush pending bytes as ordinary text and return the resulting run class and output."""
    run_class, pending = state
    if run_class != _QUOTE:
        return run_class, [*pending]
    return (
        (OTHER, [*pending])
        if len(pending) == 1
        else (LETTER, [pending[0], _CUT, pending[1]])
    )


class _BpeMerger:
    """Applies BPE merges to a pre-token incrementally, one byte at a time.

    A string's tokenization is the tokenization of the prefix before its last token, followed by
    that token. A state therefore only needs the last token and the earlier positions where a future
    last token could still start. Each candidate position stores its distance from the current one,
    the token count before it relative to the current count, and the ranks of the merges spanning it
    whose right side matches so far.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._lefts = [left for left, _ in merges]
        self._rights = [right for _, right in merges]
        self._rank_of = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        self._ranks_after = defaultdict(list)
        for rank, (left, right) in enumerate(merges):
            self._ranks_after[left + right[:1]].append(rank)

    def _opened(self, suffix: bytes, next_byte: bytes) -> list[int]:
        """Return ranks of merges that could use a last-token suffix before it merges leftward."""
        ranks, rank_limit = [], len(self._rights)
        while suffix:
            ranks += [
                rank
                for rank in self._ranks_after.get(suffix + next_byte, ())
                if rank < rank_limit
            ]
            rank_limit = self._rank_of.get(suffix)
            suffix = b"" if rank_limit is None else self._rights[rank_limit]
        return sorted(ranks)

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        last_token, candidates = state
        lefts, rights, token = self._lefts, self._rights, bytes([byte])
        prefix_counts = {1: 0}
        spanning_ranks = {1: self._opened(last_token, token)}
        for distance, relative_count, ranks in candidates:
            prefix_counts[distance + 1] = relative_count
            spanning_ranks[distance + 1] = [
                rank for rank in ranks if rights[rank][distance] == byte
            ]

        reachable = {1}
        while matched_ranks := [
            rank for rank in spanning_ranks[len(token)] if rights[rank] == token
        ]:
            token = lefts[matched_ranks[0]] + token
            reachable.add(len(token))
        token_delta = prefix_counts[len(token)] + 1

        candidates = []
        for distance, ranks in spanning_ranks.items():
            if distance in reachable:
                pending_ranks = tuple(
                    rank for rank in ranks if len(rights[rank]) > distance
                )
                reachable.update(distance + len(lefts[rank]) for rank in pending_ranks)
                candidates.append(
                    (distance, prefix_counts[distance] - token_delta, pending_ranks)
                )
        return (token, tuple(candidates)), token_delta


class CountingTransducer:
    """The composed transducer, with integer state ids and a table for vectorized transitions."""

    def __init__(
        self,
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Sequence[bytes],
        char_classes: np.ndarray,
    ) -> None:
        self._merger = _BpeMerger(merges)
        self._specials = special_tokens
        self._classes = char_classes
        self._clear()

    def _clear(self) -> None:
        self._states, self._numbers = [_START_STATE], {_START_STATE: START}
        self._pages = np.zeros(_PAGES_PER_STATE, np.int32)
        self._table = np.full(_PAGE, _NOT_COMPILED, _TRANSITION)
        self._table_used = _PAGE

    def trim(self, max_states: int, state_id: int) -> int:
        """Reset the table if it exceeds `max_states`. Return the given state's possibly new id."""
        state = self._states[state_id]
        if len(self._states) > max_states:
            self._clear()
        return self._number(state)

    def symbols(self, data: np.ndarray) -> np.ndarray:
        """Map each byte of UTF-8 text to its input symbol."""
        symbols = data.astype(np.uint16)
        lead_idx = np.flatnonzero(data >= _LEAD)
        char_classes = classify_bytes(data, self._classes)[lead_idx]
        symbols[lead_idx] = (
            _LEAD + (symbols[lead_idx] - _LEAD) * _CLASSES + char_classes
        )
        return symbols

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its entry state; return the exit states and token counts."""
        counts = np.zeros(len(states), np.int32)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self._transitions(states, symbols)
            if (uncompiled := transitions["target"] == _NOT_COMPILED).any():
                for state, symbol in set(
                    zip(states[uncompiled].tolist(), symbols[uncompiled].tolist())
                ):
                    self._compile(state, symbol)
                transitions[uncompiled] = self._transitions(
                    states[uncompiled], symbols[uncompiled]
                )
            states = transitions["target"]
            counts += transitions["tokens"]
        return states, counts

    def _transitions(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        page_offsets = self._pages.take(
            states * _PAGES_PER_STATE + (symbols >> _PAGE_BITS)
        )
        return self._table.take(page_offsets + (symbols & (_PAGE - 1)))

    def _number(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            if len(self._states) * _PAGES_PER_STATE > len(self._pages):
                self._pages = np.append(self._pages, np.zeros_like(self._pages))
        return self._numbers[state]

    def _compile(self, state_id: int, symbol: int) -> None:
        next_state, token_delta = self._step(self._states[state_id], symbol)
        page = state_id * _PAGES_PER_STATE + symbol // _PAGE
        if not self._pages[page]:
            if self._table_used == len(self._table):
                self._table = np.append(
                    self._table, np.full_like(self._table, _NOT_COMPILED)
                )
            self._pages[page] = self._table_used
            self._table_used += _PAGE
        self._table[self._pages[page] + symbol % _PAGE] = (
            self._number(next_state),
            token_delta,
        )

    def _step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """Pass one symbol through special token matching, pre-tokenization and BPE merging."""
        special_prefix, pretoken_state, bpe_state = state
        buffer = special_prefix + bytes([symbol]) if symbol < 0x80 else special_prefix
        special_prefix = buffer if symbol < 0x80 else b""
        while special_prefix and not any(
            token.startswith(special_prefix) for token in self._specials
        ):
            special_prefix = special_prefix[1:]
        text_bytes = [
            (byte, int(self._classes[byte]))
            for byte in buffer.removesuffix(special_prefix)
        ]
        if 0x80 <= symbol < _LEAD:
            text_bytes.append((symbol, None))
        elif _LEAD <= symbol < END_OF_TEXT:
            lead_offset, char_class = divmod(symbol - _LEAD, _CLASSES)
            text_bytes.append((_LEAD + lead_offset, char_class))

        token_delta = int(special_prefix in self._specials)
        output = []
        for byte, char_class in text_bytes:
            pretoken_state, finalized = _pretokenize_step(
                pretoken_state, byte, char_class
            )
            output += finalized
        if token_delta or symbol == END_OF_TEXT:
            output += [*_flush_pending_bytes(pretoken_state)[1], _CUT]
            special_prefix, pretoken_state, _ = _START_STATE

        for byte in output:
            bpe_state, bpe_delta = (
                (_NO_WORD, 0) if byte is _CUT else self._merger.step(bpe_state, byte)
            )
            token_delta += bpe_delta
        return (special_prefix, pretoken_state, bpe_state), token_delta
