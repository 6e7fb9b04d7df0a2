"""Byte-level BPE encoding and decoding. Each distinct word in the corpus is encoded once."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from wearline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_strings,
    map_rows,
    broadcast_to_workers,
    to_offsets_and_bytes,
)
from wearline.llm.blocks import CorpusLookup, LookupRequests, run_corpus_lookup
from wearline.llm.columns import TEXT, stash_columns, restore_columns
from wearline.llm.pretokens import build_char_class_table, split_pretokens
from wearline.llm.words import digests

_SINGLE_BYTES = {bytes([byte]): byte for byte in range(0x100)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the vocabulary from a `.tiktoken` file. A token's rank is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not ranks.keys() >= _SINGLE_BYTES.keys():
        raise ValueError(f"{path} lacks a token for some bytes.")
    return ranks


def id_type(max_id: int) -> np.dtype:
    """Return the narrowest little-endian dtype (uint16 or uint32) that fits the token ids."""
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


@cache
def unicode_classes() -> np.ndarray:
    """Return the character class of every code point, according to `tiktoken`'s regex engine."""

    def find_matching_chars(pattern: str, text: str) -> str:
        encoding = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=_SINGLE_BYTES, special_tokens={}
        )
        return encoding.decode(encoding.encode_ordinary(text))

    return build_char_class_table(find_matching_chars)


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token, merging the lowest-ranked adjacent pair first (leftmost on ties)."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Segments are indexed by start offset. An end of 0 marks one merged into its left neighbour.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = ((word[start : start + 2], start) for start in range(size - 1))
    heap = [(ranks[pair], start, start + 2) for pair, start in pairs if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := word[prev_starts[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[pair], prev_starts[start], end))
        if end < size and (pair := word[start : ends[end]]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode_words(
    words: pa.Array, encode_word: Callable[[bytes], Iterable[int]], kind: np.dtype
) -> pa.Array:
    """Return each word's token ids, serialized as an array of dtype `kind`."""
    ids, offsets = [], [0]
    for word in to_byte_strings(words):
        ids += encode_word(word)
        offsets.append(len(ids))
    return to_binary_array(np.array(offsets), np.array(ids, kind))


def reassemble(
    encoded: pa.Array, word_indices: pa.Array, bounds: np.ndarray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate token ids in word order. Return the per-text offsets and the flat id array."""
    offsets, data = to_offsets_and_bytes(encoded.take(word_indices))
    return offsets[bounds] // kind.itemsize, data.view(kind)


class _TokenIdLookup(CorpusLookup):
    request_types = {"key": pa.binary()}
    aggregates = {}
    answer_type = pa.binary()
    result_schema = "token_ids array<int>"

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], classes: np.ndarray
    ) -> None:
        self._ranks = broadcast_to_workers(spark, ranks)
        self._classes = broadcast_to_workers(spark, classes)
        self._kind = id_type(max(ranks.values()))

    def requests(self, block: pa.RecordBatch) -> LookupRequests:
        bounds, pretokens = split_pretokens(block["text"], self._classes.value)
        dict_encoded = pretokens.dictionary_encode()
        words = dict_encoded.dictionary
        word_indices = dict_encoded.indices
        return LookupRequests(
            {"key": words}, digests(words)[:, 0], (word_indices, bounds)
        )

    def answers(self, totals: pa.Table) -> pa.Array:
        encode_word = partial(merge_word, ranks=self._ranks.value)
        return encode_words(totals["key"].combine_chunks(), encode_word, self._kind)

    def results(
        self, block: pa.RecordBatch, context: tuple, responses: pa.Array
    ) -> dict:
        bounds, ids = reassemble(responses, *context, self._kind)
        return {"token_ids": pa.ListArray.from_arrays(bounds, ids.astype(np.int32))}


def encode(
    docs: DataFrame,
    ranks_path: str,
    order_by: str = "doc_id",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Replace `text` with `token_ids`, matching `tiktoken`'s `encode_ordinary`.

    Texts are split into pre-tokens (words), which are shuffled so that each distinct word is
    encoded once for the whole corpus. The ids are then joined back in the original word order.
    Adjacent rows stay together, ordered by the SQL expression `order_by`.

    Null or empty text yields no ids. Every row is fully encoded, even with a null or duplicate id.
    """
    rows = stash_columns(docs, "text", place=order_by, text=TEXT)
    lookup = _TokenIdLookup(
        docs.sparkSession, read_ranks(ranks_path), unicode_classes()
    )
    return restore_columns(
        run_corpus_lookup(rows, lookup, ["place", "text"], block_bytes), "token_ids"
    )


def build_token_table(ranks_path: str) -> pa.RecordBatch:
    """Build the `token_id` to `token_bytes` table. Its size depends only on the vocabulary."""
    ranks = read_ranks(ranks_path)
    ids = pa.array(ranks.values(), pa.int32())
    return pa.record_batch({"token_id": ids, "token_bytes": list(ranks)})


def decode(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a new binary column, `decoded`.

    Ids are exploded and joined to the broadcast token table within each batch, avoiding a shuffle.
    A null array decodes to empty bytes. A null or unknown id decodes to the bytes of U+FFFD.
    """
    token_table = broadcast_to_workers(rows.sparkSession, build_token_table(ranks_path))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        token_ids = batch["token_ids"]
        indices = pc.index_in(token_ids.flatten(), token_table.value["token_id"])
        token_bytes = (
            token_table.value["token_bytes"].take(indices).fill_null("\ufffd".encode())
        )
        offsets, data = to_offsets_and_bytes(token_bytes)
        bounds = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return {
            "token_ids": token_ids,
            "decoded": to_binary_array(offsets[bounds], data),
        }

    rows = stash_columns(rows, "token_ids", token_ids="CAST(token_ids AS array<int>)")
    return map_rows(rows, decode_batch, "token_ids array<int>, decoded binary")
