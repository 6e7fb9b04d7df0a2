"""Substring deduplication: remove passages that already occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearline.llm.batches import to_byte_strings
from wearline.llm.blocks import (
    BLOCK_BYTES,
    CorpusLookup,
    LookupRequests,
    run_corpus_lookup,
)
from wearline.llm.columns import DOC_ID, TEXT, stash_columns, restore_columns
from wearline.llm.words import Words, split_words

# The three largest primes below 2^32, each with an arbitrary base.
_MODULI_AND_BASES = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)
_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row with deduplicated `text`, plus `n_words`, `n_removed` and `removed_spans`.

    A word is removed if it is in a `window` of consecutive words that also occurs in a document
    with a smaller `doc_id`. Windows are matched against the original input, and repeats within a
    single document are kept. Spans are the maximal ranges of removed words, zero-based and
    end-exclusive. Each span is removed with its trailing whitespace; the rest of the text is
    unchanged.

    Texts shorter than the window are unchanged, and null text becomes an empty string. Rows with
    the same id are not deduplicated against each other, and null ids sort last.

    Windows are compared using three Rabin-Karp hashes: two form a 64-bit key and the third selects
    a bucket. The number of buckets grows with the corpus, so the collision probability per window
    stays below one in 10^13 regardless of corpus size.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word.")
    input_df = stash_columns(
        docs, "text", doc_id=f"coalesce({DOC_ID}, {_MAX_ID})", text=TEXT
    )
    deduped_df = run_corpus_lookup(
        input_df, _FirstOccurrenceIndex(window), ["doc_id", "text"], block_bytes
    )
    return restore_columns(deduped_df, "text", "n_words", "n_removed", "removed_spans")


def _modular_powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        next_powers = (
            powers[: count - len(powers)] * pow(base, len(powers), modulus) % modulus
        )
        powers = np.append(powers, next_powers)
    return powers[:count]


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, window: int, modulus: int, base: int
) -> np.ndarray:
    """Return `sum(values[start + i] * base ** i) % modulus` over the window at each start.

    Sliding the window adds one term and drops another, so each hash is computed from a difference
    of prefix sums.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * _modular_powers(base, len(values), modulus) % modulus,
        out=prefix_sums[1:],
    )
    inverse_powers = _modular_powers(pow(base, -1, modulus), len(values), modulus)[
        starts
    ]
    return (
        (prefix_sums[starts + window] - prefix_sums[starts])
        % modulus
        * inverse_powers
        % modulus
    )


class _FirstOccurrenceIndex(CorpusLookup):
    """Counts window occurrences and looks up the smallest `doc_id` for each repeated window."""

    request_types = {
        "key": pa.int64(),
        "occurrences": pa.int32(),
        "first_id": pa.int64(),
    }
    aggregates = {"occurrences": "sum", "first_id": "min"}
    answer_type = pa.int64()
    result_schema = (
        "text string, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start_word bigint, end_word bigint>>"
    )

    def __init__(self, window: int) -> None:
        self._window = window

    def requests(self, block: pa.RecordBatch) -> LookupRequests:
        words = split_words(block["text"])
        doc_idx, starts = words.windows(
            np.maximum(np.diff(words.bounds) - self._window + 1, 0)
        )
        high_bits, low_bits, bucket_hashes = (
            rolling_hashes(values, starts, self._window, *hash_params)
            for values, hash_params in zip(
                words.digests.view("<u4").T, _MODULI_AND_BASES
            )
        )
        keys = pa.array((high_bits << 32 | low_bits).view(np.int64)).dictionary_encode()
        key_idx = keys.indices.to_numpy()
        n_keys = len(keys.dictionary)

        first_id = np.full(n_keys, _MAX_ID)
        key_bucket_hashes = np.empty(n_keys, np.uint64)
        np.minimum.at(first_id, key_idx, block["doc_id"].to_numpy()[doc_idx])
        key_bucket_hashes[key_idx] = bucket_hashes
        columns = {
            "key": keys.dictionary,
            "occurrences": np.bincount(key_idx),
            "first_id": first_id,
        }
        return LookupRequests(
            columns, key_bucket_hashes, (words, doc_idx, starts, key_idx)
        )

    def answers(self, totals: pa.Table) -> pa.Array:
        is_repeated = pc.greater(totals["occurrences"], 1)
        return pc.if_else(is_repeated, totals["first_id"], _MAX_ID).combine_chunks()

    def results(self, block: pa.RecordBatch, context: tuple, answers: pa.Array) -> dict:
        words, doc_idx, starts, key_idx = context
        is_duplicate = answers.to_numpy()[key_idx] < block["doc_id"].to_numpy()[doc_idx]
        doc_idx = doc_idx[is_duplicate]
        starts = starts[is_duplicate]

        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self._window) | (np.diff(doc_idx) != 0)
        doc_idx, starts, ends = (
            doc_idx[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            starts[is_boundary[1:]] + self._window,
        )

        first_word = words.bounds[doc_idx]
        spans = pa.StructArray.from_arrays(
            [starts - first_word, ends - first_word], ["start_word", "end_word"]
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))
        return {
            "text": _remove_word_spans(
                block["text"], words, span_offsets, starts, ends
            ),
            "n_words": np.diff(words.bounds),
            "n_removed": np.bincount(doc_idx, ends - starts, len(block)).astype(
                np.int64
            ),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }


def _remove_word_spans(
    texts: pa.Array,
    words: Words,
    span_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Return the texts with the words in each [start, end) span removed."""
    text_bytes = to_byte_strings(texts)
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        interior_ends = ends[row_spans][ends[row_spans] < words.bounds[row + 1]]
        retained_ranges = zip(
            [0, *words.byte_starts[interior_ends]],
            [*words.byte_starts[starts[row_spans]], None],
        )
        text_bytes[row] = b"".join(
            text_bytes[row][start:stop] for start, stop in retained_ranges
        )
    return pa.array(text_bytes, pa.binary()).cast(pa.string())
