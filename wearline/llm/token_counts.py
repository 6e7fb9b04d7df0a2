"""Exact token counts without tokenizing, using a prefix scan over per-chunk state maps.

Texts are split into fixed-size chunks regardless of token boundaries. The chunks are processed in
parallel, each producing a map from the transducer's entry state to its exit state and the number of
tokens emitted. These maps compose associatively, so a parallel prefix scan computes the cumulative
token count at every chunk in a logarithmic number of steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.llm.batches import (
    lengths_to_offsets,
    map_rows,
    broadcast_to_workers,
    concat_ranges,
    to_offsets_and_bytes,
)
from wearline.llm.columns import TEXT, stash_columns
from wearline.llm.transducer import (
    END_OF_TEXT,
    START,
    CountingTransducer,
    compile_tokenizer,
)

CHUNK_BYTES = 256
CHUNKS_PER_SCAN = 20_000
STATES_PER_WORKER = 250_000
_LOOK_BACK = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 1024,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace `text` with `n_bytes`, `n_tokens` and `over_limit` (`n_tokens > limit`).

    Counts match the `tokenizers` library for the byte-level BPE file at `tokenizer_path`, without
    adding special tokens. A special token already in the text counts as one token, and null or
    empty text counts as zero. Each row is counted independently and in full, so ids may be null or
    duplicated.
    """
    transducer = broadcast_to_workers(
        docs.sparkSession, compile_tokenizer(tokenizer_path)
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        offsets, data = to_offsets_and_bytes(batch["text"])
        n_tokens = count_tokens_per_text(transducer.value, offsets, data, chunk_bytes)
        return {
            "n_bytes": np.diff(offsets),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }

    result_schema = "n_bytes bigint, n_tokens bigint, over_limit boolean"
    return map_rows(stash_columns(docs, "text", text=TEXT), count_batch, result_schema)


class StateMaps(NamedTuple):
    """Exit states and token counts, with one row per chunk and one column per entry state."""

    exits: np.ndarray
    """The exit state, as a column index in the next chunk's row (a state id for the last chunk)."""
    tokens: np.ndarray


def prefix_scan(maps: StateMaps) -> StateMaps:
    """Compose each chunk's map with all preceding maps (Hillis-Steele inclusive scan)."""
    exits = maps.exits.copy()
    counts = maps.tokens.copy()
    step = 1
    while step < len(exits):
        mid_states = exits[:-step]
        counts[step:] = counts[:-step] + np.take_along_axis(
            counts[step:], mid_states, axis=1
        )
        exits[step:] = np.take_along_axis(exits[step:], mid_states, axis=1)
        step *= 2
    return StateMaps(exits, counts)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Build each chunk's state map, covering every exit state in the previous chunk's map.

    The tail of the previous chunk almost always determines the entry state. When it does not, as in
    a long run of one letter, the missing state is also evaluated speculatively on a growing number
    of subsequent chunks.
    """
    n_chunks = len(chunks)
    predicted_states, _ = transducer.run(
        np.full(n_chunks - 1, START), chunks[:-1, -_LOOK_BACK:]
    )
    entries = successors = counts = np.empty(0, np.int64)
    # Pack each (state, chunk) pair into one integer; index `n_chunks` is one past the last chunk.
    stride = n_chunks + 1
    pending = np.append(initial_state, predicted_states).astype(
        np.int64
    ) * stride + np.arange(n_chunks)
    lookahead = 1
    while len(pending):
        states, chunk_idx = np.divmod(pending, stride)
        next_states, emitted = transducer.run(states, chunks[chunk_idx])
        entries = np.append(entries, pending)
        counts = np.append(counts, emitted)
        successors = np.append(
            successors, next_states.astype(np.int64) * stride + chunk_idx + 1
        )
        missing = np.setdiff1d(successors[successors % stride < n_chunks], entries)
        candidates = concat_ranges(
            missing, np.minimum(lookahead, n_chunks - missing % stride)
        )
        pending = np.setdiff1d(candidates, entries)
        lookahead = min(lookahead * 2, n_chunks)

    states, chunk_idx = np.divmod(entries, stride)
    chunk_order = np.argsort(chunk_idx, kind="stable")
    entry_order = np.argsort(entries)
    col_idx = np.empty_like(entries)
    col_idx[chunk_order] = concat_ranges(
        np.zeros(n_chunks, np.int64), np.bincount(chunk_idx)
    )
    exits = successors // stride
    has_next = chunk_idx < n_chunks - 1
    exits[has_next] = col_idx[
        entry_order[np.searchsorted(entries, successors[has_next], sorter=entry_order)]
    ]
    maps = StateMaps(*np.zeros((2, n_chunks, col_idx.max() + 1), np.int64))
    maps.exits[chunk_idx, col_idx], maps.tokens[chunk_idx, col_idx] = exits, counts
    return maps


def count_tokens_per_text(
    transducer: CountingTransducer,
    offsets: np.ndarray,
    data: np.ndarray,
    chunk_bytes: int,
) -> np.ndarray:
    """Count the tokens in the UTF-8 `data` between each pair of consecutive offsets."""
    # Pad each text's last chunk with END_OF_TEXT. The first one resets the transducer to START.
    lengths = np.diff(offsets)
    chunk_counts = lengths // chunk_bytes + 1
    run_lengths = np.column_stack(
        [lengths, chunk_counts * chunk_bytes - lengths]
    ).ravel()
    is_text = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    symbols = np.full(len(is_text), END_OF_TEXT, np.uint16)
    symbols[is_text] = transducer.symbols(data)
    chunks = symbols.reshape(-1, chunk_bytes)

    state = START
    running_totals = [np.zeros(1, np.int64)]
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        state = transducer.trim(STATES_PER_WORKER, state)
        maps = prefix_scan(
            _build_state_maps(
                transducer, chunks[start : start + CHUNKS_PER_SCAN], state
            )
        )
        state = maps.exits[-1, 0]
        running_totals.append(running_totals[-1][-1] + maps.tokens[:, 0])
    return np.diff(np.concatenate(running_totals)[lengths_to_offsets(chunk_counts)])
