"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Each partition sorts its digests into runs. In every pass, `fan_in` adjacent tree nodes exchange and
merge runs, reducing each duplicate group to one entry. A single tree would send all digests to one
task, so each pass also splits the digests into `fan_in` times as many ranges. This keeps merges
about the same size, and the last pass leaves one run per range. A text has one entry per run,
regardless of how many duplicates it has.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wearline.frames import aggregate, extend
from wearline.llm.batches import (
    Batches,
    ResultColumns,
    to_byte_strings,
    map_batches,
    coalesce_batches,
)
from wearline.llm.columns import DOC_ID, TEXT, stash_columns, restore_columns
from wearline.llm.joins import attach, filter_documents
from wearline.session import checkpointed

ENTRIES_PER_MERGE = 250_000
DIGEST_BITS = 63

Keep = Literal["smallest", "largest"]

_RUNS_SCHEMA = "node bigint, digest_range bigint, entries binary"
_GROUPS_SCHEMA = "sha256 binary, keep_rank bigint, keep_row bigint, group_size bigint"
_ENTRY_FORMAT = "<qI32s?qqq"


class DigestEntry(NamedTuple):
    """A group of identical texts. Entries sort by fingerprint, then with the row to keep first."""

    digest: int
    n_bytes: int
    sha256: bytes
    has_no_id: bool
    rank: int
    row: int
    group_size: int


def mark_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 8
) -> DataFrame:
    """Flag duplicates, replacing `text` with `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they match after lowercasing A-Z; null is treated as empty. Exactly one
    row per group is `kept`: the one with the smallest or largest `doc_id`, depending on `keep`,
    with ties broken arbitrarily. A row with a null id is kept only if its whole group has null ids.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the 'smallest' or 'largest' id, and merge at least two runs."
        )
    # Bitwise NOT reverses the sort order of the ids and is its own inverse.
    rank_template = "{}" if keep == "smallest" else "~{}"
    rows = checkpointed(
        _compute_digests(
            stash_columns(docs, "text", rank=rank_template.format(DOC_ID), text=TEXT)
        )
    )
    groups_df = checkpointed(_find_duplicate_groups(rows, fan_in))

    marked_df = extend(
        attach(rows, groups_df, "sha256", spread_by="row").fillna({"group_size": 1}),
        keep_id=rank_template.format("IF(group_size = 1, rank, keep_rank)"),
        kept="group_size = 1 OR row = keep_row",
        text_sha256="lower(hex(sha256))",
    )
    return restore_columns(marked_df, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Deduplicate documents, returning the rows kept by `mark_exact_duplicates` unchanged."""
    return filter_documents(docs, lambda rows: mark_exact_duplicates(rows, keep))


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[DigestEntry]:
    """Merge sorted runs, keeping the first entry for each text and summing the group sizes.

    To guard against hash collisions, the length and an independent SHA-256 must also match.
    """
    for _, group in groupby(heapq.merge(*runs), lambda entry: entry[:3]):
        first = next(group)
        yield DigestEntry(
            *first[:-1], first[-1] + sum(duplicate[-1] for duplicate in group)
        )


def _pack_run(entries: Iterable[DigestEntry]) -> bytes:
    return b"".join(struct.pack(_ENTRY_FORMAT, *entry) for entry in entries)


def _unpack_run(packed: bytes) -> Iterator[tuple]:
    return struct.iter_unpack(_ENTRY_FORMAT, packed)


def _compute_digests(rows: DataFrame) -> DataFrame:
    columns = ResultColumns(
        rows, "rank bigint, digest bigint, n_bytes bigint, sha256 binary"
    )
    unused_bits = 64 - DIGEST_BITS

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = to_byte_strings(pc.ascii_lower(batch["text"]))
            results = {
                "rank": batch["rank"],
                "digest": [
                    xxhash.xxh3_64_intdigest(text) >> unused_bits for text in texts
                ],
                "n_bytes": [len(text) for text in texts],
                "sha256": [hashlib.sha256(text).digest() for text in texts],
            }
            yield columns.batch(batch, results)

    digests_df = map_batches(rows, hash_batches, columns.schema)
    return extend(
        digests_df, leaf="spark_partition_id()", row="monotonically_increasing_id()"
    )


def _find_duplicate_groups(rows: DataFrame, fan_in: int) -> DataFrame:
    """Return the row to keep and the group size for every group of two or more rows."""
    leaf_sizes_df = aggregate(rows, ["leaf"], size="count(*)")
    last_leaf, max_leaf_size = aggregate(
        leaf_sizes_df, [], last="max(leaf)", largest="max(size)"
    ).first()
    num_initial_ranges = (max_leaf_size or 0) // ENTRIES_PER_MERGE + 1
    num_passes = 1
    while fan_in**num_passes <= (last_leaf or 0):
        num_passes += 1

    def partition_run(
        entries: Iterable[DigestEntry], node: int, level: int
    ) -> pa.RecordBatch:
        """Split a run into the next level's digest ranges, keyed by the parent node."""
        num_ranges = num_initial_ranges * fan_in ** (level + 1)
        entries_by_range = groupby(
            entries, lambda entry: entry.digest * num_ranges >> DIGEST_BITS
        )
        runs = {range_id: _pack_run(run) for range_id, run in entries_by_range}
        parent_ids = [node // fan_in] * len(runs)
        columns = {
            "node": parent_ids,
            "digest_range": list(runs),
            "entries": list(runs.values()),
        }
        return pa.record_batch(columns)

    def sort_leaves(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches):
            records = zip(*(column.to_pylist() for column in batch.columns))
            for leaf, group in groupby(records, lambda row: row[0]):
                yield partition_run(
                    merge_runs([sorted(row[1:] for row in group)]), leaf, 0
                )

    def make_merge_fn(level: int):
        def merge(runs: pa.Table) -> pa.Table:
            return pa.table(
                partition_run(_merged(runs), runs["node"][0].as_py(), level)
            )

        return merge

    fields = [
        "digest",
        "n_bytes",
        "sha256",
        "rank IS NULL",
        "coalesce(rank, 0)",
        "row",
        "1",
    ]
    runs = map_batches(rows.selectExpr("leaf", *fields), sort_leaves, _RUNS_SCHEMA)
    for level in range(1, num_passes):
        runs = runs.groupBy("node", "digest_range").applyInArrow(
            make_merge_fn(level), _RUNS_SCHEMA
        )
    return runs.groupBy("digest_range").applyInArrow(_merge_root, _GROUPS_SCHEMA)


def _merged(runs: pa.Table) -> Iterator[DigestEntry]:
    return merge_runs(map(_unpack_run, runs["entries"].to_pylist()))


def _merge_root(runs: pa.Table) -> pa.Table:
    entries = [entry for entry in _merged(runs) if entry.group_size > 1]
    ranks = [None if entry.has_no_id else entry.rank for entry in entries]
    columns = {
        "sha256": pa.array([entry.sha256 for entry in entries], pa.binary()),
        "keep_rank": pa.array(ranks, pa.int64()),
        "keep_row": pa.array([entry.row for entry in entries], pa.int64()),
        "group_size": pa.array([entry.group_size for entry in entries], pa.int64()),
    }
    return pa.table(columns)
