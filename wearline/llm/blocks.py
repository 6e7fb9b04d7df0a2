"""Corpus-wide lookups for words or windows without shuffling one row per occurrence.

A corpus has hundreds of times more words than documents, and a Spark row is several times larger
than the word it holds. Documents are therefore shuffled once, in compressed blocks, and only each
block's distinct keys are sent for aggregation, packed into one row per block and bucket:

    blocks --distinct keys--> shuffle by key --aggregate, respond--> shuffle by block --> results

Even a hot key that makes up a third of the corpus costs only one entry per block. No task holds
more than one block or one bucket's distinct keys, and there are as many buckets as blocks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, octet_length
from pyspark.sql.types import StructType

from wearline.llm.batches import (
    Batches,
    ResultColumns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    coalesce_batches,
    to_offsets_and_bytes,
    find_run_offsets,
)

BLOCK_BYTES = 4 << 20
_AGGREGATION_BATCH_BYTES = 16 << 20


def pack_blocks(
    df: DataFrame,
    sort_cols: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda block: block,
    compression_level: int = 3,
) -> DataFrame:
    """Pack rows into compressed blocks, repartitioned by the block id column `block`.

    Every branch of the query plan reuses this shuffle. Each partition is sorted by `sort_cols`
    first, so a task retried after executor loss produces the same blocks.
    """

    def serialize_blocks(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            map(convert, coalesce_batches(batches, block_bytes)), first_id
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write_batch(block)
            content = zstandard.compress(sink.getvalue(), compression_level)
            yield pa.record_batch({"block": [block_id], "content": [content]})

    sorted_df = df.sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_df, serialize_blocks, "block bigint, content binary"
    ).repartition("block")


def unpack_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the id and decompressed rows of each block."""
    for batch in batches:
        for block_id, content in zip(batch["block"], batch["content"]):
            reader = pa.ipc.open_stream(zstandard.decompress(content.as_buffer()))
            yield block_id.as_py(), reader.read_next_batch()


def join_blocks(
    blocks_df: DataFrame,
    other_df: DataFrame,
    combine: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup with `other_df` on block id and apply `combine`, without reshuffling the blocks."""

    def combine_group(block: pa.Table, matching_rows: pa.Table) -> pa.Table:
        ((_, rows),) = unpack_blocks(block.to_batches())
        return pa.Table.from_batches([combine(rows, matching_rows)])

    return (
        blocks_df.groupBy("block")
        .cogroup(other_df.groupBy("block"))
        .applyInArrow(combine_group, schema)
    )


class LookupRequests(NamedTuple):
    """The lookup requests for one block."""

    columns: Mapping[str, np.ndarray | pa.Array]
    """The block's distinct keys in `key`, plus its partial aggregates for each key."""
    route: np.ndarray
    """A hash per key that selects its bucket. Keys are only aggregated within a bucket."""
    context: Any
    """Any state needed to build the block's results from the responses."""


class CorpusLookup(ABC):
    """An operator that looks up corpus-wide values for the keys it extracts from `text`."""

    request_types: Mapping[str, pa.DataType]
    aggregates: Mapping[str, str]
    answer_type: pa.DataType
    result_schema: str

    @abstractmethod
    def requests(self, block: pa.RecordBatch) -> LookupRequests:
        """Build a block's requests. Called twice per block, which is cheaper than caching them."""

    @abstractmethod
    def answers(self, totals: pa.Table) -> pa.Array:
        """Return one response per distinct key in the corpus, given its aggregated values."""

    @abstractmethod
    def results(
        self, block: pa.RecordBatch, context: Any, responses: pa.Array
    ) -> Mapping[str, Any]:
        """Build a block's result columns from the responses, given in request order."""


def run_corpus_lookup(
    df: DataFrame, lookup: CorpusLookup, sort_cols: Sequence[str], block_bytes: int
) -> DataFrame:
    """Return each row's passthrough columns, followed by its lookup results."""
    text_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = text_bytes // block_bytes + 1
    columns = ResultColumns(df, lookup.result_schema)

    def sort_by_bucket(requests: LookupRequests) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids = (requests.route % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        sort_indices = np.argsort(bucket_ids, kind="stable")
        return sort_indices, bucket_ids[sort_indices]

    def build_requests(batches: Batches) -> Batches:
        for block_id, block in unpack_blocks(batches):
            requests = lookup.requests(block)
            sort_indices, bucket_ids = sort_by_bucket(requests)
            bounds = find_run_offsets(bucket_ids)
            routing_cols = {
                "bucket": bucket_ids[bounds[:-1]].astype(np.int64),
                "block": np.full(len(bounds) - 1, block_id),
            }
            packed = {
                name: _pack(
                    pa.array(requests.columns[name], dtype).take(sort_indices), bounds
                )
                for name, dtype in lookup.request_types.items()
            }
            yield pa.record_batch(routing_cols | packed)

    def build_results(
        block: pa.RecordBatch, response_packets: pa.Table
    ) -> pa.RecordBatch:
        requests = lookup.requests(block)
        packed = response_packets.sort_by("bucket")["answer"].combine_chunks()
        responses, _ = _unpack(packed, lookup.answer_type)
        if len(responses) != len(requests.route):
            raise RuntimeError("The input changed while it was being read.")
        responses = responses.take(pc.inverse_permutation(sort_by_bucket(requests)[0]))
        return columns.batch(block, lookup.results(block, requests.context, responses))

    blocks_df = pack_blocks(df, sort_cols, block_bytes)
    packets_df = map_batches(
        blocks_df, build_requests, _packet_schema(lookup.request_types)
    )
    return join_blocks(
        blocks_df, _compute_responses(packets_df, lookup), build_results, columns.schema
    )


def _compute_responses(packets_df: DataFrame, lookup: CorpusLookup) -> DataFrame:
    """Stream each bucket's packets twice: first to aggregate them, then to build the responses.

    Packets are duplicated after the shuffle, and Spark's sorter handles buffering and spilling.
    """

    def build_responses(batches: Batches) -> Batches:
        passes = _split_passes(batches)
        for first_pass in passes:
            totals = _aggregate_packets(first_pass, lookup)
            keys = totals["key"].combine_chunks()
            responses = lookup.answers(totals)
            for batch in next(passes):
                requested_keys, bounds = _unpack(
                    batch["key"], lookup.request_types["key"]
                )
                packed = _pack(
                    responses.take(pc.index_in(requested_keys, keys)), bounds
                )
                yield batch.select(["bucket", "block"]).append_column("answer", packed)

    pass_id = explode(array(col("bucket") * 2, col("bucket") * 2 + 1))
    two_pass_df = (
        packets_df.repartition("bucket")
        .withColumn("sweep", pass_id)
        .sortWithinPartitions("sweep")
    )
    return map_batches(
        two_pass_df, build_responses, _packet_schema({"answer": lookup.answer_type})
    )


def _split_passes(batches: Batches) -> Iterator[Batches]:
    chunks = (
        (batch["sweep"][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["sweep"].to_numpy()))
    )
    for _, group in groupby(chunks, itemgetter(0)):
        yield coalesce_batches((chunk for _, chunk in group), _AGGREGATION_BATCH_BYTES)


def _aggregate_packets(packets: Batches, lookup: CorpusLookup) -> pa.Table:
    totals = []
    renames = {
        f"{name}_{agg_func}": name for name, agg_func in lookup.aggregates.items()
    }
    for batch in packets:
        requests = {
            name: _unpack(batch[name], dtype)[0]
            for name, dtype in lookup.request_types.items()
        }
        combined = pa.concat_tables(
            [*totals, pa.table(requests)], promote_options="permissive"
        )
        groups = combined.group_by("key", use_threads=False)
        totals = [
            groups.aggregate(list(lookup.aggregates.items())).rename_columns(renames)
        ]
    return totals[0]


def _packet_schema(types: Mapping[str, pa.DataType]) -> str:
    varlen_type = "struct<data binary, lengths binary>"
    fields = [
        f"{n} {varlen_type if dtype == pa.binary() else 'binary'}"
        for n, dtype in types.items()
    ]
    return ", ".join(["bucket bigint", "block bigint", *fields])


def _pack(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `bounds` into a single value."""
    if values.type != pa.binary():
        return to_binary_array(bounds, values.to_numpy())
    offsets, data = to_offsets_and_bytes(values)
    lengths = to_binary_array(bounds, np.diff(offsets).astype(np.int32))
    fields = [to_binary_array(offsets[bounds], data), lengths]
    return pa.StructArray.from_arrays(fields, ["data", "lengths"])


def _unpack(packed: pa.Array, dtype: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """Invert `_pack`, returning the original values and bounds."""
    if dtype != pa.binary():
        offsets, data = to_offsets_and_bytes(packed)
        return pa.array(data.view(f"<i{dtype.byte_width}")), offsets // dtype.byte_width
    lengths, bounds = _unpack(packed.field("lengths"), pa.int32())
    _, data = to_offsets_and_bytes(packed.field("data"))
    return to_binary_array(lengths_to_offsets(lengths.to_numpy()), data), bounds
