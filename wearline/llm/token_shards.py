"""Binary shards of token ids, pre-shuffled into training order.

Documents, each followed by an end token, are concatenated into one stream and split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and each range of slots is
stored as one file of raw little-endian ids. A trainer reads the files sequentially and can compute
its resume position directly:

    shard = slot // sequences_per_shard        byte offset = slot % sequences_per_shard * stride
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from wearline.frames import aggregate, extend, project
from wearline.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    broadcast_to_workers,
    concat_ranges,
    find_run_offsets,
)
from wearline.llm.blocks import join_blocks, unpack_blocks, pack_blocks
from wearline.llm.bpe import (
    encode_words,
    id_type,
    read_ranks,
    reassemble,
    unicode_classes,
)
from wearline.llm.columns import DOC_ID, TEXT
from wearline.llm.feistel import FeistelPermutation
from wearline.llm.pretokens import split_pretokens
from wearline.llm.task_files import (
    qualify_path,
    create_output_folder,
    open_file,
    publish_file,
)

MANIFEST = "manifest.json"
CHECKSUMS = "checksums"

_TOKENS_PER_READ = 1 << 20
_PIECES_SCHEMA = "shard bigint, targets array<bigint>, lengths array<bigint>, ids binary, total bigint"


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a folder of shards."""

    sequence_length: int
    sequences_per_shard: int
    key: int
    id_type: str
    end_token: int
    n_tokens: int
    """Total token count, including end tokens but excluding the padding in the last sequence."""

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    folder: str,
    ranks_path: str,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
) -> Manifest:
    """Tokenize documents with a `.tiktoken` vocabulary and write them as shards to a new `folder`.

    The end token is the first id after the vocabulary. Documents are ordered by a keyed hash of
    their `identity` columns, so the output depends only on the rows and the key, not on
    partitioning or retries. The manifest is written last and serves as the success marker.

    No tokens are dropped: long texts span multiple sequences, and the last sequence is padded with
    end tokens. Null or empty text produces a single end token. Every row is written, even if its id
    is null or duplicated. Empty input produces a manifest and no shards.
    """
    if sequence_length < 1 or sequences_per_shard < 1:
        raise ValueError("Sequences and shards must not be empty.")
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    folder, end_token = create_output_folder(spark, folder), max(ranks.values()) + 1
    dtype = id_type(end_token)
    layout = Manifest(
        sequence_length, sequences_per_shard, key, dtype.str, end_token, n_tokens=0
    )

    sort_key = xxhash64(lit(str(key)), *identity).alias("place")
    input_df = docs.select(
        sort_key, expr(DOC_ID).alias("doc_id"), expr(TEXT).alias("text")
    )
    blocks = _encode_blocks(input_df, ranks, layout)
    segments_df = join_blocks(
        blocks,
        _compute_stream_offsets(blocks),
        lambda *args: _split_at_sequence_boundaries(*args, layout),
        _PIECES_SCHEMA,
    )

    def write_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _write_shard(batches, folder, layout)

    # Slots are contiguous, so they can be range-partitioned evenly without sampling.
    checksum_schema = "shard bigint, n_tokens bigint, sha256 string"
    segments_df.groupBy("shard").applyInArrow(
        write_group, checksum_schema
    ).write.parquet(f"{folder}/{CHECKSUMS}")
    checksums_df = spark.read.schema(checksum_schema).parquet(f"{folder}/{CHECKSUMS}")
    manifest = replace(
        layout, n_tokens=checksums_df.agg(F.sum("n_tokens")).first()[0] or 0
    )
    with publish_file(f"{folder}/{MANIFEST}") as sink:
        sink.write(json.dumps(asdict(manifest), indent=2).encode())
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    with open_file(qualify_path(spark, f"{folder}/{MANIFEST}")) as source:
        return Manifest(**json.loads(source.read()))


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read the sequences starting at `first_slot`, without scanning earlier slots.

    Each row has `slot`, `shard`, `byte_offset`, `sequence` (its index in the stream), `n_tokens`
    (excluding padding) and `token_ids` (including padding).
    """
    folder, manifest = qualify_path(spark, folder), read_manifest(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from _read_shard(folder, manifest, shard, first_slot)

    shards = range(
        max(first_slot, 0) // manifest.sequences_per_shard, manifest.n_shards
    )
    schema = (
        "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, "
        "token_ids array<int>"
    )
    return map_batches(
        spark.range(shards.start, shards.stop, 1, len(shards) or 1), read_shards, schema
    )


def _encode_blocks(
    df: DataFrame, ranks: dict[bytes, int], layout: Manifest
) -> DataFrame:
    """Tokenize documents into blocks. Each encodes its own distinct words to avoid a shuffle."""
    spark = df.sparkSession
    dtype = np.dtype(layout.id_type)
    word_encoding = tiktoken.Encoding(
        "whole-words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    encoding = broadcast_to_workers(spark, word_encoding)
    char_classes = broadcast_to_workers(spark, unicode_classes())

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        doc_offsets, pretokens = split_pretokens(block["text"], char_classes.value)
        words = pretokens.dictionary_encode()
        encode_word = encoding.value.encode_ordinary
        encoded = encode_words(
            words.dictionary, lambda word: encode_word(word.decode()), dtype
        )
        doc_offsets, ids = reassemble(encoded, words.indices, doc_offsets, dtype)
        terminated_ids = np.insert(ids, doc_offsets[1:], layout.end_token)
        ids_per_doc = pa.ListArray.from_arrays(
            doc_offsets + np.arange(len(doc_offsets)), terminated_ids
        )
        return block.drop_columns("text").append_column("ids", ids_per_doc)

    return pack_blocks(
        df, ["place", "doc_id", "text"], convert=encode_block, compression_level=6
    )


def _compute_stream_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the stream offset of each (`block`, `row`) and the stream's `total` length."""

    def get_doc_lengths(batches: Batches) -> Batches:
        for block_id, block in unpack_blocks(batches):
            columns = {
                "block": np.full(len(block), block_id),
                "row": np.arange(len(block)),
                "place": block["place"],
                "doc_id": block["doc_id"],
                "length": block["ids"].value_lengths(),
            }
            yield pa.record_batch(columns)

    schema = "block bigint, row bigint, place bigint, doc_id bigint, length int"
    # Two-level prefix sum. The global window has at most 2^16 rows regardless of corpus size.
    lengths_df = extend(
        map_batches(blocks, get_doc_lengths, schema), stretch="shiftright(place, 48)"
    )
    bucket_offsets_df = project(
        aggregate(lengths_df, ["stretch"], tokens="sum(length)"),
        "stretch",
        before="sum(tokens) OVER (ORDER BY stretch) - tokens",
        total="sum(tokens) OVER ()",
    )
    window_spec = "PARTITION BY stretch ORDER BY place, doc_id, block, row ROWS UNBOUNDED PRECEDING"
    start_expr = f"before + sum(length) OVER ({window_spec}) - length"
    return project(
        lengths_df.join(bucket_offsets_df, "stretch"),
        "block",
        "row",
        "total",
        start=start_expr,
    )


def _split_at_sequence_boundaries(
    block: pa.RecordBatch, stream_offsets: pa.Table, layout: Manifest
) -> pa.RecordBatch:
    """Split a block's documents at sequence boundaries and return one row per target shard."""
    manifest = replace(layout, n_tokens=stream_offsets["total"][0].as_py())
    seq_len = manifest.sequence_length
    doc_offsets = block["ids"].offsets.to_numpy()
    doc_starts = stream_offsets.sort_by("row")["start"].to_numpy()
    doc_ends = doc_starts + np.diff(doc_offsets)

    segment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
    doc_idx = np.repeat(np.arange(len(block)), segment_counts)
    seq_idx = concat_ranges(doc_starts // seq_len, segment_counts)
    slots = manifest.permutation.forward(seq_idx)
    slot_order = np.argsort(slots)
    doc_idx = doc_idx[slot_order]
    seq_idx = seq_idx[slot_order]
    shards, shard_rows = np.divmod(slots[slot_order], manifest.sequences_per_shard)
    segment_starts = np.maximum(doc_starts[doc_idx], seq_idx * seq_len)
    lengths = np.minimum(doc_ends[doc_idx], (seq_idx + 1) * seq_len) - segment_starts

    ids = block["ids"].values.to_numpy()[
        concat_ranges(
            doc_offsets[doc_idx] + segment_starts - doc_starts[doc_idx], lengths
        )
    ]
    shard_offsets = find_run_offsets(shards)
    id_ranges = pairwise(lengths_to_offsets(lengths)[shard_offsets])
    columns = {
        "shard": shards[shard_offsets[:-1]],
        "targets": pa.ListArray.from_arrays(
            shard_offsets, shard_rows * seq_len + segment_starts % seq_len
        ),
        "lengths": pa.ListArray.from_arrays(shard_offsets, lengths),
        "ids": [
            zstandard.compress(ids[start:stop].tobytes()) for start, stop in id_ranges
        ],
        "total": np.full(len(shard_offsets) - 1, manifest.n_tokens),
    }
    return pa.record_batch(columns)


def _write_shard(batches: Batches, folder: str, layout: Manifest) -> pa.RecordBatch:
    ids, n_tokens = None, 0
    for segments in (row for batch in batches for row in batch.to_pylist()):
        if ids is None:
            shard = segments["shard"]
            slots = replace(layout, n_tokens=segments["total"]).slots(shard)
            ids = np.full(
                len(slots) * layout.sequence_length, layout.end_token, layout.id_type
            )
        pending_ids = np.frombuffer(
            zstandard.decompress(segments["ids"]), layout.id_type
        )
        n_tokens += len(pending_ids)
        for offset, length in zip(segments["targets"], segments["lengths"]):
            ids[offset : offset + length], pending_ids = (
                pending_ids[:length],
                pending_ids[length:],
            )
    with publish_file(shard_path(folder, shard)) as sink:
        sink.write(ids)
    digest = hashlib.sha256(ids).hexdigest()
    return pa.record_batch(
        {"shard": [shard], "n_tokens": [n_tokens], "sha256": [digest]}
    )


def _read_shard(
    folder: str, manifest: Manifest, shard: int, first_slot: int
) -> Batches:
    seq_len = manifest.sequence_length
    shard_slots = manifest.slots(shard)
    batch_size = max(_TOKENS_PER_READ // seq_len, 1)
    with open_file(shard_path(folder, shard)) as source:
        for batch_start in range(
            max(first_slot, shard_slots.start), shard_slots.stop, batch_size
        ):
            slots = np.arange(
                batch_start, min(batch_start + batch_size, shard_slots.stop)
            )
            offsets = (slots - shard_slots.start) * manifest.stride
            content = source.read_at(len(slots) * manifest.stride, offsets[0])
            ids = np.frombuffer(content, manifest.id_type, len(slots) * seq_len).astype(
                np.int32
            )
            seq_idx = manifest.permutation.inverse(slots)
            columns = {
                "slot": slots,
                "shard": np.full(len(slots), shard),
                "byte_offset": offsets,
                "sequence": seq_idx,
                "n_tokens": np.minimum(manifest.n_tokens - seq_idx * seq_len, seq_len),
                "token_ids": pa.ListArray.from_arrays(
                    np.arange(len(slots) + 1) * seq_len, ids
                ),
            }
            yield pa.record_batch(columns)
