import hashlib

import numpy as np
import pytest

from tests.llm import corpora
from wearline.llm.feistel import FeistelPermutation
from wearline.llm.token_shards import (
    CHECKSUMS,
    read_manifest,
    read_sequences,
    write_shards,
)

ROWS = [
    *enumerate(corpora.EDGE_CASE_TEXTS),
    *((doc_id, corpora.generate_prose(doc_id, doc_id)) for doc_id in range(20, 80)),
    *[(90, "repeated row")] * 2,
    (None, "no id"),
    (91, corpora.generate_prose(1, 20_000)),
]
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 150, "key": 7}


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def written(spark, ranks_path, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("token shards")
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, ROWS))
    return shard_dir, write_shards(docs, str(shard_dir), ranks_path, **LAYOUT)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=3)
    slots = permutation.forward(range(size))
    assert sorted(slots) == list(range(size)) == permutation.inverse(slots).tolist()


def test_permutation_is_pseudorandom_per_key_and_supports_large_domains():
    indices = np.arange(10_000)
    first, second = (FeistelPermutation(10_000, key).forward(indices) for key in (1, 2))
    for other in (indices, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.04
    large_permutation = FeistelPermutation(10**15, key=1)
    assert (
        large_permutation.inverse(large_permutation.forward(indices)) == indices
    ).all()
    with pytest.raises(ValueError):
        large_permutation.forward([10**15])


def test_shards_contain_each_complete_document_exactly_once(written):
    shard_dir, manifest = written
    shards = read_shard_bytes(shard_dir)
    assert {len(shard) for shard in shards[:-1]} == {150 * manifest.stride}
    sequences_by_slot = np.frombuffer(b"".join(shards), manifest.id_type).reshape(
        -1, 64
    )
    tokens = sequences_by_slot[
        manifest.permutation.forward(range(len(sequences_by_slot)))
    ].ravel()
    assert (tokens[manifest.n_tokens :] == manifest.end_token).all()
    end_offsets = np.flatnonzero(tokens[: manifest.n_tokens] == manifest.end_token) + 1
    actual = [
        token_ids[:-1].tolist() for token_ids in np.split(tokens, end_offsets)[:-1]
    ]
    encode = corpora.library_encoding().encode_ordinary
    assert sorted(actual) == sorted(encode(text or "") for _, text in ROWS)


def test_manifest_and_checksums_match_written_shards(spark, written):
    shard_dir, manifest = written
    assert read_manifest(spark, str(shard_dir)) == manifest
    checksum_rows = (
        spark.read.parquet(str(shard_dir / CHECKSUMS)).orderBy("shard").collect()
    )
    digests = [
        hashlib.sha256(shard).hexdigest() for shard in read_shard_bytes(shard_dir)
    ]
    assert [row.sha256 for row in checksum_rows] == digests


def test_shards_are_independent_of_row_order_and_partitioning(
    spark, ranks_path, written, tmp_path
):
    write_shards(
        corpora.make_documents_df(spark, ROWS[::-1], 7),
        str(tmp_path),
        ranks_path,
        **LAYOUT,
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_read_sequences_resumes_mid_shard(spark, written):
    shard_dir, manifest = written
    rows = read_sequences(spark, str(shard_dir), first_slot=170).collect()
    shards = read_shard_bytes(shard_dir)
    assert [row.slot for row in rows] == list(range(170, manifest.n_sequences))
    for row in rows:
        stored_ids = np.frombuffer(
            shards[row.shard], manifest.id_type, 64, row.byte_offset
        )
        assert row.token_ids == stored_ids.tolist()
        assert row.n_tokens == min(manifest.n_tokens - 64 * row.sequence, 64)
    assert read_sequences(spark, str(shard_dir), first_slot=10**9).isEmpty()


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, ranks_path, tmp_path
):
    empty_df = corpora.make_documents_df(spark, [])
    assert write_shards(empty_df, str(tmp_path), ranks_path).n_shards == 0
    assert read_sequences(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_shards(empty_df, str(tmp_path), ranks_path)
