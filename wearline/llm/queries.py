"""Run each corpus operator with production settings on the full `documents` or `pages` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wearline.frames import project
from wearline.llm import bpe, warc
from wearline.llm.columns import stash_columns, restore_columns
from wearline.llm.exact_dedup import mark_exact_duplicates
from wearline.llm.html_text import extract_main_text
from wearline.llm.jaccard_join import SimilaritySettings, find_similar_groups
from wearline.llm.mixing import mix_sources, tempered_weights
from wearline.llm.quality import score_quality
from wearline.llm.scratch import new_scratch_path
from wearline.llm.substring_dedup import remove_repeated_passages
from wearline.llm.token_counts import count_tokens
from wearline.llm.token_shards import read_sequences, write_shards
from wearline.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Weight each source by the square root of its size to downsample the largest sources.
MIXING_EXPONENT = 0.5


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )


def with_round_trip_digests(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` and add `n_tokens` and SHA-256 digests of the ids and decoded bytes."""
    decoded = bpe.decode(
        stash_columns(encoded, "token_ids", token_ids="token_ids"), ranks_path
    )
    digests = {
        "n_tokens": "CAST(size(token_ids) AS bigint)",
        "ids_sha256": "sha2(btrim(to_json(token_ids), '[]'), 256)",
        "decoded_sha256": "sha2(decoded, 256)",
    }
    return restore_columns(project(decoded, "*", **digests), *digests, "token_ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than 1,024 tokens."""
    return count_tokens(
        _read_texts(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER), limit=1024
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(_pages(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similar_groups(
        _read_texts(spark, data_dir), SimilaritySettings(shingle_words=3, threshold=0.9)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a digest of the result."""
    return project(
        remove_repeated_passages(_read_texts(spark, data_dir), window=50),
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256=r"sha2(trim(regexp_replace(text, r'[\x20\x09-\x0D]+', ' ')), 256)",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, selecting the document with the largest id for each distinct text."""
    return mark_exact_duplicates(_read_texts(spark, data_dir), keep="largest")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards and read back every sequence."""
    output_dir = new_scratch_path(spark, "token-shards")
    write_shards(
        _read_texts(spark, data_dir),
        output_dir,
        get_tokenizer_path(TRAINING_VOCABULARY),
    )
    return read_sequences(spark, output_dir)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and bytes."""
    ranks_path = get_tokenizer_path(TRAINING_VOCABULARY)
    encoded = bpe.encode(_read_texts(spark, data_dir), ranks_path)
    return with_round_trip_digests(encoded, ranks_path).drop("token_ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalize them and read the records back via the index."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(_pages(spark, data_dir), f"{output_dir}/whole")
    report = warc.normalise(spark, f"{output_dir}/whole", f"{output_dir}/indexed")
    if failure := report.filter("error IS NOT NULL").first():
        raise OSError(f"{failure.source} is damaged: {failure.error}")
    records = warc.read_archives(spark, f"{output_dir}/indexed")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's counts, distances from its language's reference and quality flags."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return score_quality(docs).drop("text", "lang")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled mixture the size of the corpus, with rebalanced source proportions."""
    return mix_sources(
        read_documents(spark, data_dir), tempered_weights(MIXING_EXPONENT)
    )
