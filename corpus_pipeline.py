"""Pipeline that turns raw documents into a cleaned, mixed and tokenised training corpus.

Each stage is a function of `(spark, docs, sf_dir)`. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.llm import bpe, queries
from wearline.llm.columns import stash_columns, restore_columns
from wearline.llm.exact_dedup import drop_exact_duplicates
from wearline.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from wearline.llm.mixing import mix_sources, tempered_weights
from wearline.llm.quality import drop_low_quality
from wearline.llm.scratch import scratch_scope, materialize_to_parquet
from wearline.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows with no words or a null id are kept."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to rebalance sources, including the null source. Copies keep their id."""
    stashed_df = stash_columns(
        docs, "text", doc_id="doc_id", source="source", text="text"
    )
    mixed_df = restore_columns(
        mix_sources(stashed_df, tempered_weights(queries.MIXING_EXPONENT)), "text"
    )
    return mixed_df.to(docs.schema)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids, adding digests of the ids and the decoded text.

    The ids are read back from Parquet before decoding, so the digests also verify the stored data.
    """
    ranks_path = queries.get_tokenizer_path(queries.TRAINING_VOCABULARY)
    # Each file stores its rows in mixture order, so this ordering is stable across reads.
    encoded_df = bpe.encode(docs, ranks_path, order_by="monotonically_increasing_id()")
    return queries.with_round_trip_digests(
        materialize_to_parquet(encoded_df, "token-ids"), ranks_path
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on `documents` in order, each reading the previous stage's Parquet output.

    Outputs are stored by stage name in `folder`, which defaults to a new directory in shared
    storage. A stage's scratch tables are deleted when it ends. If `folder` holds an earlier run
    over the same `sf_dir`, the pipeline resumes after the last completed stage. If it holds a run
    over a different `sf_dir`, a ValueError is raised.
    """
    warehouse = (
        Warehouse(spark, folder) if folder else Warehouse.for_run(spark, "corpus")
    )
    _validate_input_dir(warehouse, str(sf_dir))
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not warehouse.exists(name):
            with scratch_scope(spark):
                warehouse.replace(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs


def _validate_input_dir(warehouse: Warehouse, sf_dir: str) -> None:
    if not any(warehouse.exists(name) for name, _ in STAGES):
        warehouse.save_document("corpus_input", sf_dir)
    elif (previous_dir := warehouse.load_document("corpus_input")) != sf_dir:
        raise ValueError(
            f"{warehouse.root} holds a run over {previous_dir}, not over {sf_dir}."
        )
