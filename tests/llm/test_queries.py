import hashlib
import html
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm import corpora
from wearline.llm import queries, queries_sql
from wearline.sources.tables import table_path


def read(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.jaccard_join, queries_sql.SIMILAR_GROUPS),
        (queries.substring_dedup, queries_sql.REPEATED_PASSAGES),
        (queries.exact_dedup, queries_sql.EXACT_DUPLICATES),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.quality_rules, queries_sql.BASE_QUALITY_COUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql(spark, medium_data, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(medium_data, table)}'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, medium_data).select(expected.column_names), expected)


def test_token_counts_match_reference_tokenizer(spark, medium_data):
    docs = read(medium_data, "documents")
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    expected = {doc["doc_id"]: len(tokenizer.encode(doc["text"])) for doc in docs}
    counts_df = queries.token_counts(spark, medium_data)
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {row.doc_id: row.n_tokens for row in counts_df.collect()} == expected


def test_encoding_digests_and_shard_token_total_match_reference_tokenizer(
    spark, medium_data
):
    expected = []
    for doc in read(medium_data, "documents"):
        token_ids = corpora.library_encoding().encode_ordinary(doc["text"])
        digests = sha256(",".join(map(str, token_ids))), sha256(doc["text"])
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, medium_data).collect()) == sorted(
        expected
    )
    total_tokens = (
        queries.token_shards(spark, medium_data).groupBy().sum("n_tokens").first()[0]
    )
    assert total_tokens == sum(row[1] + 1 for row in expected)


def test_html_extraction_returns_article_text(spark, medium_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = {
        row.page_id: row.text
        for row in queries.html_extraction(spark, medium_data).collect()
    }
    assert actual == {
        page["page_id"]: extract_article(page) for page in read(medium_data, "pages")
    }


def test_quality_filter_agrees_with_held_out_labels(spark, medium_data):
    labels_df = spark.read.parquet(table_path(medium_data, "labels"))
    scored_df = queries.quality_rules(spark, medium_data).filter("NOT base_failed")
    labeled_df = scored_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(labeled_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
