import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from wearline.llm import bpe
from wearline.llm.pretokens import build_char_class_table, split_pretokens


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return bpe.read_ranks(ranks_path)


@pytest.fixture(scope="module")
def regex_classes():
    return build_char_class_table(
        lambda pattern, text: regex.sub(f"[^{pattern}]+", "", text)
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(corpora.edge_case_text_strategy, min_size=1, max_size=6))
def test_pretokens_match_reference_regex(regex_classes, texts):
    offsets, pretokens = split_pretokens(pa.array(texts), regex_classes)
    actual = pa.ListArray.from_arrays(offsets, pretokens.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(corpora.SPLIT_PATTERN, text) for text in texts]


def test_merge_word_matches_tiktoken(ranks):
    words = ["a" * 1001, "ab" * 500, "-" * 777, " " * 300, "東京" * 99, "ünïcödé"]
    for word in [*words, *regex.findall(r" ?\p{L}+", corpora.generate_prose(1, 2000))]:
        assert bpe.merge_word(
            word.encode(), ranks
        ) == corpora.library_encoding().encode(word)


def round_trip(docs, ranks_path):
    return bpe.decode(bpe.encode(docs, ranks_path), ranks_path).collect()


def assert_matches_reference_tokenizer(actual, rows):
    encode = corpora.library_encoding().encode_ordinary
    assert corpora.to_sorted_tuples(
        (row.doc_id, row.token_ids, bytes(row.decoded)) for row in actual
    ) == corpora.to_sorted_tuples(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks_path):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (4, "word"),
        (4, "other"),
        (None, "no id"),
    ]
    rows.append((30, corpora.generate_prose(2, 150_000)))
    actual = round_trip(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows)),
        ranks_path,
    )
    assert_matches_reference_tokenizer(actual, rows)
    corpora.assert_columns_preserved(actual[0], "decoded")


def test_each_distinct_word_is_merged_once_across_blocks(
    spark, ranks_path, monkeypatch, tiny_batches
):
    merge_count = spark.sparkContext.accumulator(0)
    original_merge_word = bpe.merge_word

    def merge_word_spy(word, ranks):
        merge_count.add(1)
        return original_merge_word(word, ranks)

    monkeypatch.setattr(bpe, "merge_word", merge_word_spy)
    rows = [(doc_id, corpora.generate_prose(doc_id % 7, 12)) for doc_id in range(60)]
    encoded_df = bpe.encode(
        corpora.make_documents_df(spark, rows), ranks_path, block_bytes=500
    )
    assert_matches_reference_tokenizer(
        bpe.decode(encoded_df, ranks_path).collect(), rows
    )
    distinct_words = {
        word for _, text in rows for word in regex.findall(corpora.SPLIT_PATTERN, text)
    }
    assert merge_count.value == len(distinct_words)


def test_encode_reuses_shuffle_exchange(spark, ranks_path):
    encoded_df = bpe.encode(
        corpora.make_documents_df(spark, [(1, "some text")]), ranks_path
    )
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_input_without_words(spark, ranks_path, rows):
    assert_matches_reference_tokenizer(
        round_trip(corpora.make_documents_df(spark, rows), ranks_path), rows
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, ranks_path, ranks):
    rows = [(1, [ranks[b"a"], 99_999, None, ranks[b"b"]]), (2, None), (3, [])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "id int, token_ids array<int>"), ranks_path
    )
    actual = {row.id: bytes(row.decoded).decode() for row in decoded_df.collect()}
    assert actual == {1: "a��b", 2: "", 3: ""}
