import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from wearline.llm import token_counts
from wearline.llm.batches import to_offsets_and_bytes
from wearline.llm.queries import COUNTING_TOKENIZER, get_tokenizer_path
from wearline.llm.token_counts import (
    StateMaps,
    count_tokens,
    prefix_scan,
    count_tokens_per_text,
)
from wearline.llm.transducer import compile_tokenizer


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))


@cache
def transducer():
    return compile_tokenizer(get_tokenizer_path(COUNTING_TOKENIZER))


def expected(text):
    return len(library().encode(text or "", add_special_tokens=False))


def count_tokens_with_transducer(texts, chunk_bytes):
    return count_tokens_per_text(
        transducer(), *to_offsets_and_bytes(pa.array(texts)), chunk_bytes
    ).tolist()


@settings(max_examples=100, deadline=None)
@given(
    st.lists(corpora.edge_case_text_strategy, min_size=1, max_size=8),
    st.sampled_from([1, 2, 5, 40]),
)
def test_counts_match_reference_for_any_chunk_size(texts, chunk_bytes):
    assert count_tokens_with_transducer(texts, chunk_bytes) == list(
        map(expected, texts)
    )


def test_counts_match_reference_for_concatenated_vocabulary_tokens():
    token_ids = np.random.default_rng(0).permutation(50_256).reshape(-1, 48)
    texts = library().decode_batch(token_ids.tolist())
    assert count_tokens_with_transducer(texts, 64) == list(map(expected, texts))


@pytest.mark.parametrize(
    "unit", ["a", "-", " ", "\n", "0", "ab", "ha", "東", "'s", "=-"]
)
def test_state_propagates_across_chunks_in_long_repeated_runs(unit):
    texts = ["x " + unit * 20_001, unit * 9_999 + "."]
    assert count_tokens_with_transducer(texts, 256) == list(map(expected, texts))


def test_counts_text_across_multiple_scans_and_state_table_resets(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 7)
    monkeypatch.setattr(token_counts, "STATES_PER_WORKER", 10)
    text = corpora.generate_prose(1, 500)
    assert count_tokens_with_transducer([text], 16) == [expected(text)]


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(1)
    maps = StateMaps(rng.integers(0, 4, (37, 4)), rng.integers(-2, 9, (37, 4)))
    composed = prefix_scan(maps)
    states = np.arange(4)
    totals = 0
    for chunk in range(37):
        states, totals = maps.exits[chunk, states], totals + maps.tokens[chunk, states]
        assert (composed.exits[chunk] == states).all() and (
            composed.tokens[chunk] == totals
        ).all()


def test_counts_tokens_per_row_for_edge_cases(spark):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (4, "word"), (None, "no id")]
    rows += [
        (20, " the" * 1024),
        (21, " the" * 1025),
        (22, corpora.generate_prose(2, 150_000)),
    ]
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    actual = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).collect()
    expected_counts = [
        (doc_id, len((text or "").encode()), expected(text)) for doc_id, text in rows
    ]
    assert corpora.to_sorted_tuples(
        (row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) for row in actual
    ) == corpora.to_sorted_tuples((*row, row[-1] > 1024) for row in expected_counts)
    corpora.assert_columns_preserved(actual[0], "n_tokens")


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    row = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)).first()
    assert row.n_tokens == expected("a�b")


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        corpora.make_documents_df(spark, []), get_tokenizer_path(COUNTING_TOKENIZER)
    ).isEmpty()


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        compile_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
    spec = json.loads(Path(get_tokenizer_path(COUNTING_TOKENIZER)).read_text())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="parts first"):
        compile_tokenizer(str(tmp_path / "reversed.json"))
