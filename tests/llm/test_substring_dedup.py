import math
import random
from itertools import groupby

import numpy as np
import pytest

from tests.llm import corpora
from wearline.llm.substring_dedup import remove_repeated_passages, rolling_hashes


def brute_force_substring_dedup(rows, window):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, corpora.words(text))
        for doc_id, text in rows
    ]
    min_rank_by_passage = {}
    for _, rank, words in docs:
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            min_rank_by_passage[passage] = min(
                rank, min_rank_by_passage.get(passage, math.inf)
            )
    for doc_id, rank, words in docs:
        drop_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if min_rank_by_passage[" ".join(words[start : start + window])] < rank:
                drop_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for drop, run in groupby(range(len(words)), drop_mask.__getitem__)
            if drop
        ]
        remaining = [word for word, drop in zip(words, drop_mask) if not drop]
        yield doc_id, len(words), sum(drop_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining


def assert_matches_brute_force(actual, input_rows, window):
    assert corpora.to_sorted_tuples(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
            corpora.words(r.text),
        )
        for r in actual
    ) == corpora.to_sorted_tuples(brute_force_substring_dedup(input_rows, window))


def test_rolling_hashes_match_direct_polynomial_hash():
    values = np.random.default_rng(0).integers(0, 2**32, 300, np.uint32)
    modulus, base = 4294967291, 4000000007
    expected = [
        sum(int(value) * base**i for i, value in enumerate(values[start : start + 50]))
        % modulus
        for start in range(251)
    ]
    assert (
        rolling_hashes(values, np.arange(251), 50, modulus, base).tolist() == expected
    )


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    shared_words = corpora.generate_prose(1, 200).split()
    long_text = corpora.generate_prose(2, 60_000)

    def make_passage(start, end):
        return " ".join(shared_words[start:end])

    rows = [
        (-5, make_passage(0, 200)),
        (1, f"one {make_passage(0, 49)} short"),
        (2, f"just {make_passage(0, 50)} enough"),
        (
            3,
            f"{make_passage(100, 150)} {make_passage(0, 50)} touching, then apart {make_passage(60, 130)}",
        ),
        (4, make_passage(0, 60).upper()),
        (5, f"{corpora.generate_prose(3, 60)} {corpora.generate_prose(3, 60)}"),
        *[(6, corpora.generate_prose(4, 80))] * 2,
        (None, corpora.generate_prose(4, 90)),
        (7, long_text),
        (8, corpora.replace_words(long_text, 30_000)),
        *enumerate(corpora.EDGE_CASE_TEXTS, 100),
    ]
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    actual = remove_repeated_passages(docs).collect()
    assert_matches_brute_force(actual, rows, 50)
    removed_counts = {row.doc_id: row.n_removed for row in actual if row.n_removed}
    assert removed_counts == {2: 50, 3: 170, None: 80, 8: 59_999}
    corpora.assert_columns_preserved(actual[0], "n_words")


def test_deduplicates_skewed_passages_across_blocks_and_buckets(spark, tiny_batches):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(150)]
    rows = [
        (doc_id, text + " h o t t e s t" * (doc_id % 3 > 0))
        for doc_id, text in enumerate(texts)
    ]
    actual = remove_repeated_passages(
        corpora.make_documents_df(spark, rows), 5, block_bytes=400
    ).collect()
    assert_matches_brute_force(actual, rows, 5)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c"), (2, " a\tb \n c\n\nd  é\n"), (3, "x\nb c\n"), (4, "b c")]
    actual = (
        remove_repeated_passages(corpora.make_documents_df(spark, rows), 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == ["b c", " a\td  é\n", "x\n", ""]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    actual = remove_repeated_passages(corpora.make_documents_df(spark, rows)).collect()
    assert_matches_brute_force(actual, rows, 50)
