import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm import corpora
from wearline.llm import exact_dedup
from wearline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

ROWS = [
    *enumerate(corpora.EDGE_CASE_TEXTS),
    (20, "WORD"),
    (21, "word "),
    (22, "École"),
    (23, "école"),
    (-(2**63), "ends"),
    (2**63 - 1, "Ends"),
    *[(30, "repeated row")] * 3,
    (30, "same id, other text"),
    (31, "Same id, other text"),
    (None, "word"),
    (None, "nameless"),
    (None, "Nameless"),
    (40, "long " * 500_000 + "a"),
    (41, "LONG " * 500_000 + "a"),
    (42, "long " * 500_000 + "b"),
]


def reference_exact_dedup(rows, choose):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256(corpora.ascii_lower(text).encode()).hexdigest()
        ].append(doc_id)
    for digest, doc_ids in ids_by_digest.items():
        keep_id = choose(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(doc_ids):
            yield doc_id, keep_id, len(doc_ids), i == doc_ids.index(keep_id), digest


def assert_matches_reference(actual, rows, choose):
    actual_tuples = [
        (r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in actual
    ]
    assert corpora.to_sorted_tuples(actual_tuples) == corpora.to_sorted_tuples(
        reference_exact_dedup(rows, choose)
    )


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_marks_exactly_one_row_per_text_as_kept(spark, keep, choose):
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, ROWS))
    actual = mark_exact_duplicates(docs, keep).collect()
    assert_matches_reference(actual, ROWS, choose)
    corpora.assert_columns_preserved(actual[0], "kept", "group_size")


def test_deep_merge_tree_handles_hash_collisions_and_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "DIGEST_BITS", 4)
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_MERGE", 25)
    rng = random.Random(0)
    rows = [
        (doc_id, f"text {rng.randrange(200) if doc_id % 3 else 'hot'}")
        for doc_id in range(600)
    ]
    actual = mark_exact_duplicates(
        corpora.make_documents_df(spark, rows, 11), fan_in=2
    ).collect()
    assert_matches_reference(actual, rows, min)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs, "largest")
    assert deduped_df.dtypes == docs.dtypes
    actual = deduped_df.collect()
    assert all((row.doc_id, row.text) in ROWS for row in actual)
    assert corpora.to_sorted_tuples(
        (row.doc_id, hashlib.sha256(corpora.ascii_lower(row.text).encode()).hexdigest())
        for row in actual
    ) == corpora.to_sorted_tuples(
        (row[0], row[4]) for row in reference_exact_dedup(ROWS, max) if row[3]
    )
    corpora.assert_columns_preserved(actual[0])


def test_empty_input_returns_empty_output(spark):
    assert drop_exact_duplicates(corpora.make_documents_df(spark, [])).isEmpty()
