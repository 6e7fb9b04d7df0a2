import random

import numpy as np
import pytest

from tests.llm import corpora
from wearline.llm import jaccard_join
from wearline.llm.components import smallest_reachable
from wearline.llm.jaccard_join import (
    SimilaritySettings,
    choose_prefix_overlap,
    find_similar_groups,
    find_similar_pairs,
)


def assert_matches_brute_force(actual, rows, width, threshold_pct):
    expected = corpora.brute_force_similar_groups(rows, width, threshold_pct)
    actual_tuples = [(row.doc_id, row.n_shingles, row.component_id) for row in actual]
    assert corpora.to_sorted_tuples(actual_tuples) == corpora.to_sorted_tuples(expected)


def assert_all_links_found(pairs, rows, width, threshold_pct):
    expected_links, expected_members = corpora.brute_force_similar_pairs(
        rows, width, threshold_pct
    )
    assert corpora.to_sorted_tuples(pairs.links.collect()) == corpora.to_sorted_tuples(
        expected_links
    )
    members_df = pairs.members.select(
        "doc_id", "n_shingles", "representative_id", "n_links"
    )
    assert corpora.to_sorted_tuples(members_df.collect()) == corpora.to_sorted_tuples(
        expected_members
    )
    return expected_links


def make_near_duplicate_and_edge_case_rows():
    base_text = corpora.generate_prose(1, 150)
    long_text = corpora.generate_prose(2, 30_000)
    unique_words = [f"w{i}" for i in range(102)]
    return [
        *enumerate(corpora.EDGE_CASE_TEXTS, 100),
        *enumerate(corpora.EDGE_CASE_TEXTS, 200),
        (120, "TWO\nWORDS"),
        (121, "words two"),
        # A transitive chain of near-duplicates whose endpoints are not similar to each other.
        *(
            (9 - step, corpora.replace_words(base_text, *range(5, 5 + 20 * step, 10)))
            for step in range(5)
        ),
        # One pair exactly at the similarity threshold, and one a single shingle below it.
        (20, " ".join(unique_words)),
        (21, " ".join(unique_words[:92])),
        (22, " ".join(unique_words[11:])),
        (30, long_text),
        (31, corpora.replace_words(long_text, *range(0, 30_000, 100))),
        (31, corpora.generate_prose(3, 40)),
        *[(32, corpora.generate_prose(3, 40))] * 2,
        (None, base_text),
    ]


def make_dense_clusters(seed, edits):
    rng = random.Random(seed)
    texts = [
        corpora.generate_prose(cluster_id, rng.randint(1, 90))
        for cluster_id in range(25)
    ]
    for _ in range(275):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, edits)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = [f"v{rng.randrange(60)}"]
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicate_and_edge_case_rows()
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    actual = find_similar_groups(docs, SimilaritySettings(3, 0.9)).collect()
    assert_matches_brute_force(actual, rows, 3, 90)
    component_ids = {row.doc_id: row.component_id for row in actual}
    assert [component_ids[doc_id] for doc_id in (9, 21, 22, 32, 120, 201)] == [
        5,
        20,
        22,
        30,
        105,
        201,
    ]
    corpora.assert_columns_preserved(actual[0])


@pytest.mark.parametrize("width, percent, edits", [(5, 80, 2), (1, 60, 14)])
def test_groups_match_brute_force_on_dense_clusters_near_threshold(
    spark, as_if_large, tiny_batches, monkeypatch, width, percent, edits
):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SLICE", 4)
    rows = make_dense_clusters(width, edits)
    docs = corpora.make_documents_df(spark, rows)
    actual = find_similar_groups(
        docs, SimilaritySettings(width, percent / 100), block_bytes=8000
    ).collect()
    assert_matches_brute_force(actual, rows, width, percent)
    assert 25 < len({row.component_id for row in actual}) < 250


def test_pairs_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicate_and_edge_case_rows()
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    pairs = find_similar_pairs(docs, SimilaritySettings(3, 0.9))
    assert (20, 21, 90, 100, 0.9) in assert_all_links_found(pairs, rows, 3, 90)
    corpora.assert_columns_preserved(pairs.members.first())


def test_pairs_match_brute_force_on_dense_clusters(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_SLICE", 4)
    rows = make_dense_clusters(2, edits=3)
    pairs = find_similar_pairs(
        corpora.make_documents_df(spark, rows),
        SimilaritySettings(2, 0.7),
        block_bytes=8000,
    )
    assert len(assert_all_links_found(pairs, rows, 2, 70)) > 300


def test_large_near_duplicate_cluster_is_not_expanded_into_all_pairs(
    spark, monkeypatch
):
    link_counts = []

    def smallest_reachable_spy(links):
        link_counts.append(links.count())
        return smallest_reachable(links)

    monkeypatch.setattr(jaccard_join, "smallest_reachable", smallest_reachable_spy)
    base_text = corpora.generate_prose(1, 150)
    rows = [
        (doc_id, corpora.replace_words(base_text, doc_id % 200, mark=f"{doc_id}-"))
        for doc_id in range(1500)
    ]
    groups_df = find_similar_groups(corpora.make_documents_df(spark, rows))
    assert groups_df.groupBy("component_id").count().collect() == [(0, 1500)]
    assert link_counts[0] < 4 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(corpora.make_documents_df(spark, [])).isEmpty()


def test_empty_input_returns_no_pairs(spark):
    assert all(
        df.isEmpty() for df in find_similar_pairs(corpora.make_documents_df(spark, []))
    )


def test_prefix_overlap_grows_while_posting_lists_are_short():
    assert choose_prefix_overlap(np.full(100, 5), shortest=11, most_matches=8) == 8
    assert (
        choose_prefix_overlap(
            np.array([5] * 13 + [10**6] * 87), shortest=11, most_matches=8
        )
        == 3
    )
    assert (
        choose_prefix_overlap(
            np.array([5] * 11 + [10**6] * 89), shortest=11, most_matches=8
        )
        == 1
    )
    assert choose_prefix_overlap(np.array([5]), shortest=1, most_matches=8) == 1


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [(7, 7), (-1, 1 << 62)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    actual = smallest_reachable(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    expected = corpora.find_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
