import math
from collections import Counter

import pytest

from tests.llm import corpora
from wearline.llm.mixing import (
    fixed_weights,
    mix_sources,
    compute_sampling_rates,
    tempered_weights,
)

SIZES = {"hot": 6000, "mid": 2500, None: 1000, "unwanted": 500}
WEIGHTS = {"hot": 2, "mid": 5, None: 3, "absent": 9}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return corpora.make_documents_df(
        spark, [(doc_id, "ten bytes.", "en", s) for doc_id, s in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, fixed_weights(WEIGHTS)).collect()


def test_source_proportions_match_target_weights(mixture):
    proportions = {
        source: n / 10_000
        for source, n in Counter(row.source for row in mixture).items()
    }
    assert proportions == pytest.approx({"hot": 0.2, "mid": 0.5, None: 0.3}, rel=0.07)


def test_copy_counts_are_poisson_distributed(mixture):
    copy_counts = Counter(row.doc_id for row in mixture if row.source == "mid")
    assert all(
        row.n_copies == copy_counts[row.doc_id]
        for row in mixture
        if row.source == "mid"
    )
    assert len({(row.doc_id, row["copy"]) for row in mixture}) == len(mixture)
    observed = Counter(copy_counts.values()) + Counter({0: 2500 - len(copy_counts)})
    for count in range(8):
        expected = 2500 * math.exp(-2) * 2**count / math.factorial(count)
        assert abs(observed[count] - expected) < 4 * math.sqrt(expected)


def test_sources_and_copies_are_shuffled(mixture):
    assert Counter(row.source for row in mixture[:1000])["mid"] == pytest.approx(
        500, abs=70
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixture, mixture[1:])) < 15


def test_mixture_depends_on_seed_but_not_on_query_plan(docs, mixture, as_if_large):
    assert mix_sources(docs.repartition(7), fixed_weights(WEIGHTS)).collect() == mixture
    assert mix_sources(docs, fixed_weights(WEIGHTS), seed=1).take(20) != mixture[:20]


def test_tempered_weights_scale_with_power_of_source_size(docs):
    rates = compute_sampling_rates(docs, tempered_weights(0.5), epochs=3).collect()
    total_weight = sum(map(math.sqrt, SIZES.values()))
    expected = {
        source: 30_000 / total_weight / math.sqrt(size)
        for source, size in SIZES.items()
    }
    assert {row.source: row.rate for row in rates} == pytest.approx(expected)


def test_handles_edge_case_rows_and_high_sampling_rates(spark):
    rows = [
        (1, "x" * 1_000_000, "en", "long"),
        (2, "", "en", "blank"),
        (3, None, None, "tiny"),
    ]
    rows += [(None, "y" * 100, "en", "tiny")] * 2
    docs = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    actual = mix_sources(docs, tempered_weights(0)).collect()
    copy_counts = Counter(row.doc_id for row in actual)
    assert copy_counts[2] == 0 and copy_counts[None] % 2 == 0
    assert [copy_counts[3], copy_counts[None] / 2] == pytest.approx(
        [2500, 2500], abs=200
    )
    corpora.assert_columns_preserved(actual[0], "rate", "copy")


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(spark, docs):
    assert mix_sources(
        corpora.make_documents_df(spark, []), tempered_weights(0.5)
    ).isEmpty()
    assert mix_sources(docs, fixed_weights({})).isEmpty()
    with pytest.raises(ValueError):
        fixed_weights({"hot": -1})
