import math
import random
import re
from collections import Counter

import pytest

from tests.llm import corpora
from wearline.llm.quality import (
    BASE_COUNTS,
    drop_low_quality,
    fit_references,
    score_quality,
)

GERMAN = ("der", "die", "und", "den", "von", "zu", "das", "mit")
CLEAN = [
    *(
        (doc_id, corpora.generate_prose(doc_id, 60 + 9 * doc_id), "en")
        for doc_id in range(60)
    ),
    *(
        (doc_id, corpora.generate_prose(doc_id, 5 * doc_id, GERMAN), "de")
        for doc_id in range(60, 90)
    ),
    (90, corpora.generate_prose(90, 100_000), "en"),
    (91, corpora.generate_prose(91, 200), None),
    (92, corpora.generate_prose(92, 200, GERMAN), "rare"),
    *[(None, corpora.generate_prose(93, 200), "en")] * 2,
]
# Synthetic low-quality documents, all of which pass the base rules.
JUNK = [
    (100, corpora.generate_prose(100, 300).upper(), "en"),
    (101, corpora.generate_prose(101, 300).replace(" ", "### "), "en"),
    (102, corpora.generate_prose(102, 300, common=("cheap", "best", "buy")), "en"),
    (103, " ".join(map(str, range(1000, 1300))), "en"),
    (104, corpora.generate_prose(104, 300, GERMAN), "en"),
    *(
        (doc_id, corpora.generate_prose(105, 900).replace(" ", " |"), "en")
        for doc_id in range(105, 135)
    ),
]
_rng = random.Random(0)
EDGES = [
    *corpora.EDGE_CASE_TEXTS,
    corpora.generate_prose(1, 49),
    corpora.generate_prose(1, 50),
    "a a a",
    "a a a a",
    "x #*$%&|<>@\nx #*$%&|<>@\n \n \n\nx #*$%&|<>@\r\nx #*$%&|<>@",
    " ".join(map(str, [*range(25), *range(25), *range(100, 150)])),
    " ".join(map(str, [*range(25), *range(25), *range(100, 149)])),
    " ".join(map(str, [*range(40_000), *range(40_000)])),
    *("".join(_rng.choices("abc  \n", k=150)) for _ in range(30)),
]
ROWS = [
    *CLEAN,
    *JUNK,
    *((doc_id, text, None) for doc_id, text in enumerate(EDGES, 200)),
]


def reference_quality_counts(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    duplicate_counts = len(lines) - len(set(lines)), len(covered)
    return len(words), sum(map(len, words)), n_symbols, *duplicate_counts, base_failed


@pytest.fixture(scope="module")
def docs(spark):
    return corpora.with_conflicting_columns(corpora.make_documents_df(spark, ROWS))


@pytest.fixture(scope="module")
def references(docs):
    return fit_references(docs)


@pytest.fixture(scope="module")
def judged(docs, references):
    return score_quality(
        docs.withColumn("given", docs.text), references=references
    ).collect()


def test_base_counts_match_reference_implementation(judged):
    assert len(judged) == len(ROWS)
    for row in judged:
        counts = (row[name] for name in BASE_COUNTS)
        assert (*counts, row.base_failed) == reference_quality_counts(row.given)
        assert not (row.kept and row.base_failed)
    corpora.assert_columns_preserved(judged[0], "kept", "n_words")


def test_keeps_clean_docs_and_rejects_junk_when_one_third_of_language_is_junk(judged):
    rows_by_id = {row.doc_id: row for row in judged}
    assert all(rows_by_id[doc_id].kept for doc_id, _, _ in CLEAN)
    assert not any(
        rows_by_id[doc_id].kept or rows_by_id[doc_id].base_failed
        for doc_id, _, _ in JUNK
    )


def test_word_distance_equals_jensen_shannon_distance(judged, references):
    reference = references.where("lang = 'de'").first()
    assert set(GERMAN) <= set(reference.common_words)
    row = next(row for row in judged if row.doc_id == 70)
    freqs = [
        corpora.words(row.given).count(word) / row.n_words
        for word in reference.common_words
    ]
    p = [*freqs, 1 - sum(freqs)]
    q = reference.word_shares

    def entropy(distribution):
        return -sum(prob * math.log2(prob) for prob in distribution if prob)

    divergence = (
        entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2
    )
    assert row.word_distance == pytest.approx(math.sqrt(divergence))


def test_distances_are_null_for_short_texts_and_unknown_languages(spark, references):
    rows = [
        (1, "TOO SHORT", "en"),
        (2, None, "en"),
        (3, JUNK[0][1], None),
        (4, JUNK[0][1], "rare"),
    ]
    scored_df = score_quality(
        corpora.make_documents_df(spark, rows), references=references
    ).orderBy("doc_id")
    actual = scored_df.select("character_distance", "word_distance", "kept").collect()
    assert actual == [(None, None, False)] * 2 + [(None, None, True)] * 2


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, references, capsys):
    docs = spark.range(9).selectExpr("string(id) AS text", "string(id) AS lang")
    score_quality(docs, references=references).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange hash", capsys.readouterr().out)


def test_drop_low_quality_preserves_kept_rows_and_schema(docs, judged):
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    actual = filtered_df.collect()
    expected = [(row.doc_id, row.given) for row in judged if row.kept]
    assert corpora.to_sorted_tuples(
        row[:2] for row in actual
    ) == corpora.to_sorted_tuples(expected)
    corpora.assert_columns_preserved(actual[0])


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(corpora.make_documents_df(spark, [])).isEmpty()
