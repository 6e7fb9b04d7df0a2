import hashlib

import pytest

import corpus_pipeline
from tests.llm import corpora
from wearline.llm.scratch import materialize_to_parquet
from wearline.sources.files import FileSystemClient


def run_stages(spark, docs):
    """Run all stages in order and return their output rows, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize_to_parquet(stage(spark, docs, ""), name)
        assert stage is corpus_pipeline.tokenise or docs.dtypes == input_df.dtypes
        results[name] = docs.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {doc_id: corpora.generate_prose(doc_id, 200) for doc_id in range(200)}
    clean_texts[7] = corpora.generate_prose(7, 30_000)
    rows = [
        (doc_id, text, "en", "big" if doc_id < 180 else None)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (300, None),
        (301, clean_texts[1].upper()),
        (302, clean_texts[2].replace("The", "THE")),
        (303, corpora.replace_words(clean_texts[3], 50, 150), None),
        rows[4],
        (None, corpora.generate_prose(304, 200)),
    ]
    results = run_stages(
        spark, corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    )

    def get_doc_ids(stage):
        return sorted((row.doc_id for row in results[stage]), key=str)

    assert get_doc_ids("quality_rules") == sorted(
        [*clean_texts, 302, 303, 4, None], key=str
    )
    assert get_doc_ids("exact_dedup") == sorted(
        [*clean_texts.keys() - {2}, 302, 303, None], key=str
    )
    assert get_doc_ids("jaccard_join") == sorted(
        [*clean_texts.keys() - {2}, 302, None], key=str
    )
    assert set(results["source_mixing"]) < set(results["jaccard_join"])
    assert sum(row.source is None for row in results["source_mixing"]) > 40
    corpora.assert_columns_preserved(results["source_mixing"][0])

    encode = corpora.library_encoding().encode_ordinary
    assert corpora.to_sorted_tuples(
        (row.doc_id, row.token_ids, row.decoded_sha256)
        for row in results["bpe_round_trip"]
    ) == corpora.to_sorted_tuples(
        (row.doc_id, encode(row.text), hashlib.sha256(row.text.encode()).hexdigest())
        for row in results["source_mixing"]
    )
    corpora.assert_columns_preserved(results["bpe_round_trip"][0], "n_tokens")


def test_failed_run_resumes_after_last_completed_stage_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    corpora.make_documents_df(spark, enumerate("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    input_dir = str(tmp_path)
    run_dir = str(tmp_path / "run")
    scratch_files = []

    def drop_first(spark, docs, sf_dir):
        filtered_df = materialize_to_parquet(docs.filter("doc_id > 0"), "left")
        scratch_files.append(filtered_df.inputFiles())
        return filtered_df

    def run_pipeline(condition, sf_dir=input_dir):
        stages = [
            ("first", drop_first),
            ("second", lambda _, docs, __: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, sf_dir, run_dir)

    with pytest.raises(Exception, match="broke off"):
        run_pipeline("doc_id < 3 OR raise_error('broke off')")
    assert sorted(row.text for row in run_pipeline("doc_id < 3").collect()) == [
        "b",
        "c",
    ]
    (first_run_files,) = scratch_files
    assert first_run_files and not any(
        map(FileSystemClient(spark, input_dir).exists, first_run_files)
    )
    with pytest.raises(ValueError, match="holds a run over"):
        run_pipeline("true", f"{input_dir}/other")


def test_empty_input_returns_empty_output(spark, tmp_path):
    corpora.make_documents_df(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
