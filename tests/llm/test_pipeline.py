import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sectorscope.llm import corpus
from sectorscope.scratch import materialize
from tests.llm.support import collect_and_check, with_colliding_columns
from tests.llm.test_simhash import reference_components, reference_fingerprint


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Run the pipeline on the sample plus edge-case rows, and return the input and each stage's output by name."""
    sample_df = corpus.read_table(spark, sample_dir, "documents")
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "same row"),
        (-3, "same row"),
        (-4, "SAME ROW"),
    ]
    edge_case_df = spark.createDataFrame(edge_case_rows, "doc_id long, text string")
    docs_df = with_colliding_columns(
        sample_df.unionByName(edge_case_df, allowMissingColumns=True)
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("score", "kept", "fingerprint", "rate", "copies")
        }
    )
    rows_by_stage = {"input": collect_and_check(docs_df)}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        rows_by_stage[name] = collect_and_check(docs_df)
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample_dir, stages):
    labels = corpus.read_table(spark, sample_dir, "labels").collect()
    toxic_ids, clean_ids = (
        ids(row for row in labels if row.toxic == label) for label in (1, 0)
    )
    assert len(toxic_ids & ids(stages["toxicity"])) <= 0.25 * len(toxic_ids)
    assert len(clean_ids & ids(stages["toxicity"])) >= 0.98 * len(clean_ids)


def test_removes_exact_duplicates(stages):
    before, after = (
        [(row.text or "").encode().lower() for row in stages[name]]
        for name in ("toxicity", "exact_dedup")
    )
    assert sorted(after) == sorted(set(before)) and len(after) < len(before)


def test_keeps_one_document_per_near_duplicate_component(stages):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in stages["exact_dedup"]
    }
    assert ids(stages["simhash_near_dedup"]) == set(
        reference_components(fingerprints).values()
    )


def test_mixing_resamples_rows_and_bpe_encodes_them_all(stages):
    assert set(stages["mixing"]) < set(stages["simhash_near_dedup"])
    assert len(ids(stages["mixing"])) < len(stages["mixing"]) == len(stages["bpe"])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in stages["bpe"]
    )


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        corpus.read_table(spark, sample_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
