"""The texts and "toxic" words in these tests are synthetic."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.llm import corpus, queries
from sectorscope.llm.crf import forward_backward
from sectorscope.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    fit_toxicity_tagger,
    label_tokens,
    score_toxicity,
)
from sectorscope.llm.training import labelled_sample, minimise
from tests.llm.support import collect_and_check, make_documents

BENIGN_WORDS = [
    prefix + suffix
    for prefix in ("mar", "sol", "tek", "vin", "bel")
    for suffix in ("a", "on", "ik", "ue", "es")
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    passages = [rng.choices([*BENIGN_WORDS, "grok", "zörp"], k=8) for _ in range(1500)]
    rows = [(words, [word not in BENIGN_WORDS for word in words]) for words in passages]
    rows += [
        (None, None),
        ([], []),
        (["mara"], [True, True]),
        ([None], [True]),
        (["mara"], [None]),
    ]
    return ToxicityModel(
        fit_toxicity_tagger(
            spark.createDataFrame(rows, "words array<string>, tags array<boolean>")
        )
    )


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
def test_forward_backward_matches_brute_force(length):
    scores = np.random.default_rng(length).normal(size=length) * 3
    transition = 1.7
    is_first = np.arange(length) % 7 == 0
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, :-1] * tag_sequences[:, 1:] * ~is_first[1:]).sum(
        axis=1
    )
    weights = np.exp(tag_sequences @ scores + transition * pair_counts)
    posterior = forward_backward(scores, transition, is_first)
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior[1:] == pytest.approx(
        (weights @ pair_counts / weights.sum(), np.log(weights.sum()))
    )


def test_optimiser_solves_least_squares():
    rng = np.random.default_rng(14)
    matrix = rng.normal(size=(30, 6))
    target = rng.normal(size=30)

    def objective(x):
        return np.sum((matrix @ x - target) ** 2) / 2, matrix.T @ (matrix @ x - target)

    assert minimise(objective, 6, tolerance=1e-14) == pytest.approx(
        np.linalg.lstsq(matrix, target)[0], abs=1e-5
    )


def test_sample_respects_row_limit_with_duplicate_ids(spark):
    ids_df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 500).alias("id")
    )
    labels_df = spark.range(5000).withColumn("label", F.lit(1))
    assert (
        labelled_sample(
            ids_df.withColumn("text", F.lit("a")), labels_df.union(labels_df), 100
        ).count()
        == 100
    )


def test_spans_and_scores_for_edge_case_rows(spark, model):
    filler = "mara solon " * 200_000
    texts = [
        None,
        "",
        "?!",
        "mara vinik",
        "😀 ZÖRP, grok! tekue grok",
        "grok",
        "grok",
        filler,
        filler + "zörp",
    ]
    df = make_documents(spark, enumerate(texts)).withColumn("score", F.lit("old"))
    rows = collect_and_check(score_toxicity(df, model))
    assert [[span[:2] for span in row.toxic_spans] for row in rows] == [
        *[[]] * 4,
        [(2, 12), (20, 24)],
        [(0, 4)],
        [(0, 4)],
        [],
        [(2_200_000, 2_200_004)],
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert [round(row.score) for row in rows[3:]] == [0, 1, 1, 1, 0, 1]
    assert [
        (row.doc_id, row.score) for row in collect_and_check(drop_toxic(df, model))
    ] == [(doc_id, "old") for doc_id in (0, 1, 2, 3, 7)]
    assert collect_and_check(score_toxicity(make_documents(spark, []), model)) == []


def test_token_labels_ignore_duplicates_boilerplate_and_label_noise(spark):
    rng = random.Random(15)

    def make_text(*extra_words):
        return " ".join(
            rng.sample(
                [*rng.choices(BENIGN_WORDS, k=40), *extra_words], 40 + len(extra_words)
            )
        )

    labelled_texts = [(make_text(), 0) for _ in range(400)] + [
        (make_text("Grok", "grok"), 1) for _ in range(40)
    ]
    labelled_texts += [(make_text("grok", "bystander"), 1)] * 100 + [
        (make_text(), 1),
        (make_text("grok"), 0),
        (None, 1),
        (make_text(), None),
    ]
    rows = [
        (doc_id, body and f"a group licence {body}", label)
        for doc_id, (body, label) in enumerate(labelled_texts)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    passages = label_tokens(df, df).collect()
    assert [
        word for row in passages for word, tag in zip(row.words, row.tags or []) if tag
    ] == ["grok"] * 180


@pytest.mark.parametrize("rows", [[], [(1, "mara", 0)], [(1, "grok", 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    model = fit_toxicity_model(label_tokens(df, df))
    assert (
        collect_and_check(score_toxicity(make_documents(spark, [(1, "grok")]), model))[
            0
        ].score
        < 1e-6
    )


def test_held_out_f1_meets_threshold_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = corpus.read_table(spark, sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    true_positives = (held_out_pdf.predicted * held_out_pdf.toxic).sum()
    assert (
        2 * true_positives / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        >= 0.8
    )

    flipped_label = F.when(corpus.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = corpus.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert dict(rerun_scores) == pytest.approx(
        dict(scores_df.select("doc_id", "score").collect())
    )
