"""Tests for the rule ensemble on held-out labels. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.llm import quality, queries
from creaseline.llm.tables import read_table
from creaseline.session import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents,
    generate_prose,
)
from tests.support import explain_plan


def make_labelled_text(seed: int) -> tuple[str, int]:
    text = generate_prose(40 + seed % 200, seed)
    low_quality_texts = {
        0: text.upper(),
        1: text.replace(" ", "### "),
        2: "buy now " * (20 + seed % 100),
    }
    return low_quality_texts.get(seed % 12, text), int(
        seed % 12 not in low_quality_texts
    )


def make_labels(spark, rows):
    return create_local_frame(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    documents = make_documents(
        spark, [(i, make_labelled_text(i)[0]) for i in [*range(360), 5, 5]]
    )
    labels = [
        *((i, make_labelled_text(i)[1]) for i in range(360)),
        (5, None),
        (5, 7),
        (None, 0),
        (9999, 0),
    ]
    return quality.fit(documents, make_labels(spark, labels), max_examples=300)


def test_sparse_model_filters_unseen_low_quality_documents(spark, model):
    held_out_df = make_documents(
        spark, [(i, make_labelled_text(i)[0]) for i in range(1000, 1120)]
    )
    filtered_df = model.keep(held_out_df, 0.3)
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(1000, 1120) if make_labelled_text(i)[1]
    ]
    assert 0 < len(model.weights) <= 20


def test_scoring_is_a_native_projection_that_extracts_features_once(
    spark, model, sample_exports
):
    filtered_df = model.keep(read_table(spark, sample_exports, "documents"), 0.3)
    assert_native_plan(filtered_df)
    assert (
        explain_plan(filtered_df).count("regexp_extract_all"),
        explain_plan(filtered_df).count("Exchange"),
    ) == (1, 0)


def test_scores_all_edge_case_documents(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(100_000, 0)]),
        (3, "one"),
        (None, "one"),
    ]
    scores = [
        row.score
        for row in model.score(make_documents(spark, rows).coalesce(1)).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[-2] == scores[-1]


def test_single_class_or_empty_labels_fit_a_constant_model_that_keeps_all_rows(spark):
    documents = make_documents(spark, [(1, "some text"), (2, None)])
    assert quality.fit(
        make_documents(spark, []), make_labels(spark, [])
    ) == quality.RuleEnsemble(0, {})
    assert (
        quality.fit(documents, make_labels(spark, [(1, 1), (2, 1)]))
        .keep(documents, 0.3)
        .count()
        == 2
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.4
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    ).astype(float)
    intercept, weights = quality.fit_lasso_logistic(features, labels, 0.02)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.mean(), *gradient[:2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-4
    ) and np.abs(gradient[2:]).max() < 0.02


def test_held_out_labels_are_predicted_without_leakage(spark, sample_exports, tmp_path):
    labels = read_table(spark, sample_exports, "labels")
    scores = queries.quality_scores(spark, sample_exports)
    evaluation_df = scores.join(labels, "doc_id")
    assert (
        evaluation_df.filter("held_out")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .first()[0]
        > 0.95
    )

    flipped_labels = evaluation_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_exports, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores.collect()
    )
