"""End-to-end pipeline tests. The injected duplicates, low-quality text and credential are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creaseline.llm.tables import SCHEMAS, read_table
from creaseline.session import create_local_frame
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns

pytestmark = pytest.mark.usefixtures("word_tokenizer")


def test_pipeline_cleans_injected_rows_keeps_good_documents_and_skips_completed_stages(
    spark, data_dir, tmp_path
):
    sample_dir = str(data_dir / "sf0.01")
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    documents, labels = (
        read_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    high_quality_df = documents.join(
        labels.filter("quality = 1"), "doc_id", "left_semi"
    )
    first_text, second_text = (
        row.text
        for row in high_quality_df.filter("n_chars > 2000").orderBy("doc_id").take(2)
    )
    text_with_secret = (
        f"{second_text[:900]} password=9f8e7d6c5b4a39281706 {first_text[:900]}"
    )
    texts = [
        first_text,
        f"{first_text} The end.",
        second_text.replace(" ", " | "),
        text_with_secret,
        None,
    ]
    rows = [(5000 + i, text, None, None, None) for i, text in enumerate(texts)]
    injected_df = create_local_frame(spark, rows, SCHEMAS["documents"])
    documents.union(injected_df).write.parquet(f"{input_dir}/documents.parquet")
    labels.write.parquet(f"{input_dir}/labels.parquet")

    pieces = corpus_pipeline.run(spark, input_dir, output_dir)
    filtered_df, deduplicated_df, redacted_df = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == documents.dtypes
    )
    assert (
        high_quality_df.join(filtered_df, "doc_id", "left_anti").count()
        <= 0.01 * high_quality_df.count()
    )
    assert {
        row.doc_id
        for row in filtered_df.filter("doc_id BETWEEN 5000 AND 5003").collect()
    } == {5000, 5001, 5003}
    (redacted_row,) = redacted_df.filter("doc_id BETWEEN 5000 AND 5003").collect()
    assert "password=[SECRET] " in redacted_row.text and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert (
        deduplicated_df.count()
        == redacted_df.count()
        == pieces.agg(F.countDistinct("doc_id")).first()[0]
    )

    with mock.patch.object(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    ):
        assert (
            corpus_pipeline.run(spark, input_dir, output_dir).count() == pieces.count()
        )


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, data_dir):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    ]
    documents = with_clashing_columns(
        create_local_frame(spark, rows, SCHEMAS["documents"])
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, documents, str(data_dir / "sf0.001"))
        assert result_df.collect() and (
            name == "packing" or result_df.dtypes == documents.dtypes
        )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    for table in ("documents", "labels"):
        create_local_frame(spark, [], SCHEMAS[table]).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
