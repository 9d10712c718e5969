"""Build training sequences from raw documents: filter by quality, drop near duplicates, redact secrets and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. See the underlying operators for how nulls, empty or very long texts, ties and duplicate
rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm import jaccard, packing, queries, secret_scan
from creaseline.llm.secret_examples import train_baseline_model
from creaseline.llm.tables import read_table
from creaseline.llm.tokens import read_tokenizer
from creaseline.operators.frames import ensure_parallelism
from creaseline.sources.filesystem import FileSystem, join_path
from creaseline.sources.workspace import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the corpus labels."""
    return queries.quality_model(spark, sf_dir).keep(
        ensure_parallelism(docs, "doc_id"), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. No documents are dropped."""
    docs = ensure_parallelism(docs, "doc_id")
    return secret_scan.redact(docs, train_baseline_model(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position in a sequence."""
    return packing.pack(
        docs, read_tokenizer(queries.WORD_TOKENIZER), queries.PACKING_END_ID
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_folder: str | None = None) -> DataFrame:
    """Run the pipeline, writing each stage's output as Parquet under the stage name in ``out_folder``.

    Completed stages are skipped, so an interrupted run can be resumed by passing the same folder.
    """
    out_folder = out_folder or new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, out_folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = join_path(out_folder, name)
        if not fs.exists(path):
            staging_path = join_path(
                out_folder, "_staging", f"{name}-{uuid.uuid4().hex}"
            )
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, path)
        docs = spark.read.parquet(path)
    return docs
