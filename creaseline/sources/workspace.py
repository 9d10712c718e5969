"""Scratch space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creaseline.session import WIDE_ROW_SETTINGS, settings
from creaseline.sources.filesystem import FileSystem, join_path

_UNKNOWN_SIZE = 2**63


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to ``_scratch`` in its SQL warehouse."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        scratch_dir = join_path(spark.conf.get("spark.sql.warehouse.dir"), "_scratch")
        if scratch_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, for a job with no explicit output location."""
    return join_path(get_scratch_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the shared checkpoint directory and truncate its lineage.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. Across chained checkpoints the
    number of digits would keep doubling until planning stalls, so an estimate that reaches ``_UNKNOWN_SIZE`` is reset.
    """
    spark = frame.sparkSession
    get_scratch_folder(spark)
    with settings(spark, WIDE_ROW_SETTINGS):
        checkpointed_df = frame.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < _UNKNOWN_SIZE:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def delete_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete checkpoint files. The calling job must own the checkpoints, and they must not be read again."""
    for df in checkpoints:
        checkpoint_dir = (
            df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        FileSystem(df.sparkSession, checkpoint_dir).remove(checkpoint_dir)


def checkpoint_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]
