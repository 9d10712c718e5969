"""Streaming jobs over raw deliveries.

Deliveries can arrive whole seasons late and none may be dropped, so there is no watermark. Results don't
depend on arrival order, batching or restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.analytics.batting import LEADERBOARD_SIZE
from creaseline.analytics.innings import HAS_INNINGS_KEY, INNINGS_KEY
from creaseline.catalog import BALL_BY_BALL, DELIVERY_KEY
from creaseline.functions.cricket import is_valid_player_id, team_runs
from creaseline.functions.measures import sum_columns, sum_or_zero
from creaseline.functions.text import parse_date
from creaseline.operators.frames import aggregate_in_parts, latest, top_n
from creaseline.operators.lookup import Lookup, estimate_hash_table_bytes, join_lookups
from creaseline.quality.rules import build_row_rules
from creaseline.quality.validation import explode_row_errors
from creaseline.session import settings
from creaseline.sources.exports import BATCH_BYTES_PER_CORE
from creaseline.sources.store import Store
from creaseline.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    delete_checkpoints,
)
from creaseline.streaming.sinks import BatchTable, IncrementalAggregate, start
from creaseline.warehouse import cleaning, star
from creaseline.warehouse.fact_table import FactTable

_VIOLATION_KEY = ("season", "field", "error_type")

# Deliveries are dozens of times larger in memory than in Parquet.
_SPLIT_BYTES = 4 * 2**20


def _aggregate_innings(parts: DataFrame) -> DataFrame:
    sum_exprs = sum_columns("deliveries", "runs", "extras", "wickets")
    return parts.groupBy(*INNINGS_KEY).agg(
        *sum_exprs, F.max("last_over").alias("last_over")
    )


def _aggregate_venue_weeks(parts: DataFrame) -> DataFrame:
    return parts.groupBy("venue", "week_start").agg(
        *sum_columns("deliveries", "runs", "wickets")
    )


VALIDATION_COUNTS = IncrementalAggregate(
    "validation_counts",
    "season int, field string, error_type string, errors bigint",
    partial(latest, key=_VIOLATION_KEY, order=["batch_id"]),
)
INNINGS_SCORES = IncrementalAggregate(
    "innings_scores",
    "match_id bigint, innings_no int, deliveries bigint, runs bigint, extras bigint, wickets bigint, last_over int",
    _aggregate_innings,
)
VENUE_WEEKS = IncrementalAggregate(
    "weekly_venue_runs",
    "venue string, week_start date, deliveries bigint, runs bigint, wickets bigint",
    _aggregate_venue_weeks,
)
BATTER_RUNS = IncrementalAggregate(
    "batter_runs",
    "player_id bigint, player_name string, runs bigint",
    partial(latest, key=["player_id"], order=["batch_id"]),
)
SEEN_DELIVERIES = BatchTable("seen_deliveries", BALL_BY_BALL.schema)
LEADERBOARD = "top_run_scorers"
LEADERBOARD_SCHEMA = f"position int, {BATTER_RUNS.schema}"

# Per-player state can be large, so keep it on disk in RocksDB and checkpoint only the changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_fact_load(
    raw: DataFrame, teams: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Clean incoming deliveries and append them exactly once to the fact table shared with the batch jobs."""
    store.create(star.FACT)
    fact_table = FactTable(store)
    cleaned_df = cleaning.clean_ball_by_ball(raw, teams)
    later_loads = fact_table.later_loads

    def append_to_loads_and_fact(batch_df: DataFrame, batch_id: int) -> None:
        later_loads.append(batch_df, batch_id)
        fact_table.append(star.fact_deliveries(batch_df), batch_id)

    stream_df, write_batch = (
        (cleaned_df, append_to_loads_and_fact)
        if later_loads
        else (star.fact_deliveries(cleaned_df), fact_table.append)
    )
    return start(
        stream_df.writeStream.foreachBatch(write_batch),
        store,
        fact_table.stream_progress,
        every,
    )


def start_validation_counts(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count rule violations by season, field and error type."""
    errors_df = explode_row_errors(raw, build_row_rules(raw, BALL_BY_BALL), "season")
    counts_df = errors_df.groupBy(*_VIOLATION_KEY).agg(F.count("*").alias("errors"))
    return VALIDATION_COUNTS.start(counts_df, store, every)


def _deduplicate_unseen(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, dropping any for which an occurrence is flagged ``is_seen``.

    Each task buffers its rows only once, in a sort that also produces the write order.
    """
    window = Window.partitionBy(
        *DELIVERY_KEY, *rows.drop(*DELIVERY_KEY, "is_seen").columns
    ).orderBy(F.desc("is_seen"))
    ranked_df = rows.withColumn("copy", F.row_number().over(window))
    return (
        ranked_df.filter("copy = 1 AND NOT is_seen")
        .drop("copy", "is_seen")
        .sortWithinPartitions(*DELIVERY_KEY)
    )


def micro_batch_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep input splits small, even for a full micro-batch.

    A task that shuffles to many partitions buffers its whole split. A file stream reads these settings from its
    originating session on every batch, so they must stay set for as long as the query runs.
    """
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"spark.sql.files.minPartitionNum": str(batch_bytes // _SPLIT_BYTES)}


def start_innings_scores(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a running score per innings, ignoring duplicate rows.

    The query is stateless. Each batch is deduplicated on all columns, including against stored rows of the
    same matches, and the new rows are stored and aggregated. Rows are shuffled once and co-located by innings,
    which improves compression.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("is_seen", F.lit(False))
        if batch_id:
            metric_exprs = {
                "first": F.min("match_id"),
                "last": F.max("match_id"),
                "rows": F.count("*"),
            }
            match_ids_df, metrics = checkpoint_with_metrics(
                batch_df.select("match_id").distinct(), **metric_exprs
            )
            lookup_df = Lookup(
                match_ids_df,
                "match_id",
                size_in_bytes=estimate_hash_table_bytes(metrics["rows"]),
            ).for_join()
            in_match_range = F.col("match_id").between(
                metrics["first"], metrics["last"]
            )
            seen_df = SEEN_DELIVERIES.before(store, batch_id).filter(in_match_range)
            seen_df = seen_df.join(lookup_df, "match_id", "left_semi").select(
                *batch_df.columns
            )
            flagged_df = flagged_df.union(seen_df.withColumn("is_seen", F.lit(True)))
        SEEN_DELIVERIES.append(
            store,
            aggregate_in_parts(flagged_df, INNINGS_KEY, _deduplicate_unseen),
            batch_id,
        )
        if batch_id:
            delete_checkpoints(match_ids_df)
        by_innings = (
            SEEN_DELIVERIES.read(store)
            .filter(F.col("batch_id") == batch_id)
            .groupBy(*INNINGS_KEY)
        )
        increments_df = by_innings.agg(
            F.count("*").alias("deliveries"),
            sum_or_zero(team_runs()).alias("runs"),
            sum_or_zero("extra_runs").alias("extras"),
            F.count_if(is_valid_player_id("player_out")).alias("wickets"),
            F.max("over_id").alias("last_over"),
        )
        INNINGS_SCORES.append(store, increments_df, batch_id)

    store.create(SEEN_DELIVERIES.name)
    return INNINGS_SCORES.start(raw.filter(HAS_INNINGS_KEY), store, every, write_batch)


def start_leaderboard(
    raw: DataFrame,
    dim_player: DataFrame,
    store: Store,
    every: str | None = None,
    n: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Publish the top ``n`` run scorers after every batch.

    Only batters updated in a batch can displace the current leaders, so only those two sets are ranked. If negative
    runs reduce a leader's total, any player could overtake them, so all stored totals are re-ranked.
    """
    player_lookup = Lookup.saved(
        dim_player.select("player_id", "player_name"), "player_id"
    )
    player_join = player_lookup.by(
        "player_id", registered="player_id", player_name="player_name"
    )

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_lookups(batch_df, player_join, even=True).filter(
            "registered IS NOT NULL"
        )
        updates_df = checkpoint(enriched_df.select("player_id", "player_name", "runs"))
        BATTER_RUNS.append(store, updates_df, batch_id)
        leaders_df = store.read(LEADERBOARD, BATTER_RUNS.schema)
        old_runs = {leader.player_id: leader.runs for leader in leaders_df.collect()}
        new_runs = dict(
            updates_df.filter(F.col("player_id").isin(*old_runs))
            .select("player_id", "runs")
            .collect()
        )
        if (batch_id and len(old_runs) < n) or any(
            runs < old_runs[player_id] for player_id, runs in new_runs.items()
        ):
            candidates_df = BATTER_RUNS.current(store)
        else:
            candidates_df = leaders_df.filter(
                ~F.col("player_id").isin(*new_runs)
            ).union(updates_df)
        store.write(
            LEADERBOARD,
            top_n(candidates_df, n, F.desc("runs"), "player_id").select(
                "position", *leaders_df.columns
            ),
        )
        delete_checkpoints(updates_df)

    store.create(LEADERBOARD)
    runs_df = raw.groupBy(F.col("striker").alias("player_id")).agg(
        sum_or_zero("runs_scored").alias("runs")
    )
    with settings(store.spark, _LARGE_STATE_SETTINGS):
        return BATTER_RUNS.start(runs_df, store, every, update_leaderboard)


def start_venue_weeks(
    raw: DataFrame, dim_match: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Aggregate runs and wickets by venue and week (Monday to Sunday), using each delivery's event date.

    Each batch is pre-aggregated by match before the venue join. Late rows are added to their week like any other.
    """
    venue_lookup = Lookup.saved(dim_match.select("match_id", "venue_name"), "match_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy("match_id", "match_date").agg(
            F.count("*").alias("deliveries"),
            sum_or_zero("runs_scored").alias("runs"),
            sum_or_zero("bowler_wicket").alias("wickets"),
        )
        with_week_df = daily_df.withColumn(
            "week_start", F.trunc(F.expr(parse_date("trim(match_date)")), "week")
        )
        with_venue_df = join_lookups(
            with_week_df, venue_lookup.by("match_id", venue="venue_name"), even=True
        )
        VENUE_WEEKS.append(
            store, _aggregate_venue_weeks(with_venue_df.dropna()), batch_id
        )

    stream_df = raw.select("match_id", "match_date", "runs_scored", "bowler_wicket")
    return VENUE_WEEKS.start(stream_df, store, every, write_batch)
