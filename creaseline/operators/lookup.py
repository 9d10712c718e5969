"""Lookup joins that enrich a large, possibly skewed table from tables with one row per key.

A lookup table below Spark's auto-broadcast threshold is left to the planner; any other is measured first.
If it fits the session's ``BROADCAST_LIMIT_CONF`` setting, it is broadcast. Otherwise it uses a shuffle join
with hot keys salted across several tasks. Very small tables can optionally be inlined into the plan as
literals to avoid the join entirely.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.measures import sum_or_zero
from creaseline.functions.text import quoted
from creaseline.session import create_local_frame
from creaseline.sources.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_LIMIT_CONF = "spark.creaseline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_SALT = "_salt"
_SEED = "_seed"
_BYTES_PER_CELL = 16
_MAX_INLINE_ROWS = 100
_HOT_KEY_SAMPLE_FRACTION = 0.01
_SEED_COLUMNS = 6
_FILTER_WORDS = 8
_KEYS_PER_FILTER_BLOCK = 32


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether ``size_in_bytes`` is within the broadcast limit."""
    return size_in_bytes <= _get_broadcast_limit(spark)


def _is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether Spark will broadcast the table automatically, based on the size of its underlying files."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_hash_table_bytes(cell_count: int) -> int:
    """Estimate the memory used by a join hash table holding ``cell_count`` fixed-width values."""
    return cell_count * _BYTES_PER_CELL


class _HotKeys:
    """Detects and salts hot keys: for each join key of ``rows``, the values too frequent for one shuffle partition.

    Detection uses a single sample, which affects only the partitioning, never the join result.
    Each join key has fewer hot values than there are shuffle partitions, so they are always safe to broadcast.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[tuple[str, ...]]):
        self._schema = rows.schema
        spark = rows.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Append a constant to the key hashes; its count gives the total sample size.
        hashes = F.array(
            *(self._hash(key, key) for key in keys), F.lit(0).cast("bigint")
        )
        sample_df = rows.select(hashes.alias("hashes")).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        key_counts = (
            sample_df.select(F.posexplode("hashes")).groupBy("pos", "col").count()
        )
        most_frequent = key_counts.orderBy(F.desc("count")).take(
            len(keys) * num_partitions + 1
        )
        skew_threshold = max(
            [1, *(count / num_partitions for _, _, count in most_frequent)]
        )
        hot_keys = [
            (key_index, key_hash, math.ceil(4 * n / skew_threshold))
            for key_index, key_hash, n in most_frequent
            if n > skew_threshold
        ]
        self._splits = {
            key: create_local_frame(
                spark,
                [row[1:] for row in hot_keys if row[0] == key_index],
                "_key_hash bigint, _splits int",
            )
            for key_index, key in enumerate(keys)
        }

    def split(self, rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
        """Salt the large side of the join using its seed column."""
        return self._salted(
            rows, key, key, f"cast(pmod({_SEED}, coalesce(_splits, 1)) AS int)"
        )

    def replicate(
        self, table: DataFrame, columns: Sequence[str], key: tuple[str, ...]
    ) -> DataFrame:
        """Replicate the lookup side's hot-key rows once per salt value; its ``columns`` correspond to ``key``."""
        return self._salted(
            table, columns, key, "explode(sequence(0, coalesce(_splits, 1) - 1))"
        )

    def _hash(self, columns: Sequence[str], key: tuple[str, ...]) -> Column:
        key_types = [self._schema[name].dataType for name in key]
        return F.xxhash64(
            *(
                F.col(quoted(name)).try_cast(dtype)
                for name, dtype in zip(columns, key_types, strict=True)
            )
        )

    def _salted(
        self,
        df: DataFrame,
        columns: Sequence[str],
        key: tuple[str, ...],
        salt_expr: str,
    ) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", self._hash(columns, key))
        joined_df = hashed_df.join(F.broadcast(self._splits[key]), "_key_hash", "left")
        return joined_df.withColumn(_SALT, F.expr(salt_expr)).drop(
            "_key_hash", "_splits"
        )


def _size_in_bytes(table: DataFrame) -> Column:
    size_exprs = [str(estimate_hash_table_bytes(len(table.columns)))]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0L)")
        if dtype == "array<string>":
            size_exprs.append(
                f"coalesce(octet_length(array_join({quoted(name)}, '')), 0L)"
            )
        if dtype.startswith("array"):
            size_exprs.append(
                f"coalesce(array_size({quoted(name)}), 0L) * {_BYTES_PER_CELL}"
            )
    return sum_or_zero(F.expr(" + ".join(size_exprs)))


class Lookup:
    """A lookup table of scalars or arrays of scalars, with at most one row per key.

    Its size is computed lazily unless ``size_in_bytes`` is given.
    """

    def __init__(self, table: DataFrame, *key: str, size_in_bytes: int | None = None):
        self.table = table
        self.key = key
        self._size = size_in_bytes

    @classmethod
    def saved(cls, table: DataFrame, *key: str) -> Lookup:
        """Create a checkpointed lookup to avoid recomputing an expensive table, measuring its size in the same pass."""
        table, metrics = checkpoint_with_metrics(table, size=_size_in_bytes(table))
        return cls(table, *key, size_in_bytes=metrics["size"])

    @property
    def size(self) -> int:
        """The table's estimated in-memory size during a join, in bytes."""
        if self._size is None:
            self._size = self.table.agg(_size_in_bytes(self.table)).collect()[0][0]
        return self._size

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return _is_auto_broadcast(self.table) or _can_broadcast(
            self.table.sparkSession, self.size
        )

    @cached_property
    def few_rows(self) -> list[Row] | None:
        """The rows with a non-null key, or None if the key is composite or there are too many rows to inline."""
        if len(self.key) > 1:
            return None
        rows = self.table.filter(f"{quoted(self.key[0])} IS NOT NULL").take(
            _MAX_INLINE_ROWS + 1
        )
        return rows if len(rows) <= _MAX_INLINE_ROWS else None

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if it fits the limit, for custom joins on non-skewed keys."""
        return (
            F.broadcast(self.table)
            if _can_broadcast(self.table.sparkSession, self.size)
            else self.table
        )

    def by(self, *on: str, **labels: str) -> LookupJoin:
        """Define a join on the columns ``on``; ``labels`` maps each output column to its lookup table column."""
        return LookupJoin(self, on, labels)


@dataclass(frozen=True)
class LookupJoin:
    """The specification of a single join against a lookup table; see :meth:`Lookup.by`."""

    lookup: Lookup
    on: tuple[str, ...]
    labels: Mapping[str, str]

    @property
    def pairs(self) -> dict[str, str]:
        """A mapping from each join key column of :meth:`table` to the matching left-side column."""
        return {f"_key_{i}": name for i, name in enumerate(self.on)}

    def table(self) -> DataFrame:
        """Select the lookup's key and label columns, aliased for the join."""
        aliases = {**dict(zip(self.pairs, self.lookup.key, strict=True)), **self.labels}
        return self.lookup.table.selectExpr(
            *(f"{quoted(name)} AS {quoted(alias)}" for alias, name in aliases.items())
        )

    def inlined(self) -> dict[str, Column]:
        """Return each label column as a lookup in a map literal built from ``few_rows``."""
        [key], [on] = self.lookup.key, self.on

        def build_literal_array(name: str) -> Column:
            dtype = self.lookup.table.schema[name].dataType
            return F.array(
                *(F.lit(row[name]).cast(dtype) for row in self.lookup.few_rows)
            )

        label_maps = {
            label: F.map_from_arrays(
                build_literal_array(key), build_literal_array(name)
            )
            for label, name in self.labels.items()
        }
        return {
            label: F.try_element_at(label_map, F.col(quoted(on)))
            for label, label_map in label_maps.items()
        }


def join_lookups(
    rows: DataFrame, *joins: LookupJoin, even: bool = False, inline: bool = False
) -> DataFrame:
    """Left-join the lookups' label columns onto ``rows``, keeping each row once. Null or unmatched keys give nulls.

    Set ``even`` when ``rows`` has no key skew to skip hot-key sampling. Streaming input cannot be sampled;
    its micro-batch size bounds the task size instead. Broadcast joins are applied last so that their columns
    are not shuffled.

    ``inline`` eagerly collects the lookup tables and, if all are small enough, replaces the joins with map literals.
    This helps when rows are too wide for whole-stage codegen, where each join copies every row twice.
    """
    if inline and all(join.lookup.few_rows for join in joins):
        return rows.withColumns(
            {label: value for join in joins for label, value in join.inlined().items()}
        )

    shuffle_joins, broadcast_joins = [], []
    for join in joins:
        table = join.table()
        if _is_auto_broadcast(table):
            broadcast_joins.append((join, table))
        elif _can_broadcast(rows.sparkSession, join.lookup.size):
            broadcast_joins.append((join, F.broadcast(table)))
        else:
            shuffle_joins.append((join, table))

    enriched_df = rows
    if shuffle_joins and not even and not rows.isStreaming:
        hot_keys = _HotKeys(
            rows, list(dict.fromkeys(join.on for join, _ in shuffle_joins))
        )
        enriched_df = rows.withColumn(_SEED, _seed(rows))
        for join, table in shuffle_joins:
            replicated_df = hot_keys.replicate(
                table, list(join.pairs), join.on
            ).withColumnRenamed(_SALT, "_key_salt")
            enriched_df = _left_join(
                hot_keys.split(enriched_df, join.on),
                replicated_df,
                {**join.pairs, "_key_salt": _SALT},
            )
        enriched_df, shuffle_joins = enriched_df.drop(_SEED, _SALT), []
    for join, table in (*shuffle_joins, *broadcast_joins):
        enriched_df = _left_join(enriched_df, table, join.pairs)
    if len(broadcast_joins) == len(joins):
        return enriched_df
    return enriched_df.selectExpr(
        *map(
            quoted, (*rows.columns, *(label for join in joins for label in join.labels))
        )
    )


class KeyBloomFilter:
    """A Bloom filter sized for about ``count`` 64-bit key hashes, used to prune rows before a shuffle.

    It has no false negatives but allows some false positives. It always fits the ``BROADCAST_LIMIT_CONF`` setting;
    at the default limit, the false positive rate rises beyond about 15 million keys.
    """

    def __init__(self, keys: DataFrame, key_hash: str, count: int):
        max_blocks = _get_broadcast_limit(
            keys.sparkSession
        ) // estimate_hash_table_bytes(1 + _FILTER_WORDS)
        self._blocks = max(1, min(count // _KEYS_PER_FILTER_BLOCK, max_blocks))
        word_exprs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in self._bits(key_hash).items()
        )
        self._table = checkpoint(
            keys.groupBy(F.expr(f"{self._block(key_hash)} AS _block")).agg(*word_exprs)
        )

    def candidates(self, rows: DataFrame, key_hash: str) -> DataFrame:
        """Return the rows whose ``key_hash``, a SQL expression, might be in the filter."""
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in self._bits(key_hash).items()
        )
        return rows.join(
            F.broadcast(self._table),
            F.expr(f"_block = {self._block(key_hash)} AND {all_bits_set}"),
            "semi",
        )

    def _block(self, key_hash: str) -> str:
        return f"pmod(xxhash64({key_hash}), {self._blocks})"

    @staticmethod
    def _bits(key_hash: str) -> dict[str, str]:
        """Return the single-bit mask that a key sets in each word of its block."""
        return {
            f"_word_{n}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_FILTER_WORDS)
        }


def _left_join(
    rows: DataFrame, table: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    condition = " AND ".join(
        f"{quoted(left_col)} = {right_col}" for right_col, left_col in join_keys.items()
    )
    return rows.join(table, F.expr(condition), "left").drop(*join_keys)


def _seed(rows: DataFrame) -> Column:
    """Return a per-row salt seed that, unlike a random one, is stable across task retries.

    The leading columns distribute rows within an input partition; the partition id distributes identical rows.
    """
    scalar_cols = [quoted(name) for name, dtype in rows.dtypes if "<" not in dtype]
    return F.xxhash64(F.spark_partition_id(), *scalar_cols[:_SEED_COLUMNS])
