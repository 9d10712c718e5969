"""Deduplicate cumulative conversation snapshots and render the result as training text.

A service that logs the full history with every request produces many conversations that are prefixes of longer
ones. Each prefix gets a rolling hash: the previous prefix's hash XOR a hash of the next turn and its position.
A conversation is dropped if its full hash matches a proper prefix of another. Deduplication uses only hashes, so
the text is shuffled once. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.operators.lookup import LookupJoin, Lookup, join_lookups
from creaseline.operators.sequences import add_running_totals
from creaseline.sources.workspace import checkpoint

# Each prefix has two independent 64-bit rolling hashes.
_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_KEY = ("position", *_HASH_COLUMNS)
_TURN_COLUMNS = ("conv_id", "turn", "digest")
_DIGEST_CHARACTERS = 20
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters written around a turn's role and text. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"

    def render(self, turn: Column) -> Column:
        role = self._defused(turn["role"])
        text = self._defused(turn["text"])
        return F.concat(
            F.lit(self.start),
            role,
            F.lit(self.after_role),
            text,
            F.lit(self.end + self.after_turn),
        )

    def _defused(self, text: Column) -> Column:
        """Escape turn markers in the content by inserting a space, to prevent injection of fake turns."""
        for marker in (self.start, self.end):
            if len(marker.strip()) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


CHAT_ML = ChatTemplate()


def deduplicate_and_render(
    chat_logs: DataFrame, template: ChatTemplate = CHAT_ML, turns_per_part: int = 4096
) -> DataFrame:
    """Render the conversations in ``chat_logs`` (conv_id, turn, role, text) that are not a prefix of a longer one.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``text``. Identical conversations are deduplicated
    to the smallest id and counted in ``n_copies``. Each conversation is one row (part 0) unless it exceeds
    ``turns_per_part`` turns, in which case it is compared in full but rendered in parts to bound task memory.

    Turns are ordered by ``turn``, nulls last, with ties broken by content digest; only their order is compared, not
    their numbers. Duplicate rows count once. A null role becomes ``unknown`` and null text becomes empty; text is
    never truncated. Rows with a null ``conv_id`` and extra columns are ignored. Empty input returns no rows.
    """
    turns = chat_logs.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    content = F.concat_ws(":", F.length("role"), "role", "text")
    turns = turns.withColumn(
        "digest",
        F.substring(F.base64(F.unhex(F.sha2(content, 256))), 1, _DIGEST_CHARACTERS),
    )
    digests = checkpoint(turns.select(*_TURN_COLUMNS))
    overflow_parts = _assign_overflow_parts(digests, turns_per_part)

    def group_into_parts(df: DataFrame, *extra_columns: str) -> DataFrame:
        parts = join_lookups(df, overflow_parts).groupBy(
            "conv_id", F.coalesce("part", F.lit(0)).alias("part")
        )
        return parts.agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "digest", *extra_columns))
            ).alias("turns")
        )

    maximal = _find_maximal_conversations(
        checkpoint(_compute_prefix_hashes(group_into_parts(digests), turns_per_part))
    )
    maximal = maximal.withColumn(
        "part", F.expr(f"explode(sequence(0, (n_turns - 1) div {turns_per_part}))")
    )
    rendered_text = F.array_join(F.transform("turns", template.render), "").alias(
        "text"
    )
    deduplicated = group_into_parts(turns, "role", "text").join(
        maximal, ["conv_id", "part"]
    )
    return deduplicated.select("conv_id", "part", "n_turns", "n_copies", rendered_text)


def _assign_overflow_parts(digests: DataFrame, turns_per_part: int) -> LookupJoin:
    """Return a lookup join that assigns a ``part`` to turns beyond the first part of their conversation."""
    oversized = Lookup.saved(
        digests.groupBy("conv_id").count().filter(F.col("count") > turns_per_part),
        "conv_id",
    )
    turns = (
        join_lookups(digests, oversized.by("conv_id", rows="count"))
        .filter("rows IS NOT NULL")
        .select(*_TURN_COLUMNS)
        .distinct()
    )
    numbered = add_running_totals(
        turns, ["conv_id"], ["turn", "digest"], position=F.lit(1)
    )
    parts = numbered.selectExpr(
        *_TURN_COLUMNS, f"(position - 1) div {turns_per_part} AS part"
    ).filter("part > 0")
    return Lookup.saved(parts, *_TURN_COLUMNS).by(*_TURN_COLUMNS, part="part")


def _compute_prefix_hashes(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute the prefix hash at each 1-based ``position``, with ``is_whole`` marking the full conversation.

    Each part's rolling hash is seeded with the cumulative XOR of the preceding parts.
    """
    first_position = f"part * {turns_per_part} + 1"
    hash_exprs = ", ".join(
        f"xxhash64('{name}', {first_position} + at, one.digest) AS {name}"
        for name in _HASH_COLUMNS
    )
    steps_expr = f"transform(turns, (one, at) -> struct({first_position} + at AS position, {hash_exprs})) AS steps"
    conversation_window = "PARTITION BY conv_id ORDER BY part"
    seed_exprs = [
        f"""coalesce(bit_xor(aggregate(steps, 0L, (so_far, step) -> so_far ^ step.{name}))
            OVER ({conversation_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_{name}"""
        for name in _HASH_COLUMNS
    ]
    length_expr = "sum(size(steps)) OVER (PARTITION BY conv_id) AS length"
    parts = parts.selectExpr("conv_id", "part", steps_expr)
    seeded_parts = parts.join(
        parts.selectExpr("conv_id", "part", length_expr, *seed_exprs),
        ["conv_id", "part"],
    )
    part_window = "PARTITION BY conv_id, part ORDER BY position"
    rolling_hashes = [
        f"start_{name} ^ bit_xor({name}) OVER ({part_window}) AS {name}"
        for name in _HASH_COLUMNS
    ]
    turn_hashes = seeded_parts.selectExpr("*", "inline(steps)")
    return turn_hashes.selectExpr(
        "conv_id", "position", *rolling_hashes, "position = length AS is_whole"
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Anti-join full conversations against proper prefixes, aggregating both first to avoid skew on common prefixes."""
    grouped = prefixes.filter("is_whole").groupBy(*_PREFIX_KEY)
    distinct = grouped.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal = distinct.join(
        prefixes.filter("NOT is_whole").select(*_PREFIX_KEY).distinct(),
        list(_PREFIX_KEY),
        "left_anti",
    )
    return maximal.select("conv_id", F.col("position").alias("n_turns"), "n_copies")
