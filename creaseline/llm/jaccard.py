"""Exact Jaccard self-join on word shingles, using the size-aware heavy-light algorithm.

Similar sets share a minimum number of elements (the *support*) among their rarest elements (the *prefix*). Only
prefixes are shuffled at first: prefix filtering prunes most documents, and identical sets are deduplicated. The
remaining sets are sorted into blocks of bounded size to co-locate likely matches, and :mod:`heavy_light` joins each
block. A set is then replicated to probe another block only if it still shares enough posting lists with other
components there. The cost of a near-duplicate cluster, or of texts with a common passage, is therefore roughly
linear in the number of documents rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.text import quoted
from creaseline.llm.heavy_light import HeavyLightJoin, min_overlap
from creaseline.llm.shingles import FrequencySketch, compute_shingle_sets
from creaseline.llm.tables import select_id_and_text
from creaseline.llm.tasks import (
    Batches,
    from_lists,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
    to_lists,
)
from creaseline.operators.components import connected_components
from creaseline.operators.frames import ensure_parallelism
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.operators.sequences import add_running_totals
from creaseline.sources.workspace import checkpoint, delete_checkpoints

# Extend each prefix by one element per this many set elements. Each extra element raises the required support by one.
_PREFIX_EXTENSION = 10
# Fixed overhead, in shingles, added to each set's size so that the number of sets per block is also bounded.
_SET_OVERHEAD = 128
# Minimum component size for using a representative probe. Below this, probing with every member is cheap enough.
_MEMBERS_PER_PROBE = 8


class _UnresolvedSets(NamedTuple):
    """Sets that may still match a different component in another block, along with their supporting postings."""

    sets: Lookup
    postings: DataFrame


class JaccardJoin:
    """Self-join matching ``documents`` whose ``shingle_words``-word shingle sets have similarity >= ``threshold``.

    The threshold check uses integer arithmetic, so pairs exactly at the threshold match. Shingles are compared by
    64-bit hash. A task holds at most about ``2 * block_shingles`` shingles, or a single document if that is larger.
    Text is never truncated.

    Null or blank text has no shingles and never matches. Rows with a null ``doc_id`` and extra columns are ignored.
    Each id must identify one text; duplicate rows are preserved in :meth:`groups`. Empty input yields no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        block_shingles: int = 2**19,
    ):
        if not 0 < threshold <= 1 or min(shingle_words, block_shingles) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes positive"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._block_shingles = block_shingles
        texts = ensure_parallelism(
            select_id_and_text(documents).filter("doc_id IS NOT NULL"), "doc_id"
        )
        order = texts.sparkSession.sparkContext.broadcast(
            FrequencySketch.of(texts, shingle_words)
        )
        prefixes = checkpoint(
            _compute_prefixes(texts, order, shingle_words, self._threshold)
        )

        digests = (
            prefixes.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"), F.expr("count(*) n"))
        )
        duplicate_digests = Lookup.saved(digests.filter("n > 1").drop("n"), "digest")
        members = join_lookups(
            prefixes.select("doc_id", "size", "digest"),
            duplicate_digests.by("digest", first="first"),
        )
        self._members = checkpoint(
            members.selectExpr("doc_id", "size", "coalesce(first, doc_id) AS first")
        )
        duplicate_ids = Lookup(
            self._members.filter("doc_id != first").select("doc_id"), "doc_id"
        )
        self._postings = checkpoint(
            _filter_candidate_postings(
                prefixes.join(duplicate_ids.for_join(), "doc_id", "left_anti")
            )
        )
        delete_checkpoints(prefixes)

        blocks = Lookup.saved(self._blocks(), "doc_id")
        sets = checkpoint(
            _compute_full_sets(
                texts.join(blocks.for_join(), "doc_id"), order, shingle_words
            )
        )
        self._sets = sets.withColumns({"part": F.lit(-1), "label": F.col("doc_id")})
        order.unpersist()

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and two group ids, either of which may be its own ``doc_id``.

        ``component_id`` is the minimum id in its connected component. ``representative_id`` is the minimum id among
        documents with an identical shingle set.
        """
        local_components = self._join_blocks(self._sets)
        labels = Lookup.saved(
            local_components.selectExpr("doc_id", "block", "root AS label"), "doc_id"
        )
        unresolved = self._open(self._postings, labels)
        if (
            unresolved.sets.size
            and (representative_probes := Lookup.saved(self._scouts(unresolved))).size
        ):
            labels = self._relabelled(
                labels, self._gathered(representative_probes.table, unresolved)
            )
            unresolved = self._open(unresolved.postings, labels)
        if (
            unresolved.sets.size
            and (
                probes := Lookup.saved(
                    self._all_visits(self._without_loners(unresolved))
                )
            ).size
        ):
            labels = self._relabelled(labels, self._gathered(probes.table, unresolved))
        return join_lookups(
            self._members, labels.by("first", label="label")
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(label, first) AS component_id",
            "first AS representative_id",
        )

    def links(self) -> DataFrame:
        """Return every matching pair ``a`` < ``b`` of representatives of distinct sets, with its ``similarity``."""
        threshold = self._threshold

        def find_block_pairs(table: pa.Table) -> pa.Table:
            table, join = _build_block_join(table, threshold)
            ids = table["doc_id"].to_numpy()
            pairs = [(ids[:0], ids[:0], np.empty(0))]
            for probe, matches, similarities in join.links():
                pairs.append(
                    (
                        np.minimum(ids[matches], ids[probe]),
                        np.maximum(ids[matches], ids[probe]),
                        similarities,
                    )
                )
            return pa.table(
                list(map(np.concatenate, zip(*pairs, strict=True))),
                ["a", "b", "similarity"],
            )

        labels = Lookup.saved(
            self._sets.select("doc_id", "block", "label").distinct(), "doc_id"
        )
        unresolved = self._open(self._postings, labels)
        probes = checkpoint(self._all_visits(self._without_loners(unresolved)))
        blocks = self._sets.unionByName(self._gathered(probes, unresolved)).groupBy(
            "block", "part"
        )
        return (
            blocks.applyInArrow(
                find_block_pairs, "a bigint, b bigint, similarity double"
            )
            .filter("a < b")
            .distinct()
        )

    def _least_overlap(self) -> str:
        """Return SQL for the minimum overlap a set of ``size`` needs to match, which is also a match's minimum size."""
        threshold = self._threshold
        return f"((size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator})"

    def _is_supported(self) -> Column:
        """Return a predicate checking that ``count`` postings meet the minimum support for a set of ``size``."""
        return F.expr(f"count > {self._least_overlap()} div {_PREFIX_EXTENSION}")

    def _blocks(self) -> DataFrame:
        """Assign sets with enough support to blocks by minimum shared shingle, on which similar sets tend to agree."""
        sets = self._postings.groupBy("doc_id", "size").agg(
            F.min("shingle").alias("anchor"), F.expr("count(*) count")
        )
        weight = F.col("size") + _SET_OVERHEAD
        with_totals = add_running_totals(
            sets.filter(self._is_supported()), [], ["anchor", "doc_id"], volume=weight
        )
        return with_totals.selectExpr(
            "doc_id", f"volume div {self._block_shingles} AS block"
        )

    def _open(self, postings: DataFrame, labels: Lookup) -> _UnresolvedSets:
        """Find unresolved sets. Only posting lists spanning multiple blocks and components can yield new matches."""
        label_lookup = labels.by("doc_id", block="block", label="label")
        labelled = join_lookups(
            postings.select("shingle", "doc_id", "size", "leads"),
            label_lookup,
            even=True,
        ).dropna()
        is_unresolved = F.expr(
            "min(block) < max(block) AND min(label) < max(label) AND any(leads) AS is_open"
        )
        shingles = (
            labelled.groupBy("shingle")
            .agg(F.min("block").alias("first_block"), is_unresolved)
            .filter("is_open")
        )
        first_blocks = Lookup.saved(shingles.drop("is_open"), "shingle").by(
            "shingle", first_block="first_block"
        )
        postings = checkpoint(
            join_lookups(labelled, first_blocks).dropna().repartition("doc_id")
        )
        posting_counts = postings.groupBy("doc_id", "size", "block", "label").count()
        sets = Lookup.saved(
            posting_counts.filter(self._is_supported()).drop("count"), "doc_id"
        )
        return _UnresolvedSets(
            sets, postings.join(sets.for_join(), "doc_id", "left_semi")
        )

    def _scouts(self, unresolved: _UnresolvedSets) -> DataFrame:
        """Select one representative per large component to probe the first block of its posting lists.

        This merges clusters that were split across blocks.
        """
        cross_block = unresolved.postings.filter("block != first_block").groupBy(
            "doc_id", "size", "label", "first_block"
        )
        groups = (
            cross_block.count()
            .filter(self._is_supported())
            .groupBy("label", F.col("first_block").alias("block"))
        )
        representatives = groups.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("members")
        )
        return representatives.filter(F.col("members") >= _MEMBERS_PER_PROBE).select(
            "doc_id", "block"
        )

    def _without_loners(self, unresolved: _UnresolvedSets) -> DataFrame:
        """Return the postings of sets that share enough shingles with other unresolved sets to possibly match.

        This uses exact counts over the full sets, because prefix ordering is only approximate and a moderately
        frequent passage can fill a prefix.
        """
        full_sets = self._sets.select("doc_id", "shingles").join(
            unresolved.sets.for_join(), "doc_id", "left_semi"
        )
        by_shingle = full_sets.selectExpr(
            "doc_id", "explode_outer(shingles) AS shingle"
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            F.expr("if(min(doc_id) = max(doc_id), min(doc_id), NULL) AS doc_id")
        ).dropna()
        singleton_counts = (
            singletons.groupBy("doc_id")
            .count()
            .join(unresolved.sets.for_join(), "doc_id")
        )
        pruned_ids = Lookup.saved(
            singleton_counts.filter(f"size - count < {self._least_overlap()}").select(
                "doc_id"
            )
        )
        return unresolved.postings.join(pruned_ids.for_join(), "doc_id", "left_anti")

    def _all_visits(self, postings: DataFrame) -> DataFrame:
        """Return probes covering all cross-block candidate pairs. The set from the smaller component is replicated."""
        weights = Lookup.saved(postings.groupBy("label").count(), "label").by(
            "label", weight="count"
        )
        ranked = join_lookups(postings, weights).withColumn(
            "rank", F.struct("weight", "label")
        )
        targets = checkpoint(
            ranked.groupBy("shingle", F.col("block").alias("host")).agg(
                F.max("rank").alias("best")
            )
        )
        top_labels = Lookup.saved(
            targets.groupBy("shingle").agg(F.max("best")["label"].alias("top")),
            "shingle",
        )
        sources = (
            join_lookups(ranked, top_labels.by("shingle", top="top"))
            .filter("label != top")
            .groupBy("shingle", "block")
        )
        source_lists = sources.agg(
            F.sort_array(F.collect_set(F.struct("doc_id", "size", "rank"))).alias(
                "party"
            )
        )

        # Many posting lists in a block have identical members, so aggregate the lists before exploding them.
        lower_ranked = F.expr("filter(party, member -> member.rank < best) AS party")
        list_counts = (
            source_lists.join(targets, "shingle")
            .filter("host != block")
            .groupBy("host", lower_ranked)
            .count()
        )
        probes = list_counts.selectExpr(
            "host AS block", "count", "inline(party)"
        ).groupBy("doc_id", "size", "block")
        return (
            probes.agg(F.sum("count").alias("count"))
            .filter(self._is_supported())
            .select("doc_id", "block")
        )

    def _gathered(self, probes: DataFrame, unresolved: _UnresolvedSets) -> DataFrame:
        """Salt each block's probes into parts of bounded size, and replicate its unresolved sets to every ``part``."""
        probes = join_lookups(
            probes, unresolved.sets.by("doc_id", size="size", label="label"), even=True
        )
        num_parts = F.ceil(
            F.sum(F.col("size") + _SET_OVERHEAD) / self._block_shingles
        ).alias("parts")
        parts = Lookup.saved(probes.groupBy("block").agg(num_parts), "block").by(
            "block", parts="parts"
        )
        columns = ("doc_id", "label", "block")
        salted = join_lookups(probes, parts).selectExpr(
            *columns, "pmod(xxhash64(doc_id), parts) AS part"
        )
        replicas = join_lookups(unresolved.sets.table, parts, even=True).selectExpr(
            *columns, "explode(sequence(0, parts - 1))"
        )
        return self._sets.select("doc_id", "shingles").join(
            Lookup.saved(salted.union(replicas)).for_join(), "doc_id"
        )

    def _relabelled(self, labels: Lookup, colocated_sets: DataFrame) -> Lookup:
        components = connected_components(
            self._join_blocks(colocated_sets).selectExpr("label AS a", "root AS b")
        )
        relabelled = join_lookups(
            labels.table, components.by("label", root="component")
        )
        return Lookup.saved(
            relabelled.selectExpr("doc_id", "block", "coalesce(root, label) AS label"),
            "doc_id",
        )

    def _join_blocks(self, sets: DataFrame) -> DataFrame:
        """Compute each set's ``root``: the minimum label in its connected component within a (block, part) group."""
        threshold = self._threshold

        def join_block(table: pa.Table) -> pa.Table:
            table, join = _build_block_join(table, threshold)
            roots = pa.array(join.components(table["label"].to_numpy()))
            unique_indices = np.unique(table["doc_id"], return_index=True)[1]
            return (
                table.select(["doc_id", "block", "label"])
                .append_column("root", roots)
                .take(unique_indices)
            )

        schema = "doc_id bigint, block bigint, label bigint, root bigint"
        return sets.groupBy("block", "part").applyInArrow(join_block, schema)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :meth:`JaccardJoin.groups` component, preserving all columns.

    Blank texts and rows with a null ``doc_id`` are all retained. Duplicate rows are reduced to one.
    """
    groups = JaccardJoin(documents, threshold, shingle_words).groups()
    keep_flags = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.expr("any(doc_id = component_id) AS stays")
    )
    duplicates = Lookup.saved(
        keep_flags.filter("rows > 1 OR NOT stays").drop("rows"), "doc_id"
    )
    deduplicated = documents.join(duplicates.for_join(), "doc_id", "left_anti")
    if not duplicates.table.filter("stays").isEmpty():
        duplicate_rows = documents.join(
            duplicates.for_join().filter("stays"), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select(*map(quoted, documents.columns))


def _map_ordered_sets(
    texts: DataFrame,
    order: Broadcast,
    width: int,
    build_columns: Callable[[pa.RecordBatch, list], dict],
    schema: str,
) -> DataFrame:
    """Apply ``build_columns`` to each batch and its per-text (shingles, frequency bounds), sorted rarest first."""

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ordered = list(
                map(
                    order.value.rarest_first, compute_shingle_sets(batch["text"], width)
                )
            )
            yield pa.record_batch(build_columns(batch, ordered))

    return map_batches(texts, process_partition, schema)


def _compute_prefixes(
    texts: DataFrame, order: Broadcast, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's size, digest and prefix. The prefix omits shingles that the sketch proves unique to the set.

    For the smaller set of a matching pair, the required support lies within an even shorter prefix: the first
    ``leading`` shingles. The first ``rare`` shingles are guaranteed to have short posting lists.
    """

    def build_columns(batch: pa.RecordBatch, ordered: list) -> dict:
        sizes = np.array([len(shingles) for shingles, _ in ordered])
        num_unique, num_rare = np.array(
            [
                bounds.searchsorted([1, order.value.rare_bound], "right")
                for _, bounds in ordered
            ]
        ).T
        ratios = threshold, 2 * threshold / (1 + threshold)
        stops, num_leading = (
            sizes - min_overlap(sizes, ratio) + 1 + sizes // _PREFIX_EXTENSION
            for ratio in ratios
        )
        prefixes = [
            shingles[start:stop]
            for (shingles, _), start, stop in zip(
                ordered, num_unique, stops, strict=True
            )
        ]
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles, _ in ordered],
            "prefix": _to_list_array(prefixes),
            "leading": num_leading - num_unique,
            "rare": num_rare - num_unique,
        }

    schema = "doc_id bigint, size bigint, digest binary, prefix array<bigint>, leading bigint, rare bigint"
    return _map_ordered_sets(texts, order, width, build_columns, schema)


def _compute_full_sets(texts: DataFrame, order: Broadcast, width: int) -> DataFrame:
    def build_columns(batch: pa.RecordBatch, ordered: list) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "block": batch["block"],
            "shingles": _to_list_array([shingles for shingles, _ in ordered]),
        }

    return _map_ordered_sets(
        texts,
        order,
        width,
        build_columns,
        "doc_id bigint, block bigint, shingles array<bigint>",
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_lists(
        np.concatenate(sets).view(np.int64), lengths_to_offsets(list(map(len, sets)))
    )


def _filter_candidate_postings(prefixes: DataFrame) -> DataFrame:
    """Keep postings whose lists may contain a match. Only short lists are shuffled and checked; others pass through."""
    postings = prefixes.selectExpr(
        "doc_id", "size", "leading", "rare", "posexplode(prefix) AS (place, shingle)"
    )
    columns = ("shingle", "doc_id", "size", "place < leading AS leads")
    shingle_window = Window.partitionBy("shingle")
    is_shared = (F.count("*").over(shingle_window) > 1) & F.max("leads").over(
        shingle_window
    )
    rare_postings = (
        postings.filter("place < rare")
        .selectExpr(*columns)
        .withColumn("is_shared", is_shared)
    )
    return (
        rare_postings.filter("is_shared")
        .drop("is_shared")
        .union(postings.filter("place >= rare").selectExpr(*columns))
    )


def _build_block_join(
    table: pa.Table, threshold: Fraction
) -> tuple[pa.Table, HeavyLightJoin]:
    table = table.take(
        np.lexsort(
            [
                table["doc_id"].to_numpy(),
                pc.list_value_length(table["shingles"]).to_numpy(),
            ]
        )
    )
    shingles, offsets = from_lists(table["shingles"])
    return table, HeavyLightJoin(np.split(shingles, offsets[1:-1]), threshold)
