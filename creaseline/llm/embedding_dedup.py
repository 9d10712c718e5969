"""Near-duplicate vector detection using multi-index Hamming tables and exact cosine reranking.

Identical vectors are deduplicated first. The rest are encoded with :mod:`binary_codes`, and only the codes are
indexed. A full vector is shuffled only to buckets where it has a candidate match. Skewed buckets are split into
tiles of bounded size, and each tile emits one row per vector rather than one per pair.

Bucket skew mostly comes from groups of near-duplicates. Those within half the threshold angle of a *pivot* vector
form a *clique*: by the triangle inequality they all link, so their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creaseline.functions.measures import sum_or_zero
from creaseline.llm.binary_codes import CodeBook, fit_code_book, l2_normalize
from creaseline.llm.tasks import (
    Batches,
    from_lists,
    map_batches,
    expand_spans,
    to_lists,
)
from creaseline.operators.components import connected_components
from creaseline.operators.frames import union_all
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    delete_checkpoints,
)

_HASH_COLUMNS = ("hash_a", "hash_b")
_BUCKET_KEY = ("label", "dimensions", "table", "key")
_LINK_COLUMNS = ("number", "vec_id", "links", "root")
# Prevents floating-point rounding from admitting a vector to a clique.
_COSINE_MARGIN = 1e-9
_IS_VALID_EMBEDDING = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.995,
    sample_rows: int = 8192,
    tile_rows: int = 256,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings`` (vec_id, embedding, label).

    Two vectors link only if they have the same label and dimension and their double-precision cosine similarity is
    at least ``threshold``. The index is fitted on at most ``sample_rows`` distinct vectors to reach the target
    ``recall`` at the threshold, and higher recall for closer pairs; every vector is indexed. The vector with the
    smallest id in each connected component is marked ``kept``.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has no label.
    Identical vectors always link, including duplicate rows. Rows that share only their ``vec_id`` are compared
    independently, and those with links share a component. Rows with a null ``vec_id`` and extra columns are
    ignored. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1) or min(sample_rows, tile_rows) < 1:
        raise ValueError(
            "threshold and recall must be between 0 and 1, and the sizes positive"
        )
    hashes = {
        name: F.when(
            F.expr(_IS_VALID_EMBEDDING), F.xxhash64(F.lit(name), "label", "embedding")
        )
        for name in _HASH_COLUMNS
    }
    hashed = _select_embedding_columns(embeddings).withColumns(hashes)
    grouped = hashed.filter("hash_a IS NOT NULL").groupBy(
        *_HASH_COLUMNS, "label", "embedding"
    )
    unique_vectors = grouped.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    unique_vectors, count = checkpoint_with_count(
        unique_vectors.withColumn("number", F.monotonically_increasing_id())
    )

    code_book = fit_code_book(
        _sample_unit_vectors(unique_vectors, sample_rows),
        max(count, 1),
        threshold,
        recall,
    )
    links = _find_links(unique_vectors, code_book, threshold, tile_rows)

    components = connected_components(links.selectExpr("vec_id AS a", "root AS b"))
    link_counts = Lookup.saved(
        links.groupBy("number").agg(F.sum("links").alias("links")), "number"
    )
    clustered = join_lookups(
        unique_vectors.select(*_HASH_COLUMNS, "number", "vec_id", "copies"),
        link_counts.by("number", links="links"),
        components.by("vec_id", component="component"),
        even=True,
    ).selectExpr(
        *_HASH_COLUMNS,
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(component, vec_id) AS component",
    )
    linked = Lookup.saved(clustered.filter("links > 0"), *_HASH_COLUMNS).by(
        *_HASH_COLUMNS, links="links", component="component"
    )
    return (
        join_lookups(hashed.select("vec_id", *_HASH_COLUMNS), linked)
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.98,
    every: int = 100,
    block_rows: int = 2048,
) -> DataFrame:
    """Return one row with ``true_links`` and ``recall``, using vectors whose id is divisible by ``every`` as queries.

    ``results`` is the output of :func:`near_duplicates`. Ground truth comes from a blockwise brute-force comparison
    of the queries against all vectors. ``recall`` is null if the queries have no links.
    """
    valid_vectors, counts = checkpoint_with_metrics(
        _select_embedding_columns(embeddings).filter(_IS_VALID_EMBEDDING),
        rows=F.count("*"),
        queries=F.count_if(F.col("vec_id") % every == 0),
    )
    num_blocks = {side: count // block_rows + 1 for side, count in counts.items()}

    def group_by_tile(vectors: DataFrame, side: str, other_side: str) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(vec_id), {num_blocks[side]})",
            f"explode(sequence(0L, {num_blocks[other_side] - 1}))",
        )
        return (
            vectors.selectExpr("*", *tile_exprs)
            .toDF("id", "kind", "vector", side, other_side)
            .groupBy("queries", "rows")
        )

    def count_links(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        sides = [from_lists(side["vector"]) for side in (queries, corpus)]
        num_links = 0
        for length in np.intersect1d(*(np.diff(offsets) for _, offsets in sides)):
            (query_indices, a), (corpus_indices, b) = (
                _select_vectors_by_dimension(*side, length) for side in sides
            )
            same_label = (
                queries["kind"].to_numpy()[query_indices, None]
                == corpus["kind"].to_numpy()[corpus_indices]
            )
            num_links += np.count_nonzero(same_label & (a @ b.T >= threshold))
        return pa.table({"links": [int(num_links)]})

    is_query = F.col("vec_id") % every == 0
    tiles = group_by_tile(
        checkpoint(valid_vectors.filter(is_query)), "queries", "rows"
    ).cogroup(group_by_tile(valid_vectors, "rows", "queries"))
    link_counts = tiles.applyInArrow(count_links, "links bigint").unionByName(
        results.filter(is_query).select("n_links"), True
    )
    # Exclude each query's self-match.
    true_links = sum_or_zero("links") - counts["queries"]
    return link_counts.agg(
        true_links.alias("true_links"),
        F.try_divide(sum_or_zero("n_links"), true_links).alias("recall"),
    )


def _select_embedding_columns(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("bigint"), "label", "embedding"
    )


def _sample_unit_vectors(unique_vectors: DataFrame, rows: int) -> np.ndarray:
    """Sample by hash and return unit vectors of the most common dimension, or a placeholder for empty input."""
    values, offsets = from_lists(
        unique_vectors.orderBy(*_HASH_COLUMNS)
        .limit(rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if len(values) == 0:
        return np.ones((1, 1))
    return _select_vectors_by_dimension(
        values, offsets, Counter(np.diff(offsets).tolist()).most_common(1)[0][0]
    )[1]


def _select_vectors_by_dimension(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and L2-normalized vectors of the list column entries with the given length."""
    indices = np.flatnonzero(np.diff(offsets) == length)
    return indices, l2_normalize(
        values[expand_spans(offsets[indices], np.full(len(indices), length))].reshape(
            -1, length
        )
    )


def _find_links(
    unique_vectors: DataFrame, code_book: CodeBook, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each vector's link count (including duplicates) and smallest reachable id per tile or clique."""
    encoded = _with_bucket_keys(unique_vectors, code_book)
    entries = encoded.selectExpr("*", "posexplode(keys) AS (table, key)")
    bucket_sizes = Lookup.saved(
        entries.groupBy(*_BUCKET_KEY).count().filter("count > 1"), *_BUCKET_KEY
    )
    is_skewed = F.col("size") > tile_rows
    collisions = join_lookups(
        entries, bucket_sizes.by(*_BUCKET_KEY, size="count")
    ).filter("size > 1")
    entries, counts = checkpoint_with_metrics(collisions, crowded=F.count_if(is_skewed))
    delete_checkpoints(encoded, bucket_sizes.table)

    small_buckets = entries.filter(~is_skewed).withColumn("clique", F.col("number"))
    assignments = []
    links = []
    if counts["crowded"]:
        skewed = entries.filter(is_skewed)
        pivots = Lookup.saved(
            skewed.groupBy(*_BUCKET_KEY).agg(
                F.min_by("number", "hash_a").alias("pivot")
            ),
            *_BUCKET_KEY,
        )
        skewed = join_lookups(skewed, pivots.by(*_BUCKET_KEY, pivot="pivot"))
        cliques = _find_cliques(skewed, unique_vectors, threshold)
        assignments.append(_partition_skewed_buckets(skewed, cliques, tile_rows))
        links.append(cliques.table.select(*_LINK_COLUMNS))
        # Clique members can also share a small bucket; tag them to avoid double-counting their links.
        small_buckets = join_lookups(
            small_buckets.drop("clique"),
            cliques.by("number", clique="clique"),
            even=True,
        )
        small_buckets = small_buckets.withColumn(
            "clique", F.coalesce("clique", "number")
        )
    assignments.append(_partition_small_buckets(small_buckets, code_book.radius))

    tile_assignments = Lookup.saved(_in_tiles(union_all(assignments)))
    members = unique_vectors.select("number", "vec_id", "copies", "embedding").join(
        tile_assignments.for_join(), "number"
    )
    member = F.struct(
        "number",
        "vec_id",
        "copies",
        "clique",
        "is_row",
        "is_column",
        "keys",
        "embedding",
    )
    tiles = members.groupBy(*_BUCKET_KEY, "low_part", "high_part").agg(
        F.collect_list(member).alias("members")
    )
    links = checkpoint(
        union_all(
            [
                _rerank_candidates(
                    tiles.select("table", "members"), code_book.radius, threshold
                ),
                *links,
            ]
        )
    )
    delete_checkpoints(entries, tile_assignments.table)
    return links


def _with_bucket_keys(unique_vectors: DataFrame, code_book: CodeBook) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch in batches:
            values, offsets = from_lists(batch["embedding"])
            keys = np.empty((len(batch), code_book.tables), np.int32)
            for length in np.unique(np.diff(offsets)):
                indices, unit_vectors = _select_vectors_by_dimension(
                    values, offsets, length
                )
                keys[indices] = code_book.keys(unit_vectors)
            codes = to_lists(keys.ravel(), code_book.tables * np.arange(len(batch) + 1))
            yield batch.drop_columns("embedding").append_column("keys", codes)

    vectors = unique_vectors.select(
        "number",
        "hash_a",
        "label",
        F.size("embedding").alias("dimensions"),
        "embedding",
    )
    passthrough_schema = vectors.drop("embedding").schema.toNullable().toDDL()
    return checkpoint(
        map_batches(vectors, encode, f"{passthrough_schema}, keys array<int>")
    )


def _partition_small_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Assign each small bucket to a single part, keeping only vectors with a candidate outside their ``clique``.

    Each pair is assigned to the first table in which its keys collide.
    """
    others = entries.select(
        *(
            F.col(name).alias(f"other_{name}")
            for name in (*_BUCKET_KEY, "clique", "keys")
        )
    )
    distances = (
        "zip_with(keys, other_keys, (a, b) -> bit_count(bigint(a ^ b) & 4294967295))"
    )
    join_conditions = [
        *(f"{name} = other_{name}" for name in _BUCKET_KEY),
        "clique != other_clique",
        f"array_position({distances}, 0) = table + 1",
        f"aggregate({distances}, 0, (so_far, more) -> so_far + more) <= {radius}",
    ]
    candidates = entries.join(
        others, F.expr(" AND ".join(join_conditions)), "left_semi"
    )
    return candidates.selectExpr(
        "number", "keys", *_BUCKET_KEY, "clique", "0L AS part", "1L AS partners"
    )


def _find_cliques(
    skewed: DataFrame, unique_vectors: DataFrame, threshold: float
) -> Lookup:
    """Assign a ``clique`` to each vector near one of its buckets' pivots, with its ``links`` and ``root`` in it.

    Every table picks pivots by the same hash, so a group of near-duplicates tends to share one pivot.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + _COSINE_MARGIN

    def filter_near_pivot(batches: Batches) -> Batches:
        for batch in batches:
            sides, cosines = [
                from_lists(batch[side]) for side in ("embedding", "centre")
            ], np.empty(len(batch))
            for length in np.unique(np.diff(sides[0][1])):
                (indices, a), (_, b) = (
                    _select_vectors_by_dimension(*side, length) for side in sides
                )
                cosines[indices] = (a * b).sum(axis=1)
            yield batch.drop_columns(["embedding", "centre"]).filter(
                cosines >= min_cosine
            )

    pivot_pairs = Lookup.saved(skewed.select("number", "pivot").distinct())
    pivots = Lookup(
        pivot_pairs.table.selectExpr("pivot AS number").distinct(),
        size_in_bytes=pivot_pairs.size,
    )
    pivot_vectors = unique_vectors.select("number", "hash_a", "embedding").join(
        pivots.for_join(), "number", "left_semi"
    )
    pivot_vectors = Lookup.saved(pivot_vectors, "number")
    candidates = unique_vectors.select("number", "vec_id", "copies", "embedding").join(
        pivot_pairs.for_join(), "number"
    )
    candidates = join_lookups(
        candidates, pivot_vectors.by("pivot", rank="hash_a", centre="embedding")
    )
    matches = map_batches(
        candidates,
        filter_near_pivot,
        candidates.drop("embedding", "centre").schema.toNullable().toDDL(),
    )
    members = checkpoint(
        matches.groupBy("number", "vec_id", "copies").agg(
            F.min_by("pivot", "rank").alias("pivot")
        )
    )

    clique_stats = members.groupBy("pivot").agg(
        *map(F.expr, ("min(number) first", "min(vec_id) root", "sum(copies) size"))
    )
    members = join_lookups(
        members,
        Lookup.saved(clique_stats, "pivot").by(
            "pivot", clique="first", root="root", size="size"
        ),
    )
    return Lookup.saved(
        members.withColumn("links", F.expr("size - copies")).select(
            *_LINK_COLUMNS, "clique"
        ),
        "number",
    )


def _partition_skewed_buckets(
    skewed: DataFrame, cliques: Lookup, tile_rows: int
) -> DataFrame:
    """Split skewed buckets into parts. The pivot's clique fills the last ones, compared only with non-clique parts."""
    skewed = join_lookups(
        skewed,
        cliques.by("number", clique="clique"),
        cliques.by("pivot", main="clique"),
    )
    skewed = skewed.withColumn("inside", F.expr("(clique = main) IS TRUE"))
    part_counts = skewed.groupBy(*_BUCKET_KEY).agg(
        F.expr(f"ceil(count_if(NOT inside) / {tile_rows}) AS mixed"),
        F.expr(f"ceil(count_if(inside) / {tile_rows}) AS pure"),
    )
    return join_lookups(
        skewed,
        Lookup.saved(part_counts, *_BUCKET_KEY).by(
            *_BUCKET_KEY, mixed="mixed", pure="pure"
        ),
    ).selectExpr(
        "number",
        "keys",
        *_BUCKET_KEY,
        "coalesce(clique, number) AS clique",
        "if(inside, mixed + pmod(hash_a, pure), pmod(hash_a, mixed)) AS part",
        "if(inside, mixed, mixed + pure) AS partners",
    )


def _in_tiles(seats: DataFrame) -> DataFrame:
    """Explode each vector into one row per tile, pairing its ``part`` with each of the first ``partners`` parts."""
    part_pairs = seats.filter("partners > 0").withColumn(
        "partner", F.expr("explode(sequence(0, partners - 1))")
    )
    return part_pairs.selectExpr(
        "number",
        "clique",
        "keys",
        *_BUCKET_KEY,
        "least(part, partner) AS low_part",
        "greatest(part, partner) AS high_part",
        "part <= partner AS is_row",
        "part >= partner AS is_column",
    )


def _rerank_candidates(tiles: DataFrame, radius: int, threshold: float) -> DataFrame:
    """Return the per-tile link count and smallest reachable id of each vector with links outside its clique."""

    def rerank(batches: Batches) -> Batches:
        for batch in batches:
            batch_tiles = zip(batch["table"].to_pylist(), batch["members"], strict=True)
            links = [
                _compute_tile_links(members.values, table_index, radius, threshold)
                for table_index, members in batch_tiles
            ]
            yield pa.record_batch(
                list(np.hstack([np.empty((len(_LINK_COLUMNS), 0), np.int64), *links])),
                list(_LINK_COLUMNS),
            )

    return map_batches(
        tiles, rerank, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    )


def _compute_tile_links(
    members: pa.StructArray, table_index: int, radius: int, threshold: float
) -> np.ndarray:
    *scalar_fields, keys, vectors = members.flatten()
    row_ids, vec_ids, copies, cliques, is_row, is_column = (
        field.to_numpy(zero_copy_only=False) for field in scalar_fields
    )
    keys, vectors = (
        field.flatten().to_numpy().reshape(len(vec_ids), -1)
        for field in (keys, vectors)
    )
    keys, unit_vectors = keys.view(np.uint32).T, l2_normalize(vectors)
    distances = np.bitwise_count(keys[:, is_row, None] ^ keys[:, None, is_column])
    is_candidate = distances[:table_index].all(axis=0) & (
        distances.sum(axis=0) <= radius
    )

    adjacency = np.zeros((len(vec_ids), len(vec_ids)), bool)
    adjacency[np.ix_(is_row, is_column)] = is_candidate & (
        unit_vectors[is_row] @ unit_vectors[is_column].T >= threshold
    )
    adjacency = (adjacency | adjacency.T) & (cliques[:, None] != cliques)
    roots = vec_ids
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return np.stack([row_ids, vec_ids, adjacency @ copies, roots])[
        :, adjacency.any(axis=1)
    ]
