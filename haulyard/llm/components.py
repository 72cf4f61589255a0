"""Connected components from an edge list, or within groups without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize

# Takes a tile and returns a function that tests which candidate rows are adjacent to a given row.
Linker = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from `node` to a smaller `root`.

    The smallest node of a component has no output row. Each iteration points every node at its
    smallest neighbour's smallest neighbour and reattaches its other edges, halving path lengths.
    Only aggregations and many-to-one joins are used, so even a giant component stays distributed.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        root_parents = parents.toDF("root", "above")
        joined_edges = join_aggregate(
            join_aggregate(edges, parents, ["node"]), root_parents, ["root"]
        )
        src = when(col("root") == col("lowest"), col("node")).otherwise(col("lowest"))
        dst = coalesce("above", "root")
        updated_edges = materialize(
            joined_edges.where(src != dst)
            .select(
                greatest(src, dst).alias("node"),
                least(src, dst).alias("root"),
                expr("root != lowest OR above IS NOT NULL").alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges


def links_in_groups(members: DataFrame, linker: Linker, block_weight: int) -> DataFrame:
    """Return a sparse edge list that preserves the connected components within each `group`.

    `members` must have `group`, `node`, a `weight` of at most half of `block_weight`, and any
    columns `linker` reads. A task processes one tile of at most two blocks and emits one edge per row.

    A large group is first split into blocks that all include its smallest node, the hub. Rows
    connected to the hub need no pairwise comparison, so a group of duplicates takes linear time.
    Blocks of the remaining rows are then compared with every block, so no connection is missed.
    """
    payload_columns = [name for name in members.columns if name != "weight"]

    def count_blocks(weight: Column) -> Column:
        return ceil(F.sum(weight) / block_weight)

    def assign_block(count_column: str) -> Column:
        return pmod(xxhash64("node"), col(count_column))

    def list_block_ids(count: Column) -> Column:
        return sequence(lit(0), count - 1)

    def find_roots(tiles: DataFrame) -> DataFrame:
        return (
            tiles.select(*payload_columns, "tile")
            .groupBy("group", "tile")
            .applyInArrow(
                lambda tile: _find_tile_roots(tile, linker),
                "group long, node long, root long",
            )
        )

    members = materialize(members)
    groups = members.groupBy("group").agg(
        F.min("node").alias("hub"), count_blocks(col("weight")).alias("blocks")
    )
    block_ids = when(expr("node = hub"), list_block_ids(col("blocks"))).otherwise(
        array(assign_block("blocks"))
    )
    roots = find_roots(
        join_aggregate(members, groups, ["group"]).withColumn(
            "tile", explode(block_ids)
        )
    )
    roots = materialize(roots)

    hub_status = join_aggregate(roots, groups.where("blocks > 1"), ["group"], "inner")
    if not hub_status.where("root != hub").isEmpty():
        hub_status = hub_status.select(
            "group", "node", expr("root != hub").alias("is_loose")
        ).distinct()
        flagged_members = members.join(hub_status, ["group", "node"])
        is_unattached = col("is_loose")
        block_counts = flagged_members.groupBy("group").agg(
            count_blocks(when(is_unattached, col("weight"))).alias("loose"),
            count_blocks(when(~is_unattached, col("weight"))).alias("attached"),
        )
        block_id = when(is_unattached, assign_block("loose")).otherwise(
            col("loose") + assign_block("attached")
        )
        candidate_blocks = list_block_ids(expr("IF(is_loose, loose + attached, loose)"))
        tile_id = least("own", "other") * expr("loose + attached") + greatest(
            "own", "other"
        )
        tiles = (
            join_aggregate(
                flagged_members, block_counts.where("loose > 0"), ["group"], "inner"
            )
            .withColumn("own", block_id)
            .withColumn("other", explode(candidate_blocks))
            .where("own != other")
            .withColumn("tile", tile_id)
        )
        roots = materialize(
            roots.union(find_roots(tiles)).where("node != root").distinct()
        )
    return roots.where("node != root").select("node", "root")


def _find_tile_roots(tile: pa.Table, linker: Linker) -> pa.Table:
    """Find each row's component root by graph traversal, comparing only against unvisited rows."""
    tile = tile.sort_by("node")
    is_adjacent = linker(tile)
    roots = np.arange(len(tile))
    unvisited = roots.copy()
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            row = frontier.pop()
            matches = is_adjacent(row, unvisited)
            roots[unvisited[matches]] = roots[row]
            frontier.extend(unvisited[matches])
            unvisited = unvisited[~matches]
    nodes = tile["node"]
    return pa.table({"group": tile["group"], "node": nodes, "root": nodes.take(roots)})
