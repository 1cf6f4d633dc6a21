"""Partition shingle sets for signature tree joins, bounding task size without missing any similar pair.

Two similar sets must share a shingle that is among the rarest in both (prefix filtering). Each shingle maps to a
*cell*, keyed by the minimum ID of the sets containing it, so a set's rare shingles map to only a few cells.

Large cells are split into blocks, and each *tile* (a pair of blocks) is joined in a single task. In a large group of
near duplicates, sets close enough to a pivot set are guaranteed to match each other. They form a *core*, whose
matches are counted without pairwise comparison. Only the rest of the cell has a cost proportional to its pair count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from poolscope.llm.signature_tree import SignatureTree, count_common_bits, token_bitmaps
from poolscope.operators.joins import broadcast_if_small, lookup_join
from poolscope.session import get_shuffle_partitions, stage

_TILES_PER_TASK = 2
_MIN_BLOCK_SETS = 64


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on sets and shingles per block. They bound task memory and do not affect results."""

    sets: int = 1024
    shingles: int = 400_000


def find_links(sets: DataFrame, percent: int, block: BlockSize) -> DataFrame:
    """Run a similarity self-join on ``sets`` without materializing the full list of matching pairs.

    Expects the columns ``set_id``, ``n_shingles``, ``shingles`` and ``copies``. Returns one row per set for each tile
    or core in which it has a match. Within that tile or core, ``root`` is the minimum reachable set ID and
    ``partners`` is the total ``copies`` of the matching sets. Each pair is counted in exactly one tile or core.
    """
    cell_members = _assign_cells(sets, percent)
    cores = _assign_cores(sets, cell_members, percent, block)
    core_totals = cores.groupBy("core").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    core_links = lookup_join(cores, core_totals, ["core"]).selectExpr(
        "set_id", "root", "total - copies AS partners"
    )

    tile_members = (
        sets.join(_assign_blocks(cell_members, cores, block), "set_id")
        .selectExpr("*", "inline(seats)")
        .selectExpr("*", "explode(sequence(0, meets - 1)) AS other")
        .selectExpr(
            "struct(cell, least(block, other) AS low, greatest(block, other) AS high) AS tile",
            "sign(block - other) AS side",
            "set_id",
            "copies",
            "shingles",
            # Count each pair in its shared core, if any, or else in its first shared cell. Cell IDs are non-negative.
            "filter(array_append(seats.cell, -1 - core), place -> place < cell) AS earlier_places",
        )
    )
    tiles = tile_members.repartition(
        get_shuffle_partitions(sets.sparkSession), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _join_tile(tile, percent), core_links.schema
    ).union(core_links)


def _assign_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to every ``cell`` that its rare shingles map to."""
    postings = sets.selectExpr("set_id", "n_shingles", "explode(shingles) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("cell")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.where("holders > 1"), ["shingle"]
    )
    # Prefix filter: counting from the most frequent shingle, a matching set must share one at or past the threshold.
    cumulative_count = "sum(count) OVER (PARTITION BY set_id ORDER BY holders DESC, cell DESC) AS reached"
    return stage(
        shared_postings.groupBy("set_id", "n_shingles", "holders", "cell")
        .count()
        .selectExpr("set_id", "n_shingles", "cell", cumulative_count)
        .where(f"100 * reached >= {percent} * n_shingles")
        .select("set_id", "n_shingles", "cell")
        .distinct(),
        "visits",
    )


def _assign_cores(
    sets: DataFrame, cell_members: DataFrame, percent: int, block: BlockSize
) -> DataFrame:
    """Return the sets that belong to a ``core``, keyed by its pivot: the minimum set ID in their largest cell.

    The overlap of two sets is at least the pivot's size minus the pivot shingles missing from either. A set belongs
    to the core if, by this bound, it would match another set with the same size and missing count. Any two such sets
    are then guaranteed to match.
    """
    cells = cell_members.groupBy("cell").agg(
        F.count("*").alias("visitors"), F.min("set_id").alias("core")
    )
    oversized = lookup_join(
        cell_members, cells.where(col("visitors") > block.sets), ["cell"]
    )
    candidates = stage(
        oversized.groupBy("set_id").agg(
            F.max(struct("visitors", "core"))["core"].alias("core")
        ),
        "homes",
    )
    count = candidates.count()
    pivots = sets.selectExpr("set_id AS core", "shingles AS pivot")
    pivots = pivots.join(
        broadcast_if_small(candidates.select("core").distinct(), count), "core"
    )
    missing_count = "size(array_except(pivot, shingles))"
    is_close = f"2 * ({100 + percent}L * {missing_count} + {percent} * n_shingles) <= {100 + percent}L * size(pivot)"
    members = lookup_join(
        sets.join(broadcast_if_small(candidates, count), "set_id"), pivots, ["core"]
    ).where(is_close)
    return stage(members.select("set_id", "core", "copies"), "cores")


def _assign_blocks(
    cell_members: DataFrame, cores: DataFrame, block: BlockSize
) -> DataFrame:
    """Return each set's ``core``, if any, and ``seats``: its ``block`` assignment in each ``cell``.

    The blocks of a cell's largest core are numbered last. Each block is paired with the first ``meets`` blocks,
    which for that core excludes its own blocks.
    """
    members = cell_members.join(cores.drop("copies"), "set_id", "left")
    core_sizes = members.groupBy("cell", "core").agg(
        F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    largest_core = "max(nvl2(core, struct(sets, shingles, core), struct(0L AS sets, 0L AS shingles, core)))"
    cells = stage(
        core_sizes.groupBy("cell")
        .agg(
            expr(f"{largest_core} AS main"),
            F.sum("sets").alias("sets"),
            F.sum("shingles").alias("shingles"),
        )
        .where("sets > greatest(main.sets, 1)")
        .selectExpr(
            "cell",
            "main",
            "struct(sets - main.sets AS sets, shingles - main.shingles AS shingles) AS rest",
        ),
        "cells",
    )
    sets_per_block = min(block.sets, _balanced_block_size(cells))
    block_counts = (
        f"ceil(greatest({part}.sets / {sets_per_block}, {part}.shingles / {block.shingles})) AS {part}_blocks"
        for part in ("main", "rest")
    )
    assignment = """struct(
        cell,
        pmod(xxhash64(set_id), if(core = main, main_blocks, rest_blocks)) + if(core = main, rest_blocks, 0) AS block,
        rest_blocks + if(core = main, 0, main_blocks) AS meets)"""
    joined = lookup_join(
        members, cells.selectExpr("cell", "main.core AS main", *block_counts), ["cell"]
    )
    return joined.groupBy("set_id").agg(
        F.max("core").alias("core"), expr(f"collect_list({assignment}) AS seats")
    )


def _balanced_block_size(cells: DataFrame) -> int:
    """Choose a block size that makes each tile a fraction of the pairs per task, so even one cell uses all tasks."""
    [pair_count] = cells.selectExpr(
        "coalesce(sum(rest.sets * (rest.sets / 2 + main.sets)), 0)"
    ).first()
    return max(
        math.isqrt(
            int(pair_count)
            // (_TILES_PER_TASK * get_shuffle_partitions(cells.sparkSession))
        ),
        _MIN_BLOCK_SETS,
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.take(pc.sort_indices(tile["set_id"]))
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = _similar_pairs(
        tile["shingles"].combine_chunks(), tile["side"].to_numpy(), percent
    )
    earlier_memberships = token_bitmaps(tile["earlier_places"].combine_chunks())
    is_new = (
        count_common_bits(earlier_memberships, left, earlier_memberships, right) == 0
    )
    src = np.concatenate([left[is_new], right[is_new]])
    dst = np.concatenate([right[is_new], left[is_new]])
    match_counts = np.zeros(len(ids), np.int64)
    np.add.at(match_counts, src, copies[dst])
    result = pa.table(
        {
            "set_id": ids,
            "root": ids[_connected_components(len(ids), src, dst)],
            "partners": match_counts,
        }
    )
    return result.filter(match_counts > 0)


def _similar_pairs(
    sets: pa.ListArray, sides: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs between a tile's two blocks, or within the block of a single-block tile (side 0)."""
    bitmaps = token_bitmaps(sets)
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    # Similar sets tend to share their minimum hash, so sorting by it groups them into the same subtrees.
    order = np.lexsort((sizes, pc.list_element(sets, 0).to_numpy()))
    left_rows = order[sides[order] <= 0]
    right_rows = order[sides[order] >= 0]
    if not len(left_rows) or not len(right_rows):
        return left_rows[:0], right_rows[:0]
    tree = SignatureTree(bitmaps[left_rows], sizes[left_rows])
    left, right = tree.join(
        SignatureTree(bitmaps[right_rows], sizes[right_rows]) if sides.any() else tree,
        percent,
    )
    return left_rows[left], right_rows[right]


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its component. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        labels = labels[labels]
    return labels
