"""The trie of shared beginnings of conversations, with sums over every subtree.

Each distinct sequence of first turns is a node; a conversation is a member of
all nodes that it starts with.  Training on each node once instead of once per
member saves the tokens that ``saved_tokens`` counts.

Sums over subtrees come from centroid decomposition (:func:`subtree_sums`): a
component is split at a node below which, and above which, lies at most half of
its weight.  What lies below is summed up and added along the way from that node
to the component's top, and the parts are split again.  So the work doesn't grow
with the depth of the trie.

A trie of any size is first cut into pieces of bounded size
(:func:`_in_pieces`).  The pieces make a much smaller tree, which is summed up in
the same way; its sums enter each piece from below, and the pieces are then
summed up side by side.

Turns are taken in the order of ``turn``, missing ones first, and equal ones in
a fixed order of their contents.  A missing role or text is an empty one, and
repeated rows are turns of their own.  Rows without a conversation id are left
out.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.storage import materialize

#: Nodes that a piece has at most, unless the square root of all turns is larger.
PIECE = 10_000
#: Conversation ids are joined to text in blocks of this many.
ID_BLOCK = 1 << 16


def _tops(up: np.ndarray) -> np.ndarray:
    """The top that each node's way up ends at; -1 stands for no parent."""
    top = np.where(up < 0, np.arange(len(up)), up)
    while True:
        further = top[top]
        if (further == top).all():
            return top
        top = further


def subtree_sums(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per node of a forest, the sum of the values (one row per node) in its subtree.

    ``parent`` is -1 for a top.  ``weight`` must be positive and at least the sum of the
    children's weights plus one; it only steers where components are split.
    """
    up, weight, sums = parent.copy(), weight.copy(), np.zeros_like(values)
    left, top = np.arange(len(up)), _tops(up)
    while len(left):
        # The deepest node with more than half of its component's weight.
        heavy = left[2 * weight[left] > weight[top[left]]]
        heavy = heavy[np.lexsort((depth[heavy], top[heavy]))]
        centroid = heavy[np.append(top[heavy[1:]] != top[heavy[:-1]], True)]
        is_centroid = np.zeros(len(up), dtype=bool)
        is_centroid[centroid] = True
        # Its children become tops; their components' totals make its own sum.
        freed = left[(up[left] >= 0) & is_centroid[up[left]]]
        above = up[freed]
        up[freed] = -1
        top = _tops(up)
        total = np.zeros_like(values)
        np.add.at(total, top[left], values[left])
        below = values.copy()
        np.add.at(below, above, total[freed])
        at, added, removed = centroid, below[centroid], weight[centroid]
        while len(at):
            sums[at] += added
            weight[at] -= removed
            on = up[at] >= 0
            at, added, removed = up[at][on], added[on], removed[on]
        up[centroid] = -1
        left = left[~is_centroid[left]]
    return sums


def _sum_table(table: pa.Table, key: str, above: str) -> np.ndarray:
    """:func:`subtree_sums` of the columns ``leaves`` and ``saved``; a row's parent is the row whose key it names."""
    parent = pc.index_in(table[above].combine_chunks(), value_set=table[key].combine_chunks()).fill_null(-1).to_numpy().astype(np.int64)
    values = np.stack([table[c].to_numpy() for c in ("leaves", "saved")], axis=1)
    return subtree_sums(parent, table["depth"].to_numpy(), table["below"].to_numpy(), values)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, bytes, rest): every conversation's way from the root, ``rest`` being the places from there on.

    A node is named by a digest of its turns and their places.
    """
    body = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    start = conversations.select("conv_id", F.lit(0).alias("later"), *(F.lit(None).cast("long").alias(c) for c in ("turn", "x", "y")), F.lit(0).alias("bytes"))
    rows = start.unionByName(turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("later"), F.col("turn").cast("long").alias("turn"), F.xxhash64(*body).alias("x"), F.xxhash64(*reversed(body), F.lit(1)).alias("y"), F.octet_length(body[1]).alias("bytes")))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("later", F.col("turn").asc_nulls_first(), "x", "y")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", (F.row_number().over(ordered) - 1).cast("long")).withColumn("rest", F.count("*").over(whole) - F.col("depth"))
    place = {"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "depth", "x")}
    rows = rows.withColumns({c: F.when(F.col("later") == 1, digest).otherwise(0) for c, digest in place.items()})
    rows = rows.withColumns({f"all_{c}": F.bit_xor(c).over(so_far) for c in ("x", "y")})

    def name(*parts):
        return F.unhex(F.md5(F.concat_ws(",", *parts)))

    parent = F.when(F.col("depth") > 0, name(*(F.col(f"all_{c}").bitwiseXOR(F.col(c)) for c in ("x", "y"))))
    return rows.select("conv_id", "depth", name("all_x", "all_y").alias("node"), parent.alias("parent"), F.col("bytes").cast("long").alias("bytes"), "rest")


def _in_pieces(nodes: DataFrame, paths: DataFrame, size: int) -> DataFrame:
    """``nodes`` with the piece that each belongs to, named by its top node, and whether it is heavy.

    ``below`` is a node's weight with all that lies below it.  Connected nodes
    whose weights are in the same multiple of ``size`` make a piece: whole
    subtrees where the weight is below ``size``, and single chains above that.
    Either way a piece has no more than ``size`` nodes.
    """
    step = nodes.withColumn("step", F.floor(F.col("below") / size))
    tops = paths.join(step.select("node", "step"), "node").groupBy("conv_id", "step").agg(F.min_by("node", "depth").alias("piece"))
    return step.join(tops, ["conv_id", "step"]).withColumn("heavy", F.col("step") > 0).drop("step")


def _hanging(nodes: DataFrame) -> DataFrame:
    """(node, n_children, more_leaves, more_saved): a node's children, and the sums of the pieces that hang from it."""
    pieces = nodes.groupBy("piece").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("depth").alias("depth"),
                                        F.max("below").alias("below"), F.min_by("parent", "depth").alias("above"), F.first("heavy").alias("heavy"))
    holders = nodes.where("heavy").select(F.col("node").alias("above"), F.col("piece").alias("holder"))
    pieces = materialize(pieces.join(holders, "above", "left"), "pieces")
    # Light pieces are leaves of the tree of pieces, so they are added to their holders first.
    heavy = (pieces.groupBy(F.when(F.col("heavy"), F.col("piece")).otherwise(F.col("holder")).alias("piece"))
             .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.max(F.when(F.col("heavy"), F.struct("depth", "below", "holder"))).alias("own"))
             .where("piece is not null and own is not null").select("piece", "own.*", "leaves", "saved"))

    def add_up(tree: pa.Table) -> pa.Table:
        sums = _sum_table(tree, "piece", "holder")
        return pa.table({"piece": tree["piece"], "all_leaves": sums[:, 0], "all_saved": sums[:, 1]})

    # There are few heavy pieces: about three for every size of a piece in the whole weight.
    totals = heavy.withColumn("task", F.lit(0)).groupBy("task").applyInArrow(add_up, "piece binary, all_leaves bigint, all_saved bigint")
    totals = pieces.join(totals, "piece", "left").select(F.col("piece").alias("node"), *(F.coalesce(f"all_{c}", c).alias(c) for c in ("leaves", "saved")))
    return (nodes.select("node", "parent").where("parent is not null").join(totals, "node", "left").groupBy(F.col("parent").alias("node"))
            .agg(F.count("*").alias("n_children"), *(F.coalesce(F.sum(c), F.lit(0)).alias(f"more_{c}") for c in ("leaves", "saved"))))


def _sum_pieces(table: pa.Table) -> pa.Table:
    """Whole pieces, with what hangs from them, to every node's sums."""
    for c in ("leaves", "saved"):
        table = table.set_column(table.column_names.index(c), c, pc.add(table[c], table[f"more_{c}"]))
    inside = pc.if_else(pc.equal(table["node"], table["piece"]), None, table["parent"])
    sums = _sum_table(table.append_column("inside", inside), "node", "inside")
    kept = table.select(["node", "parent", "conv_id", "depth", "n_convs", "n_children"])
    return kept.append_column("n_leaves", pa.array(sums[:, 0])).append_column("saved_tokens", pa.array(sums[:, 1]))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (node, ids), all of a node together and in order, to the SHA-256 of each node's comma-joined ids."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends"])


def _ends(paths: DataFrame) -> DataFrame:
    """(node, ends): the digest of the ids of the conversations that end at a node, read in order and never held together."""
    blocks = (paths.where("rest = 1").groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_digest_ids, "node binary, ends string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is known by the smallest id among its members and its depth.
    ``conversations`` (conv_id) also names those without any turn; by default, conversations are those that have turns.
    """
    if conversations is None:
        conversations = turns.select("conv_id")
    paths = materialize(_paths(turns, conversations.where("conv_id is not null").select("conv_id").distinct()), "paths")
    nodes = (paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                       F.first("bytes").alias("bytes"), F.sum("rest").alias("below"), F.max("rest").alias("longest"))
             .withColumn("leaves", (F.col("longest") == 1).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).drop("bytes", "longest"))
    nodes = materialize(nodes, "nodes")
    size = max(PIECE, int((nodes.agg(F.max("below")).first()[0] or 0) ** 0.5))
    nodes = materialize(_in_pieces(nodes, paths, size), "nodes")
    filled = nodes.join(_hanging(nodes), "node", "left").fillna(0, ["n_children", "more_leaves", "more_saved"])
    tasks = nodes.count() // size + 1
    fields = "node binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    summed = filled.withColumn("task", F.pmod(F.xxhash64("piece"), F.lit(tasks))).groupBy("task").applyInArrow(_sum_pieces, fields)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return summed.join(parents, "parent", "left").join(_ends(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
