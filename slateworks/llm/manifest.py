"""Merkle manifest of a table: proofs that a row belongs to the published state.

Rows are the leaves of one tree per group, in order; the groups' roots are the
leaves of a last tree.  Leaves are cut into blocks of a fixed size, whose lower
levels are hashed in place.  For the levels above, blocks exchange digests like
a butterfly: in every round, blocks whose numbers differ in one digit alone swap
what they have, and each hashes the common ancestor itself.  After the last
round every block knows its whole path to the root, so nothing is handed down
again and no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.llm.common import stored

#: Nodes that are hashed together.
FANOUT = 3
#: Levels inside a block; a full one has FANOUT ** HEIGHT leaves.
HEIGHT = 6


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each written as byte count, colon and text, or ``-`` for NULL."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """Root that follows from a leaf and its proof: at each level, the digests before and after it are added and hashed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def _levels(nodes: Column, most: int, fanout: int) -> Column:
    """Levels above ``nodes`` nodes until one is left, at most ``most``."""
    return sum((F.when(nodes > fanout**level, 1).otherwise(0) for level in range(most)), F.lit(0))


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their ``group`` and the group's ``size``.

    Rows are sorted over all tasks by range; a task's rows follow those that
    earlier tasks hold of the same group.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("group", *order)]
    ranges = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = stored(ranges.withColumns({"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "manifest-order")
    held = ranges.groupBy("group", "range").agg(F.count(F.lit(1)).alias("held"), F.min("row").alias("first"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        F.col("group").alias("of"),
        F.col("range").alias("in"),
        (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("held").over(whole).alias("size"),
    )
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    return ranges.join(starts, same).withColumn("place", F.col("row") + F.col("shift")).drop("of", "in", "shift", "range", "row")


def _blocks(leaves: DataFrame, order: Sequence[str], fanout: int, height: int) -> DataFrame:
    """One row per block: ``group, block, blocks, members, levels``, the last holding every level's digests."""
    width = fanout**height
    member = F.struct("place", *(name for name in leaves.columns if name != "group"))
    blocks = (
        _ranked(leaves, order)
        .groupBy("group", F.expr(f"place div {width}").alias("block"), "size")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
    )

    def above(levels: Column, _: Column) -> Column:
        nodes = F.element_at(levels, -1)
        firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        return F.concat(levels, F.array(F.transform(firsts, lambda at: F.sha2(F.array_join(F.slice(nodes, at, fanout), ""), 256))))

    rounds = F.array_repeat(F.lit(0), _levels(F.col("size"), height, fanout))
    levels = F.aggregate(rounds, F.array(F.col("members.leaf")), above)
    return stored(
        blocks.select("group", "block", F.expr(f"(size + {width - 1}) div {width}").alias("blocks"), "members", levels.alias("levels")),
        "manifest-blocks",
    )


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Root and upper proof of every block: ``group, block, root, path``.

    Each group's blocks are filled up to a power of the fanout with empty ones,
    so that every block has a partner at each digit of its number.  Partners
    meet in a window of at most ``fanout`` rows.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    rounds = next(level for level in range(64) if fanout**level >= most)
    own = blocks.select("group", "block", "blocks", F.get(F.element_at("levels", -1), F.lit(0)).alias("node"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("copy")
    filled = own.select("*", copies).select(
        "group",
        (F.col("block") + F.col("copy") * F.col("blocks")).alias("block"),
        _levels(F.col("blocks"), rounds, fanout).alias("rounds"),
        F.when(F.col("copy") == 0, F.col("node")).alias("node"),
        F.array().cast("array<struct<before: string, after: string>>").alias("path"),
        (F.col("copy") == 0).alias("real"),
    )
    state = filled.where(F.col("real") | (F.col("block") < F.pow(F.lit(fanout), F.col("rounds"))))
    for level in range(rounds):
        step = fanout**level
        partners = Window.partitionBy("group", F.expr(f"block div {step * fanout}"), F.col("block") % step).orderBy("block")
        before, after = (
            F.array_join(F.collect_list("node").over(partners.rowsBetween(*rows)), "")
            for rows in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
        )
        joined = F.concat("before", F.coalesce("node", F.lit("")), "after")
        takes_part = F.col("rounds") > level
        state = state.withColumns({"before": before, "after": after}).select(
            "group",
            "block",
            "rounds",
            F.when(takes_part, F.when(joined != "", F.sha2(joined, 256))).otherwise(F.col("node")).alias("node"),
            F.when(takes_part, F.concat("path", F.array(F.struct("before", "after")))).otherwise(F.col("path")).alias("path"),
            "real",
        )
    return stored(state.where("real").select("group", "block", F.col("node").alias("root"), "path"), "manifest-roots")


def _with_proofs(blocks: DataFrame, fanout: int) -> DataFrame:
    """The members of the blocks with their proofs; ``path`` continues them above the block."""

    def proof(place: Column) -> Column:
        def beside(nodes: Column, level: Column) -> Column:
            at = F.floor(place / F.pow(F.lit(fanout), level)).cast("int")
            first = at - at % fanout
            before, after = F.slice(nodes, first + 1, at - first), F.slice(nodes, at + 2, first + fanout - 1 - at)
            return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

        return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)

    members = F.transform("members", lambda member, i: F.struct(member.alias("member"), proof(i).alias("lower")))
    return blocks.select("group", "root", "top", "path", F.explode(members).alias("m")).select(
        "group", "root", "top", "m.member.*", F.concat("m.lower", "path").alias("proof")
    )


def manifest(
    rows: DataFrame, leaf: Column, group: str = "source", order: str = "doc_id", keep: dict[str, Column] | None = None,
    fanout: int = FANOUT, height: int = HEIGHT,
) -> DataFrame:
    """Leaf, roots and proof of every row: ``order, leaf, subroot, root, proof`` and the columns of ``keep``.

    Each group's rows ascend by ``order``, then by leaf; every ``fanout``
    consecutive nodes are hashed into one until one is left, the ``subroot``.
    Subroots in the order of their groups make up ``root`` likewise.  NULL is a
    group, and a key, of its own and comes first; repeated rows are leaves of
    their own.  ``proof`` has, per level, the digests before and after the row's
    node; :func:`fold_proof` turns a leaf and its proof into the root.  An empty
    table gives an empty result.
    """
    kept = F.struct(F.lit(0).alias("_"), *(column.alias(name) for name, column in (keep or {}).items()))
    leaves = stored(rows.select(F.col(group).alias("group"), F.col(order).alias("key"), leaf.alias("leaf"), kept.alias("kept")), "manifest-leaves")
    blocks = _blocks(leaves, ("key", "leaf"), fanout, height)
    subroots = _exchange(blocks, fanout)

    tops = subroots.where("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("key"), F.col("root").alias("leaf"))
    top_blocks = _blocks(tops, ("key",), fanout, height)
    top_roots = _exchange(top_blocks, fanout).withColumn("top", F.col("root"))
    groups = _with_proofs(top_blocks.join(top_roots, ["group", "block"]), fanout)
    groups = stored(groups.select(F.col("key").alias("of"), F.col("top").alias("top"), F.col("proof").alias("upper")), "manifest-groups")

    paths = subroots.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("group").alias("of"), F.col("block").alias("number"), "root", "top", F.concat("path", "upper").alias("path")
    )
    found = blocks.join(paths, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
    return _with_proofs(found, fanout).select(
        F.col("key").alias(order), "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), "proof", *(f"kept.{name}" for name in keep or {})
    )
