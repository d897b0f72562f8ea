"""A manifest that proves every row of a dataset against one root digest.

Rows are leaves.  Within a group (a language, say) runs of consecutive nodes are
hashed together, level by level, to the group's subroot; the subroots are hashed
the same way to the root.  A leaf's proof is the digests beside its path: whoever
holds the row, the proof and the root can tell whether the row was changed.

Proofs come from pointer jumping.  Every node points to its parent and holds the
siblings on the way.  Joining the pointers with themselves doubles how far they
reach and concatenates what they hold, so that proofs over d levels need
log2(d) joins.  Only leaves are many: a level has ``width`` times fewer nodes than
the one below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiorisk.llm.numbering import numbered
from cardiorisk.session import written

PATH = "array<struct<before:string,after:string>>"
ROOT = ""  # name of the tree over the subroots; every group's name is longer


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read alike; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of the siblings of all levels, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _at(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _climb(nodes: DataFrame, levels: int, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The pointers of each level (at, to, path, row), and the top of each tree (tree, level, digest).

    ``nodes``: tree, place, size (nodes of the tree at this level), digest, row.
    """
    pointers, tops = [], []
    for level in range(levels + 1):
        tops.append(nodes.where("size = 1").select("tree", F.lit(level).alias("level"), "digest"))
        if level == levels:
            break
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / width).alias("run"), "size").agg(in_order.alias("nodes"))
        runs = written(runs, "manifest_level")
        row = F.lit(None).cast(nodes.schema["row"].dataType)
        nodes = runs.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.sha2(F.array_join("nodes.digest", ""), 256).alias("digest"), row.alias("row")
        )
        children = runs.select("tree", "run", F.col("nodes.digest").alias("digests"), F.posexplode("nodes").alias("i", "node"))
        beside = F.struct(
            F.array_join(F.slice("digests", F.lit(1), F.col("i")), "").alias("before"),
            F.array_join(F.slice("digests", F.col("i") + 2, F.lit(width)), "").alias("after"),
        )
        pointers.append(children.select(
            _at(F.col("tree"), F.lit(level), F.col("node.place")).alias("at"), _at(F.col("tree"), F.lit(level + 1), F.col("run")).alias("to"),
            F.array(beside).alias("path"), F.col("node.row").alias("row"),
        ))
    return pointers, reduce(DataFrame.unionByName, tops)


def _levels(size: int, width: int) -> int:
    """Levels above ``size`` nodes, up to a single one."""
    levels = 0
    while size > 1:
        size, levels = -(-size // width), levels + 1
    return levels


def _jump(pointers: DataFrame, upper: DataFrame) -> DataFrame:
    """``pointers`` led on by those that start where they end; one that ends at the root stays."""
    further = upper.select(F.col("at").alias("__at"), F.col("to").alias("__to"), F.col("path").alias("__path"))
    joined = pointers.join(further, pointers["to"] == further["__at"], "left")
    path = F.concat("path", F.coalesce("__path", F.array().cast(PATH)))
    return joined.select(*[c for c in pointers.columns if c not in ("to", "path")], F.coalesce("__to", "to").alias("to"), path.alias("path"))


def with_proofs(leaves: DataFrame, group: str, key: str, width: int = 8) -> DataFrame:
    """``leaves`` (a digest per row in column ``leaf``) with ``subroot``, ``root`` and the proof, ``path``.

    Leaves are in order of ``key`` within ``group``; groups in order of their
    UTF-8 bytes.  A null group is a group of its own and comes first; null keys
    come first; rows of equal key are ordered by digest, so repeated rows all get a
    proof.  A single leaf is its own subroot, and with no other group also the
    root: its path is empty.  An empty table stays empty.  Other columns are kept;
    any already named ``subroot``, ``root`` or ``path`` are replaced.

    The driver learns the number of levels and the root.  Pointers above the leaves
    are written after each join, so Spark knows their size when it plans the next.
    """
    leaves = leaves.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree")
    rows = leaves.select(tree, F.col(key).alias("key"), F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    placed = numbered(rows, "tree", ["key", "digest"])
    levels = _levels(placed.agg(F.max("size")).first()[0] or 0, width)
    pointers, tops = _climb(placed.drop("key"), levels, width)

    # One row per group from here: the tree over the subroots.
    subroots = written(tops, "manifest_subroots")
    over = Window.orderBy("tree")
    top = subroots.select(F.lit(ROOT).alias("tree"), (F.row_number().over(over) - 1).alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("size"), "digest",
                          _at(F.col("tree"), F.col("level"), F.lit(0)).alias("row"))
    to_root, root = _climb(top, _levels(subroots.count(), width), width)
    empty = F.array().cast(PATH)
    joints = top.select(F.col("row").alias("at"), _at(F.col("tree"), F.lit(0), F.col("place")).alias("to"), empty.alias("path"))

    lone = placed.where("size = 1").select(_at(F.col("tree"), F.lit(0), F.col("place")).alias("at"), empty.alias("path"), "row").withColumn("to", F.col("at"))
    proofs = reduce(DataFrame.unionByName, [lone, *pointers[:1]])
    upper = reduce(DataFrame.unionByName, [p.select("at", "to", "path") for p in [joints, *pointers[1:], *to_root]])
    upper = written(upper, "manifest_pointers")
    reach, steps = 1, levels + 1 + len(to_root)
    while reach < steps:
        proofs, reach = _jump(proofs, upper), 2 * reach
        if reach < steps:
            upper = written(_jump(upper, upper), "manifest_pointers")
    told = subroots.select(F.col("tree").alias("__tree"), F.col("digest").alias("subroot"))
    top_digest = root.first()
    return proofs.join(told, F.col("at.tree") == F.col("__tree")).select(
        "row.*", "subroot", F.lit(top_digest["digest"] if top_digest else None).cast("string").alias("root"), "path"
    )
