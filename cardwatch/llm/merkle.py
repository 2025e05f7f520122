"""A Merkle tree over a table's rows, with every row's proof.

Each row is a leaf. The leaves of one language, in order of doc_id, make a tree,
and the roots of those trees make a tree of their own, whose root stands for the
whole table. A tree is cut into superblocks of 4096 neighbouring nodes. On the way up
each superblock becomes one node of the next pass. On the way down the nodes of a
superblock are cogrouped with what lies outside of it, the proof of that one node,
so each group finishes its part of the tree, joins the proofs and folds them
without seeing the rest. No group exceeds a superblock, however large a language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import stored
from cardwatch.session import ship_package

#: Levels of the tree that one superblock spans.
SUPERBLOCK_LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: A level at which a node has no neighbour; others are L or R, where the neighbour stands, and its digest.
ALONE = "="

_PROVEN = "tree string, position long, proof array<string>, subroot string, root string"
_PART_BITS = 33


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of the values, each led by its length in bytes; null is a hyphen."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(fields[f]) for f in FIELDS]), 256)


def _parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """The tree above the nodes of one superblock, lowest level first: up to its
    root if they are the whole tree of ``size`` nodes, else ``height`` levels up."""
    out = [digests]
    while len(out[-1]) > 1 if size <= 1 << height else len(out) <= height:
        out.append([_parent(out[-1][k : k + 2]) for k in range(0, len(out[-1]), 2)])
    return out


def siblings(tree: list[list[str]], k: int) -> Iterator[str]:
    """The neighbours that lead from node ``k`` of the lowest level to the top."""
    for level in tree[:-1]:
        other = k ^ 1
        yield ("L" if other < k else "R") + level[other] if other < len(level) else ALONE
        k >>= 1


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        leaf = _parent([leaf] if step == ALONE else [step[1:], leaf] if step[0] == "L" else [leaf, step[1:]])
    return leaf


def _place(nodes: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Number the nodes of each tree in order, from 0, and add the tree's ``size``.

    Rows are dealt by ranges of (tree, order), so a tree of any size spreads over
    many tasks; only the number of rows in each range is summed up.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("at", F.monotonically_increasing_id()), name)
    dealt = dealt.withColumn("part", F.shiftright("at", _PART_BITS))
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    in_tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("n").over(in_tree).alias("size"))
    return (dealt.join(runs, ["tree", "part"]).withColumn("position", F.col("before") + F.col("at") - F.col("first"))
            .drop("at", "part", "first", "before"))


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", height))


def _climb(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each superblock."""
    def top(frame):
        frame = frame.sort_values("position")
        first = frame.iloc[0]
        return frame.iloc[:1].assign(position=first.block, size=-(-first["size"] >> height),
                                     digest=levels(list(frame.digest), first["size"], height)[-1][0])[["tree", "position", "size", "digest"]]

    rows = _blocks(nodes.select("tree", "position", "size", "digest"), height)
    return rows.groupBy("tree", "block").applyInPandas(top, "tree string, position long, size long, digest string")


def _proofs_below(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Proofs of all nodes, from the proofs (``outer``) of their superblocks."""
    def join(frame, above):
        import pandas as pd
        frame = frame.sort_values("position")
        top = above.iloc[0]
        tree = levels(list(frame.digest), frame["size"].iloc[0], height)
        return pd.DataFrame({"tree": frame.tree, "position": frame.position, "subroot": top.subroot, "root": top.root,
                             "proof": [[*siblings(tree, k), *top.proof] for k in range(len(frame))]})[["tree", "position", "proof", "subroot", "root"]]

    lower = _blocks(nodes.select("tree", "position", "size", "digest"), height).groupBy("tree", "block")
    return lower.cogroup(outer.withColumnRenamed("position", "block").groupBy("tree", "block")).applyInPandas(join, _PROVEN)


def _leaves_below(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """As :func:`_proofs_below` for leaves, whose received digests are folded too."""
    def join(frame, above):
        import pandas as pd
        frame = frame.sort_values("position")
        top = above.iloc[0]
        tree = levels(list(frame.digest), frame["size"].iloc[0], height)
        proofs = [[*siblings(tree, k), *top.proof] for k in range(len(frame))]
        return pd.DataFrame({"doc_id": frame.doc_id, "leaf": frame.digest, "subroot": top.subroot, "root": top.root, "proof": proofs,
                             "folded_root": [fold(leaf, p) for leaf, p in zip(frame.received, proofs)]})

    schema = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"
    return _blocks(leaves, height).groupBy("tree", "block").cogroup(
        outer.withColumnRenamed("position", "block").groupBy("tree", "block")).applyInPandas(join, schema)


def _up(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of every pass, from those given to one for each tree."""
    passes = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        passes.append(stored(_climb(passes[-1], height), "nodes"))
        size = -(-size >> height)
    return passes


def proofs(docs: DataFrame, received: dict[str, Column] | None = None, height: int = SUPERBLOCK_LEVELS) -> DataFrame:
    """Per row of ``docs`` its doc_id, ``leaf``, its language's ``subroot``, the
    table's ``root``, its ``proof`` from leaf to root, and ``folded_root``: where
    the proof leads from the row as it was received. ``received`` gives the columns
    of the received row that may differ; the roots are equal if it is unchanged.

    ``docs`` needs doc_id, source, lang, n_chars and text, any of which may be null;
    other columns play no part. Rows of null language have a tree of their own, which
    comes first. Rows that repeat a doc_id are leaves each, in order of their digests;
    null ids come first. An empty table gives no rows. A superblock spans ``height`` levels.
    """
    ship_package(docs.sparkSession)
    own = {f: F.col(f) for f in FIELDS}
    changed = F.lit(False)
    for f, value in (received or {}).items():
        changed = changed | ~F.col(f).eqNullSafe(value)
    leaf = leaf_digest(own)
    # the prefix puts the null language before all others, the empty one included
    rows = docs.select("doc_id", F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0")).alias("tree"), leaf.alias("digest"),
                       F.when(changed, leaf_digest(own | (received or {}))).alias("received"))
    rows = stored(rows.withColumn("received", F.coalesce("received", "digest")), "leaves")
    leaves = _place(rows, "leaves", ["doc_id", "digest"])
    lower = _up(leaves, height)
    subroots = lower[-1].select("tree", "digest")
    upper = _up(_place(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), "subroots", ["language"]), height)

    outer = upper[-1].select("tree", "position", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        outer = _proofs_below(nodes, outer, height)
    outer = (upper[0].join(outer, ["tree", "position"])
             .select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root"))
    for nodes in reversed(lower[1:-1]):
        outer = _proofs_below(nodes, outer, height)
    return _leaves_below(leaves, outer, height)


def manifest(docs: DataFrame, received: dict[str, Column] | None = None, height: int = SUPERBLOCK_LEVELS) -> DataFrame:
    """The proofs of all rows as digests, and whether each received row is ``verified``."""
    steps = F.transform(F.filter("proof", lambda s: s != ALONE), lambda s: F.substring(s, 2, 64))
    return proofs(docs, received, height).select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"),
                                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
