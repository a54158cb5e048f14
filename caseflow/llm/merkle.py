"""Merkle manifest of a table: a proof for every row that it belongs to one root.

Rows hash to leaves, the leaves of one group (such as a language) form a tree,
and the roots of all groups form the tree above. A row can later be checked
with its proof and the root alone.

Leaves are dealt to blocks of consecutive ones, each a whole subtree. The upper
levels come from a butterfly exchange: in every round the blocks below one
parent swap the digests of their subtrees and each hashes the parent for itself.
After the last round every block knows the root and its own way up, so no pass
leads back down. A round moves one short row per block, to a partner of its own.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import stored

#: Most leaves in a block.
BLOCK_LEAVES = 4096
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; another leaf leads to another root."""
    return F.aggregate(proof, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """One SHA-256 over all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def _subtree(digests: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """All levels over the digests: ``levels`` of them, or up to a single node."""
    rows = [digests]
    while len(rows) <= levels if levels is not None else len(rows[-1]) > 1:
        below = rows[-1]
        rows.append([sha256("".join(below[k : k + fanout]).encode()).hexdigest() for k in range(0, len(below), fanout)])
    return rows


def _block_root(fanout: int, levels: int):
    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        top = _subtree(table["digest"].to_pylist(), fanout, None if table["blocks"][0].as_py() == 1 else levels)[-1][0]
        return table.slice(0, 1).select(["tree", "block", "blocks"]).append_column("digest", pa.array([top]))

    return root


def _block_paths(fanout: int, levels: int, kind: pa.DataType):
    def paths(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        above = block["steps"][0].as_py()
        rows = _subtree(leaves["digest"].to_pylist(), fanout, None if leaves["blocks"][0].as_py() == 1 else levels)
        proofs = []
        for k in range(len(leaves)):
            steps = []
            for row in rows[:-1]:
                first = k - k % fanout
                steps.append({"before": "".join(row[first:k]), "after": "".join(row[k + 1 : first + fanout])})
                k //= fanout
            proofs.append(steps + above)
        root = pa.array([block["digest"][0].as_py()] * len(leaves), pa.string())
        return pa.table({"tree": leaves["tree"], "row": leaves["row"], "root": root, "proof": pa.array(proofs, kind)})

    return paths


def _placed(leaves: DataFrame, size: int) -> DataFrame:
    """Number the leaves of each tree in order, and deal them to blocks of ``size``.

    A range sort spreads a large tree over many tasks; only the row counts of
    those ranges are summed up per tree.
    """
    keys = ["tree", "order", "digest"]
    ordered = leaves.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(
        *[F.col(k).asc_nulls_first() for k in keys])
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    tree = Window.partitionBy("tree")
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = stored(parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                                F.ceil(F.sum("n").over(tree) / size).alias("blocks")))
    place = F.col("at") + F.col("shift")
    return ordered.join(parts, ["tree", "part"]).select(
        "tree", "row", "digest", place.alias("place"), F.floor(place / size).alias("block"), "blocks")


def _exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Let each block learn its tree's root (``digest``) and its steps from its own subtree up to it."""
    blocks = stored(blocks.withColumn("steps", F.array().cast(STEPS)))
    most, span = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        # At this level a subtree spans `span` blocks; `run` numbers the subtrees of a tree.
        run, runs = F.floor(F.col("block") / span), F.ceil(F.col("blocks") / span)
        first = run - run % fanout
        others = F.filter(F.sequence(first, F.least(first + fanout, runs) - 1), lambda r: r != run)
        asks = blocks.select("tree", "block", "blocks", run.alias("run"), F.explode(others).alias("other"))
        # The partner has the same place in the other subtree; a last, shorter subtree serves in turn.
        room = F.least(F.lit(span), F.col("blocks") - F.col("other") * span)
        asks = asks.withColumn("partner", F.col("other") * span + F.col("block") % span % room)
        told = asks.join(blocks.select("tree", F.col("block").alias("partner"), "digest"), ["tree", "partner"])
        heard = told.groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("other", "digest", "run"))).alias("heard"))

        def side(test):
            return F.array_join(F.transform(F.filter("heard", test), lambda h: h["digest"]), "")

        blocks = blocks.join(heard, ["tree", "block"], "left").withColumn("heard", F.coalesce("heard", F.array().cast(heard.schema["heard"].dataType)))
        step = F.struct(side(lambda h: h["other"] < h["run"]).alias("before"), side(lambda h: h["other"] > h["run"]).alias("after"))
        grows = runs > 1
        blocks = blocks.withColumn("step", F.when(grows, F.array(step)).otherwise(F.array()).cast(STEPS))
        blocks = stored(blocks.select("tree", "block", "blocks", fold_proof(F.col("digest"), F.col("step")).alias("digest"),
                                      F.concat("steps", "step").alias("steps")))
        span *= fanout
    return blocks


def _trees(leaves: DataFrame, fanout: int, most_leaves: int) -> tuple[DataFrame, DataFrame]:
    """Proofs of all leaves (tree, row, root, proof), and the root of each tree."""
    levels = 1
    while fanout ** (levels + 1) <= most_leaves:
        levels += 1
    placed = _placed(leaves, fanout**levels)
    roots = placed.select("tree", "block", "blocks", "place", "digest").groupBy("tree", "block").applyInArrow(
        _block_root(fanout, levels), "tree string, block long, blocks long, digest string")
    blocks = _exchanged(roots, fanout)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    row = placed.schema["row"].dataType.simpleString()
    proofs = placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _block_paths(fanout, levels, kind), f"tree string, row {row}, root string, proof {STEPS}")
    return proofs, blocks.where("block = 0").select("tree", F.col("digest").alias("root"))


def prove_rows(leaves: DataFrame, digest: str = "leaf", tree: str = "lang", order: str = "doc_id", fanout: int = 2,
               block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """Build the manifest over a table that has a digest for each row (see ``row_digest``).

    Rows with the same value of ``tree`` form one tree, in ascending ``order``
    (nulls first, ties by digest). Every ``fanout`` consecutive nodes hash to
    one; the last run may be shorter. Trees are ordered by their value as text,
    null first, and joined to the root in the same way.

    Returns the columns of ``leaves`` and ``subroot``, ``root`` and ``proof``:
    for each level from the leaf to the root, the digests before and after the
    row's own. A repeated row is a leaf of its own; an empty table has no root.
    Older columns with these names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null sorts before ""
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    nodes = stored(leaves.select(key.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), row.alias("row")))
    proofs, roots = _trees(nodes, fanout, block_leaves)
    tops = roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    tops = stored(_trees(tops, fanout, block_leaves)[0].select("row.tree", F.col("root").alias("top"), F.col("proof").alias("above")))
    return proofs.join(tops, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("proof"))
