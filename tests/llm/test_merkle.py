"""Merkle manifests against a plain recursive tree. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from caseflow.llm.merkle import fold_proof, prove_rows, row_digest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for each leaf its siblings' digests in order, joined."""
    nodes, at = digests, list(range(len(digests)))
    proofs = [""] * len(digests)
    while len(nodes) > 1:
        for k, a in enumerate(at):
            first = a - a % fanout
            proofs[k] += "".join(nodes[first:a] + nodes[a + 1 : first + fanout])
            at[k] = a // fanout
        nodes = [h(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 9), (2, 4096)])
def test_proofs(spark, fanout, block):
    langs = ["en"] * 37 + ["de"] * 8 + [None] * 5 + ["fr"] + ["é-"] * 3 + [""] * 2
    rows = [(900 - 7 * k if k % 11 else k, lang, None if k % 9 == 4 else f"text é {k}" * (k % 3), "clash") for k, lang in enumerate(langs)]
    rows += [rows[5], rows[5], (None, "en", "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(3)
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    proven = prove_rows(leaves, fanout=fanout, block_leaves=block).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof")))
    got = sorted((r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["proof"])) for r in proven.collect())

    groups: dict = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append((-1 if i is None else i, leaf(i, lang, text)))
    keys = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([d for _, d in sorted(groups[g])], fanout) for g in keys]
    root, above = plain_tree([t[0] for t in trees], fanout)
    want = [(d, subroot, root, proof + up) for g, (subroot, proofs), up in zip(keys, trees, above)
            for (_, d), proof in zip(sorted(groups[g]), proofs)]
    assert got == sorted(want)
    assert proven.where("folded != root").isEmpty() and proven.columns[:5] == leaves.columns


def test_a_changed_row_misses_the_root(spark):
    leaves = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), row_digest(F.col("id")).alias("leaf"))
    other = row_digest(F.col("doc_id") + 1)
    assert prove_rows(leaves, block_leaves=8).where(fold_proof(other, F.col("proof")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    assert prove_rows(spark.createDataFrame([], "doc_id long, lang string, leaf string")).collect() == []
