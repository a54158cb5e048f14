"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.tables import stored

#: Links that one task takes; a small table needs no exchange between the steps of a round.
TASK_LINKS = 1 << 18


def _distinct_links(links: DataFrame) -> DataFrame:
    """Each link once, the larger end first."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())


def _towards_lowest(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on the lowest it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = _distinct_links(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(lowest, "a")
    return _distinct_links(smaller.select("a", F.col("low").alias("b")).unionByName(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """Label linked nodes (columns ``a`` and ``b``) with the lowest node of their component.

    Returns (node, lowest) for all nodes but the lowest ones themselves. Each
    round halves the distance to the lowest node or better, and is written to
    the shared folder, so plans stay short. No node's neighbours are gathered.
    """
    links, before = stored(_distinct_links(links)), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("lowest"))
        links, before = stored(_towards_lowest(links.coalesce(now[0] // TASK_LINKS + 1))), now
