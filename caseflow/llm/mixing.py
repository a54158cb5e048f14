"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed to cells, one for each combination of source, language and
topic. Their token weights are raked: scaled to the wanted share of every
source, then of every language, then of every topic, again and again until all
three fit, and then to the wanted number of tokens. A cell that has fewer tokens
than its part stays whole, and the others are raked again to what is left. A
document is kept with its cell's weight per token as probability.

Only built-in Spark functions are used; documents are read, not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.tables import stored

#: Raking ends when no share is off by more than this part of itself.
TOLERANCE = 1e-6
#: Rounds of raking between two writes of the cell table.
ROUNDS = 4
#: Cells that one task takes; a table of fewer is raked without any exchange.
TASK_CELLS = 1 << 17


def text_form(text: Column) -> Column:
    """A rough topic for tables that have none: what form the text has."""
    length = F.length(text)
    few = F.length(F.translate(text, "|", "")) < 0.98 * length
    marks = F.length(F.translate(text, "#*$%&<>", "")) < 0.97 * length
    return (F.when(few, "table").when(marks, "markup").when(length < 500, "note").otherwise("prose"))


def tempered_shares(docs: DataFrame, column: str, power: float) -> DataFrame:
    """Targets (value, share) that move a column's token shares towards equal ones; 1 keeps them, 0 levels them."""
    size = docs.groupBy(F.col(column).alias("value")).agg(F.sum("n_tokens").alias("n")).where("n > 0").select("value", F.pow("n", F.lit(power)).alias("share"))
    return size.join(F.broadcast(size.agg(F.sum("share").alias("total")))).select("value", (F.col("share") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Scale ``weight`` of the cells until every target column has its shares.

    Each target has value and share; null is a value. A value without a target
    gets no weight. Rakes until the largest relative error is below
    ``TOLERANCE``. Targets that contradict each other cannot all be met; then it
    ends when the error no longer falls, with the last column's shares exact.
    """
    for column, target in targets.items():
        target = target.select(F.col("value").alias("of"), F.col("share").alias(f"share_{column}"))
        cells = cells.join(target, cells[column].eqNullSafe(target["of"]), "left").drop("of")
    cells, before = stored(cells), float("inf")
    tasks = cells.count() // TASK_CELLS + 1
    while True:
        cells = cells.coalesce(tasks)
        for _ in range(ROUNDS):
            for column in targets:
                now = F.sum("weight").over(Window.partitionBy(column))
                factor = F.when(now > 0, F.coalesce(f"share_{column}", F.lit(0.0)) / now).otherwise(0.0)
                cells = cells.withColumn(f"by_{column}", factor).withColumn("weight", F.col("weight") * F.col(f"by_{column}"))
        cells = stored(cells)
        errors = [F.abs(F.col(f"by_{c}") - 1) for c in targets]
        off = cells.where("weight > 0").agg(F.max(F.greatest(F.lit(0.0), *errors))).first()[0] or 0.0
        if off <= TOLERANCE or off > 0.99 * before:
            return cells
        before = off


def fill(cells: DataFrame, targets: dict[str, DataFrame], wanted: float) -> DataFrame:
    """Rake ``weight`` to ``wanted`` tokens in all, with no cell above its own ``tokens``.

    What a short cell lacks goes to the other cells of its source, language and
    topic; where all cells of a value are short, it goes to the other values in
    proportion to their shares.
    """
    cells = cells.withColumn("whole", F.lit(False))
    columns = cells.columns
    while True:
        cells = rake(cells, targets).select(*[F.col(f"`{c}`") for c in columns])
        size = cells.agg(F.sum(F.when(F.col("whole"), F.col("tokens")).otherwise(0.0)).alias("whole"), F.sum("weight").alias("free")).first()
        scale = max(0.0, wanted - (size["whole"] or 0.0)) / size["free"] if size["free"] else 0.0
        cells = cells.withColumn("weight", F.col("weight") * scale)
        short = F.col("weight") > F.col("tokens") * (1 + TOLERANCE)
        if cells.where(short).isEmpty():
            return cells.withColumn("weight", F.when(F.col("whole"), F.col("tokens")).otherwise(F.least("weight", "tokens"))).drop("whole")
        left = F.sum(F.col("weight") - F.when(short, F.col("tokens")).otherwise(0.0))
        for column in targets:
            open_values = (cells.groupBy(F.col(column).alias("value")).agg(left.alias("left"), F.max((F.col("weight") > 0) & ~short).alias("open"))
                           .where("open").select("value", "left"))
            total = F.broadcast(open_values.agg(F.sum("left").alias("total")))  # one row
            targets = targets | {column: open_values.join(total).select("value", (F.col("left") / F.col("total")).alias("share"))}
        cells = cells.withColumn("whole", F.col("whole") | short).withColumn("weight", F.when(F.col("whole"), 0.0).otherwise(F.col("weight")))


def mix_sources(docs: DataFrame, targets: dict[str, DataFrame], seed: int = 1, tokens: float | None = None) -> DataFrame:
    """Choose documents so that their tokens have the target shares.

    ``docs`` has doc_id, n_tokens and the target columns. Returns the
    columns of ``docs`` and ``probability`` and ``kept``. The kept documents
    have about ``tokens`` tokens in all; where there are too few for a share,
    all are kept (see ``fill``). Without ``tokens`` the shares are exact, and
    the scarcest cell decides how much is kept. The draw depends on seed and id
    alone, so it is the same in every run. Documents without tokens weigh
    nothing: their probability is that of their cell, or 0 if that is empty.
    Columns of ``docs`` named like a new one are replaced.
    """
    docs = docs.drop("probability", "kept")
    columns = list(targets)
    counts = docs.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.sum("n_tokens").cast("double").alias("tokens")).withColumn("weight", F.col("tokens"))
    cells = rake(counts, targets) if tokens is None else fill(counts, targets, tokens)
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    cells = cells.select(*[F.col(c).alias(f"cell_{k}") for k, c in enumerate(columns)], ratio.alias("probability"))
    if tokens is None:
        most = F.broadcast(cells.agg(F.max("probability").alias("most")))  # one row
        cells = cells.join(most).withColumn("probability", F.when(F.col("most") > 0, F.col("probability") / F.col("most")).otherwise(0.0)).drop("most")
    same = reduce(lambda a, b: a & b, [docs[c].eqNullSafe(cells[f"cell_{k}"]) for k, c in enumerate(columns)])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / float(1 << 40)
    return (docs.join(cells, same, "left").drop(*[f"cell_{k}" for k in range(len(columns))])
            .withColumn("kept", draw < F.col("probability")))
