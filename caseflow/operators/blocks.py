"""The k best rows of one table for every row of another, with all pairs scored.

Both tables are packed into blocks of bounded size, and every block of the one
meets every block of the other in a task. Tasks read the blocks where they lie,
so neither table is copied for the purpose: what is stored grows with the tables,
not with the pairs. A task holds two blocks, their scores and the best so far.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEST = "id long, others array<long>, scores array<double>"


class Best:
    """The ``k`` best others of ``n`` rows: by score to ``digits`` places, then by smaller id.

    Only scores above ``least`` count.
    """

    def __init__(self, n: int, k: int, digits: int, least: float = -np.inf):
        self.k, self.digits, self.least = k, digits, least
        #: No score below its row's floor is among the best any more.
        self.floor = np.full(n, least)
        self.rows, self.others, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self._room = np.zeros(0)

    def room(self, rows: int, columns: int):
        """A matrix to write scores to; the next call gives the same memory again."""
        if self._room.size < rows * columns:
            self._room = np.empty(rows * columns)
        return self._room[:rows * columns].reshape(rows, columns)

    def add(self, rows, others, scores) -> None:
        """Take in the scores of some rows (ascending) for some others: a matrix."""
        if not scores.size:
            return
        low, k = self.floor[rows], min(self.k, len(others))
        new = low == self.least
        if new.any():
            low[new] = np.partition(scores[new], len(others) - k, axis=1)[:, len(others) - k]
        r, c = np.divmod(np.flatnonzero(scores >= (low - 2 * 10.0 ** -self.digits)[:, None]), len(others))
        found = scores[r, c]
        above = found > self.least
        rows = np.concatenate([self.rows, rows[r[above]]])
        others = np.concatenate([self.others, others[c[above]]])
        scores = np.concatenate([self.scores, found[above]])
        key = np.round(scores, self.digits)
        order = np.lexsort((others, -key, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.floor[rows[place == self.k - 1]] = key[last]
        self.rows, self.others, self.scores = rows[place < self.k], others[kept], scores[kept]


def pack(df: DataFrame, rows: int, packed: Callable, schema: str) -> DataFrame:
    """Blocks of up to ``rows`` rows of a partition, each made by ``packed`` from an Arrow table: a dict of one row."""
    def blocks(batches):
        import pyarrow as pa

        held = []
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, rows - sum(b.num_rows for b in held))
                held.append(part)
                batch = batch.slice(part.num_rows)
                if sum(b.num_rows for b in held) == rows:
                    yield pa.RecordBatch.from_pylist([packed(pa.Table.from_batches(held))])
                    held = []
        if held:
            yield pa.RecordBatch.from_pylist([packed(pa.Table.from_batches(held))])

    return df.mapInArrow(blocks, schema)


def _pairs(score: Callable, k: int, digits: int, least: float, compared: str | None):
    def run(batches):
        import pyarrow as pa

        def result():
            ends = np.searchsorted(best.rows, np.arange(len(ids) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (best.others, best.scores)]
            return pa.RecordBatch.from_arrays([pa.array(ids), *lists], ["id", "others", "scores"])

        at = best = ids = None
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                if at != block["at"].as_py():
                    if best is not None and not compared:
                        yield result()
                    at, ids = block["at"].as_py(), np.frombuffer(block["ids"].as_buffer(), np.int64).copy()
                    best = Best(len(ids), k, digits, least)
                taken = score(block, best)
                if compared:
                    yield pa.RecordBatch.from_arrays([pa.array(ids[taken]), pa.array([block[compared].as_py()] * len(taken), pa.int64())], ["id", compared])
        if best is not None and not compared:
            yield result()

    return run


def best_of_all(asking: DataFrame, others: DataFrame, score: Callable, k: int, digits: int,
                least: float = -np.inf, parts: int = 2, compared: str | None = None) -> DataFrame:
    """The best ``others`` of each asking row, ``(id, others, scores)``, once for each of ``parts`` parts of the others.

    ``asking`` has blocks with the row ids as ``ids``. ``score`` gets the columns of
    two blocks and the ``Best`` of the asking one, and adds to it. With ``compared``, the
    number column of a block of others, the result tells instead which rows ``score``
    returned for which block.
    """
    tasks = int(asking.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = asking.repartition(tasks).withColumn("at", F.monotonically_increasing_id())
    return (left.crossJoin(others.repartition(parts).hint("shuffle_replicate_nl"))
            .mapInArrow(_pairs(score, k, digits, least, compared), f"id long, {compared} long" if compared else _BEST))
