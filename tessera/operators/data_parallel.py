"""Training of small dense models with NumPy inside Spark tasks.

Fits over all rows are one barrier stage at any table size.  Each task keeps its share of the
rows in memory, sums the gradient over it, and exchanges the sum with the other tasks; all of
them then update the same parameters.  If an executor is lost, Spark runs the stage again.
Fits by mini-batches hand the parameters from one share of the rows to the next.  The model
doesn't depend on the number of tasks, except for the rounding of sums.
"""

from __future__ import annotations

import base64
import pickle
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import seeded_hash

Arrays = dict[str, np.ndarray]

#: Feature values that a task holds before another one is used, as long as the cluster has room
#: for it (256 MB).  An exchange takes about a second, so smaller shares would only wait.
VALUES_PER_TASK = 1 << 25
#: Bytes of a trained model that one row brings to the driver.
BYTES_PER_ROW = 1 << 20


def gather(value: object) -> list:
    """The values of all tasks of the stage, in task order."""
    context = BarrierTaskContext.get()
    if len(context.getTaskInfos()) == 1:
        return [value]
    packed = context.allGather(base64.b64encode(pickle.dumps(value)).decode())
    return [pickle.loads(base64.b64decode(text)) for text in packed]


def summed(parts: list[Arrays]) -> Arrays:
    return {key: sum(part[key] for part in parts) for key in parts[0]}


def run_together(df: DataFrame, id_col: str, prepare: Callable[[pa.Table], Arrays],
                 work: Callable[[list[Arrays], np.ndarray], object], width: int, partitions: int | None = None) -> object:
    """Run ``work(parts, ids)`` in one barrier stage over ``df`` and return the first task's result.

    ``prepare`` turns the rows of each batch, as they arrive, into arrays that a task keeps in
    memory; they shouldn't refer to the batch.  Tasks may exchange values by ``gather``.
    ``width`` is the number of features of a row, which decides how many tasks there are.
    """
    sc = df.sparkSession.sparkContext
    partitions = partitions or max(1, min(sc.defaultParallelism, -(-df.count() * width // VALUES_PER_TASK)))

    def run(batches):
        found = work(*prepared(batches, id_col, prepare))
        if BarrierTaskContext.get().partitionId() == 0:
            yield pa.RecordBatch.from_pydict({"found": [pickle.dumps(found)]})

    rows = df.repartition(partitions, F.xxhash64(id_col)).sortWithinPartitions(id_col)
    return pickle.loads(rows.mapInArrow(run, "found binary", barrier=True).collect()[0].found)


def prepared(batches: Iterator[pa.RecordBatch], id_col: str, prepare: Callable[[pa.Table], Arrays]) -> tuple[list[Arrays], np.ndarray]:
    """The prepared arrays of each batch that has rows, and the ids of all rows."""
    parts, ids = [], [np.empty(0, np.int64)]
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            ids.append(table.column(id_col).to_numpy().copy())
            parts.append(prepare(table))
    return parts, np.concatenate(ids)


def joined(parts: list[Arrays]) -> Arrays:
    """One array for each key; the parts are emptied on the way."""
    return {key: np.concatenate([part.pop(key) for part in parts]) for key in list(parts[0])} if parts else {}


def fit_full_batch(df: DataFrame, id_col: str, params: Arrays, prepare: Callable[[pa.Table], Arrays],
                   gradient: Callable[[Arrays, Arrays], Arrays], update: Callable[[Arrays, Arrays], None],
                   width: int, steps: int, partitions: int | None = None) -> Arrays:
    """Train ``params`` by steps over all rows.

    ``gradient(params, arrays)`` returns arrays that are summed over all rows, and
    ``update(params, sums)`` changes the parameters in place.
    """
    start = df.sparkSession.sparkContext.broadcast(params)

    def train(parts, _ids):
        state = {key: value.copy() for key, value in start.value.items()}
        for _ in range(steps):
            own = summed([gradient(state, part) for part in parts]) if parts else None
            update(state, summed([sums for sums in gather(own) if sums]))
        return state

    found = run_together(df, id_col, prepare, train, width, partitions)
    start.destroy()
    return found


def shares_of(rows: int, width: int) -> int:
    """Shares in which mini-batch training visits a table of so many rows and features."""
    return max(1, -(-rows * width // VALUES_PER_TASK))


def fit_mini_batches(df: DataFrame, id_col: str, params: Arrays | Callable[[], Arrays], prepare: Callable[[pa.Table], Arrays],
                     step: Callable[[Arrays, Arrays, int], None], width: int, epochs: int, batch: int = 128,
                     seed: int = 42, partitions: int | None = None) -> Arrays:
    """Train ``params`` by mini-batches of ``batch`` rows, drawn anew in each of ``epochs`` passes.

    Large parameters are better given as a function, which makes them in the task that starts.
    ``step(params, arrays, seed)`` changes the parameters in place.  Each step needs the one before
    it and takes less time than an exchange between tasks, so the parameters travel and not the
    rows: a pass visits the shares of the table one after the other, each in a task that holds no
    other rows.  A pass orders the rows by a seeded hash of their ids.  Rows that don't fill a
    mini-batch wait for the next share, so the number of shares doesn't change the model.  Rows
    with equal ids count as one and stay together.

    Returns the arrays that ``params`` names.  Others that the steps add, such as an optimizer's
    moments, are dropped in the last task, as the results of many fits may meet on the driver.
    """
    sc = df.sparkSession.sparkContext
    first = params if callable(params) else lambda: params
    shares = partitions or shares_of(df.count(), width)

    def visit(sent: Arrays | None, waiting: list[int], passes: list[int], share: int) -> tuple[Arrays, list[int]]:
        start, last = sc.broadcast(sent), share == shares - 1
        ends = last and passes[-1] == epochs - 1
        orders = [seeded_hash(seed, F.lit(epoch), id_col) for epoch in passes]
        rows = df
        if shares > 1:
            place = F.least(F.floor((orders[0] / 2.0**64 + 0.5) * shares), F.lit(shares - 1))
            rows = rows.where((place == share) | F.col(id_col).isin(waiting))

        def ready(table):
            return {**prepare(table), "order": column_matrix(table, "order", np.int64)}

        def train(batches):
            parts, ids = prepared(batches, id_col, ready)
            state = first() if start.value is None else {key: value.copy() for key, value in start.value.items()}
            rows = joined(parts)
            known, places, own = np.unique(ids, return_index=True, return_inverse=True)
            full, order = len(known) // batch * batch, rows.pop("order", np.empty((0, len(passes)), np.int64))[places]
            for i, epoch in enumerate(passes):
                rank = np.empty(len(known), np.int64)
                rank[np.lexsort((known, order[:, i]))] = np.arange(len(known))
                sequence = np.argsort(rank[own], kind="stable")
                starts = np.arange(0, len(known) if last else full, batch)
                for a, b in np.searchsorted(rank[own][sequence], np.stack([starts, starts + batch], axis=1)):
                    step(state, {key: value[sequence[a:b]] for key, value in rows.items()}, seed * 1_000_003 + epoch * 7919)
            left = [] if last else known[rank >= full].tolist()
            if ends:
                state = {key: state[key] for key in first()}
            found = pickle.dumps((state, left))
            for at in range(0, len(found), BYTES_PER_ROW):
                yield pa.RecordBatch.from_pydict({"found": [found[at:at + BYTES_PER_ROW]]})

        rows = rows.withColumn("order", F.array(*orders))
        # A task that holds the whole table reads it itself. Each shuffle leaves threads behind on
        # the driver for a minute, which add up over the many fits of a search.
        rows = rows.coalesce(1) if shares == 1 else rows.repartition(1)
        # Pieces go through a file, so the driver holds one copy of a large model and not several.
        found = rows.mapInArrow(train, "found binary").toLocalIterator()
        with tempfile.TemporaryFile() as pieces:
            for row in found:
                pieces.write(row.found)
            pieces.seek(0)
            trained = pickle.load(pieces)
        start.destroy()
        return trained

    if shares == 1:
        return visit(None, [], list(range(epochs)), 0)[0]
    state = None
    for epoch in range(epochs):
        waiting: list[int] = []
        for share in range(shares):
            state, waiting = visit(state, waiting, [epoch], share)
    return state


def column_matrix(table: pa.Table, name: str, kind: type = np.float64) -> np.ndarray:
    """A list<number> column of equal-length rows as a 2-D array."""
    col = table.column(name).combine_chunks()
    width = len(col[0]) if len(col) else 0
    return np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=kind).reshape(len(col), width)
