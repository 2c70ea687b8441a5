"""Documents packed into runs of text, and how common the pieces of a run are in the whole corpus.

A run is one row with about two megabytes of text, so one numpy call covers many documents. Runs are written once,
bucketed by number: what is learned about a run joins it again without moving its text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bytetext import text_buffer
from riskloom.sinks.lake import shared_root

Batches = Iterator[pa.RecordBatch]
Pieces = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
LAST_ID = np.iinfo(np.int64).max
RUN_BYTES = 1 << 21
PART_BYTES = 1 << 25
LEVELS_PER_DOUBLING = 4


def text_runs(docs: DataFrame, doc_id: str, text: str, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Documents packed into rows of about ``run_bytes``; ``rows`` has their other columns, ``ids`` their numbers."""
    packed = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(int(LAST_ID))).alias("id"), F.col(text).alias("text"))

    def pack(batches: Batches) -> Batches:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []
        size = 0

        def run() -> pa.RecordBatch:
            nonlocal number
            table = pa.Table.from_batches(held).combine_chunks()
            data, borders = text_buffer(table.column("text"))
            one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
            flat = lambda name: pa.concat_arrays(table.column(name).chunks)
            number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), one(flat("row")), one(flat("id")), one(pa.array(borders)),
                 one(flat("text").is_null()), pa.array([data.tobytes()], pa.binary()), pa.array([len(data)])],
                names=["run", "rows", "ids", "borders", "missing", "text", "n_bytes"])

        for batch in batches:
            _, borders = text_buffer(batch.column("text"))
            start = 0
            while start < batch.num_rows:
                end = int(np.searchsorted(borders, borders[start] + run_bytes - size, side="right")) - 1
                end = min(max(end, start + 1), batch.num_rows)
                held.append(batch.slice(start, end - start))
                size += int(borders[end] - borders[start])
                start = end
                if size >= run_bytes or start < batch.num_rows:
                    yield run()
                    held, size = [], 0
        if held:
            yield run()

    row = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(pack, f"run long, rows array<{row}>, ids array<long>, borders array<long>, missing array<boolean>, text binary, n_bytes long")


def bucketed(runs: DataFrame) -> DataFrame:
    """``runs`` as a written table bucketed by run."""
    spark = runs.sparkSession
    name = f"text_runs_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{shared_root(spark)}/riskloom-llm/{name}"
    runs.write.bucketBy(parts, "run").option("compression", "zstd").option("path", path).saveAsTable(name)
    return spark.table(name)


def run_text(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """The text bytes of the i-th run and the borders of its documents."""
    return np.frombuffer(batch.column("text")[i].as_buffer(), np.uint8), batch.column("borders")[i].values.to_numpy()


def equal_cuts(values: np.ndarray) -> list[int]:
    """Borders of the stretches of equal values."""
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]


def _by_part(codes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes in the order of the exchange, their parts, and the place of each given code among them."""
    codes, number = np.unique(codes, return_inverse=True)
    part = (codes % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return codes[order], part[order], place[number]


def by_part(rows: DataFrame, parts: int, change: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``change`` applied to all rows of each ``part``, numbered from 0, in a task of its own."""
    def whole(batches: Batches) -> Batches:
        held = list(batches)
        if held:
            yield from change(pa.Table.from_batches(held)).combine_chunks().to_batches()

    return rows.repartitionById(parts, F.col("part")).mapInArrow(whole, schema)


def level_of(documents: int) -> int:
    """The level of a piece that so many documents have: 0 for one document, then rising with the logarithm."""
    return 0 if documents < 2 else min(255, 1 + int(LEVELS_PER_DOUBLING * np.log2(documents)))


def commonness(runs: DataFrame, pieces: Pieces, parts: int) -> DataFrame:
    """For each ``run`` the levels (see ``level_of``) of its pieces, as ``answers`` that ``levels`` reads.

    ``pieces`` gives the 64-bit codes of a run's pieces and the document of each, in text order. A run asks once for each
    code, whatever number of its documents has it, and 32 bits of the code decide beside the part it falls into: rare
    pieces may share a level by chance, but none gets too low a one.
    """
    def ask(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, docs = pieces(*run_text(batch, i))
                if not len(codes):
                    continue
                asked, part, place = _by_part(codes, parts)
                owned = np.unique(place * (docs.max() + 1) + docs) // (docs.max() + 1)
                count = np.minimum(np.bincount(owned), 255).astype(np.uint8)
                short = (asked >> np.uint64(32)).astype(np.uint32)
                cuts = equal_cuts(part)
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]].astype(np.int32)), pa.array([batch.column("run")[i].as_py()] * (len(cuts) - 1)), cut(short), cut(count)],
                    names=["part", "run", "codes", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        codes, number = np.unique(joined("codes", np.uint32), return_inverse=True)
        total = np.bincount(number, joined("counts", np.uint8))
        level = np.where(total < 2, 0, np.minimum(255, 1 + np.floor(LEVELS_PER_DOUBLING * np.log2(np.maximum(total, 1))))).astype(np.uint8)
        ends = np.cumsum([len(c) // 4 for c in table.column("codes").to_pylist()])
        found = [x.tobytes() for x in np.split(level[number], ends[:-1])]
        return pa.table({"run": table.column("run"), "part": table.column("part"), "levels": pa.array(found, pa.binary())})

    asked = runs.select("run", "borders", "text").mapInArrow(ask, "part int, run long, codes binary, counts binary")
    answers = by_part(asked, parts, answer, "run long, part int, levels binary")
    return answers.groupBy("run").agg(F.collect_list(F.struct("part", "levels")).alias("answers"))


def levels(codes: np.ndarray, answers: list[dict], parts: int) -> np.ndarray:
    """The level of each of a run's codes."""
    found = b"".join(x["levels"] for x in sorted(answers, key=lambda x: x["part"]))
    return np.frombuffer(found, np.uint8)[_by_part(codes, parts)[2]]
