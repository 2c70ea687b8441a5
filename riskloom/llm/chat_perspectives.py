"""Chat formatting from every participant's side.

Each participant of a dialogue becomes the assistant once; the others speak as named users. Only what the chosen
speaker says is marked for training. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.stages import written
from riskloom.sources.tables import read_table

PART_TURNS = 256
CONTEXT_TURNS = 16
END = "<|end|>\n"


def _header(turn: Column, speaker: Column) -> Column:
    return (
        F.when(turn["role"] == "system", F.lit("<|system|>\n"))
        .when(turn["role"] == speaker, F.lit("<|assistant|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), turn["role"], F.lit("|>\n")))
    )


def _same_dialogue(other: str) -> Column:
    return F.col("conv_id").eqNullSafe(F.col(other))


def _long_dialogues(said: DataFrame, part_turns: int) -> DataFrame:
    """``long_id`` and ``everyone``, the speakers, of each dialogue that needs several parts."""
    return said.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.count("*").alias("n"), F.array_sort(F.array_remove(F.collect_set("said.role"), "system")).alias("everyone"),
    ).where(F.col("n") > part_turns).drop("n")


def _in_parts(said: DataFrame, part_turns: int) -> DataFrame:
    """``said`` with the ``part`` each row belongs to, ``part_turns`` rows to a part in the order of the dialogue.

    A distributed sort cuts a dialogue into as many tasks as it fills, and repeated rows are counted before it, so neither
    a dialogue nor a turn has to fit into one task.
    """
    rows = said.groupBy("conv_id", "said").agg(F.count("*").alias("copies"))
    placed = written(rows.orderBy("conv_id", "said").select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")), "chat-order")
    before = lambda copies, window: F.coalesce(F.sum(copies).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = placed.groupBy(F.col("conv_id").alias("task_id"), "task").agg(F.sum("copies").alias("copies")).select(
        "task_id", "task", before("copies", Window.partitionBy("task_id").orderBy("task")).alias("earlier"))
    placed = placed.withColumn("first", before("copies", Window.partitionBy("conv_id", "task").orderBy("at")))
    placed = placed.join(tasks, _same_dialogue("task_id") & (placed.task == tasks.task)).withColumn("first", F.col("first") + F.col("earlier"))
    stop = F.col("first") + F.col("copies")
    cut = placed.withColumn("part", F.explode(F.sequence(F.floor(F.col("first") / part_turns), F.floor((stop - 1) / part_turns))))
    here = F.least(stop, (F.col("part") + 1) * part_turns) - F.greatest("first", F.col("part") * part_turns)
    return cut.select("conv_id", "part", F.explode(F.array_repeat("said", here.cast("int"))).alias("said"))


def _context(said: DataFrame, context_turns: int) -> DataFrame:
    """What each part needs from earlier ones: the first and the latest system turns, and the last ``context_turns`` others."""
    last = lambda turns: F.slice(turns, F.greatest(F.size(turns) - context_turns + 1, F.lit(1)), F.lit(context_turns))
    scene = F.filter("turns", lambda t: t["role"] == "system")
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns")).select(
        "conv_id", "part", F.when(F.size(scene) > 0, F.struct("part", scene.alias("turns"))).alias("scene"),
        last(F.filter("turns", lambda t: t["role"] != "system")).alias("ending"))
    order = Window.partitionBy("conv_id").orderBy("part")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id", "part", F.first("scene", True).over(earlier).alias("opening"), F.last("scene", True).over(earlier).alias("latest"),
        F.flatten(F.collect_list("ending").over(order.rowsBetween(-context_turns, -1))).alias("endings"))
    scenes = F.when(F.col("opening.part") < F.col("latest.part"), F.concat("opening.turns", "latest.turns")).otherwise(F.col("opening.turns"))
    return parts.select("conv_id", "part", F.explode(F.concat(F.coalesce(scenes, F.array()), last(F.col("endings")))).alias("said"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """One row per dialogue part and speaker: ``conv_id``, ``part``, ``speaker``, ``text``, ``mask``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. ``mask`` lists the character spans (``start``, ``length``)
    of ``text`` to learn from: the speaker's words with the end mark. Turns stand by ``turn``, then role, then text;
    repeated rows are said twice. A null role is the speaker ``unknown``, a null text is empty, and null turns stand
    at the end. ``system`` turns set the scene and are nobody's perspective.

    A dialogue of more than ``part_turns`` rows is rendered in parts of so many, which start from 0, so no dialogue has to
    fit into one task. Every speaker of the dialogue gets every part. Later parts begin with the system turns of the first
    and of the latest earlier part that has any and with the last ``context_turns`` other turns, which are not in ``mask`` again.
    """
    said = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("late"), "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).alias("said"))
    long = written(_long_dialogues(said, part_turns), "chat-long")
    same = _same_dialogue("long_id")
    cut = _in_parts(said.join(long, same, "left_semi"), part_turns)
    turn = lambda new: F.struct(F.lit(new).alias("new"), "said.*").alias("said")
    whole = said.join(long, same, "left_anti").withColumn("part", F.lit(0).cast("long"))
    parts = (
        whole.unionByName(cut).select("conv_id", "part", turn(True)).unionByName(_context(cut, context_turns).select("conv_id", "part", turn(False)))
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("said")).alias("turns"))
        .join(long, same, "left")
    )
    speakers = F.array_sort(F.array_remove(F.array_distinct(F.transform("turns", lambda t: t["role"])), "system"))
    seen = parts.withColumn("speaker", F.explode(F.coalesce("everyone", speakers)))
    speaker = F.col("speaker")
    rendered = seen.select(
        "conv_id", "part", "speaker",
        F.transform("turns", lambda t: F.struct(
            _header(t, speaker).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), (t["new"] & (t["role"] == speaker)).alias("own"))).alias("pieces"),
    )
    size = lambda p: F.length(p["head"]) + F.length(p["body"])
    start = lambda i: F.aggregate(F.slice("pieces", F.lit(1), i), F.lit(0), lambda total, p: total + size(p))
    spans = F.transform("pieces", lambda p, i: F.when(
        p["own"], F.struct((start(i) + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
    return rendered.select(
        "conv_id", "part", "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.filter(spans, lambda s: s.isNotNull()).alias("mask"),
    )


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations"))
