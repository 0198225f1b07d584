"""Chat transcripts from a log of cumulative snapshots.

A chat service often logs a conversation again after every turn, so that most
logged conversations are beginnings of longer ones. Only conversations that no
other one continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

#: Turn numbers per window, and turns per rendered part, of a conversation.
BLOCK = 256
SUMS = ["s0", "s1", "s2", "turns"]


def _turn_marks() -> list[Column]:
    """Three 40-bit hashes of a turn; nulls differ from every text."""
    parts = [F.col("turn"), F.col("role"), F.col("text"), F.col("turn").isNull(), F.col("role").isNull(), F.col("text").isNull()]
    return [F.shiftrightunsigned(F.xxhash64(F.lit(k), *parts), 24).alias(f"s{k}") for k in range(3)]


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, the running sums that identify the conversation up to each turn, and whether it ends there.

    A turn's hash covers its number, so the sum of hashes fixes the order too.
    Sums run inside blocks of turn numbers and over the blocks' totals, so that
    even a very long conversation spreads over tasks.
    """
    block = F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / BLOCK).alias("block")
    marked = turns.select("conv_id", "turn", block, *_turn_marks()).distinct().withColumn("turns", F.lit(1).cast("long"))
    cells = marked.groupBy("conv_id", "block", "turn").agg(*(F.sum(c).alias(c) for c in SUMS))
    cells = stored(cells, "turn-sums")
    blocks = cells.groupBy("conv_id", "block").agg(*(F.sum(c).alias(c) for c in SUMS))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("conv_id").alias("of"), F.col("block").alias("in"), F.sum("turns").over(whole).alias("all_turns"),
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in SUMS),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"))
    running = cells.select("conv_id", "block", *(F.sum(c).over(inside).alias(c) for c in SUMS))
    joined = running.join(stored(blocks, "turn-blocks"), F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    sums = joined.select("conv_id", "all_turns", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in SUMS))
    return sums.select("conv_id", *SUMS, (F.col("turns") == F.col("all_turns")).alias("ends"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of every conversation that no other one repeats or continues.

    Of equal conversations the smallest conv_id stays.
    """
    found = stored(prefixes(turns), "prefixes")
    last = found.where("ends").groupBy(*SUMS).agg(F.min("conv_id").alias("conv_id"))
    return last.join(found.where("NOT ends").select(*SUMS).distinct(), SUMS, "left_anti").select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """conv_id, part, turns and text: turns in order, as ``<|im_start|>role ... <|im_end|>``.

    A conversation is one row unless it has more than 256 turns; its parts then
    follow each other, and turns with the same number are in the order of their
    roles. Rows are numbered in a sorted table whose tasks cut anywhere, so that
    one conversation may hold any share of it. The markers cannot occur inside a turn:
    ``<|`` in a text or role becomes ``< |``. A null role is "unknown" and a
    null text is empty.
    """
    role, text = (F.replace(F.coalesce(c, F.lit(d)), F.lit("<|"), F.lit("< |")) for c, d in (("role", "unknown"), ("text", "")))
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))
    order = ["conv_id", "turn", "role", "mark"]
    marked = turns.withColumn("mark", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of these numbers are the task's, the lower 33 count its rows.
    placed = stored(marked.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "sorted-turns")
    runs = placed.groupBy("conv_id", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    runs = runs.select(F.col("conv_id").alias("of"), F.col("task").alias("in"), (F.col("first") - before).alias("start"))
    numbered = placed.join(runs, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("task") == F.col("in")))
    part = F.floor((F.col("at") - F.col("start")) / BLOCK).alias("part")
    lines = numbered.select("conv_id", part, F.struct("turn", "role", line.alias("line")).alias("row"))
    rows = lines.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return rows.select("conv_id", "part", F.size("rows").alias("turns"), F.array_join("rows.line", "").alias("text"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation of a log with columns conv_id, turn, role and text.

    Turns delivered twice count once. A null conv_id is a conversation of its
    own; a null turn comes first. Other columns are ignored.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    kept = stored(maximal_conversations(turns).withColumnRenamed("conv_id", "of"), "maximal")
    whole = turns.join(kept, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")
    return render(whole.distinct())
