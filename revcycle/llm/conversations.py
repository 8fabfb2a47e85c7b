"""Keep only the longest log of each chat and render it for training.

Chat services often log a conversation anew after every turn, so most logged
conversations are prefixes of longer ones.  A rolling hash over the turns gives
every prefix one value; a conversation whose whole hash is a proper prefix of
another is dropped by an anti-join, and of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns whose rolling hashes are taken together, and that one rendered row holds at most.
TURNS_PER_PART = 256


def _turn_hashes(turns: DataFrame) -> DataFrame:
    """Two independent hashes of every turn number of every conversation.

    Rows under one turn number are combined by exclusive or, so their order
    doesn't matter; repeated rows were dropped before.
    """
    salted = [F.bit_xor(F.xxhash64(F.lit(salt), "turn", "role", "text")).alias(f"_hash{salt}") for salt in (1, 2)]
    return turns.groupBy("conv_id", "_part", "turn").agg(*salted)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, and the rolling hash ``prefix`` of all turns up to it.

    Hashes run within parts of a conversation first and over the parts' totals
    then, so one very long conversation is spread over tasks.
    """
    hashed = _turn_hashes(turns)
    in_part = Window.partitionBy("conv_id", "_part").orderBy(F.col("turn").asc_nulls_last())
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    names = ("_hash1", "_hash2")
    parts = hashed.groupBy("conv_id", "_part").agg(*[F.bit_xor(n).alias(n) for n in names])
    bases = parts.select("conv_id", "_part", *[F.coalesce(F.bit_xor(n).over(earlier), F.lit(0)).alias(f"{n}_base") for n in names])
    rolling = hashed.select("conv_id", "_part", "turn", *[F.bit_xor(n).over(in_part).alias(n) for n in names])
    whole = [F.col(n).bitwiseXOR(F.col(f"{n}_base")).alias(n[1:]) for n in names]
    return rolling.join(bases, ["conv_id", "_part"]).select("conv_id", "turn", F.struct(*whole).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no prefix of a longer one; of equal ones, the smallest."""
    hashes = prefix_hashes(turns)
    order = F.struct(F.col("turn").isNull(), "turn")
    ends = hashes.groupBy("conv_id").agg(F.max(order).alias("_last"), F.max_by("prefix", order).alias("prefix"))
    ends = ends.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    lasts = hashes.groupBy("conv_id").agg(F.max(order).alias("_last"))
    proper = hashes.join(lasts, "conv_id").where(order < F.col("_last")).select("prefix").distinct()
    return ends.join(proper, "prefix", "left_anti").select("conv_id")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` (from 0), ``n_turns`` and ``text`` of every maximal conversation.

    Each turn reads ``<|role|>``, a new line, its text and a new line.  A part
    holds the turns numbered n * 256 to n * 256 + 255, so no row grows with the
    length of a conversation.  Repeated rows count once, a null role reads as
    ``unknown``, a null text as empty, turns without a number come last, and
    rows without a conversation id are no conversation and are left out.  Other
    columns are ignored.
    """
    turns = (
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .withColumn("_part", F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit((1 << 63) - 1)))
    )
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    line = F.concat(F.lit("<|"), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit("\n"))
    lines = F.array_sort(F.collect_list(F.struct("turn", "role", line.alias("line"))))
    rendered = kept.groupBy("conv_id", "_part").agg(F.count("*").alias("n_turns"), lines.alias("_lines"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("_part")) - 1
    return rendered.select("conv_id", number.alias("part"), "n_turns", F.array_join("_lines.line", "").alias("text"))
