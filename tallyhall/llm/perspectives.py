"""Chat formatting from every participant's point of view.

A conversation of several speakers gives one training example for each of them: that speaker's
turns become the assistant's, which the loss counts, and all others are named users, which it
masks. System turns stay system turns and have no point of view of their own.

An example is kept as its turns in order, each with its place in the rendered dialogue, so a
conversation of any length needs no single row or task that holds all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.sources.tables import read_table

#: Turns per block; places are first summed inside blocks and then over the blocks.
BLOCK = 1000
START, STOP = "<|turn|>", "<|end|>\n"


def _place(df: DataFrame, keys: list[str], order: list[str], size: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``size`` over the earlier rows of the same ``keys``."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(size).over(before), F.lit(0)))


def speaker_perspectives(turns: DataFrame, speaker: Column | None = None) -> DataFrame:
    """One row for each conversation, participant and turn.

    ``turns`` has conv_id, turn, role and text. ``speaker`` names who speaks, by default the role;
    'system' is never a participant. Returned are conv_id, ``perspective`` (the participant who is
    the assistant), ``turn``, ``copy`` (0, or more for turns that repeat a number), ``role``
    (assistant, user or system), ``name`` (of other users, else null), ``rendered`` (the turn as
    the model reads it), ``trained`` (whether the loss counts it) and ``start`` (code points of the
    dialogue before it).

    Rows that are equal in all four columns count once. Turns with the same number stay apart, in
    order of speaker and text. A null text is '', a null speaker is called 'unknown', a null turn
    comes first, and rows without a conv_id belong to no conversation and are left out.
    """
    who = F.coalesce((speaker if speaker is not None else F.col("role")).cast("string"), F.lit("unknown"))
    said = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", who.alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
    )
    said = said.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("speaker", "text")) - 1,
    )
    people = said.where("speaker != 'system'").select("conv_id", F.col("speaker").alias("perspective"))
    own = F.col("speaker") == F.col("perspective")
    role = (
        F.when(F.col("speaker") == "system", "system").when(own, "assistant").otherwise("user")
    )
    name = F.when(role == "user", F.col("speaker"))
    head = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    rendered = said.join(people.distinct(), "conv_id").select(
        "conv_id", "perspective", "turn", "copy",
        role.alias("role"), name.alias("name"),
        F.concat(head, "text", F.lit(STOP)).alias("rendered"),
        own.alias("trained"),
    ).withColumn("size", F.length("rendered").cast("long")).withColumn(
        "block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK)
    )
    # Each block's turns add up on their own; only the blocks' sums meet per conversation.
    example = ["conv_id", "perspective"]
    inside = _place(rendered, [*example, "block"], ["turn", "copy"], "size", "inside")
    blocks = rendered.groupBy(*example, "block").agg(F.sum("size").alias("size"))
    before = _place(blocks, example, ["block"], "size", "before").drop("size")
    return inside.join(before, [*example, "block"]).select(
        *example, "turn", "copy", "role", "name", "rendered", "trained",
        (F.col("before") + F.col("inside")).alias("start"),
    )


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations, rendered once for each participant."""
    return speaker_perspectives(read_table(spark, source_dir, "conversations"))
