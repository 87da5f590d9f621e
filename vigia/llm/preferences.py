"""Chosen and rejected conversations as one prompt with two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_turn(turn: Column) -> Column:
    """A turn between role and end markers."""
    return F.concat(
        F.lit("<|"),
        F.coalesce(turn["role"], F.lit("")),
        F.lit("|>\n"),
        F.coalesce(turn["text"], F.lit("")),
        F.lit("<|end|>\n"),
    )


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Pair two versions of each conversation for preference training.

    Both tables have conv_id, turn, role and text; other columns are ignored. The longest run
    of equal first turns becomes ``prompt``, rendered once. What follows becomes ``chosen`` and
    ``rejected``: lists of (text, trained), where only turns of ``trained_role`` are trained on.
    Returns one row per conversation that is in both tables, with ``prompt_turns``.

    Turns are ordered by number, then role and text; rows that repeat a turn count once; a null
    role or text renders as empty. Versions that do not differ have empty completions. Turns
    without a conversation id are left out, as nothing tells which belong together.
    """
    columns = ["conv_id", "turn", "role", "text"]
    both = chosen.select(*columns, F.lit(True).alias("preferred")).unionByName(
        rejected.select(*columns, F.lit(False).alias("preferred"))
    )
    turn = F.struct("turn", "role", "text")

    def turns(preferred: Column) -> Column:
        ordered = F.array_sort(F.collect_set(F.when(preferred, turn)))
        return F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    def completion(side: str) -> Column:
        rest = F.filter(side, lambda _, at: at >= F.col("prompt_turns"))
        return F.transform(
            rest,
            lambda t: F.struct(
                render_turn(t).alias("text"), t["role"].eqNullSafe(trained_role).alias("trained")
            ),
        ).alias(side)

    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position("same", False)
    return (
        both.where("conv_id is not null")
        .groupBy("conv_id")
        .agg(turns(F.col("preferred")).alias("chosen"), turns(~F.col("preferred")).alias("rejected"))
        .where((F.size("chosen") > 0) & (F.size("rejected") > 0))
        .withColumn("same", same)
        .withColumn(
            "prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("same")).cast("int")
        )
        .select(
            "conv_id",
            "prompt_turns",
            F.array_join(
                F.transform(F.filter("chosen", lambda _, at: at < F.col("prompt_turns")), render_turn), ""
            ).alias("prompt"),
            completion("chosen"),
            completion("rejected"),
        )
    )
