"""Preference pairs as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _turns(side: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (side.where("conv_id IS NOT NULL AND turn IS NOT NULL").groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(turn)).alias(name)))


def render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation id found on both sides.

    Both inputs have (conv_id, turn, role, text).  The longest common prefix of
    turns is rendered once as ``prompt``; what follows is ``chosen`` and
    ``rejected``: segments with a ``train`` mark, true for assistant turns only.
    Repeated rows count once, null roles and texts are empty, and rows without
    an id or a turn number are left out, as they have no place.  Equal
    conversations have no completions, and ``n_prompt_turns`` covers them whole.
    """
    both = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    shorter = F.least(F.size("a"), F.size("b"))
    differs = F.filter(F.sequence(F.lit(0), shorter),
                       lambda at: ~F.get("a", at).eqNullSafe(F.get("b", at)) | (at == shorter))
    split = both.withColumn("shared", F.array_min(differs))

    def completion(turns: str) -> Column:
        rest = F.slice(turns, F.col("shared") + 1, F.size(turns))
        return F.transform(rest, lambda t: F.struct(render(t).alias("text"),
                                                    (t["role"] == "assistant").alias("train")))

    prompt = F.transform(F.slice("a", F.lit(1), F.col("shared")), render)
    return split.select("conv_id", F.col("shared").alias("n_prompt_turns"),
                        F.array_join(prompt, "").alias("prompt"),
                        completion("a").alias("chosen"), completion("b").alias("rejected"))
