"""Format pairs of conversations for preference training.

Both conversations of a pair start alike. Their longest common run of first
turns becomes the prompt, rendered once; what follows in each becomes a
completion, with the character ranges that the model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
TRAINED_ROLE = "assistant"


def collect_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of (conv_id, turn, role, text), in order of turn.

    Turns with the same number are ordered by role and text. Rows without a
    conv_id are left out; repeated rows count once.
    """
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(
                t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    """A turn's text and its end; text that looks like a role mark is broken up."""
    return F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")),
                    F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t))), "")


def _trained_ranges(turns: Column) -> Column:
    """Code-point ranges (start, end) of the assistant's text within the rendered turns."""
    state = "struct<at:int,ranges:array<struct<start:int,end:int>>>"

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(_opening(turn))
        end = start + F.length(_body(turn))
        trained = F.when(turn["role"] == TRAINED_ROLE, F.array(F.struct(
            start.alias("start"), end.alias("end")))).otherwise(
                F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct(end.alias("at"), F.concat(so_far["ranges"], trained).alias("ranges"))

    first = F.struct(F.lit(0).alias("at"), F.array().alias("ranges")).cast(state)
    return F.aggregate(turns, first, add, lambda x: x["ranges"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format ``pairs`` of (id, chosen, rejected), each an array of (role, text).

    Returns the id; prompt; prompt_turns, how many turns both share; chosen and
    rejected, the two completions; chosen_trained and rejected_trained, the
    ranges of each that count in training: the assistant's turns with their end.
    A null conversation has no turns. Two equal conversations give empty
    completions, and so does one that the other continues. Null roles and texts
    compare equal to each other and render as empty. Other columns are ignored.
    """
    none = F.array().cast(TURNS)
    chosen, rejected = F.coalesce("chosen", none), F.coalesce("rejected", none)
    # The shorter list is padded with null, which differs from every turn.
    differs = F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b))
    shared = F.when(F.exists(differs, lambda d: d),
                    F.array_position(differs, True) - 1).otherwise(F.size(chosen)).cast("int")
    rows = pairs.select(F.col(id_col).alias("id"), chosen.alias("chosen"),
                        rejected.alias("rejected"), shared.alias("prompt_turns"))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.size(side))

    return rows.select(
        F.col("id").alias(id_col), _rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        "prompt_turns", _rendered(rest("chosen")).alias("chosen"),
        _rendered(rest("rejected")).alias("rejected"),
        _trained_ranges(rest("chosen")).alias("chosen_trained"),
        _trained_ranges(rest("rejected")).alias("rejected_trained"))
