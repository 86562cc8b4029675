"""Preference pairs of conversations as one prompt and two masked completions.

The turns that the chosen and the rejected conversation share at their start are the prompt, rendered once. What follows is rendered for
each side, with a mask that lists which characters are to be learned: the assistant's words and their end mark, not the
role marks or anyone else's turns. All of it is built-in array functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks around a turn: <|role|>, a line feed, the text, <|end|>, a line feed.
ROLE_OPEN, ROLE_CLOSE, TURN_END = "<|", "|>\n", "<|end|>\n"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations share from the start. Nulls equal each other."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")


def _plain(words: Column) -> Column:
    """Text in which no mark can begin: a space parts its two characters."""
    return F.replace(F.coalesce(words, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(ROLE_OPEN), _plain(turn["role"]), F.lit(ROLE_CLOSE))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    """The turns with their marks, as one string."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), _body(turn))), "")


def learned_spans(turns: Column, learned_role: str = "assistant") -> Column:
    """Start and end, in characters of the rendered turns, of everything the learned role wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        learned = F.coalesce(turn["role"] == learned_role, F.lit(False))
        return F.struct(end.alias("at"), F.when(learned, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_pairs(pairs: DataFrame) -> DataFrame:
    """Replace `chosen` and `rejected` by prompt, completions and masks; other columns pass through, but for those with a new column's name.

    Both are arrays of struct(role, text); a null array is an empty conversation. Adds prompt, prompt_turns,
    chosen_completion, chosen_mask, rejected_completion, rejected_mask, and `contrast`: true if the completions differ and each
    has something to learn. Equal conversations give two empty completions and stay in the table with contrast false.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    sides = {side: F.coalesce(F.col(side), empty) for side in ("chosen", "rejected")}
    counted = pairs.withColumns({**sides}).withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    columns = {"prompt": rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns")))}
    for side in sides:
        rest = F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
        columns[f"{side}_completion"] = rendered(rest)
        columns[f"{side}_mask"] = learned_spans(rest)
    full = counted.withColumns(columns)
    learned = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    return full.withColumn("contrast", learned & (F.col("chosen_completion") != F.col("rejected_completion"))).drop("chosen", "rejected")
