"""Format preference pairs of conversations for training.

A chosen and a rejected conversation usually share their first turns. The longest
common turn prefix is rendered once, as the prompt; what follows in each is its
completion. The masks give the character ranges of a completion that count for
the loss: what the assistant wrote, with the marker that ends its turn.

Edge cases: a missing conversation has no turns, a missing text is empty and a
missing role is "user"; equal conversations are all prompt, with empty
completions; markers inside a text are broken up by a space, so that no text can
start a turn; repeated rows are formatted each; other columns are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _turns(conversation: str) -> Column:
    """Each turn as its role, header and body."""
    def turn(t: Column) -> Column:
        role = F.coalesce(t.role, F.lit("user"))
        text = F.replace(F.coalesce(t.text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
        return F.struct((role == TRAINED_ROLE).alias("trained"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                        F.concat(text, F.lit(END)).alias("body"))
    return F.transform(F.coalesce(conversation, F.array()), turn)


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")


def _mask(turns: Column) -> Column:
    """Ranges of the rendered turns that the trained role wrote."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        own = F.when(t["trained"], F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + 1).alias("at"), F.concat(done["ranges"], own).alias("ranges"))
    return F.aggregate(turns, start, add, lambda done: done["ranges"])


def formatted_pairs(pairs: DataFrame, key: str, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """(key, n_common, prompt, chosen, chosen_mask, rejected, rejected_mask) of every row.

    `chosen` and `rejected` are arrays of structs with `role` and `text`.
    """
    turns = pairs.select(F.col(key), _turns(chosen).alias("a"), _turns(rejected).alias("b"))
    # Past the end of the shorter one a turn meets null, which differs.
    first_difference = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    split = turns.withColumn("n_common", F.when(first_difference > 0, first_difference - 1).otherwise(F.size("a")).cast("int"))
    rest = {side: F.slice(side, F.col("n_common") + 1, F.size(side)) for side in ("a", "b")}
    parts = split.select(key, "n_common", F.slice("a", 1, F.col("n_common")).alias("common"), rest["a"].alias("a"), rest["b"].alias("b"))
    return parts.select(key, "n_common", _rendered(F.col("common")).alias("prompt"),
                        _rendered(F.col("a")).alias("chosen"), _mask(F.col("a")).alias("chosen_mask"),
                        _rendered(F.col("b")).alias("rejected"), _mask(F.col("b")).alias("rejected_mask"))
