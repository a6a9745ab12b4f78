"""Format preferred and rejected conversations as training examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.text import let

#: Each turn is rendered as its role's opening, the text and the closing.
OPENING, MIDDLE, CLOSING = "<|", "|>\n", "<|end|>\n"


def _opening(role: Column) -> Column:
    return F.concat(F.lit(OPENING), role, F.lit(MIDDLE))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSING))), "")


def _trained(turns: Column, role: str) -> Column:
    """Character spans of the rendered turns that count in training: what ``role`` says, with its closing."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(_opening(t["role"]))
        end = start + F.length(t["text"]) + len(CLOSING)
        span = F.when(t["role"] == role, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], span).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def _shared_turns(a: Column, b: Column) -> Column:
    """How many turns both conversations begin with alike."""
    shorter = F.least(F.size(a), F.size(b))
    differs = F.transform(F.slice(a, F.lit(1), shorter), lambda t, i: t != F.get(b, i))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(shorter).cast("int")


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One example per pair of conversations: their shared start once, then both endings.

    ``turns`` has ``pair_id, chosen (boolean), turn, role, text``.  The longest common
    run of first turns becomes ``prompt``; the remaining turns become the completions
    ``chosen`` and ``rejected``.  ``chosen_trained`` and ``rejected_trained`` hold the
    character spans of each completion that count in training; all else is masked.

    A NULL role or text is rendered as empty, turns with equal numbers are ordered by
    role and text, and repeated rows count once.  A missing side has an empty completion
    after an empty prompt, and equal conversations have two empty completions.  Rows
    without ``pair_id`` or ``chosen`` belong to no example.  A conversation is one
    training example, so its turns are gathered in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda wanted: F.transform(F.array_sort(F.collect_set(F.when(F.col("chosen") == wanted, turn))),
                                      lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL").groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    rest = lambda c, n: F.slice(c, n + 1, F.size(c))
    example = let(_shared_turns(F.col("a"), F.col("b")), lambda n: F.struct(
        n.alias("prompt_turns"), _render(F.slice("a", F.lit(1), n)).alias("prompt"),
        _render(rest(F.col("a"), n)).alias("chosen"), _render(rest(F.col("b"), n)).alias("rejected"),
        _trained(rest(F.col("a"), n), trained_role).alias("chosen_trained"),
        _trained(rest(F.col("b"), n), trained_role).alias("rejected_trained")))
    return pairs.select("pair_id", example.alias("e")).select("pair_id", "e.*")
