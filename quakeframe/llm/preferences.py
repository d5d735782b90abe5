"""Turn pairs of conversations, one chosen and one rejected, into preference-training examples.

The turns that both conversations share at their start are the prompt and are rendered once. What follows
is the chosen and the rejected completion. Each completion comes with the spans to train on: the
assistant's words and their end marks. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
SPANS = "array<struct<start:int,end:int>>"


def _clean(text: Column) -> Column:
    """Text without anything that reads as a turn mark: a blank breaks up marks that the text quotes."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END + "\n"))), "")


def _trained_spans(turns: Column) -> Column:
    """Spans of the assistant's words with their end marks in the rendered turns, in code points."""
    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(_head(t))
        end = start + F.length(t["text"]) + len(TURN_END)
        span = F.struct(start.alias("start"), end.alias("end"))
        more = F.when(t["role"] == TRAINED_ROLE, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct((end + 1).alias("at"), F.concat(state["spans"], more).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, common_turns, prompt, and text and trained spans of both completions.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text. Repeated rows count once;
    different rows with the same turn number all stay, by role and text. A null text is empty and a null
    role is the user. If a side is missing or both are the same, completions are empty where nothing
    is left of them. Rows with another side are ignored, and so are other columns.
    """
    rows = turns.where("side IN ('chosen', 'rejected')").select(
        "pair_id", "side", "turn", _clean(F.coalesce("role", F.lit("user"))).alias("role"), _clean(F.col("text")).alias("text")).distinct()

    def side(name: str) -> Column:
        listed = F.sort_array(F.collect_list(F.when(F.col("side") == name, F.struct("turn", "role", "text"))))
        return F.transform(listed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = rows.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    cut = pairs.withColumn("common_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def after(name: str) -> Column:
        return F.slice(name, F.col("common_turns") + 1, F.greatest(F.size(name) - F.col("common_turns"), F.lit(0)))

    parts = cut.select("pair_id", "common_turns", F.slice("chosen", F.lit(1), F.col("common_turns")).alias("shared"),
                       after("chosen").alias("chosen"), after("rejected").alias("rejected"))
    return parts.select("pair_id", "common_turns", _render(F.col("shared")).alias("prompt"),
                        _render(F.col("chosen")).alias("chosen"), _trained_spans(F.col("chosen")).alias("chosen_trained"),
                        _render(F.col("rejected")).alias("rejected"), _trained_spans(F.col("rejected")).alias("rejected_trained"))
