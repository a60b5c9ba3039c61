"""Render dialogues once from the view of every speaker.

A dialogue between several speakers teaches a model each of their parts: in a
speaker's view that speaker is the assistant, whose turns count for the loss, and
all others are users who are called by name. All work is done by Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns that one row holds; a longer dialogue goes on in further rows.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for every dialogue, speaker and part: the rendered text and its mask.

    ``turns``: conv_id, turn, role (the speaker's name), text, any others. Returns
    conv_id, perspective, part, n_turns, text, and ``trained``, the stretches of
    ``text`` to learn from as (start, length) in characters: what the speaker says
    and the end mark after it. A turn reads ``<|im_start|>assistant`` or
    ``<|im_start|>user name=...``, a line break, its text and ``<|im_end|>``.

    A system turn is context in every view and has no view of its own, unless it
    is the only speaker. Turns go by their number, nulls first, equal numbers by
    speaker and text. Repeated rows count once. A null speaker is called
    ``unknown``; a null text is empty; rows without conv_id are left out. Marks
    inside a text lose their bars, so no text can end its own turn.
    """
    clean = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<$1>")
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        clean(F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown"))).alias("speaker"),
        clean(F.coalesce("text", F.lit(""))).alias("text"))
    # A part is a range of turn numbers, so it needs no count over the whole dialogue.
    parts = known.withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / part_turns)).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = known.groupBy("conv_id").agg(F.collect_set("speaker").alias("speakers"))
    views = speakers.select("conv_id", F.explode(F.when(F.size("speakers") == 1, F.col("speakers")).otherwise(
        F.array_remove("speakers", "system"))).alias("perspective"))
    header = lambda t: F.concat(F.lit("<|im_start|>"), F.when(t["speaker"] == F.col("perspective"), "assistant").when(
        t["speaker"] == "system", "system").otherwise(F.concat(F.lit("user name="), t["speaker"])), F.lit("\n"))
    pieces = F.transform("turns", lambda t: F.struct(
        (t["speaker"] == F.col("perspective")).alias("own"), header(t).alias("head"),
        F.concat(t["text"], F.lit("<|im_end|>")).alias("body")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))
    masks = F.aggregate("pieces", start, lambda s, p: F.struct(
        (s["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
        F.when(p["own"], F.array_append(s["spans"], F.struct(
            (s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).cast("long").alias("length")))).otherwise(
            s["spans"]).alias("spans")))
    return parts.join(views, "conv_id").select(
        "conv_id", "perspective", "part", F.size("turns").alias("n_turns"), pieces.alias("pieces")).select(
        "conv_id", "perspective", "part", "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        masks["spans"].alias("trained"))
