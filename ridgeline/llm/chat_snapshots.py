"""Chat logs without the snapshots that a longer log continues, rendered for training.

Chat services often log a conversation anew after every turn. A running hash
identifies each beginning of a conversation; a log whose whole hash is another
one's beginning is dropped. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_turn(role: Column | str, text: Column | str) -> Column:
    """One turn in the ``<|im_start|>role`` format; nulls are written as empty."""
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns(conv_id, turn, role, text)`` that no other one continues.

    Returns one row per conversation: ``conv_id``, ``n_turns`` and ``text``, its
    rendered turns in order. Of equal conversations, the one with the smallest
    id stays. Exactly repeated rows count once. Turns with equal numbers stand
    in the order of role and text, null numbers first. A row without a
    conversation id is a conversation of one turn.
    """
    rows = turns.select("conv_id", "turn", "role", "text").withColumn(
        "_alone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    )
    within = Window.partitionBy("conv_id", "_alone").orderBy("turn", "role", "text")
    again = F.lit(True)
    for c in ("turn", "role", "text"):
        again = again & F.col(c).eqNullSafe(F.lag(c).over(within))
    rows = rows.withColumn("_again", again & (F.row_number().over(within) > 1)).where("not _again")
    # Each turn is hashed with its place, so the running sums identify the order too.
    # Two sums from different seeds make a key of 128 bits.
    place = F.row_number().over(within)
    rows = rows.withColumn("n", place)
    for name, seed in (("h1", 1), ("h2", 2)):
        value = F.xxhash64(F.lit(seed), "n", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        # Decimal sums can't overflow.
        rows = rows.withColumn(name, F.sum(value.cast("decimal(20,0)")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.lead("n").over(within).isNull()
    keyed = rows.withColumn("_last", last)
    beginnings = keyed.where("not _last").select("n", "h1", "h2").distinct()
    whole = keyed.where("_last").groupBy("n", "h1", "h2").agg(F.min(F.struct(F.col("conv_id").isNull(), "conv_id", "_alone")).alias("id"))
    kept = whole.join(beginnings, ["n", "h1", "h2"], "left_anti").select(
        F.col("id.conv_id").alias("_conv"), F.col("id._alone").alias("_one")
    )
    return (
        rows.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("_alone").eqNullSafe(F.col("_one")), "left_semi")
        .groupBy("conv_id", "_alone")
        .agg(F.sort_array(F.collect_list(F.struct("n", render_turn("role", "text").alias("turn")))).alias("turns"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("text"))
    )
