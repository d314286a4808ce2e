"""Turn logged conversations into training text, each only in its longest form.

Chat logs often hold a snapshot after every turn, so a conversation appears again
and again, each time a little longer. Every turn gets a hash of its place and
content, and the running xor of these hashes names the conversation up to there. A
conversation whose last name is also the name of an earlier point in another one is
a snapshot of it; anti-joins leave the longest.

Running values are taken in two levels, over blocks of turns and within them, so a
conversation of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from salesmart.session import stored

BLOCK_TURNS = 500


def _turns(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Turns with their block; those without a number follow the others, by content."""
    content = F.xxhash64(F.lit(1), "role", "text")
    return conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).select(
        "*", content.alias("h1"), F.xxhash64(F.lit(2), "role", "text").alias("h2"),
        F.when(F.col("turn").isNotNull(), F.struct(F.lit(0).alias("late"), F.floor(F.col("turn") / block_turns).alias("n")))
        .otherwise(F.struct(F.lit(1).alias("late"), F.shiftright(content, 48).alias("n"))).alias("block"))


def longest_forms(conversations: DataFrame) -> DataFrame:
    """Ids of the conversations that are no snapshot of another: conv_id and turns.

    Of conversations with equal turns the smallest id stays. A turn logged twice
    counts once; turns that share a number are ordered by content. Turns without a
    conversation id belong nowhere and are left out.
    """
    known = (_turns(conversations.where("conv_id is not null"))
             .select("conv_id", "block", "turn", "h1", "h2").distinct())
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "h1", "h2")
    ranked = stored(known.withColumn("rank", F.row_number().over(order)).drop("turn"), "chat-turns")
    blocks = Window.partitionBy("conv_id").orderBy("block")
    counted = ranked.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    starts = counted.select("conv_id", "block", (F.sum("n").over(blocks) - F.col("n")).alias("before"),
                            F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"))
    placed = stored(ranked.join(starts, ["conv_id", "block"])
                    .withColumn("place", F.col("before") + F.col("rank"))
                    .select("conv_id", "block", "turns", "place", F.xxhash64("place", "h1", "h2").alias("x1"),
                            F.xxhash64("h2", "place", "h1").alias("x2")), "chat-places")
    sums = placed.groupBy("conv_id", "block").agg(F.bit_xor("x1").alias("s1"), F.bit_xor("x2").alias("s2"))
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("conv_id", "block", *[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(o)
                                                for s, o in (("s1", "o1"), ("s2", "o2"))])
    so_far = (Window.partitionBy("conv_id", "block").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, 0))
    named = stored(placed.join(offsets, ["conv_id", "block"]).select(
        "conv_id", "turns", "place", F.bit_xor("x1").over(so_far).bitwiseXOR(F.col("o1")).alias("p1"),
        F.bit_xor("x2").over(so_far).bitwiseXOR(F.col("o2")).alias("p2")), "chat-prefixes")
    inner = named.where("place < turns").select("place", "p1", "p2").distinct()
    return (named.where("place = turns").groupBy("place", "p1", "p2").agg(F.min("conv_id").alias("conv_id"))
            .join(inner, ["place", "p1", "p2"], "left_anti")
            .select("conv_id", F.col("place").alias("turns")))


def render(role: Column, text: Column) -> Column:
    """One turn between markers; markers inside role and text are broken up."""
    role, text = (F.replace(part, F.lit("<|im_"), F.lit("<| im_")) for part in (role, text))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_chats(conversations: DataFrame, part_turns: int = BLOCK_TURNS) -> DataFrame:
    """Training text of the longest form of every conversation.

    Takes conv_id, turn, role and text. Returns conv_id, part, turns (of the whole
    conversation) and text. A conversation of more than ``part_turns`` turns comes
    in parts, to be read in order, so that no row has to hold a conversation of any length. A null role is the user's, a null text is empty.
    """
    kept = stored(longest_forms(conversations), "chat-kept")
    pieces = _turns(conversations, part_turns).join(kept, "conv_id")
    parts = pieces.groupBy("conv_id", "turns", "block").agg(F.array_sort(F.collect_set(F.struct(
        "turn", "h1", "h2", render(F.col("role"), F.col("text")).alias("piece")))).alias("pieces"))
    order = Window.partitionBy("conv_id").orderBy("block")
    return (parts.withColumn("part", F.row_number().over(order) - 1)
            .select("conv_id", "part", "turns", F.array_join("pieces.piece", "").alias("text")))
