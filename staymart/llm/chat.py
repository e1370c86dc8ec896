"""Training dialogues from every speaker's point of view.

A conversation of several people gives one dialogue per speaker: that speaker's turns
are the assistant's, which the model learns to write, and all other speakers are users
with a name.  System turns stay what they are and are nobody's point of view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
#: The name of a speaker that a turn does not give.
NAMELESS = "unknown"
#: What begins a mark, and what stands for it in a speaker's own words.
MARK, PLAIN = "<|", "<\\|"


def _rendered(role: Column, name: Column, text: Column) -> Column:
    """One turn as text: a line with the role and, for users, the name; then what was said."""
    name = F.regexp_replace(name, r"[<|>\s]", "_")
    head = F.concat(F.lit(MARK), role, F.when(role == "user", F.concat(F.lit(" name="), name)).otherwise(""), F.lit("|>\n"))
    body = F.replace(text, F.lit(MARK), F.lit(PLAIN))
    return F.struct(head.alias("head"), body.alias("body"), (role == "assistant").alias("learned"))


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """Render each conversation (conv_id, turn, role, text) once for each of its speakers.

    The role names the speaker.  Turns stand in the order of their numbers, ties in the
    order of role and text; repeated rows count once; a turn without a number comes
    first.  A null role is the speaker ``NAMELESS`` and a null text is empty.  Rows without
    a conv_id are left out.  A conversation with system turns only gives no dialogue.  A text
    that looks like a mark is written with a backslash, so it can't begin or end a turn.

    Returns conv_id, speaker, n_turns, dialogue (the rendered text) and learned (start and end
    of each passage of the dialogue that the model learns to write, end mark included).
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role"), F.lit(NAMELESS)).alias("name"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).where("conv_id is not null")
    turns = turns.distinct()
    speakers = turns.where(F.col("name") != SYSTEM).select("conv_id", F.col("name").alias("speaker")).distinct()
    whole = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "name", "text"))).alias("unnumbered_last")
    )
    # array_sort puts null fields last; turns without a number belong first.
    in_order = F.concat(
        F.filter("unnumbered_last", lambda t: t["turn"].isNull()), F.filter("unnumbered_last", lambda t: t["turn"].isNotNull())
    )
    seen = whole.withColumn("turns", in_order).join(speakers, "conv_id")

    def role(turn: Column) -> Column:
        own = F.when(turn["name"] == F.col("speaker"), "assistant")
        return own.when(turn["name"] == SYSTEM, SYSTEM).otherwise("user")

    rendered = seen.withColumn("shown", F.transform("turns", lambda t: _rendered(role(t), t["name"], t["text"])))
    end = "<|end|>\n"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(so_far: Column, turn: Column) -> Column:
        begins = so_far["at"] + F.char_length(turn["head"])
        ends = begins + F.char_length(turn["body"]) + len(end)
        span = F.array(F.struct(begins.cast("long").alias("start"), ends.cast("long").alias("end")))
        spans = F.when(turn["learned"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(ends.cast("long").alias("at"), spans.alias("spans"))

    return rendered.select(
        "conv_id",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"], F.lit(end))), "").alias("dialogue"),
        F.aggregate("shown", start, add)["spans"].alias("learned"),
    )
