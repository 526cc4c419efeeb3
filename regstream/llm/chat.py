"""Chat formatting of reply trees: every root-to-leaf path becomes one conversation.

Paths are found by self-joins of the messages' ids that double their reach in each
round, so a chain of n replies takes log n rounds. Branches are ranked by their
messages' mean score. A turn is written as

    ### role:
    text</turn>

and a line end. Inside roles and texts a backslash, `### ` and `</turn>` are
escaped, so the marks of the template mean what they say, and the text can be
read back exactly. The loss mask lists where the assistant's texts lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstream.llm.stored import stored

HEAD, BREAK, END = "### ", ":\n", "</turn>\n"
#: What is written for it; the backslash comes first when escaping and last when reading back.
ESCAPES = {"\\": r"\b", "### ": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = ESCAPES | {BREAK: r"\n"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for plain, written in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for plain, written in reversed(escapes.items()):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: conv_id, leaf, message_id and its distance `up` from the leaf.

    A message answers its parent_id if that is an earlier message (a lesser id) of
    the conversation; else it is a root.
    """
    ids = messages.select("conv_id", "message_id", "parent_id")
    known = ids.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["c"])
    jumps = stored(ids.where("parent_id < message_id").join(known, same(ids, known) & (ids["parent_id"] == known["m"]), "left_semi"))
    answered = jumps.select(F.col("conv_id").alias("c"), F.col("parent_id").alias("m")).distinct()
    paths = (ids.join(answered, same(ids, answered) & (ids["message_id"] == answered["m"]), "left_anti")
             .select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("up")))
    reach = 1
    while not jumps.isEmpty():
        steps = jumps.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.col("parent_id").alias("to"))
        further = paths.join(steps, same(paths, steps) & (paths["message_id"] == steps["m"]))
        paths = stored(paths.union(further.select("conv_id", "leaf", "to", F.col("up") + reach)))
        jumps = stored(jumps.join(steps, same(jumps, steps) & (jumps["parent_id"] == steps["m"])).select("conv_id", "message_id", F.col("to").alias("parent_id")))
        reach *= 2
    return paths


def format_trees(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """One formatted conversation for each path of the reply trees in `messages`.

    Messages have conv_id, message_id (distinct in a conversation), parent_id, role,
    text and score. Columns: conv_id, leaf, rank (1 for the branch with the best mean
    score), formatted, and loss (start from 0 and length in characters of each text
    by the role `trained`). A NULL role or text counts as empty and a NULL score as 0;
    NULL conv_ids are one conversation; no messages give no rows.
    """
    paths = reply_paths(messages)
    turns = messages.select(F.col("conv_id").alias("c"), F.col("message_id").alias("m"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    head, text = F.concat(F.lit(HEAD), escape(F.col("role"), ROLE_ESCAPES), F.lit(BREAK)), escape(F.col("text"))
    rows = (paths.join(turns, paths["conv_id"].eqNullSafe(turns["c"]) & (paths["message_id"] == turns["m"]))
            .select("conv_id", "leaf", "up", "score", (F.col("role") == trained).alias("trained"), head.alias("head"), text.alias("body")))
    length = F.length("head") + F.length("body") + len(END)
    path = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.sum(length).over(path) - F.length("body") - len(END))
    turn = F.struct(F.col("start"), F.length("body").alias("length"), "trained", F.concat("head", "body", F.lit(END)).alias("written"))
    whole = rows.groupBy("conv_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    loss = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return whole.select("conv_id", "leaf", rank.alias("rank"), F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"), loss.alias("loss"))


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as trees without branches: each turn answers the one before it.

    Turns come in order, a NULL turn last; rows that repeat a turn follow each other.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return conversations.select("conv_id", F.row_number().over(order).alias("message_id"), "role", "text", F.lit(0.0).alias("score")).withColumn("parent_id", F.col("message_id") - 1)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    written = F.split(formatted, END)
    written = F.slice(written, 1, F.greatest(F.size(written) - 1, F.lit(0)))
    head = lambda t: F.substring_index(t, BREAK, 1)
    return F.transform(written, lambda t: F.struct(
        unescape(F.substr(head(t), F.lit(len(HEAD) + 1)), ROLE_ESCAPES).alias("role"),
        unescape(F.substr(t, F.length(head(t)) + len(BREAK) + 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the result.

    Columns: conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (the text under the loss mask), formatted_chars.
    """
    made = format_trees(linear_messages(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))), "")
    return (made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), told.alias("told"), learnt.alias("learnt"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2("told", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars"))
