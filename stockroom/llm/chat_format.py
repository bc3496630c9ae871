"""Conversations for training from trees of replies: one formatted text per chosen branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import stage

START, END = "<|im_start|>", "<|im_end|>"
MESSAGE = ("tree_id", "message_id", "parent_id", "role", "text", "score")


def escape(text: Column) -> Column:
    """Break up control strings: a backslash joins those that already stand between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Roles end at a line break, so their own are spelled out."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the reply trees: ``tree_id``, ``leaf``, ``message_id`` and ``above``, the steps up from the leaf.

    Each join doubles the reach: messages know their ancestor 1, 2, 4, ... steps up, and a path that holds the
    first n messages above its leaf gets the next n from the ancestors n steps up. So the joins grow
    with the logarithm of the depth, and the rows are those of the result. Messages under a missing parent or in a
    loop hang from no root and are on no path.
    """
    links = messages.select("tree_id", "message_id", "parent_id")
    parents = links.filter(F.col("parent_id").isNotNull())
    leaves = links.join(
        parents.select("tree_id", F.col("parent_id").alias("message_id")).distinct(), ["tree_id", "message_id"], "left_anti"
    )
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("above"))
    known = links.select("tree_id", F.col("message_id").alias("parent_id"))
    up = stage(parents.join(known, ["tree_id", "parent_id"], "left_semi").select("tree_id", "message_id", F.col("parent_id").alias("ancestor")))
    paths, step, most = stage(paths), 1, messages.count()
    while step <= most:
        reached = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("ancestor").alias("message_id"), (F.col("above") + step).alias("above")
        )
        longer = stage(reached)
        if longer.isEmpty():
            break
        paths = paths.unionAll(longer)
        further = up.select("tree_id", F.col("message_id").alias("ancestor"), F.col("ancestor").alias("__next"))
        up = stage(up.join(further, ["tree_id", "ancestor"]).select("tree_id", "message_id", F.col("__next").alias("ancestor")))
        step *= 2
    paths = stage(paths)
    roots = links.filter(F.col("parent_id").isNull()).select("tree_id", "message_id")
    rooted = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf").distinct()
    return paths.join(rooted, ["tree_id", "leaf"], "left_semi")


def format_conversations(messages: DataFrame, per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the best branches of every reply tree, each as one conversation.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id`` (null at a root), ``role``,
    ``text`` and ``score``; further columns are ignored. A branch's rank is that of its mean score, ties going to the
    smaller leaf; null scores count as 0. Each message becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
    line break. Control strings inside roles and texts are escaped, which ``read_turns`` and ``trained_text`` undo.

    Returns ``tree_id``, ``leaf``, ``rank``, ``formatted`` and ``loss_spans``: where in ``formatted``, as start and end in code
    points, the texts of ``trained_role`` lie. Null roles and texts count as empty. Rows without a tree or message id are left
    out, and so are repeated rows of a message. Only built-in functions run on the rows.
    """
    known = messages.select(*MESSAGE).filter(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
    known = stage(known.dropDuplicates(["tree_id", "message_id"]))
    paths = branches(known)
    scores = known.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    means = paths.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf").agg(F.avg("score").alias("__mean"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("__mean"), "leaf"))
    chosen = means.withColumn("rank", rank).filter(F.col("rank") <= per_tree).select("tree_id", "leaf", "rank")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    body = escape(text)
    turn = F.struct(
        (-F.col("above")).alias("at"),
        F.concat(head, body, F.lit(f"{END}\n")).alias("turn"),
        F.length(head).alias("head"),
        F.length(body).alias("body"),
        (role == trained_role).alias("trained"),
    )
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(known.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
    whole = turns.groupBy("tree_id", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("__turns"))
    tail = len(END) + 1
    spans = F.aggregate(
        "__turns",
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda s, t: F.struct(
            (s["end"] + t["head"] + t["body"] + tail).alias("end"),
            F.when(
                t["trained"],
                F.concat(
                    s["spans"],
                    F.array(
                        F.struct(
                            (s["end"] + t["head"]).alias("start"), (s["end"] + t["head"] + t["body"]).alias("end")
                        )
                    ),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
    )["spans"]
    formatted = F.array_join(F.transform("__turns", lambda t: t["turn"]), "")
    return whole.select("tree_id", "leaf", "rank", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda turn: turn != "")

    def parts(turn: Column) -> Column:
        end = F.locate("\n", turn)
        return F.struct(
            _unescape_role(F.substring(turn, F.lit(len(START) + 1), end - len(START) - 1)).alias("role"),
            unescape(F.substring(turn, end + 1, F.length(turn))).alias("text"),
        )

    return F.transform(turns, parts)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined without anything between them."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def as_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees whose every message answers the one before.

    Rows of equal turn are ordered by role and text, null turns come first, and no row is dropped.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order))
    return placed.select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and report, read back from the output, their turns and their trained text."""
    done = format_conversations(as_messages(conversations))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parsed = done.select(
        F.col("tree_id").alias("conv_id"),
        turns.alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join("turns", ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
