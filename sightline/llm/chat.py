"""Chat formatting: reply trees to training conversations with a loss mask.

Every root-to-leaf path of a reply tree is a branch.  Branches are enumerated by
self-joins that double the reach of each message towards its root, ranked by the
mean score of their messages, and the best become one conversation each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.store import saved

# A turn reads "### role: text</turn>" and a line break.  Inside roles and texts a
# backslash goes before every control string and every backslash.
CONTROL = re.compile(r"\\|###|</turn>")
# Possessive, so that the search keeps no way back for every character of a long turn.
TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[int]]:
    """The formatted text of (role, text) turns, and where in it the texts of the role
    to learn from begin and end."""
    out, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == learn:
            mask += [at + len(head), at + len(head) + len(body)]
        out.append(f"{head}{body}</turn>\n")
        at += len(out[-1])
    return "".join(out), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def branches(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, id, up): the messages of every branch, up steps above its leaf.

    messages has conv_id, id (unique in its conversation) and parent_id, null at a
    root.  A parent that doesn't exist makes a root; branches that run into a circle
    of replies have no root and are left out.
    """
    same = [F.col("m.conv_id").eqNullSafe(F.col("p.conv_id")), F.col("m.parent_id") == F.col("p.id")]
    nodes = messages.select("conv_id", "id", "parent_id").alias("m").join(messages.select("conv_id", "id").alias("p"), same, "left")
    jumps = saved(nodes.select("m.conv_id", "m.id", F.col("p.id").alias("to")), "replies")
    parents = jumps.where(F.col("to").isNotNull()).select("conv_id", F.col("to").alias("id")).distinct()
    leaf = [F.col("m.conv_id").eqNullSafe(F.col("p.conv_id")), F.col("m.id") == F.col("p.id")]
    reach = jumps.alias("m").join(parents.alias("p"), leaf, "left_anti").select("conv_id", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    longest = jumps.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    # Messages that reached their root drop out, so one long branch costs the others nothing.
    ahead = saved(jumps.where(F.col("to").isNotNull()), "replies")
    step = 1
    while step < longest and not ahead.isEmpty():
        further = reach.alias("m").join(ahead.alias("p"), leaf).select("m.conv_id", "leaf", F.col("to").alias("id"), (F.col("up") + step).alias("up"))
        reach = saved(reach.unionAll(further), "branches")
        onward = [F.col("m.conv_id").eqNullSafe(F.col("p.conv_id")), F.col("m.to") == F.col("p.id")]
        ahead = saved(ahead.alias("m").join(ahead.alias("p"), onward).select("m.conv_id", "m.id", F.col("p.to").alias("to")), "replies")
        step *= 2
    circles = ahead.select("conv_id", F.col("id").alias("leaf"))
    closed = [F.col("m.conv_id").eqNullSafe(F.col("p.conv_id")), F.col("m.leaf") == F.col("p.leaf")]
    return reach.alias("m").join(circles.alias("p"), closed, "left_anti")


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """conv_id, leaf, formatted and mask of the best branches of each reply tree.

    messages has conv_id, id, parent_id, role, text and score; null roles and texts
    are empty, null scores 0.  Equal scores rank by leaf.
    """
    paths = saved(branches(messages), "paths")
    own = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("id") == F.col("own"))
    keys = F.col("conv_id").alias("conv"), F.col("id").alias("own")
    # Branches are ranked by scores alone; texts go only to those chosen.
    scores = paths.join(messages.select(*keys, F.coalesce("score", F.lit(0.0)).alias("score")), own).groupBy("conv_id", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    chosen = scores.withColumn("rank", rank).where(F.col("rank") <= best).select("conv_id", "leaf")
    same = F.col("p.conv_id").eqNullSafe(F.col("c.conv_id")) & (F.col("p.leaf") == F.col("c.leaf"))
    texts = messages.select(*keys, F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = paths.alias("p").join(chosen.alias("c"), same, "left_semi").join(texts, own)
    turns = whole.groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns"))
    kind = pa.struct([("formatted", pa.string()), ("mask", pa.list_(pa.int64()))])

    def write(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.to_pylist()]
            yield pa.array([{"formatted": text, "mask": mask} for text, mask in done], kind)

    return turns.withColumn("chat", F.arrow_udf(write, "formatted string, mask array<bigint>")("turns")).select("conv_id", "leaf", "chat.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), write them, and describe what
    the written text says when it is parsed again.

    Turns reply to each other in order; repeated turns are ordered by role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    messages = conversations.select("conv_id", "role", "text", order.alias("id"))
    messages = messages.withColumn("parent_id", F.col("id") - 1).withColumn("score", F.lit(0.0))
    written = saved(format_conversations(messages), "chats")
    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())])

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, masks in batches:
            rows = []
            for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
                turns = parse_turns(text)
                learned = "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2]))
                said = "".join(f"{role}\n{own}\n" for role, own in turns)
                rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                             "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
            yield pa.array(rows, kind)

    digest = F.arrow_udf(read, "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string")("formatted", "mask")
    return written.withColumn("read", digest).select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars"))
