"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import cut_lineage

#: Marks at the front of a quoted line, one for each level.  Possessive repeats (``++``) are matched in a loop,
#: others by recursion, which very long mail would take too deep.
MARKS = r"^[ \t]*+(?:>[ \t]?+)++"
#: A line that only says who wrote what is quoted below it.
INTRODUCES = "wrote:"
#: Messages of this many neighbouring ids are searched together for a passage's writer.
SPAN_BITS = 12


def passages(messages: DataFrame) -> DataFrame:
    """One row per paragraph of ``id``, ``text``: id, level, print (hash) and size.

    A paragraph is a run of lines of one quote level without a blank one.  Its letters and
    digits, lower-cased, make the hash, so other line breaks or signs don't matter.
    """
    lines = messages.select("id", F.posexplode(F.split("text", r"\r?\n")).alias("line", "words"))
    mark = F.regexp_extract("words", MARKS, 0)
    lines = lines.withColumn("level", F.length(F.regexp_replace(mark, "[^>]", ""))).withColumn(
        "words", F.trim(F.regexp_replace("words", MARKS, "")))
    order = Window.partitionBy("id").orderBy("line")
    starts = (F.lag("level").over(order) != F.col("level")) | (F.col("words") == "")
    runs = lines.withColumn("run", F.sum(F.when(starts, 1).otherwise(0)).over(order)).where("words != ''")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "words"))), lambda x: x["words"]), " ")
    plain = F.regexp_replace(F.lower("passage"), r"[^\p{L}\p{N}]+", " ")
    return (runs.groupBy("id", "level", "run").agg(joined.alias("passage")).withColumn("plain", F.trim(plain))
            .where("plain != ''").select("id", "level", F.xxhash64("plain").alias("print"), F.length("plain").alias("size")))


def quoted_writers(found: DataFrame) -> DataFrame:
    """For every quoted passage the latest earlier message that wrote it: id, level, writer, size.

    Ids are cut into spans, and a span without a writer takes the one before, so a passage
    that very many messages share is never searched by one task.
    """
    found = found.withColumn("span", F.shiftright("id", SPAN_BITS)).withColumn("own", F.when(F.col("level") == 0, F.col("id")))
    spans = found.groupBy("print", "span").agg(F.max("own").alias("last"))
    earlier = Window.partitionBy("print").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.max("last").over(earlier)).drop("last")
    inside = Window.partitionBy("print", "span").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    return (found.join(spans, ["print", "span"]).withColumn("writer", F.coalesce(F.max("own").over(inside), "before"))
            .where("level > 0 and writer is not null").select("id", "level", "writer", "size"))


def _roots(links: DataFrame) -> DataFrame:
    """The first message above each reply, and how many replies lie between: id, root, depth."""
    state = cut_lineage(links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moved")))
    while state.where("moved").limit(1).count():
        above = state.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        # A root that has no message above it is final, and its replies need no further join.
        state = cut_lineage(state.where("moved").join(above, "root", "left").select(
            "id", F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved"))
            .unionByName(state.where("not moved")))
    return state.drop("moved")


def link_conversations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Return every message with its place in a conversation and its text without quotes.

    Keys must grow with time.  A message replies to the one that wrote most of what it
    quotes at the lowest level found (ties: the later message); nothing found starts a
    conversation.  A passage belongs to the latest earlier message that wrote it itself.

    Returns ``conversation_id`` (its first message), ``message_id``, ``parent_id``, ``depth``
    and ``text``, sorted by conversation and message, so that replies follow what they
    answer.  Rows without a key are left out, of rows that repeat one the least text counts,
    and null texts become empty.  Other columns are not read.
    """
    rows = cut_lineage(messages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                       .where("id is not null").groupBy("id").agg(F.min("text").alias("text")))
    weight = quoted_writers(passages(rows)).groupBy("id", "level", "writer").agg(F.sum("size").alias("size"))
    parents = cut_lineage(weight.groupBy("id").agg(F.max_by("writer", F.struct(-F.col("level"), "size", "writer")).alias("parent")))
    own = F.regexp_replace("text", rf"(?md)(?:^[^\n>]*{INTRODUCES}[ \t\r]*+\n)?(?:^[ \t]*+>.*+(?:\n|\z))++", "")
    return (rows.join(parents, "id", "left").join(_roots(parents), "id", "left")
            .select(F.coalesce("root", "id").alias("conversation_id"), F.col("id").alias("message_id"),
                    F.col("parent").alias("parent_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.regexp_replace(own, r"\A\s++|(?<!\s)\s++\z", "").alias("text"))
            .repartitionByRange("conversation_id", "message_id").sortWithinPartitions("conversation_id", "message_id"))
