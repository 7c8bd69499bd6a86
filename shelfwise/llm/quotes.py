"""Rebuild conversations from messages that quote each other.

Replies carry what they answer as quoted lines (``>``, ``>>``).  The quoted passages lead back to
the messages they come from; the links make threads, and the quotes are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.asof import latest_before
from shelfwise.operators.numbering import group_row_number
from shelfwise.session import ensure_checkpoint_dir

_quoted = re.compile(r"((?:[ \t]?>)+) ?(.*)", re.DOTALL).fullmatch
_announces = re.compile(r"\b(wrote|writes|schrieb|écrit|escribió)\s*:\s*$").search
_WITH_CONTEXT, _WHOLE, _PARAGRAPH = 0, 1, 2  # kinds of match, best first


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """(quote level, line without its marks) of each line; the line that announces a quote is left out."""
    lines = []
    for line in (text or "").splitlines():
        if found := _quoted(line):
            if lines and lines[-1][0] < found[1].count(">") and _announces(lines[-1][1]):
                lines.pop()
            lines.append((found[1].count(">"), found[2]))
        else:
            lines.append((0, line))
    return lines


def passage_keys(lines: list[tuple[int, str]], level: int) -> set[tuple[int, int]]:
    """Hashes of what is said at a quote level, each with its kind of match.

    That is all of it together with what it quotes in turn, all of it, and each of its paragraphs.
    Case and white space don't count.
    """
    def key(*texts: str) -> int:
        return xxhash.xxh64_intdigest("\0".join(" ".join(t.split()).lower() for t in texts)) - (1 << 63)

    whole, below = ("\n".join(text for at, text in lines if at == k) for k in (level, level + 1))
    paragraphs, last = [""], level
    for at, text in lines:
        if at != last or not text.strip():
            paragraphs.append("")
        if at == level:
            paragraphs[-1] += text + "\n"
        last = at
    keys = {(key(p), _PARAGRAPH) for p in paragraphs if p.strip()}
    return keys | {(key(whole), _WHOLE), (key(whole, below), _WITH_CONTEXT)} if whole.strip() else keys


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pa.list_(pa.struct([("key", pa.int64()), ("kind", pa.int32())]))
    for batch in batches:
        own, says, quotes = [], [], []
        for text in batch.column(1).to_pylist():
            lines = quote_levels(text)
            own.append("\n".join(line for level, line in lines if level == 0).strip())
            for keys, level in ((says, 0), (quotes, 1)):
                keys.append([{"key": k, "kind": kind} for k, kind in sorted(passage_keys(lines, level))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.string()), pa.array(says, pair), pa.array(quotes, pair)], ["message_id", "text", "says", "quotes"])


def build_conversations(messages: DataFrame) -> DataFrame:
    """Threads in reply order: ``message_id, parent_id, thread_id, depth, position, text``.

    ``messages`` has the whole numbers ``message_id`` and ``sent_at`` and a ``text``; other columns are ignored.
    A message answers the earlier one that says what it quotes.  A match of all that is quoted,
    together with what that quotes in turn, counts before one of the quoted text alone, and that before one
    of a paragraph; then the passage that the fewest messages have counts, and of these messages the last before the reply.
    ``thread_id`` is the first message of the thread, ``depth`` the number of replies down to
    this one, and ``position`` counts a thread's messages from 1, every message after the one it answers.
    ``text`` is without quotes.

    A message that quotes nothing known starts a thread; so does an empty or null text.  Of rows with the same
    ``message_id`` the earliest, then the smallest text, counts.  A null ``sent_at`` counts as the latest.

    Each quoted passage finds one message only, however many say the same, and a common
    phrase is split over tasks.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    sent = F.coalesce(F.col("sent_at").cast("long"), F.lit((1 << 63) - 1))
    first = messages.where("message_id IS NOT NULL").groupBy(F.col("message_id").cast("long").alias("id")).agg(F.min(F.struct(sent.alias("sent"), "text")).alias("m"))
    read = first.select("id", "m.text").mapInArrow(_read, "message_id long, text string, says array<struct<key:long,kind:int>>, quotes array<struct<key:long,kind:int>>")
    read = read.join(first.select("id", "m.sent"), F.col("message_id") == F.col("id")).drop("id").checkpoint()

    place = F.struct("sent", "message_id")
    said = read.select(place.alias("place"), F.explode("says").alias("s")).select("s.*", "place", F.col("place").alias("source"))
    asked = read.select(place.alias("place"), F.explode("quotes").alias("q")).select("q.*", "place")
    found = latest_before(asked, said, ["key", "kind"], "place", "source", or_equal=False).where("source IS NOT NULL")
    sayers = said.groupBy(F.col("key").alias("_key"), F.col("kind").alias("_kind")).agg(F.count("*").alias("sayers"))
    found = found.join(sayers, (F.col("key") == F.col("_key")) & (F.col("kind") == F.col("_kind")))
    best = F.max(F.struct(-F.col("kind"), -F.col("sayers"), "source"))
    parents = found.groupBy(F.col("place.message_id").alias("_id")).agg(best["source"]["message_id"].alias("parent_id"))

    linked = read.join(parents, F.col("message_id") == F.col("_id"), "left").select("message_id", "sent", "text", "parent_id").checkpoint()
    up = F.col("parent_id").isNotNull()
    above = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"), up.cast("int").alias("depth"), up.alias("open")).checkpoint()
    while above.where("open").limit(1).count():  # each round doubles how far up a message sees; parents are earlier, so there are no circles
        jump = above.select(*(F.col(c).alias(f"_{c}") for c in above.columns))
        moved = above.where("open").join(jump, F.col("top") == F.col("_message_id"))
        moved = moved.select("message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_open").alias("open"))
        above = above.where("NOT open").unionByName(moved).checkpoint()
    threads = linked.join(above.select(F.col("message_id").alias("_id"), F.col("top").alias("thread_id"), "depth"), F.col("message_id") == F.col("_id")).drop("_id")
    placed = group_row_number(threads, ["thread_id"], [F.col("sent"), F.col("message_id")], name="position")
    return placed.select("message_id", "parent_id", "thread_id", "depth", "position", "text")
