"""Find benchmark items inside documents: MinHash containment search, partitioned by item size.

An item counts as leaked where a document contains at least a given share of the item's
distinct shingles.  A document that does lacks few of them, so it has one of the item's few
smallest shingle hashes; how many are needed follows from the item's size.  That makes the
search complete, also for a short item in a document a thousand times as long, where the
similarity of the whole sets says nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

_FILTER_BITS = 22
# Scripts that put no spaces between words; there, every character counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]++|[{_UNSPACED}&&[\p{{L}}\p{{N}}]]"
_PART = 2000


def shingles(texts: DataFrame, key: str, lengths: Sequence[int]) -> DataFrame:
    """``key, words, shingle``: every run of each of the ``lengths`` of lower-cased words, joined by spaces.

    Words are taken in overlapping parts, so that the runs of a long text never lie in one row.
    """
    found = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))

    def parts_of(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(_PART))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.slice(words, i, _PART + max(lengths) - 1)))

    # The outer array binds the words to a name; else they would be extracted again for every use.
    parts = texts.select(key, F.explode(F.transform(F.array(found), parts_of)[0]).alias("_part"))

    def runs(length: int) -> Column:
        last = F.least(F.size("_part") - (length - 1), F.lit(_PART))
        some = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice("_part", i, length), " "))
        return F.struct(F.lit(length).alias("words"), F.when(last > 0, some).alias("runs"))

    each = parts.select(key, F.explode(F.array(*map(runs, lengths))).alias("_runs"))
    return each.select(key, "_runs.words", F.explode("_runs.runs").alias("shingle"))


def _slot(shingle: Column | str, filter_bits: int) -> tuple[Column, Column]:
    """Where the shingle's hash lies in the filter: number of the 64-bit word, and bit in it."""
    place = F.xxhash64(shingle).bitwiseAND(F.lit((1 << filter_bits) - 1))
    return F.shiftright(place, 6).cast("int"), place.bitwiseAND(F.lit(63)).cast("int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8, filter_bits: int = _FILTER_BITS) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id, item_id, containment``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored.  There is one row per document and item of which the document holds at least
    the share ``containment`` of distinct ``words``-word shingles.  An item of fewer words is one shingle of its own
    length.  In scripts without spaces every character counts as a word.  Null texts and texts without
    words match nothing.  Repeated rows and items of the same text don't change the result of others.

    Documents are scanned once.  A bit per hash slot, of fixed size whatever the number of items,
    drops all shingles that no item has before anything is shuffled; with many millions of item shingles, more
    ``filter_bits`` keep it sharp.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    every = shingles(benchmark.select("item_id", "text"), "item_id", range(1, words + 1)).distinct()
    longest = Window.partitionBy("item_id")
    items = every.withColumn("_longest", F.max("words").over(longest)).where(F.col("words") == F.col("_longest")).drop("_longest")
    of_item = Window.partitionBy("item_id")
    items = items.withColumn("size", F.count("*").over(of_item)).withColumn("rank", F.row_number().over(of_item.orderBy(F.xxhash64("shingle"), "shingle")))
    # Items of 2**k to 2**(k+1) - 1 shingles form a partition, with as many smallest hashes as its largest item needs.
    largest = F.pow(F.lit(2.0), F.floor(F.log2("size")) + 1) - 1
    items = items.withColumn("searched", F.col("rank") <= F.floor(largest * (1 - containment) + 1e-9) + 1).checkpoint()

    lengths = sorted(row["words"] for row in items.select("words").distinct().collect()) or [words]
    found = _shingles_of_items(docs.select("doc_id", "text"), items, lengths, filter_bits).checkpoint()
    sought = items.where("searched").select("item_id", F.col("shingle").alias("_shingle"))
    candidates = found.join(sought, F.col("shingle") == F.col("_shingle")).select("doc_id", "item_id").distinct()
    # Only what the smallest hashes have brought together is looked at whole.
    wanted = candidates.join(items.select(F.col("item_id").alias("_item"), "size", "shingle"), F.col("item_id").eqNullSafe(F.col("_item")))
    held = found.select(F.col("doc_id").alias("_doc"), F.col("shingle").alias("_shingle"))
    shared = wanted.join(held, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("shingle") == F.col("_shingle")), "left_semi")
    share = shared.groupBy("doc_id", "item_id").agg((F.count("*") / F.first("size")).alias("containment"))
    return share.where(F.col("containment") >= containment - 1e-9)


def _shingles_of_items(docs: DataFrame, items: DataFrame, lengths: Sequence[int], filter_bits: int) -> DataFrame:
    """Distinct ``doc_id, shingle`` for the documents' shingles that items have too, and a few others."""
    slot = items.select(F.col("shingle"), *(c.alias(n) for c, n in zip(_slot("shingle", filter_bits), ("word", "bit"), strict=True)))
    used = slot.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    every = docs.sparkSession.range(1 << filter_bits - 6).select(F.col("id").cast("int").alias("word")).join(used, "word", "left")
    pairs = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    table = every.agg(F.transform(pairs, lambda p: p["bits"])).scalar()
    word, bit = _slot("shingle", filter_bits)
    rows = shingles(docs, "doc_id", lengths).withColumn("_word", table[word]).withColumn("_bit", bit)
    return rows.where(F.expr("shiftrightunsigned(_word, _bit) & 1L = 1L")).select("doc_id", "shingle").distinct()
