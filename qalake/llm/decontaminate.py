"""Find benchmark passages inside documents, with built-in DataFrame functions only.

A benchmark item is cut into windows of consecutive words (13 by default; a shorter item
is one window). A document contains a window only if it contains the window's rarest
word, so that word is the whole prefix that a containment join needs. Documents are
scanned once to rank the benchmark's words by rarity, and once to join each word with the
windows it stands for. Position bounds and the comparison of all the window's words
follow in the same join, so only true occurrences leave it and no text is shuffled.

The windows are broadcast in blocks of at most ``block_rows``, whatever the size of the
benchmark. Words keep digits, ASCII letters and everything beyond ASCII; case is folded
in A-Z only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.session import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _fold(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def item_windows(items: DataFrame, size: int = 13) -> DataFrame:
    """Distinct windows of the items: ``window`` (its words), ``len``, ``items`` (ids as
    text). Items without words have none; a null id is not listed."""
    words = F.filter(F.split(_fold(F.col("text")), _BETWEEN), lambda w: w != "")
    rows = items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (rows.select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), size).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .withColumn("len", F.size("window")))


def _anchored(documents: DataFrame, windows: DataFrame, block_rows: int) -> DataFrame:
    """Each window with its rarest word over all documents and that word's offset."""
    in_windows = (windows.select("window", F.posexplode("window").alias("offset", "word"))
                  .withColumn("word", F.lower("word")))
    known = in_windows.select("word").distinct()
    n = known.count()
    seen = (documents.select(F.explode_outer(F.split("text", _BETWEEN)).alias("word"))
            .select(F.lower("word").alias("word")))
    counts = (seen.join(F.broadcast(known) if n <= block_rows else known, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # A word that no document holds leaves no row here, and no document can hold its window.
    ranked = in_windows.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("rarest"))
    return (windows.join(ranked, "window").where("rarest.n > 0")
            .select("items", "len", F.concat_ws(" ", "window").alias("window"),
                    F.col("rarest.offset").alias("offset"), F.col("rarest.word").alias("anchor")))


def find_windows(documents: DataFrame, items: DataFrame, size: int = 13, block_rows: int = 200_000) -> DataFrame:
    """Every occurrence of an item window in a document: ``doc_id``, ``start`` (word number
    from 0), ``len``, ``items``.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored. Null and word-less texts have no occurrences."""
    spark: SparkSession = documents.sparkSession
    windows = _anchored(documents, item_windows(items, size), block_rows)
    shared_dir(spark)
    windows = windows.checkpoint()
    blocks = max(1, -(-windows.count() // block_rows))
    words = documents.select("doc_id", F.split("text", _BETWEEN).alias("words"))
    places = words.select("doc_id", "words", F.posexplode_outer("words").alias("pos", "word"))
    start = F.col("pos") - F.col("offset")
    there = _fold(F.concat_ws(" ", F.slice("words", F.greatest(start + 1, F.lit(1)), F.col("len"))))
    found = []
    for k in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k)
        match = ((F.lower("word") == F.col("anchor")) & (start >= 0)
                 & (start + F.col("len") <= F.size("words")) & (there == F.col("window")))
        found.append(places.join(F.broadcast(block), match).select("doc_id", start.alias("start"), "len", "items"))
    return reduce(DataFrame.union, found)


def contamination(documents: DataFrame, items: DataFrame, size: int = 13, least_share: float = 0.05) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring
    window), ``item_ids`` (sorted as text) and ``contaminated`` (some word is hit, and hit
    words make up at least ``least_share`` of all words).

    A null or empty text has no words and is clean. Ids are expected to be unique; rows
    that repeat an id share its hits. A null id is returned as clean."""
    hits = find_windows(documents, items, size).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "len")).alias("spans"), F.collect_set("items").alias("items"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["len"] - 1)))
    hits = hits.select(F.col("doc_id").alias("_id"), F.size(F.array_distinct(places)).cast("long").alias("hit"),
                       F.array_sort(F.array_distinct(F.flatten("items"))).alias("ids"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", n_words.alias("n_words")).join(hits, F.col("doc_id") == F.col("_id"), "left")
    hit = F.coalesce("hit", F.lit(0).cast("long"))
    return rows.select("doc_id", "n_words", hit.alias("n_hit"),
                       F.coalesce("ids", F.array().cast("array<string>")).alias("item_ids"),
                       ((hit > 0) & (hit >= least_share * F.col("n_words"))).alias("contaminated"))


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the item list as a count and a digest of the joined ids."""
    found = contamination(documents, items)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
