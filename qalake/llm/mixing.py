"""Mix sources to target weights by capped water-filling, with DataFrame functions only.

Each source asks for a share of the mix by its weight. A source may be repeated at most
``max_epochs`` times; what it can't supply is shared out among the others by weight, until
no source is above its limit. In closed form: order the sources by limit over weight; the
first ones are full, the rest stand at one common level per unit of weight.

A source's target is then met by whole repetitions of all its documents, plus a fraction:
documents in a seeded random order until the target is reached, the last one in part. The
order is cut into hash ranges, so a source holding most of the rows is still spread over
thousands of groups, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups that a source's documents are dealt to while running sums are built.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Water-filling over ``sizes`` (``source``, ``source_size``; one row per source).

    Sources in code-point order, null last, get the repeating ``weights``. The mix holds
    ``share`` times all sizes. Adds ``target``, at most ``max_epochs * source_size``."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.withColumn("_nth", F.row_number().over(by_name) - 1)
            .withColumn("_weight", F.element_at(cycle, (F.col("_nth") % len(weights) + 1).cast("int")))
            .withColumn("_cap", F.col("source_size") * float(max_epochs))
            .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    rising = Window.orderBy("_full_at", "_nth")
    before = F.coalesce(F.sum("_cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(every) * float(share)
    rows = rows.withColumn("_level", (total - before) / open_weight)
    common = F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(every)
    target = F.least("_cap", F.coalesce(common, F.lit(float("inf"))) * F.col("_weight"))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2, seed: int = 7) -> DataFrame:
    """Decide how many words of each row the mix takes.

    ``rows`` has ``doc_id``, ``source`` and ``size`` (words, not null); further columns are
    kept. Adds ``source_size``, ``target`` and ``taken``: ``size`` times the whole
    repetitions, plus the part inside the last, fractional one. A null source is a source of
    its own. Empty documents take part and give nothing. Repeated rows count each."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = rows.withColumn("_order", order).withColumn("_slice", F.pmod(F.shiftright("_order", 20), F.lit(SLICES)))
    rows = rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    slices = rows.groupBy("_key", "_slice").agg(F.sum("size").alias("_words"), F.first("source").alias("source"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, share, max_epochs)
    targets = targets.withColumn("_source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
              .join(targets, F.col("_key") == F.col("_source_key"))
              .select(F.col("_key").alias("_k"), F.col("_slice").alias("_s"), "_offset", "source_size", "target"))
    within = Window.partitionBy("_key", "_slice").orderBy("_order", "doc_id", "size")
    ahead = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.col("target") - whole * F.col("source_size") - F.col("_offset") - F.col("_ahead")
    taken = whole * F.col("size") + F.least(F.col("size"), F.greatest(F.round(part), F.lit(0)).cast("long"))
    return (rows.withColumn("_ahead", ahead)
            .join(slices, (F.col("_key") == F.col("_k")) & (F.col("_slice") == F.col("_s")))
            .withColumn("taken", taken.cast("long"))
            .drop("_order", "_slice", "_key", "_k", "_s", "_offset", "_ahead"))


def document_mix(documents: DataFrame) -> DataFrame:
    """The mix of all documents, sized in words: ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken``."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(rows).select("doc_id", "size", "source_size", "target", "taken")
