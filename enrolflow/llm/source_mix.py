"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to weight its documents, the one that meets
the target and stays closest (in relative entropy) to taking each document once gives a document of
``size`` words the rate ``exp(slope * size)``, at most ``max_copies``. The slope solves a convex dual
with one unknown a source; Newton steps find all slopes together, over a table of how many documents
each source has of each size. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrolflow.llm.common import cut, positions_in_groups
from enrolflow.operators.ids import row_numbers

#: Starting points tried for the rounding of a source; the one that ends nearest to the target is used.
PHASES = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return; null has none."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\f\r", "     "))
    return F.when(F.coalesce(spaced, F.lit("")) == "", 0).otherwise(F.size(F.split(spaced, " +"))).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, max_copies: int) -> DataFrame:
    """Per source its words and its target.

    Sources in code point order, null last, take the weights in turn and share ``total`` times all words.
    A target stops at ``max_copies`` times the source; what is over is shared by the others by weight.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ranked = row_numbers(sources, ["source_key"], out="rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    weighted = cut(ranked.select("source_key", "source_size", weight.alias("weight"), (F.col("source_size") * max_copies).cast("double").alias("most")))
    level, full = 0.0, -1
    while True:  # each round fills at least one more source, or ends
        filled = F.col("most") <= level * F.col("weight")
        row = weighted.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(filled, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~filled, F.col("weight"))), F.lit(0.0)), F.count(F.when(filled, 1)),
        ).first()
        words, taken, open_weight, now_full = row
        if now_full == full or not open_weight:
            break
        level, full = (total * words - taken) / open_weight, now_full
    return weighted.select("source_key", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def _slopes(counts: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-7) -> DataFrame:
    """Newton steps on every source's dual, kept inside a bracket that halves when a step leaves it."""
    most = F.log(F.lit(float(max_copies)))
    state = cut(
        counts.where("size > 0").groupBy("source_key").agg(F.max("size").cast("double").alias("unit"), F.min("size").alias("least"))
        .join(targets, "source_key")
        .withColumn("high", most * F.col("unit") / F.col("least") + 1)  # there every document is at its most
        .withColumn("slope", F.when(F.col("target") >= max_copies * F.col("source_size"), F.col("high")).otherwise(0.0))
        .select("source_key", "target", "unit", "slope", F.lit(-1e6).alias("low"), "high", F.lit(False).alias("done"))
    )
    words = counts.where("size > 0")
    while state.where("not done").limit(1).count():
        tilt = F.col("slope") * F.col("size") / F.col("unit")
        rate = F.exp(F.least(tilt, most)) * F.col("size") * F.col("documents")
        sums = state.join(words, "source_key").groupBy("source_key", "target", "unit", "slope", "low", "high").agg(
            F.sum(rate).alias("taken"), F.sum(F.when(tilt < most, rate * F.col("size") / F.col("unit")).otherwise(0.0)).alias("gain"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("slope")), F.when(over, F.col("slope")).otherwise(F.col("high"))
        step = F.col("slope") - (F.col("taken") - F.col("target")) / F.when(F.col("gain") > 0, F.col("gain"))
        middle = F.when(F.col("low") < -1e5, F.least(F.col("slope") * 2, F.lit(-1.0))).otherwise((F.col("low") + F.col("high")) / 2)
        near = F.abs(F.col("taken") - F.col("target")) <= tolerance * F.col("target") + 1e-9
        done = near | (F.col("high") - F.col("low") < 1e-12 * (1 + F.abs("high")))
        state = cut(
            sums.withColumns({"low": low, "high": high}).withColumn("done", done)
            .withColumn("slope", F.when(F.col("done"), F.col("slope")).when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle))
            .select("source_key", "target", "unit", "slope", "low", "high", "done")
        )
    return state.select("source_key", (F.col("slope") / F.col("unit")).alias("slope"))


def mix_sources(
    docs: DataFrame, source: str = "source", size: str = "size", row_hash: str = "row_hash",
    weights: Sequence[float] = (5, 2, 1), total: float = 1.5, max_copies: int = 2,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``docs``.

    ``size`` holds a row's words and ``row_hash`` a repeatable hash of the row. Sizes of a source are
    walked from small to large while the rates add up, and each whole number passed is a copy, so a
    source misses its target by less than its largest document. Rows of no words are taken once. A
    null source is a source of its own. Equal input gives equal copies; rows that agree in
    ``row_hash`` may trade places.
    """
    keyed = docs.drop("source_size", "target", "copies").withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~")))
    sizes = cut(keyed.select("source_key", F.col(size).alias("size")).groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("documents")))
    targets = cut(source_targets(sizes.select("source_key", (F.col("size") * F.col("documents")).alias("size")), weights, total, max_copies))
    rated = sizes.join(_slopes(sizes, targets, max_copies), "source_key").withColumn(
        "rate", F.exp(F.least(F.col("slope") * F.col("size"), F.log(F.lit(float(max_copies))))))
    before = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    placed = cut(rated.where("size > 0").withColumn("reached", F.coalesce(F.sum(F.col("rate") * F.col("documents")).over(before), F.lit(0.0))))
    phases = placed.withColumn("phase", F.explode(F.transform(F.sequence(F.lit(0), F.lit(PHASES - 1)), lambda k: (k + 0.5) / PHASES)))
    passed = F.floor(F.col("reached") + F.col("rate") * F.col("documents") + F.col("phase")) - F.floor(F.col("reached") + F.col("phase"))
    best = (
        phases.groupBy("source_key", "phase").agg(F.sum(passed * F.col("size")).alias("taken")).join(targets, "source_key")
        .groupBy("source_key", "source_size", "target").agg(F.min_by("phase", F.struct(F.abs(F.col("taken") - F.col("target")), F.col("phase"))).alias("phase"))
    )
    plan = placed.join(best.select("source_key", "phase"), "source_key").select("source_key", F.col("size").alias(size), "rate", (F.col("reached") + F.col("phase")).alias("__from"))
    numbered = positions_in_groups(keyed, ["source_key", size], F.col(row_hash), "__place")
    end = F.col("__from") + F.col("rate") * (F.col("__place") + 1)
    copies = F.floor(end) - F.floor(F.col("__from") + F.col("rate") * F.col("__place"))
    return (
        numbered.join(plan, ["source_key", size], "left").join(targets, "source_key")
        .withColumn("copies", F.least(F.coalesce(copies, F.lit(1)), F.lit(max_copies)).cast("int"))
        .drop("source_key", "rate", "__from", "__place")
    )
