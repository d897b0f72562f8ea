"""Mixing sources to target weights by repeating or thinning documents.

Sizes are summed per source; a source's repetition rate is its target over its
size.  Each document is emitted floor(rate) times, plus once more with
probability equal to the rate's fraction.  These draws are spread evenly: a source's
documents stand in order of size, and an extra copy falls due whenever the
fractions add up to another whole number, from a start that a hash decides.  So the
words taken miss the target by about one document, in a small source too, and the
same rows give the same mix on every run and for every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiorisk.llm.numbering import numbered
from cardiorisk.session import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def targets(weighted: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """``weighted`` (source, source_size, weight) with each source's ``target`` and ``rate``.

    The targets share the sum of all sizes by weight.  None exceeds
    ``most_repeats`` times its source's size; what is cut off is shared by
    weight among the others until none is above.  Sorted by cap over weight, the
    capped sources come first, so one pass with running sums finds the level
    they settle at.  One row per source: this table is a catalogue, not data.
    """
    cap = F.col("source_size") * F.lit(most_repeats)
    earlier = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    # The level rises while capped sources leave their excess, and falls behind the first that isn't capped.
    leveled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    target = F.least(cap, F.col("weight") * F.col("level"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most_repeats))).otherwise(F.lit(0.0))
    return leveled.withColumn("target", target).withColumn("rate", rate).select("source", "source_size", "weight", "target", "rate")


def with_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target, copies.

    ``copies`` is how often the mix takes the document.  Null texts have size 0;
    null sources form a source of their own; a source without words has rate 0.
    Repeated rows with one key share their draw.  An empty table stays empty.
    Columns are kept; one already named ``mix`` is replaced.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = written(targets(cyclic_weights(sizes, weights), most_repeats), "mix_plan")
    plan = plan.select(F.struct("source", "source_size", "target", "rate").alias("mix"))
    draw = lambda *of: F.pmod(F.xxhash64(F.lit(seed), *of), F.lit(1 << 52)) / float(1 << 52)
    # One place in line for each key; only keys and sizes are sorted.
    one = docs.groupBy("doc_id").agg(F.max(F.struct(word_count(F.col("text")).alias("size"), "source")).alias("one")).select("doc_id", "one.*")
    line = one.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("line"), F.col("doc_id").alias("__doc_id"), "size", draw(F.col("doc_id")).alias("draw"))
    line = numbered(line, "line", ["size", "draw", "__doc_id"], "__place").select("__doc_id", "__place")
    joined = docs.drop("mix").join(plan, docs["source"].eqNullSafe(plan["mix.source"]), "left")
    joined = joined.join(line, joined["doc_id"].eqNullSafe(line["__doc_id"]), "left")
    rate = F.col("mix.rate")
    due = lambda place: F.floor(place * (rate - F.floor(rate)) + draw(F.coalesce("mix.source", F.lit(""))))
    copies = F.floor(rate) + due(F.col("__place") + 1) - due(F.col("__place"))
    return joined.withColumn(
        "mix",
        F.struct(word_count(F.col("text")).alias("size"), F.col("mix.source_size"), F.col("mix.target"), copies.alias("copies")),
    ).drop("__doc_id", "__place")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as it is taken."""
    taken = with_copies(docs, **options).where(F.col("mix.copies") > 0)
    return taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select(*docs.columns)
