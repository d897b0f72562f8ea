"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs misjudge sources whose ordinary text differs from the rest.
Here each (language, source) group gets its own limits from quantile sketches
of its documents' measures.  Sketches merge: groups with few documents use
their language's merged sketch, and rare languages the one of all documents.
A document is kept if it passes the base rules and every measure lies within
its group's limits.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiorisk.session import written

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Measure, its expression, and the least spread between quartiles that counts:
#: groups whose documents are nearly all alike aren't cut for tiny differences.
MEASURES: dict[str, tuple[str, float]] = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.05),
    "mean_word_length": ("try_divide(word_chars, n_words)", 0.5),
    "duplicate_line_share": ("try_divide(n_dup_lines, n_lines)", 0.2),
    "capital_share": ("try_divide(n_capitals, word_chars)", 0.08),
}


def measures(docs: DataFrame) -> DataFrame:
    """Per document: counts of its whole text, and whether it fails the base rules.

    Columns: doc_id, lang, source, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_capitals, n_repeat_words, base_failed.  Null texts have no
    words and fail.  Repeated rows are measured each; other columns are dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dense = F.translate(text, SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE, "") != "")
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.length(dense).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    windows = F.when(
        F.size("words") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    )
    hashed = counted.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Most texts repeat no window; only the others pay for sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn(
        "windows",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    same = lambda x, k: F.coalesce(F.get(F.col("windows"), k)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("windows", lambda x, k: (k > 0) & same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        F.col("starts"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    out = placed.withColumn("starts", starts).withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("windows", "starts")


def limits(measured: DataFrame, least_docs: int = 200, reach: float = 3.0) -> DataFrame:
    """Per (lang, source): ``low_<measure>`` and ``high_<measure>``.

    The limits lie ``reach`` quartile spreads outside the middle half.  A group
    of under ``least_docs`` documents takes the quantiles of its language, a
    language of fewer those of all documents.
    """
    sound = measured.where(~F.col("base_failed")).select("lang", "source", *[F.expr(e).cast("double").alias(m) for m, (e, _) in MEASURES.items()])
    sketches = sound.groupBy("lang", "source").agg(F.count("*").alias("docs"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    sketches = written(sketches, "quality_sketches")

    def merged(by: list[str], suffix: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("docs").alias(f"docs_{suffix}"), *[F.kll_merge_agg_double(m).alias(f"{m}_{suffix}") for m in MEASURES])

    by_lang = merged(["lang"], "lang").withColumnRenamed("lang", "of_lang")
    sketches = sketches.withColumn("everything", F.lit(1))
    groups = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left").join(merged(["everything"], "all"), "everything")
    out = []
    for m, (_, least) in MEASURES.items():
        sketch = F.when(F.col("docs") >= least_docs, F.col(m)).when(F.col("docs_lang") >= least_docs, F.col(f"{m}_lang")).otherwise(F.col(f"{m}_all"))
        q = lambda p, s=sketch: F.kll_sketch_get_quantile_double(s, F.lit(p))
        spread = F.greatest(q(0.75) - q(0.25), F.lit(least)) * reach
        out += [(q(0.25) - spread).alias(f"low_{m}"), (q(0.75) + spread).alias(f"high_{m}")]
    return groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *out)


def judge(docs: DataFrame, least_docs: int = 200, reach: float = 3.0) -> DataFrame:
    """Per document: its measures, ``base_failed`` and ``kept``.

    Null languages and sources are groups of their own.  Documents of a group
    in which none passes the base rules fail them too, so each kept document
    has limits.  An empty table gives no rows.
    """
    measured = written(measures(docs), "quality_measures")
    bounds = written(limits(measured, least_docs, reach), "quality_limits")
    joined = measured.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for m, (e, _) in MEASURES.items():
        within = within & F.expr(e).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    return joined.select(*measured.columns, (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
