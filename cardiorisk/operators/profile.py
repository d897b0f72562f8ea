"""Profiling reports: shape, missing values, duplicates, distributions.

Each report is a DataFrame-to-DataFrame function parameterised by column
names.  Wide statistics are computed in a single aggregate over the table
(one scan, map-side partial aggregation) and reshaped with ``inline`` or
``stack`` afterwards, so no report shuffles raw rows by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of numeric columns in table order, minus ``exclude``."""
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]


def select_by_role(df: DataFrame, exclude: tuple[str, ...] = ("id", "TenYearCHD")) -> DataFrame:
    """Keep the columns playing the numeric-feature role, in table order."""
    return df.select(*numeric_columns(df, exclude))


def cohort_filter(df: DataFrame, equals: dict[str, object], greater_than: dict[str, float], require: list[str]) -> DataFrame:
    """Rows matching every equality and strict lower bound, with ``require`` non-null."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in greater_than.items():
        cond = cond & (F.col(c) > F.lit(v))
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row and column counts."""
    fields = df.schema.fields
    n_cols = len(fields)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.inline(rows), "row_count")
        .select("position", "column_name", "data_type", "row_count", F.lit(n_cols).alias("column_count"))
    )


def preview_rows(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """First and last ``n`` rows in key order (then the other columns, nulls first)."""
    cols = [key] + [c for c in df.columns if c != key]
    asc = [F.col(c).asc_nulls_first() for c in cols]
    desc = [F.col(c).desc_nulls_last() for c in cols]
    head = df.orderBy(*asc).limit(n).withColumn("end", F.lit("head"))
    tail = df.orderBy(*desc).limit(n).withColumn("end", F.lit("tail"))
    w_head = Window.partitionBy("end").orderBy(*asc)
    ranked = head.unionByName(tail).withColumn("rank", F.row_number().over(w_head))
    # Tail rows are ranked ascending within the last n rows of the order.
    return ranked.select("end", F.col("rank").cast("int").alias("rank"), *df.columns)


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percent for columns with nulls, largest first, ties in table order."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
            for i, c in enumerate(cols)
        ]
    )
    return (
        agg.select(F.inline(rows), "__n")
        .where(F.col("null_count") > 0)
        .select(
            "pos",
            "column_name",
            F.col("null_count").cast("bigint").alias("null_count"),
            F.round(F.lit(100.0) * F.col("null_count") / F.col("__n"), 2).alias("null_percent"),
        )
        .orderBy(F.col("null_count").desc(), F.col("pos"))
        .drop("pos")
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row count per null pattern ('1' = null) over the columns in table order."""
    flags = [F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns]
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (
        df.select(F.concat(*flags).alias("pattern"), nulls.alias("null_columns"))
        .groupBy("pattern", "null_columns")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("pattern", "row_count", F.col("null_columns").cast("int").alias("null_columns"))
    )


def duplicate_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (nulls compare equal), as one row."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("__c"))
        .agg(F.coalesce(F.sum(F.col("__c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


def duplicate_count(df: DataFrame, key: str = "id") -> DataFrame:
    """Duplicate rows with the key included and with the key ignored.

    Whole rows are grouped once; the key-less groups are formed from those
    (already reduced) groups, so the table itself is shuffled only once.
    """
    rest = [c for c in df.columns if c != key]
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    with_id = full.agg(F.coalesce(F.sum(F.col("__c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    no_key = full.groupBy(*rest).agg(F.sum("__c").alias("__c"))
    without = no_key.agg(F.coalesce(F.sum(F.col("__c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return with_id.select(F.lit("with_id").alias("scope"), "duplicate_rows").unionByName(
        without.select(F.lit("without_id").alias("scope"), "duplicate_rows")
    )


def describe_columns(df: DataFrame, exclude: tuple[str, ...] = ("id",)) -> DataFrame:
    """Counts, moments and quartiles for numbers; unique, top and freq for text."""
    num = numeric_columns(df, exclude)
    txt = [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]
    parts = []
    if num:
        aggs = []
        for i, c in enumerate(num):
            x = F.col(c).cast("double")
            aggs += [
                F.count(x).alias(f"n{i}"),
                F.avg(x).alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("std"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"q{i}")[0].alias("q25"),
                    F.col(f"q{i}")[1].alias("q50"),
                    F.col(f"q{i}")[2].alias("q75"),
                    F.col(f"hi{i}").alias("max"),
                    F.lit(None).cast("bigint").alias("unique"),
                    F.lit(None).cast("string").alias("top"),
                    F.lit(None).cast("bigint").alias("freq"),
                )
                for i, c in enumerate(num)
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    if txt:
        stacked = spread(df, txt, [], "string")
        counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
        per_col = counts.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("c"))).cast("bigint").alias("count"),
            F.count("value").cast("bigint").alias("unique"),
            F.min_by(
                F.col("value"),
                F.when(F.col("value").isNotNull(), F.struct((-F.col("c")).alias("nc"), F.col("value").alias("v"))),
            ).alias("top"),
            F.max(F.when(F.col("value").isNotNull(), F.col("c"))).cast("bigint").alias("freq"),
        )
        parts.append(
            per_col.select(
                "column_name",
                F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
                *[F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                "unique",
                "top",
                "freq",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution(df: DataFrame, label: str = "TenYearCHD") -> DataFrame:
    """Count and percent of each label value."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        "label", "row_count", (F.lit(100.0) * F.col("row_count") / total).alias("percent")
    ).orderBy("label")


def distinct_counts(df: DataFrame, columns: list[str] | None = None, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, smallest first, ties in table order."""
    cols = columns or df.columns
    if approximate:
        aggs = [F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)]
    else:
        aggs = [F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)]
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("distinct_count"))
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def distinct_count_report(df: DataFrame) -> DataFrame:
    return distinct_counts(df).orderBy("distinct_count", "pos").drop("pos")


def infer_column_roles(df: DataFrame, key: str = "id", max_categorical: int = 5) -> DataFrame:
    """Categorical when fewer than ``max_categorical`` distinct values, else continuous."""
    cols = [c for c in df.columns if c != key]
    return distinct_counts(df, cols).select(
        "column_name",
        "distinct_count",
        F.when(F.col("distinct_count") < max_categorical, F.lit("categorical")).otherwise(F.lit("continuous")).alias("role"),
    )


def category_counts(df: DataFrame, columns: list[str], label: str = "TenYearCHD") -> DataFrame:
    """Per categorical column and value: rows with label 0 and with label 1."""
    stacked = spread(df, columns, [F.col(label).alias("__y")], "string").where(F.col("value").isNotNull())
    return stacked.groupBy("column_name", "value").agg(
        F.count_if(F.col("__y") == 0).cast("bigint").alias("count_0"),
        F.count_if(F.col("__y") == 1).cast("bigint").alias("count_1"),
    )


def crosstab_rates(df: DataFrame, category: str, label: str = "TenYearCHD") -> DataFrame:
    """Label share within each non-null category value."""
    counts = (
        df.where(F.col(category).isNotNull())
        .groupBy(F.col(category).alias("category"), F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    share = F.col("c") / F.sum("c").over(Window.partitionBy("category"))
    return counts.select("category", "label", share.alias("share"))


def crosstab_percent(df: DataFrame, category: str, label: str = "TenYearCHD") -> DataFrame:
    """Each category-by-label cell as a percent of all rows."""
    counts = df.groupBy(F.col(category).alias("category"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("c")
    )
    pct = F.lit(100.0) * F.col("c") / F.sum("c").over(Window.partitionBy())
    return counts.select("category", "label", pct.alias("percent"))


def spread(df: DataFrame, columns: list[str], keep: list[Column] | None = None, value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (keep..., column_name, value) rows.

    One array of the row's values is exploded over a sequence of column
    positions; names come from a literal array.  This keeps the generated
    code small for any number of columns (building one struct per column
    per row does not).
    """
    keep = keep or []
    names = F.array(*[F.lit(c) for c in columns])
    vals = F.array(*[F.col(c).cast(value_type) for c in columns])
    base = df.select(*keep, vals.alias("__v"))
    kept = [k for k in base.columns if k != "__v"]
    ex = base.select(*kept, "__v", F.explode(F.sequence(F.lit(1), F.lit(len(columns)))).alias("__p"))
    return ex.select(*kept, F.element_at(names, F.col("__p")).alias("column_name"), F.element_at("__v", F.col("__p")).alias("value"))


def long_values(df: DataFrame, columns: list[str], label: str | None = "TenYearCHD") -> DataFrame:
    """(column_name, [label,] value) rows for the non-null values of ``columns``."""
    keep = [F.col(label).alias("label")] if label else []
    return spread(df, columns, keep).where(F.col("value").isNotNull())
