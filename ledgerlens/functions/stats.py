"""Distribution statistics as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def boxplot(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-and-whisker statistics of the non-null ``value`` per ``group`` (null is a group).

    Quartiles interpolate linearly between sorted values at position p * (n - 1). Spark's
    exact ``percentile`` keeps one counter per distinct value of a group, which stays small
    for bounded integer scores. Whiskers and outliers need the fences, so the per-group
    statistics (one row per group) are joined back to the values for a second aggregate.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    stats = values.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("min"),
        F.percentile(F.col("v"), [0.25, 0.5, 0.75]).alias("q"),
        F.max("v").alias("max"),
    ).select("g", "n", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
             F.col("q")[2].alias("q3"), "max")
    fences = stats.select(
        F.col("g").alias("fg"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    fenced = values.join(fences, values["g"].eqNullSafe(F.col("fg")))
    v = F.col("v")
    tails = fenced.groupBy("fg").agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("lo")) | (v > F.col("hi")), 1)).alias("outliers"))
    out = stats.join(tails, stats["g"].eqNullSafe(tails["fg"]))
    return out.select(
        F.col("g").alias(group), "n", F.col("min").cast("int").alias("min"), "q1", "median", "q3",
        F.col("max").cast("int").alias("max"),
        F.col("lower_whisker").cast("int").alias("lower_whisker"),
        F.col("upper_whisker").cast("int").alias("upper_whisker"), "outliers")
