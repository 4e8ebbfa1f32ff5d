"""Exact percentiles of groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Here a
bounded sketch first gives two values that surely enclose the percentile, about half
a percent of the group apart. Rows below are only counted; the few between are counted
per value, and a running sum over these finds the exact position.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_side
from retailflow.session import checkpoint_root

# Rows from which a group's percentile is enclosed first; the sketch's rank error and
# the margin on either side are shares of the group's rows.
LARGE_GROUP = 100_000
RANK_ERROR = 0.0001
MARGIN = 0.002


def exact_percentile(df: DataFrame, groups: list[str], value: str, fraction: float, name: str) -> DataFrame:
    """One row per group: ``name`` is the linearly interpolated percentile of ``value``.

    Nulls don't count; a group with nothing else has a null percentile. Null group keys
    form a group of their own.
    """
    around = [max(0.0, fraction - MARGIN), min(1.0, fraction + MARGIN)]
    sizes = df.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(F.col(value).cast("double"), around, math.ceil(1 / RANK_ERROR)).alias("_around"))
    large = F.col("_n") >= LARGE_GROUP
    bounds = sizes.select(*[f"_{g}" for g in groups], "_n", F.when(large, F.col("_around")[0]).alias("_low"),
                          F.when(large, F.col("_around")[1]).alias("_high"))
    checkpoint_root(df.sparkSession)
    bounds = bounds.checkpoint()

    same_group = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    near = (df.select(*groups, F.col(value).cast("double").alias("_value")).join(lookup_side(bounds), same_group)
            .where(F.col("_value").isNotNull() & (F.col("_high").isNull() | (F.col("_value") <= F.col("_high")))))
    # Values below the range share the null key, which sorts first.
    key = F.when(F.col("_low").isNull() | (F.col("_value") >= F.col("_low")), F.col("_value"))
    counted = near.groupBy(*groups, "_n", key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.partitionBy(*groups).orderBy(F.col("_key").asc_nulls_first())
    upto = counted.withColumn("_upto", F.sum("_rows").over(running.rowsBetween(Window.unboundedPreceding, 0)))
    position = (F.col("_n") - 1) * F.lit(float(fraction))
    found = upto.groupBy(*groups).agg(
        F.min(F.when(F.col("_upto") > F.floor(position), F.col("_key"))).alias("_lower"),
        F.min(F.when(F.col("_upto") > F.ceil(position), F.col("_key"))).alias("_upper"),
        F.first(position - F.floor(position)).alias("_part"))
    between = F.when(F.col("_lower") == F.col("_upper"), F.col("_lower")).otherwise(
        (1 - F.col("_part")) * F.col("_lower") + F.col("_part") * F.col("_upper"))
    found = found.select(*[F.col(g).alias(f"_found_{g}") for g in groups], between.alias(name))
    matching = reduce(lambda a, b: a & b, [F.col(f"_{g}").eqNullSafe(F.col(f"_found_{g}")) for g in groups])
    return bounds.join(found, matching, "left").select(*[F.col(f"_{g}").alias(g) for g in groups], name)
