"""RANK over a whole table without moving the table into one task.

``rank() OVER (ORDER BY v DESC)`` with no partition makes Spark sort every row in
a single task. ``global_rank`` computes the same ranks with ordinary distributed
steps:

1. count rows per distinct value (partial aggregation, so ties of any size
   collapse to one row per task);
2. split the distinct values into ordered buckets by approximate quantiles (the
   driver receives only the bucket bounds);
3. inside each bucket, a running sum gives the rows ranked before each value;
   across buckets, a tiny table of bucket sizes gives the offset of each bucket;
4. join the rank of each value back to the rows.

rank(v) = 1 + number of rows ordered strictly before v, so equal values share a
rank and the next rank skips, as SQL RANK does. The input is checkpointed first
so that every pass reads the same rows, even when sums over doubles would differ
in the last bit between recomputations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_side
from retailflow.session import checkpoint_root


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True,
                buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """``df`` plus ``rank_col`` = RANK() over all rows ordered by ``value``.

    Nulls order last for descending and first for ascending order, as in Spark.
    """
    spark = df.sparkSession
    if materialize:
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(1, n_buckets)

    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    key = F.col(value).cast("double")
    bounds: list[float] = []
    # One pass over the distinct values gives both the bucket bounds and their
    # number (which decides whether the value ranks can be broadcast).
    probes = [i / n_buckets for i in range(1, n_buckets)] or [0.5]
    stats = values.agg(F.percentile_approx(key, probes, max(10000, 4 * n_buckets)).alias("_q"),
                       F.count(F.lit(1)).alias("_n")).first()
    if n_buckets > 1 and stats["_q"]:
        bounds = sorted({b for b in stats["_q"] if b is not None})
    distinct_values = stats["_n"]
    bound_array = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucket = F.size(F.filter(bound_array, lambda b: b < key))
    values = values.withColumn("_bucket", bucket)

    ordered = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.partitionBy("_bucket").orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("_before_in_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)))

    # At most n_buckets + 1 rows: the window below is over a bounded table.
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    earlier = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy("_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
               .withColumn("_before_bucket", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)))
               .select("_bucket", "_before_bucket"))
    ranks = (values.join(F.broadcast(offsets), "_bucket")
             .select(F.col(value).alias("_value"),
                     (F.col("_before_bucket") + F.col("_before_in_bucket") + 1).cast("int").alias(rank_col)))
    ranks = lookup_side(ranks, rows_at_most=distinct_values)
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "inner")
    return joined.drop("_value")
