"""Freshness and latency metrics over timing events.

Canary stock changes (probe commits) are watched on each serving path (probe
arrivals); query runs are timed per query and path. Medians and percentiles are
exact, and no task holds all values of a group (``operators.percentiles``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.operators.joins import lookup_side
from retailflow.operators.percentiles import exact_percentile

SERVING_PATHS = ["maintained_view", "olap_via_views", "olap_direct"]
ALL_PATHS = ["base_oltp", "maintained_view", "olap_via_views", "olap_direct"]
LAG_CAP_MS = 30_000.0
QUERY_CLASSES = {
    "operational": ["inventory_lookup", "customer_orders", "product_performance"],
    "analytical": ["revenue_histogram", "cross_dimensional", "cohort_retention"],
}


def millis_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)


def first_sightings(arrivals: DataFrame) -> DataFrame:
    """Least seen_ts per (probe_id, path); repeated sightings count once."""
    return arrivals.groupBy("probe_id", "path").agg(F.min("seen_ts").alias("first_seen_ts"))


def freshness_lag(commits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per canary change and serving path: ms from commit to first sighting, capped."""
    per_path = commits.select("probe_id", "commit_ts",
                              F.explode(F.array(*[F.lit(p) for p in SERVING_PATHS])).alias("path"))
    seen = per_path.join(first_sightings(arrivals), ["probe_id", "path"], "left")
    raw = F.greatest(millis_between(F.col("commit_ts"), F.col("first_seen_ts")), F.lit(0.0))
    timed_out = F.col("first_seen_ts").isNull() | (raw > LAG_CAP_MS)
    return seen.select("probe_id", "path", "commit_ts", "first_seen_ts",
                       F.when(timed_out, F.lit(LAG_CAP_MS)).otherwise(raw).alias("lag_ms"),
                       timed_out.alias("timed_out"))


def freshness_summary(commits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Median, mean, least and greatest lag per serving path, and how many arrived too late."""
    lags = freshness_lag(commits, arrivals)
    medians = exact_percentile(lags, ["path"], "lag_ms", 0.5, "median_ms")
    return (lags.groupBy("path")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.avg("lag_ms").alias("mean_ms"),
                 F.min("lag_ms").alias("min_ms"),
                 F.max("lag_ms").alias("max_ms"),
                 F.count(F.when(F.col("timed_out"), 1)).alias("timeouts"))
            .join(medians, "path")
            .select("path", "samples", "median_ms", "mean_ms", "min_ms", "max_ms", "timeouts"))


def response_averages(timings: DataFrame) -> DataFrame:
    """Runs, failed runs, average and maximum ms per query and path."""
    ms = F.col("seconds") * 1000.0
    return (timings.groupBy("query", "path")
            .agg(F.count("seconds").alias("runs"),
                 F.count(F.when(F.col("seconds").isNull(), 1)).alias("failed_runs"),
                 F.avg(ms).alias("avg_ms"),
                 F.max(ms).alias("max_ms")))


def latency_stats(timings: DataFrame) -> DataFrame:
    """Average, linearly interpolated 90th percentile and maximum ms per query and path."""
    stats = response_averages(timings)
    ms = timings.select("query", "path", (F.col("seconds") * 1000.0).alias("ms"))
    slow = exact_percentile(ms, ["query", "path"], "ms", 0.9, "p90_ms")
    return stats.join(slow, ["query", "path"]).select("query", "path", "runs", "failed_runs", "avg_ms", "p90_ms", "max_ms")


def reaction_time(timings: DataFrame, intervals: DataFrame, commits: DataFrame,
                  arrivals: DataFrame) -> DataFrame:
    """Freshness lag + half the refresh interval + average response, ranked per query."""
    stats = response_averages(timings).where(F.col("runs") > 0)
    fresh = freshness_summary(commits, arrivals).select("path", F.col("median_ms").alias("_fresh"))
    waits = intervals.select("query", "path", "interval_ms").distinct()
    rows = (stats.join(lookup_side(fresh), "path", "left")
            .join(lookup_side(waits), ["query", "path"], "left"))
    freshness = F.when(F.col("path") == "base_oltp", F.lit(0.0)).otherwise(F.coalesce(F.col("_fresh"), F.lit(0.0)))
    wait = F.coalesce(F.col("interval_ms") / 2.0, F.lit(0.0))
    out = rows.select("query", "path", freshness.alias("freshness_ms"), wait.alias("batch_wait_ms"),
                      F.col("avg_ms").alias("response_ms"))
    out = out.withColumn("reaction_ms", F.col("freshness_ms") + F.col("batch_wait_ms") + F.col("response_ms"))
    # One row per (query, path): a per-query window over a bounded table.
    w = Window.partitionBy("query").orderBy(F.col("reaction_ms").asc())
    return out.withColumn("reaction_rank", F.rank().over(w).cast("int"))


def best_path(timings: DataFrame) -> DataFrame:
    """Per query class, the path with the least summed average response."""
    spark = timings.sparkSession
    classes = spark.createDataFrame([(q, c) for c, qs in QUERY_CLASSES.items() for q in qs],
                                    "query string, query_class string")
    sizes = {c: len(qs) for c, qs in QUERY_CLASSES.items()}
    size_col = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(n))])
    order_col = F.create_map(*[x for i, p in enumerate(ALL_PATHS) for x in (F.lit(p), F.lit(i))])
    stats = response_averages(timings).where(F.col("avg_ms").isNotNull())
    per_path = (stats.join(F.broadcast(classes), "query")
                .groupBy("query_class", "path")
                .agg(F.count_distinct("query").alias("_queries"),
                     F.sum("avg_ms").alias("summed_response_ms"),
                     F.min("avg_ms").alias("min_avg_ms"),
                     F.max("avg_ms").alias("max_avg_ms"))
                .where(F.col("_queries") == size_col[F.col("query_class")]))
    rank_key = F.struct(F.col("summed_response_ms"),
                        F.coalesce(order_col[F.col("path")], F.lit(len(ALL_PATHS))), F.col("path"))
    best = per_path.groupBy("query_class").agg(
        F.min_by(F.struct("path", "summed_response_ms", "min_avg_ms", "max_avg_ms"), rank_key).alias("b"))
    return best.select("query_class", F.col("b.path").alias("best_path"), "b.summed_response_ms",
                       "b.min_avg_ms", "b.max_avg_ms")


def propagation_timeline(commits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per canary change: first sighting on each hop and the lags between hops."""
    firsts = arrivals.groupBy("probe_id").agg(
        *[F.min(F.when(F.col("path") == p, F.col("seen_ts"))).alias(f"_{p}") for p in SERVING_PATHS])
    rows = commits.select("probe_id", "commit_ts").join(firsts, "probe_id", "left")
    view, via, direct = (F.col(f"_{p}") for p in SERVING_PATHS)
    return rows.select("probe_id", "commit_ts", view.alias("view_seen_ts"),
                       via.alias("olap_via_views_seen_ts"), direct.alias("olap_direct_seen_ts"),
                       millis_between(F.col("commit_ts"), view).alias("view_lag_ms"),
                       millis_between(view, via).alias("view_to_olap_ms"))
