"""Versioned tables published by one manifest write.

A job writes each table of a release into its own ``<root>/<table>/v=<version>``
folder, then writes one manifest row for the version. Readers resolve the latest
manifest first and read only the folders it names, so they never mix versions
and never see a half-written one; the previous version stays readable until the
manifest of the next one is committed. Rewriting a version (a retried batch)
overwrites its own folders only.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def version_path(root: str, table: str, version: int) -> str:
    return f"{root.rstrip('/')}/{table}/v={int(version)}"


def write_version(df: DataFrame, root: str, table: str, version: int) -> str:
    path = version_path(root, table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def commit(spark: SparkSession, root: str, version: int, tables: dict[str, int],
           extra: dict | None = None) -> None:
    """Publish ``version``: one manifest row naming the version of every table."""
    payload = json.dumps({"tables": tables, **(extra or {})}, sort_keys=True)
    row = [(int(version), payload, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    manifest = spark.createDataFrame(row, "version bigint, payload string, committed_at timestamp")
    manifest.coalesce(1).write.mode("overwrite").json(f"{root.rstrip('/')}/{MANIFEST}/{int(version):020d}")


def latest_manifest(spark: SparkSession, root: str) -> tuple[int, dict] | None:
    """The newest committed (version, payload), or None before the first commit."""
    try:
        manifests = spark.read.schema("version bigint, payload string").json(
            f"{root.rstrip('/')}/{MANIFEST}/*")
    except AnalysisException:
        return None
    row = manifests.orderBy(F.col("version").desc()).select("version", "payload").first()
    if row is None:
        return None
    return int(row["version"]), json.loads(row["payload"])


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The committed version of ``table``."""
    found = latest_manifest(spark, root)
    if found is None or table not in found[1]["tables"]:
        raise LookupError(f"no committed version of {table} under {root}")
    return spark.read.parquet(version_path(root, table, found[1]["tables"][table]))


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
