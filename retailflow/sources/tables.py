"""Snapshot table readers.

Every read declares its schema, so a change in the files is an error rather than a
silent type change, and Catalyst can prune columns and push filters into the
parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from retailflow.sources.schemas import TABLE_SCHEMAS
from retailflow.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RetailTables:
    """The five base tables as one named set.

    Builders take a ``RetailTables`` so the same code runs over the snapshot, over
    current tables rebuilt from the change log, or over direct-path tables decoded
    from raw topics.
    """

    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    inventory: DataFrame | None = None
    # Proven upper bounds on row counts, filled on first use.
    bounds: dict = field(default_factory=dict, compare=False)
    # The tables' order detail with exact cents, where a stored copy is at hand.
    detail: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> "RetailTables":
        """The same set with some tables replaced; bounds of replaced tables are
        kept, so replacements must not add rows (filters, semi-joins). Stored order
        detail is kept only where no table changes."""
        return replace(self, **{"detail": None, **tables})

    def row_bound(self, name: str) -> int:
        """An upper bound on the rows of table ``name``, found once, then reused.

        A bound may be given as a number or as a function computing it on first
        use; without one the table's rows are counted.
        """
        found = self.bounds.get(name)
        if found is None:
            found = getattr(self, name).count()
        elif callable(found):
            found = found()
        self.bounds[name] = found
        return found


def scan_retail(spark: SparkSession, folder: str) -> RetailTables:
    """Read the five snapshot tables of ``folder``."""
    return RetailTables(
        customers=read_table(spark, folder, "customers"),
        products=read_table(spark, folder, "products"),
        shop_orders=read_table(spark, folder, "shop_orders"),
        order_items=read_table(spark, folder, "order_items"),
        inventory=read_table(spark, folder, "inventory"),
    )
