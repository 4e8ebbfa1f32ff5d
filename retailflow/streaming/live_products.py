"""All data products kept current together while the change log streams in.

The products form a chain. A micro-batch's changed base rows give the order lines
whose detail changes; the changed detail rows carry the rows that they replace, so
the products behind them (order totals, sales by dimension, the histogram) move by
signed differences without reading any table whole. Products with ranks or distinct
counts recompute the touched customers or products and rank again. Every product of a
version is published by the sync's one commit.

A maintainer is keyed (``changes`` gives the rows to upsert and delete, see
``retailflow.sinks.keyed``), whole (``rows`` gives all rows, for products in which one
change can move every row's rank) or a log (``rows`` gives rows that each version adds).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import bucket_of_cents, from_cents, sunday_weekday
from retailflow.operators import idsets
from retailflow.operators.joins import broadcast_bound, lookup_side
from retailflow.operators.ranking import global_rank
from retailflow.plans import products as P
from retailflow.session import checkpoint_root
from retailflow.sinks.keyed import KeyedTable, having, transitions
from retailflow.sinks.versions import version_path, write_version
from retailflow.sources.tables import RetailTables
from retailflow.streaming import timelines
from retailflow.streaming.change_store import ChangeStore

START = -1  # version of the products over the snapshot


@dataclass
class Step:
    """What a maintainer may read while one version is made."""

    store: ChangeStore
    root: str
    version: int
    bases: list[int]
    old: RetailTables
    new: RetailTables
    old_as_of: str
    as_of: str
    instants: list[dt.datetime]
    made: dict = field(default_factory=dict)
    sizes: dict = field(default_factory=dict)
    decoded: dict = field(default_factory=dict)

    def rows(self, table: str) -> DataFrame:
        """``_old`` and ``_new`` of each changed row of a base table."""
        return self.store.row_changes(table, self.version)

    def log(self) -> DataFrame:
        """The log rows that this version applies."""
        return self.store.received(after=self.version - 1, upto=self.version)

    def kept(self, df: DataFrame) -> tuple[DataFrame, int]:
        return kept(df)

    def most(self, *tables: str) -> int:
        """At most so many distinct values do a column's old and new rows hold, in changed base tables."""
        for t in tables:
            if t not in self.sizes:
                self.sizes[t] = 2 * self.rows(t).count()  # from the files' footers
        return sum(self.sizes[t] for t in tables)

    def changed(self, name: str) -> DataFrame:
        """``_old`` and ``_new`` of each changed row of a product made before in this version."""
        table, row = self.made[name]
        changed = table.changed(self.version - 1, self.version, row)
        return changed.select("_old", F.when(F.col("_op") == "u", F.struct(*row.names)).alias("_new"))

    def before(self, name: str) -> DataFrame:
        return read_live(self.store.spark, self.root, MAINTAINERS[name], self.version - 1, self.bases)

    def now(self, name: str) -> DataFrame:
        return read_live(self.store.spark, self.root, MAINTAINERS[name], self.version, self.bases)


def read_live(spark: SparkSession, root: str, maintainer, version: int, bases: list[int]) -> DataFrame:
    """A product's stored rows at a version; ``bases`` are the versions with full copies."""
    if maintainer.log:
        return spark.read.option("basePath", f"{root}/{maintainer.name}").parquet(*[version_path(root, maintainer.name, v) for v in range(version + 1)]).drop("v")
    table = KeyedTable(spark, root, maintainer.name, maintainer.keys)
    if maintainer.whole:
        return table.full(version)
    base = max((b for b in bases if b <= version), default=START)
    return table.read(table.full(base), base, version)


def both(changes: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column in the old and the new rows."""
    values = changes.select(F.explode(F.array(F.struct(F.col(f"_old.{column}").alias(column), F.col("_old").isNotNull().alias("_is")),
                                              F.struct(F.col(f"_new.{column}").alias(column), F.col("_new").isNotNull().alias("_is")))).alias("r"))
    return values.where("r._is").select(f"r.{column}").distinct()


def signed(changes: DataFrame) -> DataFrame:
    """The new rows with ``_sign`` 1 and the replaced ones with -1."""
    rows = changes.select(F.explode(F.array(F.struct(F.lit(1).alias("_sign"), F.col("_new").alias("_row")),
                                            F.struct(F.lit(-1).alias("_sign"), F.col("_old").alias("_row")))).alias("r"))
    return rows.where("r._row is not null").select("r._sign", "r._row.*")


def kept(df: DataFrame) -> tuple[DataFrame, int]:
    """Rows written to the shared checkpoint folder, and their number."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    return df, df.count()


def touching(df: DataFrame, keys: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Rows with any of several columns among its keys (one column of distinct values, and their most), in one scan."""
    found = []
    columns = df.columns
    for i, (column, (values, most)) in enumerate(keys.items()):
        held = idsets.bitmaps(values) if most > broadcast_bound(df) else None
        if held is not None:
            df = idsets.marked(df, column, held, f"_m{i}")
            found.append(F.col(f"_m{i}"))
            continue
        marked = values.select(F.col(values.columns[0]).alias(f"_k{i}"), F.lit(True).alias(f"_m{i}"))
        df = df.join(lookup_side(marked, rows_at_most=most), F.col(column).eqNullSafe(F.col(f"_k{i}")), "left")
        found.append(F.col(f"_m{i}").isNotNull())
    return df.where(reduce(lambda a, b: a | b, found)).select(columns)


def add_up(step: Step, name: str, keys: Sequence[str], moved: DataFrame, sums: Sequence[str], count: str) -> DataFrame:
    """Upserts and deletes of groups whose sums ``moved``; a group of ``count`` 0 goes."""
    moved, n = kept(moved)
    before = having(step.before(name), moved.select(*keys), rows_at_most=n)
    after = before.unionByName(moved).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(count) != 0)
    return transitions(before, after.select(before.columns), keys)


class Maintainer:
    name: str
    keys: list[str]
    whole = log = False

    def initial(self, t: RetailTables, as_of: str, made: dict[str, DataFrame]) -> DataFrame:
        """The product over the snapshot; ``made``: the stored rows of the products before it."""
        raise NotImplementedError

    def finish(self, rows: DataFrame) -> DataFrame:
        """The product's own columns from the stored ones."""
        return rows


class OrderDetail(Maintainer):
    name, keys = "order_detail", ["line_item_id"]

    def initial(self, t, as_of, made):
        return P.order_detail_exact(t)

    def finish(self, rows):
        return P.finish_order_detail(rows)

    def changes(self, step: Step) -> DataFrame:
        items = both(step.rows("order_items"), "id")
        accounts = both(step.rows("customers"), "id").select(F.col("id").alias("customer_id"))
        of_accounts = having(step.new.shop_orders, accounts, rows_at_most=step.most("customers")).select("id")
        orders = kept(both(step.rows("shop_orders"), "id").union(of_accounts).distinct())
        lines, n = kept(touching(step.new.order_items, {"id": (items, step.most("order_items")), "order_id": orders,
                                                        "product_id": (both(step.rows("products"), "id"), step.most("products"))}))
        placed = having(step.new.shop_orders, lines.select("order_id").distinct(), {"id": "order_id"}, rows_at_most=n)
        fresh = P.order_detail_exact(step.new.with_tables(order_items=lines, shop_orders=placed))
        touched = lines.select(F.col("id").alias("line_item_id")).union(items).distinct()
        return transitions(having(step.before(self.name), touched, rows_at_most=n + step.most("order_items")), fresh, self.keys)


class OrderSummary(Maintainer):
    name, keys = "order_summary", ["order_id"]
    #: Equal in all lines of an order; a change to one of them changes all its lines.
    OF_ORDER = ["customer_id", "status", "order_created_at", "customer_tier", "order_updated_at"]

    def initial(self, t, as_of, made):
        return P.summarize_orders(made["order_detail"])

    def finish(self, rows):
        return P.finish_order_summary(rows)

    def changes(self, step: Step) -> DataFrame:
        rows, order = signed(step.changed("order_detail")), F.struct(*self.OF_ORDER)
        moved = rows.groupBy("order_id").agg(
            F.max(F.when(F.col("_sign") == 1, order)).alias("_order"), F.sum(F.col("_sign") * F.col("_subtotal")).alias("_order_total"),
            F.sum(F.col("_sign") * F.col("quantity")).cast("long").alias("total_items"), F.sum("_sign").alias("line_item_count"))
        moved, n = kept(moved)
        before = having(step.before(self.name), moved.select("order_id"), rows_at_most=n)
        held = before.select("order_id", F.lit(None).cast(moved.schema["_order"].dataType).alias("_order"), order.alias("_held"), "_order_total", "total_items", "line_item_count")
        total = held.unionByName(moved, allowMissingColumns=True).groupBy("order_id").agg(
            F.coalesce(F.max("_order"), F.max("_held")).alias("_order"), *[F.sum(c).alias(c) for c in ("_order_total", "total_items", "line_item_count")])
        after = total.where("line_item_count <> 0").select("*", "_order.*").select(before.columns)
        return transitions(before, after, self.keys)


class SalesByDim(Maintainer):
    name, keys = "sales_by_dim", ["category", "customer_tier", "day_of_week"]

    def _groups(self, rows: DataFrame) -> DataFrame:
        day = sunday_weekday(F.col("order_created_at")).alias("day_of_week")
        return rows.groupBy("category", "customer_tier", day).agg(
            F.sum(F.col("_sign") * F.col("_subtotal")).alias("_revenue"), F.sum("_sign").cast("long").alias("line_item_count"))

    def initial(self, t, as_of, made):
        return self._groups(made["order_detail"].withColumn("_sign", F.lit(1)))

    def finish(self, rows):
        return rows.select(*self.keys, from_cents(F.col("_revenue")).alias("revenue"), "line_item_count")

    def changes(self, step: Step) -> DataFrame:
        moved = self._groups(signed(step.changed("order_detail")))
        return add_up(step, self.name, self.keys, moved, ["_revenue", "line_item_count"], "line_item_count")


class RevenueHistogram(Maintainer):
    """Order totals of the trailing window; orders leave it as ``as_of`` moves, without any change."""

    name, keys = "revenue_histogram", ["bucket"]

    def _buckets(self, orders: DataFrame) -> DataFrame:
        return orders.groupBy(bucket_of_cents(F.col("_order_total"), P.BUCKET_WIDTH).alias("bucket")).agg(
            F.sum("_sign").cast("long").alias("order_count"), F.sum(F.col("_sign") * F.col("_order_total")).alias("_revenue"))

    def _recent(self, as_of: str) -> Column:
        return P.trailing_window("order_created_at", as_of, P.HISTOGRAM_WINDOW_DAYS)

    def initial(self, t, as_of, made):
        return self._buckets(made["order_summary"].where(self._recent(as_of)).withColumn("_sign", F.lit(1)))

    def finish(self, rows):
        return rows.select("bucket", "order_count", from_cents(F.col("_revenue")).alias("total_revenue"))

    def changes(self, step: Step) -> DataFrame:
        moved = signed(step.changed("order_summary")).where(self._recent(step.as_of))
        left = step.before("order_summary").where(self._recent(step.old_as_of) & ~self._recent(step.as_of)).withColumn("_sign", F.lit(-1))
        # A changed order that left as well is taken out once: its old row is no longer recent, its earlier one was.
        return add_up(step, self.name, self.keys, self._buckets(moved.unionByName(left)), ["order_count", "_revenue"], "order_count")


class ProductCatalog(Maintainer):
    name, keys = "product_catalog", ["product_id"]

    def initial(self, t, as_of, made):
        return P.product_catalog(t)

    def changes(self, step: Step) -> DataFrame:
        ids = both(step.rows("products"), "id")
        old, new = (P.product_catalog(t.with_tables(products=having(t.products, ids, rows_at_most=step.most("products")))) for t in (step.old, step.new))
        return transitions(old, new, self.keys)


class UnitsSold(Maintainer):
    """Units of each product over all order lines; feeds the stock positions."""

    name, keys = "units_sold", ["product_id"]

    def _units(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("product_id").agg(F.sum(F.col("_sign") * F.col("quantity")).cast("long").alias("_units"), F.sum("_sign").cast("long").alias("_lines"))

    def initial(self, t, as_of, made):
        return self._units(t.order_items.withColumn("_sign", F.lit(1)))

    def changes(self, step: Step) -> DataFrame:
        return add_up(step, self.name, self.keys, self._units(signed(step.rows("order_items"))), ["_units", "_lines"], "_lines")


class InventoryPosition(Maintainer):
    name, keys = "inventory_position", ["product_id", "warehouse_id"]

    def initial(self, t, as_of, made):
        return P.stock_positions(t, made["units_sold"].select("product_id", "_units"))

    def changes(self, step: Step) -> DataFrame:
        ids = both(step.rows("products"), "id").union(both(step.rows("inventory"), "product_id")).union(both(step.changed("units_sold"), "product_id"))
        ids, n = kept(ids.toDF("product_id").distinct())
        stock = having(step.new.inventory, ids, rows_at_most=n)
        fresh = P.stock_positions(step.new.with_tables(inventory=stock), step.now("units_sold").select("product_id", "_units"))
        return transitions(having(step.before(self.name), ids, rows_at_most=n), fresh, self.keys)


class ProductPerformance(Maintainer):
    """Touched products are recomputed; ranks are renewed in all categories, since products are bounded."""

    name, keys, whole = "product_performance", ["product_id"], True

    def initial(self, t, as_of, made):
        return P.product_performance(t)

    def rows(self, step: Step) -> DataFrame:
        lines = having(step.new.order_items, rehomed(step), {"order_id": "id"}, step.most("shop_orders"))
        ids = both(step.rows("products"), "id").union(both(step.rows("order_items"), "product_id")).union(lines.select("product_id"))
        ids, n = kept(ids.toDF("product_id").distinct())
        narrowed = step.new.with_tables(products=having(step.new.products, ids, {"id": "product_id"}, n), order_items=having(step.new.order_items, ids, rows_at_most=n))
        before = having(step.before(self.name), ids, rows_at_most=n, how="left_anti")
        return P.rank_in_category(before.unionByName(P.product_performance(narrowed)).drop("category_sales_rank"))


class CustomerProfile(Maintainer):
    """Touched customers are recomputed; one more order can move every rank."""

    name, keys, whole = "customer_profile", ["customer_id"], True

    def initial(self, t, as_of, made):
        return global_rank(P.customer_profile_unranked(t), "_spend_exact", "spend_rank")

    def finish(self, rows):
        return rows.drop("_spend_exact")

    def rows(self, step: Step) -> DataFrame:
        recategorized = step.rows("products").where(~F.col("_old.category").eqNullSafe(F.col("_new.category")) | F.col("_old").isNull() | F.col("_new").isNull())
        orders = both(step.rows("order_items"), "order_id").union(having(step.new.order_items, both(recategorized, "id"), {"product_id": "id"}, step.most("products")).select("order_id"))
        owners = having(step.new.shop_orders, orders.distinct(), {"id": "order_id"}).select("customer_id")
        ids = both(step.rows("customers"), "id").union(both(step.rows("shop_orders"), "customer_id")).union(owners)
        ids, n = kept(ids.toDF("customer_id").distinct())
        placed, m = kept(having(step.new.shop_orders, ids, rows_at_most=n))
        narrowed = step.new.with_tables(customers=having(step.new.customers, ids, {"id": "customer_id"}, n), shop_orders=placed,
                                        order_items=having(step.new.order_items, placed.select("id"), {"order_id": "id"}, m))
        before = having(step.before(self.name).drop("spend_rank"), ids, rows_at_most=n, how="left_anti")
        return global_rank(before.unionByName(P.customer_profile_unranked(narrowed)), "_spend_exact", "spend_rank")


class CustomerOrderActivity(Maintainer):
    """Lines with their customer's profile, rank included, so every row can change."""

    name, keys, whole = "customer_order_activity", ["line_item_id"], True

    def initial(self, t, as_of, made):
        return P.customer_order_activity(t, made["customer_profile"])

    def rows(self, step: Step) -> DataFrame:
        return P.customer_order_activity(step.new, step.now("customer_profile"))


def rehomed(step: Step) -> DataFrame:
    """Orders that came, went or changed hands."""
    moved = ~F.col("_old.customer_id").eqNullSafe(F.col("_new.customer_id")) | F.col("_old").isNull() | F.col("_new").isNull()
    return both(step.rows("shop_orders").where(moved), "id")


class CustomerSpend(Maintainer):
    """Running spend and lines of each customer; an order that changes hands takes its lines along."""

    name, keys = "customer_spend", ["customer_id"]

    def _spend(self, t: RetailTables, sign: int) -> DataFrame:
        orders = t.shop_orders.select(F.col("id").alias("order_id"), "customer_id")
        return t.order_items.join(orders, "order_id").groupBy("customer_id").agg((F.sum(P.line_cents()) * sign).alias("_spend"), (F.count("*") * sign).alias("_lines"))

    def initial(self, t, as_of, made):
        return self._spend(t, 1)

    def changes(self, step: Step) -> DataFrame:
        ids, n = kept(rehomed(step).union(both(step.rows("order_items"), "order_id")).toDF("order_id").distinct())
        sides = [self._spend(t.with_tables(order_items=having(t.order_items, ids, rows_at_most=n), shop_orders=having(t.shop_orders, ids, {"id": "order_id"}, n)), sign)
                 for t, sign in ((step.new, 1), (step.old, -1))]
        moved = sides[0].union(sides[1]).groupBy("customer_id").agg(F.sum("_spend").alias("_spend"), F.sum("_lines").alias("_lines"))
        return add_up(step, self.name, self.keys, moved, ["_spend", "_lines"], "_lines")


class CustomerRank(Maintainer):
    """Ranks over the running totals: one row for each buying customer, never their lines."""

    name, keys, whole = "customer_rank", ["customer_id"], True

    def initial(self, t, as_of, made):
        return P.customer_rank(t)

    def rows(self, step: Step) -> DataFrame:
        return P.finish_customer_rank(step.now("customer_spend"))


class BusinessEvents(Maintainer):
    """Stock running low, orders completing and customers changing tier, from the snapshot's instant on."""

    name, log = "business_events", True

    def rows(self, step: Step) -> DataFrame:
        return timelines.business_events(step, P.DEFAULT_AS_OF)


class DailyHistogram(Maintainer):
    """The revenue histogram as of every midnight, also of days without changes."""

    name, log = "daily_histogram", True

    def rows(self, step: Step) -> DataFrame:
        return timelines.daily_histogram(step, step.instants)


#: In the order in which they feed each other.
MAINTAINERS: dict[str, Maintainer] = {m.name: m for m in (
    OrderDetail(), OrderSummary(), SalesByDim(), RevenueHistogram(), ProductCatalog(), UnitsSold(), InventoryPosition(),
    ProductPerformance(), CustomerProfile(), CustomerOrderActivity(), CustomerSpend(), CustomerRank(), BusinessEvents(), DailyHistogram())}
#: Products that others are computed from.
NEEDS = {"order_summary": ["order_detail"], "sales_by_dim": ["order_detail"], "revenue_histogram": ["order_detail", "order_summary"],
         "inventory_position": ["units_sold"], "customer_order_activity": ["order_detail", "customer_profile"], "customer_rank": ["customer_spend"],
         "daily_histogram": ["order_detail", "order_summary"]}


def next_midnight(instant: dt.datetime) -> str:
    """The first midnight not before an instant."""
    day = dt.datetime(instant.year, instant.month, instant.day)
    return str(day if instant.replace(tzinfo=None) == day else day + dt.timedelta(days=1))


class LiveProducts:
    """The chosen products, and those that they need, kept current by a ``CdcSync``.

    The histogram's window ends at the midnight after the newest commit applied, from
    ``as_of`` on; the last version moves it on to ``final_as_of`` if that is later.
    """

    def __init__(self, names: Sequence[str], as_of: str = P.DEFAULT_AS_OF, final_as_of: str | None = None):
        wanted = set(names) | {n for name in names for n in NEEDS.get(name, [])}
        self.maintainers = [m for m in MAINTAINERS.values() if m.name in wanted]
        self.as_of, self.final_as_of = as_of, final_as_of

    def start(self, store: ChangeStore, root: str) -> None:
        """The products over the snapshot."""
        made: dict[str, DataFrame] = {}
        for m in self.maintainers:
            if not m.log:
                table = KeyedTable(store.spark, root, m.name, m.keys)
                table.write_full(m.initial(store.snapshot, self.as_of, made), START)
                made[m.name] = table.full(START)

    def update(self, store: ChangeStore, root: str, version: int, bases: list[int], payload: dict,
               newest: dt.datetime | None, released: dt.datetime | None, last: bool) -> dict[str, str]:
        """Write every product of a version; what the next version must know.

        ``released``: all changes committed before it are applied by this version.
        """
        old_as_of = payload.get("as_of") or self.as_of
        as_of = max(filter(None, (old_as_of, newest and next_midnight(newest), self.final_as_of if last else None)))
        first = dt.datetime.fromisoformat(payload.get("day") or self.as_of)
        known = dt.datetime.fromisoformat(as_of) if last else released and released.replace(tzinfo=None)
        instants = [first + dt.timedelta(days=i) for i in range((known - first).days + 1)] if known else []
        step = Step(store, root, version, [b for b in bases if b < version], store.tables(version - 1, bases), store.tables(version, bases), old_as_of, as_of, instants)
        for m in self.maintainers:
            if m.log:
                write_version(m.rows(step), root, m.name, version)
                continue
            table = KeyedTable(store.spark, root, m.name, m.keys)
            if m.whole:
                table.write_full(m.rows(step), version)
                continue
            step.made[m.name] = table, table.full(START).schema
            table.write_changed(m.changes(step), version)
            if version in bases:
                table.write_full(step.now(m.name), version)
        return {"as_of": as_of, "day": str(instants[-1] + dt.timedelta(days=1) if instants else first)}

    def read(self, store: ChangeStore, root: str, name: str, version: int | None = None) -> DataFrame:
        """A product as published, or at an earlier version (-1: over the snapshot)."""
        found = store.manifest()
        m = MAINTAINERS[name]
        return m.finish(read_live(store.spark, root, m, found[0] if version is None else version, found[1]["bases"]))

    def key_changes(self, store: ChangeStore, root: str, names: Sequence[str]) -> DataFrame:
        """Per product: rows now, and keys that came and went since the snapshot."""
        out = []
        for name in names:
            keys = MAINTAINERS[name].keys
            now, start = (self.read(store, root, name, v).select(*keys, F.lit(f).alias("_now")) for v, f in ((None, 1), (START, 0)))
            if len(keys) == 1 and idsets.is_id(now.schema[keys[0]].dataType):
                flags = now.unionByName(start).select(*keys, (F.col("_now") == 1).alias("_is"), (F.col("_now") == 0).alias("_was"))
                sizes = idsets.set_sizes(flags, keys[0], "_is", "_was")
                out.append(sizes.toDF("row_count", "keys_added", "keys_removed").select(F.lit(name).alias("product"), "*"))
                continue
            held = now.unionByName(start).groupBy(*keys).agg(F.max("_now").alias("_now"), F.min("_now").alias("_start"))
            out.append(held.agg(F.count_if(F.col("_now") == 1).alias("row_count"), F.count_if(F.col("_start") == 1).alias("keys_added"),
                                F.count_if(F.col("_now") == 0).alias("keys_removed")).select(F.lit(name).alias("product"), "*"))
        return reduce(DataFrame.unionByName, out)
