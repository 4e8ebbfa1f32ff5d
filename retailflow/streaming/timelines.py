"""What happens between two versions, transaction by transaction and day by day.

A micro-batch may hold many transactions. The jobs here put the batch's changes of a
key in order after the row that the batch found, and follow sums along that order:

* business events compare an entity's state right before and after each transaction;
* the daily histogram needs every order's total as it stood at each midnight. Rows
  with the midnights between which they hold are joined, and each total then enters
  its bucket at one midnight and leaves it at another, be it for a change or for age.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import bucket_of_cents, computed_tier, from_cents, ts_literal
from retailflow.operators.changes import same_key
from retailflow.operators.dedup import latest_by_key
from retailflow.plans import products as P
from retailflow.sinks.keyed import having
from retailflow.sources.changes import valid_changes
from retailflow.sources.schemas import TABLE_KEYS
from retailflow.streaming.change_store import SNAPSHOT_SEQ

REORDER_BELOW = 10
COMPLETED = "delivered"
EVENT_COLUMNS = ["event", "entity", "txn_id", "commit_ts", "old_value", "new_value"]
#: Stand for "since ever" and "for ever".
FIRST, LAST = "1900-01-01 00:00:00", "9999-01-01 00:00:00"


def changes_of(step, table: str) -> tuple[DataFrame, int]:
    """The last change of each key in each transaction, decoded once per version, and their number."""
    if table not in step.decoded:
        changes = valid_changes(step.log(), table, distinct=False)
        columns = getattr(step.new, table).columns
        step.decoded[table] = step.kept(latest_by_key(changes.select(*columns, "seq", "op", "txn_id", "commit_ts"), [*TABLE_KEYS[table], "txn_id"], "seq"))
    return step.decoded[table]


def states(step, table: str, found: DataFrame | None = None) -> DataFrame:
    """The row of each changed key as the batch found it (txn_id null), and after each
    transaction that changes it: the key, `seq`, `txn_id`, `commit_ts` and `row`, null
    where there is none. ``found``: further keys whose rows are wanted.

    Changes at or before the log position that the row already stands for are
    redeliveries and give nothing.
    """
    keys = TABLE_KEYS[table]
    columns = getattr(step.new, table).columns
    changes, n = changes_of(step, table)
    wanted = changes.select(*keys)
    if found is not None:
        wanted, n = step.kept(wanted.union(found.select(*keys)).distinct())
    held, _ = step.kept(having(step.store.state(table, step.version - 1, step.bases), wanted.distinct(), rows_at_most=n))
    known = held.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_seq").alias("_known"))
    fresh = changes.join(known, same_key(keys, "_k_"), "left").where(F.col("_known").isNull() | (F.col("seq") > F.col("_known")))
    base = held.select(*keys, F.lit(SNAPSHOT_SEQ).alias("seq"), F.lit(None).cast("long").alias("txn_id"), F.lit(None).cast("timestamp").alias("commit_ts"),
                       F.when(~F.col("_gone"), F.struct(*columns)).alias("row"))
    return base.unionByName(fresh.select(*keys, "seq", "txn_id", "commit_ts", F.when(F.col("op") != "d", F.struct(*columns)).alias("row")))


def moves(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds `before`, the row before each transaction; the rows that the batch found go."""
    before = F.lag("row").over(Window.partitionBy(*keys).orderBy("seq"))
    return rows.withColumn("before", before).where("txn_id is not null")


def event(kind: str, rows: DataFrame, entity: Column, old: Column, new: Column) -> DataFrame:
    values = (entity, F.col("txn_id"), F.col("commit_ts"), old, new)
    return rows.select(F.lit(kind).alias("event"), *[v.cast("string").alias(n) if n not in ("txn_id", "commit_ts") else v for n, v in zip(EVENT_COLUMNS[1:], values)])


def spend_by_transaction(step) -> DataFrame:
    """Per customer and transaction that moves its spend: `cents`, by how much."""
    lines = moves(states(step, "order_items"), ["id"])
    amount = lambda row: F.coalesce(P.line_cents(f"{row}.quantity", f"{row}.unit_price"), F.lit(0).cast("long"))
    parts = F.explode(F.array(F.struct(F.col("row.order_id").alias("order_id"), amount("row").alias("cents")),
                              F.struct(F.col("before.order_id").alias("order_id"), (-amount("before")).alias("cents")))).alias("part")
    moved = lines.select("seq", "txn_id", "commit_ts", parts).select("seq", "txn_id", "commit_ts", "part.*").where("order_id is not null and cents <> 0")
    moved, _ = step.kept(moved)

    ids = moved.select(F.col("order_id").alias("id"))
    owners = states(step, "shop_orders", ids).select(F.col("id").alias("order_id"), "seq", "txn_id", "commit_ts", F.struct(F.col("row.customer_id").alias("customer_id")).alias("owner"))
    owners, n = step.kept(owners)
    held = having(step.old.order_items, owners.select("order_id").distinct(), rows_at_most=n).groupBy("order_id").agg(F.sum(P.line_cents()).alias("cents"))
    base = held.select("order_id", F.lit(SNAPSHOT_SEQ).alias("seq"), F.lit(None).cast("long").alias("txn_id"), "cents")
    steps = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (owners, moved, base)).groupBy("order_id", "txn_id").agg(
        F.max("seq").alias("seq"), F.max("commit_ts").alias("commit_ts"), F.max("owner").alias("owner"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    order = Window.partitionBy("order_id").orderBy("seq")
    after = steps.withColumns({"row": F.struct(F.last("owner", ignorenulls=True).over(order).alias("owner"), F.sum("cents").over(order).alias("total"))})
    both = moves(after.select("order_id", "seq", "txn_id", "commit_ts", "row"), ["order_id"])
    sides = F.explode(F.array(F.struct(F.col("row.owner.customer_id").alias("customer_id"), F.col("row.total").alias("cents")),
                              F.struct(F.col("before.owner.customer_id").alias("customer_id"), (-F.col("before.total")).alias("cents")))).alias("side")
    return (both.select("seq", "txn_id", "commit_ts", sides).where("side.customer_id is not null").groupBy("side.customer_id", "txn_id")
            .agg(F.max("seq").alias("seq"), F.max("commit_ts").alias("commit_ts"), F.sum("side.cents").alias("cents")).where("cents <> 0"))


def business_events(step, since: str) -> DataFrame:
    """Events of one version's transactions, each named by its entity and transaction."""
    stock = moves(states(step, "inventory"), TABLE_KEYS["inventory"])
    low = stock.where((F.col("before.quantity") >= REORDER_BELOW) & (F.col("row.quantity") < REORDER_BELOW))
    orders = moves(states(step, "shop_orders"), ["id"])
    completed = orders.where((F.col("before.status") != COMPLETED) & (F.col("row.status") == COMPLETED))

    moved, n = step.kept(spend_by_transaction(step))
    ids = moved.select(F.col("customer_id").alias("id"))
    accounts = states(step, "customers", ids).select(F.col("id").alias("customer_id"), "seq", "txn_id", "commit_ts", F.col("row").isNotNull().alias("exists"))
    theirs = having(step.old.shop_orders, ids.distinct(), {"customer_id": "id"}, n)
    theirs, m = step.kept(theirs)
    bought = having(step.old.order_items, theirs.select("id"), {"order_id": "id"}, m)
    spent = P.customer_spend(step.old.with_tables(shop_orders=theirs, order_items=bought)).select("customer_id", F.lit(SNAPSHOT_SEQ).alias("seq"), F.lit(None).cast("long").alias("txn_id"), F.col("_spend").alias("cents"))
    steps = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (accounts, moved, spent)).groupBy("customer_id", "txn_id").agg(
        F.max("seq").alias("seq"), F.max("commit_ts").alias("commit_ts"), F.max("exists").alias("exists"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    order = Window.partitionBy("customer_id").orderBy("seq")
    tier = F.when(F.last("exists", ignorenulls=True).over(order), computed_tier(F.sum("cents").over(order)))
    tiers = moves(steps.withColumn("row", tier), ["customer_id"]).where(F.col("before") != F.col("row"))

    found = [event("stock_low", low, F.concat_ws("/", F.col("product_id").cast("string"), "warehouse_id"), F.col("before.quantity"), F.col("row.quantity")),
             event("order_completed", completed, F.col("id"), F.col("before.status"), F.col("row.status")),
             event("tier_changed", tiers, F.col("customer_id"), F.col("before"), F.col("row"))]
    return reduce(DataFrame.unionByName, found).where(F.col("commit_ts") >= ts_literal(since))


def next_day(ts: Column) -> Column:
    """The first midnight after an instant."""
    return F.date_trunc("day", ts) + F.expr("INTERVAL 1 DAY")


def periods(step, table: str, wanted: DataFrame) -> DataFrame:
    """Rows of the wanted keys with the midnights `_from` (included) and `_to` (not included) between which they hold."""
    keys = TABLE_KEYS[table]
    rows = states(step, table, wanted).withColumn("_from", F.coalesce(next_day(F.col("commit_ts")), ts_literal(FIRST)))
    daily = latest_by_key(rows.select(*keys, "_from", "seq", "row"), [*keys, "_from"], "seq")
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    return daily.withColumn("_to", F.coalesce(following, ts_literal(LAST))).where("row is not null").select("row.*", "_from", "_to")


def appearing(step, table: str) -> DataFrame:
    """Ids of rows that come or go within the batch."""
    found = states(step, table).groupBy("id").agg(F.count_if(F.col("txn_id").isNull() & F.col("row").isNotNull()).alias("held"), F.count_if(F.col("row").isNull()).alias("gone"))
    return found.where("held = 0 or gone > 0").select("id")


def while_both(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join of rows that hold at the same time, for as long as both do."""
    named = right.withColumnsRenamed({"_from": "_from_2", "_to": "_to_2"})
    both = left.join(named, on).withColumns({"_from": F.greatest("_from", "_from_2"), "_to": F.least("_to", "_to_2")})
    return both.where(F.col("_from") < F.col("_to")).drop("_from_2", "_to_2")


def daily_histogram(step, instants: list[dt.datetime]) -> DataFrame:
    """The revenue histogram as of each of some midnights whose changes are all known.

    Orders that the batch doesn't touch keep their total and only age; the totals of
    touched ones are followed from midnight to midnight.
    """
    if not instants:
        return step.old.shop_orders.sparkSession.createDataFrame([], "as_of timestamp, bucket double, order_count long, total_revenue double")
    lines, orders = changes_of(step, "order_items")[0].select("id"), changes_of(step, "shop_orders")[0].select("id")
    of_lines = states(step, "order_items").select("row.order_id").where("order_id is not null")
    (goods, g), (accounts, a) = (step.kept(appearing(step, table)) for table in ("products", "customers"))
    of_goods = [having(t.order_items, goods, {"product_id": "id"}, g).select("order_id") for t in (step.old, step.new) if g]
    of_accounts = [having(t.shop_orders, accounts, {"customer_id": "id"}, a).select("id") for t in (step.old, step.new) if a]
    touched, n = step.kept(reduce(DataFrame.union, [orders, of_lines, *of_goods, *of_accounts]).toDF("id").distinct())

    items = having(step.old.order_items, touched, {"order_id": "id"}, n).select("id").union(lines)
    detail = periods(step, "order_items", items).select("order_id", "product_id", P.line_cents().alias("cents"), "_from", "_to")
    placed = periods(step, "shop_orders", touched).select(F.col("id").alias("order_id"), "customer_id", F.col("created_at").alias("order_created_at"), "_from", "_to")
    sold, _ = step.kept(while_both(detail, placed, "order_id"))
    for table, column in (("customers", "customer_id"), ("products", "product_id")):
        present = periods(step, table, sold.select(F.col(column).alias("id"))).select(F.col("id").alias(column), "_from", "_to")
        sold = while_both(sold, present, column)

    ends = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.col("cents").alias("cents"), F.lit(1).alias("n")),
                             F.struct(F.col("_to").alias("at"), (-F.col("cents")).alias("cents"), F.lit(-1).alias("n")))).alias("e")
    steps = sold.select("order_id", "order_created_at", ends).groupBy("order_id", "order_created_at", "e.at").agg(F.sum("e.cents").alias("cents"), F.sum("e.n").alias("n"))
    order = Window.partitionBy("order_id", "order_created_at").orderBy("at")
    totals = steps.select("order_created_at", F.col("at").alias("_from"), F.lead("at", 1).over(order).alias("_to"), F.sum("cents").over(order).alias("_order_total"), F.sum("n").over(order).alias("n")).where("n > 0")
    ageing = having(step.before("order_summary"), touched, {"order_id": "id"}, n, "left_anti").select(
        "order_created_at", ts_literal(FIRST).alias("_from"), ts_literal(LAST).alias("_to"), "_order_total")
    every = totals.drop("n").unionByName(ageing)

    # Exactly the window's length after its creation an order still counts.
    leaves = F.col("order_created_at") + F.expr(f"INTERVAL {P.HISTOGRAM_WINDOW_DAYS} DAYS")
    gone = F.least("_to", next_day(leaves))
    counted = every.where("order_created_at is not null").select(bucket_of_cents(F.col("_order_total"), P.BUCKET_WIDTH).alias("bucket"), "_from", gone.alias("_gone"), "_order_total")
    moved = F.explode(F.array(F.struct(F.greatest("_from", ts_literal(instants[0])).alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_gone").alias("at"), F.lit(-1).alias("sign")))).alias("m")
    sums = counted.where((F.col("_from") < F.col("_gone")) & (F.col("_gone") > ts_literal(instants[0]))).select("bucket", "_order_total", moved).groupBy("bucket", "m.at").agg(
        F.sum("m.sign").alias("n"), F.sum(F.col("m.sign") * F.col("_order_total")).alias("cents"))
    days = F.array(*[ts_literal(i) for i in instants])
    return (sums.select(F.explode(F.filter(days, lambda d: d >= F.col("at"))).alias("as_of"), "bucket", "n", "cents").groupBy("as_of", "bucket")
            .agg(F.sum("n").cast("long").alias("order_count"), from_cents(F.sum("cents")).alias("total_revenue")).where("order_count > 0"))
