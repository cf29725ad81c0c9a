"""Order intake jobs and the batch store that carries state between batches.

A store folder holds, per batch, the new order lines, the batch's order
counts per day, what its orders add to each customer, the request outcomes
and the new order headers, each under ``<table>/batch=<id>``. Headers are
written last: a batch counts as done only once its headers folder has its
success marker, so a batch that failed midway is simply run again, and a
batch already done is skipped. Later batches read the day counts (for
numbering) and the ids of all requests taken in (for replays).

What orders add to customers is summed, and sums don't depend on the order of
their parts. So batches may come in any order of time: an older one lowers a
new customer's first order and leaves the name of the latest as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import orders as O
from ..operators import recovery, risk
from ..policy import DEFAULT_POLICY, Policy
from ..session import pin_session, materialize, run_folder
from ..sources.schemas import struct_type
from ..sources.tables import Tables, distinct_requests
from .traffic import with_client_ip


# Completed batches between two written sums of all customer changes.
SNAPSHOT_EVERY = 50
CHANGES = ("phone string, orders long, first_at timestamp, "
           "latest struct<received_at: timestamp, request_id: string, customer_name: string, order_number: string>")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _list_batches(spark: SparkSession, path: str) -> list[str]:
    """Batch ids under ``path`` whose folder holds a success marker, in the order they were completed."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if st.isDirectory() and name.startswith("batch=") and fs.exists(marker):
            out.append((fs.getFileStatus(marker).getModificationTime(), name[len("batch="):]))
    return [batch for _, batch in sorted(out)]


class IntakeStore:
    """Per-batch tables of an intake run, on top of the stored base tables."""

    def __init__(self, spark: SparkSession, root: str, base: Tables):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base

    def path(self, table: str, batch_id: str | None = None) -> str:
        p = f"{self.root}/{table}"
        return p if batch_id is None else f"{p}/batch={batch_id}"

    def done_batches(self) -> list[str]:
        return _list_batches(self.spark, self.path("orders"))

    def _read(self, table: str, schema_table: str, batches: list[str]) -> DataFrame | None:
        if not batches:
            return None
        paths = [self.path(table, b) for b in batches]
        return self.spark.read.schema(struct_type(schema_table)).parquet(*paths)

    def stored_orders(self) -> DataFrame | None:
        return self._read("orders", "shop_orders", self.done_batches())

    def stored_lines(self) -> DataFrame | None:
        return self._read("lines", "order_items", self.done_batches())

    def all_orders(self) -> DataFrame:
        s = self.stored_orders()
        return self.base.shop_orders if s is None else self.base.shop_orders.unionByName(s)

    def all_lines(self) -> DataFrame:
        s = self.stored_lines()
        return self.base.order_items if s is None else self.base.order_items.unionByName(s)

    def customers(self) -> DataFrame:
        """All customers as they stand after the completed batches."""
        changes = self.customer_changes()
        if changes is None:
            return self.base.customers
        changed = O.changed_customers(self.base.customers, changes)
        return self.base.customers.join(changes, "phone", "left_anti").unionByName(changed)

    def customer_changes(self) -> DataFrame | None:
        """What all orders of the completed batches add to each phone, with its latest new order."""
        return self._changes_after(self.done_batches())

    def _changes_after(self, done: list[str]) -> DataFrame | None:
        if not done:
            return None
        whole = len(done) % SNAPSHOT_EVERY == 0
        snapshot = f"{self.root}/change_sums/batches={len(done)}"
        if not (whole and _exists(self.spark, f"{snapshot}/_SUCCESS")):
            start = (len(done) - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
            before = self._changes_after(done[:start])
            changes = self.spark.read.schema(CHANGES).parquet(*[self.path("customer_changes", b) for b in done[start:]])
            now = O.sum_changes(changes if before is None else before.unionByName(changes))
            if not whole:
                return now
            now.write.mode("overwrite").parquet(snapshot)
        return self.spark.read.schema(CHANGES).parquet(snapshot)

    def not_taken_in(self, requests: DataFrame) -> DataFrame:
        """The ``requests`` whose id no completed batch has an outcome for."""
        done = self.done_batches()
        if not done:
            return requests
        known = self.spark.read.schema("request_id string").parquet(*[self.path("outcomes", b) for b in done])
        return requests.join(known, "request_id", "left_anti").select(*requests.columns)

    def day_counts(self, prefix: str) -> DataFrame:
        """Stored order numbers per ``prefix + yyyyMMdd`` key: the base table's
        counts (counted once per store) plus each completed batch's counts.
        Batches read this small table instead of re-counting every order."""
        base_path = f"{self.root}/day_counts/base"
        if not _exists(self.spark, f"{base_path}/_SUCCESS"):
            O.existing_day_counts(self.base.shop_orders, prefix).write.mode("overwrite").parquet(base_path)
        paths = [base_path] + [self.path("day_counts", b) for b in self.done_batches()]
        return (self.spark.read.schema("_day_key string, _existing long").parquet(*paths)
                .groupBy("_day_key").agg(F.sum("_existing").alias("_existing")))

    def outcomes(self) -> DataFrame | None:
        done = self.done_batches()
        if not done:
            return None
        return self.spark.read.parquet(*[self.path("outcomes", b) for b in done])


def run_batch(store: IntakeStore, requests: DataFrame | None, batch_id: str, products: DataFrame,
              verdicts: DataFrame | None, policy: Policy = DEFAULT_POLICY,
              prepared: O.PreparedOrders | None = None) -> bool:
    """Process one batch of checkout requests into the store.

    Returns False when the batch was already done (nothing is written).
    Lines, day counts, customer changes and outcomes are written first,
    headers last.
    Requests may be of any day, older than stored ones too. One that an
    earlier batch took in is left out, whatever its time now: it keeps its
    first outcome and order. Numbers once given never change; late requests
    of a finished day are numbered after those stored.
    ``prepared`` may give the batch's requests already screened and priced,
    in place of ``requests``.
    """
    if batch_id in store.done_batches():
        return False
    if prepared is None:
        prepared = O.prepare_orders(store.not_taken_in(requests), products, verdicts, policy, keep=materialize)
    batch = O.finish_orders(prepared, store.base.customers, None, policy, keep=materialize,
                            day_counts=store.day_counts(policy.order_prefix))
    batch.lines.write.mode("overwrite").parquet(store.path("lines", batch_id))
    O.existing_day_counts(batch.numbers, policy.order_prefix).write.mode("overwrite").parquet(
        store.path("day_counts", batch_id))
    batch.changes.write.mode("overwrite").parquet(store.path("customer_changes", batch_id))
    batch.outcomes.write.mode("overwrite").parquet(store.path("outcomes", batch_id))
    batch.orders.write.mode("overwrite").parquet(store.path("orders", batch_id))
    return True


def _setup(spark: SparkSession, tables_dir: str, policy: Policy):
    pin_session(spark)
    t = Tables(spark, tables_dir)
    return t, materialize(risk.build_ip_verdicts(t.ip_lookups, policy))


def validate_order_requests(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    pin_session(spark)
    return O.validate_orders(Tables(spark, tables_dir).order_requests, policy)


def normalize_order_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_session(spark)
    return O.normalize_order_phones(Tables(spark, tables_dir).order_requests)


def apply_phone_allowlist(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t, verdicts = _setup(spark, tables_dir, policy)
    req = with_client_ip(distinct_requests(t.order_requests))
    req = req.withColumn("phone", F.get_json_object("body", "$.phone"))
    v = O.apply_phone_allowlist(risk.attach_ip_verdicts(req, verdicts, policy), policy)
    return v.select("request_id", "allowed", "reason", "country_iso", "risk_score")


def gate_orders(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    t, verdicts = _setup(spark, tables_dir, policy)
    return O.gate_orders(O.screen_orders(t.order_requests, verdicts, policy))


def price_order_lines(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    pin_session(spark)
    t = Tables(spark, tables_dir)
    valid = O.decode_order_bodies(distinct_requests(t.order_requests), policy).filter("valid")
    return O.price_lines(valid.select("request_id", "items"), t.products)


def reconcile_order_totals(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    pin_session(spark)
    t = Tables(spark, tables_dir)
    valid = O.decode_order_bodies(distinct_requests(t.order_requests), policy).filter("valid")
    lines = O.price_lines(valid.select("request_id", "items"), t.products)
    return O.reconcile_totals(valid, lines)


def process_order_batch_into(spark: SparkSession, tables_dir: str, store_root: str,
                             policy: Policy = DEFAULT_POLICY, batch_id: str = "0") -> IntakeStore:
    """Run the whole request table as one intake batch into ``store_root``."""
    t, verdicts = _setup(spark, tables_dir, policy)
    store = IntakeStore(spark, store_root, t)
    run_batch(store, t.order_requests, batch_id, t.products, verdicts, policy)
    return store


def process_order_batch(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Batch intake of every checkout request; returns the stored outcomes."""
    store = process_order_batch_into(spark, tables_dir, run_folder(spark, "order-intake"), policy)
    return store.outcomes().select(*O.OUTCOME_COLUMNS)


def number_orders(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    out = process_order_batch(spark, tables_dir, policy)
    return out.filter(F.col("error").isNull()).select(
        "request_id", F.date_format("received_at", "yyyyMMdd").alias("order_day"), "order_number")


def merge_customers(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The customer snapshot after intake, written to a new location."""
    store = process_order_batch_into(spark, tables_dir, run_folder(spark, "order-intake"), policy)
    return materialize(store.customers()).select("id", "phone", "name", "total_orders", "first_order_date",
                                    "last_order_date", "created_at", "updated_at")


def build_order_rows(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """New order headers of the intake run (its lines are stored beside them)."""
    store = process_order_batch_into(spark, tables_dir, run_folder(spark, "order-intake"), policy)
    return store.stored_orders().drop("batch")


def order_outcome_summary(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    out = process_order_batch(spark, tables_dir, policy)
    return out.groupBy(F.to_date("received_at").alias("day"),
                       F.coalesce("error", F.lit("accepted")).alias("outcome")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("error").isNull(), F.col("total"))), F.lit(0)).cast("long").alias("revenue"))


def daily_batch_intake_into(spark: SparkSession, tables_dir: str, store_root: str,
                            policy: Policy = DEFAULT_POLICY) -> IntakeStore:
    """Run intake one UTC day at a time in date order, for all requests not yet taken in.

    Screening, pricing and reconciling do not depend on earlier days, so all
    such requests are prepared once and written partitioned by day; each day then
    reads only its own partition and runs the numbering and customer steps
    on top of what the previous days stored. The list of days is a small
    driver-side list (one entry per day). Late requests of a day already done
    make a batch of their own, and a day without any is skipped.
    """
    t, verdicts = _setup(spark, tables_dir, policy)
    store = IntakeStore(spark, store_root, t)
    day = F.date_format("received_at", "yyyyMMdd")
    prepared_path = f"{store.root}/prepared/{uuid.uuid4().hex}"
    req_path, lines_path = f"{prepared_path}/requests", f"{prepared_path}/lines"
    prepared = O.prepare_orders(store.not_taken_in(t.order_requests), t.products, verdicts, policy, keep=materialize)
    prepared.lines.withColumn("_day", day).write.partitionBy("_day").parquet(lines_path)
    prepared.requests.withColumn("_day", day).write.partitionBy("_day").parquet(req_path)
    days = [r["_day"] for r in prepared.requests.select(day.alias("_day")).distinct().orderBy("_day").collect()]
    done = store.done_batches()
    for d in days:
        of_day = [spark.read.schema(part.schema).parquet(f"{path}/_day={d}") if _exists(spark, f"{path}/_day={d}")
                  else part.limit(0) for part, path in ((prepared.requests, req_path), (prepared.lines, lines_path))]
        earlier = sum(b.split("-")[0] == d for b in done)
        run_batch(store, None, f"{d}-{earlier}" if earlier else d, t.products, verdicts, policy,
                  prepared=O.PreparedOrders(*of_day))
    return store


def daily_batch_intake(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    store = daily_batch_intake_into(spark, tables_dir, run_folder(spark, "daily-intake"), policy)
    return store.outcomes().select("request_id", "error", "order_number", "total")


def lost_checkouts(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shoppers to call back: their checkout failed and no order of theirs came through since."""
    t, verdicts = _setup(spark, tables_dir, policy)
    prepared = O.prepare_orders(t.order_requests, t.products, verdicts, policy, keep=materialize)
    return recovery.lost_checkouts(prepared.requests, t.shop_orders, t.products)
