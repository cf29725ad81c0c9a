"""Table health: declared-rule violations, customer counters rebuilt from
order history, and repeated requests in the raw logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ips import is_ip
from ..functions.text import stable_uuid
from ..sources.schemas import columns

# The stored tables checked by default.
CHECKED_TABLES = ("products", "customers", "shop_orders", "order_items", "analytics_events")
# Address columns whose values must be IPv4 or IPv6 addresses.
IP_COLUMNS = {"analytics_events": ("ip_address",)}

def _scan_rules(name: str, df: DataFrame) -> DataFrame:
    """Not-null, length and address-format counts of one table in one pass."""
    aggs: list[tuple[str, str, Column]] = []
    for c in columns(name):
        if not c.nullable and c.name != "id":
            aggs.append(("not_null", c.name, F.count_if(F.col(c.name).isNull())))
        if c.max_len is not None:
            aggs.append(("length", c.name, F.count_if(F.char_length(F.col(c.name)) > c.max_len)))
    for col in IP_COLUMNS.get(name, ()):
        aggs.append(("ip_format", col, F.count_if(F.col(col).isNotNull() & ~is_ip(F.col(col)))))
    row = df.agg(*[a.alias(f"_{i}") for i, (_, _, a) in enumerate(aggs)])
    entries = ", ".join(f"'{rule}', '{col}', `_{i}`" for i, (rule, col, _) in enumerate(aggs))
    return row.select(F.lit(name).alias("table_name"),
                      F.expr(f"stack({len(aggs)}, {entries}) as (rule, column_name, violations)"))


def _shared_rows(df: DataFrame, col: str, count_nulls: bool) -> Column:
    """Rows whose ``col`` value appears more than once (plus null rows when
    ``count_nulls``). A partial count per partition precedes the shuffle, so
    a very common value costs one row per partition."""
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    shared = F.when(F.col(col).isNull(), F.col("_n") if count_nulls else F.lit(0)) \
        .when(F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0))
    return per.agg(F.coalesce(F.sum(shared), F.lit(0)).alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column) with its violation count, zero included.

    ``tables`` maps stored table names to their rows; the rules come from the
    declared schemas: primary_key on id (null or shared), unique columns
    (rows sharing a non-null value), not_null, length in characters,
    ip_format, and foreign_key (non-null values matching no row of the
    referenced table, checked when that table is given too).
    """
    parts: list[DataFrame] = []

    def rule(name: str, kind: str, col: str, counted: DataFrame) -> None:
        parts.append(counted.select(F.lit(name).alias("table_name"), F.lit(kind).alias("rule"),
                                    F.lit(col).alias("column_name"), "violations"))

    for name, df in tables.items():
        parts.append(_scan_rules(name, df))
        rule(name, "primary_key", "id", _shared_rows(df, "id", True))
        for c in columns(name):
            if c.unique:
                rule(name, "unique", c.name, _shared_rows(df, c.name, False))
    for name, df in tables.items():
        for c in columns(name):
            if c.ref is not None and c.ref in tables:
                keys = tables[c.ref].select(F.col("id").alias(c.name))
                used = df.filter(F.col(c.name).isNotNull()).groupBy(c.name).agg(F.count(F.lit(1)).alias("_n"))
                orphans = used.join(keys, c.name, "left_anti")
                rule(name, "foreign_key", c.name, orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "column_name", F.col("violations").cast("long"))


def rebuild_customers_from_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The customer snapshot recomputed from order history, per stored phone.

    The name is that of the phone's latest order by (created_at,
    order_number); the id is kept from the snapshot, else derived from the
    phone. Customers without orders stay as they are. ``mismatch`` marks
    phones whose stored counters differ from the history, or that have
    orders but no customer row.
    """
    hist = orders.groupBy("phone").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.max_by("customer_name", F.struct("created_at", "order_number")).alias("_name"))
    c = customers.select("id", "phone", "name", "total_orders", "first_order_date", "last_order_date")
    j = c.join(hist, "phone", "full")
    has_orders = F.col("_n").isNotNull()
    stored = F.col("id").isNotNull()
    differs = (~F.col("total_orders").eqNullSafe(F.col("_n")) | ~F.col("first_order_date").eqNullSafe(F.col("_first"))
               | ~F.col("last_order_date").eqNullSafe(F.col("_last")))
    return j.select(
        F.coalesce(F.col("id"), stable_uuid(F.lit("customer"), F.col("phone"))).alias("id"),
        "phone",
        F.when(has_orders, F.col("_name")).otherwise(F.col("name")).alias("name"),
        F.when(has_orders, F.col("_n")).otherwise(F.col("total_orders")).cast("long").alias("total_orders"),
        F.when(has_orders, F.col("_first")).otherwise(F.col("first_order_date")).alias("first_order_date"),
        F.when(has_orders, F.col("_last")).otherwise(F.col("last_order_date")).alias("last_order_date"),
        (has_orders & (~stored | differs)).alias("mismatch"))


TWIN_WINDOW_SECONDS = 60


def _twins(requests: DataFrame) -> DataFrame:
    """Per distinct request: how many other request ids have the same body
    text within ``TWIN_WINDOW_SECONDS`` of its arrival.

    No pairs are formed. Time is cut into buckets as wide as the window; each
    request is counted as a neighbour in its own bucket and the two beside
    it, and a range window over (body, bucket) counts neighbours around each
    request of that bucket. A body sent very often is thereby split across
    its buckets instead of landing in one task.
    """
    width = TWIN_WINDOW_SECONDS * 1_000_000
    # Bodies are compared by their SHA-256 digest, so the shuffle carries 64
    # characters per request instead of the whole body three times.
    r = requests.select("request_id", F.sha2("body", 256).alias("body"),
                        F.unix_micros("received_at").alias("_t")).distinct()
    r = r.withColumn("_b", F.floor(F.col("_t") / width))
    points = r.select("body", "_t", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b"),
                      F.lit(None).cast("string").alias("request_id"), F.lit(1).alias("_point"))
    queries = r.select("body", "_t", "_b", "request_id", F.lit(0).alias("_point"))
    w = Window.partitionBy("body", "_b").orderBy("_t").rangeBetween(-width, width)
    u = points.unionByName(queries).withColumn("_near", F.sum("_point").over(w))
    return u.filter(F.col("_point") == 0).select("request_id", (F.col("_near") - 1).cast("long").alias("twins"))


def request_replay_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Requests delivered more than once or sent again under a new id.

    ``sources`` maps a source label to its raw request log. One row per
    (source, request_id) with ``copies`` above 1 or ``twins`` above 0.
    """
    parts = []
    for label, df in sources.items():
        copies = df.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"))
        j = copies.join(_twins(df), "request_id")
        parts.append(j.filter((F.col("copies") > 1) | (F.col("twins") > 0)).select(
            F.lit(label).alias("source"), "request_id", F.col("copies").cast("long"), "twins"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
