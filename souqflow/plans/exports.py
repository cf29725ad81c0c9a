"""Export jobs: spreadsheet rows, match keys, conversion feeds and delivery logs.

Feeds and logs are built from one intake run over the folder's checkout
requests: its accepted outcomes, with the orders and lines it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import exports as X
from ..policy import DEFAULT_POLICY, Policy
from ..session import pin_session, materialize, run_folder
from ..sources.tables import Tables, distinct_requests
from .intake import IntakeStore, process_order_batch_into
from .traffic import with_client_ip

META_COLUMNS = ["order_number", "event_id", "event_time", "event_source_url", "client_ip_address",
                "client_user_agent", "ph", "fn", "ln", "fbp", "fbc", "value", "content_ids", "num_items", "payload"]
TIKTOK_COLUMNS = ["order_number", "event_id", "event_time", "phone", "ip", "user_agent", "ttclid", "ttp",
                  "page_url", "referrer", "value", "payload"]
SNAP_COLUMNS = ["order_number", "event_id", "event_time", "ph", "client_ip_address", "client_user_agent",
                "sc_click_id", "sc_cookie1", "value", "content_ids", "payload"]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    pin_session(spark)
    return Tables(spark, tables_dir)


def hash_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.hash_identities(_tables(spark, tables_dir).shop_orders)


def order_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return X.order_contents(t.shop_orders, t.order_items, t.products)


def write_sheet_csv(sheet: DataFrame, path: str) -> None:
    """The eleven sheet columns as a CSV folder with a header; empty strings
    are written as empty quoted fields so they read back as empty, not null."""
    (sheet.select(*X.SHEET_COLUMNS).write.mode("overwrite")
     .option("header", "true").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def export_sheet_rows(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Sheet rows of every stored order, written as a CSV folder."""
    t = _tables(spark, tables_dir)
    sheet = materialize(X.sheet_rows(t.shop_orders, t.order_items, t.products))
    write_sheet_csv(sheet, path or f"{run_folder(spark, 'sheet-export')}/sheet")
    return sheet


def default_as_of(requests: DataFrame):
    """The send time used when none is given: the latest request arrival."""
    return requests.agg(F.max("received_at")).first()[0]


class IntakeExports:
    """Purchases, outbox and logs of one intake run."""

    def __init__(self, spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, as_of=None,
                 store: IntakeStore | None = None):
        self.t = _tables(spark, tables_dir)
        self.policy = policy
        self.store = store or process_order_batch_into(spark, tables_dir, run_folder(spark, "order-intake"), policy)
        self.as_of = as_of if as_of is not None else default_as_of(self.t.order_requests)
        self._purchases: DataFrame | None = None

    def orders(self) -> DataFrame:
        return self.store.stored_orders()

    def lines(self) -> DataFrame:
        return self.store.stored_lines()

    def accepted(self) -> DataFrame:
        return self.store.outcomes().filter(F.col("error").isNull()).select("request_id", "order_id")

    def purchases(self) -> DataFrame:
        if self._purchases is None:
            orders = self.orders()
            contents = X.order_contents(orders, self.lines(), self.t.products)
            requests = with_client_ip(distinct_requests(self.t.order_requests))
            self._purchases = materialize(X.purchases(self.store.outcomes(), orders, contents,
                                                      X.hash_identities(orders), requests))
        return self._purchases

    def outbox(self) -> DataFrame:
        return X.conversion_outbox(self.purchases(), self.policy, self.as_of)

    def sheet(self) -> DataFrame:
        return X.sheet_rows(self.orders(), self.lines(), self.t.products)


def meta_purchase_feed(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                       as_of=None) -> DataFrame:
    e = IntakeExports(spark, tables_dir, policy, as_of)
    return X.meta_feed(e.purchases(), policy, e.as_of).select(*META_COLUMNS)


def tiktok_purchase_feed(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                         as_of=None) -> DataFrame:
    e = IntakeExports(spark, tables_dir, policy, as_of)
    return X.tiktok_feed(e.purchases(), policy, e.as_of).select(*TIKTOK_COLUMNS)


def snap_purchase_feed(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                       as_of=None) -> DataFrame:
    e = IntakeExports(spark, tables_dir, policy, as_of)
    return X.snap_feed(e.purchases(), policy, e.as_of).select(*SNAP_COLUMNS)


def write_outbox(outbox: DataFrame, path: str) -> None:
    """The outbox as JSON lines, one folder per platform; replaces all of an earlier one."""
    outbox.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("platform").json(path)


def build_conversion_outbox(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                            as_of=None, path: str | None = None) -> DataFrame:
    """Conversion outbox of an intake run, written as JSON partitioned by platform."""
    e = IntakeExports(spark, tables_dir, policy, as_of)
    outbox = materialize(e.outbox())
    write_outbox(outbox, path or f"{run_folder(spark, 'conversion-outbox')}/outbox")
    return outbox.select("order_id", "order_number", "platform", "event_id", "payload")


def pixel_event_log(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY,
                    as_of=None) -> DataFrame:
    e = IntakeExports(spark, tables_dir, policy, as_of)
    return X.pixel_log(e.outbox(), e.t.delivery_receipts)


def webhook_delivery_log(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    e = IntakeExports(spark, tables_dir, policy)
    return X.webhook_log(e.sheet(), e.accepted(), e.t.delivery_receipts)


def redelivery_queue(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, as_of=None) -> DataFrame:
    """Accepted orders that the sheet or an ad platform never took, with the payload to send again."""
    e = IntakeExports(spark, tables_dir, policy, as_of)
    return X.redelivery_queue(e.sheet(), e.outbox(), e.accepted(), e.t.delivery_receipts)
