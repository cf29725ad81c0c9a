"""Jobs whose result a SQL statement states exactly, compared on two folders."""

import pytest

from souqflow.plans import exports, exports_sql, traffic, traffic_sql, upkeep, upkeep_sql

from compare import assert_same

CASES = [
    ("hash_identities", exports.hash_identities, exports_sql.HASH_IDENTITIES_SQL),
    ("export_sheet_rows", exports.export_sheet_rows, exports_sql.SHEET_ROWS_SQL),
    ("score_bots", traffic.score_bots, traffic_sql.SCORE_BOTS_SQL),
    ("reclassify_stored_events", traffic.reclassify_stored_events, traffic_sql.RECLASSIFY_STORED_EVENTS_SQL),
    ("replay_catalog_feed", upkeep.replay_catalog_feed, upkeep_sql.REPLAY_CATALOG_FEED_SQL),
    ("backfill_skus", upkeep.backfill_skus, upkeep_sql.BACKFILL_SKUS_SQL),
    ("rebuild_customers_from_orders", upkeep.rebuild_customers_from_orders, upkeep_sql.REBUILD_CUSTOMERS_SQL),
    ("request_replay_report", upkeep.request_replay_report, upkeep_sql.REQUEST_REPLAY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, statement):
    assert_same(job(spark, sf001), statement, sf001)


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, statement):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), statement, folder)
