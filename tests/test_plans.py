"""Plan properties: no Python evaluation, and results independent of partitioning."""

import pytest

from souqflow.plans import exports, reports, traffic, upkeep

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    ("daily_series", reports.daily_series),
    ("product_breakdown", reports.product_breakdown),
    ("traffic_by_address", reports.traffic_by_address),
    ("build_ip_verdicts", traffic.build_ip_verdicts),
    ("classify_events", traffic.classify_events),
    ("hash_identities", exports.hash_identities),
    ("order_contents", exports.order_contents),
    ("check_constraints", upkeep.check_constraints),
    ("request_replay_report", upkeep.request_replay_report),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_evaluation(spark, sf0001, name, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name,job", JOBS[:5], ids=[n for n, _ in JOBS[:5]])
def test_results_do_not_depend_on_partitioning(spark, sf0001, name, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = job(spark, sf0001)
            results.append(sorted(tuple(r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
