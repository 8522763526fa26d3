"""Physical plans: no Python UDFs, no shuffles in the row-level stages, pruned scans."""

from __future__ import annotations

import pytest

from tickvault.operators import bronze as B
from tickvault.plans import audits, feed, reports
from tickvault.session import prepare
from tickvault.sources.captured import read_frames, read_product_lists
from tickvault.sources.products import resolve_products
from tickvault.sources.topic import read_topic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_projection_is_narrow(spark, sf001):
    prepare(spark)
    plan = plan_of(B.bronze_rows(read_topic(spark, f"{sf001}/raw_messages.parquet")))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_feed_ingest_shuffles_only_the_product_list(spark, sf001):
    prepare(spark)
    products = resolve_products(read_product_lists(spark, f"{sf001}/product_lists.parquet"), "default")
    messages, _ = feed.ingest_frames(read_frames(spark, f"{sf001}/feed_frames.parquet"), products)
    plan = plan_of(messages)
    assert plan.count("Exchange hashpartitioning") == 1  # the product list's distinct symbols
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [
        audits.delivery_audit,
        audits.offset_gap_report,
        audits.partition_skew_report,
        reports.bronze_symbol_summary,
        reports.reject_revalidate,
        reports.symbol_topk,
        feed.trade_normalize,
    ],
)
def test_reports_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_send_summary_scan_is_pruned(spark, sf001):
    plan = plan_of(audits.send_outcome_summary(spark, sf001))
    assert "ReadSchema: struct<sent_at:timestamp,topic:string,outcome:string,error:string,acked_at:timestamp>" in plan
