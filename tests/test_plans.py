"""Plan checks: no Python in the data path, scans pruned and filtered, no single-partition window
over fact rows."""

from __future__ import annotations

import pytest

from tallyhall.plans import costing, fleet, ledger, logistics, procurement, service, shipments


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    shipments.shipments_silver_build,
    logistics.late_share_by_region_mode,
    logistics.kpis_by_slicers,
    costing.loaded_unit_cost,
    fleet.fleet_reconciliation,
    ledger.pnl_statement,
    procurement.procurement_status,
    service.ticket_history,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_silver_scan_prunes_bulky_and_personal_columns(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/shipment_feed.parquet")
    text = shipments.build_silver(feed)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_item_id), IsNotNull(order_id)]" in text
    for col in ("product_description", "customer_email", "customer_password", "product_image"):
        assert f"{col}:" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_dimension_numbering_gathers_only_bucket_sizes_in_one_partition(spark, small_dir):
    from tallyhall.operators.numbering import number_rows
    silver = shipments.silver_from_source(spark, small_dir)
    members = silver.select(*shipments.CUSTOMER_ATTRS).distinct()
    lines = plan_text(number_rows(members, shipments.CUSTOMER_ATTRS, "sk")).splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition step is the running offset over one row per bucket.
    for i in gathered:
        assert "HashAggregate(keys=[_bucket" in lines[i + 1]
