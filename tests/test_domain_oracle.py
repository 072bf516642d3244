"""Cost model, fleet, ledger, procurement and service jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tallyhall.plans import costing, fleet, fuel_statement, ledger, procurement, service
from tallyhall.plans import costing_sql as CQ
from tallyhall.plans import fleet_sql as FQ
from tallyhall.plans import ledger_sql as GQ
from tallyhall.plans import procurement_sql as PQ
from tallyhall.plans import service_sql as SQ
from tests.oracle import assert_same

CASES = [
    (costing.monthly_cost_driver_cube, CQ.MONTHLY_COST_DRIVER_CUBE),
    (costing.unit_cost, CQ.UNIT_COST),
    (costing.cost_driver_ytd, CQ.COST_DRIVER_YTD),
    (costing.unit_cost_change_drivers, CQ.UNIT_COST_CHANGE_DRIVERS),
    (costing.overhead_allocation, CQ.OVERHEAD_ALLOCATION),
    (costing.loaded_unit_cost, CQ.LOADED_UNIT_COST),
    (costing.cost_model_refresh, CQ.LOADED_UNIT_COST),
    (costing.site_company_rollup, CQ.SITE_COMPANY_ROLLUP),
    (costing.shifted_period_costs, CQ.SHIFTED_PERIOD_COSTS),
    (costing.unmapped_site_entries, CQ.UNMAPPED_SITE_ENTRIES),
    (fleet.co2e_by_fuel, FQ.CO2E_BY_FUEL),
    (fleet.fleet_totals_by_region, FQ.FLEET_TOTALS_BY_REGION),
    (fleet.fleet_totals_by_vehicle, FQ.FLEET_TOTALS_BY_VEHICLE),
    (fleet.fuel_efficiency_anomalies, FQ.FUEL_EFFICIENCY_ANOMALIES),
    (fleet.fleet_reconciliation, FQ.FLEET_RECONCILIATION),
    (fleet.fleet_reconciliation_by_month, FQ.FLEET_RECONCILIATION_BY_MONTH),
    (fleet.monthly_emissions_by_region, FQ.MONTHLY_EMISSIONS_BY_REGION),
    (fleet.check_missing_fleet_keys, FQ.MISSING_FLEET_KEYS),
    (fleet.fuel_purchases_load, FQ.CLEAN_FUEL_TRANSACTIONS),
    (ledger.concept_total, GQ.CONCEPT_TOTAL),
    (ledger.concept_mapping_audit, GQ.CONCEPT_MAPPING_AUDIT),
    (ledger.unmapped_accounts, GQ.UNMAPPED_ACCOUNTS),
    (ledger.ledger_sign_normalization, GQ.LEDGER_SIGN_NORMALIZATION),
    (ledger.scope_leakage, GQ.SCOPE_LEAKAGE),
    (ledger.ytd_sheets_long, GQ.YTD_SHEETS_LONG),
    (ledger.ledger_vs_snapshot, GQ.LEDGER_VS_SNAPSHOT),
    (procurement.procurement_status, PQ.PROCUREMENT_STATUS),
    (procurement.procurement_spend, PQ.PROCUREMENT_SPEND),
    (procurement.request_cycle_times, PQ.REQUEST_CYCLE_TIMES),
    (procurement.procurement_cycle_lines, PQ.PROCUREMENT_CYCLE_LINES),
    (service.ticket_history, SQ.TICKET_HISTORY),
    (service.ticket_volume_by_type_month, SQ.TICKET_VOLUME_BY_TYPE_MONTH),
    (service.ticket_handling_time, SQ.TICKET_HANDLING_TIME),
    (procurement.spend_sources_consolidate, PQ.CONSOLIDATED_SPEND),
    (fuel_statement.fuel_statement_matching, FQ.FUEL_STATEMENT_FINDINGS),
    (fuel_statement.fleet_panel_refresh, FQ.FLEET_PANEL_RECONCILIATION),
    (ledger.pnl_by_month, GQ.PNL_BY_MONTH),
    (service.service_records_consolidate, SQ.SERVICE_RECORDS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir)
