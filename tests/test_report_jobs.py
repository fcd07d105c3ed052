"""Report jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cashlake.jobs import reports
from ledger_tables import ODD, SF, assert_same_rows

NAMES = ["filter_period", "monthly_cash_flow_by_category", "direct_cash_flow_statement",
         "indirect_cash_flow_statement",
         "running_balance_by_account", "flow_by_cost_centre", "payment_method_pivot",
         "institution_month_trend", "top_suppliers_by_institution", "inflow_outflow_rollup",
         "category_hierarchy", "account_label_parts", "signed_amounts"]


@pytest.mark.parametrize("tables_dir", [SF, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_dir, name):
    assert_same_rows(getattr(reports, name)(spark, tables_dir), tables_dir, getattr(reports, name.upper() + "_SQL"))
