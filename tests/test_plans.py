"""Plans stay on the JVM and read only what they need."""

import pytest

from ordermill.plans import jobs

NATIVE_JOBS = [
    "order_summary_report", "supplier_order_summary", "invoice_totals", "staging_rejects", "conversion_errors",
    "check_required", "clean_amounts", "parse_dates", "title_case_names", "check_keys", "supplier_month_totals",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_period_filter_reaches_the_scan(spark, sf0001):
    plan = jobs.orders_in_period(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2024-01-01)" in plan


def test_report_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.supplier_order_summary(spark, sf0001))
    assert "order_description" not in plan
    assert "email" not in plan
