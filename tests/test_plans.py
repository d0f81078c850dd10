"""Physical plans: pushed filters, pruned columns, no Python UDFs, no pair explosions."""

import pytest

from tests.registry import job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_scope_filters_and_prunes_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(job("service_daily_metrics")(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(call_type,inbound.call.dial)" in plan
    assert "EqualTo(queue_name,high_pain_queue)" in plan and "LessThan(call_time,2026-07-15T00:00)" in plan
    assert "call_notes" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    ["daily_counts", "monthly_spikes", "daily_spikes", "month_highlights", "driver_baselines",
     "service_spike_drivers", "converted_leads", "conversion_rate", "drill_preview", "sales_monthly_spikes"],
)
def test_no_python_udf(spark, sf001, name):
    plan = _plan(job(name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_conversion_is_an_equi_join(spark, sf001):
    plan = _plan(job("converted_leads")(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def _report_jobs():
    import inspect

    from callscope.plans import sales, service

    out = []
    for module in (service, sales):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and name != "report" and params[:2] == ["spark", "data_dir"]:
                out.append(name)
    return sorted(out)


@pytest.mark.parametrize("name", _report_jobs())
def test_no_pair_explosion_or_python_in_any_report(spark, sf0001, name):
    plan = _plan(job(name)(spark, sf0001))
    for marker in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan, marker


@pytest.mark.parametrize("name", ["kpi_matrix", "sales_kpi_matrix"])
def test_kpis_of_all_periods_come_from_one_small_table(spark, sf0001, name):
    """Beyond the table of daily figures, nothing is scanned and little is shuffled."""
    spark.catalog.clearCache()
    df = job(name)(spark, sf0001)
    own = df._jdf.queryExecution().sparkPlan().toString().split("\n")
    kept, depth = [], None
    for line in own:  # leave out what lies below each cached table
        indent = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and indent > depth:
            continue
        depth = indent if "InMemoryRelation" in line else None
        kept.append(line)
    assert not any("FileScan" in line for line in kept)
    assert df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0].count("Exchange") <= 6
