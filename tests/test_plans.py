"""Plan shape of the core jobs, and the rerun law of the full refresh."""

import uuid

import pytest

from orderflow.operators import marts
from orderflow.plans import analytics, layers
from orderflow.plans.store import TableStore


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda spark, src: layers.fact(spark, src),
    lambda spark, src: marts.sales_by_country(layers.standardized(spark, src)),
    lambda spark, src: marts.category_performance(layers.standardized(spark, src)),
    lambda spark, src: marts.monthly_sales_trend(layers.standardized(spark, src)),
    lambda spark, src: marts.sales_vs_target(layers.standardized(spark, src), layers.target_months(spark, src)),
    lambda spark, src: marts.top_products_by_revenue(layers.standardized(spark, src)),
    lambda spark, src: analytics.customer_rfm_scores(spark, src),
    lambda spark, src: analytics.product_sales_pareto(spark, src),
])
def test_core_plans_stay_in_the_jvm_and_partition_windows(spark, sf0001, build):
    plan = _physical(build(spark, sf0001))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan
    for line in plan.splitlines():
        if line.strip().lstrip("+-: ").startswith("Window ["):
            # A window spec prints its partition keys after the function list; none may be empty.
            assert "], []," not in line and not line.rstrip().endswith("[]")


def test_filters_and_columns_reach_the_scans(spark, sf0001):
    std = layers.standardized(spark, sf0001)
    plan = _physical(marts.sales_vs_target(std, layers.target_months(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    usa_scan = [line for line in plan.splitlines() if "usa_orders" in line and "ReadSchema" in line]
    assert all("row_id" not in line and "ship_mode" not in line for line in usa_scan)


def test_full_refresh_rerun_changes_only_stamps(spark, sf0001):
    store = TableStore(spark, prefix=f"rerun{uuid.uuid4().hex[:6]}_")
    layers.full_refresh(spark, sf0001, store)
    first = {(layer, name): store.read(layer, name).drop("INSERT_DTS").collect()
             for layer, name in layers.ALL_TABLES}
    counts = layers.full_refresh(spark, sf0001, store).collect()
    assert len(counts) == 16
    for (layer, name), rows in first.items():
        again = store.read(layer, name).drop("INSERT_DTS").collect()
        assert sorted(map(repr, again)) == sorted(map(repr, rows)), (layer, name)


def test_curated_refresh_equals_marts_over_lines(spark, sf0001):
    from orderflow.plans import sales
    store = TableStore(spark, prefix=f"grain{uuid.uuid4().hex[:6]}_")
    layers.full_refresh(spark, sf0001, store)
    for name in layers.MART_TABLES:
        stored = store.read("curated", name).drop("INSERT_DTS")
        direct = getattr(sales, name)(spark, sf0001).drop("INSERT_DTS")
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0, name


def test_stopped_refresh_keeps_tables_readable_and_rerun_completes(spark, sf0001):
    store = TableStore(spark, prefix=f"stop{uuid.uuid4().hex[:6]}_")
    clean = {(r["LAYER"], r["TABLE_NAME"]): r["ROW_COUNT"]
             for r in layers.full_refresh(spark, sf0001, store).collect()}
    with pytest.raises(layers.RefreshStopped):
        layers.full_refresh(spark, sf0001, store, stop_after="raw")
    for layer, name in layers.ALL_TABLES:
        assert store.read(layer, name).count() == clean[(layer, name)]
    again = {(r["LAYER"], r["TABLE_NAME"]): r["ROW_COUNT"]
             for r in layers.full_refresh(spark, sf0001, store).collect()}
    assert again == clean
