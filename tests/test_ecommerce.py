import pytest

from metricforge.operators import ecommerce as ec
from metricforge.plans import ecommerce as jobs
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (jobs.monthly_revenue, ec.MONTHLY_REVENUE_SQL, True),
    (jobs.top_products, ec.TOP_PRODUCTS_SQL, True),
    (jobs.customer_ltv, ec.CUSTOMER_LTV_SQL, True),
    (jobs.stock_risk, ec.STOCK_RISK_SQL, True),
    (jobs.stock_risk_30d, ec.STOCK_RISK_30D_SQL, True),
    (jobs.customer_cohorts, ec.CUSTOMER_COHORTS_SQL, False),
    (jobs.order_gaps, ec.ORDER_GAPS_SQL, False),
    (jobs.rfm_scores, ec.RFM_SCORES_SQL, False),
    (jobs.payment_method_monthly, ec.PAYMENT_METHOD_MONTHLY_SQL, False),
    (jobs.payment_reconciliation, ec.PAYMENT_RECONCILIATION_SQL, False),
    (jobs.category_revenue_rollup, ec.CATEGORY_REVENUE_ROLLUP_SQL, False),
    (jobs.top_products_per_category, ec.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (jobs.basket_pairs, ec.BASKET_PAIRS_SQL, False),
    (jobs.refund_rate_monthly, ec.REFUND_RATE_MONTHLY_SQL, True),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, sf):
    d = odd_dir() if sf == "odd" else sf_dir(sf)
    assert_same(job(spark, d), d, sql, ordered)


def test_distinct_buyers_within_error(spark):
    d = sf_dir("0.01")
    got = {r["month"]: (r["buyers"], r["orders"]) for r in jobs.distinct_buyers_monthly_approx(spark, d).collect()}
    _, exact = duckdb_rows(d, """SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(DISTINCT customer_id),
                                 COUNT(*) FROM shop_orders WHERE status = 'COMPLETED' GROUP BY 1""")
    assert len(got) == len(exact)
    for month, buyers, orders in exact:
        est, n = got[month]
        assert n == orders
        assert abs(est - buyers) <= 0.05 * buyers


def test_quantiles_are_order_values_near_exact_rank(spark):
    d = sf_dir("0.01")
    got = {r["month"]: r for r in jobs.order_value_quantiles_approx(spark, d).collect()}
    _, rows = duckdb_rows(d, """WITH items AS (SELECT DISTINCT * FROM order_items)
        SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS m, CAST(SUM(quantity * unit_price) AS DOUBLE) v
        FROM shop_orders o JOIN items i USING (order_id) WHERE status = 'COMPLETED' GROUP BY o.order_id, 1""")
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert set(by_month) == set(got)
    import math
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[m]["orders"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[m][name]
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    d = sf_dir("0.01")
    got = {r["product_id"]: r["est_lines"] for r in jobs.top_products_approx(spark, d).collect()}
    _, rows = duckdb_rows(d, "SELECT product_id, COUNT(*) FROM order_items GROUP BY 1")
    total = sum(c for _, c in rows)
    for pid, c in rows:
        if c >= 0.01 * total:
            assert pid in got
        if c < 0.005 * total:
            assert pid not in got
        if pid in got:
            assert c <= got[pid] <= c + 0.001 * total
