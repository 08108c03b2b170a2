"""Backlog by day, customer periods and product records on made-up rows with odd values."""

import random
from collections import Counter
from datetime import date, timedelta

from orderflow.operators.periods import customer_history, open_orders_by_day
from orderflow.operators.products import product_master

DAY = date(2020, 2, 25)


def test_backlog_equals_brute_force(spark):
    random.seed(3)
    day = lambda: random.choice([None, *[DAY + timedelta(random.randrange(20)) for _ in range(6)]])
    orders = [(i, day()) for i in range(60)]
    lines = [(random.randrange(70), day()) for _ in range(130)]
    lines += lines[:9]
    rows = open_orders_by_day(spark.createDataFrame(orders, "o_orderkey long, o_orderdate date"),
                              spark.createDataFrame(lines, "l_orderkey long, l_shipdate date")).orderBy("DAY").collect()
    placed = {k: d for k, d in orders if d}
    ships = {k: [s for key, s in lines if key == k] for k in placed}
    is_open = lambda k, d: placed[k] <= d and any(s is None or s > d for s in ships[k])
    last = max([*placed.values(), *[s for k in placed for s in ships[k] if s]])
    days = [min(placed.values()) + timedelta(i) for i in range((last - min(placed.values())).days + 1)]
    assert [r.DAY for r in rows] == days
    for r in rows:
        now, before = ({k for k in placed if is_open(k, d)} for d in (r.DAY, r.DAY - timedelta(1)))
        assert (r.OPENED, r.CLOSED, r.OPEN_ORDERS) == (len(now - before), len(before - now), len(now))


def test_no_orders(spark):
    nothing = spark.createDataFrame([], "o_orderkey long, o_orderdate date"), spark.createDataFrame([], "l_orderkey long, l_shipdate date")
    assert open_orders_by_day(*nothing).count() == 0


def test_customer_periods_cover_all_order_days(spark):
    random.seed(5)
    rows = [(i, random.choice("ab"), DAY + timedelta(random.randrange(40)), random.choice(["s", None]), "r", "t", random.choice("xy"), None)
            for i in range(60)] + [(100, None, DAY, "s", "r", "t", "x", None), (101, "c", None, "s", "r", "t", "x", None)]
    found = customer_history(spark.createDataFrame(
        rows, "row_id long, customer_id string, order_date date, segment string, region string, state string, city string, postal_code string"))
    periods = sorted(map(tuple, found.collect()))
    for before, after in zip(periods, periods[1:]):
        assert before[0] != after[0] and before[2] is None or before[2] == after[1] - timedelta(1) and before[3:] != after[3:]
    latest = {(r[1], r[2]): r for r in sorted(rows, key=lambda r: r[0]) if r[1] and r[2]}
    for (customer, day), row in latest.items():
        assert [p[3:] for p in periods if p[0] == customer and p[1] <= day and (p[2] is None or day <= p[2])] == [row[3:]]


def test_master_records_with_ties(spark):
    random.seed(6)
    value = lambda: random.choice([None, "Pen", "pen", "Pén", "Ink "])
    rows = [(random.choice([None, "1", "2", "3", "4"]), value(), value(), value(), random.choice([None, DAY])) for _ in range(70)]
    rows.append(("5", None, None, None, None))
    found = product_master(spark.createDataFrame(
        rows, "PRODUCT_ID string, PRODUCT_NAME string, CATEGORY string, SUB_CATEGORY string, ORDER_DATE date")).collect()
    assert {r.PRODUCT_ID for r in found} == {r[0] for r in rows} - {None}
    for r in found:
        own = [row for row in rows if row[0] == r.PRODUCT_ID]
        best = [min(Counter(row[i] for row in own if row[i]).items(), key=lambda x: (-x[1], x[0]), default=(None,))[0] for i in (1, 2, 3)]
        assert [r.PRODUCT_NAME, r.CATEGORY, r.SUB_CATEGORY] == best
        assert r.OTHER_NAMES == sorted({row[1] for row in own} - {None, best[0]})
