"""Settings chosen from runs, and sums over a hierarchy, against plain restatements on made-up rows."""

import random
from collections import defaultdict
from itertools import combinations
from math import exp, log

import pytest
from pyspark.sql import functions as F

from benchlake.functions.settings import KERNEL_COLUMNS
from benchlake.plans import tuning
from benchlake.plans.retail import statements

GROUP = ("vm_id", "disk_id", "workload_id", "workload_size")
OTHERS = [c for c in KERNEL_COLUMNS if c != "kernel_io_scheduler"]


def mean(values):
    values = list(values)
    return sum(values) / len(values)


@pytest.fixture(scope="module")
def runs():
    random.seed(9)
    rows = []
    for _ in range(300):
        row = {"vm_id": random.choice((1, 1, 2, 3)), "disk_id": random.choice((1, 2, None)), "workload_id": random.choice((1, 2)),
               "workload_size": "small", "settings": random.choice((1, 2, 3, None)),
               "kernel_io_scheduler": random.choice(("none", "bfq", "mq-deadline"))}
        row |= {c: random.choice((None, 1, 2)) for c in OTHERS}
        rows.append(row | {"total_iops": 0.0 if row["vm_id"] == 3 else random.choice((0.0, 100.0, 200.0, 350.0))})
    return rows


@pytest.fixture(scope="module")
def frame(spark, runs):
    kinds = {"workload_size": "string", "kernel_io_scheduler": "string", "total_iops": "double", "vm_id": "long", "disk_id": "long"}
    names = [*GROUP, "settings", *KERNEL_COLUMNS, "total_iops"]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in runs], ", ".join(f"{n} {kinds.get(n, 'int')}" for n in names))


@pytest.fixture(scope="module")
def scores(runs):
    groups = defaultdict(list)
    for r in runs:
        groups[tuple(r[g] for g in GROUP)].append(r["total_iops"])
    return [r | {"score": r["total_iops"] / m} for r in runs if (m := mean(groups[tuple(r[g] for g in GROUP)]))]


def test_interactions(frame, scores):
    def text(value):
        return None if value is None else str(value)

    want = {}
    for a, b in combinations(sorted(KERNEL_COLUMNS), 2):
        for x, y in {(r[a], r[b]) for r in scores}:
            own = [r["score"] for r in scores if (r[a], r[b]) == (x, y)]
            expected = mean(r["score"] for r in scores if r[a] == x) + mean(r["score"] for r in scores if r[b] == y) - 1
            want[a, text(x), b, text(y)] = (len(own), pytest.approx(mean(own)), pytest.approx(expected))
    got = {tuple(r[:4]): tuple(r[4:]) for r in tuning.interactions(tuning.scored(frame)).collect()}
    assert got == want


def test_drafted_sheet(spark, frame, scores):
    machines = spark.createDataFrame([(1, "a", 2), (2, "b", 4), (5, "new", 8), (6, "twice", 1), (7, "twice", 1)], "vm_id long, instance_type string, ncpu int")
    disks = spark.createDataFrame([(1, 10), (4, 20)], "disk_id long, size_gb int")

    def best(rows, column):
        values = {r[column] for r in rows}
        own = {v: [r["score"] for r in rows if r[column] == v] for v in values}
        return min(values, key=lambda v: (-round(mean(own[v]), 6), -len(own[v]), v is None, v or 0))

    want = {}
    for vm, name in ((1, "a"), (2, "b"), (5, "new")):
        for disk, size in ((1, 10), (4, 20)):
            kinds = {"pair": [r for r in scores if (r["vm_id"], r["disk_id"]) == (vm, disk)], "machine": [r for r in scores if r["vm_id"] == vm],
                     "disk": [r for r in scores if r["disk_id"] == disk], "all": scores}
            evidence = next(k for k, rows in kinds.items() if rows)
            scheduler = best(kinds[evidence], "kernel_io_scheduler")
            rows = [r for r in kinds[evidence] if r["kernel_io_scheduler"] == scheduler]
            want[f"{name}_{size}"] = (evidence, len(rows), pytest.approx(mean(r["score"] for r in rows)), scheduler, *(best(rows, c) for c in OTHERS))
    got = tuning.draft_sheet(tuning.scored(frame), machines, disks).collect()
    assert {r.vm_disk: (r.evidence, r.runs, r.score, r.disk_kernel_io_scheduler, *(r["disk_" + c] for c in OTHERS)) for r in got} == want
    assert {v[0] for v in want.values()} == {"pair", "machine", "disk", "all"}


def test_formulas_head_to_head(frame, runs):
    results = defaultdict(list)
    for r in runs:
        if r["settings"]:
            results[tuple(r[g] for g in GROUP), r["settings"]].append(r["total_iops"])
    results = {k: round(mean(v), 6) for k, v in results.items()}
    want = {}
    for a in (1, 2, 3):
        for b in {1, 2, 3} - {a}:
            pairs = [(v, results[case, b]) for (case, f), v in results.items() if f == a and (case, b) in results]
            logs = [log(x / y) for x, y in pairs if x and y]
            want[a, b] = (len(pairs), sum(x > y for x, y in pairs), sum(x < y for x, y in pairs), pytest.approx(exp(mean(logs))))
    assert {tuple(r[:2]): tuple(r[2:]) for r in tuning.compare_formulas(frame).collect()} == want


def test_top_of_the_sales_hierarchy(spark):
    random.seed(10)
    items = [(i, random.choice(("x", "y", None)), random.choice(("c", None)), f"b{i % 3}", f"i{i}") for i in range(12)]
    sales = [(random.choice((1, 2, 3, 99)), random.randrange(13), random.choice((1, 2, None)), random.choice((None, 1, 5)), random.choice((None, 2, 7))) for _ in range(300)]
    tables = {
        "store_sales": spark.createDataFrame(sales, "ss_sold_date_sk long, ss_item_sk long, ss_store_sk long, ss_quantity long, ss_sales_price int")
        .withColumn("ss_sales_price", F.col("ss_sales_price").cast("decimal(12,2)")),
        "date_dim": spark.createDataFrame([(1, 2000, 1), (2, 2000, 2), (3, 2001, 1)], "d_date_sk long, d_year int, d_moy int"),
        "item": spark.createDataFrame(items, "i_item_sk long, i_category string, i_class string, i_brand string, i_item_id string"),
        "store": spark.createDataFrame([(1, "s1"), (2, None)], "s_store_sk long, s_store_id string"),
    }
    days, stores = {1: (2000, 1), 2: (2000, 2), 3: (2001, 1)}, {1: "s1", 2: None}
    sums = defaultdict(int)
    for day, item, store, quantity, price in sales:
        if day in days and item < 12 and store in stores:
            path = (*items[item][1:], *days[day], stores[store])
            for level in range(1, 8):
                sums[level, *path[:level], *[None] * (7 - level)] += (quantity or 0) * (price or 0)
    ranks = {k: 1 + sum(o[1] == k[1] and w > v for o, w in sums.items()) for k, v in sums.items()}
    want = {k: (v, ranks[k]) for k, v in sums.items() if ranks[k] <= 9}
    assert {tuple(r[:8]): (int(r.sales), r.sales_rank) for r in statements.top_hierarchy(tables, k=9).collect()} == want


def test_products_in_decline(spark, tmp_path):
    tables = {
        "date_dim": [(1, 2000), (2, 2001), (3, 1999)],
        "item": [(1, 1, None, 1, 1), (2, 2, 1, 1, 1), (3, 1, None, 1, 1)],
        # Product of items 1 and 3: 10 + 10 before, 20 less 2 returned now, which is no decline; item 2: 10 before, 8 now.
        "store_sales": [(1, 1, 1, 10, 5), (1, 2, 3, 10, 5), (2, 3, 1, 20, 5), (1, 4, 2, 10, 5), (2, 5, 2, None, None), (3, 6, 2, 99, 5)],
        "store_returns": [(3, 1, 1, 1), (3, 1, 1, 1), (3, 2, 50, 50)],
    }
    kinds = {"date_dim": "d_date_sk long, d_year int", "item": "i_item_sk long, i_brand_id long, i_class_id long, i_category_id long, i_manufact_id long",
             "store_sales": "ss_sold_date_sk long, ss_ticket_number long, ss_item_sk long, ss_quantity long, ss_ext_sales_price int",
             "store_returns": "sr_ticket_number long, sr_item_sk long, sr_return_quantity long, sr_return_amt int"}
    for p, t in (("cs", "catalog_sales"), ("ws", "web_sales")):
        tables[t] = [(2, 9, 2, 8, 1)] if p == "ws" else []
        kinds[t] = f"{p}_sold_date_sk long, {p}_order_number long, {p}_item_sk long, {p}_quantity long, {p}_ext_sales_price int"
        tables[t.replace("sales", "returns")] = []
        r = p[0] + "r"
        kinds[t.replace("sales", "returns")] = f"{r}_order_number long, {r}_item_sk long, {r}_return_quantity long, {r}_return_amt int"
    for name, rows in tables.items():
        spark.createDataFrame(rows, kinds[name]).write.parquet(f"{tmp_path}/{name}")
    text = statements.Path(statements.__file__).with_name("sql").joinpath("product_sales_decline.sql").read_text()
    got = statements.Warehouse(spark, str(tmp_path), tuple(tables)).run(text)
    assert [tuple(map(lambda v: v if v is None else int(v), r)) for r in got.collect()] == [(2, 1, 1, 1, 10, 8, 5, 1)]
