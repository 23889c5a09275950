"""Product pairs and published tables on small made-up orders."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from storeledger.compare import multiset
from storeledger.plans import baskets, expenses, products, publish, sales
from storeledger.sources.schemas import SCHEMAS
from storeledger.sources.tables import Tables, load_tables

DAY = dt.date(2024, 1, 1)


def shop(spark, orders):
    """Tables of one branch that sold the given lists of products."""
    headers = [(1, "55", i, 9, 1, DAY, DAY, "S", None, None, None) for i in range(len(orders))]
    lines = [(1, "55 " if i % 2 else "55", i, 9, code, None, None) for i, order in enumerate(orders) for code in order]
    frames = {
        "filiais": [(1, "Centro", "77 ")],
        "cdoperc": [(1, "S", "N", "0", "venda")],
        "produto": [(code, "x", None, "S" if code else "N") for code in range(3000)],
        "pedidoc": headers + headers[:3],
        "pedidoi": lines + lines[:3],
    }
    return Tables(spark, frames={name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})


def test_pairs_equal_counting_every_pair(spark):
    rng = random.Random(4)
    orders = [[rng.randrange(12) for _ in range(rng.randrange(1, 7))] for _ in range(60)]
    found = baskets.products_bought_together(shop(spark, orders), DAY, DAY, 3).collect()
    sets = [set(order) - {0} for order in orders]
    alone = Counter(code for order in sets for code in order)
    pairs = Counter(pair for order in sets for pair in combinations(sorted(order), 2))
    many = sum(map(bool, sets))
    assert {tuple(row)[:7] for row in found} == {
        ("77", a, b, n, alone[a], alone[b], many) for (a, b), n in pairs.items() if n >= 3
    }
    assert all(abs(row.lift - row.juntos * many / (row.pedidos_a * row.pedidos_b)) < 1e-12 for row in found)


def test_a_very_long_order_is_shared_out(spark):
    rows = spark.createDataFrame([("77", list(range(0, 2000, 2))), ("77", [1, 3])], "cgc string, products array<long>")
    pairs = baskets.product_pairs(rows, block=50).withColumn("task", F.spark_partition_id()).collect()
    assert len(pairs) == len({tuple(row)[:3] for row in pairs}) == 1000 * 999 // 2 + 1
    assert max(Counter(row.task for row in pairs).values()) < len(pairs) / 2


def test_published_rows_give_the_same_reports(spark, data_dir, scratch):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    counts = publish.publish_reportable_tables(t, scratch).collect()
    published = publish.published_tables(t, scratch)
    for name in publish.FACTS:
        assert sum(row.linhas for row in counts if row.tabela == name) == t[name].count()
        kept = sum(row.linhas for row in counts if row.tabela == name and row.motivo == "ok")
        assert published[name].columns == t[name].columns and published[name].count() == kept
    assert {row.motivo for row in counts} > {"ok", "produto", "operacao", "conta"}
    period = (dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    for report in (
        sales.sales_summary_all_branches,
        products.sales_by_group_all_branches,
        products.top_products_per_branch,
        expenses.expenses_all_branches,
    ):
        assert multiset(report(published, *period).collect()) == multiset(report(t, *period).collect())
