"""Return chains with rows worked out by hand."""

import datetime as dt

from storeledger.plans.returns import return_chain_root
from storeledger.sources.schemas import SCHEMAS
from storeledger.sources.tables import Tables


def test_chains_of_three_steps_a_missing_order_and_another_customer(spark):
    day = dt.date(2024, 1, 1)
    links = [
        (1, 7, None), (2, 7, 1), (3, 7, 2), (4, 7, 3),  # 4 returns 3 returns 2 returns 1
        (5, 7, 99), (6, 7, 5),  # 99 does not exist
        (8, 8, 1),  # order 1 belongs to another customer
    ]
    rows = [(1, "55 ", order, customer, 1, day, None, "S", None, parent, "55" if parent else None) for order, customer, parent in links]
    t = Tables(spark, frames={"pedidoc": spark.createDataFrame(rows + rows[:2], SCHEMAS["pedidoc"])})
    found = {row.codpedido: (row.root_codpedido, row.depth, row.dangling) for row in return_chain_root(t).collect()}
    assert found == {
        1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False),
        5: (5, 0, True), 6: (5, 1, True), 8: (8, 0, True),
    }
