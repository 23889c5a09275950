"""Returning customers on made-up orders, worked out by hand."""

import datetime as dt
from decimal import Decimal

from storeledger.plans.cohorts import customer_retention_cohorts
from storeledger.sources.schemas import SCHEMAS
from storeledger.sources.tables import Tables


def test_customers_who_return(spark):
    def order(branch, customer, month, total, operation=1, flag="S"):
        return (branch, "65", 1, customer, operation, dt.date(2024, month, 15), None, flag, total and Decimal(total), None, None)

    frames = {
        # Branches 1 and 2 share a tax ID, branch 3 has another, branch 4 none.
        "filiais": [(1, "a", "77"), (2, "b", "77 "), (3, "c", "88"), (4, "d", None)],
        "cdoperc": [(1, "S", "N", "0", "sale"), (2, "S", "S", "0", "return"), (3, "S", "N", "1", "transfer")],
        "pedidoc": [
            order(1, 9, 1, "10"),
            order(2, 9, 3, "5.005"),  # the same customer, two months later in the other branch
            order(2, 9, 3, "1"),
            order(1, 8, 1, None),
            order(1, 8, 2, "4", operation=2),  # returns, transfers and open orders do not count
            order(1, 8, 2, "4", operation=3),
            order(1, 8, 2, "4", flag="N"),
            order(3, 9, 3, "7"),  # a customer of another tax ID
            order(4, 9, 1, "7"),
        ],
    }
    tables = Tables(spark, frames={name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, customer_retention_cohorts(tables).collect())) == [
        ("77", january, 0, 2, 1.0, Decimal("10.00")),
        ("77", january, 2, 1, 0.5, Decimal("6.01")),
        ("88", march, 0, 1, 1.0, Decimal("7.00")),
    ]
