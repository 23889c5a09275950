"""Order payments, repeated expenses, product classes and company changes on small made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from storeledger.plans import payments, product_classes, registry, repeated_entries
from storeledger.sources.schemas import SCHEMAS
from storeledger.sources.tables import Tables

DAY = dt.date(2024, 1, 1)


def tables(spark, **rows):
    return Tables(spark, frames={name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows})


def test_payments_and_credits_count_once_for_each_order(spark):
    def header(number, total, flag="S"):
        return (1, "65 ", number, 9, 1, DAY, DAY, flag, total, None, None)

    def settlement(number, cash, change=None, day=DAY):
        return (1, "65", number, 9, day, cash, change, None, None, None, None, None)

    def credit(number, amount, kind="OS", branch=2, day=DAY, applied="M"):
        return (branch, 9, number, kind, day, applied, amount)

    money = Decimal
    found = payments.reconcile_order_payments(
        tables(
            spark,
            cdoperc=[(1, "S", "N", "0", "venda")],
            # 1 is paid in full, 2 has a repeated header, 3 no settlement, 4 is not invoiced.
            pedidoc=[header(1, money(10)), header(2, money(10)), header(2, money(30)), header(3, None), header(3, money(5)), header(4, money(7), "N")],
            encefat=[settlement(1, money(8), money(3)), settlement(2, money(4)), settlement(2, money(4)), settlement(2, None, day=DAY + dt.timedelta(1))],
            # Both settlements of order 2 are of the credit's date; the last three do not apply.
            creditos=[
                credit(1, money(5)),
                credit(2, money(6)),
                credit(2, money("0.005"), "65", 1, DAY + dt.timedelta(1)),
                credit(2, money(9), "55"),
                credit(2, money(9), day=DAY + dt.timedelta(2)),
                credit(2, money(9), applied="m"),
            ],
        )
    )
    assert sorted(tuple(map(str, row[1:])) for row in found.collect()) == [
        ("65", "2", "9", "30.00", "8.00", "6.01", "-15.99"),
        ("65", "3", "9", "5.00", "0.00", "0.00", "-5.00"),
    ]


def test_repeated_expenses_equal_a_walk_through_the_dates(spark):
    rng = random.Random(2)
    cash, bank, entries = [], [], defaultdict(list)
    for _ in range(300):
        account, amount, day = rng.choice(["02", "03", "0205004"]), Decimal(rng.randrange(-1, 4)), DAY + dt.timedelta(rng.randrange(90))
        flag, ledger = rng.choice("SSSN"), rng.choice([cash, bank])
        ledger.append((1, account + " ", day, flag + " ", amount, None))
        if flag == "S" and amount > 0 and account != "03" and (ledger is cash or account != "0205004"):
            entries[account, amount].append((day, ledger is cash))
    expected = set()
    for (account, amount), dated in entries.items():
        dated.sort()
        run = dated[:1]
        for entry in [*dated[1:], (dt.date.max, True)]:
            if (entry[0] - run[-1][0]).days > 3:
                if len(run) > 1:
                    from_cash = sum(is_cash for _, is_cash in run)
                    expected.add((1, account, amount, run[0][0], run[-1][0], from_cash, len(run) - from_cash, amount * (len(run) - 1)))
                run = []
            run.append(entry)
    accounts = [("02", "rent", "D", "S"), ("02 ", "rent again", "D ", "S"), ("03", "hidden", "D", "N"), ("0205004", "transfer", "D", "S")]
    found = repeated_entries.repeated_expense_entries(tables(spark, movimen=cash, moviban=bank, pcontas=accounts)).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_classes_equal_adding_up_in_order(spark):
    rng = random.Random(5)
    rows = [(tax_id, i, rng.choice([None, Decimal(rng.randrange(-5, 60))])) for tax_id in "abc" for i in range(200)]
    rows += [("exact", 1, Decimal(80)), ("exact", 2, Decimal(15)), ("exact", 3, Decimal(5)), ("none", 1, Decimal(-1)), ("none", 2, None)]
    found = product_classes.classed_by_value(spark.createDataFrame(rows, "cgc string, codprod long, valor decimal(38,2)"))
    found = {(row.cgc, row.codprod): (row.posicao, row.classe, row.acumulado) for row in found.collect()}
    assert len(found) == len(rows)
    for tax_id in {row[0] for row in rows}:
        own = sorted((row for row in rows if row[0] == tax_id), key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
        total, before = sum(max(row[2] or 0, 0) for row in own), Fraction(0)
        for place, (_, product, value) in enumerate(own, 1):
            gain = max(value or 0, 0)
            name = "C" if not gain else "A" if before < Fraction(80, 100) else "B" if before < Fraction(95, 100) else "C"
            before += Fraction(gain) / Fraction(total) if total else 0
            got = found[tax_id, product]
            assert got[:2] == (place, name)
            assert (got[2] is None) if not total else abs(got[2] - before) < 1e-12


def test_companies_without_a_tax_id_are_added_and_never_changed(spark):
    fields = "nome string, cnpj string, urlapi string, config array<struct<chave:string,valor:string>>"
    companies = spark.createDataFrame([(0, "a", None, "x", None), (1, "b", "1", "x", []), (2, "c", "1", "x", None)], f"posicao long, {fields}")
    log = [(1, "alterar", "d", None, "y", None), (2, "excluir", "e", None, "y", None), (3, "incluir", "f", None, "y", None), (4, "alterar", "g", "1", "y", [("k", "v")])]
    found = registry.apply_company_changes(companies, spark.createDataFrame(log, f"id long, operacao string, {fields}")).orderBy("ordem")
    assert [(row.ordem, row.nome) for row in found.collect()] == [(1, "a"), (2, "g"), (3, "c"), (4, "f")]
