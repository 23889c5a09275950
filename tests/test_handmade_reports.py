"""Reports over the hand-made network, against results worked out by hand."""

from decimal import Decimal as D

import datetime as dt
import pytest

from storeledger.plans import expenses, products, sales
from tests.handmade import END, START, TAX_A, TAX_B, handmade_tables

NBSP = "\u00a0"


@pytest.fixture(scope="module")
def t(spark):
    return handmade_tables(spark)


def test_sales_summary_branch_a(t):
    rows = sales.sales_summary(t, TAX_A, START, END).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["TEXTO_FILIAL"] == "Loja A"
    assert r["DATA_DATAINICIAL"] == dt.date(2024, 1, 1)
    assert r["DATA_DATAFINAL"] == dt.date(2024, 2, 1)
    assert r["VALOR_TOTALVENDAS"] == D("430.04")
    assert r["VALOR_TRANSFERENCIA"] == D("210.00")
    assert r["TEXTO_QUANTTRANSFERENCIA"] == 2
    assert r["TEXTO_QUANTIDADEVENDAS"] == 3
    assert r["VALOR_VENDASFILIAL"] == D("220.04")
    assert r["VALOR_TICKETMEDIO"] == D("73.35")
    assert r["VALOR_VENDADINHEIRO"] == D("120.00")
    assert r["VALOR_VENDACHEQUE"] == D("54.00")
    assert r["VALOR_VENDARECEBER"] == D("210.00")
    assert r["VALOR_VENDATEF"] == D("35.00")
    assert r["VALOR_VENDAPOS"] == D("10.01")
    assert r["VALOR_CREDITOAPROVEITADO"] == D("18.00")


def test_sales_summary_branch_b_zero_divisor(t):
    r = sales.sales_summary(t, TAX_B, START, END).collect()[0].asDict()
    assert r["VALOR_TOTALVENDAS"] == D("70.00")
    assert r["VALOR_TRANSFERENCIA"] == D("70.00")
    assert r["TEXTO_QUANTTRANSFERENCIA"] == 1
    assert r["TEXTO_QUANTIDADEVENDAS"] == 0
    assert r["VALOR_VENDASFILIAL"] == D("0.00")
    assert r["VALOR_TICKETMEDIO"] is None
    assert r["DATA_DATAINICIAL"] == r["DATA_DATAFINAL"] == dt.date(2024, 1, 15)


def test_padded_tax_id_and_unknown_tax_id(t):
    assert sales.sales_summary(t, TAX_A + "  ", START, END).count() == 1
    assert sales.sales_summary(t, "99999999999999", START, END).count() == 0
    assert sales.sales_summary(t, TAX_A, END, START).count() == 0


def test_all_branches_equals_single_calls(t):
    every = sales.sales_summary_all_branches(t, START, END)
    for tax in (TAX_A, TAX_B):
        single = sales.sales_summary(t, tax, START, END).collect()
        filtered = every.where(every.cgc == tax).drop("cgc").collect()
        assert single == filtered


def test_payment_mix_order_and_text(t):
    summary = sales.sales_summary(t, TAX_A, START, END)
    rows = sales.payment_mix(summary).orderBy("ordem").collect()
    assert [(r.metodo, r.valor) for r in rows] == [
        ("Dinheiro", D("120.00")),
        ("TEF", D("35.00")),
        ("POS", D("10.01")),
        ("Cheque", D("54.00")),
        ("A Receber", D("210.00")),
        ("Crédito", D("18.00")),
    ]
    assert rows[0].texto == "R$" + NBSP + "120,00"


def test_kpi_table(t):
    summary = sales.sales_summary(t, TAX_A, START, END)
    rows = sales.kpi_table(summary).orderBy("ordem").collect()
    assert [r.metrica for r in rows][:3] == ["Vendas Totais", "Ticket Médio", "Qtd. Vendas"]
    assert rows[2].texto == "3"
    assert rows[0].texto == "R$" + NBSP + "430,04"


def test_sales_by_group(t):
    rows = products.sales_by_group(t, TAX_A, START, END).collect()
    got = sorted((r.TEXTO_GRUPO, r.QUANTIDADE_GRUPO, r.VALOR_GRUPO) for r in rows)
    assert got == sorted(
        [
            ("Carnes", D("12.51"), D("290.01")),
            ("SEM GRUPO", D("7.01"), D("80.00")),
            ("Total", D("2.00"), D("50.01")),
            ("Total", D("21.51"), D("420.01")),
        ]
    )
    assert {(r.DATA_DATAINICIAL, r.DATA_DATAFINAL) for r in rows} == {(START, END)}


def test_group_ranking_drops_every_total(t):
    ranked = products.group_ranking(products.sales_by_group(t, TAX_A, START, END)).orderBy("RANK").collect()
    assert [r.TEXTO_GRUPO for r in ranked] == ["Carnes", "SEM GRUPO"]
    assert ranked[0].kg_text == "12.51 Kg"


def test_top_products(t):
    rows = products.top_products(t, TAX_A, START, END).orderBy("RANK").collect()
    assert [(r.TEXTO_PRODUTO, r.QUANTIDADE_VENDIDA, r.VALOR_VENDA) for r in rows] == [
        ("2 - Carvao", D("4.01"), D("40.00")),
        (None, D("3.00"), D("40.00")),
        ("3 - Sal", D("2.00"), D("50.01")),
        ("1 - Picanha", D("1.01"), D("60.01")),
    ]


def test_top_products_by_value_two_stage(t):
    rows = products.top_products_by_value(t, TAX_A, START, END, pool=3, k=2).orderBy("RANK").collect()
    assert [r.TEXTO_PRODUTO for r in rows] == ["3 - Sal", "2 - Carvao"]


def test_expenses_by_account(t):
    rows = expenses.expenses_by_account(t, TAX_A, START, END).collect()
    assert sorted((r.CONTACX, r.TOTAL) for r in rows if r.TOTAL is not None) == [
        ("0201001", D("1234.5")),
        ("0201002", D("2.125")),
        ("0205004", D("7")),
    ]
    assert [r.CONTACX for r in rows if r.TOTAL is None] == ["0201003"]


def test_bank_arm_blank_tax_id(t):
    rows = expenses.expenses_by_account(t, "", START, END).collect()
    assert [(r.FILIAL, r.CONTACX, r.TOTAL) for r in rows] == [("Loja C", "0201001", D("8"))]


def test_arms_add_up(t):
    total = {r.CONTACX: r.TOTAL for r in expenses.expenses_by_account(t, TAX_A, START, END).collect()}
    parts = {}
    for arm in (expenses.cash_expenses, expenses.card_fees, expenses.bank_expenses):
        for r in arm(t, TAX_A, START, END).collect():
            if r.TOTAL is not None:
                parts[r.CONTACX] = parts.get(r.CONTACX, 0) + r.TOTAL
    assert {k: v for k, v in total.items() if v is not None} == parts


def test_top_expenses_and_statement(t):
    by_account = expenses.expenses_by_account(t, TAX_A, START, END)
    top = expenses.top_expenses(by_account, k=2).orderBy("RANK").collect()
    assert [r.label for r in top] == ["Aluguel (0201001)", "Transferencia (0205004)"]
    statement = expenses.expense_statement(by_account).orderBy("RANK").collect()
    assert [r.Valor for r in statement] == ["R$" + NBSP + "1.234,50", "R$" + NBSP + "7,00", "R$" + NBSP + "2,12", None]
