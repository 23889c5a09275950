"""Monthly, compared and all-branch views over the hand-made network, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storeledger.plans import expenses, products, sales
from tests.handmade import END, START, TAX_A, TAX_B, TEXT, handmade_tables

DECEMBER, JANUARY, FEBRUARY = dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)
#: One sale of a year earlier, with its settlement.
LAST_YEAR = TEXT.replace("[pedidoi]", "1,55,20,10,1,2023-01-31,2023-01-31,S,20.04,,\n[pedidoi]").replace(
    "[creditos]", "1,55,20,10,2023-01-31,20.04,0,0,0,0,0,0\n[creditos]"
)


@pytest.fixture(scope="module")
def t(spark):
    return handmade_tables(spark, LAST_YEAR)


def rows(report, *columns):
    return sorted((tuple(row) for row in report.select(*columns).collect()), key=str)


def test_sales_by_month_and_beside_last_year(t):
    months = sales.monthly_sales_summary(t, "2023-01-01", END)
    assert rows(months, "cgc", "mes", "VALOR_TOTALVENDAS", "VALOR_VENDASFILIAL", "TEXTO_QUANTIDADEVENDAS") == [
        (TAX_A, dt.date(2023, 1, 1), D("20.04"), D("20.04"), 1),
        (TAX_A, JANUARY, D("430.04"), D("220.04"), 3),
        (TAX_B, JANUARY, D("70.00"), D("0.00"), 0),
    ]
    columns = ("cgc", "vendas", "qtd", "vendas_ant", "qtd_ant", "variacao")
    assert rows(sales.period_over_period_sales(t, START, END), *columns) == [
        (TAX_A, D("220.04"), 3, D("20.04"), 1, D("200.00")),
        (TAX_B, D("0.00"), 0, None, None, None),
    ]


def test_tenders_and_metrics_of_every_branch(t):
    summary = sales.sales_summary_all_branches(t, START, END)
    tenders = sales.payment_mix(summary, ids=("cgc", "TEXTO_FILIAL"), with_text=False)
    paid = rows(tenders.where("valor <> 0"), "cgc", "TEXTO_FILIAL", "ordem", "metodo", "valor")
    assert len(paid) == 7 and paid[-1] == (TAX_B, "Loja B", 5, "A Receber", D("70.00"))
    metrics = sales.kpi_table(summary, ids=("cgc", "TEXTO_FILIAL"))
    assert rows(metrics.where("ordem <= 3"), "cgc", "ordem", "metrica", "valor") == [
        (TAX_A, 1, "Vendas Totais", D("430.04")),
        (TAX_A, 2, "Ticket Médio", D("73.35")),
        (TAX_A, 3, "Qtd. Vendas", D("3.00")),
        (TAX_B, 1, "Vendas Totais", D("70.00")),
        (TAX_B, 2, "Ticket Médio", None),
        (TAX_B, 3, "Qtd. Vendas", D("0.00")),
    ]


def test_groups_by_month(t):
    found = products.group_sales_by_month(t, "2023-12-01", END)
    assert rows(found, "cgc", "mes", "TEXTO_GRUPO", "QUANTIDADE_GRUPO", "VALOR_GRUPO") == [
        (TAX_A, DECEMBER, "Carnes", D("1.00"), D("30.00")),
        (TAX_A, JANUARY, "Carnes", D("12.51"), D("290.01")),
        (TAX_A, JANUARY, "SEM GRUPO", D("7.01"), D("80.00")),
        (TAX_A, JANUARY, "Total", D("2.00"), D("50.01")),
    ]


def test_expenses_by_month_ranked_and_beside_sales(t):
    months = expenses.monthly_expenses(t, START, "2024-02-29").where("TOTAL IS NOT NULL")
    assert set(rows(months, "cgc", "mes", "CONTACX", "TOTAL")) == {
        ("", JANUARY, "0201001", D("8")),
        (TAX_A, JANUARY, "0201001", D("1234.5")),
        (TAX_A, JANUARY, "0201002", D("2.125")),
        (TAX_A, JANUARY, "0205004", D("7")),
        (TAX_A, FEBRUARY, "0201001", D("999")),
    }
    assert set(rows(expenses.top_expenses_per_branch(t, START, END, k=2), "cgc", "RANK", "label")) == {
        ("", 1, "Aluguel (0201001)"),
        (TAX_A, 1, "Aluguel (0201001)"),
        (TAX_A, 2, "Transferencia (0205004)"),
    }
    beside = expenses.sales_vs_expenses_by_branch(t, START, END)
    assert set(rows(beside, "cgc", "FILIAL", "vendas", "despesas", "resultado")) == {
        ("", "Loja C", None, D("8"), None),
        (TAX_A, "Loja A", D("220.04"), D("1243.625"), D("-1023.585")),
        (TAX_B, "Loja B", D("0.00"), None, None),
    }
