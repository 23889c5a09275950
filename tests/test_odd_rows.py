"""Reports over the odd tables (NULLs, repeated rows and keys, padded and lower-case codes)
and over hand-made edge cases: credit fan-out, shared tax IDs and names, padded codes."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from storeledger import jobs
from storeledger.compare import differences
from storeledger.plans import expenses, products, sales
from storeledger.reference_sql import reference_sql
from tests.handmade import handmade_tables

SQL = reference_sql()
# Queries whose jobs only read (the storing ones are covered on the scale tables).
READ_ONLY = sorted(
    name
    for name in SQL
    if name
    not in {"daily_sales_summary", "daily_summary_backfill", "cached_report_lookup", "load_business_tables"}
    and not name.startswith("streaming_")
)


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale tables")
    return path


@pytest.mark.parametrize("name", READ_ONLY)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert differences(getattr(jobs, name)(spark, odd), SQL[name], odd) == []


# Made up for the test: branches 1 and 4 share a tax ID, 1 and 5 share a name under
# different tax IDs; codes and flags carry trailing spaces; one document is credited
# under both 'OS' and '65' and in two branches.
EDGES = """
[filiais]
1,Loja A,00000000000001
4,Loja D,00000000000001
5,Loja A,00000000000005
[cdoperc]
1,S ,N,0,sale
2,N,S,0,return
[pedidoc]
1,65,1,10,1,2024-01-05,2024-01-05,S ,100,,
4,55,2,11,1,2024-01-06,2024-01-06,S,50,,
5,55,3,12,1,2024-01-07,2024-01-07,S,30,,
1,55,4,13,2,2024-01-08,2024-01-08,S,0.05,,
[pedidoi]
1,65 ,1,10,1,1,100
4,55,2,11,2,2,50
5,55,3,12,1,3,30
[encefat]
1,65 ,1,10,2024-01-05,100,0,0,0,0,0,0
4,55,2,11,2024-01-06,0,0,0,0,50,0,0
5,55,3,12,2024-01-07,0,0,0,0,0,30,0
1,55,4,13,2024-01-08,0,0,0,0,0,0,0.05
[creditos]
1,10,1,OS,2024-01-05,M,1
1,10,1,65,2024-01-05,M ,2
2,10,1,65,2024-01-05,M,4
1,10,1,65,2024-01-05,m,999
[produto]
1,Arroz,1,S
2,Feijao,1,S
[gruprod]
1,Graos
[pcontas]
0201001,Aluguel,D,S
[movimen]
1,0201001 ,2024-01-05,S ,10,
[cartcon]
1,0201001,card
[docurec]
1,1,2024-01-05,100,1
[moviban]
5,0201001,2024-01-05,S,3,
"""


@pytest.fixture(scope="module")
def edges(spark):
    return handmade_tables(spark, EDGES)


def test_shared_tax_id_sums_branches_by_name_and_credit_fans_out(edges):
    rows = {r.TEXTO_FILIAL: r for r in sales.sales_summary(edges, "00000000000001", "2024-01-01", "2024-01-31").collect()}
    assert set(rows) == {"Loja A", "Loja D"}
    a = rows["Loja A"]
    # Order 1 settles once but matches three credit groups ('OS', '65' in branch 1, '65' in
    # branch 2), so it counts three times; the return (order 4) counts once, negated.
    assert a.VALOR_TOTALVENDAS == D("299.95")
    assert a.TEXTO_QUANTIDADEVENDAS == 2
    assert a.VALOR_CREDITOAPROVEITADO == D("7.00")
    assert a.VALOR_VENDADINHEIRO == D("300.00")
    assert a.VALOR_TICKETMEDIO == D("149.98")
    assert rows["Loja D"].VALOR_VENDARECEBER == D("50.00")


def test_same_name_under_two_tax_ids_stays_apart(edges):
    every = sales.sales_summary_all_branches(edges, "2024-01-01", "2024-01-31").collect()
    assert sorted((r.cgc, r.TEXTO_FILIAL) for r in every) == [
        ("00000000000001", "Loja A"),
        ("00000000000001", "Loja D"),
        ("00000000000005", "Loja A"),
    ]


def test_padded_codes_match_in_lines_and_ledgers(edges):
    groups = products.sales_by_group(edges, "00000000000001", "2024-01-01", "2024-01-31").collect()
    totals = {(r.TEXTO_FILIAL, r.TEXTO_GRUPO): r.VALOR_GRUPO for r in groups}
    assert totals[("Loja A", "Graos")] == D("100.00")
    assert totals[("Loja D", "Total")] == D("50.00")
    top = products.top_products(edges, "00000000000001", "2024-01-01", "2024-01-31").collect()
    assert [r.codprod for r in top] == [2, 1]
    costs = expenses.expenses_by_account(edges, "00000000000001", "2024-01-01", "2024-01-31").collect()
    assert [(r.FILIAL, r.CONTACX, r.TOTAL) for r in costs] == [("Loja A", "0201001", D("11"))]


def test_daily_rows_carry_the_invoice_day(edges):
    daily = sales.daily_sales_summary(edges, "2024-01-01", "2024-01-31").collect()
    assert {(r.cgc, r.dia) for r in daily} == {
        ("00000000000001", dt.date(2024, 1, 5)),
        ("00000000000001", dt.date(2024, 1, 6)),
        ("00000000000001", dt.date(2024, 1, 8)),
        ("00000000000005", dt.date(2024, 1, 7)),
    }
