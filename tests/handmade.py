"""A small hand-made branch network whose report results were worked out by hand.

Every row is made up for the tests.  Period: 2024-01-01 to 2024-01-31; tax ID
``00000000000001`` has branch ``Loja A`` (code 1), ``00000000000002`` has ``Loja B``
(code 2) and ``Loja C`` (code 3) has no tax ID.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storeledger.sources.schemas import SCHEMAS
from storeledger.sources.tables import Tables

TAX_A = "00000000000001"
TAX_B = "00000000000002"
START = "2024-01-01"
END = "2024-01-31"

TEXT = """
[filiais]
1,Loja A,00000000000001
2,Loja B,00000000000002
3,Loja C,
[cdoperc]
1,S,N,0,sale
2,N,S,0,return
3,S,N,1,transfer
4,N,N,0,neither
5,S,S,1,returned transfer
6,S,,,null flags
[pedidoc]
1,55,1,10,1,2024-01-01,2024-01-01,S,100.005,,
1,65,2,11,1,2024-01-31,2024-01-31,S,50.005,,
1,55,3,10,2,2024-01-10,2024-01-10,S,20,1,55
1,55,4,12,3,2024-01-11,2024-01-11,S,200,,
1,55,5,10,1,2023-12-31,2024-01-02,S,30,,
1,55,6,10,1,2024-01-12,,N,999,,
1,55,7,10,4,2024-01-12,2024-01-12,S,999,,
1,55,8,13,6,2024-01-13,2024-01-13,S,40,,
1,55,9,12,5,2024-01-14,2024-01-14,S,10,4,55
1,55,10,14,1,2024-01-20,2024-01-20,S,25.01,,
2,55,1,10,3,2024-01-15,2024-01-15,S,70,,
[pedidoi]
1,55,1,10,1,1.005,60.005
1,55,1,10,2,4.005,40
1,65,2,11,3,2,50.005
1,55,3,10,1,0.5,20
1,55,4,12,4,10,200
1,55,5,10,1,1,30
1,55,6,10,1,9,999
1,55,7,10,1,9,999
1,55,8,13,5,3,40
1,55,9,12,4,1,10
1,55,10,14,99,1,25.01
[encefat]
1,55,1,10,2024-01-01,110,10,0,0,0,0,0
1,65,2,11,2024-02-01,0,0,0,0,0,35,0
1,55,3,10,2024-01-10,20,0,0,0,0,0,0
1,55,4,12,2024-01-11,0,0,0,0,200,0,0
1,55,5,10,2024-01-02,0,0,20,7,0,0,0
1,55,7,10,2024-01-12,999,0,0,0,0,0,0
1,55,9,12,2024-01-14,0,0,0,0,10,0,0
1,55,10,14,2024-01-20,15,,0,0,0,0,0
1,55,10,14,2024-01-21,0,0,0,0,0,0,10.01
2,55,1,10,2024-01-15,0,0,0,0,70,0,0
[creditos]
1,11,2,OS,2024-02-01,M,10
1,11,2,OS,2024-02-01,M,5
1,11,2,OS,2024-02-01,C,999
1,10,5,55,2024-01-02,M,1
2,10,5,55,2024-01-02,M,2
[produto]
1,Picanha,1,S
2,Carvao,,S
3,Sal,2,S
4,Antigo,1,N
5,,9,S
[gruprod]
1,Carnes
2,Total
[pcontas]
0201001,Aluguel,D,S
0201002,Taxa cartao,C,N
0201003,Estorno,D,S
0201004,Oculta,D,N
0205004,Transferencia,D,S
0101001,Receita,C,S
[movimen]
1,0201001,2024-01-05,S,1000,
1,0201001,2024-01-06,N,999,
1,0205004,2024-01-07,S,7,
1,0101001,2024-01-07,S,999,
1,0201004,2024-01-07,S,999,
1,0201003,2024-01-08,S,,
[cartcon]
1,0201002,card one
2,0201001,card two
[docurec]
1,1,2024-01-09,100,2.125
1,1,2024-01-09,100,
1,2,2024-01-09,100,-4
1,,2024-01-09,100,999
[moviban]
1,0201001,2024-01-31,S,234.5,
1,0205004,2024-01-10,S,999,
1,0201001,2024-02-01,S,999,
3,0201001,2024-01-10,S,8,
"""


def _convert(value: str, dtype: str):
    if value == "":
        return None
    if dtype.startswith("decimal"):
        return Decimal(value)
    if dtype in ("int", "bigint"):
        return int(value)
    if dtype == "date":
        return dt.date.fromisoformat(value)
    return value


def parse(text: str = TEXT) -> dict[str, list[tuple]]:
    tables: dict[str, list[tuple]] = {}
    current = None
    for raw in text.strip().splitlines():
        line = raw.strip()
        if line.startswith("["):
            current = line.strip("[]")
            tables[current] = []
            continue
        fields = line.split(",")
        schema = SCHEMAS[current]
        row = tuple(_convert(v, f.dataType.simpleString()) for v, f in zip(fields, schema.fields))
        tables[current].append(row)
    return tables


def handmade_tables(spark, text: str = TEXT) -> Tables:
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in parse(text).items()}
    return Tables(spark, None, frames)
