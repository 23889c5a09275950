"""Declared schemas of the thirteen business tables.

Money and quantities are ``decimal(18,4)``, dates carry no time, codes and flags are text
so that leading zeros and padding survive.  Every column is nullable: the extracts carry
NULLs almost anywhere.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 4)

# The order key: branch, document type, order number and customer.  An order number
# alone repeats across branches and document types.
ORDER_KEY = ("codempresa", "tipopedido", "codpedido", "codcliente")


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ORDER_KEY_FIELDS = (
    ("codempresa", IntegerType()),
    ("tipopedido", StringType()),
    ("codpedido", LongType()),
    ("codcliente", LongType()),
)

SCHEMAS: dict[str, StructType] = {
    # branch; cgc is its tax ID
    "filiais": _schema(("codempresa", IntegerType()), ("nomeempresa", StringType()), ("cgc", StringType())),
    # operation type with sale, return and inter-branch transfer flags
    "cdoperc": _schema(
        ("codoper", IntegerType()),
        ("mapavenda", StringType()),
        ("devvenda", StringType()),
        ("transfentrefiliais", StringType()),
        ("descricao", StringType()),
    ),
    # chart of accounts
    "pcontas": _schema(
        ("contacx", StringType()),
        ("descricao", StringType()),
        ("dc", StringType()),
        ("confrelgeralsaldo", StringType()),
    ),
    # card agreement and the account its fee is booked to
    "cartcon": _schema(("codigo", IntegerType()), ("contacxaretencao", StringType()), ("descricao", StringType())),
    # product group
    "gruprod": _schema(("codgrupo", IntegerType()), ("descricao", StringType())),
    # product
    "produto": _schema(
        ("codprod", LongType()), ("descricao", StringType()), ("codgrupo", IntegerType()), ("ativo", StringType())
    ),
    # order header
    "pedidoc": _schema(
        *_ORDER_KEY_FIELDS,
        ("codoper", IntegerType()),
        ("datapedido", DateType()),
        ("datafatura", DateType()),
        ("faturado", StringType()),
        ("totalpedido", MONEY),
        ("codpedidodevolucao", LongType()),
        ("tipopedidodevolucao", StringType()),
    ),
    # order line
    "pedidoi": _schema(
        *_ORDER_KEY_FIELDS, ("codprod", LongType()), ("quantidade", MONEY), ("totalrateado", MONEY)
    ),
    # settlement, one column per tender
    "encefat": _schema(
        *_ORDER_KEY_FIELDS,
        ("dt_movimento", DateType()),
        ("vlrdinheiro", MONEY),
        ("vlrtroco", MONEY),
        ("vlrcheque", MONEY),
        ("vlrchpredatado", MONEY),
        ("vlrreceber", MONEY),
        ("vlrcartao", MONEY),
        ("vlrconvenio", MONEY),
    ),
    # customer credit movement
    "creditos": _schema(
        ("codempresa", IntegerType()),
        ("codcliente", LongType()),
        ("documentobaixa", LongType()),
        ("tipodocumentobaixa", StringType()),
        ("datamovimento", DateType()),
        ("tiporegistro", StringType()),
        ("valormovimento", MONEY),
    ),
    # receivable, with the card fee withheld
    "docurec": _schema(
        ("codempresa", IntegerType()),
        ("codvinculo", IntegerType()),
        ("dt_emissao", DateType()),
        ("valordoc", MONEY),
        ("valordesc", MONEY),
    ),
    # cash ledger entry
    "movimen": _schema(
        ("codempresa", IntegerType()),
        ("contacx", StringType()),
        ("dt_movimento", DateType()),
        ("lancavulso", StringType()),
        ("valormov", MONEY),
        ("historico", StringType()),
    ),
    # bank ledger entry
    "moviban": _schema(
        ("codempresaorigem", IntegerType()),
        ("cc", StringType()),
        ("datamov", DateType()),
        ("lancavulso", StringType()),
        ("valormov", MONEY),
        ("historico", StringType()),
    ),
}

BUSINESS_TABLES = tuple(SCHEMAS)
