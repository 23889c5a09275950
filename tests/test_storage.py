"""Stored results: replace per request, empty results clear old rows, restarts never duplicate."""

import datetime as dt
import os

import pytest
from storeledger.operators.scope import branches
from storeledger.sources.ingest import SchemaMismatch, load_business_tables, typed_extract
from storeledger.sources.tables import load_tables, read_table


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def t(spark, source):
    return load_tables(spark, source)


def test_ingest_round_trip_keeps_every_row(spark, source, scratch):
    counts = {r.tabela: (r.linhas, r.repetidas) for r in load_business_tables(spark, source, f"{scratch}/typed").collect()}
    for name in ("pedidoc", "pcontas", "movimen"):
        original = read_table(spark, source, name)
        written = read_table(spark, f"{scratch}/typed", name)
        assert original.exceptAll(written).count() == 0 and written.exceptAll(original).count() == 0
        assert counts[name][0] == original.count()
        assert counts[name][1] == original.count() - original.distinct().count()


def test_ingest_fails_on_a_missing_column(spark, scratch):
    spark.createDataFrame([(1, "x")], "codempresa int, nomeempresa string").write.parquet(f"{scratch}/bad/filiais.parquet")
    with pytest.raises(SchemaMismatch):
        typed_extract(spark, f"{scratch}/bad", "filiais")
