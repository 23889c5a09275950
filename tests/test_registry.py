"""Registry documents, first-match lookups, user links and registry changes.

The documents below are made up for the tests; tax IDs, names and addresses are invented.
"""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from storeledger.plans import registry
from storeledger.sources import registry as docs

COMPANIES = {
    "companies": [
        {
            "nome": "Loja A",
            "cnpj": "00000000000001",
            "urlapi": "source-a",
            "config": {"CCMercRevenda": "0900001", "ContaAgrupaCaixa.01": "0900", "ConsideraPDV": True, "DiferencaCentroCusto": 0.01},
        },
        {"nome": "Loja B", "cnpj": "00000000000002", "urlapi": "source-a", "config": {"ConsideraPDV": False, "DiferencaCentroCusto": "0.01"}},
        {"nome": "Loja A bis", "cnpj": "00000000000001", "urlapi": "source-b", "config": {}},
    ]
}
USERS = {
    "users": [
        {
            "username": "u1",
            "password": "made-up",
            "email": "u1@example.invalid",
            "is_admin": False,
            "empresas_vinculos": ["00000000000099", "00000000000002", "00000000000001"],
        },
        {"username": "u2", "password": "made-up", "email": "u2@example.invalid", "is_admin": True, "empresas_vinculos": []},
    ]
}


@pytest.fixture(scope="module")
def documents(tmp_path_factory):
    folder = tmp_path_factory.mktemp("registry")
    companies = folder / "companies.json"
    users = folder / "users.json"
    companies.write_text(json.dumps(COMPANIES, indent=4))
    users.write_text(json.dumps(USERS, indent=4))
    return str(companies), str(users)


@pytest.fixture(scope="module")
def companies(spark, documents):
    return docs.read_companies(spark, documents[0])


@pytest.fixture(scope="module")
def users(spark, documents):
    return docs.read_users(spark, documents[1])


def test_documents_read_with_positions_and_no_password(companies, users):
    assert [r.nome for r in companies.orderBy("pos").collect()] == ["Loja A", "Loja B", "Loja A bis"]
    assert [r.pos for r in companies.orderBy("pos").collect()] == [0, 1, 2]
    assert "password" not in users.columns
    settings = {(r.nome, r.chave): r.valor for r in registry.company_settings(companies).collect()}
    assert settings[("Loja A", "ConsideraPDV")] == "true"
    assert settings[("Loja A", "DiferencaCentroCusto")] == "0.01"
    assert settings[("Loja B", "DiferencaCentroCusto")] == "0.01"
    assert settings[("Loja A", "ContaAgrupaCaixa.01")] == "0900"


def test_first_record_per_tax_id(companies):
    first = {r.cnpj: r.nome for r in registry.company_by_tax_id(companies).collect()}
    assert first == {"00000000000001": "Loja A", "00000000000002": "Loja B"}


def test_user_links_resolve_in_order(users, companies):
    linked = registry.user_companies(users, companies)
    u1 = [r.nome for r in linked.where(F.col("username") == "u1").orderBy("ordem").collect()]
    assert u1 == ["Loja B", "Loja A"]
    defaults = {r.username: r.nome for r in registry.default_company(users, linked).collect()}
    assert defaults == {"u1": "Loja B", "u2": None}
    assert registry.company_by_name(linked, "u1", "Loja A").first().cnpj == "00000000000001"
    assert registry.company_by_name(linked, "u2", "Loja A").count() == 0


def test_replace_first_match_only_and_unknown_keys_change_nothing(spark, companies):
    changes = spark.createDataFrame(
        [("00000000000001", "Loja A nova", "source-c"), ("00000000000099", "Nenhuma", "source-z")],
        "cnpj string, nome string, urlapi string",
    ).withColumn("config", F.create_map())
    after = {r.pos: r.nome for r in registry.replace_records(companies, changes).collect()}
    assert after == {0: "Loja A nova", 1: "Loja B", 2: "Loja A bis"}


def test_delete_every_match(spark, companies):
    keys = spark.createDataFrame([("00000000000001",)], "cnpj string")
    assert [r.nome for r in registry.delete_records(companies, keys).collect()] == ["Loja B"]


def test_append_numbers_after_the_last(spark, companies):
    new = spark.createDataFrame([("Loja C", "00000000000001", 1), ("Loja D", None, 2)], "nome string, cnpj string, ordem int")
    appended = registry.append_records(companies.select("pos", "nome", "cnpj"), new)
    assert sorted((r.pos, r.nome) for r in appended.collect())[-2:] == [(3, "Loja C"), (4, "Loja D")]


def test_snapshot_goes_elsewhere_and_reads_back(spark, companies, documents, tmp_path):
    target = str(tmp_path / "snapshot")
    docs.write_registry(companies, target, read_from=documents[0])
    back = docs.read_companies(spark, target, layout="lines")
    assert sorted(back.select("pos", "nome", "cnpj").collect()) == sorted(companies.select("pos", "nome", "cnpj").collect())
    with pytest.raises(ValueError):
        docs.write_registry(companies, documents[0], read_from=documents[0])
    assert os.path.exists(documents[0])


def test_scope_to_user(spark, users, companies):
    linked = registry.user_companies(users, companies)
    report = spark.createDataFrame([("00000000000001 ", 1), ("00000000000003", 2)], "cgc string, v int")
    assert [r.v for r in registry.scope_to_user(report, linked, "u1").collect()] == [1]
    assert registry.scope_to_user(report, linked, "u2").count() == 0


def test_users_of_one_name_keep_their_own_links(spark, companies):
    # Made-up users: two records share a name, and the first has no link at all.
    rows = [(0, "ana", ["00000000000001"]), (1, "ana", ["00000000000002"]), (2, "bia", []), (3, "bia", ["00000000000001"])]
    users = spark.createDataFrame(rows, "pos long, username string, empresas_vinculos array<string>")
    linked = registry.user_companies(users, companies)
    assert sorted((r.usuario_pos, r.ordem, r.nome) for r in linked.collect()) == [(0, 1, "Loja A"), (1, 1, "Loja B"), (3, 1, "Loja A")]
    defaults = sorted((r.username, r.nome or "") for r in registry.default_company(users, linked).collect())
    assert defaults == [("ana", "Loja A"), ("ana", "Loja B"), ("bia", ""), ("bia", "Loja A")]
    report = spark.createDataFrame([("00000000000001", 1), ("00000000000002", 2)], "cgc string, v int")
    assert [r.v for r in registry.scope_to_user(report, linked, "ana").collect()] == [1]
    assert registry.scope_to_user(report, linked, "bia").count() == 0


def test_a_damaged_document_fails(spark, tmp_path):
    # Made-up document, cut off in the middle on purpose.
    (tmp_path / "companies.json").write_text('{"companies": [{"nome": "Loja A", "cnpj": "000')
    with pytest.raises(Exception, match="(?i)malformed"):
        docs.read_companies(spark, str(tmp_path / "companies.json")).collect()


def test_changes_apply_one_after_another(spark):
    # Made-up registry and log, against a list that is edited step by step.
    rng = random.Random(4)
    for _ in range(4):
        names = "abcdef"
        users = [(i, rng.choice(names), f"s{i}", False, [str(i)]) for i in range(8)]
        operations = ["incluir", "alterar", "excluir", "consultar", None, "Excluir"]
        log = [(i, rng.choice(operations), rng.choice(names), f"c{i}", None, None) for i in range(40)]
        expected = [user[1:] for user in users]
        for _, operation, *record in log:
            same = [i for i, user in enumerate(expected) if user[0] == record[0]]
            if operation == "incluir":
                expected.append(tuple(record))
            elif operation == "alterar" and same:
                expected[same[0]] = tuple(record)
            elif operation == "excluir":
                expected = [user for user in expected if user[0] != record[0]]
        fields = "username string, email string, is_admin boolean, empresas_vinculos array<string>"
        found = registry.apply_user_changes(
            spark.createDataFrame(users, f"posicao long, {fields}"),
            spark.createDataFrame(log, f"id long, operacao string, {fields}"),
        ).orderBy("ordem")
        assert [tuple(row) for row in found.collect()] == [(i + 1, *user) for i, user in enumerate(expected)]
