"""Registry lookups, user entitlements and registry maintenance as table operations.

Registries are ordered lists without a unique key: a lookup or a replacement takes the
record with the smallest position ``pos`` among those with the key; a deletion takes all.
A user's links keep their order and repeats; links to unknown tax IDs are dropped, and
being an administrator adds no company.  Changes arrive as tables and produce a new
snapshot; nothing is edited in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def company_by_tax_id(companies: DataFrame, key: str = "cnpj") -> DataFrame:
    """The first record (smallest ``pos``) for each non-NULL key, compared exactly."""
    others = [c for c in companies.columns if c not in ("pos", key)]
    first = (
        companies.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct("pos", *others), F.col("pos")).alias("r"))
    )
    return first.select(F.col("r.pos").alias("pos"), *[F.col(f"r.{c}").alias(c) for c in others], key).select(
        *companies.columns
    )


def append_records(registry: DataFrame, new: DataFrame, order_col: str = "ordem") -> DataFrame:
    """Appends ``new`` records after the current last position.

    ``order_col`` holds each new record's 1-based order; its position is the current
    maximum plus that order.  No uniqueness check: repeated or existing keys are kept.
    The current maximum is a scalar subquery, so nothing is numbered in a single task.
    """
    last = registry.select(F.coalesce(F.max("pos"), F.lit(-1))).scalar()
    appended = new.select(
        (last + F.col(order_col)).cast("bigint").alias("pos"), *[c for c in registry.columns if c != "pos"]
    )
    return registry.unionByName(appended)


def replace_records(registry: DataFrame, changes: DataFrame, key: str = "cnpj") -> DataFrame:
    """Each change replaces, whole, the first record with its key; unknown keys insert nothing.

    Later records with the same key stay as they were; NULL keys match nothing.
    """
    targets = (
        registry.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min("pos").alias("pos"))
        .join(changes.where(F.col(key).isNotNull()), key)
    )
    replaced = targets.select(*registry.columns)
    kept = registry.join(targets.select("pos"), "pos", "left_anti")
    return kept.unionByName(replaced)


def delete_records(registry: DataFrame, keys: DataFrame, key: str = "cnpj") -> DataFrame:
    """Removes every record whose key is listed (exact match); NULL keys always stay."""
    listed = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return registry.join(listed, key, "left_anti").select(*registry.columns)


def user_companies(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Each user's linked companies in link order, repeats kept, unknown links dropped.

    One row per resolved link: ``ordem`` numbers the resolved links 1..n per user record
    (``usuario_pos``), ``vinculo`` is the link's position in the user's list.  Usernames may
    repeat; ``usuario_primeiro`` marks the first record of a name, the one that lookups by
    name use.  No password is read or shown.
    """
    first_record = users.groupBy(F.col("username").alias("_nome")).agg(F.min("pos").alias("_primeiro"))
    links = (
        users.join(first_record, F.col("username").eqNullSafe(F.col("_nome")))
        .select(
            "username",
            F.col("pos").alias("usuario_pos"),
            (F.col("pos") == F.col("_primeiro")).alias("usuario_primeiro"),
            F.posexplode("empresas_vinculos").alias("vinculo", "cnpj"),
        )
    )
    first = company_by_tax_id(companies).select(
        F.col("pos").alias("empresa_pos"), "cnpj", "nome", "urlapi"
    )
    resolved = links.join(first, "cnpj")
    order = Window.partitionBy("usuario_pos").orderBy("vinculo")
    return resolved.select(
        "username",
        F.row_number().over(order).alias("ordem"),
        "vinculo",
        "empresa_pos",
        "nome",
        "cnpj",
        "urlapi",
        "usuario_pos",
        "usuario_primeiro",
    )


def default_company(users: DataFrame, linked: DataFrame) -> DataFrame:
    """Each user record's first resolved company; users without one get NULLs."""
    first = linked.where(F.col("ordem") == 1).drop("username", "ordem", "vinculo", "usuario_primeiro")
    named = users.select("username", F.col("pos").alias("usuario_pos"))
    return named.join(first, "usuario_pos", "left").drop("usuario_pos")


def company_by_name(linked: DataFrame, username: str, name: str) -> DataFrame:
    """The first of a user's resolved companies with the given name (no row if none)."""
    matches = linked.where(F.col("usuario_primeiro") & (F.col("username") == username) & (F.col("nome") == name))
    return matches.orderBy("ordem").limit(1).drop("usuario_pos", "usuario_primeiro")


def company_settings(companies: DataFrame) -> DataFrame:
    """Each company's settings as (company, key, value) rows, values as text."""
    return companies.select("pos", "nome", "cnpj", F.explode("config").alias("chave", "valor"))


def allowed_tax_ids(linked: DataFrame, username: str | None = None) -> DataFrame:
    """The (trimmed) tax IDs each user, or one user, may see."""
    allowed = linked.where("usuario_primeiro").select("username", F.rtrim("cnpj").alias("cgc"))
    if username is not None:
        allowed = allowed.where(F.col("username") == username)
    return allowed.distinct()


def scope_to_user(report: DataFrame, linked: DataFrame, username: str, tax_col: str = "cgc") -> DataFrame:
    """Report rows whose tax ID the user is linked to: the company picker as a row filter."""
    allowed = allowed_tax_ids(linked, username).select(F.col("cgc").alias("_permitido"))
    return report.join(allowed, F.rtrim(report[tax_col]) == allowed["_permitido"], "left_semi")


REPORT_REQUEST = "consultar"


def requested_reports(log: DataFrame, users: DataFrame, companies: DataFrame, default_day: dt.date) -> DataFrame:
    """Logged report requests with the company and period they mean: ``id, cnpj, inicio, fim``.

    The company is the first of the user's with the name asked for; ``cnpj`` is NULL if the
    user has none.  A missing date is ``default_day``.
    """
    linked = user_companies(users, companies).where("usuario_primeiro")
    first = linked.groupBy(F.col("username").alias("_nome"), F.col("nome").alias("_empresa")).agg(F.min_by("cnpj", "ordem").alias("cnpj"))
    asked = log.where(F.col("operacao") == REPORT_REQUEST)
    return asked.join(first, (asked.username == F.col("_nome")) & (asked.empresa == F.col("_empresa")), "left").select(
        "id",
        "cnpj",
        F.coalesce("data_inicial", F.lit(default_day)).alias("inicio"),
        F.coalesce("data_final", F.lit(default_day)).alias("fim"),
    )


USER_FIELDS = ["username", "email", "is_admin", "empresas_vinculos"]
COMPANY_FIELDS = ["nome", "cnpj", "urlapi", "config"]
CHANGES = ("incluir", "alterar", "excluir")


def apply_user_changes(users: DataFrame, log: DataFrame) -> DataFrame:
    """The user registry after a log of changes by username."""
    return apply_changes(users, log, "username", USER_FIELDS)


def apply_company_changes(companies: DataFrame, log: DataFrame) -> DataFrame:
    """The company registry after a log of changes by tax ID."""
    return apply_changes(companies, log, "cnpj", COMPANY_FIELDS)


def apply_changes(records: DataFrame, log: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """A registry after a log of changes, applied in the order of their ``id``.

    ``incluir`` appends a record, ``alterar`` replaces the first with its key in place,
    ``excluir`` removes all with its key; other operations change nothing.  A NULL key
    matches no record, but can be appended.  Keys do not affect each other, so the last
    deletion of each says which records remain, and only the last replacement after it, and
    after the first remaining record, has an effect.

    ``records`` has ``posicao`` and the fields; the result has ``ordem``, from 1 without
    gaps, instead.
    """
    change = F.struct(*fields)
    last = log.groupBy(F.col(key).alias("_nome")).agg(
        F.max(F.when(F.col("operacao") == "excluir", F.col("id"))).alias("_excluido"),
        F.max(F.when(F.col("operacao") == "alterar", F.struct("id", change.alias("registro")))).alias("_alterado"),
    )
    stored = records.select(F.lit(0).alias("origem"), F.col("posicao").alias("lugar"), change.alias("registro"))
    added = log.where("operacao = 'incluir'").select(
        F.lit(1).alias("origem"), F.col("id").alias("lugar"), change.alias("registro")
    )
    # A stored record is older than any change.
    since = F.when(F.col("origem") == 1, F.col("lugar"))
    remaining = (
        stored.unionByName(added)
        .join(last, F.col(f"registro.{key}") == F.col("_nome"), "left")
        .where(F.col("_excluido").isNull() | F.coalesce(since > F.col("_excluido"), F.lit(False)))
    )
    first = F.row_number().over(Window.partitionBy(f"registro.{key}").orderBy("origem", "lugar")) == 1
    later = F.col("_alterado").isNotNull()
    for earlier in (F.col("_excluido"), since):
        later = later & (earlier.isNull() | (F.col("_alterado.id") > earlier))
    final = remaining.withColumn("_primeiro", first).select(
        "origem",
        "lugar",
        F.when(F.col("_primeiro") & later, F.col("_alterado.registro")).otherwise(F.col("registro")).alias("registro"),
    )
    return _numbered(final, ["origem", "lugar"]).select("ordem", "registro.*")


def write_changed(changed: DataFrame, log: DataFrame, path: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Writes a changed registry as a new snapshot below ``path`` and reads it back.

    Log rows whose operation is neither a change nor ``ignored`` are set aside beside it.
    """
    known = F.coalesce(F.col("operacao").isin(*CHANGES, *ignored), F.lit(False))
    log.where(~known).write.parquet(f"{path}/rejected")
    changed.write.parquet(f"{path}/registry")
    return log.sparkSession.read.parquet(f"{path}/registry")


def _numbered(rows: DataFrame, order: list[str], block: int = 100_000) -> DataFrame:
    """``ordem`` from 1 without gaps: counted in blocks of places, so no task sorts all rows."""
    blocks = [order[0], F.floor(F.col(order[1]) / block).alias("_bloco")]
    before = Window.orderBy(order[0], "_bloco").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_linhas"))
    starts = sizes.select(order[0], "_bloco", F.coalesce(F.sum("_linhas").over(before), F.lit(0)).alias("_antes"))
    inside = Window.partitionBy(order[0], "_bloco").orderBy(order[1])
    placed = rows.withColumn("_bloco", F.floor(F.col(order[1]) / block)).withColumn("_n", F.row_number().over(inside))
    return placed.join(starts, [order[0], "_bloco"]).withColumn("ordem", (F.col("_antes") + F.col("_n")).cast("bigint"))
