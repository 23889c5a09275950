"""Named row conditions and derived columns of the reports' business rules.

Each returns a Column over the table the rule applies to; flags and codes compare without
trailing spaces and with case (see :mod:`storeledger.functions.codes`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeledger.functions.codes import code, is_flag

# Bank-ledger accounts that record transfers between the company's own accounts.
TRANSFER_ACCOUNTS = ("0205004", "0205005")
# The label of the per-branch subtotal row of the group report.
SUBTOTAL_LABEL = "Total"
# The label of products without a group (or whose group has no description).
NO_GROUP_LABEL = "SEM GRUPO"


def invoiced() -> Column:
    """Order headers flagged invoiced."""
    return is_flag("faturado")


def sale_or_return() -> Column:
    """Operation types flagged sale or return."""
    return is_flag("mapavenda") | is_flag("devvenda")


def sale_only() -> Column:
    """Operation types flagged sale (a return also flagged sale included)."""
    return is_flag("mapavenda")


def active_product() -> Column:
    """Products flagged active."""
    return is_flag("ativo")


def applied_credit() -> Column:
    """Credit movements applied to a document (type ``'M'``; ``'m'`` is not)."""
    return is_flag("tiporegistro", "M")


def entered_by_hand() -> Column:
    """Ledger entries flagged as entered by hand."""
    return is_flag("lancavulso")


def reportable_debit_account() -> Column:
    """Debit accounts flagged to be shown in reports."""
    return is_flag("dc", "D") & is_flag("confrelgeralsaldo", "S")


def card_receivable() -> Column:
    """Receivables tied to a card agreement."""
    return F.col("codvinculo").isNotNull()


def outside_transfer_accounts(account: str) -> Column:
    """Bank entries not booked to the accounts of transfers between own accounts."""
    return ~code(account).isin(*TRANSFER_ACCOUNTS)


def not_subtotal() -> Column:
    """Group-report rows not labelled ``Total`` (a real group so named goes too)."""
    return F.col("TEXTO_GRUPO") != F.lit(SUBTOTAL_LABEL)


def return_sign() -> Column:
    """-1 for operation types flagged return, +1 otherwise (NULL flag included)."""
    return F.when(is_flag("devvenda"), F.lit(-1)).otherwise(F.lit(1))


def is_transfer() -> Column:
    """Operation types flagged as a transfer between branches (``'1'``)."""
    return F.coalesce(is_flag("transfentrefiliais", "1"), F.lit(False))


def credit_document_type() -> Column:
    """A credit's document type as settlements look it up: ``'OS'`` reads as ``'65'``."""
    doc_type = code("tipodocumentobaixa")
    return F.when(doc_type == "OS", F.lit("65")).otherwise(doc_type)


def group_label(description: str) -> Column:
    """A product group's label; a missing group or description reads ``SEM GRUPO``."""
    return F.coalesce(F.col(description), F.lit(NO_GROUP_LABEL))
