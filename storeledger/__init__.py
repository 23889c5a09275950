"""Retail back-office analytics on Spark.

Sales summaries net of returns and transfers, payment mix, sales by product group,
best-selling products and consolidated expenses, computed for one tax ID or for every
tax ID in a single job from a branch network's order, settlement, credit and ledger
tables.  Every report is a lazy DataFrame built from Spark's own operators.
"""

from storeledger.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
