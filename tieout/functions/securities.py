"""Security classification, and cash id mapping between the book and the custodian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.logic import first_matching_label

BOOK_CASH_ID = "USD"

# Security ids that identify cash in book transactions, when an id is present.
TRANSACTION_CASH_IDS = (BOOK_CASH_ID, "CAD")

CASHLIKE = "Cashlike"
MARKETABLE = "Marketable"
NON_MARKETABLE = "Non Marketable"
TRUE_PE = "True PE"
CATEGORIES = (CASHLIKE, MARKETABLE, NON_MARKETABLE, TRUE_PE)

# Custodian security type codes by category. Unlisted or null codes default to marketable.
TYPE_CODES = {
    CASHLIKE: ("ca",),
    TRUE_PE: ("pe", "rp"),
    NON_MARKETABLE: ("en", "hf", "hp", "lp", "oa", "pl", "pp", "zp"),
}


def classify_security(type_code: Column) -> Column:
    """Map a custodian security type code to its category. Never returns null."""
    conditions = {
        category: type_code.isin(*codes) for category, codes in TYPE_CODES.items()
    }
    return first_matching_label(conditions, MARKETABLE)


def to_book_id(security_id: Column, cash_id: str) -> Column:
    """Map a custodian security id to its book id. Only the cash id differs."""
    return F.when(security_id == cash_id, BOOK_CASH_ID).otherwise(security_id)


def to_custodian_id(security_id: Column, cash_id: str) -> Column:
    """Map a book security id to its custodian id. Only the cash id differs."""
    return F.when(security_id == BOOK_CASH_ID, cash_id).otherwise(security_id)
