"""Detect breaks caused by inconsistent spellings of a holding's IDs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.numbers import exact_sum
from tieout.functions.securities import BOOK_CASH_ID, to_book_id, to_custodian_id
from tieout.functions.text import normalize_text
from tieout.operators.joins import lookup
from tieout.operators.positions import (
    HOLDING_KEY,
    consolidate_lots,
    is_break,
    get_open_book_positions,
    reconcile,
    drop_null_holding_keys,
)
from tieout.settings import DEFAULT_RULES, ReconRules
from tieout.storage.scratch import materialize

_NORMALIZED_KEY = ["folded_account", "folded_security"]


def _build_id_corrections(recon: DataFrame) -> DataFrame:
    """Map each ID variant of a broken holding with multiple spellings to its canonical IDs (column ``right``).

    The book's spelling is preferred; otherwise the first in sort order is used.
    """
    variants = materialize(
        drop_null_holding_keys(recon)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.bool_or(is_break()).alias("broken"),
            F.expr("bool_or(units_book != 0 or mv_book != 0) as booked"),
        )
        .withColumns(
            {
                normalized: normalize_text(F.col(key))
                for normalized, key in zip(_NORMALIZED_KEY, HOLDING_KEY)
            }
        )
    )
    canonical_ids = F.min(
        F.struct(F.expr("booked is not true as unbooked"), *HOLDING_KEY)
    )
    misspelt = (
        variants.groupBy(*_NORMALIZED_KEY)
        .agg(
            F.count("*").alias("spellings"),
            canonical_ids.alias("right"),
            F.bool_or("broken").alias("broken"),
        )
        .where("broken and spellings > 1")
    )
    return materialize(
        lookup(
            variants.select(*HOLDING_KEY, *_NORMALIZED_KEY),
            misspelt.drop("broken"),
            _NORMALIZED_KEY,
            "inner",
        )
    )


def find_misspelt_holdings(
    book: DataFrame,
    lots: DataFrame,
    securities: DataFrame,
    rules: ReconRules = DEFAULT_RULES,
) -> DataFrame:
    """Find broken holdings whose IDs differ only in case or surrounding spaces, keyed by normalized ID.

    Affected rows are rewritten with the canonical IDs and reconciled again; ``would_clear`` is true if no break
    remains. The gap columns hold the book total minus the custodian total across all spellings.
    """
    corrections = _build_id_corrections(reconcile(book, lots, securities, rules))

    def apply_corrections(
        df: DataFrame, account_col: str, security_col: str, cash_id: str
    ) -> DataFrame:
        join_keys = {
            "_account": F.col(account_col),
            "_security": to_book_id(F.col(security_col), cash_id),
        }
        id_mapping = corrections.select(*HOLDING_KEY, "right").toDF(
            *join_keys, "_right"
        )
        ids = {
            account_col: F.col("_right.account_id"),
            security_col: to_custodian_id(F.col("_right.security_id"), cash_id),
        }
        affected = lookup(
            df.withColumns(join_keys), id_mapping, list(join_keys), "inner"
        )
        return materialize(affected.withColumns(ids).drop(*id_mapping.columns))

    book = apply_corrections(book, "account", "instrument", BOOK_CASH_ID)
    lots = apply_corrections(lots, "account_code", "security_id", rules.cash_id)
    book_positions = (
        get_open_book_positions(book)
        .distinct()
        .selectExpr(*HOLDING_KEY, "units_book as units", "mv_book as mv")
    )
    negated_lots = consolidate_lots(lots, rules.cash_id).selectExpr(
        *HOLDING_KEY, "-units as units", "-mv as mv"
    )
    break_flags = reconcile(book, lots, securities, rules).select(
        *HOLDING_KEY, is_break().alias("broken")
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            corrections.select(*HOLDING_KEY, "spellings"),
            book_positions,
            negated_lots,
            break_flags,
        ],
    )
    return combined.groupBy(
        *[normalize_text(F.col(key)).alias(key) for key in HOLDING_KEY]
    ).agg(
        F.max("spellings").alias("spellings"),
        *[exact_sum(metric).alias(f"{metric}_gap") for metric in ("units", "mv")],
        F.expr("bool_or(broken) is not true as would_clear"),
    )
