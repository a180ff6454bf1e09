"""Audit that each custodian transaction was loaded into the book exactly once, and that every load has a source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import all_of
from tieout.functions.numbers import or_zero
from tieout.functions.securities import to_custodian_id
from tieout.functions.text import normalize_text, has_suffix, strip_suffix
from tieout.operators.joins import anti_join, lookup

# The loader appends this to the custodian's GUID for the main leg, and "-2" for the fee leg.
_MAIN_LEG_SUFFIX = "-1"

# Rules for matching an orphan load to its source transaction, most reliable first.
_MATCH_RULES = ("other_day", "spelling", "same_trade")


def _source_guid() -> Column:
    return strip_suffix(F.col("origin_id"), len(_MAIN_LEG_SUFFIX))


def _filter_active_loads(book_transactions: DataFrame) -> DataFrame:
    return book_transactions.where("is_cancelled = 'f' and origin_id is not null")


def get_auditable_loads(book_transactions: DataFrame) -> DataFrame:
    """Return the rows loaded from a transaction file, with ``transaction_guid`` derived from ``origin_id``.

    Benchmark accounts are excluded because they exist only in the book and have no source transactions.
    """
    load_file = F.col("load_file")
    return book_transactions.where(
        F.col("load_date").isNotNull()
        & load_file.contains("transactions")
        & load_file.contains(".csv")
        & ~has_suffix(F.col("custodian_account_id"), "benchmark")
    ).withColumn("transaction_guid", _source_guid())


def find_orphan_loads(
    book_transactions: DataFrame, custodian_transactions: DataFrame
) -> DataFrame:
    """Return the loaded rows whose GUID is missing from the custodian's file for their load date."""
    source_keys = custodian_transactions.select(
        "transaction_guid", F.col("snapshot_date").alias("load_date")
    )
    return anti_join(
        get_auditable_loads(book_transactions),
        source_keys,
        source_keys.columns,
        nulls_match=True,
    )


def find_loads_without_recent_source(
    loads: DataFrame, custodian_transactions: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the rows from ``get_auditable_loads`` whose GUID was not delivered on or up to ``lookback_days`` before the load."""
    valid_load_dates = F.sequence(
        "snapshot_date", F.date_add("snapshot_date", lookback_days)
    )
    source_keys = custodian_transactions.select(
        "transaction_guid", F.explode(valid_load_dates).alias("load_date")
    )
    return anti_join(loads, source_keys, source_keys.columns)


def find_unloaded_transactions(
    custodian_transactions: DataFrame, book_transactions: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the custodian transactions missing from the book, with their age in days on ``as_of_date``."""
    delivered = (
        custodian_transactions.where("transaction_guid is not null")
        .groupBy("transaction_guid")
        .agg(
            F.min("account_code").alias("account_code"),
            F.min("snapshot_date").alias("first_seen"),
            F.count("*").alias("deliveries"),
        )
    )
    loaded = (
        _filter_active_loads(book_transactions)
        .select(_source_guid().alias("transaction_guid"))
        .distinct()
    )
    # Both sides are unique and partitioned by GUID, so a plain join needs no further shuffle.
    return (
        delivered.join(
            loaded.withColumn("is_loaded", F.lit(True)), "transaction_guid", "left"
        )
        .where("is_loaded is null")
        .select(
            *delivered.columns,
            F.datediff(F.lit(as_of_date), "first_seen").alias("age_days"),
        )
    )


def find_duplicate_loads(book_transactions: DataFrame) -> DataFrame:
    """Return the duplicate loads of each leg, excluding the first (lowest ``transaction_id``), which is the one to keep."""
    loads = _filter_active_loads(book_transactions).select(
        "transaction_id", "origin_id", "custodian_account_id", "load_date"
    )
    duplicated_legs = (
        loads.groupBy("origin_id")
        .agg(
            F.min("transaction_id").alias("kept_transaction_id"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    return lookup(loads, duplicated_legs, ["origin_id"], "inner").where(
        "transaction_id != kept_transaction_id"
    )


def count_main_leg_loads(book_transactions: DataFrame) -> DataFrame:
    """Count the active main-leg loads in the book for each custodian transaction."""
    return (
        _filter_active_loads(book_transactions)
        .where(F.col("origin_id").endswith(_MAIN_LEG_SUFFIX))
        .groupBy(_source_guid().alias("transaction_guid"))
        .agg(F.count("*").alias("loads"))
    )


def _match_keys(
    guid: Column, guid_variants: list[Column], account: Column, security: Column
) -> Column:
    """Build the array of ``(rule, key)`` match keys for a transaction. A key is null if any of its parts is null."""
    key_parts = [
        account,
        security,
        F.col("trade_date").cast("string"),
        F.abs("amount").cast("string"),
    ]
    trade_key = F.when(
        all_of(part.isNotNull() for part in key_parts), F.to_json(F.array(key_parts))
    )
    keys = [
        ("other_day", guid),
        *[("spelling", normalize_text(variant)) for variant in guid_variants],
        ("same_trade", trade_key),
    ]
    return F.array_distinct(
        F.array(
            [
                F.struct(F.lit(rule).alias("rule"), key.alias("key"))
                for rule, key in keys
            ]
        )
    )


def match_orphans(
    orphans: DataFrame, transactions: DataFrame, cash_id: str
) -> DataFrame:
    """Match each row from ``find_orphan_loads`` to its most likely source in the current ``transactions``.

    Candidates are aggregated per key before the join, so trades that share a key cause no many-to-many fan-out.
    """
    guid = F.col("transaction_guid")
    candidates = (
        transactions.select(
            guid,
            F.inline(
                _match_keys(guid, [guid], F.col("account_code"), F.col("security_id1"))
            ),
        )
        .where("key is not null")
        .groupBy("key", "rule")
        .agg(F.min(guid).alias("guid"), F.count("*").alias("candidates"))
    )
    security = to_custodian_id(F.col("security_id"), cash_id)
    orphan_keys = _match_keys(
        guid, [guid, F.col("origin_id")], F.col("custodian_account_id"), security
    )

    def aggregate_matches(rule: str) -> Column:
        is_rule = F.col("rule") == rule
        min_guid = F.min(F.when(is_rule, F.col("guid")))
        count = F.sum(F.when(is_rule, F.col("candidates")))
        return F.when(
            count > 0,
            F.struct(
                F.lit(rule).alias("rule"), min_guid.alias("guid"), count.alias("count")
            ),
        )

    return (
        lookup(
            orphans.select("transaction_id", F.inline(orphan_keys)),
            candidates,
            ["key", "rule"],
        )
        .groupBy("transaction_id")
        .agg(F.coalesce(*map(aggregate_matches, _MATCH_RULES)).alias("best"))
        .select(
            "transaction_id",
            F.coalesce("best.rule", F.lit("none")).alias("match_rule"),
            F.col("best.guid").alias("matched_guid"),
            or_zero("best.count").alias("candidates"),
        )
    )
