"""Build the account, client and household hierarchy and detect changes to it."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.joins import lookup, lookup_all

HIERARCHY_COLUMNS = [
    "account_id",
    "account_name",
    "custodian",
    "client_id",
    "household_id",
]


def _join_accounts_to_clients(
    accounts: DataFrame, clients: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    renamed = accounts.withColumnsRenamed(
        {"account_code": "account_id", "custodian_name": "custodian"}
    )
    return join_fn(
        renamed,
        clients.withColumn("client_code", F.col("client_id")),
        ["client_code"],
        nulls_match=True,
    )


def build_hierarchy(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join accounts to their clients. Duplicate master rows are kept and fan out in the join."""
    accounts = accounts.select(
        "account_code", "account_name", "custodian_name", "client_code"
    )
    return _join_accounts_to_clients(
        accounts, clients.select("client_id", "household_id"), lookup_all
    ).select(*HIERARCHY_COLUMNS)


def build_weighted_hierarchy(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the rows of ``build_hierarchy``, counting duplicates in ``copies`` instead of materializing them."""
    accounts = accounts.groupBy(
        "account_code", "account_name", "custodian_name", "client_code"
    ).count()
    clients = clients.groupBy("client_id", "household_id").agg(
        F.count("*").alias("client_rows")
    )
    row_count = F.col("count") * F.coalesce("client_rows", F.lit(1))
    return _join_accounts_to_clients(accounts, clients).select(
        *HIERARCHY_COLUMNS, row_count.alias("copies")
    )


def get_account_households(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one household per account that has one, taking the minimum ID if master records conflict."""
    min_household_id = F.min("household_id").alias("household_id")
    return (
        _join_accounts_to_clients(
            accounts.select("account_code", "client_code"),
            clients.groupBy("client_id").agg(min_household_id),
        )
        .where("household_id is not null")
        .groupBy("account_id")
        .agg(min_household_id)
    )


def get_account_custodians(accounts: DataFrame) -> DataFrame:
    """Return one custodian per account, taking the minimum name if master records conflict."""
    return accounts.groupBy(F.col("account_code").alias("account_id")).agg(
        F.min("custodian_name").alias("custodian")
    )


def _detect_link_changes(
    master: DataFrame, level: str, key: str, link_columns: Mapping[str, str]
) -> DataFrame:
    entity_window = Window.partitionBy("entity_key").orderBy("changed_on")
    comparisons = [
        F.struct(
            F.lit(link).alias("link"),
            F.lag(link).over(entity_window).alias("before"),
            F.col(link).alias("after"),
        )
        for link in link_columns
    ]
    return (
        master.where(F.col(key).isNotNull())
        .groupBy(
            F.col(key).alias("entity_key"), F.col("snapshot_date").alias("changed_on")
        )
        .agg(*[F.min(column).alias(link) for link, column in link_columns.items()])
        .withColumns(
            {
                "compared": F.array(comparisons),
                "last_listed_on": F.lag("changed_on").over(entity_window),
            }
        )
        .where("last_listed_on is not null")
        .select(
            F.lit(level).alias("entity_level"),
            "entity_key",
            "last_listed_on",
            "changed_on",
            F.inline("compared"),
        )
        .where("not before <=> after")
    )


def detect_hierarchy_changes(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Detect changes to an account's custodian or client, or a client's household, across all master snapshots.

    Each entity is compared with the last snapshot that contained it. Conflicting values resolve to the minimum.
    """
    account_changes = _detect_link_changes(
        accounts,
        "accounts",
        "account_code",
        {"custodian": "custodian_name", "client": "client_code"},
    )
    return account_changes.union(
        _detect_link_changes(
            clients, "clients", "client_id", {"household": "household_id"}
        )
    )
