"""Explicit schemas for every feed. Types are never inferred, so ids keep their leading zeros."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tieout.functions.numbers import nan_to_null


@dataclass(frozen=True)
class FeedSchema:
    """A feed's required columns and their types.

    ``day_column`` is the delivery date column of a daily feed. ``titles`` maps column names to the
    header names used in the source CSV files.
    """

    name: str
    columns: Mapping[str, str]
    day_column: str | None = None
    titles: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def without_nan(self, df: DataFrame) -> DataFrame:
        """Replace NaN with null in the feed's double columns, where it represents a missing value."""
        double_columns = [
            name for name, data_type in self.columns.items() if data_type == "double"
        ]
        return (
            df.withColumns({name: nan_to_null(name) for name in double_columns})
            if double_columns
            else df
        )


CUSTODIAN_LOTS = FeedSchema(
    "custodian_lots",
    {
        "snapshot_date": "date",
        "position_date": "date",
        "account_code": "string",
        "security_id": "string",
        "units": "double",
        "price": "double",
        "mv_local": "double",
    },
    "snapshot_date",
    {
        "position_date": "Date",
        "account_code": "AccountCode",
        "security_id": "SecurityID",
        "units": "Current",
        "price": "Price",
        "mv_local": "MV_Local",
    },
)

CUSTODIAN_SECURITIES = FeedSchema(
    "custodian_securities",
    {
        "snapshot_date": "date",
        "security_id": "string",
        "security_name": "string",
        "symbol": "string",
        "security_type_code": "string",
    },
    "snapshot_date",
    {
        "security_id": "SecurityID",
        "security_name": "SecurityName",
        "symbol": "Symbol",
        "security_type_code": "SecurityTypeCode",
    },
)

CUSTODIAN_ACCOUNTS = FeedSchema(
    "custodian_accounts",
    {
        "snapshot_date": "date",
        "account_code": "string",
        "account_name": "string",
        "custodian_name": "string",
        "client_code": "string",
    },
    "snapshot_date",
    {
        "account_code": "AccountCode",
        "account_name": "AccountName",
        "custodian_name": "CustodianName",
        "client_code": "ClientCode",
    },
)

CUSTODIAN_CLIENTS = FeedSchema(
    "custodian_clients",
    {"snapshot_date": "date", "client_id": "string", "household_id": "string"},
    "snapshot_date",
    {"client_id": "ClientID", "household_id": "HouseholdID"},
)

CUSTODIAN_TRANSACTIONS = FeedSchema(
    "custodian_transactions",
    {
        "snapshot_date": "date",
        "transaction_guid": "string",
        "account_code": "string",
        "security_id1": "string",
        "transaction_code": "string",
        "trade_date": "string",
        "quantity": "string",
        "amount": "string",
        "posted_at": "timestamp",
        "remark": "string",
    },
    "snapshot_date",
    {
        "transaction_guid": "TransactionGUID",
        "account_code": "AccountCode",
        "security_id1": "SecurityID1",
    },
)

BOOK_POSITIONS = FeedSchema(
    "book_positions",
    {
        "snapshot_date": "date",
        "position_date": "date",
        "account": "string",
        "instrument": "string",
        "scale": "double",
        "units": "double",
        "price": "double",
        "mv": "double",
        "is_dead": "string",
    },
    "snapshot_date",
    {"position_date": "date"},
)

BOOK_TRANSACTIONS = FeedSchema(
    "book_transactions",
    {
        "transaction_id": "bigint",
        "load_date": "date",
        "load_file": "string",
        "origin_id": "string",
        "custodian_account_id": "string",
        "trade_date": "date",
        "security_id": "string",
        "transaction_type": "string",
        "transaction_currency": "string",
        "is_cancelled": "string",
        "amount": "double",
        "quantity": "double",
        "trade_fx_rate": "double",
        "market_value": "double",
        "transfer_ref": "bigint",
        "remark": "string",
    },
    "load_date",
    {
        "origin_id": "Origin ID",
        "custodian_account_id": "Custodian Account ID",
        "trade_date": "Trade Date",
        "security_id": "Security",
        "transaction_type": "Book Transaction Type",
        "transaction_currency": "Transaction Currency",
        "is_cancelled": "Is Cancelled",
        "amount": "Book Transaction Amount",
        "quantity": "Book Transaction Quantity",
        "trade_fx_rate": "Trade FxRate",
        "market_value": "Market Value in Transaction Currency",
    },
)

INSTRUMENTS = FeedSchema(
    "instruments",
    {
        "instrument_id": "string",
        "instrument_name": "string",
        "currency": "string",
        "uom": "double",
    },
    titles={
        "instrument_id": "InstrumentID",
        "instrument_name": "Name",
        "currency": "Currency",
        "uom": "UoM",
    },
)

SECURITY_PRICES = FeedSchema(
    "security_prices",
    {
        "security_id": "string",
        "price_date": "date",
        "close_price": "double",
        "loaded_at": "timestamp",
    },
    titles={
        "security_id": "firm_provided_key",
        "price_date": "date",
        "close_price": "close",
    },
)

FX_RATES = FeedSchema(
    "fx_rates",
    {
        "rate_date": "date",
        "base_currency": "string",
        "foreign_currency": "string",
        "close_rate": "double",
    },
    titles={
        "rate_date": "date",
        "base_currency": "base__name",
        "foreign_currency": "foreign__name",
        "close_rate": "close",
    },
)

# Reconciliation output from an external system, with match flags for each holding. Any extra column
# named ``<metric>_reconciled`` is also treated as a match flag.
EXTERNAL_RECON = FeedSchema(
    "external_recon",
    {
        "file_path": "string",
        "account": "string",
        "instrument": "string",
        "units_reconciled": "boolean",
        "price_reconciled": "boolean",
        "mv_clean_reconciled": "boolean",
        "book_mv_clean": "double",
        "custodian_mv_clean": "double",
    },
)

# Standard NAV history measures and their header names, in report order.
NAV_MEASURE_HEADERS = {
    "net_deposits": "Net Deposits",
    "net_additions": "Net Additions",
    "gain": "Gain",
    "fees": "Fees",
    "expenses": "Expenses",
    "market_value_eop": "Market Value EoP",
    "total_return": "Total Return",
}
NAV_MEASURES = tuple(NAV_MEASURE_HEADERS)

# Histories may include extra measures. Exceeding this limit indicates that data values were read as headers.
MAX_NAV_MEASURES = 1000

# Entity hierarchy levels, mapped to the header name of the id column in each level's NAV files.
LEVEL_ID_HEADERS = {
    "accounts": "Account ID",
    "clients": "Client ID",
    "households": "Household ID",
}
ENTITY_LEVELS = tuple(LEVEL_ID_HEADERS)

NAV_HISTORY = FeedSchema(
    "nav_history",
    {
        "environment": "string",
        "entity_level": "string",
        "file_name": "string",
        "file_header": "string",
        "entity_key": "string",
        "nav_date": "date",
        **dict.fromkeys(NAV_MEASURES, "double"),
    },
    titles={"nav_date": "Date", **NAV_MEASURE_HEADERS},
)

SERVICE_REPLIES = FeedSchema(
    "service_replies",
    {
        "reply_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "entity_level": "string",
        "entity_id": "string",
        "http_status": "int",
        "request_json": "string",
        "response_json": "string",
    },
)

# Response log for the same night from the baseline environment, which runs the older version.
BASELINE_REPLIES = replace(SERVICE_REPLIES, name="baseline_replies")

CUSTODIAN_FEEDS = (
    CUSTODIAN_LOTS,
    CUSTODIAN_SECURITIES,
    CUSTODIAN_TRANSACTIONS,
    CUSTODIAN_ACCOUNTS,
    CUSTODIAN_CLIENTS,
)
