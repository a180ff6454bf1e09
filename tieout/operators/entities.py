"""Parse the reporting service's entity list, build report requests and classify the responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.logic import first_matching_label
from tieout.functions.numbers import or_zero
from tieout.functions.text import from_json_strict
from tieout.operators.joins import anti_join, lookup
from tieout.operators.nested_reports import parsed_body

ENTITY_LIST_COLUMNS = ["entity_level", "entity_key", "entity_id"]
SERVICE_ID_COLUMNS = ["entity_id", "entity_level"]

ENTITY_LIST_SCHEMA = "entity_level string, page_offset bigint, page_place int, entity_key string, entity_id string"


def parse_entity_pages(pages: DataFrame) -> DataFrame:
    """Parse a paginated listing into one row per entry, using the first valid response for each page."""
    entry_schema = "struct<firm_provided_key: string, entity_id: string>"
    page = from_json_strict(F.col("response_json"), "struct<results: array<string>>")
    entries = F.transform(
        page["results"], lambda entry_json: F.from_json(entry_json, entry_schema)
    )
    offset = from_json_strict(F.col("request_json"), "struct<offset: bigint>")["offset"]
    return (
        pages.where("http_status = 200")
        .select(
            "entity_level",
            "reply_id",
            offset.alias("page_offset"),
            F.explode(F.array(entries)).alias("entries"),
        )
        .where("page_offset is not null and entries is not null")
        .groupBy("entity_level", "page_offset")
        .agg(F.min_by("entries", "reply_id").alias("entries"))
        .select(
            "entity_level",
            "page_offset",
            F.posexplode("entries").alias("place", "entry"),
        )
        .selectExpr(
            "entity_level",
            "page_offset",
            "place + 1 as page_place",
            "entry.firm_provided_key as entity_key",
            "entry.entity_id",
        )
    )


def deduplicate_entities(listing: DataFrame) -> DataFrame:
    """Return the distinct entities that have a level, a firm-provided key and a service ID."""
    return listing.select(*ENTITY_LIST_COLUMNS).dropna().distinct()


def _literal_struct(**fields: Column | str | bool) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def build_nav_requests(
    entities: DataFrame, currency: str, report_date: date
) -> DataFrame:
    """Build the JSON request for each entity's monthly NAV report since inception."""

    def build_payload(selected_entities: Column) -> Column:
        empty_selection = _literal_struct(selected=F.array().cast("array<string>"))
        since_inception = _literal_struct(
            value="since_inception", label="Since Inception"
        )
        return F.to_json(
            _literal_struct(
                options=_literal_struct(
                    time_series="monthly",
                    single_result=True,
                    date_range=since_inception,
                ),
                control=_literal_struct(selected_entities=selected_entities),
                settings=_literal_struct(
                    currency=currency,
                    date=_literal_struct(
                        date=report_date.isoformat(), value="specificDate"
                    ),
                ),
                groups=empty_selection,
                metrics=empty_selection,
            )
        )

    account_payload = build_payload(
        _literal_struct(accounts_or_positions=F.array(F.array("entity_id")))
    )
    owner_payload = build_payload(F.create_map("entity_level", F.array("entity_id")))
    return (
        entities.select("entity_level", "entity_id")
        .dropna()
        .distinct()
        .withColumn(
            "request_json",
            F.when(F.col("entity_level") == "accounts", account_payload).otherwise(
                owner_payload
            ),
        )
    )


def with_outcome(entities: DataFrame, final_responses: DataFrame) -> DataFrame:
    """Join each entity to its final response and add an ``outcome``: ``ok``, or why there is no usable report.

    A request that hit a transport error has no HTTP status and is classified as ``failed``.
    """
    status = F.col("http_status")
    body = F.col("response_json")
    outcome_conditions = {
        "not_ready": status == 202,
        "failed": ~status.eqNullSafe(200),
        "empty": body.isNull() | F.trim(body).isin("", "{}"),
        "unreadable": parsed_body().isNull(),
    }
    classified = final_responses.withColumn(
        "outcome", first_matching_label(outcome_conditions, "ok")
    )
    return lookup(entities, classified, SERVICE_ID_COLUMNS).select(
        *ENTITY_LIST_COLUMNS,
        or_zero("tries").alias("tries"),
        "reply_id",
        "http_status",
        F.coalesce("outcome", F.lit("no_reply")).alias("outcome"),
        "response_json",
    )


def filter_allowed_entities(entities: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Keep the entities whose key is on their level's allow list. Levels without a list are unrestricted."""
    allowed_keys = allow_list.select("entity_key", "entity_level").dropna().distinct()
    restricted_levels = allowed_keys.select("entity_level").distinct()
    flagged = lookup(
        entities,
        restricted_levels.withColumn("is_restricted", F.lit(True)),
        restricted_levels.columns,
    )
    flagged = lookup(
        flagged,
        allowed_keys.withColumn("is_allowed", F.lit(True)),
        allowed_keys.columns,
    )
    return flagged.where("is_allowed or is_restricted is null").select(
        *entities.columns
    )


def find_entities_without_file(entities: DataFrame, nav: DataFrame) -> DataFrame:
    """Return the entities for which the NAV table has no rows from a file named ``<entity_key>.csv``."""
    expected_files = entities.withColumn(
        "file_name", F.concat("entity_key", F.lit(".csv"))
    )
    return anti_join(expected_files, nav, ["file_name", "entity_level"]).drop(
        "file_name"
    )
