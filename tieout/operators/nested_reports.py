"""Flatten a table of nested JSON reports into tabular DataFrames.

Each report is parsed by the task that reads it, so flattening needs no shuffle. Operations that relate
rows within a report shuffle only narrow, already flattened rows.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions import report_json
from tieout.functions.dates import (
    epoch_millis_to_date,
    epoch_millis_to_timestamp,
    parse_iso_date,
)
from tieout.functions.numbers import MONEY_PLACES, Amount
from tieout.functions.report_json import (
    CELL_TYPE,
    cell_integer,
    cell_number,
    is_date_category,
    get_last_cell,
    to_typed_columns,
)
from tieout.functions.text import csv_line, parse_number
from tieout.functions.trees import bind_once
from tieout.sources.schemas import NAV_MEASURES

# The category that holds a row's label, and the value types treated as numeric.
_NAME_CATEGORY = "name"
_NUMERIC_TYPES = ("decimal", "integer")

HOLDINGS_MEASURES = ("market_value", "quantity", "return_mtd", "return_ytd")

_NAV_MEASURE_FIELDS = ", ".join(f"{measure}: double" for measure in NAV_MEASURES)
NAV_ROWS_TYPE = f"array<struct<row_no: int, nav_date: date, {_NAV_MEASURE_FIELDS}, other_cells: array<{CELL_TYPE}>>>"
NAV_COLUMNS_TYPE = (
    "array<struct<category_id: string, category_name: string, is_numeric: boolean>>"
)


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark does not inline them into each downstream use."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def get_category_id(measure: str) -> str:
    """Convert a measure's column name to its report category ID."""
    return measure.replace("_", "-")


@cache
def parsed_body() -> Column:
    """Parse the report in ``response_json``, returning null if it contains no report."""
    return report_json.parse_report(F.col("response_json"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Filter to HTTP 200 replies and add the parsed ``report``, which is null if the body is not a report."""
    return _with_columns_no_inline(
        replies.where("http_status = 200"), report=parsed_body()
    )


def _parse_valid_reports(replies: DataFrame) -> DataFrame:
    return parse_replies(replies).where("report is not null")


@cache
def _visible_categories() -> Column:
    return report_json.visible_categories(F.col("report"))


def _visible_ids() -> Column:
    return F.array_compact(_visible_categories()["category_id"])


@cache
def _report_nodes() -> Column:
    return report_json.item_nodes(F.col("report"))


def _explode_nodes(
    reports: DataFrame, nodes: Column, *passthrough_columns: str
) -> DataFrame:
    exploded = reports.select(
        *passthrough_columns, F.posexplode(nodes).alias("place", "node")
    )
    return exploded.selectExpr(*passthrough_columns, "place + 1 as row_no", "node.*")


def _explode_nodes_with_visible_cells(
    replies: DataFrame, *passthrough_columns: str
) -> DataFrame:
    nodes = _explode_nodes(
        _with_columns_no_inline(
            _parse_valid_reports(replies), visible_ids=_visible_ids()
        ),
        _report_nodes(),
        *passthrough_columns,
        "visible_ids",
    )
    return _with_columns_no_inline(
        nodes, shown=report_json.get_visible_cells(F.col("cells"), F.col("visible_ids"))
    )


def extract_report_columns(replies: DataFrame) -> DataFrame:
    """Return the visible categories of each report, numbered in depth-first order."""
    columns = _parse_valid_reports(replies).select(
        "reply_id", F.posexplode(_visible_categories()).alias("place", "category")
    )
    return columns.selectExpr("reply_id", "place + 1 as column_no", "category.*").drop(
        "top_id", "children", "folded"
    )


@cache
def _display_columns() -> Column:
    """Sort the visible categories for display: unrequested subtrees first, then requested ones by their ``order``."""

    def sort_categories(metrics: Column) -> Column:
        def build_sort_key(category: Column, index: Column) -> Column:
            return F.struct(
                get_last_cell(metrics, category["top_id"])["order"].alias("order"),
                (index + 1).alias("column_no"),
                category["category_id"].alias("category_id"),
                category["category_name"].alias("category_name"),
            )

        return F.sort_array(F.transform(_visible_categories(), build_sort_key))

    return bind_once(
        report_json.requested_metrics(F.col("request_json")), sort_categories
    )


def order_columns(replies: DataFrame) -> DataFrame:
    """Return the display position of each column from ``extract_report_columns``, based on the requested metrics."""
    columns = _parse_valid_reports(replies).select(
        "reply_id", F.posexplode(_display_columns()).alias("place", "shown")
    )
    return columns.selectExpr(
        "reply_id",
        "shown.column_no",
        "shown.category_id",
        "place + 1 as display_no",
        "shown.order is not null as requested",
    )


def flatten_items(replies: DataFrame) -> DataFrame:
    """Flatten each report to one row per node, numbered in pre-order, with its parent's row number."""
    nodes = _explode_nodes(
        _parse_valid_reports(replies), _report_nodes(), "reply_id"
    ).withColumns(
        {
            "parent_path": F.slice("path", 1, F.size("path") - 1),
            "cell_count": F.size("cells"),
        }
    )
    # In pre-order, a parent immediately precedes its first child.
    first_sibling = F.min("row_no").over(Window.partitionBy("reply_id", "parent_path"))
    parent_row_no = F.nullif(first_sibling - 1, F.lit(0)).alias("parent_row_no")
    return nodes.select(
        "reply_id", "row_no", parent_row_no, "depth", "is_benchmark", "cell_count"
    )


def extract_report_cells(replies: DataFrame) -> DataFrame:
    """Return one row per node and visible cell, with the value typed as a number, text or timestamp."""
    cells = _explode_nodes_with_visible_cells(replies, "reply_id").select(
        "reply_id", "row_no", F.explode("shown").alias("cell")
    )
    return cells.select(
        "reply_id", "row_no", "cell.category_id", *to_typed_columns(F.col("cell"))
    )


def _name_level_count(nodes: Column) -> Column:
    return F.coalesce(
        F.array_max(F.filter(nodes, lambda node: ~node["is_benchmark"])["depth"]),
        F.lit(1),
    )


def extract_name_levels(replies: DataFrame) -> DataFrame:
    """Return an array per node with one element per report level: the node's name at its depth, null elsewhere."""
    reports_with_names = _parse_valid_reports(replies).where(
        F.array_contains(_visible_ids(), _NAME_CATEGORY)
    )
    reports = _with_columns_no_inline(
        reports_with_names, nodes=_report_nodes()
    ).withColumn("levels", _name_level_count(F.col("nodes")))
    name = get_last_cell(F.col("cells"), _NAME_CATEGORY)["text"]
    level_names = F.transform(
        F.sequence(F.lit(1), "levels"),
        lambda level: F.when(level == F.col("depth"), name),
    )
    nodes = _explode_nodes(reports, F.col("nodes"), "reply_id", "levels")
    return nodes.select(
        "reply_id", "row_no", "levels", level_names.alias("level_names")
    )


def _extract_holdings_nodes(replies: DataFrame) -> DataFrame:
    return _explode_nodes_with_visible_cells(
        replies.where("endpoint = 'holdings'"), "reply_id", "entity_level", "entity_id"
    )


def _measure_value(measure: str) -> Column:
    return cell_number(get_last_cell(F.col("shown"), get_category_id(measure)))


def build_holdings_table(replies: DataFrame) -> DataFrame:
    """Flatten all holdings reports to one row per node, mapping cells to a fixed schema."""
    date_cells = F.filter("shown", lambda cell: is_date_category(cell["category_id"]))
    timestamps = F.transform(
        date_cells, lambda cell: epoch_millis_to_timestamp(cell_integer(cell))
    )
    return _extract_holdings_nodes(replies).select(
        "reply_id",
        "row_no",
        "entity_level",
        "entity_id",
        "depth",
        "is_benchmark",
        get_last_cell(F.col("shown"), _NAME_CATEGORY)["text"].alias("item_name"),
        F.array_max(timestamps).alias("as_of"),
        *[_measure_value(measure).alias(measure) for measure in HOLDINGS_MEASURES],
    )


def find_subtotal_breaks(replies: DataFrame, threshold: float = 1) -> DataFrame:
    """Find groups in holdings reports whose market value differs from the sum of their descendant leaves.

    Each leaf is exploded to one row per ancestor path and each group is keyed by its own path, so a single
    aggregation sums all levels.
    """
    is_leaf = F.col("item_count") == 0
    market_value = F.col("market_value")
    rollup_levels = F.when(is_leaf, F.sequence(F.lit(1), F.col("depth") - 1)).otherwise(
        F.array("depth")
    )
    leaf_total = Amount.stored("summed", MONEY_PLACES)
    difference = Amount.of("stated_value", MONEY_PLACES) - leaf_total
    return (
        _extract_holdings_nodes(replies)
        .where("not is_benchmark and (depth > 1 or item_count > 0)")
        .withColumn("market_value", _measure_value("market_value"))
        .withColumn("level", F.explode(rollup_levels))
        .groupBy("reply_id", F.slice("path", 1, F.col("level")).alias("group"))
        .agg(
            F.min("row_no").alias("row_no"),
            F.min("depth").alias("depth"),
            F.count_if(is_leaf).alias("leaves"),
            F.max(F.when(~is_leaf, market_value)).alias("stated_value"),
            *Amount.of(F.when(is_leaf, market_value), MONEY_PLACES)
            .total()
            .columns("summed"),
        )
        .where(difference.exceeds(threshold))
        .withColumns(
            {"leaf_value": leaf_total.to_double(), "difference": difference.to_double()}
        )
        .drop("group", leaf_total.exact, leaf_total.excess)
    )


def _visibility_category_ids() -> Column:
    """Return the IDs of the categories that determine row visibility.

    A row needs a value in at least one of them to be visible. An empty array means that all rows are visible.
    """
    categories = report_json.parse_categories(F.col("report.categories"))
    numeric_categories = F.filter(
        categories, lambda category: category["value_type"].isin(*_NUMERIC_TYPES)
    )
    return F.when(
        report_json.hides_empty_rows(F.col("request_json")), numeric_categories["id"]
    ).otherwise(F.array())


def _is_row_visible(cells: Column) -> Column:
    def has_value(category_id: Column) -> Column:
        cell = get_last_cell(cells, category_id)
        return (cell_number(cell) != 0) | (cell["text"] != "")

    return (F.size("deciding_ids") == 0) | F.exists("deciding_ids", has_value)


def hide_empty_items(replies: DataFrame) -> DataFrame:
    """Drop nodes whose numeric columns are all empty or 0, if the request asks for it, and renumber the rest."""
    reports = _with_columns_no_inline(
        _parse_valid_reports(replies), deciding_ids=_visibility_category_ids()
    )
    visible_row_no = F.row_number().over(
        Window.partitionBy("reply_id").orderBy("row_no")
    )
    return (
        _explode_nodes(reports, _report_nodes(), "reply_id", "deciding_ids")
        .where(_is_row_visible(F.col("cells")))
        .select("reply_id", "row_no", "depth", visible_row_no.alias("shown_no"))
    )


def _parse_nav_number(cell: Column) -> Column:
    return F.coalesce(cell_number(cell), parse_number(cell["text"], signs="-"))


@cache
def nav_rows() -> Column:
    """Parse the nodes of a NAV ``report`` into an array of date and measure structs; numbers may arrive as text.

    Cells from all other visible columns are preserved unchanged in ``other_cells``.
    """

    def parse_date(cell: Column) -> Column:
        return F.coalesce(
            bind_once(cell_integer(cell), epoch_millis_to_date),
            parse_iso_date(cell["text"]),
        )

    def parse_node(cells: Column, node_index: Column, id_groups: Column) -> Column:
        def filter_cells(category_ids: Column) -> Column:
            return F.filter(
                cells, lambda cell: F.array_contains(category_ids, cell["category_id"])
            )

        return bind_once(
            F.transform(
                id_groups["measures"],
                lambda category_id: bind_once(
                    get_last_cell(cells, category_id), _parse_nav_number
                ),
            ),
            lambda measure_values: F.struct(
                (node_index + 1).alias("row_no"),
                bind_once(
                    F.try_element_at(filter_cells(id_groups["dates"]), F.lit(-1)),
                    parse_date,
                ).alias("nav_date"),
                *[
                    measure_values[index].alias(measure)
                    for index, measure in enumerate(NAV_MEASURES)
                ],
                filter_cells(id_groups["others"]).alias("other_cells"),
            ),
        )

    def group_category_ids(visible_ids: Column) -> Column:
        measure_ids = F.lit([get_category_id(measure) for measure in NAV_MEASURES])
        return F.struct(
            F.filter(visible_ids, is_date_category).alias("dates"),
            F.transform(
                measure_ids,
                lambda measure_id: F.when(
                    F.array_contains(visible_ids, measure_id), measure_id
                ),
            ).alias("measures"),
            F.array_except(visible_ids, measure_ids).alias("others"),
        )

    def parse_nodes(id_groups: Column) -> Column:
        return F.transform(
            _report_nodes(),
            lambda node, node_index: parse_node(node["cells"], node_index, id_groups),
        )

    return bind_once(bind_once(_visible_ids(), group_category_ids), parse_nodes)


@cache
def nav_columns() -> Column:
    """Return metadata for the visible columns of a NAV ``report``, in order."""

    def build_column_metadata(category: Column) -> Column:
        fields = [
            category[name].alias(name) for name in ("category_id", "category_name")
        ]
        return F.struct(
            *fields, category["value_type"].isin(*_NUMERIC_TYPES).alias("is_numeric")
        )

    return F.transform(_visible_categories(), build_column_metadata)


def nav_value(category_id: str) -> Column:
    """Return a category's numeric value from a flattened ``nav_rows`` row, using its measure column or ``other_cells``."""
    measures_by_id = {get_category_id(measure): measure for measure in NAV_MEASURES}
    if category_id in measures_by_id:
        return F.col(measures_by_id[category_id])
    return bind_once(
        get_last_cell(F.col("other_cells"), category_id), _parse_nav_number
    )


def _sheet_layout() -> Column:
    """Return a report's spreadsheet columns, each with its category ID, title and, for name columns, level."""

    def expand_category(category: Column) -> Column:
        def build_column_spec(level: Column, title: Column) -> Column:
            return F.struct(
                category["category_id"].alias("category_id"),
                level.alias("level"),
                title.alias("title"),
            )

        title = F.coalesce(category["category_name"], category["category_id"])
        levels = F.sequence(F.lit(1), _name_level_count(F.col("nodes")))
        level_columns = F.transform(
            levels,
            lambda level: build_column_spec(
                level, F.concat_ws(" ", title, level.cast("string"))
            ),
        )
        return F.when(
            category["category_id"] == _NAME_CATEGORY, level_columns
        ).otherwise(F.array(build_column_spec(F.lit(None), title)))

    return F.flatten(F.transform(_display_columns(), expand_category))


def _format_sheet_line(node: Column) -> Column:
    def get_cell_for_column(column_spec: Column) -> Column:
        matches_depth = F.coalesce(column_spec["level"], node["depth"]) == node["depth"]
        return F.when(
            matches_depth, get_last_cell(node["cells"], column_spec["category_id"])
        )

    def format_cell(cell: Column) -> Column:
        *_, timestamp = to_typed_columns(cell)
        utc_timestamp = F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(timestamp),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
        return F.coalesce(utc_timestamp.cast("string"), cell["value"], cell["text"])

    return csv_line(
        F.transform(F.transform("layout", get_cell_for_column), format_cell)
    )


def render_wide_sheets(replies: DataFrame, hide_empty_rows: bool = False) -> DataFrame:
    """Render each report as CSV text, with its own ``header`` and an array of ``lines``.

    Columns are in display order. The name is split into one column per level so that rows appear
    indented in a spreadsheet.
    """
    reports = _with_columns_no_inline(
        _with_columns_no_inline(_parse_valid_reports(replies), nodes=_report_nodes()),
        layout=_sheet_layout(),
    )
    if hide_empty_rows:
        visible_nodes = F.filter("nodes", lambda node: _is_row_visible(node["cells"]))
        reports = _with_columns_no_inline(
            reports, deciding_ids=_visibility_category_ids()
        ).withColumn("nodes", visible_nodes)
    return reports.select(
        "reply_id",
        "endpoint",
        csv_line(F.col("layout.title")).alias("header"),
        F.size("layout").alias("column_count"),
        F.transform("nodes", _format_sheet_line).alias("lines"),
    )
