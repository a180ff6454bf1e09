"""Column expressions for parsing nested JSON reports.

A report has a tree of ``categories`` (its columns) and a tree of ``items`` (its rows)::

    category = {id, name, value_type, options?: {hidden}, categories?: [category]}
    item     = {data: [{category_id, value?}], items?: [item], benchmarks?: [item]}

Each node is parsed with a fixed schema that leaves its children as JSON strings, to be parsed at the next level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.dates import epoch_millis_to_timestamp, parse_date
from tieout.functions.deep_json import stringify_deep_objects, may_exceed_parser_depth
from tieout.functions.text import from_json_strict, matches_fully
from tieout.functions.trees import array_nesting, bind_once, flatten_preorder

_CATEGORY_SCHEMA = "id string, name string, value_type string, options struct<hidden: boolean>, categories array<string>"
CELL_TYPE = "struct<category_id: string, text: string, value: string>"
_ITEM_SCHEMA = f"data array<{CELL_TYPE}>, items array<string>, benchmarks array<string>"
_METRIC_TYPE = "struct<slug: string, order: double, date_range: struct<start_date: string, end_date: string>>"


def _coalesce_to_empty_array(elements: Column) -> Column:
    return F.coalesce(elements, F.array())


def _max_tree_depth(report: Column, tree_field: str) -> Column:
    """Return an upper bound on the depth below the roots, given that each level is nested in an array of its parent."""
    return F.coalesce(
        report["levels"], array_nesting(F.array_join(report[tree_field], ""))
    )


def _rename_string_value_keys(json_text: Column) -> Column:
    """Rename string-valued ``value`` keys to ``text``, first renaming existing ``text`` keys to avoid collisions."""
    without_text_keys = F.regexp_replace(json_text, r'"text"\s*:', '"_":')
    return F.regexp_replace(without_text_keys, r'"value"\s*:\s*"', '"text":"')


def parse_report(response_json: Column) -> Column:
    """Parse the top-level ``categories`` and ``items`` as JSON strings; null unless the body is an object with both arrays.

    A body that exceeds the parser's nesting limit is parsed in layers, and ``levels`` then holds an upper bound on its depth.
    """

    def parse(text: Column, levels: Column) -> Column:
        def validate_body(body: Column) -> Column:
            return F.when(
                body["categories"].isNotNull() & body["items"].isNotNull(),
                body.withField("levels", levels),
            )

        return bind_once(
            from_json_strict(
                text, "struct<categories: array<string>, items: array<string>>"
            ),
            validate_body,
        )

    deep_report = bind_once(
        stringify_deep_objects(response_json, _rename_string_value_keys),
        lambda json: parse(json["text"], F.shiftright(json["deepest"], 1)),
    )
    return F.coalesce(
        parse(response_json, F.lit(None).cast("int")),
        F.when(may_exceed_parser_depth(response_json), deep_report),
    )


def parse_categories(json_strings: Column) -> Column:
    """Parse one level of categories into structs, including hidden ones."""
    return F.transform(json_strings, lambda text: F.from_json(text, _CATEGORY_SCHEMA))


def visible_categories(report: Column) -> Column:
    """Flatten the categories in preorder, skipping hidden subtrees. ``top_id`` is the top-level ancestor."""

    def parse_level(
        json_strings: Column, depth: Column, parent_id: Column, top_id: Column | None
    ) -> Column:
        def to_node(category: Column) -> Column:
            return F.struct(
                depth.alias("depth"),
                category["id"].alias("category_id"),
                category["name"].alias("category_name"),
                category["value_type"].alias("value_type"),
                parent_id.alias("parent_id"),
                (category["id"] if top_id is None else top_id).alias("top_id"),
                category["categories"].alias("children"),
                category["categories"].isNotNull().alias("folded"),
            )

        visible = F.filter(
            parse_categories(json_strings),
            lambda category: ~category["options"]["hidden"].eqNullSafe(True),
        )
        return F.transform(visible, to_node)

    def parse_children(parent: Column) -> Column:
        return parse_level(
            parent["children"],
            parent["depth"] + 1,
            parent["category_id"],
            parent["top_id"],
        )

    roots = parse_level(
        report["categories"], F.lit(1), F.lit(None).cast("string"), None
    )
    return flatten_preorder(
        roots, parse_children, _max_tree_depth(report, "categories")
    )


def item_nodes(report: Column) -> Column:
    """Flatten the report's rows in preorder: each node, then its items, then its benchmarks.

    ``path`` holds the sibling index at every level. A benchmark has the same depth as the node it is
    compared with. Each entry in ``cells`` stores a string in ``text`` and any other JSON literal in
    ``value``, so that the string "12.5" is not mistaken for a number.
    """

    def parse_level(
        json_strings: Column,
        parent_path: Column,
        parent_depth: Column,
        in_benchmark: Column,
        item_count: Column,
    ) -> Column:
        def to_node(item: Column, index: Column) -> Column:
            children = F.concat(
                _coalesce_to_empty_array(item["items"]),
                _coalesce_to_empty_array(item["benchmarks"]),
            )
            return F.struct(
                F.concat(parent_path, F.array(index)).alias("path"),
                F.when(index < item_count, parent_depth + 1)
                .otherwise(parent_depth)
                .alias("depth"),
                (in_benchmark | (index >= item_count)).alias("is_benchmark"),
                _coalesce_to_empty_array(item["data"]).alias("cells"),
                F.size(_coalesce_to_empty_array(item["items"])).alias("item_count"),
                children.alias("children"),
                (F.size(children) > 0).alias("folded"),
            )

        return F.transform(
            json_strings,
            lambda text, index: bind_once(
                F.from_json(text, _ITEM_SCHEMA), lambda item: to_node(item, index)
            ),
        )

    def parse_children(node: Column) -> Column:
        return parse_level(
            node["children"],
            node["path"],
            node["depth"],
            node["is_benchmark"],
            node["item_count"],
        )

    normalized_items = F.transform(report["items"], _rename_string_value_keys)
    roots = parse_level(
        normalized_items,
        F.array().cast("array<int>"),
        F.lit(0),
        F.lit(False),
        F.size(report["items"]),
    )
    return flatten_preorder(roots, parse_children, _max_tree_depth(report, "items"))


def get_last_cell(cells: Column, category_id: Column | str) -> Column:
    """Return the last cell for a category, or null if there is none. Earlier duplicates are ignored."""
    position_from_end = F.array_position(
        F.reverse(cells["category_id"]), category_id
    ).cast("int")
    return F.get(cells, F.size(cells) - position_from_end)


def get_visible_cells(cells: Column, visible_ids: Column) -> Column:
    """Filter cells to visible categories and deduplicate them, keeping the last cell per category."""
    matched_ids = F.array_intersect(cells["category_id"], visible_ids)
    all_visible_and_unique = F.size(matched_ids) == F.size(cells)
    return F.when(all_visible_and_unique, cells).otherwise(
        F.transform(matched_ids, lambda category_id: get_last_cell(cells, category_id))
    )


def is_date_category(category_id: Column) -> Column:
    """Return whether the id equals "date", ignoring case."""
    return (F.octet_length(category_id) == len("date")) & matches_fully(
        category_id, "(?i)date"
    )


def cell_number(cell: Column) -> Column:
    """Return the cell's value if it is a JSON number, otherwise null."""
    return cell["value"].try_cast("double")


def cell_integer(cell: Column) -> Column:
    """Return the cell's value if it is a JSON integer, otherwise null."""
    return cell["value"].try_cast("bigint")


def to_typed_columns(cell: Column) -> list[Column]:
    """Map a cell's value to the number, text or timestamp column matching its type. Integer dates are epoch milliseconds."""
    millis = F.when(is_date_category(cell["category_id"]), cell_integer(cell))
    return [
        F.when(millis.isNull(), cell_number(cell)).alias("value_number"),
        cell["text"].alias("value_text"),
        epoch_millis_to_timestamp(millis).alias("value_time"),
    ]


def metric_category_id(slug: Column, start: Column, end: Column) -> Column:
    """Return the category id of a requested metric in the response. Custom periods have their date range appended."""
    start_date = parse_date(start).cast("string")
    end_date = parse_date(end).cast("string")
    slug_with_period = F.concat(
        slug, F.lit("|from_"), start_date, F.lit("_to_"), end_date
    )
    return F.coalesce(F.when(slug.endswith("custom-period"), slug_with_period), slug)


def requested_metrics(request_json: Column) -> Column:
    """Return the ``category_id`` and ``order`` of each metric selected in the request."""

    def to_metric_struct(metric: Column) -> Column:
        category_id = metric_category_id(
            metric["slug"],
            metric["date_range"]["start_date"],
            metric["date_range"]["end_date"],
        )
        return F.struct(
            category_id.alias("category_id"),
            F.coalesce(metric["order"], F.lit(0.0)).alias("order"),
        )

    request = from_json_strict(
        request_json, f"struct<metrics: struct<selected: array<{_METRIC_TYPE}>>>"
    )
    return F.transform(
        _coalesce_to_empty_array(request["metrics"]["selected"]), to_metric_struct
    )


def hides_empty_rows(request_json: Column) -> Column:
    """Return whether the request asks to hide rows with no numeric values."""
    request = from_json_strict(
        request_json, "struct<display_data: struct<hide_empty_rows: boolean>>"
    )
    return request["display_data"]["hide_empty_rows"].eqNullSafe(True)
