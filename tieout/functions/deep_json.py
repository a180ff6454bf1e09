"""Handle JSON that exceeds the Spark parser's nesting limit of 1,000 levels.

The document is split into layers of ``_LAYER_DEPTH`` levels, and each object that starts a new layer is encoded as a
JSON string. A reader that extracts array elements as strings and parses them one level at a time gets the same
strings as before, but never has to parse the full depth at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.text import from_json_strict
from tieout.functions.trees import bind_once

_MAX_PARSER_DEPTH = 1000

# Must be even so that, when objects and arrays alternate, layer boundaries always fall on array elements.
_LAYER_DEPTH = 900

# A token is a single bracket or the text between brackets. Flat objects (no nested brackets) are treated as text.
_FLAT_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++'
_TOKEN_PATTERN = rf"(?s)(?:{_FLAT_PATTERN}|\{{(?:{_FLAT_PATTERN})*+\}})++|."


def may_exceed_parser_depth(json_text: Column) -> Column:
    return F.regexp_count(json_text, F.lit(r"[\[{]")) >= _MAX_PARSER_DEPTH - 1


def _find_layer_boundaries(tokens: Column) -> Column:
    """Return the maximum nesting depth (``deepest``) and the indices of the tokens that open and close each layer."""

    def make_state(
        index: Column,
        depth: Column,
        max_depth: Column,
        open_indices: Column,
        close_indices: Column,
    ) -> Column:
        fields = {
            "place": index,
            "depth": depth,
            "deepest": max_depth,
            "opens": open_indices,
            "closes": close_indices,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def update_state(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        outer_depth = F.least(depth, acc["depth"])

        def append_if_boundary(field: str, bracket: str) -> Column:
            is_boundary = (
                (token == bracket)
                & (outer_depth > 0)
                & (outer_depth % _LAYER_DEPTH == 0)
            )
            return F.when(
                is_boundary, F.array_append(acc[field], acc["place"])
            ).otherwise(acc[field])

        max_depth = F.greatest(depth, acc["deepest"])
        return make_state(
            acc["place"] + 1,
            depth,
            max_depth,
            append_if_boundary("opens", "{"),
            append_if_boundary("closes", "}"),
        )

    empty_indices = F.array().cast("array<int>")
    return F.aggregate(
        tokens,
        make_state(F.lit(0), F.lit(0), F.lit(0), empty_indices, empty_indices),
        update_state,
    )


def _annotate_layers(tokens: Column, boundaries: Column) -> Column:
    def annotate_token(token: Column, index: Column) -> Column:
        opened = F.filter(boundaries["opens"], lambda boundary: boundary <= index)
        closed = F.filter(boundaries["closes"], lambda boundary: boundary < index)
        opens_layer = F.array_contains(boundaries["opens"], index)
        return F.struct(
            token.alias("text"),
            (F.size(opened) - F.size(closed)).alias("layer"),
            opens_layer.alias("opens"),
        )

    return F.transform(tokens, annotate_token)


def _inner_layers_are_valid(tokens: Column) -> Column:
    """Validate each inner layer by parsing its objects as one array, with 0 as a placeholder for next-layer objects."""

    def is_valid(layer: Column) -> Column:
        def render_token(token: Column) -> Column:
            token_text = F.when(
                token["opens"], F.concat(F.lit(","), token["text"])
            ).otherwise(token["text"])
            return F.when(token["layer"] == layer, token_text).when(
                token["opens"] & (token["layer"] == layer + 1), "0"
            )

        layer_json = F.concat(
            F.lit("[0"), F.array_join(F.transform(tokens, render_token), ""), F.lit("]")
        )
        return from_json_strict(layer_json, "array<string>").isNotNull()

    return F.forall(F.array_remove(F.array_distinct(tokens["layer"]), 0), is_valid)


def stringify_deep_objects(
    json_text: Column, rewrite_inner: Callable[[Column], Column]
) -> Column:
    """Encode deeply nested objects as JSON strings.

    Returns a struct of the rewritten JSON (``text``) and its original maximum depth (``deepest``), or null if any
    of those objects is malformed. ``rewrite_inner`` is applied to the text between brackets in every encoded object.
    """

    def escape_token(token: Column) -> Column:
        # Unicode escapes grow by five characters per layer, whereas backslash escapes would double in length.
        backslash = F.concat(F.lit("\\"), F.repeat(F.lit("u005c"), token["layer"] - 1))
        escaped = F.replace(
            rewrite_inner(token["text"]),
            F.lit("\\"),
            F.concat(backslash, F.lit("u005c")),
        )
        escaped = F.replace(escaped, F.lit('"'), F.concat(backslash, F.lit("u0022")))
        return F.when(token["layer"] > 0, escaped).otherwise(token["text"])

    def join_tokens(tokens: Column, boundaries: Column) -> Column:
        def escape_and_quote(token: Column, index: Column) -> Column:
            quote = escape_token(
                F.struct(F.lit('"').alias("text"), (token["layer"] - 1).alias("layer"))
            )
            closes_layer = F.array_contains(boundaries["closes"], index)
            return F.concat_ws(
                "",
                F.when(token["opens"], quote),
                escape_token(token),
                F.when(closes_layer, quote),
            )

        encoded_json = F.array_join(F.transform(tokens, escape_and_quote), "").alias(
            "text"
        )
        return F.when(
            _inner_layers_are_valid(tokens),
            F.struct(encoded_json, boundaries["deepest"].alias("deepest")),
        )

    def stringify_tokens(tokens: Column) -> Column:
        return bind_once(
            _find_layer_boundaries(tokens),
            lambda boundaries: bind_once(
                _annotate_layers(tokens, boundaries),
                lambda annotated: join_tokens(annotated, boundaries),
            ),
        )

    return bind_once(
        F.regexp_extract_all(json_text, F.lit(_TOKEN_PATTERN), 0), stringify_tokens
    )
