"""Column expressions for traversing trees of arbitrary depth within a single row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used repeatedly or in nested lambdas.

    Implemented as an ``aggregate`` over an empty array. A single-element ``transform`` also works, but copies its result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def array_nesting(json_text: Column) -> Column:
    """Return the maximum array nesting depth of a well-formed JSON string."""
    all_but_array_brackets = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]]++)++'
    brackets = F.split(F.regexp_replace(json_text, all_but_array_brackets, ""), "")

    def make_state(depth: Column, max_depth: Column) -> Column:
        return F.struct(
            depth.alias("depth"), F.greatest(depth, max_depth).alias("deepest")
        )

    def update_depth(acc: Column, bracket: Column) -> Column:
        return make_state(
            acc["depth"] + F.when(bracket == "[", 1).otherwise(-1), acc["deepest"]
        )

    return F.aggregate(brackets, make_state(F.lit(0), F.lit(0)), update_depth)[
        "deepest"
    ]


def flatten_preorder(
    roots: Column, get_children: Callable[[Column], Column], max_depth: Column
) -> Column:
    """Flatten a forest into a single array of nodes in preorder.

    Spark schemas cannot be recursive, so the tree is expanded one level per iteration: every node whose
    ``folded`` field is true is replaced in place by itself, with its raw ``children`` cleared, followed by
    its parsed children. This preserves order without a sort, a shuffle or a Spark job per level. Spark
    copies all nodes on every iteration, so ``max_depth`` must be a tight upper bound on the number of
    levels below the roots.
    """

    def expand_node(node: Column) -> Column:
        expanded = node.withField("folded", F.lit(False)).withField(
            "children", F.array().cast("array<string>")
        )
        return F.when(
            node["folded"], F.concat(F.array(expanded), get_children(node))
        ).otherwise(F.array(node))

    def expand_level(nodes: Column, _: Column) -> Column:
        return F.when(
            F.array_contains(nodes["folded"], True),
            F.flatten(F.transform(nodes, expand_node)),
        ).otherwise(nodes)

    return F.aggregate(F.array_repeat(F.lit(0), max_depth), roots, expand_level)
