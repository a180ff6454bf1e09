"""Skew-tolerant joins.

No broadcast hints are used. Spark broadcasts a side that is below its size threshold. Above it,
``lookup`` produces a plan in which adaptive query execution (AQE) can split a hot key across tasks, while
``pair_up``, a full outer join that AQE cannot split, salts its hot keys explicitly. Keys that are always
hot, such as cash, are salted by ``salted_lookup`` regardless of the session configuration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import quoted
from tieout.operators.sizing import get_shuffle_partitions

# Target rows per salt bucket of a hot key. Hot key detection samples about twenty rows per bucket.
ROWS_PER_SALT_BUCKET = 20_000
_SAMPLES_PER_SALT_BUCKET = 20

# Salt buckets are hashed to shuffle partitions. A few per partition balance the load; more only replicate the other side.
_SALT_BUCKETS_PER_PARTITION = 8


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    renamed = right.withColumnsRenamed({key: _right_key_alias(key) for key in keys})
    return left.join(
        renamed,
        F.expr(" and ".join(f"{key} <=> {_right_key_alias(key)}" for key in keys)),
        how,
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named keys, preserving the column order of ``facts``.

    The join condition is null-safe even when ``nulls_match`` is false. This forces a dedicated shuffle
    on both sides, which matters because Spark would not split a hot key if the dimension were already
    partitioned by an upstream aggregation.
    """
    dimension = (
        dimension
        if nulls_match
        else dimension.where(" and ".join(f"{key} is not null" for key in keys))
    )
    return _null_safe_join(facts, dimension, keys, how).drop(
        *map(_right_key_alias, keys)
    )


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    hot_values: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Run a left ``lookup`` for facts whose first join key is skewed towards null or ``hot_values``.

    Those facts are salted by a hash of ``salt_column``, and their dimension rows are replicated to every salt bucket.
    """
    is_hot = F.col(keys[0]).isNull() | F.col(keys[0]).isin(list(hot_values))
    num_buckets = (
        F.when(
            is_hot,
            _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession),
        )
        .otherwise(1)
        .cast("bigint")
    )
    # Facts that can never match need no replicated dimension rows, so they use the full hash as their salt.
    salt_hash = F.xxhash64(salt_column)
    is_unmatchable = F.col(keys[0]).isNull() & (not nulls_match)
    facts = facts.withColumn(
        "_piece",
        F.when(is_unmatchable, salt_hash).otherwise(F.pmod(salt_hash, num_buckets)),
    )
    dimension = dimension.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return lookup(facts, dimension, [*keys, "_piece"], nulls_match=nulls_match).drop(
        "_piece"
    )


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, preserving duplicates."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_semi", nulls_match)


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``, preserving duplicates."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_anti", nulls_match)


def lookup_all(
    facts: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Left join ``facts`` to ``partners``, tolerating key skew on the right side.

    Uses an inner join plus an anti join, because Spark can split skewed partitions on either side of an
    inner join but only on the left side of a left join.
    """
    matched = lookup(facts, partners, keys, "inner", nulls_match)
    return matched.unionByName(
        anti_join(facts, partners, keys, nulls_match), allowMissingColumns=True
    )


def find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame | None:
    """Return the keys with too many rows for one task, with the number of salt buckets for each side.

    Shuffles only a small sample of the key columns, and returns None if no key is hot. The number of keys
    is capped at the maximum bucket count, since any further key fills only a fraction of an average
    partition. Keys that are omitted are joined unsalted, with the same result.
    """
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_piece)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        left.sparkSession
    )

    def estimate_buckets(is_side: Column) -> Column:
        required_buckets = F.floor(F.count_if(is_side) / fraction / rows_per_piece)
        return F.least(F.greatest(required_buckets, F.lit(1)), F.lit(max_buckets)).cast(
            "int"
        )

    all_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    hot_keys = (
        all_keys.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            estimate_buckets(F.col("is_left")).alias("_left_pieces"),
            estimate_buckets(~F.col("is_left")).alias("_right_pieces"),
        )
        .where("_left_pieces > 1 or _right_pieces > 1")
    )
    top_keys = (
        hot_keys.orderBy(F.expr("-_left_pieces - _right_pieces"))
        .limit(max_buckets)
        .toArrow()
    )
    return left.sparkSession.createDataFrame(top_keys) if top_keys.num_rows else None


def pair_up(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe full outer join. The two sides must share no columns other than the join keys.

    ``hot_keys`` is the result of ``find_hot_keys`` for the same inputs. A hot key's rows are split into salt
    buckets, and its rows on the other side are replicated to every bucket.
    """
    value_columns = [
        quoted(column) for column in left.columns + right.columns if column not in keys
    ]
    if hot_keys is None:
        joined = _null_safe_join(left, right, keys, "full")
    else:
        left, right = _add_salt(left, hot_keys, keys, "left", "right"), _add_salt(
            right, hot_keys, keys, "right", "left"
        )
        joined = _null_safe_join(
            left, right, [*keys, "_left_piece", "_right_piece"], "full"
        )
        # A row is replicated only if its key exists on the other side, so an unmatched replica is a salting artifact.
        is_unmatched_replica = "_left_copied and _right_copied is null or _right_copied and _left_copied is null"
        joined = joined.where(f"({is_unmatched_replica}) is not true")
    return joined.selectExpr(
        *[f"coalesce({key}, {_right_key_alias(key)}) as {key}" for key in keys],
        *value_columns,
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    num_buckets, other_num_buckets = (
        F.coalesce(f"_{name}_pieces", F.lit(1)) for name in (side, other_side)
    )
    # Hashing the row with its input partition ID spreads duplicate rows too, and is deterministic on task retry.
    hashed = df.withColumn(
        "_hash", F.xxhash64(*map(quoted, df.columns), F.spark_partition_id())
    )
    return lookup(hashed, hot_keys, keys, nulls_match=True).select(
        *map(quoted, df.columns),
        F.pmod("_hash", num_buckets).cast("int").alias(f"_{side}_piece"),
        F.explode(F.sequence(F.lit(0), other_num_buckets - 1)).alias(
            f"_{other_side}_piece"
        ),
        (other_num_buckets > 1).alias(f"_{side}_copied"),
    )
