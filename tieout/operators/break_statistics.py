"""Single-pass approximate statistics over the full break history, using bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.positions import is_break

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SKETCH_GROUPS = 64


def compute_break_size_quantiles(
    history: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the count and approximate size quantiles of market value breaks per day and category."""
    quantiles = F.percentile_approx(
        "mv_diff", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        history.where("not mv_reconciled")
        .groupBy("snapshot_date", "category")
        .agg(
            F.count("*").alias("breaks"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def find_frequent_securities(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every security with at least ``min_share`` of all breaks, and none with less than half that share.

    A frequent-items sketch with ``10 / min_share`` entries has an error below a quarter of ``min_share``,
    so thresholding its estimates at three quarters of ``min_share`` satisfies both guarantees. The
    per-task sketches are merged in two stages, so that no single task receives them all.
    """
    sketch_size = int(10 / min_share)
    top_k = int(2 / min_share)
    return (
        history.where(is_break() & F.col("security_id").isNotNull())
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(security_id, {sketch_size}) as sketch"),
            F.count("*").alias("breaks"),
        )
        # Group by a constant: a global aggregate would make empty tasks combine zero sketches, which Spark cannot do.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) as sketch"),
            F.sum("breaks").alias("total_breaks"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (security_id, breaks)",
            "total_breaks",
        )
        .where(F.col("breaks") >= F.col("total_breaks") * min_share * 0.75)
    )
