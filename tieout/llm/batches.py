"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arrays import slice_by_size, find_runs
from tieout.shipping import ship_package

# Bytes of text that a task processes at a time. Temporary arrays use a small multiple of this.
BATCH_BYTES = 2 * 2**20

# Spark ends an Arrow batch at the first row past this size, so each one just fills two batches of BATCH_BYTES.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]


def batch_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Group texts into batches of at most ``limit`` bytes. Nulls become empty, and an oversized text gets its own batch."""
    texts = texts.fill_null("")
    return (
        texts[batch_slice]
        for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def _prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size, unless the session already sets it.

    With Spark's default of 64 MB, the JVM and the Python worker hold several copies of each batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, releasing unused memory after each batch because Python workers are reused across tasks."""
    _prepare(df.sparkSession)

    def release_after_each(batches: Batches) -> Batches:
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(lambda batches: func(release_after_each(batches)), schema)


def with_arrow_columns(
    df: DataFrame,
    input_columns: Iterable[str],
    compute: Callable[..., dict[str, np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Append the columns returned by running ``compute`` as an Arrow UDF on ``input_columns``. Other columns stay in the JVM."""
    _prepare(df.sparkSession)

    def apply(*arrays: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.record_batch(compute(*arrays)).to_struct_array()

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for filters on its result.
    compute_udf = F.arrow_udf(apply, schema).asNondeterministic()
    temp_column = "_" * max(map(len, df.columns)) + "result"
    result_df = df.withColumn(temp_column, compute_udf(*input_columns))
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in compute_udf.returnType.names}
    ).drop(temp_column)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run_start = find_runs(keys)[0][-1]
        if last_run_start or pending and pending[0][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
