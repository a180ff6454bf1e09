"""Write one file per row from the executors, taking the file name from a column."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tieout.storage import files
from tieout.storage.scratch import materialize


def write_named_files(df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's ``content`` to its ``file_name`` in a new directory, and return the remaining columns.

    Spark's built-in writers would create a directory per row and commit them sequentially. ``output_dir`` must be
    accessible to Arrow from every executor: a shared mount, HDFS, S3, Google Cloud Storage or Azure. Each file
    is written to a temporary path and renamed once complete, so task retries are safe.
    """
    files.make_folder(df.sparkSession, output_dir)
    uri = quote(
        re.sub(r"^s3[an]:", "s3:", files.qualify_path(df.sparkSession, output_dir)),
        safe=":/@",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(uri)
        temp_path = f"{path}/.unfinished-{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{path}/{quote(name.as_py(), safe='')}")
            yield batch.drop_columns(["file_name", "content"])

    return materialize(
        df.mapInArrow(write_partition, df.drop("file_name", "content").schema)
    )
