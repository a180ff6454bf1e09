"""Clients for the reporting service: one calls it live, the other replays a response log."""

from __future__ import annotations

import heapq
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice, repeat, starmap
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.errors import FeedError
from tieout.functions.text import from_json_strict
from tieout.operators.entities import SERVICE_ID_COLUMNS
from tieout.operators.joins import semi_join
from tieout.operators.sizing import get_shuffle_partitions
from tieout.shipping import ship_package
from tieout.sources.schemas import ENTITY_LEVELS
from tieout.storage.scratch import materialize

LISTING_ENDPOINT = "entities"
NAV_ENDPOINT = "nav-history"

# One initial attempt, plus up to 100 retries while the service responds "not ready".
MAX_ATTEMPTS = 101
HTTP_NOT_READY = 202

# Response bodies can be large, so tasks return them to Spark in small batches.
_MAX_BUFFERED_RESPONSES = 64

_REQUEST_COLUMNS = ["entity_level", "entity_id", "request_json"]
_RESPONSE_FIELDS = {
    "tries": pa.int32(),
    "http_status": pa.int32(),
    "response_json": pa.string(),
}
_REPLY_SCHEMA = pa.schema(
    dict.fromkeys(_REQUEST_COLUMNS, pa.string()) | _RESPONSE_FIELDS
)

# Sends (endpoint, entity level, request JSON) and returns (HTTP status, body).
Transport = Callable[[str, str, str], tuple[int, str | None]]


class ReportService(Protocol):
    """Interface for fetching responses from the reporting service."""

    def listing_pages(self) -> DataFrame:
        """Return the entity listing pages: level, reply id, HTTP status, request and response."""

    def final_replies(self, requests_df: DataFrame) -> DataFrame:
        """Return the level, id, attempt count (``tries``) and final response for each answered request."""

    def slice_sizes(self) -> Iterator[int]:
        """Return an infinite iterator of download batch sizes, in entities per commit."""

    def passes(self) -> Sequence[ReportService]:
        """Return the client for each download pass. Later passes retry the entities that are still unanswered."""


@dataclass(frozen=True)
class RecordedService:
    """Replays responses, in reply id order, from a log with the ``service_replies`` schema."""

    log: DataFrame
    max_tries: int = MAX_ATTEMPTS
    # Use large batches: each one rescans the log, and a failed batch is cheap to rerun.
    slice_size: int = 1_000_000

    def slice_sizes(self) -> Iterator[int]:
        return repeat(self.slice_size)

    def passes(self) -> Sequence[ReportService]:
        return [self]

    def listing_pages(self) -> DataFrame:
        return self.log.where(F.col("endpoint") == LISTING_ENDPOINT)

    def final_replies(self, requests_df: DataFrame) -> DataFrame:
        responses_df = self.log.where(
            (F.col("endpoint") == NAV_ENDPOINT) & F.col("entity_id").isNotNull()
        )
        # Rank attempts without their response bodies. Spark drops attempts over the limit before the shuffle.
        attempts_df = (
            responses_df.select(
                *SERVICE_ID_COLUMNS,
                "reply_id",
                (F.col("http_status") != HTTP_NOT_READY).alias("is_answer"),
            )
            .withColumn(
                "try_no",
                F.row_number().over(
                    Window.partitionBy(*SERVICE_ID_COLUMNS).orderBy("reply_id")
                ),
            )
            .where(F.col("try_no") <= self.max_tries)
        )

        def final_attempt_value(column: str) -> Column:
            return F.coalesce(
                F.min(F.when(F.col("is_answer"), F.col(column))), F.max(column)
            )

        final_attempts_df = attempts_df.groupBy(*SERVICE_ID_COLUMNS).agg(
            final_attempt_value("try_no").alias("tries"),
            final_attempt_value("reply_id").alias("reply_id"),
        )
        requested_df = semi_join(final_attempts_df, requests_df, SERVICE_ID_COLUMNS)
        # Bodies are expensive to parse for their size, so repartition explicitly to stop AQE coalescing the join.
        bodies_df = responses_df.repartition(
            get_shuffle_partitions(responses_df.sparkSession), "reply_id"
        )
        return bodies_df.select("reply_id", "http_status", "response_json").join(
            requested_df, "reply_id"
        )


@dataclass(frozen=True)
class _Connection:
    """Sends one task's requests with exponential backoff. A request waiting to retry does not block the others."""

    transport: Transport
    endpoint: str
    tries: range
    first_pause_seconds: float
    longest_pause_seconds: float

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = self._replies(batch.to_pylist())
            while chunk := list(islice(responses, _MAX_BUFFERED_RESPONSES)):
                yield pa.RecordBatch.from_pylist(chunk, _REPLY_SCHEMA)

    def _replies(self, requests: list[dict]) -> Iterator[dict]:
        queue = [
            (time.monotonic(), index, self.tries[0]) for index in range(len(requests))
        ]
        while queue:
            scheduled_at, index, attempt = heapq.heappop(queue)
            time.sleep(max(0.0, scheduled_at - time.monotonic()))
            status, body = self._ask(requests[index])
            if self._is_final(status) or attempt == self.tries[-1]:
                yield requests[index] | {
                    "tries": attempt,
                    "http_status": status,
                    "response_json": body,
                }
            else:
                backoff = min(
                    self.longest_pause_seconds,
                    self.first_pause_seconds * 2 ** min(attempt - 1, 30),
                )
                heapq.heappush(queue, (time.monotonic() + backoff, index, attempt + 1))

    def _ask(self, request: dict) -> tuple[int | None, str | None]:
        try:
            return self.transport(
                self.endpoint, request["entity_level"], request["request_json"]
            )
        except Exception as error:
            return None, repr(error)

    def _is_final(self, status: int | None) -> bool:
        # Listing requests also retry on 5xx errors, since a missing page would silently drop a thousand entities.
        return status not in (None, HTTP_NOT_READY) and (
            status < 500 or self.endpoint != LISTING_ENDPOINT
        )


@dataclass(frozen=True)
class LiveService:
    """Calls the service from the executors, using at most ``connections`` concurrent connections.

    ``transport`` holds the address and credentials, and must be picklable. Spark may retry a task,
    so requests must be idempotent. A transport exception counts as a failed attempt and does not fail the job.

    Download batch sizes start at one entity per connection and double up to ``largest_slice``, so an interruption
    loses at most that many responses, and never more than about half of those fetched. The first pass allows only
    ``quick_tries`` attempts so that stragglers cannot stall a batch; a second pass makes the remaining attempts.
    """

    spark: SparkSession
    transport: Transport
    levels: Sequence[str] = ENTITY_LEVELS
    page_size: int = 1000
    connections: int = 32
    max_tries: int = MAX_ATTEMPTS
    first_pause_seconds: float = 0.1
    longest_pause_seconds: float = 10.0
    largest_slice: int = 10_000
    quick_tries: int = 5
    first_try: int = 1

    def slice_sizes(self) -> Iterator[int]:
        size = self.connections
        while True:
            yield (size := min(size, self.largest_slice))
            size *= 2

    def passes(self) -> Sequence[ReportService]:
        if self.quick_tries >= self.max_tries:
            return [self]
        return [
            replace(self, max_tries=self.quick_tries),
            replace(self, first_try=self.quick_tries + 1),
        ]

    def final_replies(self, requests_df: DataFrame) -> DataFrame:
        return self._send(NAV_ENDPOINT, requests_df).drop("request_json")

    def listing_pages(self) -> DataFrame:
        """Fetch each level's first page, then the rest in parallel, until the reported total stops growing."""
        page_dfs = []
        next_offsets, counts = dict.fromkeys(self.levels, 0), dict.fromkeys(
            self.levels, 1
        )
        while pending_levels := [
            level for level, count in counts.items() if count > next_offsets[level]
        ]:
            offsets = {
                level: range(next_offsets[level], counts[level], self.page_size)
                for level in pending_levels
            }
            requests_df = reduce(
                DataFrame.union, starmap(self._page_requests, offsets.items())
            )
            page_dfs.append(materialize(self._send(LISTING_ENDPOINT, requests_df)))
            next_offsets |= {
                level: fetched[-1] + self.page_size
                for level, fetched in offsets.items()
            }
            counts = self._listed_counts(page_dfs[-1])
        return reduce(DataFrame.union, page_dfs)

    def _page_requests(self, level: str, offsets: range) -> DataFrame:
        page_params = F.struct(
            F.lit(self.page_size).alias("limit"), F.col("id").alias("offset")
        )
        return self.spark.range(offsets.start, offsets.stop, offsets.step).select(
            F.lit(level).alias("entity_level"),
            F.lit(None).cast("string").alias("entity_id"),
            F.to_json(page_params).alias("request_json"),
        )

    @staticmethod
    def _listed_counts(pages_df: DataFrame) -> dict[str, int]:
        page = from_json_strict(F.col("response_json"), "struct<count: bigint>")
        count = F.when(F.col("http_status") == 200, page["count"])
        level_stats = (
            pages_df.groupBy("entity_level")
            .agg(F.max(count), F.count_if(count.isNull()))
            .collect()
        )
        for level, _, failures in level_stats:
            if failures:
                raise FeedError(
                    f"The service failed to deliver {failures} pages of its list of {level}."
                )
        return {level: max_count for level, max_count, _ in level_stats}

    def _send(self, endpoint: str, requests_df: DataFrame) -> DataFrame:
        ship_package(self.spark)
        attempts = range(self.first_try, self.max_tries + 1)
        connection = _Connection(
            self.transport,
            endpoint,
            attempts,
            self.first_pause_seconds,
            self.longest_pause_seconds,
        )
        return (
            requests_df.select(*_REQUEST_COLUMNS)
            .repartition(self.connections, "entity_level", "request_json")
            .mapInArrow(connection, from_arrow_schema(_REPLY_SCHEMA))
            .withColumn(
                "reply_id", F.xxhash64("entity_level", "request_json", "response_json")
            )
        )
