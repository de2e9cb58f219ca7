"""Replay a stored table as its original deliveries, to backfill or test a streaming job."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from centwise.sources import storage
from centwise.sources.deliveries import get_delivery_columns, write_delivery
from centwise.sources.scratch import create_scratch_folder, create_scratch_path
from centwise.streaming.inputs import read_csv_delivery_stream, read_parquet_stream

_DELIVERY = "delivery"


class StreamReplay:
    """Deliveries staged in scratch space, and the ``stream`` that reads them once published.

    A delivery is a folder of any number of files, written and read in parallel. It is published
    by renaming it into the stream's input folder.
    """

    def __init__(self, stream: DataFrame, staging_path: str, input_path: str):
        self.stream = stream
        self._waiting = staging_path
        self._watched = input_path
        delivery_nos = storage.list_partition_values(
            stream.sparkSession, staging_path, _DELIVERY
        )
        self._pending = deque(sorted(map(int, delivery_nos)))

    @classmethod
    def of_batches(cls, df: DataFrame) -> StreamReplay:
        """Create a replay with one Parquet delivery per ``batch_no``."""
        spark = df.sparkSession
        staging_path = create_scratch_path(spark, "waiting")
        input_path = create_scratch_folder(spark, "watched")
        deliveries = df.withColumn(_DELIVERY, col("batch_no"))
        deliveries.write.parquet(
            staging_path, partitionBy=_DELIVERY, compression="zstd"
        )
        return cls(
            read_parquet_stream(spark, input_path, df.schema), staging_path, input_path
        )

    @classmethod
    def of_csv_rows(
        cls, df: DataFrame, schema: StructType, n_deliveries: int
    ) -> StreamReplay:
        """Create a replay of CSV deliveries that cover equal-width ranges of ``row_no``."""
        spark = df.sparkSession
        staging_path = create_scratch_path(spark, "waiting")
        input_path = create_scratch_folder(spark, "watched")
        min_row_no = df.agg(F.min("row_no")).scalar()
        max_row_no = df.agg(F.max("row_no")).scalar()
        delivery_no = least(
            width_bucket("row_no", min_row_no, max_row_no, n_deliveries),
            lit(n_deliveries),
        )
        deliveries = df.select(
            *get_delivery_columns(schema), delivery_no.alias(_DELIVERY)
        )
        write_delivery(deliveries, staging_path, partition_by=_DELIVERY)
        return cls(
            read_csv_delivery_stream(spark, input_path, schema),
            staging_path,
            input_path,
        )

    def feed(self, query: StreamingQuery, up_to: int | None = None) -> None:
        """Publish and process deliveries one at a time through ``up_to``, then stop ``query``."""
        try:
            while self._pending and (up_to is None or self._pending[0] <= up_to):
                self._land_next()
                query.processAllAvailable()
        finally:
            query.stop()

    def land_all(self) -> None:
        """Publish all remaining deliveries at once, simulating a backlog after job downtime."""
        while self._pending:
            self._land_next()

    def _land_next(self) -> None:
        delivery_no = self._pending.popleft()
        source = f"{self._waiting}/{_DELIVERY}={delivery_no}"
        target = f"{self._watched}/no{delivery_no}"
        storage.rename(self.stream.sparkSession, source, target)
