"""Runner for streaming jobs that store their tables and checkpoint in one output directory."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.operators.joins import union_all
from tallywind.sources.appended import AppendedTable
from tallywind.sources.feeds import SchemaError, resolve_feed_path, read_feed_files
from tallywind.sources.listing import stream_file_paths
from tallywind.sources.merged import MergedTable
from tallywind.sources.scratch import scratch_folder


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Each batch reads at most ``max_files`` files per feed. With an ``interval`` such as
    ``"5 minutes"``, the job runs until stopped; otherwise it processes all available data and exits.
    """

    max_files: int | None = None
    interval: str | None = None


CATCH_UP = Pace()


class StreamJob:
    """A named streaming job with its sources, output tables and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source_dir: str,
        output_dir: str | None,
        trigger: Pace,
    ):
        self._spark = spark
        self._name = name
        self._source_dir = source_dir
        self._output_dir = output_dir or scratch_folder(spark)
        self._pace = trigger

    def merged_table(self, name: str, schema: str, partition_col: str) -> MergedTable:
        """Return a table in the output directory that is updated by merging each batch."""
        return MergedTable(
            self._spark, posixpath.join(self._output_dir, name), schema, partition_col
        )

    def appended_table(self, name: str, schema: str, time_col: str) -> AppendedTable:
        """Return an append-only table in the output directory."""
        return AppendedTable(
            self._spark, posixpath.join(self._output_dir, name), schema, time_col
        )

    def run(self, feeds: Sequence[str], process_batch: Callable[..., None]) -> None:
        """Run the stream and block until it terminates.

        ``process_batch`` is called with the batch ID and one raw DataFrame per feed.

        Only file paths are streamed, and each micro-batch loads its files with the batch reader.
        This supports partition directories and column types that vary between files. A file with
        a missing column fails the job before any data from its batch is written.
        """
        spark, (max_files, interval) = self._spark, astuple(self._pace)
        file_stream = union_all(
            stream_file_paths(
                spark, resolve_feed_path(spark, self._source_dir, feed), max_files
            ).withColumn("feed", F.lit(feed))
            for feed in feeds
        )
        schema_errors: list[SchemaError] = []

        def read_and_process(batch_df: DataFrame, batch_id: int) -> None:
            files = batch_df.collect()
            paths = {
                feed: [file.path for file in files if file.feed == feed]
                for feed in feeds
            }
            try:
                feed_dfs = [read_feed_files(spark, paths[feed], feed) for feed in feeds]
            except SchemaError as exc:
                schema_errors.append(exc)
                raise
            process_batch(batch_id, *feed_dfs)

        query = (
            file_stream.writeStream.foreachBatch(read_and_process)
            .option(
                "checkpointLocation",
                posixpath.join(self._output_dir, "_streams", self._name),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if schema_errors:
                raise schema_errors[0] from exc
            raise
        finally:
            query.stop()
