"""Streaming file ingestion from a landing folder."""

from pyspark.sql import DataFrame

from kerf.distributed.skew import LookupTable
from kerf.jobs.intake import IncrementalLog
from kerf.sources.landing import LandingFolder, number_landed_lines
from kerf.sources.time_formats import TimeFormats
from kerf.streaming.base import StreamJob


class FileIngestion(StreamJob):
    """Ingests each file from `LandingFolder.stream` into a stored log exactly once.

    The stream tracks paths and the log tracks file ids, so neither a restart nor a redelivery
    under another name loads a file twice.
    """

    def __init__(
        self, log: IncrementalLog, time_format: TimeFormats | str | None = None
    ) -> None:
        super().__init__(log.spark, log.root)
        self._log = log
        self._time_format = time_format

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.take_in(number_landed_lines(batch_df), self._time_format)

    def catch_up(self, folder: LandingFolder) -> None:
        """Ingest all files that have landed since the last run, then stop.

        Empty files never appear in the stream, so their ingestion status is recorded afterwards.
        """
        self.drain(folder.stream())
        if empty_files := LookupTable.of(folder.lines_of_empty_files()):
            self._log.take_in(empty_files.rows)
