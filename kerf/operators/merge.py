"""Deduplication of incoming events against those a site has already sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf.distributed.skew import LookupTable
from kerf.functions.numeric import finite_or_null
from kerf.schema import EVENT_IDENTITY, READINGS

EVENT_KEY = ("event_hash", "event")


def filter_new_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming events that are neither in `existing` nor in an earlier incoming file.

    Duplicates within a file come from the machine itself and are all kept. Partial aggregation
    combines duplicates before the shuffle, and only the few multi-source events are joined back.
    """
    keyed = _with_event_key(incoming)
    occurrences = keyed.select(*EVENT_KEY, "synced_on", "file_id").unionByName(
        _with_event_key(existing).select(*EVENT_KEY), allowMissingColumns=True
    )
    # Existing events have null source fields. Nulls sort first, so they precede all incoming events.
    source = F.struct("synced_on", "file_id")
    duplicates = (
        occurrences.groupBy(*EVENT_KEY)
        .agg(F.min(source).alias("first"), F.max(source).alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    joined = LookupTable.of(duplicates.drop("last")).join_to(
        keyed, *EVENT_KEY, how="left"
    )
    return joined.filter(F.isnull("first") | (F.col("first") == source)).select(
        *incoming.columns
    )


def _with_event_key(log: DataFrame) -> DataFrame:
    """Add the `EVENT_KEY` columns, which match if and only if two events are duplicates.

    Nulls inside the struct compare as equal. The hash comes first only to make sorting cheaper.
    """
    normalized_readings = {
        name: (finite_or_null(name) + 0.0).alias(name) for name in READINGS
    }
    event = F.struct(*(normalized_readings.get(name, name) for name in EVENT_IDENTITY))
    return log.withColumns({"event_hash": F.xxhash64(event), "event": event})
