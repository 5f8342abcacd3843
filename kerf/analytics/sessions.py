"""Sessionization of machine activity, so that night shifts are not split at midnight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.distributed.skew import lookup_join
from kerf.functions.clock import elapsed_seconds
from kerf.operators.events import filter_valid_events
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY

SESSION = (*MACHINE, "session_no")
MACHINE_HOUR = (*MACHINE_DAY, "hour")


def session_timeline(
    log: DataFrame, max_break_s: float = 7200, rules: Rules = DEFAULT_RULES
) -> Timeline:
    """Build a timeline keyed by session. An inactivity gap longer than `max_break_s` starts a new session.

    A gap of an hour or more cannot fall within one clock hour. Session numbers are therefore assigned on
    one row per machine and hour, which avoids sorting a machine's full event history in a single task.
    """
    if max_break_s < 3600:
        raise ValueError("max_break_s must be at least an hour")
    events = filter_valid_events(log, rules).withColumn("hour", F.hour("ts"))
    hourly = events.groupBy(*MACHINE_HOUR).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    machine_window = Window.partitionBy(*MACHINE).orderBy("first")
    gap_s = elapsed_seconds(F.lag("last").over(machine_window), "first")
    sessions = hourly.withColumn(
        "starts", F.coalesce(gap_s > max_break_s, F.lit(True))
    ).select(
        *MACHINE_HOUR, F.count_if("starts").over(machine_window).alias("session_no")
    )
    sessionized = lookup_join(events, materialize(sessions), MACHINE_HOUR, "inner")
    return Timeline(sessionized, rules, keys=SESSION)
