"""Incrementally maintained views of totals, segments, alerts and site activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.functions.clock import event_date, floor_time
from kerf.operators.events import order_events, restrict_to_roster
from kerf.operators.steps import pair_events
from kerf.operators.timeline import Timeline
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE, MACHINE_DAY_FIELDS, SEGMENTS, SITE_DAY, TOTALS_FIELDS
from kerf.streaming.base import LiveView

WINDOW_FIELDS = "site_id bigint, window_start timestamp_ntz, window_end timestamp_ntz"


class LiveTotals(LiveView):
    """Each machine-day's totals over all events processed so far."""

    columns = (
        f"{MACHINE_DAY_FIELDS}, events bigint, last_ts timestamp_ntz, {TOTALS_FIELDS}"
    )

    def derive(self, events_df: DataFrame) -> DataFrame:
        return Timeline.of(events_df, self.rules).totals


class LiveSegments(LiveView):
    """Each machine-day's segments over all events processed so far. Superseded segments are removed."""

    columns = SEGMENTS

    def derive(self, events_df: DataFrame) -> DataFrame:
        return Timeline.of(events_df, self.rules).segments


class StopAlerts(LiveView):
    """Alerts for long intraday event gaps on roster machines. A late event can retract or split an alert."""

    columns = (
        f"{MACHINE_DAY_FIELDS}, silent_from timestamp_ntz, resumed_at timestamp_ntz, "
        "silent_s double, program string, user_name string"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roster_df: DataFrame,
        max_silence_s: float = 600,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root, rules)
        self._roster = roster_df
        self._max_silence_s = max_silence_s

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return restrict_to_roster(super().prepare(batch_df), self._roster)

    def derive(self, events_df: DataFrame) -> DataFrame:
        steps_df = pair_events(order_events(events_df)).rows
        return steps_df.filter(F.col("dt") > self._max_silence_s).withColumnsRenamed(
            {"start_ts": "silent_from", "end_ts": "resumed_at", "dt": "silent_s"}
        )


class ActivityWindows(LiveView):
    """Event and active machine counts per site over sliding windows of wall-clock time.

    The state holds only counts per machine and window. These are additive across batches and still
    give an exact distinct count of machines.
    """

    keys = SITE_DAY
    journal_columns = (
        f"{WINDOW_FIELDS}, machine string, events bigint, unloaded_events bigint"
    )
    columns = f"{WINDOW_FIELDS}, events bigint, machines bigint, unloaded_events bigint, report_date date"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length_min: int = 15,
        slide_min: int = 5,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if length_min % slide_min or 60 % slide_min:
            raise ValueError("slide_min must divide both length_min and an hour")
        super().__init__(spark, root, rules)
        self._length_min = length_min
        self._slide_min = slide_min

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval so that only the counts are replicated into each window.
        by_slide = (
            super()
            .prepare(batch_df)
            .groupBy(*MACHINE, floor_time("ts", self._slide_min).alias("slide"))
        )
        counts_df = by_slide.agg(
            F.count("*").alias("events"),
            F.count_if(F.col("program") == self.rules.no_program).alias(
                "unloaded_events"
            ),
        )
        window = F.window(
            "slide", f"{self._length_min} minutes", f"{self._slide_min} minutes"
        )
        return (
            counts_df.groupBy(*MACHINE, window)
            .agg(
                F.sum("events").alias("events"),
                F.sum("unloaded_events").alias("unloaded_events"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .withColumn("report_date", event_date("window_start"))
        )

    def derive(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*SITE_DAY, "window_start", "window_end").agg(
            F.sum("events").alias("events"),
            F.count_distinct("machine").alias("machines"),
            F.sum("unloaded_events").alias("unloaded_events"),
        )
