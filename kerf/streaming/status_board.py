"""A live status board with the latest known state of every machine."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerf.distributed.scratch import materialize
from kerf.functions.clock import elapsed_seconds, event_date
from kerf.functions.kinematics import state_name
from kerf.operators.events import filter_valid_events
from kerf.operators.steps import is_gap, is_jump, measure_travel
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE
from kerf.sources.table import SITE_BUCKET, Table
from kerf.streaming.base import StreamJob

TRACKED_COLUMNS = {
    "x": "double",
    "y": "double",
    "program": "string",
    "user_name": "string",
}
EVENT_ORDER_FIELDS = "ts: timestamp_ntz, seq: bigint"
BOARD_SCHEMA = ", ".join(
    [
        "site_id bigint, machine string, events bigint, batch_id bigint",
        f"recent array<struct<{EVENT_ORDER_FIELDS}, x: double, y: double>>",
        *(
            f"{name} struct<{EVENT_ORDER_FIELDS}, value: {dtype}>"
            for name, dtype in TRACKED_COLUMNS.items()
        ),
    ]
)


class StatusBoard(StreamJob):
    """Maintains one fixed-size state row per machine, without storing the event history.

    Every value is stored with its event time, so batches can be merged in any order and an older event
    never overwrites a newer one. Each row also records its last batch id, making replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self._table = Table(spark, f"{root}/board", BOARD_SCHEMA, (SITE_BUCKET,))
        self._rules = rules

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            _summarize_batch(filter_valid_events(batch_df, self._rules), batch_id)
        )
        existing_df = self._table.read_near(updates_df)
        applied_df = existing_df.filter(F.col("batch_id") >= batch_id)
        combined_df = existing_df.unionByName(
            updates_df.join(applied_df, list(MACHINE), "left_anti")
        )
        self._table.write_partitions(
            combined_df.groupBy(*MACHINE).agg(
                F.sum("events").alias("events"),
                _latest_two(F.flatten(F.collect_list("recent"))).alias("recent"),
                *(F.max(name).alias(name) for name in ("batch_id", *TRACKED_COLUMNS)),
            )
        )

    def read(self) -> DataFrame:
        """Return each machine's latest values, plus its status if its last step falls within one day."""
        last = F.get("recent", 0)
        previous = F.get("recent", 1)
        last_step = {
            "dt": elapsed_seconds(previous["ts"], last["ts"]),
            "x_start": previous["x"],
            "y_start": previous["y"],
            "x_end": last["x"],
            "y_end": last["y"],
        }
        is_stopped = is_gap(self._rules.max_gap_s) | is_jump(self._rules.max_axis_speed)
        is_same_day = event_date(previous["ts"]) == event_date(last["ts"])
        return measure_travel(self._table.read().withColumns(last_step)).select(
            *MACHINE,
            "events",
            last["ts"].alias("last_ts"),
            *(F.col(name)["value"].alias(name) for name in TRACKED_COLUMNS),
            F.when(is_same_day, state_name(is_stopped)).alias("last_status"),
        )


def _summarize_batch(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate a single batch into one state row per machine.

    Only the two latest events for each null pattern of the tracked columns are needed.
    Spark applies that rank limit before the shuffle, so each task shuffles only a few rows per machine.
    """
    null_pattern_window = Window.partitionBy(
        *MACHINE, *(F.isnull(name) for name in TRACKED_COLUMNS)
    )
    recency_rank = F.row_number().over(
        null_pattern_window.orderBy(F.desc("ts"), F.desc("seq"))
    )
    timestamped = {
        name: F.struct("ts", "seq", F.col(name).alias("value"))
        for name in TRACKED_COLUMNS
    }
    latest_df = (
        events_df.withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
        .groupBy(*MACHINE)
        .agg(
            _latest_two(F.collect_list(F.struct("ts", "seq", "x", "y"))).alias(
                "recent"
            ),
            *(
                F.max(F.when(F.isnotnull(name), timestamped[name])).alias(name)
                for name in TRACKED_COLUMNS
            ),
        )
    )
    summary_df = (
        events_df.groupBy(*MACHINE)
        .agg(F.count("*").alias("events"))
        .join(latest_df, list(MACHINE))
    )
    return summary_df.withColumn("batch_id", F.lit(batch_id))


def _latest_two(events: Column) -> Column:
    return F.slice(F.sort_array(events, asc=False), 1, 2)
