"""Task count, not task size, must grow with the log, and plans must keep shuffles and sorts to a minimum."""

import re

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kerf import Inputs, Timeline
from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import materialize
from kerf.distributed.sequences import OrderedGroups, range_join
from kerf.distributed.skew import (
    MAX_BROADCAST_BYTES_KEY,
    MEAN_TASK_ROWS_KEY,
    MAX_PARTITION_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
)
from kerf.models.toolpaths import compute_pass_shapes
from kerf.operators.events import (
    filter_valid_events,
    order_events,
    with_deduplicated_variant,
)
from kerf.operators.report import build_report_timeline, prepare_report_inputs
from kerf.operators.schedule import (
    with_control_dates,
    build_machine_roster,
    get_pending_dates,
)
from kerf.plans.catalog import QUERIES
from kerf.schema import SITE_DAY
from tests.support import (
    NO_PROGRAM,
    FORWARD_PASS,
    RETURN_PASS,
    assert_matches_sql,
    assert_same_rows,
    day,
    events,
    make_dataframe,
    make_watermark,
    site,
    tuples,
    write_inputs,
)

MACHINES = [f"M{n}" for n in range(60)]


@pytest.fixture
def plant(configure, tmp_path) -> str:
    """Write 600 events and target 25 rows per task, so that 24 tasks are needed."""
    configure({MEAN_TASK_ROWS_KEY: 25})
    return write_inputs(
        tmp_path,
        machine_log=[
            row
            for name in MACHINES
            for row in events(FORWARD_PASS + RETURN_PASS, machine=name)
        ],
        site_settings=[site(machine_names=MACHINES[:30])],
        sync_marks=[make_watermark(day(1))],
    )


@pytest.fixture
def busy_day(tmp_path) -> str:
    """Write 600 events for one machine in 12 passes of alternating direction, plus one duplicate event."""
    points = [(n + n // 50 * 30, 5 * abs(n % 100 - 50)) for n in range(600)]
    return write_inputs(tmp_path, machine_log=events([*points, points[70]]))


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the row count of every Parquet table written during a test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(pyarrow.dataset.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def drawing_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the physical plan of every job that renders and saves documents during a test."""
    plans = []

    def explain_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr("kerf.documents.assembly.materialize", explain_and_materialize)
    return plans


def get_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle, in execution order."""
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ][::-1]


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_task_size_stays_bounded_as_table_grows(spark, configure, size):
    configure({MEAN_TASK_ROWS_KEY: 500})
    df = spark.range(size).selectExpr("id DIV 5 AS key", "id")
    numbered_df = OrderedGroups.of(df, ["key"], ["id"]).with_position("position").rows
    rows_per_task = tuples(
        numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("position").alias("rows")
        ),
        "rows",
    )
    assert sum(count for (count,) in rows_per_task) == size
    assert max(rows_per_task) <= (750,)


@pytest.mark.parametrize("large", [350, 1000])
def test_large_groups_are_assigned_to_separate_partitions(spark, configure, large):
    configure({MEAN_TASK_ROWS_KEY: 500, MAX_GROUP_ROWS_KEY: 1000})
    key_expr = f"CASE WHEN id < 20 * {large} THEN -1 - id DIV {large} ELSE least(id, 38000) DIV 5 END AS key"
    groups = OrderedGroups.of(
        spark.range(40_000).selectExpr(key_expr, "id"), ["key"], ["id"]
    ).with_position("position")
    aggregations = (
        F.count("*").alias("rows"),
        F.expr("count_if(key < 0 AND position = 1) AS large"),
    )
    task_stats = (
        groups.whole.groupBy(F.spark_partition_id()).agg(*aggregations).collect()
    )
    assert (sum(task.rows for task in task_stats), groups.sliced.count()) == (
        38_000,
        2_000,
    )
    assert [task.large for task in task_stats if task.large] == [1] * 20
    assert max(task.rows for task in task_stats) <= 1.5 * max(500, large)


@pytest.mark.parametrize(
    "tasks, chosen, used", [(200, None, None), (201, None, "32m"), (201, "1g", "1g")]
)
def test_large_shuffle_lowers_max_partition_bytes_unless_configured(
    spark, tasks, chosen, used
):
    session = spark.newSession()
    session.conf.set(MEAN_TASK_ROWS_KEY, 10)
    if chosen:
        session.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    OrderedGroups.of(
        session.range(10 * tasks).selectExpr("id AS key", "id"), ["key"], ["id"]
    )
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == used


def test_collapsing_slices_preserves_partition_count(spark, configure, plan_of):
    configure({MEAN_TASK_ROWS_KEY: 50, MAX_GROUP_ROWS_KEY: 100})
    df = spark.range(1000).selectExpr("greatest(id, 300) AS key", "id")
    collapsed = OrderedGroups.of(df, ["key"], ["id"]).collapse(
        [], {"id": F.min("id")}, ["id"]
    )
    assert get_shuffle_partition_counts(plan_of(collapsed.rows)) == [20, 20]
    assert collapsed.rows.count() == 700


@pytest.mark.parametrize(
    "name",
    [
        "threshold_sensitivity",
        "repeated_rows_impact",
        "activity_segments",
        "cycle_summary",
    ],
)
def test_query_partitions_are_sized_by_event_count(spark, plant, plan_of, name):
    result_df = QUERIES[name](spark, plant)
    assert get_shuffle_partition_counts(plan_of(result_df))[0] == 24
    assert_matches_sql(result_df, plant, name)


def test_event_cycle_join_preserves_partition_count(spark, plant, configure, plan_of):
    configure({"spark.sql.requireAllClusterKeysForCoPartition": True})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined_df = QUERIES["events_with_cycles"](spark, plant)
    plan = plan_of(joined_df)
    assert set(get_shuffle_partition_counts(plan)) == {24}
    assert len(re.findall(r"Sort \[.*user_name", plan)) == 1
    assert_matches_sql(joined_df, plant, "events_with_cycles")


def test_pass_shapes_use_a_single_shuffle(spark, plant, configure, plan_of):
    configure({"spark.sql.requireAllClusterKeysForCoPartition": True})
    assert get_shuffle_partition_counts(
        plan_of(compute_pass_shapes(Inputs(spark, plant).machine_log))
    ) == [24]


@pytest.mark.parametrize("group_rows", [1000, 4], ids=["whole", "sliced"])
def test_pass_shapes_match_timeline_start_time_and_program(
    spark, configure, group_rows
):
    programs_by_case = {
        "first wins": ["B", "A", "A", "A", "A", "A"],
        "tie": [NO_PROGRAM, "B", "B", "A", "A", None],
        "still step votes": [NO_PROGRAM, "B", "B", "A", None, None],
        "never loaded": [NO_PROGRAM, NO_PROGRAM, "A", None, None, None],
        "unknown": [None, "A", "A", "A", "A", "A"],
    }
    points = [(0, 0), (3, 0), (6, 0), (9, 30), (12, 60), (15, 90)]
    rows = [
        row | {"program": program}
        for name, programs in programs_by_case.items()
        for row, program in zip(events(points, machine=name), programs, strict=True)
    ]
    log_df = make_dataframe(spark, "machine_log", rows)
    columns = ["machine", "segment_id", "start_ts", "program"]
    passes = tuples(
        Timeline.of(log_df).passes.filter(F.col("program") != NO_PROGRAM), *columns
    )
    assert [program for *_, program in passes] == ["B", "B", "A"]
    configure({MAX_GROUP_ROWS_KEY: group_rows})
    assert tuples(compute_pass_shapes(log_df), *columns) == passes


def test_toolpath_simplification_partitions_are_sized_by_event_count(
    spark, plant, configure, plan_of
):
    simplified_df = QUERIES["simplify_toolpaths"](spark, plant)
    assert get_shuffle_partition_counts(plan_of(simplified_df)) == [24]
    configure({MEAN_TASK_ROWS_KEY: 1000})
    assert_same_rows(simplified_df, QUERIES["simplify_toolpaths"](spark, plant))


def test_report_partitions_are_sized_by_listed_machine_event_count(
    spark, plant, plan_of, monkeypatch
):
    inputs = Inputs(spark, plant)
    pending_scope = KeyScope.of(
        get_pending_dates(with_control_dates(inputs.site_settings, inputs.sync_marks)),
        SITE_DAY,
    )
    report_args = (
        inputs.machine_log,
        pending_scope,
        build_machine_roster(inputs.site_settings),
    )
    assert get_shuffle_partition_counts(
        plan_of(build_report_timeline(*report_args).segments)
    ) == [12]

    monkeypatch.setattr(
        "kerf.distributed.sequences.count_groups",
        lambda *_: pytest.fail("counted twice"),
    )
    timeline, _ = prepare_report_inputs(*report_args)
    assert (
        get_shuffle_partition_counts(plan_of(timeline.segments))
        == get_shuffle_partition_counts(plan_of(timeline.positions))
        == [12]
    )


def test_oversized_day_computes_pass_steps_without_materializing_them(
    spark, busy_day, configure, stored_sizes
):
    log_df = Inputs(spark, busy_day).machine_log
    unsliced_df = Timeline.of(log_df).pass_steps
    configure({MAX_GROUP_ROWS_KEY: 100})
    sliced_df = Timeline.of(log_df).pass_steps
    assert [size for size in stored_sizes if size > 100] == [601]
    assert unsliced_df.count() > 500
    assert_same_rows(sliced_df.select(unsliced_df.columns), unsliced_df)


def test_range_join_handles_skewed_range_lengths(spark):
    ranges = [(1, 1), (2, 1), (3, 90), (93, 2), (95, 6)]
    ranges_df = spark.createDataFrame(
        [(0, *extent) for extent in ranges], "key int, first long, size long"
    )
    df = spark.range(1, 101).withColumn("key", F.lit(0))
    joined_df = range_join(df, ranges_df, ["key"], "id", "first", "size")
    assert tuples(joined_df, "id", "first") == [
        (start + n, start) for start, size in ranges for n in range(size)
    ]


@pytest.mark.parametrize("size", [4_000, 20_000])
def test_task_size_stays_bounded_as_oversized_group_grows(spark, configure, size):
    configure(
        {
            MEAN_TASK_ROWS_KEY: 500,
            MAX_GROUP_ROWS_KEY: 1000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    groups = OrderedGroups.of(
        spark.range(size).selectExpr("id DIV 100000 AS key", "id"), ["key"], ["id"]
    )
    running_sum_df = (
        groups.with_position("position").with_running_sum("total", "position").rows
    )
    correct_count = F.count_if(
        2 * F.col("total") == (F.col("id") + 1) * (F.col("id") + 2)
    )
    rows_per_task = tuples(
        running_sum_df.groupBy(F.spark_partition_id()).agg(correct_count.alias("rows")),
        "rows",
    )
    assert sum(count for (count,) in rows_per_task) == size
    assert max(rows_per_task) <= (750,)


def test_oversized_day_is_deduplicated_without_sort_merge_join(
    spark, busy_day, configure, plan_of
):
    configure(
        {
            MAX_GROUP_ROWS_KEY: 100,
            MAX_BROADCAST_BYTES_KEY: 20_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    variants = with_deduplicated_variant(
        order_events(filter_valid_events(Inputs(spark, busy_day).machine_log))
    )
    assert "SortMergeJoin" not in plan_of(variants.sliced)
    impact_df = QUERIES["repeated_rows_impact"](spark, busy_day)
    assert tuples(impact_df, "repeats") == [(1,)]
    assert_matches_sql(impact_df, busy_day, "repeated_rows_impact")


def test_tied_rows_are_aggregated_within_and_across_slices(spark, configure):
    time_expr = "CASE WHEN id < 70 THEN NULL WHEN id BETWEEN 150 AND 300 THEN 50 ELSE id DIV 3 END AS time"
    df = spark.range(400).selectExpr(
        "id DIV 1000 AS key", "id", time_expr, "nullif(id % 2, 0) AS kind"
    )

    def compute_totals():
        aggregations = {"first": F.min("id"), "copies": F.count("*")}
        return (
            OrderedGroups.of(df, ["key"], ["time", "id"])
            .with_totals(["time", "kind"], aggregations)
            .rows
        )

    unsliced_df = compute_totals()
    configure({MAX_GROUP_ROWS_KEY: 40})
    assert_same_rows(compute_totals(), unsliced_df)


def test_chart_mark_merge_partitions_are_sized_by_event_count(
    spark, plant, drawing_plans
):
    links_df = QUERIES["outbox_documents"](spark, plant)
    assert tuples(links_df, "document_found", "machines") == [(True, 30)]
    assert re.findall(
        r"Exchange hashpartitioning\(.*left#.*, (\d+)\), ", *drawing_plans
    ) == ["12"]


def test_page_assembly_partitions_are_sized_by_event_count(spark, plant, drawing_plans):
    assert tuples(QUERIES["report_document"](spark, plant), "machines") == [(30,)]
    assert re.findall(
        r"Exchange hashpartitioning\(.* page#.*, (\d+)\), ", *drawing_plans
    ) == ["12"]
