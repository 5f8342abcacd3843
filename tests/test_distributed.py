"""Tests that the alternative plans for skewed groups and large lookups return the same rows."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerf import Inputs, Timeline
from kerf.distributed.components import label_components
from kerf.distributed.execution import run_concurrently
from kerf.distributed.paths import path_exists
from kerf.distributed.scope import KeyScope
from kerf.distributed.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    short_lived_scratch,
)
from kerf.distributed.sequences import OrderedGroups
from kerf.distributed.skew import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
    find_skewed_groups,
    lookup_join,
)
from kerf.operators.events import (
    filter_valid_events,
    order_events,
    restrict_to_days,
    with_report_date,
)
from kerf.plans.catalog import QUERIES
from kerf.schema import SITE_DAY
from tests.support import (
    FORWARD_PASS,
    RETURN_PASS,
    assert_matches_sql,
    assert_same_rows,
    configured,
    events,
    run_queries,
    tuples,
    write_inputs,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def groups() -> pd.DataFrame:
    """Build groups with one or two rows per slice, including a group with long runs of equal flags."""
    rng = random.Random(1)
    rows = [
        (
            group,
            order,
            rng.random() < flag_probability,
            rng.randrange(9),
            rng.choice(["a", "b", None]),
        )
        for group, size, flag_probability in (
            ("few", 2, 0.5),
            ("mixed", 30, 0.5),
            ("steady", 30, 0.9),
        )
        for order in range(size)
    ]
    return pd.DataFrame(rows, columns=["group", "order", "flag", "value", "text"])


@pytest.fixture(params=[1000, 2], ids=["whole", "sliced"])
def sequences(request, spark, configure, groups) -> OrderedGroups:
    configure({MAX_GROUP_ROWS_KEY: request.param})
    unordered_df = spark.createDataFrame(groups.sample(frac=1, random_state=0))
    ordered_groups = OrderedGroups.of(materialize(unordered_df), ["group"], ["order"])
    assert (ordered_groups.sliced is not None) == (request.param == 2)
    return ordered_groups


def test_window_functions_match_pandas(sequences, groups):
    windowed = (
        sequences.with_position("position")
        .with_running_sum("total", "value")
        .with_running_max("peak", "value")
        .with_next("next", ["text"])
        .with_previous("earlier", "text", 3)
        .with_stretch_id("stretch", "flag")
        .with_totals(["text"], {"alike": F.count("*")})
    )
    result_df = windowed.rows.withColumn("next", F.col("next.text")).orderBy(
        "group", "order"
    )
    by_group = groups.groupby("group")
    expected = groups.assign(
        position=by_group.cumcount() + 1,
        total=by_group.value.cumsum(),
        peak=by_group.value.cummax(),
        next=by_group.text.shift(-1),
        earlier=by_group.text.shift(3),
        stretch=groups.flag.ne(by_group.flag.shift()).groupby(groups.group).cumsum(),
        alike=groups.groupby(["group", "text"], dropna=False).order.transform("size"),
    )
    actual = result_df.toArrow().to_pandas()[expected.columns]
    pd.testing.assert_frame_equal(actual.fillna("none"), expected.fillna("none"))


def test_runs_collapse_across_slice_boundaries(sequences, groups):
    aggregates = {"position": F.min("position"), "value": F.sum("value")}
    numbered = sequences.with_position("position")
    collapsed = numbered.collapse_stretches("key", "flag", "position", [], aggregates)
    run_ids = (
        groups.flag.ne(groups.groupby("group").flag.shift())
        .groupby(groups.group)
        .cumsum()
    )
    expected = groups.groupby(["group", run_ids]).value.sum()
    actual = tuples(collapsed.with_position("number").rows, "group", "number", "value")
    assert actual == [(*key, total) for key, total in expected.items()]


@pytest.fixture(scope="module")
def cramped_results(request, spark, fleet):
    """Run the queries with a low skew threshold and lookup broadcasting disabled."""
    with configured(spark, {MAX_GROUP_ROWS_KEY: 90, MAX_BROADCAST_BYTES_KEY: 0}):
        return run_queries(request, QUERIES, spark, fleet)


@pytest.mark.parametrize(
    "name",
    [
        "activity_segments",
        "events_with_cycles",
        "repeated_rows_impact",
        "threshold_sensitivity",
        "work_session_totals",
        "site_concurrency",
        "log_quality_profile",
        "report_order",
        "report_coverage",
        "merge_new_files",
    ],
)
def test_queries_match_sql_with_skew_and_no_broadcast(fleet, cramped_results, name):
    assert_matches_sql(cramped_results[name].result(), fleet, name)


def test_duplicate_events_are_distributed_across_slices(spark, configure, tmp_path):
    # Two positions share a timestamp, so the duplicates also produce many runs and segments.
    duplicates = [(40, 120)] * 300 + [(41, 120), (41, 120), (41, 121), (41, 121)] * 75
    input_dir = write_inputs(
        tmp_path, machine_log=events([*FORWARD_PASS, *duplicates, *RETURN_PASS])
    )
    configure({MAX_GROUP_ROWS_KEY: 60})
    log_df = Inputs(spark, input_dir).machine_log

    slice_counts_df = (
        order_events(filter_valid_events(log_df)).sliced.groupBy("_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 90
    columns = ["segment_id", "start_ts", "vel", "program", "dir_change", "cycle_id"]
    assert_matches_sql(
        Timeline.of(log_df).segments.select(columns), input_dir, "cycled_segments"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, configure, plan_of, how
):
    join_key = (
        F.when(F.col("id") < 100, 1)
        .when(F.col("id") < 150, -1)
        .when(F.col("id") > 190, F.col("id"))
    )
    facts_df = spark.range(200).select(join_key.alias("key"), "id")
    lookup_df = spark.range(195).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, MAX_GROUP_ROWS_KEY: 20})
    assert "_salt" not in plan_of(lookup_join(facts_df, lookup_df, ["key"], how))

    configure({MAX_BROADCAST_BYTES_KEY: 100})
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert "_salt" in plan_of(joined_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))


def test_hot_key_is_detected_by_estimate_and_joined_without_row_loss(
    spark, configure, plan_of
):
    facts_df = spark.range(60_000).select(
        F.greatest("id", F.lit(20_000)).alias("key"), "id"
    )
    lookup_df = spark.range(60_000).select(F.col("id").alias("key"))
    configure({MAX_GROUP_ROWS_KEY: 8000, MAX_BROADCAST_BYTES_KEY: 0})
    assert tuples(find_skewed_groups(facts_df, ["key"], share=0.125).groups) == [
        (20_000, 3)
    ]
    joined_df = lookup_join(facts_df, lookup_df, ["key"], "inner")
    assert "_salt" in plan_of(joined_df)
    assert tuples(joined_df.agg(F.count("*"), F.count_distinct("id"))) == [
        (60_000, 60_000)
    ]


def test_events_with_cycles_reuses_single_shuffle(spark, fleet, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    plan = plan_of(QUERIES["events_with_cycles"](spark, fleet))
    assert re.findall(r"(?m)^\(\d+\) (\w*Exchange)", plan) == [
        "Exchange",
        "ReusedExchange",
    ]


@pytest.mark.parametrize(
    "name",
    ["machine_totals", "program_summary", "cycle_geometry", "repeated_rows_impact"],
)
def test_analysis_uses_single_shuffle_and_no_python_udfs(spark, fleet, plan_of, name):
    plan = plan_of(QUERIES[name](spark, fleet))
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan)) == 1
    assert not re.search("Python|Pandas|SinglePartition", plan)


def test_totals_use_column_pruning_and_predicate_pushdown(spark, fleet, plan_of):
    plan = plan_of(QUERIES["machine_totals"](spark, fleet))
    assert not re.search("ReadSchema: .*(program|feed_override|synced_on)", plan)
    assert re.search(r"PushedFilters: .*IsNotNull\(machine\)", plan)


def test_date_partitioned_log_uses_partition_pruning(spark, fleet, plan_of, tmp_path):
    log_df = with_report_date(Inputs(spark, fleet).machine_log)
    log_df.write.partitionBy("report_date").parquet(f"{tmp_path}/machine_log.parquet")
    day_scope = KeyScope.touched_by(
        log_df.where("report_date = '2025-03-04'"), SITE_DAY
    )
    pruned_df = restrict_to_days(Inputs(spark, str(tmp_path)).machine_log, day_scope)
    assert re.search("PartitionFilters: .*>= 2025-03-04", plan_of(pruned_df))
    assert tuples(pruned_df, "seq") == tuples(
        restrict_to_days(log_df, day_scope), "seq"
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain_edges_df = spark.range(300).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    star_edges_df = spark.range(400, 500).select(
        F.lit(450).cast("long").alias("a"), F.col("id").alias("b")
    )
    nodes_df = (
        spark.range(501).where("id <= 300 OR id >= 400").withColumn("node", F.col("id"))
    )
    by_component = label_components(
        nodes_df, chain_edges_df.union(star_edges_df)
    ).groupBy("node")
    stats_df = by_component.agg(F.min("id").alias("low"), F.count("*").alias("size"))
    assert tuples(stats_df, "low", "size") == [(0, 301), (400, 100), (500, 1)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch():
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        assert scoped_df.count() == 1
    assert not any(path_exists(spark, file) for file in scoped_df.inputFiles())
    assert outer_df.count() == materialize(spark.range(1)).count() == 1


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
