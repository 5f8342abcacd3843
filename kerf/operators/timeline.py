"""End-to-end machine log analysis, exposing one DataFrame per pipeline stage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from kerf.distributed.sequences import OrderedGroups
from kerf.distributed.skew import GroupSizes
from kerf.functions.aggregates import first_non_null
from kerf.functions.kinematics import is_pass
from kerf.operators.cycles import (
    assign_cycles,
    cycle_summary,
    machine_totals,
    production_cycles,
)
from kerf.operators.events import filter_valid_events, order_events
from kerf.operators.runs import (
    Measure,
    assign_segment_ids,
    collapse_runs,
    merge_segments,
    rate_runs,
    with_run_velocity,
)
from kerf.operators.steps import assign_run_ids, build_motion_steps, with_status
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY, NAMES


@dataclass(frozen=True)
class Timeline:
    """Events, steps, runs, segments, cycles and totals for every machine-day in a log.

    For non-skewed machine-days, all stages share a single shuffle. Each DataFrame includes every
    column available at its stage; Spark prunes the ones that are not selected.

    Accessing the first DataFrame triggers one count job to detect skewed machine-days.

    Attributes:
        events: Valid events to analyse.
        rules: Analysis thresholds.
        measures: Additional step-level measures, keyed by name, to aggregate per run and segment.
            This avoids a join back to the steps.
        keys: Grouping keys. Steps and cycles never cross group boundaries.
        named: Whether runs and segments include the program and operator columns.
        sizes: Bounds on the event count per group, if known. Providing them skips the count job.
    """

    events: DataFrame
    rules: Rules = DEFAULT_RULES
    measures: Mapping[str, Measure] | None = None
    keys: tuple[str, ...] = MACHINE_DAY
    named: bool = True
    sizes: GroupSizes | None = None

    @classmethod
    def of(
        cls,
        log: DataFrame,
        rules: Rules = DEFAULT_RULES,
        measures: Mapping[str, Measure] | None = None,
    ) -> Timeline:
        """Build a timeline from the valid events in a raw log."""
        return cls(filter_valid_events(log, rules), rules, measures)

    @cached_property
    def unnamed(self) -> Timeline:
        """This timeline without program and operator columns, which is much cheaper to compute."""
        return replace(self, named=False) if self.named else self

    @property
    def positions(self) -> DataFrame:
        """Valid events, numbered by `step_no`."""
        return self._events.with_position("step_no").rows

    @property
    def steps(self) -> DataFrame:
        """Motion steps between consecutive events, with status and `run_id`."""
        return with_status(assign_run_ids(self._steps).rows)

    @property
    def runs(self) -> DataFrame:
        """Runs of consecutive steps with the same status."""
        runs = self._runs.with_position("run_id").rows
        return with_status(runs).withColumnRenamed("events", "steps")

    @property
    def rated_runs(self) -> DataFrame:
        """Runs with their net velocity, corrected status and `segment_id`."""
        return with_status(assign_segment_ids(self._rated_runs).rows)

    @property
    def segments(self) -> DataFrame:
        """Alternating moving and stopped segments, with duration in minutes, state and `cycle_id`."""
        return self._segments.rows

    @property
    def passes(self) -> DataFrame:
        """Segments in which the cutting head actually moved."""
        return self.segments.filter(is_pass())

    @property
    def cycles(self) -> DataFrame:
        """Cutting cycles with their program and durations in minutes."""
        return cycle_summary(self.segments)

    @property
    def production_cycles(self) -> DataFrame:
        """Cycles in which the cutting head moved under a named program."""
        return production_cycles(self.cycles, self.rules)

    @property
    def totals(self) -> DataFrame:
        """Headline metrics per machine-day."""
        return machine_totals(self.unnamed.segments, self.keys)

    @property
    def pass_steps(self) -> DataFrame:
        """Steps that belong to a pass, with the pass's `segment_id`."""
        return self.ordered_pass_steps.rows

    @property
    def ordered_pass_steps(self) -> OrderedGroups:
        """Pass steps as ordered groups, for downstream window operations."""
        return with_run_velocity(self._steps, self.rules).transform(
            lambda steps: steps.filter(is_pass())
        )

    @property
    def tagged_events(self) -> DataFrame:
        """Valid events, each tagged with the run, segment and cycle of the step it starts."""
        program_agg = {"cycle_program": first_non_null("program", "segment_id")}
        segments = self._segments.with_stretch_totals("cycle_id", program_agg).rows
        tags = segments.select(
            *self.keys, "segment_id", "cycle_id", "state", "cycle_program"
        )
        # The NAMES columns are not tiebreakers. Sorting on them makes both sides of the join read the
        # same columns, so Spark can reuse the shuffle. Only the first sort needs to include them.
        events = replace(self._events, order=(*self._events.order, *NAMES))
        steps = replace(
            build_motion_steps(events, self.rules), order=self._events.order
        )
        return with_run_velocity(steps, self.rules).join(tags, "segment_id").rows

    @cached_property
    def _events(self) -> OrderedGroups:
        unused_cols = () if self.named else NAMES
        return order_events(self.events.drop(*unused_cols), self.keys, self.sizes)

    @cached_property
    def _steps(self) -> OrderedGroups:
        return build_motion_steps(self._events, self.rules)

    @cached_property
    def _runs(self) -> OrderedGroups:
        return collapse_runs(self._steps, self.rules, self.measures)

    @cached_property
    def _rated_runs(self) -> OrderedGroups:
        rated_runs = self._runs.transform(
            rate_runs, self.rules.min_run_s, self.rules.max_axis_speed
        )
        return rated_runs.with_position("run_id")

    @cached_property
    def _segments(self) -> OrderedGroups:
        segments = merge_segments(self._rated_runs, self.rules, self.measures)
        return assign_cycles(segments, self.rules)
