"""Filtering and ordering of the input events for the analysis."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerf.distributed.scope import KeyScope
from kerf.distributed.sequences import OrderedGroups
from kerf.distributed.skew import GroupSizes, lookup_join
from kerf.functions.clock import event_date
from kerf.functions.numeric import finite_or_null
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import EVENT_IDENTITY, MACHINE, MACHINE_DAY, READINGS

# Sort keys for events with equal timestamps. Nulls sort first, so rows that were stored with a
# `seq` precede rows ingested from files.
TIE_BREAKERS = ("file_id", "line_no", "seq")


def arrival_order_columns(log: DataFrame) -> list[str]:
    """Return the log's tie-breaker columns, which identify rows and define their arrival order."""
    order_cols = [name for name in TIE_BREAKERS if name in log.columns]
    if not order_cols:
        raise ValueError(
            "A log needs seq, or file_id and line_no, to order simultaneous events"
        )
    return order_cols


def with_report_date(log: DataFrame) -> DataFrame:
    """Add `report_date` if missing. An existing column is kept to preserve partition pruning."""
    return (
        log
        if "report_date" in log.columns
        else log.withColumn("report_date", event_date("ts"))
    )


def nullify_non_finite(log: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with nulls."""
    return log.withColumns({name: finite_or_null(name) for name in READINGS})


def is_service_user(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a service account logged the event; false when the user is null."""
    return F.coalesce(F.col("user_name").isin(*rules.excluded_users), F.lit(False))


def exclude_service_users(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop service account events. This runs before pairing, so one step spans the resulting gap."""
    return log.filter(~is_service_user(rules))


def filter_valid_events(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep events that have a timestamp and a machine and are not from a service account."""
    non_null_events = log.filter(F.isnotnull("ts") & F.isnotnull("machine"))
    return with_report_date(
        nullify_non_finite(exclude_service_users(non_null_events, rules))
    )


def order_events(
    events: DataFrame,
    keys: tuple[str, ...] = MACHINE_DAY,
    sizes: GroupSizes | None = None,
) -> OrderedGroups:
    """Order events by timestamp within each group of `keys`, machine-day by default."""
    return OrderedGroups.of(events, keys, ["ts", *arrival_order_columns(events)], sizes)


def with_deduplicated_variant(events: OrderedGroups) -> OrderedGroups:
    """Return each group both raw and deduplicated (`clean`, keeping the lowest `seq` per event)."""
    dedup_cols = [name for name in EVENT_IDENTITY if name not in events.keys]
    clean_flags = F.when(
        F.col("seq") == F.col("first_seq"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    with_first_seq = events.with_totals(dedup_cols, {"first_seq": F.min("seq")})
    return (
        with_first_seq.with_columns(clean=F.explode(clean_flags))
        .drop("first_seq")
        .split_by("clean")
    )


def filter_report_date(df: DataFrame, report_date: datetime.date) -> DataFrame:
    """Keep rows for the given report date."""
    return with_report_date(df).filter(F.col("report_date") == report_date)


def filter_machine(df: DataFrame, machine_name: str) -> DataFrame:
    """Keep rows whose machine name matches exactly."""
    return df.filter(F.col("machine") == machine_name)


def restrict_to_roster(log: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep events for machines in the roster. Duplicate roster entries do not duplicate events."""
    return lookup_join(log, roster.select(*MACHINE), MACHINE, "left_semi")


def restrict_to_days(log: DataFrame, days: KeyScope) -> DataFrame:
    """Keep events for the given site-days or machine-days."""
    return days.inside(with_report_date(log))
