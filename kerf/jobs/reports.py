"""Report storage: one table per section, partitioned by day, plus a message outbox."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerf.distributed.execution import run_concurrently
from kerf.distributed.scope import KeyScope
from kerf.documents.assembly import save_documents
from kerf.documents.pdf import is_pdf
from kerf.jobs.fleet_log import FleetLog
from kerf.operators.outbox import build_notification_outbox
from kerf.operators.report import (
    Report,
    build_daily_report,
    build_position_series,
    prepare_report_inputs,
)
from kerf.operators.schedule import get_last_reported_days, build_machine_roster
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import MACHINE_DAY_FIELDS, SITE_DAY, TOTALS_FIELDS
from kerf.sources.table import SITE_BUCKET, Table

SECTION_SCHEMAS = {
    "totals": (
        f"position int, has_activity boolean, {TOTALS_FIELDS}, "
        "operation_hr double, motion_hr double, stopped_hr double"
    ),
    "programs": (
        "program string, label string, cycles bigint, "
        "avg_duration_min double, avg_motion_min double, avg_stopped_min double"
    ),
    "detail": (
        "segment_id bigint, cycle_no bigint, start_hm string, end_hm string, "
        "duration_min double, state string, user_name string, label string"
    ),
    "positions": "step_no bigint, seq bigint, ts timestamp_ntz, x double, y double",
    "turning_points": "segment_id bigint, start_ts timestamp_ntz, cycle_id bigint, direction int",
    "velocity": "segment_id bigint, start_ts timestamp_ntz, valid_to timestamp_ntz, vel double",
}
MESSAGE_COLUMNS = (
    *SITE_DAY,
    "has_report",
    "subject",
    "body",
    "attachment",
    "sender",
    "recipients",
)
DOCUMENT_COLUMN_TYPES = {
    "document_uri": "string",
    "saved_name": "string",
    "document_bytes": "bigint",
    "machines": "bigint",
    "detail_rows": "bigint",
}
OUTBOX_SCHEMA = (
    "site_id bigint, report_date date, has_report boolean, subject string, body string, "
    "attachment string, sender string, recipients string, requeued boolean, "
) + ", ".join(map(" ".join, DOCUMENT_COLUMN_TYPES.items()))


class ReportStore:
    """Report tables under an output directory. Writes overwrite only the affected site-days.

    Args:
        documents: Whether to also save each report as a PDF file.

    Attributes:
        sections: One table per `Report` section, keyed by section name.
        outbox: One message per reported site-day, with the document URI if a PDF was saved.
    """

    def __init__(self, spark: SparkSession, root: str, documents: bool = False) -> None:
        self.spark = spark
        self.sections = {
            name: Table(spark, f"{root}/{name}", f"{MACHINE_DAY_FIELDS}, {schema}")
            for name, schema in SECTION_SCHEMAS.items()
        }
        self.outbox = Table(spark, f"{root}/outbox", OUTBOX_SCHEMA, (SITE_BUCKET,))
        self._documents = f"{root}/documents" if documents else None

    def rebuild(
        self,
        log: DataFrame,
        days: KeyScope,
        roster: DataFrame,
        rules: Rules = DEFAULT_RULES,
        sections: Collection[str] = SECTION_SCHEMAS,
    ) -> DataFrame:
        """Build and write the reports for the given site-days. Return the days to pass to `queue_messages`."""
        timeline, logged_days = prepare_report_inputs(log, days, roster, rules)
        positions = build_position_series(timeline)

        def write_positions() -> None:
            if "positions" in sections:
                self.sections["positions"].replace(positions, days)

        def write_other_sections() -> Report:
            report = build_daily_report(timeline, logged_days, roster)
            other_sections = (name for name in sections if name != "positions")
            run_concurrently(
                self.spark,
                [
                    partial(self.sections[name].replace, getattr(report, name), days)
                    for name in other_sections
                ],
            )
            return report

        report, _ = run_concurrently(
            self.spark, [write_other_sections, write_positions]
        )
        if not self._documents:
            return logged_days
        if "positions" in sections:
            report = replace(
                report, positions=self.sections["positions"].read_inside(days)
            )
        return logged_days.join(
            save_documents(report, self._documents), list(SITE_DAY), "left"
        )

    def queue_messages(
        self, logged_days: DataFrame, days: KeyScope, requeued: bool = False
    ) -> None:
        """Write one outbox message per given site-day, replacing any existing one."""
        missing_columns = DOCUMENT_COLUMN_TYPES.keys() - logged_days.columns
        null_columns = {
            name: F.lit(None).cast(DOCUMENT_COLUMN_TYPES[name])
            for name in missing_columns
        }
        messages = build_notification_outbox(logged_days).withColumns(
            null_columns | {"requeued": F.lit(requeued)}
        )
        self.outbox.replace(messages, days)

    def checked_links(self) -> DataFrame:
        """Return each message's document URI and whether a PDF exists at that location."""
        return (
            self.outbox.read()
            .fillna(0, ["machines", "detail_rows"])
            .select(
                *SITE_DAY,
                "has_report",
                "attachment",
                "document_uri",
                "saved_name",
                "document_bytes",
                is_pdf(F.col("document_uri")).alias("document_found"),
                "machines",
                "detail_rows",
            )
        )

    def inventory(self) -> DataFrame:
        """Count the rows and machines in each section of every stored report."""
        section_dfs = [
            table.read().select(*SITE_DAY, "machine", F.lit(name).alias("section"))
            for name, table in self.sections.items()
        ]
        counts = (
            reduce(DataFrame.unionByName, section_dfs)
            .groupBy(*SITE_DAY, "section")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("machine").alias("machines"),
            )
        )
        report_keys = self.sections["totals"].read().select(*SITE_DAY).distinct()
        expected_sections = report_keys.withColumn(
            "section", F.explode(F.lit(list(SECTION_SCHEMAS)))
        )
        section_counts = expected_sections.join(counts, [*SITE_DAY, "section"], "left")
        return section_counts.fillna(0, ["row_count", "machines"])


def reissue_last_report(
    store: ReportStore,
    log: FleetLog | DataFrame,
    settings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    sections: Collection[str] = SECTION_SCHEMAS,
) -> KeyScope:
    """Rebuild each site's last reported day from all available events, and return those days.

    The latest report is the most likely to have missed late-arriving events. Progress and outbox
    messages are left unchanged.
    """
    days = KeyScope.of(get_last_reported_days(settings), SITE_DAY)
    events = log.read_days(days) if isinstance(log, FleetLog) else log
    store.rebuild(events, days, build_machine_roster(settings), rules, sections)
    return days
