"""Notification messages for the daily reports. A separate mail service sends them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerf import wording
from kerf.functions.labels import date_label, recipient_list


def build_notification_outbox(pending_days: DataFrame) -> DataFrame:
    """Add an email to each pending day, with either the report attached or an idle-day notice.

    `pending_days` must be in the format returned by `mark_logged_days`.
    """
    has_report = F.col("has_events") & F.col("has_roster")
    formatted_date = date_label("report_date", wording.FILE_DATE_FORMAT)
    idle_notice = f"{wording.IDLE_DAY_MESSAGE}\n{wording.SIGNATURE}"
    return pending_days.select(
        "*",
        has_report.alias("has_report"),
        F.format_string(wording.SUBJECT, formatted_date).alias("subject"),
        F.when(has_report, wording.SIGNATURE).otherwise(idle_notice).alias("body"),
        F.when(has_report, F.col("report_name")).alias("attachment"),
        F.col("mail.sender").alias("sender"),
        recipient_list("mail.recipients").alias("recipients"),
    )
