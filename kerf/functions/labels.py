"""Formatting of labels and file names for reports and messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerf import wording
from kerf.functions.columns import to_column
from kerf.rules import DEFAULT_RULES, Rules
from kerf.schema import HOURS, MINUTES


def is_named(program: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check that a program is neither null nor the no-program sentinel."""
    return F.isnotnull(program) & (to_column(program) != rules.no_program)


def program_label(
    program: Column | str, placeholder: str, rules: Rules = DEFAULT_RULES
) -> Column:
    """Strip a program name's technical suffixes and replace the no-program sentinel with `placeholder`."""
    label = to_column(program)
    for fragment in rules.label_strip:
        label = F.replace(label, F.lit(fragment), F.lit(""))
    return F.replace(label, F.lit(rules.no_program), F.lit(placeholder))


def clock_label(ts: Column | str) -> Column:
    """Format a timestamp as HH:mm, truncating the seconds."""
    hour, minute = (
        F.lpad(extract(ts).cast("string"), 2, "0") for extract in (F.hour, F.minute)
    )
    return F.concat(hour, F.lit(":"), minute)


def date_label(day: Column | str, pattern: str = wording.DISPLAY_DATE_FORMAT) -> Column:
    """Format a date with one of the patterns in `kerf.wording`."""
    return F.date_format(day, pattern)


def number_label(value: Column | str) -> Column:
    """Format a number with one or two decimals and no thousands separator."""
    return F.call_function("format_number", to_column(value), F.lit("0.0#"))


def report_name(base_name: Column | str, day: Column | str) -> Column:
    """Build a report's file name by replacing every date placeholder in the base name."""
    return F.replace(
        base_name,
        F.lit(wording.DATE_PLACEHOLDER),
        date_label(day, wording.FILE_DATE_FORMAT),
    )


def chart_name(machine: Column | str, day: Column | str) -> Column:
    """Build the file name of a machine's chart."""
    return F.format_string(
        wording.CHART_NAME,
        F.translate(machine, " ", "_"),
        date_label(day, wording.FILE_DATE_FORMAT),
    )


def summary_text() -> Column:
    """Format a row of machine totals as a four-line summary."""
    templates = (wording.OPERATION_LINE, wording.MOTION_LINE, wording.STOPPED_LINE)
    duration_lines = [
        F.format_string(template, number_label(minutes), number_label(hours))
        for template, minutes, hours in zip(templates, MINUTES, HOURS, strict=True)
    ]
    return F.concat_ws(
        "\n", *duration_lines, F.format_string(wording.CYCLES_LINE, "cycles")
    )


def recipient_list(addresses: Column | str) -> Column:
    """Join the non-null addresses into a comma-separated header value."""
    return F.array_join(addresses, ", ")
