"""Input schemas, plus the key columns and constants shared by all tables."""

MACHINE = ("site_id", "machine")
SITE_DAY = ("site_id", "report_date")
MACHINE_DAY = ("site_id", "machine", "report_date")

# Deduplication key: rows that match on all of these columns are the same event.
EVENT_IDENTITY = (
    "site_id",
    "ts",
    "program",
    "x",
    "y",
    "feed_override",
    "user_name",
    "machine",
)

READINGS = ("x", "y", "feed_override")
NAMES = ("program", "user_name")
SPAN = ("start_ts", "end_ts")
TRAVEL = ("dt", "dx", "dy", "x_vel", "y_vel")
COORDINATES = ("x_start", "y_start", "x_end", "y_end")
MINUTES = ("operation_min", "motion_min", "stopped_min")
HOURS = ("operation_hr", "motion_hr", "stopped_hr")
HEADLINE_FIGURES = (*MINUTES, "cycles", *HOURS)

# Machine state labels, as they appear in reports.
MOVING = "MOVIMIENTO"
STOPPED = "DETENIDO"

EVENT_FIELDS = (
    "ts timestamp_ntz, program string, x double, y double, feed_override double, "
    "user_name string, machine string"
)
MACHINE_LOG = f"seq bigint, {EVENT_FIELDS}, site_id bigint, synced_on date"
LOG_FILES = (
    "file_id bigint, site_id bigint, synced_on date, file_name string, content string"
)
SITE_SETTINGS = (
    "site_id bigint, last_report_date string, machine_names array<string>, "
    "report_days array<int>, report_file_base_name string, "
    "mail struct<sender: string, recipients: array<string>>"
)
SYNC_MARKS = (
    "mark_id bigint, site_id bigint, written_at timestamp_ntz, mark_text string"
)

MACHINE_DAY_FIELDS = "site_id bigint, machine string, report_date date"
COORDINATE_FIELDS = "x_start double, y_start double, x_end double, y_end double"
TOTALS_FIELDS = (
    "operation_min double, motion_min double, stopped_min double, cycles bigint"
)
STEPS = (
    f"{MACHINE_DAY_FIELDS}, step_no bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "program string, user_name string, dt double, dx double, dy double, x_vel double, "
    f"y_vel double, status string, {COORDINATE_FIELDS}, run_id bigint"
)
SEGMENTS = (
    f"{MACHINE_DAY_FIELDS}, segment_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "vel double, program string, user_name string, duration_min double, state string, "
    "direction int, dir_change boolean, cycle_id bigint, events bigint"
)
