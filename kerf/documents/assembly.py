"""Page layout and file output for each site's daily report.

A report has a cover, followed by the headline figures, chart, program summary and cycle detail of
each roster entry. Rows have a fixed height and every entry starts on a new page, so a row's page can
be computed from its row number, and pages are rendered independently of each other.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerf import wording
from kerf.distributed.paths import to_uri
from kerf.distributed.scratch import materialize
from kerf.distributed.skew import LookupTable, spread, estimate_num_tasks
from kerf.documents import drawing as draw
from kerf.documents.chart import draw_chart_marks
from kerf.documents.pdf import (
    FILE_COLUMNS,
    PAGE_HEIGHT,
    PAGE_WIDTH,
    SAVED_FILES_SCHEMA,
    compress_page,
    save_pages,
)
from kerf.functions.labels import date_label, number_label
from kerf.operators.report import (
    Report,
    number_programs,
    with_report_headlines,
    build_report_outline,
)
from kerf.schema import MACHINE_DAY, SITE_DAY

MARGIN = 35
ROW_HEIGHT = 13
ROWS_PER_PAGE = 57

# Row positions on an entry's first page. The chart sits between its title and the program summary.
SUMMARY_ROW = 2
CHART_TITLE_ROW = 8
PROGRAMS_TITLE_ROW = 30

PROGRAM_WIDTHS = (195, 40, 95, 100, 95)
DETAIL_WIDTHS = (42, 34, 34, 66, 64, 115, 170)

MAX_NAME_BYTES = 255


def save_documents(report: Report, output_dir: str) -> DataFrame:
    """Write each report to `<output_dir>/<site id>/<day>/<report name>` and return a file manifest.

    Pages are rendered and compressed in parallel; the task that writes a file only streams their
    bytes. The manifest has each file's URI, and its actual name in case the report name was invalid.
    """
    root_uri = to_uri(report.totals.sparkSession, output_dir)
    entries = LookupTable.of(_paginate(report))
    num_tasks = estimate_num_tasks(
        report.totals.sparkSession, entries.rows.agg(F.sum("events")).first()[0] or 0
    )
    footer = draw.text(
        F.format_string("%d / %d", F.col("page") + 1, "report_pages"),
        PAGE_WIDTH / 2 - 10,
        24,
    )
    layers = F.sort_array(F.collect_list(F.struct("layer", "drawing")))
    saved_files_df = (
        spread(
            _layout_drawings(report, entries, num_tasks), [*SITE_DAY, "page"], num_tasks
        )
        .groupBy(*SITE_DAY, "report_name", "report_pages", "page")
        .agg(draw.concat_commands(layers["drawing"], footer).alias("content"))
        .withColumns(
            {
                "saved_name": _file_name(root_uri),
                "content": compress_page(F.col("content")),
            }
        )
        .withColumnRenamed("report_pages", "pages")
        .repartition(*SITE_DAY)
        .sortWithinPartitions(*SITE_DAY, "page")
        .select(*FILE_COLUMNS, "content")
        .mapInPandas(lambda batches: save_pages(batches, root_uri), SAVED_FILES_SCHEMA)
    )
    counts_df = entries.rows.groupBy(*SITE_DAY).agg(
        F.count("*").alias("machines"), F.sum("segments").alias("detail_rows")
    )
    return materialize(saved_files_df).join(counts_df, list(SITE_DAY))


def _paginate(report: Report) -> DataFrame:
    """Assign each roster entry its `first_page`, counting the cover as page 0."""
    detail_title_row = PROGRAMS_TITLE_ROW + F.col("programs") + 4
    last_row = detail_title_row + F.col("segments") + 1
    num_pages = F.floor(last_row / ROWS_PER_PAGE) + 1
    report_window = Window.partitionBy(*SITE_DAY)
    return with_report_headlines(build_report_outline(report)).select(
        *MACHINE_DAY,
        "has_activity",
        "summary",
        "date_label",
        "generated_label",
        "report_name",
        "segments",
        "events",
        detail_title_row.alias("detail_title_row"),
        (
            F.sum(num_pages).over(report_window.orderBy("position")) - num_pages + 1
        ).alias("first_page"),
        (F.sum(num_pages).over(report_window) + 1).alias("report_pages"),
    )


def _layout_drawings(
    report: Report, entries: LookupTable, num_tasks: int | None
) -> DataFrame:
    """Return all drawing commands, each with its report, `page` and `layer`."""
    entries_df = entries.rows

    def join_entries(df: DataFrame) -> DataFrame:
        return entries.join_to(df, *MACHINE_DAY)

    def place_at_row(df: DataFrame, row: Column | int, drawing: Column) -> DataFrame:
        page = F.col("first_page") + F.floor(F.col("row") / ROWS_PER_PAGE)
        positioned_df = df.withColumn("row", F.lit(row))
        return positioned_df.withColumns(
            {"page": page, "layer": F.col("row"), "drawing": drawing}
        )

    active_df = entries_df.where("has_activity")
    detail_title_row = F.col("detail_title_row")
    avg_cells = [
        number_label(f"avg_{name}_min") for name in ("duration", "motion", "stopped")
    ]
    program_no = F.col("program_no")
    segment_id = F.col("segment_id")
    program_cells = [F.col("label"), F.col("cycles"), *avg_cells]
    detail_cells = [
        *map(F.col, ("cycle_no", "start_hm", "end_hm")),
        number_label("duration_min"),
        *map(F.col, ("state", "user_name", "label")),
    ]
    sections = [
        entries_df.where(F.col("first_page") == 1).withColumns(
            {"page": F.lit(0), "layer": F.lit(0), "drawing": _draw_cover()}
        ),
        place_at_row(entries_df, 0, _draw_headline()),
        place_at_row(active_df, CHART_TITLE_ROW, _draw_title(wording.CHART_TITLE)),
        join_entries(draw_chart_marks(report, num_tasks)).withColumn(
            "page", F.col("first_page")
        ),
        place_at_row(
            active_df, PROGRAMS_TITLE_ROW, _draw_title(wording.PROGRAMS_TITLE)
        ),
        place_at_row(
            join_entries(number_programs(report.programs)),
            PROGRAMS_TITLE_ROW + 1 + program_no,
            _draw_table_row(
                program_no, program_cells, wording.PROGRAMS_HEADER, PROGRAM_WIDTHS
            ),
        ),
        place_at_row(active_df, detail_title_row, _draw_title(wording.DETAIL_TITLE)),
        place_at_row(
            join_entries(report.detail),
            detail_title_row + 1 + segment_id,
            _draw_table_row(
                segment_id, detail_cells, wording.DETAIL_HEADER, DETAIL_WIDTHS
            ),
        ),
    ]
    columns = [*SITE_DAY, "report_name", "report_pages", "page", "layer", "drawing"]
    return reduce(
        DataFrame.unionByName, (section_df.select(*columns) for section_df in sections)
    )


def _baseline() -> Column:
    return PAGE_HEIGHT - 50 - ROW_HEIGHT * F.pmod("row", F.lit(ROWS_PER_PAGE))


def _draw_cover() -> Column:
    return draw.concat_commands(
        draw.text(wording.TITLE, 100, 560, 24, colour=draw.NAVY, bold=True),
        draw.line((100, 545), (PAGE_WIDTH - 100, 545), colour=draw.NAVY),
        draw.text(F.format_string(wording.REPORTED_DAY, "date_label"), 100, 515, 13),
        draw.text(
            F.format_string(wording.GENERATED_ON, "generated_label"), 100, 495, 13
        ),
    )


def _draw_headline() -> Column:
    summary_lines = F.transform(
        F.split("summary", "\n"),
        lambda line, index: draw.text(
            line, MARGIN, _baseline() - 15 * (SUMMARY_ROW + index), 10
        ),
    )
    heading = draw.text(
        F.col("machine"), MARGIN, _baseline(), 15, colour=draw.NAVY, bold=True
    )
    return draw.concat_commands(heading, summary_lines)


def _draw_title(title: str) -> Column:
    return draw.text(title, MARGIN, _baseline() + 3, 11, colour=draw.NAVY, bold=True)


def _draw_table_header(titles: Sequence[str], widths: Sequence[int]) -> Column:
    header_y = _baseline() + ROW_HEIGHT
    background = draw.box(MARGIN, header_y - 4, sum(widths), ROW_HEIGHT, draw.NAVY)
    return draw.concat_commands(
        background, *_draw_cells(titles, widths, header_y, colour=draw.WHITE, bold=True)
    )


def _draw_table_row(
    row_number: Column,
    values: Sequence[Column],
    titles: Sequence[str],
    widths: Sequence[int],
) -> Column:
    """Draw a table row, with the header above it if it is the first row of the table or page."""
    border_y = _baseline() - 4
    border = draw.line((MARGIN, border_y), (MARGIN + sum(widths), border_y))
    is_first_on_page = F.pmod("row", F.lit(ROWS_PER_PAGE)) == 0
    header = F.when(
        (row_number == 1) | is_first_on_page, _draw_table_header(titles, widths)
    )
    return draw.concat_commands(
        header, *_draw_cells(values, widths, _baseline()), border
    )


def _draw_cells(
    values: Sequence[Column | str], widths: Sequence[int], baseline: Column, **style
) -> list[Column]:
    x_positions = accumulate(widths[:-1], initial=MARGIN + 3)
    return [
        draw.text(value, x, baseline, width=width - 4, **style)
        for value, x, width in zip(values, x_positions, widths, strict=True)
    ]


def _file_name(root_uri: str) -> Column:
    """Sanitize the report name for the file system, falling back to the default if it is still invalid."""
    fallback = F.format_string(
        wording.DEFAULT_REPORT_NAME, date_label("report_date", wording.FILE_DATE_FORMAT)
    )
    invalid_chars = r"[/\x00]" if root_uri.startswith("file:") else r"[/\\:\p{Cntrl}]"
    sanitized = F.regexp_replace("report_name", invalid_chars, "_")
    is_valid = F.octet_length(sanitized).between(1, MAX_NAME_BYTES) & ~sanitized.isin(
        ".", ".."
    )
    return F.when(is_valid, sanitized).otherwise(fallback)
