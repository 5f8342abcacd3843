"""Tests that generated PDFs are well formed and their content matches the report rows."""

import re
import zlib
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from kerf.distributed.scope import KeyScope
from kerf.documents import chart, drawing
from kerf.documents.assembly import save_documents
from kerf.operators.report import (
    build_daily_report,
    mark_logged_days,
    build_report_timeline,
)
from kerf.operators.schedule import (
    with_control_dates,
    build_machine_roster,
    get_pending_dates,
)
from kerf.plans import reports
from kerf.schema import SITE_DAY
from tests.support import (
    DAY,
    FORWARD_PASS,
    RETURN_PASS,
    assert_same_rows,
    day,
    events,
    make_dataframe,
    make_watermark,
    run_sql,
    site,
    tuples,
)

EDGE_CASE_PROGRAM = "Ñ (a\\b) %s " + "long " * 60 + "\u4e00 ⌀ 😀"
EDGE_CASE_FILE_NAME = ".a: 50% #1?".ljust(255, "n")


def uri_to_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def read_pages(path: Path) -> list[str]:
    """Validate the PDF's xref offsets and return each page's decompressed content stream."""
    data = path.read_bytes()
    xref_table = data[int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", data)[1]) :]
    assert data.startswith(b"%PDF-") and xref_table.startswith(b"xref")
    pages = []
    for object_number, offset in enumerate(
        re.findall(rb"(\d{10}) 00000 n", xref_table), start=1
    ):
        body = data[int(offset) :]
        assert body.startswith(b"%d 0 obj" % object_number)
        if stream_header := re.match(
            rb"\d+ 0 obj\n<< /Length (\d+) .*\nstream\n", body
        ):
            pages.append(
                zlib.decompress(
                    body[stream_header.end() :][: int(stream_header[1])]
                ).decode("cp1252")
            )
    assert b"/Count %d " % len(pages) in data
    return pages


def extract_text_rows(page: str) -> list[tuple[str, ...]]:
    """Return a page's text strings grouped by line, from top to bottom."""
    rows = {}
    for y, text in re.findall(r"(\d+) Td \(((?:\\.|[^\\()])*)\) Tj", page):
        rows.setdefault(int(y), []).append(re.sub(r"\\(.)", r"\1", text))
    return [tuple(rows[y]) for y in sorted(rows, reverse=True)]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Save a seven-page report, three with invalid file names, and one with a valid edge-case name."""
    shift_samples = [
        (150 * n + second, x)
        for n in range(40)
        for second, x in FORWARD_PASS + RETURN_PASS
    ]
    rows = [
        *events(shift_samples),
        *events(
            [*FORWARD_PASS, (13, 1e12, None)],
            machine="N",
            program=EDGE_CASE_PROGRAM,
            user_name=None,
        ),
        *events(FORWARD_PASS, site_id=2),
        *(row for n in (3, 4, 5) for row in events([(0, 0)], site_id=n)),
    ]
    sites = [
        site(1, machine_names=["N", "idle", "M"]),
        site(2, report_file_base_name="../../date.pdf"),
        site(3, report_file_base_name=None),
        site(4, report_file_base_name="n" * 256),
        site(5, report_file_base_name=EDGE_CASE_FILE_NAME),
    ]
    log_df = make_dataframe(spark, "machine_log", rows)
    settings_df = make_dataframe(spark, "site_settings", sites)
    watermarks_df = make_dataframe(
        spark, "sync_marks", [make_watermark(day(2), n) for n in range(1, 6)]
    )
    day_scope = KeyScope.of(
        get_pending_dates(with_control_dates(settings_df, watermarks_df)), SITE_DAY
    )
    roster_df = build_machine_roster(settings_df)
    report = build_daily_report(
        build_report_timeline(log_df, day_scope, roster_df),
        mark_logged_days(log_df, day_scope),
        roster_df,
    )
    output_dir = tmp_path_factory.mktemp("documents") / "año 2025"
    manifest = tuples(
        save_documents(report, str(output_dir)),
        "site_id",
        "saved_name",
        "document_uri",
        "pages",
    )
    files = [
        (site_id, name, uri_to_path(uri), page_count)
        for site_id, name, uri, page_count in manifest
    ]
    pages = read_pages(files[0][2])
    return report, output_dir, files, pages


def test_sanitizes_file_names_and_skips_days_without_events(saved):
    _, output_dir, files, _ = saved
    assert [(name, page_count) for _, name, _, page_count in files] == [
        ("reporte_(02-01-2025).pdf", 7),
        (".._.._02-01-2025.pdf", 2),
        ("reporte_02-01-2025.pdf", 2),
        ("reporte_02-01-2025.pdf", 2),
        (EDGE_CASE_FILE_NAME, 2),
    ]
    written_paths = sorted(
        path for path in output_dir.parent.rglob("*") if path.is_file()
    )
    assert (
        written_paths
        == [file[2] for file in files]
        == [output_dir / f"{n}/{DAY}/{name}" for n, name, *_ in files]
    )
    assert all(len(read_pages(path)) == page_count for _, _, path, page_count in files)


def test_each_report_notification_links_to_its_own_file(spark, fleet):
    links = reports.outbox_documents(spark, fleet).toArrow()
    expected_sql = """
        SELECT site_id, report_date, has_report, attachment, has_report AS document_found,
               count(*) FILTER (section = 'totals') AS machines,
               count(*) FILTER (section = 'detail') AS detail_rows
        FROM ${notification_outbox} o LEFT JOIN ${report_order} r USING (site_id, report_date)
        GROUP BY ALL
    """
    assert_same_rows(
        links.drop(["document_uri", "saved_name", "document_bytes"]),
        run_sql(fleet, expected_sql),
    )
    documents = tuples(
        links.filter(links["has_report"]),
        "document_uri",
        "saved_name",
        "document_bytes",
    )
    assert (
        len({uri for uri, *_ in documents})
        == len(documents)
        == len(links["document_uri"].drop_null())
    )
    assert all(
        (uri_to_path(uri).name, uri_to_path(uri).stat().st_size) == (name, size)
        for uri, name, size in documents
    )


def test_machine_pages_follow_cover_in_roster_order(saved):
    cover_page, first_machine_page, idle_page, busy_page, *_ = pages = [
        extract_text_rows(page) for page in saved[3]
    ]
    assert cover_page[1:3] == [
        ("Fecha de Informe: 02/01/2025",),
        ("Fecha de generación: 04/01/2025",),
    ]
    assert first_machine_page[:2] == [
        ("N",),
        ("Tiempo de operación: 0.22 min. (0.0 hs.)",),
    ]
    assert idle_page[:2] == [
        ("idle",),
        ("No se registraron movimientos en la fecha de reporte.",),
    ]
    assert ("N° de ciclos: 80",) in busy_page
    assert [page[-1] for page in pages] == [(f"{n} / 7",) for n in range(1, 8)]


def test_detail_rows_are_rendered_once_in_order(saved):
    report, _, _, pages = saved
    detail_df = report.detail.filter("site_id = 1 AND machine = 'M'")
    expected = [tuple(map(str, row[4:])) for row in tuples(detail_df)]
    tables = [
        [row for row in extract_text_rows(page) if row[-1] in ("A", "Código G")]
        for page in pages[3:]
    ]
    assert all(table[0][0] == "Ciclo N°" for table in tables)
    assert [row for table in tables for row in table[1:]] == expected


def test_special_characters_are_escaped_and_long_text_is_not_truncated(saved):
    assert (
        EDGE_CASE_PROGRAM[:-5] + "<U+4E00> <U+2300> <U+1F600>",
        "1",
        "0.22",
        "0.2",
        "0.02",
    ) in extract_text_rows(saved[3][1])


def test_chart_marks_each_reversal_and_keeps_outliers_within_bounds(saved):
    pages = saved[3]
    assert pages[3].count(f"{drawing.GREEN} RG") == 79
    y_coords = [
        float(y)
        for y in re.findall(rf"{drawing.BLUE} rg \S+ (\S+) \S+ \S+ re", pages[1])
    ]
    assert max(y_coords) == pytest.approx(chart.BOTTOM + chart.HEIGHT, abs=1)
