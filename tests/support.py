"""Helpers for building small test inputs and comparing results."""

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerf import schema
from kerf.plans.sql import expand_template

DAY = datetime.date(2025, 1, 2)
NO_PROGRAM = "No File Loaded."
CSV_HEADER = "DATE_TIME,G-CODE,X_POS,Y_POS,FRO,USER,MACHINE"

# (second, x) points for a 12-second pass at 10 mm/s and the return pass after a one-minute stop.
FORWARD_PASS = [(0, 0), (3, 30), (6, 60), (9, 90), (12, 120)]
RETURN_PASS = [(72, 120), (75, 90), (78, 60), (81, 30), (84, 0)]

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
TIME, DATE = pa.timestamp("us"), pa.date32()
SCHEMAS = {
    "machine_log": pa.schema(
        {
            "seq": WHOLE,
            "ts": TIME,
            "program": TEXT,
            "x": REAL,
            "y": REAL,
            "feed_override": REAL,
            "user_name": TEXT,
            "machine": TEXT,
            "site_id": WHOLE,
            "synced_on": DATE,
        }
    ),
    "log_files": pa.schema(
        {
            "file_id": WHOLE,
            "site_id": WHOLE,
            "synced_on": DATE,
            "file_name": TEXT,
            "content": TEXT,
        }
    ),
    "site_settings": pa.schema(
        {
            "site_id": WHOLE,
            "last_report_date": TEXT,
            "machine_names": pa.list_(TEXT),
            "report_days": pa.list_(pa.int32()),
            "report_file_base_name": TEXT,
            "mail": pa.struct({"sender": TEXT, "recipients": pa.list_(TEXT)}),
        }
    ),
    "sync_marks": pa.schema(
        {"mark_id": WHOLE, "site_id": WHOLE, "written_at": TIME, "mark_text": TEXT}
    ),
}


def day(offset: int) -> datetime.date:
    return DAY + datetime.timedelta(offset)


def at(offset_seconds: float, on: datetime.date = DAY) -> datetime.datetime:
    """Return the timestamp `offset_seconds` after 08:00 on the given date."""
    return datetime.datetime.combine(on, datetime.time(8)) + datetime.timedelta(
        seconds=offset_seconds
    )


def events(points: Iterable[tuple], on: datetime.date = DAY, **fields) -> list[dict]:
    """Build log rows from (second, x) or (second, x, y) points, synced the next day by default."""
    defaults = {
        "site_id": 1,
        "machine": "M",
        "program": "A.tap",
        "user_name": "OP 1",
        "feed_override": 100,
        "synced_on": on + datetime.timedelta(1),
    }
    return [
        defaults | {"ts": at(second, on), "x": x, "y": y[0] if y else 0} | fields
        for second, x, *y in points
    ]


def site(site_id: int = 1, **fields) -> dict:
    """Build site settings that schedule daily reports from `DAY`. The addresses are fictitious."""
    return {
        "site_id": site_id,
        "last_report_date": str(day(-1)),
        "machine_names": ["M"],
        "report_days": list(range(7)),
        "report_file_base_name": "reporte_(date).pdf",
        "mail": {"sender": "from@plant.example", "recipients": ["to@plant.example"]},
    } | fields


def make_watermark(on: datetime.date, site_id: int = 1, **fields) -> dict:
    return {
        "site_id": site_id,
        "written_at": at(0, on),
        "mark_text": f"{on}\n",
    } | fields


def to_csv_text(rows: Iterable[dict]) -> str:
    """Serialize log rows as CSV text. Values must not contain special characters."""
    columns = ("ts", "program", "x", "y", "feed_override", "user_name", "machine")
    lines = (",".join(str(row[column]) for column in columns) for row in rows)
    return "\n".join([CSV_HEADER, *lines, ""])


def make_synced_file(
    file_id: int, content: str, site_id: int = 1, on: datetime.date = DAY
) -> dict:
    file_name = f"log {file_id}.csv"
    return dict(
        file_id=file_id,
        site_id=site_id,
        synced_on=on,
        file_name=file_name,
        content=content,
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table, defaulting the first column to the row index where omitted."""
    table_schema = SCHEMAS[table_name]
    indexed_rows = [
        {table_schema.names[0]: index} | row for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(indexed_rows, table_schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), getattr(schema, table_name.upper())
    )


def write_inputs(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all four input tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_input(input_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def write_landing_file(landing_dir: Path, file: dict) -> Path:
    """Write a synced file to the landing directory and return its path."""
    file_name = f"{file['site_id']}_{file['file_id']}_{file['file_name']}"
    path = landing_dir / str(file["synced_on"]) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(file["content"].encode())
    return path


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries(
    request, queries: Mapping, spark: SparkSession, input_dir: str
) -> dict[str, Future]:
    """Concurrently run the queries given by the `name` parameter of a fixture's selected tests."""
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in dependent_tests]

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def run_sql(input_dir: str, template: str) -> pa.Table:
    """Run a SQL template on the input tables in DuckDB. It may reference the library's statements."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(expand_template(template)).to_arrow_table()


def run_sql_to_pandas(input_dir: str, template: str) -> pd.DataFrame:
    return run_sql(input_dir, template).to_pandas()


def tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    if isinstance(table, DataFrame):
        table = table.select(*columns or ["*"]).toArrow()
    elif columns:
        table = table.select(columns)

    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is None, 0 if value is None else value) for value in rounded]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match within floating-point tolerance, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = tuples(actual)
    expected_rows = tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, input_dir: str, query_name: str
) -> None:
    """Assert that a result matches the same columns of the named library SQL statement."""
    assert_same_rows(
        actual,
        run_sql(input_dir, f"FROM ${{{query_name}}}").select(actual.schema.names),
    )


def get_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Map every file under `root_dir` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
