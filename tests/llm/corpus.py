"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "data",
    "count",
    "line",
    "spans",
    "removed",
    "score",
    "rank",
    "kept",
    "component",
    "tile",
    "start",
    "offset",
    "tokens",
    "probability",
    "_salt",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence | None = None
) -> DataFrame:
    """Create a DataFrame of documents, numbered from 0 unless ids are given."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def find_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def write_table(folder: Path, name: str, **columns: Sequence | pa.Array) -> str:
    """Write a Parquet input table, with extra columns to check that queries handle name collisions."""
    table = pa.table(columns)
    for col_name in CONFLICTING_COLUMNS:
        table = table.append_column(
            col_name, pa.array(["mine"] * len(table), pa.string())
        )
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()
