"""Helpers for writing small test tables and comparing results row by row."""

from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starchart import schema

TABLES = (
    schema.PATIENT_FEED,
    schema.ALLERGY_FEED,
    schema.STG_PATIENT,
    schema.STG_ALLERGY,
    *schema.STAR_TABLES,
    schema.DRAFT_DIM_PATIENT,
    schema.DRAFT_FACT,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: schema.Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema. Omitted columns are null."""
    fields = [
        (name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_dataframe(spark, table: schema.Table, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table as Parquet. Tables not provided are written empty."""
    for table in TABLES:
        arrow_table = make_arrow_table(table, rows.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet part files under a directory."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for several columns."""
    rows = map(tuple, df.select(*columns).collect())
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


@cache
def sql_table(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: list[dict] | pa.Table) -> None:
    """Assert the rows are equal as multisets, comparing floats to nine significant digits."""
    if isinstance(expected, pa.Table):
        assert actual_df.columns == expected.column_names
        expected = expected.to_pylist()
    actual_counts, expected_counts = (
        Counter(map(_normalize_row, rows))
        for rows in (collect_rows(actual_df), expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {sorted(unexpected)[:3]}\n"
        f"{missing.total()} missing rows, such as {sorted(missing)[:3]}"
    )


def _normalize_row(row: dict) -> str:
    rounded = {
        name: f"{value:.9g}" for name, value in row.items() if isinstance(value, float)
    }
    return repr(sorted((row | rounded).items()))
