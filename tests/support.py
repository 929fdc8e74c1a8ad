"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.definitions import load_sql_definition
from tillroll.schema import TABLES
from tillroll.session import create_small_dataframe
from tillroll.sources.data_folder import STORED_NAMES
from tillroll.sources.exports import LINE_SCHEMA, SOURCES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
RAW_TABLE_NAMES = [f"raw_{source}" for source in SOURCES]


def as_line(document: object) -> str:
    """Serialize a document as a JSON line. Strings are returned unchanged."""
    return (
        document
        if isinstance(document, str)
        else json.dumps(document, ensure_ascii=False)
    )


def make_lines_df(
    spark: SparkSession, documents: Iterable[object], first_line_no: int = 1
) -> DataFrame:
    return create_small_dataframe(
        spark, list(enumerate(map(as_line, documents), first_line_no)), LINE_SCHEMA
    )


def write_data_folder(folder: Path, **tables: list) -> str:
    """Write all seven tables as Parquet. Rows are dicts; missing primary keys are generated."""
    for name, spec in TABLES.items():
        schema = pa.schema(
            [(column.name, ARROW_TYPES[column.type]) for column in spec.columns]
        )
        rows = [
            {spec.key: f"{name}-{n:05d}", **row}
            for n, row in enumerate(tables.pop(name, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{STORED_NAMES[name]}.parquet"
        )
    for name in RAW_TABLE_NAMES:
        texts = [as_line(document) for document in tables.pop(name, [])]
        line_numbers = pa.array(range(1, len(texts) + 1), pa.int64())
        lines = pa.table(
            {"line_no": line_numbers, "line_text": pa.array(texts, pa.string())}
        )
        # Write in reverse order, since readers must rely on line_no rather than physical row order.
        pq.write_table(
            lines.sort_by([("line_no", "descending")]), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in [*STORED_NAMES.values(), *RAW_TABLE_NAMES]:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_reference_query(name: str, data_dir: str) -> list[tuple]:
    return collect_tuples(run_sql(data_dir, load_sql_definition(name)))


def assert_matches_reference(found: pa.Table, name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, load_sql_definition(name))
    assert _get_column_types(found) == _get_column_types(
        expected
    ), f"{_get_column_types(found)} != {_get_column_types(expected)}"
    assert len(expected) > 0, "the data gives this query nothing to find"
    assert_rows_equal(found, collect_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
