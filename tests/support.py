"""Helpers for building test tables and comparing results."""

import inspect
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargetide.sources import schemas
from chargetide.statements import duckdb_sql

MONDAY = datetime(2025, 3, 24)


def utc_timestamp(**offset) -> datetime:
    """Return the UTC timestamp at the given ``timedelta`` offset from ``MONDAY``."""
    return MONDAY.replace(tzinfo=UTC) + timedelta(**offset)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, with null for missing values. ``schema`` may be an input table name."""
    if isinstance(schema, str):
        schema = schemas.INPUTS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_part_file(folder, name: str, rows) -> None:
    """Append one Parquet part file to the named input table in ``folder``."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else _to_arrow_table(rows, schemas.INPUTS[name])
    )
    # Spark ignores dot-prefixed files, so writing then renaming keeps a running stream from reading a partial file.
    pq.write_table(arrow_table, table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def create_input_folder(folder, **tables) -> str:
    """Write all input tables to ``folder`` and return its path. Tables that are not provided are written empty."""
    for name in schemas.INPUTS:
        write_part_file(folder, name, tables.get(name, []))
    return str(folder)


def sample(folder, name: str) -> pa.Table:
    """Read the named input table from ``folder`` as an Arrow table."""
    return pq.read_table(Path(folder) / f"{name}.parquet")


def time_index(
    num_ticks: int, minutes: int = 60, start: datetime = MONDAY
) -> list[tuple]:
    """Return time index rows for evenly spaced ticks, numbered from 1."""
    return [
        (n + 1, *(start + timedelta(minutes=n * minutes)).timetuple()[:6])
        for n in range(num_ticks)
    ]


def make_zone_row(zone_id: int, capacity=10, **attributes) -> dict:
    """Return a row for the ``charging_zones`` table."""
    return {"zone_id": zone_id, "network_id": 1, "capacity": capacity, **attributes}


def base_rows(utilizations, network_id: int = 1, **overrides) -> list[dict]:
    """Return one network's base table rows in time order. Each override is a scalar or a list of per-row values."""
    rows = []
    for step, utilization in enumerate(utilizations):
        hour, day = divmod(step, 7)
        row = dict.fromkeys(schemas.BASE.names, 0) | {
            "network_id": network_id,
            "time_step": step,
            "hour_of_day": hour,
            "day_of_week": day,
            "is_weekend": int(day >= 5),
            "sessions_count": 2,
            "total_kwh": 18.0,
            "avg_kwh_per_session": 9.0,
            "base_revenue": 270.0,
            "mean_utilization": utilization,
            "total_volume": 100.0,
        }
        rows.append(
            row
            | {
                name: value[step] if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )
    return rows


def values(df: DataFrame, *columns: str, by) -> list:
    """Collect one column as a list, or several as a list of tuples, sorted ``by`` one or more columns."""
    rows = [
        tuple(row.values())
        for row in df.orderBy(by).select(*columns).toArrow().to_pylist()
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_required_arguments(job) -> list[str]:
    """Return the names of a job's parameters that have no default."""
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]


def run_duckdb_statement(folder, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(duckdb_sql(name)).to_arrow_table()


def assert_tables_equal(actual, expected) -> None:
    """Assert that two tables contain the same rows in any order, comparing floats to about nine digits."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name].cast("double"),
                rtol=1e-9,
                atol=3e-9,
                err_msg=name,
            )
        else:
            assert actual[name].equals(
                expected[name].cast(actual[name].type)
            ), f"values differ in {name}"


def _normalize_table(data) -> pa.Table:
    def normalize_column(column):
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us", column.type.tz)).cast("int64")
        if pa.types.is_list(column.type):
            return pa.array(map(str, column.to_pylist()), pa.string())
        return column

    data = data.toArrow() if isinstance(data, DataFrame) else data
    return pa.table(
        [normalize_column(column) for column in data.columns], data.column_names
    )
