"""Test data builders and result comparison helpers. All films and figures are synthetic."""

import json
import math
import os
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.sources import schemas

TABLE_SCHEMAS = {
    "chart_payloads": schemas.CHART_PAYLOADS,
    "chart_entries": schemas.CHART_ENTRIES,
    "detail_payloads": schemas.DETAIL_PAYLOADS,
    "film_catalog": schemas.FILM_CATALOG,
    "stored_totals": schemas.STORED_TOTALS,
}
SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "array<string>": "VARCHAR[]",
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def monday_of_week(week_number: int) -> date:
    """Return the Monday of the given week of 2019. Weeks 1 to 13 make up the first quarter."""
    return date(2018, 12, 31) + timedelta(weeks=week_number - 1)


def make_entry(
    batch_seq: int,
    entry_pos: int,
    week_number: int,
    title: str | None,
    audience=10,
    **overrides,
) -> dict:
    """Build a typed chart entry, fetched the day after its chart week ends."""
    return {
        "batch_seq": batch_seq,
        "entry_pos": entry_pos,
        "area_id": 1,
        "fetched_at": datetime.combine(monday_of_week(week_number + 1), time(9)),
        "week_start": monday_of_week(week_number),
        "item_id": f"code of {title}",
        "title": title,
        "open_date": date(2018, 12, 19),
        "audience": audience,
        "audience_cum": 1000 + batch_seq,
        "sales": 900,
        "screens": 2,
    } | overrides


def make_totals_row(period: int, title: str, audience: int = 10, **overrides) -> dict:
    """Build a row of the stored_totals table."""
    return {
        "period": period,
        "title": title,
        "item_id": f"code of {title}",
        "open_date": date(2018, 12, 19),
        "audience": audience,
        "audience_cum": 500,
        "sales": 900,
        "screens": 2,
        "last_week": monday_of_week(2),
    } | overrides


def make_listing(title: str | None, audience="10", **overrides) -> dict:
    """Build a raw entry as it appears in a chart response body."""
    return {
        "movieCd": f"code of {title}",
        "movieNm": title,
        "openDt": "2018-12-19",
        "audiCnt": audience,
        "audiAcc": "1000",
        "salesAmt": "900",
        "scrnCnt": "2",
    } | overrides


def make_chart_body(week_number: int, listings, **overrides) -> str:
    date_range = f"{monday_of_week(week_number):%Y%m%d}~{monday_of_week(week_number) + timedelta(6):%Y%m%d}"
    return json.dumps(
        {
            "boxOfficeResult": {
                "showRange": date_range,
                "weeklyBoxOfficeList": listings,
            }
            | overrides
        }
    )


def make_chart_response(batch_seq: int, body: str | None, **overrides) -> dict:
    return {
        "batch_seq": batch_seq,
        "area_id": 1,
        "request_date": date(2019, 1, 8),
        "fetched_at": datetime(2019, 1, 14, 9, 30, 0, 123456),
        "status": 200,
        "body": body,
    } | overrides


def make_detail_body(*genres: str | None) -> str:
    return json.dumps(
        {
            "movieInfoResult": {
                "movieInfo": {"genres": [{"genreNm": name} for name in genres]}
            }
        }
    )


def make_detail_response(
    fetch_seq: int, item_id: str, body: str | None, status: int | None = 200
) -> dict:
    fetched_at = datetime(2019, 1, 14, 9)
    return {
        "fetch_seq": fetch_seq,
        "item_id": item_id,
        "fetched_at": fetched_at,
        "status": status,
        "body": body,
    }


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the five input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def run_duckdb_query(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query. Floats are compared with a small tolerance."""
    expected = run_duckdb_query(sql, data_dir)
    assert [(name, SQL_TYPES[dtype]) for name, dtype in result.dtypes] == [
        (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
    ]
    actual_rows = values(result)
    expected_rows = _sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    return a == b


def _sort_rows(rows) -> list[tuple]:
    def nulls_first(value):
        if isinstance(value, (list, tuple)):
            return True, [nulls_first(element) for element in value]
        return value is not None, value

    return sorted(rows, key=nulls_first)
