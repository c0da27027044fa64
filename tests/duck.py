"""Run SQL queries against the input tables using in-process DuckDB."""

from pathlib import Path
from typing import NamedTuple

import duckdb

from casemill.schemas import INPUT_TABLES


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_duckdb_query(data_dir: str, sql: str) -> QueryResult:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir, name)}.parquet'"
            )
        cursor = connection.execute(sql)
        return QueryResult(
            [column[0] for column in cursor.description], cursor.fetchall()
        )
