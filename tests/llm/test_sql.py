"""Validate queries that have a SQL equivalent against DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from gleanery.llm import queries
from tests.comparing import normalized_rows


@pytest.mark.parametrize(
    "file",
    sorted(Path(queries.__file__).parent.glob("sql/*.sql")),
    ids=lambda file: file.stem,
)
def test_query_matches_duckdb_reference(result_of, sample, file):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{sample.folder}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(file.read_text(encoding="utf-8")))
    result = result_of(getattr(queries, file.stem), sample).toArrow()
    assert result.schema == expected.schema and sorted(
        normalized_rows(result)
    ) == sorted(normalized_rows(expected))
