"""Tests for JDBC export and import, using an embedded database so that no server is required."""

from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from gleanery.sources.database import Database
from tests.builders import day
from tests.comparing import normalized_rows

LEDGER_ROWS = [(n, day(0), None, "a", 100 + n, "", " É ", None) for n in range(20)]


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


@pytest.mark.parametrize(
    ("ids", "shares"),
    [
        ([-(2**63), *range(398), 2**63 - 1], [100, 100, 100, 100]),
        ([*[7] * 160, *range(10, 250), None], [161, 80, 80, 80]),
        ([None, 5], [2]),
        ([], []),
    ],
)
def test_read_partitions_are_balanced_despite_id_gaps(spark, database, ids, shares):
    database.execute('CREATE TABLE spread ("id" BIGINT)')
    spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())})).write.jdbc(
        database.url, "spread", "append"
    )
    rows = normalized_rows(
        replace(database, connections=4)
        .read("spread", "id")
        .select("id", spark_partition_id())
    )
    assert Counter(key for key, _ in rows) == Counter(ids)
    assert [
        count
        for _, count in sorted(
            Counter(partition_id for _, partition_id in rows).items()
        )
    ] == shares
