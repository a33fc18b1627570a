"""Compare each query with its independent reference SQL on sample, edge-case and empty data."""

import pyarrow as pa
import pytest

from quayside.queries.registry import (
    get_all_queries,
    load_expected_sql,
    has_expected_sql,
)

QUERIES_WITH_SQL = [query for query in get_all_queries() if has_expected_sql(query)]
QUERIES_WITHOUT_SQL = [
    query for query in get_all_queries() if not has_expected_sql(query)
]


def comparable(column):
    if pa.types.is_floating(column.type):
        return f"""printf('%.9g', "{column.name}"::DOUBLE)"""
    return (
        f'epoch_us("{column.name}")'
        if pa.types.is_timestamp(column.type)
        else f'"{column.name}"'
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["small", "odd", "empty"])
def test_query_matches_reference_sql(ask, result_of, query, folder):
    sql = ask(query, folder)
    schema = result_of(query, folder).schema
    sql(f"CREATE TABLE expected AS {load_expected_sql(query)}")
    assert schema.names == [name for name, *_ in sql("DESCRIBE expected")]

    columns = ", ".join(map(comparable, schema))
    unexpected_rows = sql(
        f"SELECT {columns} FROM result EXCEPT ALL SELECT {columns} FROM expected"
    )
    missing_rows = sql(
        f"SELECT {columns} FROM expected EXCEPT ALL SELECT {columns} FROM result"
    )
    assert (unexpected_rows, missing_rows) == ([], [])
