"""Fixtures that provide input data folders and results for the registered queries."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache

import duckdb
import pytest

from quayside.queries.registry import get_all_queries
from quayside.sources.tables import SCHEMAS
from tests.queries.odd_shop import generate_edge_case_tables, write_data_folder

# These cannot run concurrently: they read catalog names that other queries repoint to their own tables.
ISOLATED_QUERIES = {"query_registered_tables", "restore_orders_version"}


@pytest.fixture(scope="package")
def folders(spark, samples, tmp_path_factory):
    return {
        "small": samples / "sf0.001",
        "medium": samples / "sf0.01",
        "odd": write_data_folder(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="package")
def result_of(request, spark, folders):
    """Provide a function that returns a query's cached result for a data folder as an Arrow table.

    A small query leaves most cores idle, so queries that parametrize the selected tests run concurrently up front.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(6) as pool:

        @cache
        def submit_query(query, folder):
            return pool.submit(
                lambda: get_all_queries()[query](spark, str(folders[folder])).toArrow()
            )

        query_runs = [
            (params["query"], params["folder"])
            for params in test_params
            if {"query", "folder"} <= params.keys()
        ]
        wait(
            [
                submit_query(query, folder)
                for query, folder in query_runs
                if query not in ISOLATED_QUERIES
            ]
        )
        yield lambda query, folder: submit_query(query, folder).result()


@pytest.fixture
def ask(folders, result_of):
    """Provide a factory for a DuckDB SQL runner over a data folder's tables and a query's output, named ``result``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")

        def create_sql_runner(query, folder):
            for table_name in SCHEMAS:
                connection.read_parquet(
                    str(folders[folder] / f"{table_name}.parquet")
                ).create_view(table_name)
            connection.register("result", result_of(query, folder))
            return lambda sql: connection.execute(sql).fetchall()

        yield create_sql_runner
