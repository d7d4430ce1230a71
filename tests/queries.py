"""Built-in queries and their equivalent DuckDB SQL statements."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from macroloom.cli import available_queries

QUERIES = available_queries()


def _get_sql_statement(query_name: str) -> str | None:
    module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
    return getattr(module, f"{query_name.upper()}_SQL", None)


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _get_sql_statement(name))
}


def prefetch_query_results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Yield Arrow result futures, keyed by the `name` parameter of each selected test that uses the calling fixture.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
