"""Every exact query returns the same result as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest

import stallwise
from stallwise.cli import available_queries
from stallwise.queries.plain_sql import read_sql
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_sql, settings

# Maps a SQL file to the queries that return its result under a different name.
QUERY_ALIASES = {
    "monthly_kpi": ["monthly_kpi_view"],
    "customer_segments": ["customer_segments_view", "stream_customer_segments"],
    "order_facts": ["order_fact_table"],
}
CASES = {
    query: (file.parents[1].name, file.stem)
    for package in ("plans", "reports", "streaming")
    for file in sorted(Path(stallwise.__file__).parent.glob(f"{package}/sql/*.sql"))
    for query in QUERY_ALIASES.get(file.stem, [file.stem])
}

# Column types that downstream consumers of each result depend on.
RESULT_TYPES = {
    name: types
    for name, *types in map(
        str.split, Path(__file__).with_name("result_types.txt").open()
    )
}


@pytest.fixture(scope="module")
def results(request, spark, messy_dir, empty_dir):
    """Run the selected cases concurrently, one session each, since they are mostly waiting."""
    data_dirs = {"messy": messy_dir, "empty": empty_dir}
    with suppress(pytest.skip.Exception):
        data_dirs["sample"] = request.getfixturevalue("sample_dir")

    def run_query(name, tables):
        session = spark.newSession()
        with settings(session, LARGE_DATA_SETTINGS if tables == "messy" else {}):
            result = available_queries()[name](session, data_dirs[tables])
            return data_dirs[tables], result.dtypes, result.collect()

    selected = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    cases = [case for case in selected if case["tables"] in data_dirs]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(request, results, name, tables):
    request.getfixturevalue(f"{tables}_dir")
    data_dir, dtypes, rows = results[name, tables].result()
    expected_columns, expected_rows = run_sql(data_dir, read_sql(*CASES[name]))
    assert dtypes == list(zip(expected_columns, RESULT_TYPES[name], strict=True))
    assert_same_rows(rows, expected_rows)
