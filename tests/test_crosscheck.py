"""Tests that every report and job with a reference SQL query matches its result exactly."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from material_ledger import crosscheck
from material_ledger.commands import commands
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_matches_sql

COMMANDS = commands()
STATEMENTS = {
    name: sql
    for name, command in COMMANDS.items()
    if (sql := crosscheck.get_report_sql(command))
}


@pytest.fixture(scope="module")
def outcomes(
    request, spark, small_data, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since one case on small data leaves most cores idle."""
    source_dirs = {
        "awkward": write_edge_case_tables(
            tmp_path_factory.mktemp("awkward"), small_data
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_command(name: str, dataset: str) -> None:
        result_df = COMMANDS[name](spark, source_dirs[dataset])
        if name in STATEMENTS:
            assert_matches_sql(result_df, source_dirs[dataset], STATEMENTS[name])
        else:
            assert bool(result_df.collect()) == (dataset != "empty")

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_command, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_result_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()


@pytest.mark.parametrize("name", sorted(COMMANDS.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_result_without_reference_sql_is_empty_iff_input_is_empty(outcomes, name, data):
    outcomes[name, data].result()
