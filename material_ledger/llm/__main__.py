"""Apply one operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from material_ledger.llm import queries
from material_ledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(func).parameters) == ["spark", "sf_dir"]
    }
    parser = argparse.ArgumentParser(prog="material_ledger.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument(
        "source", help="folder that holds <table>.parquet for each input"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
