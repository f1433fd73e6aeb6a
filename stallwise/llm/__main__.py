"""Run a corpus query from the command line and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stallwise.llm import queries
from stallwise.session import build_session

_QUERIES = (
    queries.page_articles,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.weighted_fingerprints,
    queries.secret_findings,
    queries.source_mix,
    queries.token_round_trip,
    queries.context_limit_costs,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m stallwise.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for query in _QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.add_argument(
            "data_dir", help="folder of documents.parquet and pages.parquet"
        )
        command.add_argument(
            "output_dir", help="folder for the result and any other files"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)

    writes_files = "output_dir" in inspect.signature(args.query).parameters
    options = {"output_dir": args.output_dir} if writes_files else {}
    result = args.query(build_session(), args.data_dir, **options)
    result.write.parquet(f"{args.output_dir}/{args.query.__name__}")


if __name__ == "__main__":
    main()
