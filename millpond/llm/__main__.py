"""Run a single corpus operator on its full input table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from millpond.llm import queries
from millpond.session import build_session

_QUERIES = (
    queries.deduplicated_passages,
    queries.simhash_components,
    queries.nearest_embeddings,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.deduplicated_lines,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.archived_pages,
    queries.quality_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="millpond.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(f"millpond {args.name}"), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
