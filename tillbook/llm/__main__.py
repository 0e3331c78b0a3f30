"""Run one corpus query over a data folder: ``python -m tillbook.llm QUERY DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import build_session

QUERIES = (
    queries.source_mix,
    queries.document_languages,
    queries.near_copy_classes,
    queries.nearest_vectors,
    queries.document_secrets,
    queries.document_tokens,
    queries.personal_data,
    queries.benchmark_leaks,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tillbook.llm", description="Jobs over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        help_text = query.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=help_text
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="folder of Parquet tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
