"""Run one corpus query and write its result: ``python -m daybook.llm QUERY --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from daybook.llm import queries
from daybook.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.near_duplicate_classes,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.personal_data_spans,
        queries.packed_pieces,
        queries.stored_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query result to ``<output>/<query>``, and any token files to ``<output>/tokens``.

    Existing output is never overwritten.
    """
    parser = argparse.ArgumentParser(
        prog="python -m daybook.llm", description="Apply one operator to a text corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for results, which every executor must reach",
    )
    parser.add_argument("--master", help="by default the one given to spark-submit")
    args = parser.parse_args(argv)

    query = QUERIES[args.query]
    query_kwargs = (
        {"output": f"{args.output}/tokens"} if query is queries.stored_tokens else {}
    )
    query(build_session(args.master), args.input, **query_kwargs).write.parquet(
        f"{args.output}/{args.query}"
    )


if __name__ == "__main__":
    main()
