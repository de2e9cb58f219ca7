"""Run one corpus query over a folder of Parquet tables, and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from centwise.llm import queries
from centwise.session import build_session
from centwise.sources import storage
from centwise.sources.parquet_files import write_parquet

QUERIES = {
    query.__name__: query
    for query in (
        queries.simhash_groups,
        queries.token_file_digests,
        queries.chat_transcripts,
        queries.benchmark_leaks,
        queries.url_verdicts,
        queries.language_predictions,
        queries.quality_verdicts,
        queries.language_model_scores,
        queries.license_findings,
        queries.byte_bpe_digests,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="centwise.llm", description=__doc__)
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
    )
    parser.add_argument(
        "data", help="the folder that holds the tables, each as <table>.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = build_session(f"centwise {args.query}")
    storage.require_paths_absent(spark, args.output)
    write_parquet(QUERIES[args.query](spark, args.data), args.output)


if __name__ == "__main__":
    main()
