"""Command-line interface for the training-data queries: ``python -m cotally.llm QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from cotally.llm import plans
from cotally.session import build_session
from cotally.sources.output import publish
from cotally.sources.tables import table_path

# Maps each query to its input tables.
_INPUT_TABLES = {
    plans.quality_scores: ["documents", "labels"],
    plans.document_shards: ["documents"],
    plans.exact_copies: ["documents"],
    plans.near_copies: ["documents"],
    plans.piece_digests: ["documents"],
    plans.archived_pages: ["pages"],
    plans.source_mix: ["documents"],
    plans.document_licenses: ["documents"],
    plans.nearest_embeddings: ["embeddings"],
}


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in _INPUT_TABLES}
    parser = argparse.ArgumentParser(
        prog="cotally.llm",
        description="Apply a training-data operator to whole tables and write its result as Parquet.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}: {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="query")
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args(argv)
    spark = build_session()
    query = queries[arguments.query]

    def write(folder: str) -> None:
        query(spark, arguments.tables).write.parquet(folder)

    inputs = [table_path(arguments.tables, name) for name in _INPUT_TABLES[query]]
    try:
        publish(spark, arguments.output, write, job=arguments.query, inputs=inputs)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"cotally.llm: {error}\n")


if __name__ == "__main__":
    main()
