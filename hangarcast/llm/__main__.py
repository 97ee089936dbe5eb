"""Run one corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from hangarcast.llm import queries
from hangarcast.runtime import build_session, scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.page_articles,
        queries.document_languages,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.repeated_passage_classes,
        queries.benchmark_copies,
        queries.personal_data_report,
        queries.sampled_token_ids,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m hangarcast.llm`` CLI."""
    parser = argparse.ArgumentParser("python -m hangarcast.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data-dir", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
