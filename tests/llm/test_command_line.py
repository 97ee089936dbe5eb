"""Test running a corpus query from the command line."""

from hangarcast.llm import __main__ as command_line
from hangarcast.llm import queries_sql
from tests.compare import assert_matches_sql


def test_writes_query_result_as_parquet(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["archived_pages", "--data-dir", corpus_dir, "--output", f"{tmp_path}/out"]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(output_df, corpus_dir, queries_sql.ARCHIVED_PAGES)
