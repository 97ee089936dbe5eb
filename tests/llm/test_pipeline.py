"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from hangarcast.llm import queries
from hangarcast.llm.tasks import settle
from tests.compare import assert_same_rows
from tests.llm.texts import generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_rows(spark, corpus_dir):
    benchmark_text = queries.read_table(spark, corpus_dir, "benchmark").first().text
    clean = [
        (1, generate_text(80, 1), "xx", "a", 0),
        (None, generate_text(60_000, 2), None, None, None),
    ]
    # The email address is synthetic.
    pii_row = (3, f"{generate_text(40, 3)} someone@example.com", "xx", "b", 0)
    contaminated_row = (4, f"{generate_text(40, 4)} {benchmark_text}", "xx", "a", 0)
    duplicates = [clean[0], (5, clean[0][1].upper(), "xx", "a", 0)]
    unreadable = [
        (6, None, "xx", "a", 0),
        (7, "", "xx", "a", 0),
        (8, "12 34", "xx", "a", 5),
    ]
    masked = [
        *clean,
        (
            3,
            f"{generate_text(40, 3)} [EMAIL]",
            "xx",
            "b",
            len(generate_text(40, 3)) + 8,
        ),
    ]
    expected = [
        [*clean, pii_row, contaminated_row, *duplicates],
        [*clean, pii_row, contaminated_row],
        [*clean, pii_row],
        masked,
    ]
    docs = table(spark, expected[0] + unreadable, SCHEMA)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), rows in zip(filters, expected, strict=True):
        docs = settle(stage(spark, docs, corpus_dir))
        assert docs.dtypes == table(spark, rows, SCHEMA).dtypes
        assert_same_rows(docs, table(spark, rows, SCHEMA))
    tokens = encode(spark, docs, corpus_dir).filter(
        "n_tokens = size(token_ids) AND n_tokens > 0"
    )
    assert_same_rows(tokens.select("doc_id", "text"), [row[:2] for row in masked])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, corpus_dir, name, stage):
    assert stage(spark, table(spark, [], SCHEMA), corpus_dir).collect() == []
    rows = stage(spark, table(spark, [(None,) * 5] * 2, SCHEMA), corpus_dir).collect()
    assert len(rows) == {"language_id": 0, "simhash_near_dedup": 1}.get(name, 2)
    assert all(row.text is None for row in rows)


def test_pipeline_end_to_end(spark, corpus_dir, corpus):
    rows = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "text").collect()
    benchmark = [
        row.text for row in queries.read_table(spark, corpus_dir, "benchmark").collect()
    ]
    assert len({row.text for row in rows}) == len(rows) >= 0.85 * corpus.count()
    assert not [
        row for row in rows if "@" in row.text or any(t in row.text for t in benchmark)
    ]
