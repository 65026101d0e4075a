"""Compare corpus jobs that can be expressed in SQL with their reference queries."""

import duckdb
import pytest

from quotemill.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.substring_dedup, jobs_sql.KEPT_WORDS_SQL),
        (jobs.line_dedup, jobs_sql.KEPT_LINES_SQL),
    ],
    ids=["substring_dedup", "line_dedup"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(statement)
        expected_columns = expected.columns
        expected_rows = expected.fetchall()
    report_df = job(spark, sample_dir)
    assert report_df.columns == expected_columns
    assert sorted(map(tuple, report_df.collect())) == sorted(expected_rows)
    assert any(row[2] for row in expected_rows)
