"""Tests for the corpus jobs' command-line interface."""

import pyarrow.parquet as pq

from quotemill.llm.__main__ import main
from tests.llm.support import collect_by_doc_id, make_documents


def test_job_saves_report(spark, tmp_path):
    pq.write_table(
        make_documents(spark, [(1, "too short")]).toArrow(),
        tmp_path / "documents.parquet",
    )
    main(
        ["quality_report", "--data", str(tmp_path), "--save", str(tmp_path / "report")]
    )
    assert collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "report")), "n_words", "kept"
    ) == {1: (2, False)}
