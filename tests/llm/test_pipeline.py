"""Per-stage and end-to-end tests for the corpus pipeline, using a synthetic corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    make_documents,
    random_words,
)

FOOTER = " ".join(random_words("footer", 8))
BENCHMARK_ITEM = " ".join(random_words("item", 30))
BODIES = {
    doc_id: " ".join(random_words(doc_id, 2000 if doc_id else 60_000))
    for doc_id in range(6)
}
ROWS = [
    *[(doc_id, f"{BODIES[doc_id]}\n{FOOTER}", "ka") for doc_id in range(3)],
    (3, BODIES[3], None),
    (3, BODIES[3], None),
    (4, BODIES[3].upper() + " kalo", "ka"),
    (5, f"{BODIES[5]} {BENCHMARK_ITEM}", "ka"),
    (6, "123 456", "ka"),
    (7, None, None),
    (8, "", "ka"),
    (9, " ".join(random_words(9, 100, "жу ра ди ко")), "жу"),
    (None, BODIES[4], "ka"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_documents(spark, ROWS, clashing=True).toArrow(), path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize(
    ("stage", "gone"), [(0, {6, 7, 8}), (1, set()), (2, {4, 8}), (3, {5})]
)
def test_stage_handles_edge_cases_and_returns_document_schema(
    spark, folder, stage, gone
):
    _, stage_fn = corpus_pipeline.STAGES[stage]
    result_df = stage_fn(spark, make_documents(spark, ROWS, clashing=True), folder)
    assert result_df.dtypes == make_documents(spark, []).dtypes
    assert not set(result_df.columns) & set(CONFLICTING_COLUMNS)
    actual = collect_by_doc_id(result_df, "text", "n_chars")
    assert actual.keys() == set(range(10)) - gone
    if stage_fn is corpus_pipeline.strip_common_lines:
        assert (actual[1], actual[7]) == ((BODIES[1], len(BODIES[1])), ("", 0))
        assert actual[2][0].endswith(FOOTER)


def test_pipeline_encodes_documents_that_pass_all_stages(spark, folder):
    assert collect_by_doc_id(
        corpus_pipeline.run(spark, folder), "round_trip"
    ) == dict.fromkeys([0, 1, 2, 3, 9], True)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
