"""Tests for line deduplication against a pure-Python reference, and for its sorted-run index."""

import random
from collections import defaultdict

import pytest

from quotemill.llm.line_dedup import drop_common_lines
from quotemill.llm.sorted_runs import SortedRuns
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    make_documents_with_edge_cases,
)
from tests.support import values


def reference_line_dedup(texts):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_reference(spark, batches):
    rng = random.Random(5)
    line_pool = [f"line number {i} of the shared pool" for i in range(150)]
    line_pool += [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "A Hot Line That Most Have",
        "\t a hot line that most have\v\r",
    ] * 8
    input_texts = {
        3 * i: "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for i in range(80)
    }
    input_texts[1] = "\n".join(rng.choices(line_pool[140:], k=60_000))
    docs_df, texts = make_documents_with_edge_cases(spark, input_texts)
    assert collect_by_doc_id(
        drop_common_lines(docs_df, batches=batches), "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(texts)


def test_handles_empty_input(spark):
    assert drop_common_lines(make_documents(spark, [])).collect() == []


def test_dropped_lines_are_never_broadcast(spark):
    docs_df = make_documents(
        spark, [(doc_id, "a line that all the documents share") for doc_id in range(4)]
    )
    plan = get_executed_plan(drop_common_lines(docs_df, batches=1))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_compacts_runs_and_keeps_canonical_doc_from_first_batch(spark):
    def make_batch(*entries):
        return spark.createDataFrame(
            list(entries), "line_hash string, n_docs long, keeper long"
        )

    tables_before = spark.catalog.listTables()
    with SortedRuns(spark, buckets=8, fan_in=2) as index:
        index.add(make_batch(("a", 1, 5)))
        index.add(make_batch(("a", 2, 9), ("b", 1, 8)))
        plan = get_executed_plan(index.unseen(make_batch(("c", 1, 1))))
        assert (
            "SortMergeJoin" in plan
            and "LeftAnti" in plan
            and plan.count("Exchange") == 1
        )
        index.add(make_batch(("b", 4, 1), ("c", 1, 2)))
        assert [run.level for run in index.runs] == [1, 0]
        assert values(index.entries()) == [("a", 3, 5), ("b", 5, 8), ("c", 1, 2)]
    assert spark.catalog.listTables() == tables_before
