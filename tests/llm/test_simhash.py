"""Tests for SimHash near-duplicate grouping against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import xxhash

from quotemill.llm import jobs
from quotemill.llm.components import connected_components
from quotemill.llm.plumbing import ScratchTables
from quotemill.llm.simhash import group_fingerprints, find_near_duplicate_groups
from quotemill.operators.skew import skew_safe_lookup
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    random_words,
    make_documents_with_edge_cases,
)
from tests.support import values


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(fingerprints):
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            current = fingerprints[stack.pop()]
            neighbors = [
                doc_id
                for doc_id in fingerprints
                if doc_id not in components
                and (fingerprints[doc_id] ^ current).bit_count() <= 3
            ]
            components |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return components


def test_sample_report_matches_all_pairs(spark, sample_dir):
    texts = collect_by_doc_id(jobs.read_table(spark, sample_dir, "documents"), "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints).items()
    }
    assert (
        collect_by_doc_id(
            jobs.simhash_groups(spark, sample_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    words = random_words(1, 50_000)
    input_texts = {
        1: " ".join(words),
        2: "\n".join(words[1:]).upper(),
        3: "Éa b",
        4: "éa B",
        5: "four words tie bits",
    }
    docs_df, texts = make_documents_with_edge_cases(spark, input_texts)
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    actual = collect_by_doc_id(
        find_near_duplicate_groups(docs_df), "fingerprint", "component_id"
    )
    assert {
        doc_id: fingerprint % 2**64 for doc_id, (fingerprint, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: root for doc_id, (_, root) in actual.items()
    } == reference_connected_components(fingerprints)
    assert (actual[2][1], actual[4][1], actual[900_000]) == (1, 4, (0, -7))
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_splitting_buckets_preserves_components(spark):
    rng = random.Random(3)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_hashes = [rng.getrandbits(64) for _ in range(300)]
    perturbed = [flip_bits(value, 3 + i % 2) for i, value in enumerate(base_hashes)]
    cluster = [flip_bits(base_hashes[0], rng.randint(0, 6)) for _ in range(400)]
    fingerprints = dict(
        zip(
            rng.sample(range(5000), 1500),
            base_hashes + perturbed + cluster + [base_hashes[1]] * 500,
        )
    )
    signed_fingerprints = np.array(list(fingerprints.values()), np.uint64).view(
        np.int64
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": list(fingerprints), "fingerprint": signed_fingerprints})
    )
    assert collect_by_doc_id(
        group_fingerprints(fingerprints_df, cell_rows=120), "component_id"
    ) == reference_connected_components(fingerprints)


def test_connected_components_of_shuffled_chain(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(101, 100)]
    with ScratchTables() as scratch:
        roots_df = connected_components(
            spark.createDataFrame(edges, "node long, root long"), scratch
        )
        assert values(roots_df) == sorted(
            [(node, 0) for node in range(1, 40)] + [(101, 100)], key=repr
        )


def test_skew_safe_lookup_preserves_all_rows_with_hot_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    lookup_df = spark.range(-1, 10).selectExpr("id as key", "id * 2 as value")
    joined_df = skew_safe_lookup(skewed_df, lookup_df.hint("merge"), "key", "id")
    assert joined_df.columns == ["key", "id", "value"]
    assert tuple(
        joined_df.selectExpr("count(*)", "count_if(value = -2)", "count(value)").first()
    ) == (3000, 1000, 1006)
