"""Test decontamination against a brute-force search and injected leaks. The benchmark items here are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import jobs
from quotemill.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    random_words,
    make_documents_with_edge_cases,
)
from tests.support import values

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def embed_in_random_text(seed, words):
    rng = random.Random(seed)
    return " ".join(
        [
            *random_words(f"{seed}a", rng.randint(0, 200)),
            *words,
            *random_words(f"{seed}b", rng.randint(0, 200)),
        ]
    )


def test_sample_report_matches_brute_force_search(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(row.text)
        for row in jobs.read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = collect_by_doc_id(jobs.read_table(spark, sample_dir, "documents"), "text")
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(
            jobs.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )


def test_recall_with_more_items_than_latent_dimensions_and_multiple_blocks(spark):
    rng = random.Random(1)
    items = [
        random_words(f"item{item_id}", rng.randint(10, 90)) for item_id in range(900)
    ]
    injected_leaks = {doc_id: rng.randrange(len(items)) for doc_id in range(0, 400, 2)}
    texts = {doc_id: embed_in_random_text(doc_id, []) for doc_id in range(400)}
    for doc_id, item_id in injected_leaks.items():
        texts[doc_id] = embed_in_random_text(
            doc_id,
            ["else" if i % 6 == 3 else word for i, word in enumerate(items[item_id])],
        )
    benchmark = spark.createDataFrame(
        [(i, " ".join(words), None) for i, words in enumerate(items)], BENCHMARK_SCHEMA
    )
    leaks = find_leaks(
        make_documents(spark, texts.items()), benchmark, LeakSearchConfig(rank=128)
    )
    detected = set(values(leaks, "doc_id", "item_id"))
    assert detected <= set(injected_leaks.items())
    assert len(detected) >= 0.98 * len(injected_leaks)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(passage_words=8, rank=2, block_chars=15_000)],
)
def test_short_excerpts_match_brute_force_search(spark, search):
    def extract_ngrams(text):
        words = text.split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    rng = random.Random(2)
    items = [
        random_words(f"item{item_id}", size)
        for item_id, size in enumerate([16, 32, 33, 64, 65, 200] * 8)
    ]
    items.append(random_words("overlapping", 20) + items[3])
    # The first two texts contain a matching 13-gram only if they are concatenated.
    texts = {
        0: " ".join(items[1][:7]),
        1: " ".join(items[1][7:14]),
        2: " ".join(items[5][-13:]),
    }
    for doc_id in range(3, 400):
        item, size = rng.choice(items), rng.randint(13, 16)
        start = rng.choice([0, len(item) - size, rng.randint(0, len(item) - size)])
        texts[doc_id] = embed_in_random_text(doc_id, item[start : start + size])
    texts |= {
        400: embed_in_random_text(400, items[5][90:102]),
        401: embed_in_random_text(401, items[5][90:103][::-1]),
    }
    rows = [(item_id, " ".join(words), None) for item_id, words in enumerate(items)]
    item_ngrams = {item_id: extract_ngrams(text) for item_id, text, _ in rows}
    doc_ngrams = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
    expected = {
        (doc_id, item_id)
        for doc_id in doc_ngrams
        for item_id in item_ngrams
        if doc_ngrams[doc_id] & item_ngrams[item_id]
    }

    leaks = find_leaks(
        make_documents(spark, texts.items()),
        spark.createDataFrame(rows, BENCHMARK_SCHEMA),
        search,
    ).collect()
    assert expected - {(leak.doc_id, leak.item_id) for leak in leaks} == set()
    for leak in leaks:
        threshold = search.paraphrase_ratio if leak.answer_found else search.copy_ratio
        assert (leak.doc_id, leak.item_id) in expected or leak.lcs_ratio >= threshold
        assert -1 <= leak.cosine <= 1


def test_handles_paraphrases_excerpts_and_edge_case_rows(spark):
    question = random_words("question", 30)
    long_item = random_words("long", 400)
    paraphrase = [
        word if i % 5 else "reworded"
        for i, word in enumerate(question[18:] + question[:18])
    ]
    input_texts = {
        1: embed_in_random_text(1, [f"“{word.upper()}”," for word in question]),
        2: embed_in_random_text(2, [*paraphrase, "forty", "two"]),
        3: embed_in_random_text(3, paraphrase),
        4: embed_in_random_text(4, [*sorted(question), "forty", "two"]),
        5: " ".join(random_words(5, 100_000) + long_item[200:225]),
        6: embed_in_random_text(6, ["too", "short"]),
    }
    items = [(1, " ".join(question), "Forty-two")] * 2 + [
        (None, " ".join(long_item), None)
    ]
    benchmark = spark.createDataFrame(
        [*items, (3, None, "x"), (4, "", ""), (5, "too short", None)], BENCHMARK_SCHEMA
    )
    docs, texts = make_documents_with_edge_cases(spark, input_texts)
    actual = collect_by_doc_id(
        flag_contaminated(docs, benchmark),
        "contaminated",
        "n_items",
        "item_id",
        "answer_found",
    )
    # The excerpt covers the end of the long item's passage that spans words 160 to 223.
    expected_leaks = {
        1: (True, 1, 1, False),
        2: (True, 1, 1, True),
        5: (True, 1, None, True),
    }
    assert actual == dict.fromkeys(texts, (False, 0, None, None)) | expected_leaks


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(
        [(1, "one two three four five six", None)], BENCHMARK_SCHEMA
    )
    assert flag_contaminated(make_documents(spark, []), benchmark).collect() == []
    assert collect_by_doc_id(
        flag_contaminated(make_documents(spark, [(1, "text")]), benchmark.limit(0)),
        "contaminated",
    ) == {1: False}


@given(
    st.lists(st.integers(0, 3), max_size=20), st.lists(st.integers(0, 3), max_size=20)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]
