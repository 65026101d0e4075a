"""Tests for lattice tokenization against SentencePiece and an exhaustive segmentation search."""

import os
import random
from itertools import product

import pytest
import sentencepiece

from quotemill.llm import jobs
from quotemill.llm.lattice import segment_long_word, segment_words
from quotemill.llm.piece_model import PieceModel
from quotemill.llm.tokenization import decode, encode
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    random_words,
    make_documents_with_edge_cases,
)


@pytest.fixture(scope="module")
def model():
    return jobs.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_PIECE_MODEL)
    )


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, library):
    texts = collect_by_doc_id(jobs.read_table(spark, sample_dir, "documents"), "text")
    expected = {
        doc_id: (ids := library.encode(text), len(ids), True)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(
            jobs.piece_encoding(spark, sample_dir), "ids", "n_tokens", "round_trip"
        )
        == expected
    )


def test_edge_case_rows_match_sentencepiece_and_decode(spark, model, library):
    rng = random.Random(1)
    pieces = [*model.pieces, *["  ", "\r\n", "\t", "\U0001f9ff", "e", "==", "-"] * 900]
    input_texts = {doc_id: "".join(rng.choices(pieces, k=60)) for doc_id in range(300)}
    input_texts |= {
        300 + n: f"{' ' * n}x{'=' * n}{'a' * n}{' ' * n}" for n in range(80)
    }
    input_texts |= {
        400: "".join(random_words(1, 20_000)),
        401: " ".join(random_words(2, 50_000)),
        402: "a▁b",
    }
    docs_df, texts = make_documents_with_edge_cases(spark, input_texts)
    actual = collect_by_doc_id(
        decode(encode(docs_df, model, frequent_words=200), model),
        "ids",
        "text",
        "round_trip",
    )
    assert actual == {
        i: (library.encode(text), text.replace("▁", " "), i != 402)
        for i, text in texts.items()
    }


def test_handles_empty_input(spark, model):
    assert decode(encode(make_documents(spark, []), model), model).collect() == []


def test_decodes_null_control_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    rows = [
        (1, None),
        (2, [1, *word_ids, 2]),
        (3, [*word_ids, None, -4, 10**6]),
        (4, [model.byte_ids[0xFF]]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert collect_by_doc_id(decoded_df, "text") == {
        1: "",
        2: "word",
        3: "word ⁇  ⁇  ⁇ ",
        4: "�",
    }


def test_unigram_segmentation_matches_exhaustive_search(spark):
    rng = random.Random(2)
    pieces = [
        "a",
        "b",
        *rng.sample(
            [
                "".join(letters)
                for n in (2, 3, 4)
                for letters in product("ab", repeat=n)
            ],
            14,
        ),
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    piece_bytes = [bytes([value]) for value in range(256)] + [
        piece.encode() for piece in pieces
    ]
    unigram_model = PieceModel.of(
        piece_bytes, dict(enumerate(scores.values(), 256)), range(256)
    )

    def compute_best_score(word):
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    words = {
        "".join(rng.choices("ababababé", k=rng.randint(1, 12))) for _ in range(200)
    }
    segmented_df = segment_words(
        spark.createDataFrame([(word,) for word in words], "word string"), unigram_model
    )
    assert "Python" not in get_executed_plan(segmented_df)
    for word, ids in segmented_df.collect():
        assert b"".join(piece_bytes[piece_id] for piece_id in ids).decode() == word
        total_score = sum(
            scores[pieces[piece_id - 256]] for piece_id in ids if piece_id >= 256
        )
        assert total_score == pytest.approx(
            sum(map(compute_best_score, word.split("é")))
        )
        assert ids == segment_long_word(word, unigram_model, longest=4)
