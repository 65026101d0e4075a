"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row rows start target word count ids score kept label lines words n_words fingerprint _salt dropped".split()


def make_documents(spark, rows, clashing=False):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples.

    If ``clashing`` is set, add ``CONFLICTING_COLUMNS`` to test for column name collisions.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def make_documents_with_edge_cases(spark, texts):
    """Return a DataFrame of ``texts`` with edge-case rows and conflicting columns, and the expected text per ID."""
    edge_case_texts = {
        -7: "",
        2**62: " \t\n\r\v\f",
        900_001: "é 漢字 \x00 😀",
        900_002: "twice",
        900_003: "the greater",
    }
    null_and_duplicate_rows = [
        (900_000, None),
        (None, "no id"),
        (None, None),
        (900_002, "twice"),
        (900_003, "a lesser"),
        (900_003, None),
    ]
    rows = [*texts.items(), *edge_case_texts.items(), *null_and_duplicate_rows]
    random.Random(0).shuffle(rows)
    return make_documents(spark, rows, clashing=True), {
        **texts,
        **edge_case_texts,
        900_000: "",
    }


def random_words(seed, n_words, syllables="ka lo mi ne su ta ri po ve du ga fi"):
    """Return a list of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def generate_overlapping_texts(seed, n_docs):
    """Generate texts, keyed by ID, that share spans of varying length. A third also contain one common passage."""
    rng = random.Random(seed)
    texts = []
    common_passage = random_words(seed, 60)
    for i in range(n_docs):
        words = random_words(f"{seed}-{i}", rng.randint(0, 120))
        for _ in range(rng.randint(0, 3) if texts else 0):
            source = rng.choice(texts)
            insert_at = rng.randint(0, len(words))
            start = rng.randint(0, len(source))
            words[insert_at:insert_at] = source[
                start : start + rng.choice([5, 13, 26, 49, 50, 51, 75, 300])
            ]
        texts.append(words + common_passage if i % 3 == 0 else words)
    doc_ids = rng.sample(range(0, 10 * n_docs, 2), n_docs)
    separators = [" "] * 30 + ["\n", "\t ", "\r\n"]
    return {
        doc_id: "".join(word + rng.choice(separators) for word in words)
        for doc_id, words in zip(doc_ids, texts)
    }


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row["doc_id"]: (
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
