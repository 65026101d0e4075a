"""SentencePiece encoding and decoding.

Texts are pre-tokenized into words at boundaries that no piece can span. Each distinct word in the corpus is segmented
once, using the relational lattice. A bounded number of frequent words is then broadcast, and the remaining words are
joined back to their documents, which keeps hot keys out of the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    TextBuffer,
    to_binary_array,
    slice_by_size,
    sizes_to_offsets,
    split_batches,
)
from quotemill.llm.corpus import Corpus
from quotemill.llm.lattice import segment_long_word, segment_words
from quotemill.llm.piece_model import SPACE_MARK, UNKNOWN_SURFACE, PieceModel
from quotemill.llm.plumbing import ScratchTables, group_count, checkpoint_table

_MAX_WORD_BYTES = 64
_WORDS_PER_TASK = 25_000
_BYTES_PER_SLICE = 2**22
_IDS_PER_SLICE = 2**18


def encode(
    docs: DataFrame, model: PieceModel, frequent_words: int = 400_000
) -> DataFrame:
    """Encode each text as the model's piece ids, without control ids. At most ``frequent_words`` words are broadcast.

    Returns one row per document: ``doc_id``, ``ids``, ``n_tokens``, and ``round_trip``, which is true if decoding the
    ids reproduces the text. It is false only for text containing U+2581, which SentencePiece treats as a space.
    Null and empty texts produce no ids, text is never truncated, and an empty input returns no rows. Rank ties merge
    leftmost first, and score ties prefer the longer last piece. Null and duplicate document ids are handled by
    ``Corpus.of``. Other columns are ignored.
    """
    corpus = Corpus.of(docs)
    splitter = _Splitter(model)
    sc = docs.sparkSession.sparkContext
    with ScratchTables() as scratch:
        word_counts = scratch.table(_count_words(corpus.texts, splitter))
        repartitioned = word_counts.repartition(
            group_count(docs, word_counts.count(), _WORDS_PER_TASK), "word"
        )
        lexicon = scratch.table(segment_words(repartitioned, model))
        is_frequent = F.col("count") >= _frequency_threshold(lexicon, frequent_words)
        frequent = (
            lexicon.filter(is_frequent)
            .select(F.col("word").cast("binary"), "ids")
            .toArrow()
            .combine_chunks()
        )
        frequent = sc.broadcast(frequent)
        rare_ids = checkpoint_table(
            _encode_rare_words(
                corpus.texts, splitter, frequent, lexicon.filter(~is_frequent)
            )
        )
    return _assemble_token_ids(
        corpus.texts, rare_ids, splitter, frequent, sc.broadcast(vars(model))
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing any existing column of that name. No rows are dropped.

    A null or empty array decodes to an empty string. Control ids are skipped, null and unknown ids decode to U+2047
    with a space on each side, and invalid UTF-8 is replaced with U+FFFD.
    """
    surfaces = encoded.sparkSession.sparkContext.broadcast(_build_surface_table(model))
    dummy_prefix = model.dummy_prefix

    def decode_batch(ids: pa.Array) -> pa.Array:
        decoded = _decode(ids, surfaces.value, dummy_prefix)
        return pa.array(
            [text.decode(errors="replace") for text in decoded], pa.string()
        )

    return encoded.withColumn(
        "text", F.arrow_udf(decode_batch, "string")(F.col("ids").cast("array<long>"))
    )


class _Splitter:
    """Pre-tokenizer that splits between two characters when the byte pair at their boundary occurs in no piece."""

    def __init__(self, model: PieceModel) -> None:
        self._prefix = b" " if model.dummy_prefix else b""
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair
            for piece in map(str.encode, model.pieces)
            for pair in zip(piece, piece[1:])
        }:
            self._is_cut[left, right] = False

    def words(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts as one flat array, and the offset of each text's first word."""
        normalized = [
            text and self._prefix + text.replace(SPACE_MARK.encode(), b" ")
            for text in texts
        ]
        data = b"".join(normalized)
        offsets = sizes_to_offsets([len(text) for text in normalized])
        values = np.frombuffer(data, np.uint8)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._is_cut.reshape(-1)[
            values[:-1].astype(np.uint16) << 8 | values[1:]
        ]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
            starts, offsets
        )


def _as_bytes(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.col("text").cast("binary"))


def _is_long(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > _MAX_WORD_BYTES


def _lookup_frequent_words(frequent: pa.Table, words: pa.Array) -> np.ndarray:
    """Return each distinct word's row index in the frequent-word table, or -1 if absent. Hashes the smaller side."""
    positions = pc.index_in(frequent["word"], words).fill_null(len(words)).to_numpy()
    rows = np.full(len(words) + 1, -1)
    rows[positions] = np.arange(len(frequent))
    return rows[:-1]


def _count_words(texts: DataFrame, splitter: _Splitter) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_SLICE):
            words, _ = splitter.words(batch["text"].to_pylist())
            counts = pa.record_batch(
                {
                    "word": words.dictionary,
                    "count": np.bincount(words.indices.to_numpy()),
                }
            )
            yield counts.filter(~_is_long(words.dictionary))

    counts = _as_bytes(texts).mapInArrow(count_partition, "word binary, count long")
    return counts.groupBy(F.col("word").cast("string").alias("word")).agg(
        F.sum("count").alias("count")
    )


def _frequency_threshold(lexicon: DataFrame, max_words: int) -> float:
    """Return a count threshold that selects at most ``max_words`` words, using a log-scale histogram."""
    bins = lexicon.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count").alias("least"), F.count("*").alias("words")
    )
    bins = sorted(bins.select("least", "words").collect(), reverse=True)
    running_totals = accumulate(row.words for row in bins)
    return min(
        (
            row.least
            for row, n_words in zip(bins, running_totals)
            if n_words <= max_words
        ),
        default=float("inf"),
    )


def _encode_rare_words(
    texts: DataFrame, splitter: _Splitter, frequent: Broadcast, lexicon: DataFrame
) -> DataFrame:
    """Return one row per document that contains rare words, with their ids in text order in the ``rare`` column."""

    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_SLICE):
            words, offsets = splitter.words(batch["text"].to_pylist())
            is_rare = (
                _lookup_frequent_words(frequent.value, words.dictionary) < 0
            ) & ~_is_long(words.dictionary)
            positions = np.flatnonzero(is_rare[words.indices.to_numpy()])
            rows = np.searchsorted(offsets, positions, "right") - 1
            columns = [
                batch["doc_id"].take(rows),
                positions - offsets[rows],
                words.take(positions).dictionary_decode(),
            ]
            yield pa.record_batch(columns, ["doc_id", "place", "word"])

    rare_words = _as_bytes(texts).mapInArrow(
        extract_rare_words, "doc_id long, place long, word binary"
    )
    encoded = rare_words.withColumn("word", F.col("word").cast("string")).join(
        lexicon, "word"
    )
    return encoded.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "ids"))).ids.alias("rare")
    )


def _assemble_token_ids(
    texts: DataFrame,
    rare_ids: DataFrame,
    splitter: _Splitter,
    frequent: Broadcast,
    model_fields: Broadcast,
) -> DataFrame:
    def compress(column: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_py()) for text in column], pa.binary()
        )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(**model_fields.value)
        decompressor = zstandard.ZstdDecompressor()
        surfaces = _build_surface_table(model)
        slices = (
            rows[chunk]
            for rows in batches
            for chunk in slice_by_size(rows["size"].to_numpy(), _BYTES_PER_SLICE)
        )
        for batch in slices:
            originals = [
                decompressor.decompress(text) for text in batch["text"].to_pylist()
            ]
            ids = _encode(
                *splitter.words(originals),
                frequent.value,
                batch["rare"].flatten(),
                model,
            )
            round_trip = [
                a == b
                for a, b in zip(
                    _decode(ids, surfaces, model.dummy_prefix), originals, strict=True
                )
            ]
            columns = [
                batch["doc_id"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                pa.array(round_trip),
            ]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens", "round_trip"])

    # Pre-compressing the text cuts its shuffle size by a third compared with Spark's own codec.
    compressed_cols = {
        "size": F.octet_length("text"),
        "text": F.arrow_udf(compress, "binary")("text"),
    }
    joined = (
        _as_bytes(texts).withColumns(compressed_cols).join(rare_ids, "doc_id", "left")
    )
    return joined.mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
    )


def _encode(
    words: pa.DictionaryArray,
    offsets: np.ndarray,
    frequent: pa.Table,
    rare_ids: pa.Array,
    model: PieceModel,
) -> pa.Array:
    """Build each text's token ids from its frequent, rare and long words. ``rare_ids`` must be in text order."""
    distinct = words.dictionary
    indices = words.indices.to_numpy()
    list_type = pa.list_(pa.int32())
    rows = _lookup_frequent_words(frequent, distinct)
    is_long = _is_long(distinct)
    long_words = [
        word.decode(errors="replace") for word in distinct.filter(is_long).to_pylist()
    ]
    max_piece_len = max(map(len, model.pieces)) if long_words else 0
    frequent_ids = (
        frequent["ids"].take(rows[rows >= 0]).combine_chunks().cast(list_type)
    )
    long_ids = pa.array(
        [segment_long_word(word, model, max_piece_len) for word in long_words],
        list_type,
    )

    take_idx = np.full(len(distinct), -1)
    take_idx[rows >= 0], take_idx[is_long] = np.arange(len(frequent_ids)), len(
        frequent_ids
    ) + np.arange(len(long_ids))
    take_idx = take_idx[indices]
    take_idx[take_idx < 0] = (
        len(frequent_ids) + len(long_ids) + np.arange(len(rare_ids))
    )
    ids_per_word = pa.concat_arrays(
        [frequent_ids, long_ids, rare_ids.cast(list_type)]
    ).take(take_idx)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(offsets), ids_per_word.values
    )


def _build_surface_table(model: PieceModel) -> pa.Array:
    """Build the id-to-bytes lookup table, with a final fallback entry for out-of-range ids."""
    return pa.array([*model.surfaces, UNKNOWN_SURFACE], pa.large_binary())


def _decode(ids: pa.Array, surfaces: pa.Array, dummy_prefix: bool) -> Iterator[bytes]:
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    for chunk in slice_by_size(sizes, _IDS_PER_SLICE):
        flat_ids = ids[chunk].flatten().fill_null(-1).to_numpy()
        pieces = TextBuffer(
            surfaces.take(
                np.where(
                    (flat_ids < 0) | (flat_ids >= len(surfaces)),
                    len(surfaces) - 1,
                    flat_ids,
                )
            )
        )
        for text in to_binary_array(
            pieces.data, pieces.offsets[sizes_to_offsets(sizes[chunk])]
        ).to_pylist():
            yield text.removeprefix(b" ") if dummy_prefix else text
