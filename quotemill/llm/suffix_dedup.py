"""Cross-document substring deduplication using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the text is partitioned into small shards that co-locate
identical windows:

1. A window's anchor is the minimum hash of its 32-byte substrings, so identical windows share an anchor. A window
   whose anchor appears in no other document cannot be a duplicate. The rest are routed to the shard of the anchor's
   first occurrence, which keeps a copied passage contiguous and in the same shard as its original.
2. A suffix array is built over each shard's distinct passages. Identical windows are adjacent in it, and are removed
   from every document except the one with the lowest id.
3. Hot anchors are salted across several shards. The windows that remain in each salted shard are then compared
   across shards by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import exchange
from quotemill.llm.arrays import (
    HASH_MULTIPLIERS,
    TextBuffer,
    find_equal_runs,
    slice_by_size,
    mix64,
    concat_ranges,
    runs,
)
from quotemill.llm.corpus import Corpus
from quotemill.llm.exchange import BlockPartitioner, Exchange, KeyGroups, MarkDecision
from quotemill.llm.plumbing import ScratchTables, group_count, checkpoint_table
from quotemill.llm.suffix_array import build_suffix_arrays

# A shard holds the windows whose anchors first occur in the same tile of the same document.
_TILE_BYTES = 512
_TILES_PER_SALT = 16
_BYTES_PER_GROUP = 2**24
_BYTES_PER_SORT = 2**19
# The lowest bit of a shard id is set when its anchors are salted across multiple shards.
_SPREAD_FLAG = 1


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, crowd: int = 64
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a lower id.

    Texts are compared as UTF-8. Substrings are matched against the original input and never span documents, and
    duplicates within a single document are ignored. Anchors with more than ``crowd`` occurrences are salted, which
    affects performance but not the result.

    Returns one row per document: ``doc_id``, the ``kept`` bytes (binary, since a removal may split a character), the
    input size ``n_bytes``, and the ``removed`` spans, which are maximal and end-exclusive. Null text is treated as
    empty, text is never truncated, and an empty input returns no rows. Null and duplicate ids are handled by
    ``Corpus.of``. Other columns are ignored.
    """
    if window < 8 or crowd < 1:
        raise ValueError(
            "the window must be at least 8 bytes, and the crowd at least 1"
        )
    corpus = Corpus.of(docs)
    partitioner = BlockPartitioner.of(corpus)
    documents = exchange.documents_as_passages(corpus)
    n_anchors = 2 * corpus.n_bytes // (window - _anchor_bytes(window) + 2)
    routing = Exchange.sized(
        docs,
        n_anchors,
        partial(_assign_shards, crowd=crowd),
        partitioner,
        short_keys=True,
    )
    with ScratchTables() as scratch:
        routes = scratch.table(
            routing.marks(documents, partial(_find_anchors, window=window))
        )
        shard_fn = partial(_shard_passages, window=window)
        shards = scratch.table(
            partitioner.apply(
                documents, routes, shard_fn, f"shard long, {exchange.PASSAGE_SCHEMA}"
            )
        )
        removals = checkpoint_table(
            _mark_duplicate_windows(shards, partitioner, window)
        )
    schema = f"doc_id long, kept binary, n_bytes long, removed {exchange.SPANS_TYPE}"
    return partitioner.apply(
        documents, removals, partial(_remove_bytes, window=window), schema
    )


def _anchor_bytes(window: int) -> int:
    """Return the anchor length: the largest power of two up to two thirds of the window, with a minimum of 8."""
    return max(8, 2 ** ((2 * window // 3).bit_length() - 1))


def _find_anchors(documents: pa.RecordBatch, window: int) -> np.ndarray:
    """Return one location record per run of windows that share an anchor. Runs are at most one tile long."""
    texts = TextBuffer(documents["text"])
    hashes = texts.octets() * HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 29
    covered = 8
    while covered < _anchor_bytes(window):
        hashes = (
            hashes[:-covered] * (HASH_MULTIPLIERS[1] + np.uint64(covered))
            + hashes[covered:]
        )
        covered *= 2
    n_candidates, covered = window - covered + 1, 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step

    # Runs also end at each text's last window, since any later window would cross into the next text.
    limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1 : len(hashes)] = hashes[1:] != hashes[:-1]
    is_boundary[::_TILE_BYTES] = is_boundary[texts.offsets] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, texts.offsets[:-1])
    n_runs = np.searchsorted(boundaries, limits) - first_runs
    run_indices = concat_ranges(first_runs, n_runs)
    doc_ids = documents["doc_id"].to_numpy().repeat(n_runs)
    starts = boundaries[run_indices]
    counts = np.diff(boundaries)[run_indices]
    return exchange.places(
        doc_ids,
        starts - texts.offsets[:-1].repeat(n_runs),
        counts,
        key=mix64(hashes[starts]),
    )


def _assign_shards(anchors: np.ndarray, crowd: int) -> MarkDecision:
    """Assign a shard to each potentially duplicated anchor. ``crowd + 1`` witnesses suffice to detect a hot anchor."""
    groups = KeyGroups(anchors)
    doc_ids = anchors["doc_id"].copy()
    tiles = anchors["start"] // _TILE_BYTES
    first_doc = groups.least(doc_ids)
    sizes = groups.sizes()
    first_tile = groups.least(
        np.where(doc_ids == first_doc, tiles, np.iinfo(tiles.dtype).max)
    )
    marked = (sizes > crowd) | (groups.greatest(doc_ids) != first_doc)

    # Round up to a power of two so adjacent anchors in a passage get the same salt despite slightly different counts.
    n_salts = np.exp2(np.ceil(np.log2(np.maximum(sizes[marked] / crowd, 1)))).astype(
        np.uint64
    )
    salts = (
        mix64(
            mix64(doc_ids[marked])
            + (tiles[marked] // _TILES_PER_SALT).astype(np.uint64)
        )
        % n_salts
    )
    labels = np.zeros(len(anchors), np.uint64)
    shards = mix64(
        mix64(first_doc[marked]) + first_tile[marked].astype(np.uint64) + (salts << 32)
    )
    labels[marked] = shards << 1 | (sizes[marked] > crowd)
    return MarkDecision(marked, witnesses=groups.ranks() <= crowd, labels=labels)


def _shard_passages(documents: pa.Table, routes: np.ndarray, window: int) -> pa.Table:
    """Extract one passage for each run of windows routed to the same shard."""
    routes = exchange.merge_marks(routes)
    texts = TextBuffer(documents["text"])
    rows, starts = exchange.locate_marks(documents, routes)
    buffer_starts = texts.offsets[rows] + starts
    shards = routes["key"].astype(np.int64)
    text = texts.pieces(buffer_starts, buffer_starts + routes["count"] + window - 1)
    return pa.table(
        {"shard": shards, "doc_id": routes["doc_id"], "start": starts, "text": text}
    )


def _mark_duplicate_windows(
    shards: DataFrame, partitioner: BlockPartitioner, window: int
) -> DataFrame:
    """Mark every window that also occurs in a document with a lower id."""
    size = F.octet_length("text")
    is_salted = F.col("shard").bitwiseAND(_SPREAD_FLAG)
    n_bytes, n_salted_bytes = shards.agg(F.sum(size), F.sum(size * is_salted)).first()
    merge_exchange = Exchange.sized(
        shards, n_salted_bytes or 0, exchange.in_an_earlier_document, partitioner
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct_passages, duplicate_marks = _deduplicate_passages(
            pa.Table.from_batches(batches), window
        )
        yield from merge_exchange.send(duplicate_marks[:0], duplicate_marks)
        for shard_batch in _batch_shards_by_size(distinct_passages):
            yield from merge_exchange.send(*_match_within_shards(shard_batch, window))

    bucket = F.pmod(
        F.xxhash64("shard"), F.lit(group_count(shards, n_bytes or 0, _BYTES_PER_GROUP))
    )
    return merge_exchange.receive(
        shards.groupBy(bucket).applyInArrow(find_duplicates, exchange.SHUFFLE_SCHEMA)
    )


def _deduplicate_passages(
    passages: pa.Table, window: int
) -> tuple[pa.Table, np.ndarray]:
    """Drop exact copies of lower-id documents' passages to shrink the sort. Return the rest and the duplicate marks."""
    texts = passages["text"].combine_chunks()
    doc_ids = passages["doc_id"].to_numpy()
    n_windows = pc.binary_length(texts).to_numpy() - window + 1
    passage_marks = exchange.places(doc_ids, passages["start"].to_numpy(), n_windows)
    is_duplicate = exchange.in_an_earlier_document(
        exchange.places(doc_ids, 0, key=texts.dictionary_encode().indices)
    ).marked
    return passages.filter(~is_duplicate), passage_marks.compress(is_duplicate)


def _batch_shards_by_size(passages: pa.Table) -> Iterator[pa.Table]:
    """Yield batches of the shards that need comparing, grouped by size because similar sizes take similar sort time."""
    shards = passages["shard"].to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    is_needed = exchange.in_several_documents(
        exchange.places(doc_ids, 0, key=shards)
    ).marked | (shards & _SPREAD_FLAG > 0)
    passages = passages.filter(is_needed).sort_by(
        [(name, "ascending") for name in ("shard", "doc_id", "start")]
    )
    first_rows, n_rows = find_equal_runs(passages["shard"].to_numpy())
    sizes = np.add.reduceat(pc.binary_length(passages["text"]).to_numpy(), first_rows)
    order = np.argsort(sizes, kind="stable")
    for chunk in slice_by_size(sizes[order], _BYTES_PER_SORT):
        yield passages.take(
            concat_ranges(first_rows[order[chunk]], n_rows[order[chunk]])
        )


def _match_within_shards(
    passages: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the locations of windows retained in salted shards, and marks for each shard's cross-document duplicates."""
    texts = TextBuffer(passages["text"])
    shards = passages["shard"].to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    suffixes = build_suffix_arrays(
        texts.data, texts.offsets[np.append(find_equal_runs(shards)[0], len(shards))]
    )
    byte_to_row = np.arange(len(passages), dtype=np.int32).repeat(
        np.diff(texts.offsets)
    )
    suffixes = suffixes[suffixes + window <= texts.offsets[1:][byte_to_row[suffixes]]]

    octets = texts.octets().copy()
    shifts = [*range(0, window - 8, 8), window - 8]
    differs = np.logical_or.reduce(
        [np.diff(octets[shift:][suffixes]) != 0 for shift in shifts]
    )
    run_starts, sizes = runs(differs, len(suffixes))
    suffix_doc_ids = doc_ids[byte_to_row[suffixes]]
    is_duplicate = suffix_doc_ids > np.minimum.reduceat(
        suffix_doc_ids, run_starts
    ).repeat(sizes)

    def to_locations(positions: np.ndarray, **fields: np.ndarray) -> np.ndarray:
        rows = byte_to_row[positions]
        offset_deltas = passages["start"].to_numpy() - texts.offsets[:-1]
        return exchange.places(doc_ids[rows], positions + offset_deltas[rows], **fields)

    retained = np.sort(
        suffixes[
            ~is_duplicate
            & (shards & _SPREAD_FLAG == _SPREAD_FLAG)[byte_to_row[suffixes]]
        ]
    )
    key = checksum = np.zeros(len(retained), np.uint64)
    for shift in shifts:
        chunk = octets[shift:][retained]
        key = mix64(key + chunk)
        checksum = mix64(checksum * HASH_MULTIPLIERS[0] ^ chunk)
    duplicates = np.sort(suffixes[is_duplicate])
    run_starts, counts = runs(np.diff(duplicates) != 1, len(duplicates))
    return to_locations(retained, key=key, check=checksum), to_locations(
        duplicates[run_starts], count=counts
    )


def _remove_bytes(documents: pa.Table, marks: np.ndarray, window: int) -> pa.Table:
    spans = exchange.merge_marks(marks, reach=window - 1)
    texts = TextBuffer(documents["text"])
    rows, starts = exchange.locate_marks(documents, spans)
    ends = starts + spans["count"] + window - 1
    n_bytes = np.diff(texts.offsets)
    kept_bytes = texts.without(texts.offsets[rows] + starts, texts.offsets[rows] + ends)
    removed_spans = exchange.build_span_lists(len(documents), rows, starts, ends)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "kept": kept_bytes,
            "n_bytes": n_bytes,
            "removed": removed_spans,
        }
    )
