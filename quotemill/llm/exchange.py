"""Compare text window hashes across a corpus and join the matches back to their documents.

A corpus has about as many windows as words. One Spark row per window would take several times the space of the text,
so windows are shuffled as packed arrays: one row holds a task's output for one key bucket. The matches, called marks,
are shuffled to document blocks in the same format. Bucket and block counts are chosen to keep each one small.

A passage is a row of ``doc_id``, ``start`` and binary ``text``: a segment of a document and its start offset.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import find_equal_runs, runs, split_batches
from quotemill.llm.corpus import Corpus
from quotemill.llm.plumbing import group_count

# An occurrence is ``count`` consecutive windows of a document with the same hash: ``key``, plus ``check`` when 64 bits
# are not enough. In a mark, ``key`` holds a label instead.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("check", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
    ]
)
PASSAGE_SCHEMA = "doc_id long, start int, text binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"
SHUFFLE_SCHEMA = "target long, settled boolean, places binary"

_PLACES_PER_BUCKET = 2**19
_BYTES_PER_BLOCK = 4 * 2**20
_BYTES_PER_SLICE = 2**15
_FILTER_SLOTS = 2**21


@dataclass(frozen=True)
class MarkDecision:
    """The result of applying a rule: which occurrences to mark, and with which labels.

    A rule is first applied to a subset of the occurrences. Its decision is final except for the ``witnesses``: a few
    representatives per key, which must be sufficient to evaluate the other subsets. As a result, even a hot key costs
    only a few occurrences per task.
    """

    marked: np.ndarray
    witnesses: np.ndarray
    labels: np.ndarray | None = None


MarkRule = Callable[[np.ndarray], MarkDecision]


def places(
    doc_id: np.ndarray,
    start: np.ndarray,
    count: np.ndarray | int = 1,
    **hashes: np.ndarray,
) -> np.ndarray:
    """Build a structured array of occurrences from its fields."""
    result = np.zeros(len(doc_id), OCCURRENCE_DTYPE)
    for name, values in {
        "doc_id": doc_id,
        "start": start,
        "count": count,
        **hashes,
    }.items():
        result[name] = values
    return result


class KeyGroups:
    """Occurrences grouped by hash. Each method returns one value per occurrence, in input order."""

    def __init__(self, found: np.ndarray) -> None:
        keys = found["key"].copy()
        checks = found["check"].copy()
        self._order = np.argsort(keys)
        is_boundary = np.diff(keys[self._order]) != 0
        if checks.any() and np.diff(checks[self._order])[~is_boundary].any():
            self._order = np.lexsort((checks, keys))
            is_boundary |= np.diff(checks[self._order]) != 0
        self._starts, self._sizes = runs(is_boundary, len(found))
        self._group = self._unsorted(np.arange(len(self._sizes)).repeat(self._sizes))

    def least(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of the integer ``values`` in each occurrence's group."""
        group_min = np.full(len(self._sizes), np.iinfo(values.dtype).max, values.dtype)
        np.minimum.at(group_min, self._group, values)
        return group_min[self._group]

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of the integer ``values`` in each occurrence's group."""
        return ~self.least(~values)

    def sizes(self) -> np.ndarray:
        """Return the size of each occurrence's group."""
        return self._sizes[self._group]

    def ranks(self) -> np.ndarray:
        """Return each occurrence's zero-based row number within its group."""
        return self._unsorted(
            np.arange(len(self._order)) - self._starts.repeat(self._sizes)
        )

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self._order] = values
        return result


def in_several_documents(found: np.ndarray) -> MarkDecision:
    """Mark each occurrence whose hash also appears in another document."""
    groups = KeyGroups(found)
    doc_ids = found["doc_id"].copy()
    min_ids = groups.least(doc_ids)
    max_ids = groups.greatest(doc_ids)
    return MarkDecision(
        marked=min_ids != max_ids, witnesses=(doc_ids == min_ids) | (doc_ids == max_ids)
    )


def in_an_earlier_document(found: np.ndarray) -> MarkDecision:
    """Mark each occurrence whose hash also appears in a document with a smaller id."""
    doc_ids = found["doc_id"].copy()
    is_duplicate = doc_ids > KeyGroups(found).least(doc_ids)
    return MarkDecision(marked=is_duplicate, witnesses=~is_duplicate)


@dataclass(frozen=True)
class BlockPartitioner:
    """Partitions documents by id modulo ``count``. ``count`` is prime to avoid skew from evenly spaced ids."""

    count: int

    @classmethod
    def of(cls, corpus: Corpus) -> BlockPartitioner:
        """Create a partitioner sized for a few megabytes of text per block."""
        min_blocks = max(group_count(corpus.docs, corpus.n_bytes, _BYTES_PER_BLOCK), 2)
        return cls(
            next(
                n
                for n in itertools.count(min_blocks)
                if all(n % d for d in range(2, math.isqrt(n) + 1))
            )
        )

    def apply(
        self,
        passages: DataFrame,
        marks: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's passages and marks, both sorted by ``doc_id`` and ``start``."""

        def process_block(texts: pa.Table, packed_marks: pa.Table) -> pa.Table:
            block_marks = _unpack_occurrences(packed_marks["places"])
            sorted_texts = texts.sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            return func(
                sorted_texts,
                block_marks.take(
                    np.lexsort((block_marks["start"], block_marks["doc_id"]))
                ),
            )

        blocks = passages.withColumn(
            "target", F.pmod("doc_id", F.lit(self.count))
        ).groupBy("target")
        return blocks.cogroup(marks.groupBy("target")).applyInArrow(
            process_block, schema
        )


@dataclass(frozen=True)
class Exchange:
    """A shuffle that groups occurrences by key and applies a marking rule.

    With ``short_keys``, only half of each key is shuffled. About one occurrence in ten thousand then has a hash
    collision, which is acceptable for candidate generation.
    """

    rule: MarkRule
    blocks: BlockPartitioner
    buckets: int
    short_keys: bool

    @classmethod
    def sized(
        cls,
        rows: DataFrame,
        n_occurrences: int,
        rule: MarkRule,
        partitioner: BlockPartitioner,
        short_keys: bool = False,
    ) -> Exchange:
        """Create an exchange sized for about ``n_occurrences`` occurrences, using the Spark session of ``rows``."""
        return cls(
            rule,
            partitioner,
            group_count(rows, n_occurrences, _PLACES_PER_BUCKET),
            short_keys,
        )

    def marks(
        self,
        passages: DataFrame,
        extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Apply the rule to the occurrences extracted from all passages."""

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for occurrences in _coalesce_arrays(
                map(extract_occurrences, split_batches(batches, _BYTES_PER_SLICE))
            ):
                yield from self.send(occurrences)

        # Sort for determinism, so a retried task resolves the same occurrences as its failed first attempt.
        return self.receive(
            passages.sortWithinPartitions("doc_id", "start").mapInArrow(
                scan_partition, SHUFFLE_SCHEMA
            )
        )

    def send(self, found: np.ndarray, *marks: np.ndarray) -> list[pa.RecordBatch]:
        """Resolve occurrences map-side where possible, route the rest to buckets, and emit any precomputed ``marks``."""
        representatives, resolved_marks = self._settle(found)
        buckets = (representatives["key"] >> 32) % self.buckets
        if self.short_keys:
            representatives["key"] &= 2**32 - 1
        return [
            _pack_occurrences(representatives, buckets, settled=False),
            self._to_blocks(np.concatenate([resolved_marks, *marks])),
        ]

    def receive(self, map_output: DataFrame) -> DataFrame:
        """Apply the rule to the representatives from all map tasks and return all marks, keyed by target block."""

        def reduce_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                rows.slice(*run)
                for rows in batches
                for run in zip(*find_equal_runs(rows["bucket"].to_numpy()))
            )
            for _, bucket in itertools.groupby(
                slices, lambda rows: rows["bucket"][0].as_py()
            ):
                yield from self._judge_bucket(bucket)

        bucketed = map_output.withColumn(
            "bucket", F.col("target") % self.buckets
        ).repartition("bucket")
        return (
            bucketed.sortWithinPartitions("bucket", "places")
            .mapInArrow(reduce_partition, SHUFFLE_SCHEMA)
            .drop("settled")
        )

    def _judge_bucket(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Stream one bucket through the rule. If a hot key overfills the buffer, resolve it early to free memory."""
        buffer = np.zeros(0, OCCURRENCE_DTYPE)
        limit = 2 * _PLACES_PER_BUCKET
        for batch in batches:
            yield batch.filter(batch["settled"]).drop_columns("bucket")
            buffer = np.concatenate(
                [
                    buffer,
                    _unpack_occurrences(
                        batch["places"].filter(pc.invert(batch["settled"]))
                    ),
                ]
            )
            if len(buffer) > limit:
                buffer, resolved_marks = self._settle(buffer)
                limit = max(limit, 2 * len(buffer))
                yield self._to_blocks(resolved_marks)
        buffer = buffer.compress(_may_repeat(buffer))
        decision = self.rule(buffer)
        yield self._to_blocks(_build_marks(buffer, decision, decision.marked))

    def _settle(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the representative occurrences and the final marks for the rest."""
        is_candidate = _may_repeat(found)
        candidates = found.compress(is_candidate)
        is_representative = ~is_candidate
        decision = self.rule(candidates)
        is_representative[is_candidate] = decision.witnesses
        return found.compress(is_representative), _build_marks(
            candidates, decision, decision.marked & ~decision.witnesses
        )

    def _to_blocks(self, marks: np.ndarray) -> pa.RecordBatch:
        return _pack_occurrences(
            marks, marks["doc_id"] % self.blocks.count, settled=True
        )


def documents_as_passages(corpus: Corpus) -> DataFrame:
    """Return each document as a single passage."""
    return corpus.texts.select(
        "doc_id", F.lit(0).alias("start"), F.col("text").cast("binary")
    )


def merge_marks(marks: np.ndarray, reach: int = 0) -> np.ndarray:
    """Merge sorted marks with the same document and label that are at most ``reach`` unmarked windows apart."""
    doc_ids = marks["doc_id"]
    labels = marks["key"]
    starts = marks["start"]
    ends = starts + marks["count"]
    is_boundary = (
        (doc_ids[1:] != doc_ids[:-1])
        | (labels[1:] != labels[:-1])
        | (starts[1:] - ends[:-1] > reach)
    )
    run_starts, sizes = runs(is_boundary, len(marks))
    merged = marks.take(run_starts)
    merged["count"] = ends[run_starts + sizes - 1] - merged["start"]
    return merged


def locate_marks(
    passages: pa.Table, marks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each mark's row index in the sorted ``passages`` and its offset within that passage."""
    doc_ids = passages["doc_id"].to_numpy()
    starts = passages["start"].to_numpy()
    passage_keys = np.searchsorted(doc_ids, doc_ids) << 32 | starts
    rows = (
        np.searchsorted(
            passage_keys,
            np.searchsorted(doc_ids, marks["doc_id"]) << 32 | marks["start"],
            "right",
        )
        - 1
    )
    return rows, marks["start"] - starts[rows]


def build_span_lists(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from spans sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), ends.astype(np.int64)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), spans
    )


def _may_repeat(found: np.ndarray) -> np.ndarray:
    """Flag all occurrences with a duplicate key, plus a few false positives. Most keys are unique and skip the rule."""
    short_keys = found["key"].astype(np.uint32)
    sorted_keys = np.sort(short_keys)
    is_repeated = np.zeros(_FILTER_SLOTS, bool)
    is_repeated[
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & (_FILTER_SLOTS - 1)
    ] = True
    return is_repeated[short_keys & (_FILTER_SLOTS - 1)]


def _build_marks(
    found: np.ndarray, decision: MarkDecision, mask: np.ndarray
) -> np.ndarray:
    marks = found.compress(mask)
    marks["key"], marks["check"] = (
        0 if decision.labels is None else decision.labels[mask]
    ), 0
    return marks


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _PLACES_PER_BUCKET:
            combined, buffer = np.concatenate(buffer), []
            yield combined
    if buffer:
        yield np.concatenate(buffer)


def _pack_occurrences(
    found: np.ndarray, targets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Pack occurrences into one row per target, transposing their bytes to improve shuffle compression."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    starts, sizes = find_equal_runs(targets[order])
    byte_matrix = (
        found.take(order).view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize)
    )
    packed = [
        byte_matrix[start:end].T.copy().tobytes()
        for start, end in zip(starts, starts + sizes)
    ]
    columns = [
        targets[order[starts]].astype(np.int64),
        np.full(len(starts), settled),
        pa.array(packed, pa.binary()),
    ]
    return pa.record_batch(columns, ["target", "settled", "places"])


def _unpack_occurrences(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    byte_matrices = [
        np.frombuffer(row.as_buffer(), np.uint8)
        .reshape(OCCURRENCE_DTYPE.itemsize, -1)
        .T
        for row in column
    ]
    occurrences = np.zeros(sum(map(len, byte_matrices)), OCCURRENCE_DTYPE)
    if byte_matrices:
        np.concatenate(
            byte_matrices,
            out=occurrences.view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize),
        )
    return occurrences
