"""Near-duplicate detection using SimHash and pivot-based filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any third one. Each fingerprint's distances to a fixed set of pivots are precomputed, and a candidate pair
is pruned as soon as its distances to one pivot differ by more than the threshold. The exact Hamming distance is only
computed for the remaining pairs.

Each distance table must fit in one task, so the distinct fingerprints are first partitioned into overlapping cells
such that every near-duplicate pair shares at least one cell.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import slice_by_size, mix64, concat_ranges
from quotemill.llm.components import connected_components, union_labels
from quotemill.llm.corpus import Corpus
from quotemill.llm.plumbing import ScratchTables, group_count, checkpoint_table
from quotemill.operators.skew import skew_safe_lookup

_SEED = 42
_PIVOTS = mix64(np.arange(1, 25))
_ROWS_PER_TABLE = 2**14
_PAIRS_PER_STEP = 2**17


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3, cell_rows: int = 2048
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, its ``fingerprint`` as a signed integer, and ``component_id``, the
    smallest id in its group. Text that is null or has no words gets fingerprint zero and is linked like any other.
    Text is never truncated, and empty input returns no rows. Null and duplicate ids are handled by ``Corpus.of``.
    Other columns are ignored. Cells with more than ``cell_rows`` fingerprints are split; this only affects performance.
    """
    if shingle_size < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 15 bits"
        )
    texts_df = Corpus.of(docs).texts
    fingerprints_df = checkpoint_table(
        texts_df.select(
            "doc_id", fingerprint(F.col("text"), shingle_size).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints_df, max_distance, cell_rows)


def fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than ``shingle_size`` words
    forms a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py() or b"", shingle_size) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 3, cell_rows: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a materialised table of ``doc_id`` and ``fingerprint``."""
    with ScratchTables() as scratch:
        # Deduplicate fingerprints, using the smallest doc_id of each as its node id.
        nodes_df = scratch.table(
            fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        cells_df, n_rows = _partition_into_cells(
            nodes_df, max_distance, cell_rows, scratch
        )
        grouped_cells = cells_df.groupBy(
            F.pmod("cell", F.lit(group_count(nodes_df, n_rows, _ROWS_PER_TABLE)))
        )
        edges_df = grouped_cells.applyInArrow(
            lambda table: _search_cells(table, max_distance), "node long, root long"
        )
        node_roots_df = nodes_df.join(
            connected_components(edges_df, scratch), "node", "left"
        )
        components_df = checkpoint_table(
            node_roots_df.select(
                "fingerprint", F.coalesce("root", "node").alias("component_id")
            )
        )
    return skew_safe_lookup(
        fingerprints_df, components_df, "fingerprint", "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _partition_into_cells(
    nodes_df: DataFrame, max_distance: int, cell_rows: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Replicate nodes into cells of bounded size so that every near-duplicate pair shares a cell.

    By the pigeonhole principle, such a pair matches on at least one of ``max_distance + 1`` disjoint bit masks. Each
    oversized cell is split once per mask, with masks built from the bits that still vary within it, until no cell is
    oversized. Returns the cell assignments and their row count.
    """
    cells_df = nodes_df.withColumn("cell", F.lit(0).cast("long"))
    finished_dfs = []
    n_rows = 0
    # The first split targets a quarter of the size limit. A cell that is still oversized is a cluster in which most
    # bits barely vary, so later splits use all available bits.
    bits_per_mask = F.ceil(F.log2(4 * F.col("size") / cell_rows))
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        stats_df = scratch.table(
            cells_df.groupBy("cell").agg(
                F.count("*").alias("size"), varying_bits.alias("varying")
            )
        )
        needs_split = (F.col("size") > cell_rows) & (
            F.bit_count("varying") > max_distance
        )
        n_cells_to_split, n_finished_rows = stats_df.agg(
            F.count_if(needs_split), F.sum(F.when(~needs_split, F.col("size")))
        ).first()
        n_rows += n_finished_rows or 0
        if not n_cells_to_split:
            return reduce(DataFrame.unionByName, finished_dfs, cells_df), n_rows
        masks = _split_bit_masks(F.col("varying"), max_distance + 1, bits_per_mask)
        with_masks_df = skew_safe_lookup(
            cells_df,
            stats_df.filter(needs_split).select("cell", masks.alias("masks")),
            "cell",
            "fingerprint",
        )
        if n_finished_rows:
            with_masks_df = scratch.table(with_masks_df)
            finished_dfs.append(with_masks_df.filter("masks is null").drop("masks"))
        exploded_df = with_masks_df.select("*", F.explode("masks").alias("mask"))
        subcell_id = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        cells_df = scratch.table(
            exploded_df.select("fingerprint", "node", subcell_id.alias("cell"))
        )
        bits_per_mask = F.lit(64)


def _split_bit_masks(bits: Column, n_masks: int, bits_per_mask: Column) -> Column:
    """Distribute an integer's set bits round-robin across ``n_masks`` masks of at most ``bits_per_mask`` bits."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(
            set_bits,
            lambda _, i: (i % n_masks == mask_index) & (i < bits_per_mask * n_masks),
        )
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _search_cells(table: pa.Table, max_distance: int) -> pa.Table:
    """Link each node to the smallest reachable node in its cell, emitting far fewer edges than one per matching pair."""
    table = table.sort_by("node")
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    nodes = table["node"].to_numpy()
    distances = np.bitwise_count(fingerprints ^ _PIVOTS[:, None]).astype(np.int8)
    # Sort by cell and distance to the first pivot so that each row's candidates immediately follow it.
    sort_keys = (
        np.unique(table["cell"].to_numpy(), return_inverse=True)[1] * 128 + distances[0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[1:].take(order, axis=1)
    fingerprints = fingerprints[order]
    indices = np.arange(len(order))
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - indices - 1
    )

    labels = indices.copy()
    for batch in slice_by_size(n_candidates, _PAIRS_PER_STEP):
        left = indices[batch].repeat(n_candidates[batch])
        right = concat_ranges(indices[batch] + 1, n_candidates[batch])
        for pivot_distances in distances:
            candidates = np.flatnonzero(
                np.abs(pivot_distances[left] - pivot_distances[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        labels = union_labels(labels, order[left[is_match]], order[right[is_match]])
    is_non_root = labels != indices
    return pa.table({"node": nodes[is_non_root], "root": nodes[labels[is_non_root]]})
