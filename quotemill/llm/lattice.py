"""Subword segmentation using joins and higher-order functions.

Every short substring of a word is joined to the piece vocabulary, and the matches form the edges of the word's
lattice. A Viterbi forward pass scans the edges from left to right and keeps each one that improves on the current best
edge with the same end position. A second pass backtracks along the best edges.

Unigram models compare edges by total path score. Byte-pair encoding (BPE) scores are merge ranks and cannot be summed
meaningfully, so an edge is accepted if the model would form it by merging the current best edge with its left
neighbour at that merge step. This produces exactly the same pieces as applying the merges in rank order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.piece_model import PieceModel

# Cap the vocabulary size because the piece table is broadcast.
_MAX_PIECES = 1_000_000


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` of each ``word``. Rows must be distinct, and words must be short and non-empty."""
    if len(model.pieces) > _MAX_PIECES:
        raise ValueError(f"a model may have {_MAX_PIECES} pieces at most")
    table = pa.table(
        [list(model.pieces), *map(list, zip(*model.pieces.values()))],
        ["piece", "id", "score", "right"],
    )
    pieces = words.sparkSession.createDataFrame(
        table, "piece string, id int, score double, right int"
    )

    end = F.col("end")
    size = F.col("size")
    max_piece_length = max(map(len, model.pieces))
    # Spark groups the edges with a sort, which is cheap when the input is already ordered.
    substrings = (
        words.sortWithinPartitions("word")
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "size",
            F.explode(F.sequence(F.lit(1), F.least(end, F.lit(max_piece_length)))),
        )
        .withColumns(
            {"start": end - size, "piece": F.substring("word", end - size + 1, size)}
        )
    )
    # Out-of-vocabulary characters keep their edge, with a null id, and are encoded using byte fallback.
    edges = substrings.join(F.broadcast(pieces), "piece", "left").filter(
        F.col("id").isNotNull() | (size == 1)
    )
    edges = edges.withColumns(
        {
            "middle": end - F.col("right"),
            "score": F.ifnull("score", F.lit(model.unknown_score)),
        }
    )
    edge = F.struct("end", "size", "start", "middle", "score", "id")
    lattices = edges.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )

    empty_edges = F.slice("edges", 1, 0)
    best_edges = F.aggregate(
        "edges", empty_edges, _relax_by_merge if model.merges else _relax_by_score
    )
    path = F.aggregate(best_edges, empty_edges, _backtrack_step)
    return lattices.select(
        *words.columns,
        F.flatten(F.transform(path, lambda e: _edge_ids(e, model))).alias("ids"),
    )


def segment_long_word(word: str, model: PieceModel, longest: int) -> list[int]:
    """Segment a word whose lattice is too large for one row, running the same algorithm in Python in linear time."""
    best_edges: list[list[tuple[int, float, int | None]]] = [[(0, 0.0, None)]]
    for end in range(1, len(word) + 1):
        edges_at_end = []
        for size in range(1, min(end, longest) + 1):
            edge = model.pieces.get(
                word[end - size : end],
                (None, model.unknown_score, 0) if size == 1 else None,
            )
            if edge is None:
                continue
            piece_id, score, right_size = edge
            if not model.merges:
                score += best_edges[end - size][-1][1]
                is_best = size == 1 or score >= edges_at_end[-1][1]
            elif size > 1 and edges_at_end[-1][0] == right_size:
                is_best = (
                    max(
                        n
                        for n, rank, _ in best_edges[end - right_size]
                        if n == 1 or rank >= score
                    )
                    == size - right_size
                )
            else:
                is_best = size == 1
            if is_best:
                edges_at_end.append((size, score, piece_id))
        best_edges.append(edges_at_end)
    reversed_ids, end = [], len(word)
    while end:
        size, _, piece_id = best_edges[end][-1]
        piece_ids = (
            [piece_id]
            if piece_id is not None
            else [model.byte_ids[byte] for byte in word[end - 1].encode()]
        )
        reversed_ids += reversed(piece_ids)
        end -= size
    return reversed_ids[::-1]


def _relax_by_score(winners: Column, edge: Column) -> Column:
    """Apply one unigram Viterbi step.

    ``winners`` holds the edges accepted so far, most recent first, each with its cumulative path score.
    """
    prev_edge = _first_edge(F.filter(winners, lambda left: left.end == edge.start))
    path_score = F.coalesce(prev_edge.score, F.lit(0.0)) + edge.score
    is_best = (edge.size == 1) | (path_score >= _first_edge(winners).score)
    return F.when(
        is_best, F.array_prepend(winners, edge.withField("score", path_score))
    ).otherwise(winners)


def _relax_by_merge(winners: Column, edge: Column) -> Column:
    """Apply one BPE step.

    ``winners`` holds every piece that ends a prefix of the word at some merge step, most recent first.
    """
    left_edges = F.filter(
        winners,
        lambda left: (left.end == edge.middle)
        & ((left.size == 1) | (left.score >= edge.score)),
    )
    is_best = (edge.size == 1) | (
        (_first_edge(winners).start == edge.middle)
        & (_first_edge(left_edges).start == edge.start)
    )
    return F.when(is_best, F.array_prepend(winners, edge)).otherwise(winners)


def _backtrack_step(path: Column, edge: Column) -> Column:
    return F.when(edge.end != _first_edge(path).start, path).otherwise(
        F.array_prepend(path, edge)
    )


def _edge_ids(edge: Column, model: PieceModel) -> Column:
    byte_ids = F.from_json(F.lit(str(list(model.byte_ids))), "array<int>")
    hex_bytes = F.regexp_extract_all(
        F.hex(F.substring("word", edge.end, 1)), F.lit(".."), 0
    )
    fallback_ids = F.transform(
        hex_bytes, lambda hex_byte: byte_ids[F.conv(hex_byte, 16, 10).cast("int")]
    )
    return F.when(edge.id.isNotNull(), F.array(edge.id)).otherwise(fallback_ids)


def _first_edge(edges: Column) -> Column:
    return F.get(edges, 0)
