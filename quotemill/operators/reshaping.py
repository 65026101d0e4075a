"""Unpivot wide-format downloads, with columns for each symbol, into long-format quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.text import normalize_symbols
from quotemill.schemas import MEASURES

# Source column labels for each measure, in order of preference. A label may be prefixed with "<SYMBOL>_".
FIELD_LABELS = {
    "open": ("Open",),
    "high": ("High",),
    "low": ("Low",),
    "close": ("Close",),
    "adj_close": ("Adj Close", "Adj_Close"),
    "volume": ("Volume",),
}

LINES_PER_CHUNK = 2_000


def flatten_columns(nested_df: DataFrame) -> DataFrame:
    """Flatten each struct column into one ``<symbol>_<field>`` column per field."""
    flat_columns = []
    for field in nested_df.schema:
        if isinstance(field.dataType, StructType):
            flat_columns += [
                _quoted_col(field.name)[name].alias(f"{field.name}_{name}")
                for name in field.dataType.names
            ]
        else:
            flat_columns.append(_quoted_col(field.name))
    return nested_df.select(*flat_columns)


def resolve_columns(
    columns: Sequence[str], symbol: str, allow_bare: bool = False
) -> dict[str, str | None]:
    """Map each of a symbol's measures to its source column, or None. Matching is case-insensitive, as in Spark."""
    columns_by_label = {name.lower(): name for name in reversed(columns)}
    prefixes = (f"{symbol}_", "") if allow_bare else (f"{symbol}_",)
    resolved = {}
    for measure, labels in FIELD_LABELS.items():
        candidates = [
            f"{prefix}{label}".lower() for label in labels for prefix in prefixes
        ]
        resolved[measure] = next(
            (
                columns_by_label[label]
                for label in candidates
                if label in columns_by_label
            ),
            None,
        )
    return resolved


def wide_symbols(columns: Sequence[str]) -> list[str]:
    """Return the lowercased symbols that have a close column in a wide table."""
    labels = [
        name.lower() for name in columns if not name.lower().endswith("adj_close")
    ]
    return [
        label.removesuffix("_close") for label in labels if label.endswith("_close")
    ]


def wide_to_long(
    wide_df: DataFrame, symbols: Sequence[str], delivery_id_col: str = "frame_id"
) -> DataFrame:
    """Unpivot to one quote per row and symbol in a single pass. Measures with no source column are null.

    Columns without a symbol prefix are used only when a single symbol is requested.
    """
    requested = {
        symbol.strip().upper(): symbol.strip() for symbol in symbols if symbol.strip()
    }
    # If no symbols are requested, use a blank placeholder so the empty result still has the expected columns.
    resolved = {
        ticker: resolve_columns(
            wide_df.columns, input_symbol, allow_bare=len(requested) == 1
        )
        for ticker, input_symbol in (requested or {"": ""}).items()
    }
    dtypes = dict(wide_df.dtypes)

    def build_measure_column(measure: str, name: str | None) -> Column:
        """Select a measure, casting to string as the common type if its data type differs between symbols."""
        has_mixed_types = (
            len(
                {
                    dtypes[columns[measure]]
                    for columns in resolved.values()
                    if columns[measure]
                }
            )
            > 1
        )
        value = _quoted_col(name) if name else F.lit(None)
        return (value.cast("string") if has_mixed_types else value).alias(measure)

    quotes = [
        F.struct(
            F.lit(ticker).alias("symbol"),
            *[build_measure_column(measure, name) for measure, name in columns.items()],
        )
        for ticker, columns in resolved.items()
    ]
    long_df = wide_df.select(
        F.col(delivery_id_col).alias("delivery_id"),
        "seq",
        "ts",
        F.inline(F.array(*quotes)),
    )
    return long_df.filter(F.lit(bool(requested)))


def nested_to_long(nested_df: DataFrame) -> DataFrame:
    """Unpivot to one quote per row and struct column, using the column name as the symbol."""
    symbols = [
        field.name
        for field in nested_df.schema
        if isinstance(field.dataType, StructType)
    ]
    return wide_to_long(flatten_columns(nested_df), symbols)


def files_to_long(
    files: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Parse CSV downloads, each with its own header, into one quote per line and requested symbol.

    File bodies are chunked and repartitioned so that one very large file does not cause a straggler task. Header
    positions are resolved once per chunk. ``delivery_id`` identifies the file and ``seq`` the line.
    """
    file_lines = files.select(
        "file_id", "symbols", F.split("body", r"\r?\n|\r\z").alias("lines")
    )
    offsets = F.sequence(
        F.lit(1), F.greatest(F.size("lines") - 1, F.lit(1)), F.lit(lines_per_chunk)
    )
    chunks = (
        file_lines.withColumn("offset", F.explode(offsets))
        .withColumns(
            {
                "header": F.get("lines", 0),
                "lines": F.slice("lines", F.col("offset") + 1, lines_per_chunk),
            }
        )
        .repartition("file_id", "offset")
        .withColumn("header", F.split("header", ","))
        .withColumn(
            "places",
            F.transform(normalize_symbols(F.col("symbols")), _find_measure_positions),
        )
    )
    lines = chunks.select(
        "file_id",
        "places",
        "offset",
        F.posexplode_outer("lines").alias("index", "line"),
    ).select(
        F.col("file_id").alias("delivery_id"),
        (F.col("offset") + F.col("index")).cast("bigint").alias("seq"),
        F.split("line", ",").alias("cells"),
        "places",
    )
    return lines.select("delivery_id", "seq", "cells", F.inline_outer("places")).select(
        "delivery_id",
        "seq",
        F.get("cells", 0).alias("ts"),
        "symbol",
        *[
            F.nullif(F.try_element_at("cells", F.col(name)), F.lit("")).alias(name)
            for name in MEASURES
        ],
    )


def _find_measure_positions(symbol: Column) -> Column:
    """Return a struct of the symbol and each measure's 1-based position in ``header``, or null if it is absent."""
    positions = []
    for measure, labels in FIELD_LABELS.items():
        candidates = [
            name
            for label in labels
            for name in (F.concat(symbol, F.lit(f"_{label}")), F.lit(label))
        ]
        matches = [
            F.nullif(F.array_position("header", name), F.lit(0)) for name in candidates
        ]
        positions.append(F.coalesce(*matches).cast("int").alias(measure))
    return F.struct(symbol.alias("symbol"), *positions)


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so tickers such as BRK.B are not parsed as struct paths."""
    return F.col("`" + name.replace("`", "``") + "`")
