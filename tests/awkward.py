"""A small market dataset dense with edge cases. All tickers, prices and corrupted values are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta

from quotemill.schemas import MEASURES, PRICE_MEASURES
from tests.support import NESTED_SYMBOLS, WIDE_MEASURES

SYMBOLS = ("AAA", "BRK.B", "^IDX", "ÖL-A", "FLAT", "ONE", "VOID", "aaa", " AAA", "")
SYMBOL_VARIANTS = (
    "AAA",
    " aaa\t",
    "\u00a0AAA\u2003",
    "brk.b\n",
    "^IDX",
    "öl-a",
    "FLAT",
    "NEW",
    "OFF",
    "",
    " ",
    None,
)
INVALID_NUMBERS = (None, "", ".", "NaN", "nan", "inf", "-Infinity", "1e999")
INVALID_NUMBERS += ("1,204.50", "12d", "1f", "0x1p3", "1_0", "\u0661\u0662")
EDGE_CASE_NUMBERS = (
    "0",
    "-0.0",
    "-3.5",
    " 12.5 ",
    "\u00a07\t",
    "+.5",
    "5.",
    "1.25e1",
    "1E2",
    "240.0",
    "0.5",
)
EDGE_CASE_VOLUMES = (
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "9007199254740993.0",
    "1e18",
)
INVALID_DATES = (
    None,
    "",
    "Date",
    "2025-02-30",
    "0000-01-01",
    "2025-9-1",
    " 2025-09-01",
    "20250901",
    "2025-13-04",
)
TIME_SUFFIXES = ("", " 00:00:00+09:00", "T23:30:00-05:00", "T00:00:00Z", "junk")
# Includes the dates on either side of both boundaries of the pinned run's lookback window.
QUOTE_DATES = (
    date(2024, 9, 30),
    date(2024, 10, 1),
    *(date(2025, 10, 2) - timedelta(days=n) for n in range(45)),
)
EDGE_CASE_FLOATS = (None, math.nan, math.inf, -math.inf, 0.0, -4.0)
SYMBOL_LISTS = (
    None,
    "",
    "[]",
    " , ,",
    '["AAA","aaa"," BRK.B\\n",null,7,true,["FLAT"],{"a":"ONE","a":1},"","AAA"]',
    '["\\u00d6L-A", "^IDX", "A\\"B", "C\\\\", "D,E", "#", "end"]',
    ' \n["FLAT", "ONE", "VOID", "UNKNOWN"] ',
    "aaa, flat ,,öl-a,AAA",
    "['AAA', 'FLAT']",
    '["AAA", "FLAT"',
    '["AAA", "FLA',
    '["AAA",]',
    '["AAA"] x',
    '["AAA"]]',
    '["AAA"],["end"]',
    '["AAA", NaN]',
    '"AAA"',
    '{"a": ["AAA"]}',
    "null",
    "ONE",
)
DAY_COUNTS = (
    "1",
    " +30 ",
    "007",
    "99999",
    "0",
    "-3",
    "",
    "365.0",
    "123456",
    "7\t",
    "ten",
)


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    prices = _generate_prices(rng)
    return {
        "quote_feed": _generate_feed(rng),
        "quote_files": _files(rng),
        "quotes_wide": _generate_wide_quotes(rng),
        "quotes_nested": _generate_nested_quotes(rng),
        "stock_prices": prices,
        "stock_snapshot": _generate_history(rng, prices),
        "forecasts": _generate_forecasts(rng),
        "model_output": _generate_model_output(rng),
        "watchlist": [
            {"symbol": s}
            for s in (*SYMBOL_VARIANTS, "one", "VOID", "GONE", "UNKNOWN")
            if s != "OFF"
        ],
        "run_settings": _settings(rng),
    }


def _maybe_replace(rng, value, replacements, probability=0.2):
    return rng.choice(replacements) if rng.random() < probability else value


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_date_string(rng):
    return _maybe_replace(
        rng, f"{rng.choice(QUOTE_DATES)}{rng.choice(TIME_SUFFIXES)}", INVALID_DATES, 0.1
    )


def _random_measure_string(rng, measure, adjusted=True):
    if measure == "adj_close" and not adjusted:
        return _maybe_replace(rng, rng.choice((None, "NaN")), ("9.5", "", "N/A"), 0.03)
    if measure == "volume":
        return _maybe_replace(
            rng,
            rng.choice(("100", "200")),
            INVALID_NUMBERS + EDGE_CASE_NUMBERS + EDGE_CASE_VOLUMES,
            0.4,
        )
    return _maybe_replace(
        rng,
        rng.choice(("10", "10.0", "10.25", "11.5", "12.75")),
        INVALID_NUMBERS + EDGE_CASE_NUMBERS,
        0.3,
    )


def _generate_feed(rng):
    rows = []
    # In New York, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = (
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
        datetime(2025, 9, 30, 23, 59, 59),
    )
    for delivery_id in (-(2**63), -1, 0, 1, 2, 3, 2**53, 2**53 + 1, 2**63 - 1):
        fetched_at, adjusted = rng.choice(timestamps), rng.random() < 0.5
        for seq in (-(2**63), *range(-3, 130), 2**63 - 1):
            metadata = {
                "delivery_id": delivery_id,
                "seq": seq,
                "fetched_at": _maybe_replace(rng, fetched_at, timestamps, 0.05),
            }
            measures = {
                name: _random_measure_string(rng, name, adjusted) for name in MEASURES
            }
            rows.append(
                {
                    **metadata,
                    "symbol": rng.choice(SYMBOL_VARIANTS),
                    "ts": _random_date_string(rng),
                    **measures,
                }
            )
    return _with_duplicates(rng, rows)


def _files(rng):
    measure_by_label = {
        "Open": "open",
        "High": "high",
        "Low": "low",
        "Close": "close",
        "Volume": "volume",
    }
    measure_by_label |= {
        "Adj Close": "adj_close",
        "Adj_Close": "adj_close",
        "close": "close",
    }
    columns = [
        (prefix + label, name)
        for prefix in ("", "AAA_", "BRK.B_", "ÖL-A_")
        for label, name in measure_by_label.items()
    ]
    bodies = [
        None,
        "",
        "Date,Close",
        "Too many requests",
        "Date,Close\n\n2025-09-01\n2025-09-02,1,2,3\r",
    ]
    for _ in range(25):
        header, adjusted = (
            rng.choices(columns, k=rng.randint(3, 30)),
            rng.random() < 0.5,
        )
        lines = [["Date", *(label for label, _ in header)]]
        for _ in range(rng.randint(1, 25)):
            cells = [
                _random_date_string(rng),
                *(_random_measure_string(rng, name, adjusted) for _, name in header),
            ]
            lines.append(
                [cell or "" for cell in _maybe_replace(rng, cells, [cells[:3]], 0.1)]
            )
        bodies.append(rng.choice(("\n", "\r\n")).join(",".join(line) for line in lines))
    requested_symbols = [
        _maybe_replace(rng, rng.choices(SYMBOL_VARIANTS, k=5), (None, []), 0.1)
        for _ in bodies
    ]
    return [
        {
            "file_id": file_id,
            "fetched_at": datetime(2025, 9, 30),
            "symbols": symbols,
            "body": body,
        }
        for file_id, (symbols, body) in enumerate(zip(requested_symbols, bodies))
    ]


def _generate_wide_quotes(rng):
    rows = []
    for frame_id in range(6):
        for seq in range(25):
            measures = {
                f"{symbol}_{name}": _random_measure_string(
                    rng, name, adjusted=frame_id % 2 == 0
                )
                for symbol, names in WIDE_MEASURES.items()
                for name in names
            }
            rows.append(
                {
                    "frame_id": frame_id,
                    "seq": seq,
                    "ts": _random_date_string(rng),
                    **measures,
                }
            )
    return _with_duplicates(rng, rows)


def _generate_nested_quotes(rng):
    def random_bar(adjusted):
        prices = {
            name: _maybe_replace(rng, rng.randint(40, 50) / 4, EDGE_CASE_FLOATS)
            for name in PRICE_MEASURES
        }
        volume = _maybe_replace(
            rng, 100.0, (*EDGE_CASE_FLOATS, 0.5, 2.0**63, -(2.0**63), 1e30), 0.5
        )
        return {
            **prices,
            "volume": volume,
            **({} if adjusted else {"adj_close": rng.choice(EDGE_CASE_FLOATS[:4])}),
        }

    rows = []
    for frame_id in range(6):
        for seq in range(25):
            ts = _maybe_replace(
                rng,
                datetime.combine(
                    rng.choice(QUOTE_DATES), rng.choice((time(0), time(23, 30)))
                ),
                [None],
            )
            bars = {
                symbol: _maybe_replace(rng, random_bar(frame_id % 2 == 0), [None], 0.1)
                for symbol in NESTED_SYMBOLS
            }
            rows.append({"frame_id": frame_id, "seq": seq, "ts": ts, **bars})
    return _with_duplicates(rng, rows)


def _generate_prices(rng):
    calendar = [date(2024, 6, 20) + timedelta(days=n) for n in range(475)]
    rows = []
    for symbol, n_bars in zip(SYMBOLS, (300, 220, 120, 60, 90, 1, 5, 15, 14, 2)):
        price = 10.0
        for trade_date in sorted(
            rng.sample(calendar[-60:] if n_bars < 15 else calendar, n_bars)
        ):
            price = (
                price
                if symbol == "FLAT"
                else round(price + rng.choice((-0.5, -0.1, 0, 0.1, 0.25, 0.5)), 2)
            )
            measures = {
                name: _maybe_replace(
                    rng, price + rng.choice((-1, 0, 1)), EDGE_CASE_FLOATS, 0.1
                )
                for name in PRICE_MEASURES
            }
            close_overrides = {
                "FLAT": 0.1,
                "ONE": 5.0,
                "VOID": rng.choice(EDGE_CASE_FLOATS[:4]),
            }
            measures["close"] = close_overrides.get(
                symbol,
                _maybe_replace(rng, price, (*EDGE_CASE_FLOATS, price * 10), 0.08),
            )
            measures["volume"] = _maybe_replace(rng, 100, (None, 0, -5, 200, 2**40))
            load_ts = _maybe_replace(rng, datetime(2025, 3, 9, 2, 30), [None])
            rows.append(
                {
                    "symbol": symbol,
                    "trade_date": trade_date,
                    **measures,
                    "load_ts": load_ts,
                }
            )
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    return datetime(2025, 6, 1) + timedelta(
        days=rng.choice((0, 15, 30, 45, 61, 75, 92, 100, 110))
    )


def _generate_history(rng, prices):
    deleted_bars = [
        {**row, "symbol": "GONE"} for row in prices if row["symbol"] == "ÖL-A"
    ]
    rows = []
    for bar in prices + deleted_bars:
        version_starts = sorted(
            {_random_timestamp(rng) for _ in range(rng.choice((0, 1, 1, 1, 2, 3, 6)))}
        )
        for valid_from, next_from in zip(version_starts, [*version_starts[1:], None]):
            measures = {
                name: _maybe_replace(rng, bar[name], (*EDGE_CASE_FLOATS, 11.0), 0.1)
                for name in PRICE_MEASURES
            }
            measures["volume"] = _maybe_replace(rng, bar["volume"], (None, 1), 0.1)
            validity = {
                "valid_from": valid_from,
                "valid_to": _maybe_replace(
                    rng, next_from, (None, _random_timestamp(rng)), 0.4
                ),
            }
            keys = {
                "row_key": f"{bar['symbol']}-{bar['trade_date']}",
                "version_id": str(len(rows)),
            }
            rows.append({**bar, **measures, **validity, **keys})
    return _with_duplicates(rng, rows)


def _generate_forecasts(rng):
    rows = []
    for symbol in (*SYMBOLS, "GONE", "NEW"):
        for model_name in rng.sample(
            ("auto_ml", "linear_trend", "Zeta", "éta"), rng.randint(1, 3)
        ):
            for offset in rng.sample(range(-40, 15), 45):
                predicted = (
                    0.1
                    if symbol == "FLAT"
                    else _maybe_replace(
                        rng, rng.randint(30, 60) / 4, EDGE_CASE_FLOATS[1:], 0.1
                    )
                )
                metadata = {
                    "model_name": model_name,
                    "trained_at": _random_timestamp(rng),
                    "horizon_d": 14,
                }
                ts = date(2025, 10, 1) + timedelta(days=offset)
                rows.append(
                    {
                        "symbol": symbol,
                        "ts": ts,
                        "predicted_close": predicted,
                        **metadata,
                    }
                )
    return rows


def _generate_model_output(rng):
    series_names = (
        '"AAA"',
        "AAA",
        '"aaa"',
        '""AAA""',
        '"AAA',
        '"',
        '""',
        '"A\nB"',
        ' "AAA"',
    )
    rows = [
        {
            "run_id": run_id,
            "trained_at": _maybe_replace(
                rng, datetime(2025, 9, 26), [datetime(2025, 9, 27)]
            ),
            "horizon_d": rng.choice((7, 14)),
            "series": rng.choice(series_names),
            "ts": datetime(2025, 9, rng.randint(20, 30), rng.choice((0, 23))),
            "forecast": _maybe_replace(rng, 10.0, EDGE_CASE_FLOATS[1:], 0.5),
        }
        for run_id in range(7)
        for _ in range(60)
    ]
    invalid_rows = [
        {**rows[60 * run_id], name: None}
        for run_id, name in ((2, "series"), (4, "ts"), (6, "forecast"))
    ]
    return _with_duplicates(rng, rows + invalid_rows)


def _settings(rng):
    cases = [(symbols, None, None) for symbols in SYMBOL_LISTS]
    cases += [
        ("AAA,FLAT,ONE,^idx", days, rng.choice((None, "3"))) for days in DAY_COUNTS
    ]
    cases += [("AAA", "90", days) for days in DAY_COUNTS if days != "99999"]
    return [
        {
            "setting_id": setting_id,
            "stock_symbols": symbols,
            "lookback_days": lookback,
            "forecast_horizon_days": horizon,
        }
        for setting_id, (symbols, lookback, horizon) in enumerate(cases)
    ]
