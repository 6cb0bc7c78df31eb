"""Helpers shared by the tests: DuckDB views over the raw tables and row comparison."""

from __future__ import annotations

import contextlib
import decimal
import io

import duckdb

RAW_TABLES = ["song_catalog", "listen_log", "event_csv", "arrival_records", "city_demographics", "port_label_lines"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded and decimals as floats."""
    out = []
    for r in rows:
        out.append(
            tuple(
                round(x, 6) if isinstance(x, float) else float(x) if isinstance(x, decimal.Decimal) else x
                for x in r
            )
        )
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, con, sql: str) -> None:
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
