"""Comparison helpers: Spark results against expected results stated in DuckDB SQL."""

import math

import duckdb

PROJECT_TABLES = ["ad_records", "ad_lines", "tagged_lines", "encoded_docs", "lang_samples",
                  "lang_profiles", "term_dictionary", "stopword_lines"]


def duck(data_dir: str, tables=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits=9):
    return sorted((_norm(tuple(r), digits) for r in df.collect()), key=repr)


def sql_rows(con, sql, digits=9):
    return sorted((_norm(tuple(r), digits) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=9):
    got = rows_of(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
