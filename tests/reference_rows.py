"""Comparing a query's rows with those of reference SQL that DuckDB runs over the same tables."""

import math


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in ("folders", "text_files", "coo_lines", "rating_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def canon(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9) + 0.0
    if isinstance(value, list):
        return tuple(value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def same_rows(df, sql: str, tables_dir: str) -> tuple[bool, list, list]:
    got = rows_of(df)
    want = sorted((tuple(canon(x) for x in r) for r in duck(tables_dir).execute(sql).fetchall()), key=repr)
    return got == want, got, want
