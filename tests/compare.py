"""Order-insensitive comparison of a Spark result with a DuckDB result.

The Spark result is written to Parquet and compared inside DuckDB with
``EXCEPT ALL`` in both directions, so duplicates count and no rows pass
through Python.  Doubles are compared to six decimals and decimals at
scale 2.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T


def _norm(name: str, dtype) -> str:
    q = f'"{name}"'
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"round(CAST({q} AS DOUBLE), 6) AS {q}"
    if isinstance(dtype, T.DecimalType):
        return f"CAST({q} AS DECIMAL(38,2)) AS {q}"
    if isinstance(dtype, T.TimestampType):
        return f"CAST({q} AS TIMESTAMP) AS {q}"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return f"CAST({q} AS BIGINT) AS {q}"
    return q


def assert_same(df, con, sql: str) -> int:
    out = tempfile.mkdtemp(prefix="cmp-")
    df.write.mode("overwrite").parquet(out)
    cols = ", ".join(_norm(f.name, f.dataType) for f in df.schema.fields)
    got = f"SELECT {cols} FROM read_parquet('{out}/*.parquet')"
    want = f"SELECT {cols} FROM ({sql})"
    n_got = con.sql(f"SELECT count(*) FROM ({got})").fetchall()[0][0]
    n_want = con.sql(f"SELECT count(*) FROM ({want})").fetchall()[0][0]
    extra = con.sql(f"({got}) EXCEPT ALL ({want}) LIMIT 5").fetchall()
    missing = con.sql(f"({want}) EXCEPT ALL ({got}) LIMIT 5").fetchall()
    if extra or missing or n_got != n_want:
        raise AssertionError(f"rows differ: {n_got} vs {n_want}; unexpected {extra}; "
                             f"missing {missing}")
    return n_got
