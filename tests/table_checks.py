"""Test tables, scratch space, and a DuckDB check of results."""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkprep.sources.tables import SCHEMAS

PROJECT_TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


SCRATCH = tempfile.mkdtemp(prefix="linkprep-tests-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the project's tables of ``data_dir`` registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # Spill into the test scratch folder, never into the working directory.
    con.execute(f"SET temp_directory = '{os.path.join(SCRATCH, 'duckdb')}'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(got: DataFrame, data_dir: str, sql: str, digits: int = 9) -> int:
    """The Spark result equals the SQL result as a multiset of rows, column names included.

    The Spark rows are written to Parquet and compared in DuckDB with EXCEPT
    ALL in both directions; doubles are rounded to ``digits`` places.
    """
    path = os.path.join(SCRATCH, "results", uuid.uuid4().hex)
    got.write.parquet(path)
    con = duck(data_dir)
    con.execute(f"CREATE VIEW want AS {sql}")
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got.columns == want_cols, (got.columns, want_cols)
    con.execute(f"CREATE VIEW got_raw AS SELECT * FROM read_parquet('{path}/*.parquet')")
    floats = {f.name for f in got.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cols = ", ".join(f'round("{c}", {digits}) AS "{c}"' if c in floats else f'"{c}"' for c in want_cols)
    n_got = con.execute("SELECT count(*) FROM got_raw").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute(f"SELECT {cols} FROM got_raw EXCEPT ALL SELECT {cols} FROM want LIMIT 5").fetchall()
    missing = con.execute(f"SELECT {cols} FROM want EXCEPT ALL SELECT {cols} FROM got_raw LIMIT 5").fetchall()
    assert (n_got, extra, missing) == (n_want, [], []), f"rows {n_got} vs {n_want}; extra {extra}; missing {missing}"
    return n_got


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
