"""Test helpers for building small DataFrames and comparing results."""

import random
from pathlib import Path

import duckdb
import pytest

from wayfold.schema import INTEGER_EDGE_SCHEMA
from wayfold.sources.literals import create_literal_df as table


def edge_table(spark, rows, schema=INTEGER_EDGE_SCHEMA):
    return table(spark, rows, schema)


def vertex_table(spark, vertices):
    return table(spark, [(vertex,) for vertex in vertices], "vertex bigint")


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def collect_rows(df):
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns))


def assert_rows_equal(df, expected):
    """Assert that ``df`` has the expected rows, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def run_duckdb_query(data_dir, statement):
    """Run SQL in DuckDB over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def random_edges(seed, n_vertices, n_edges, lengths=range(0, 6)):
    """A multigraph with sparse ids on both sides of 0, loops, parallel edges and many ties."""
    rng = random.Random(seed)
    ids = rng.sample(range(-(2**40), 2**40), n_vertices)
    return [
        (rng.choice(ids), rng.choice(ids), rng.choice(lengths)) for _ in range(n_edges)
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
