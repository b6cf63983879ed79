"""Helpers to build small tables and streams, and to compare results."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millpond.sources.tables import SCHEMAS, stream_table, table_path


def make_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, name, rows):
    """Create a DataFrame from tuples using the named log table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_log(data_dir, **rows_by_table):
    """Write all log tables to a directory and return its path. Tables are empty unless rows are given."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            table_path(data_dir, name),
        )
    return str(data_dir)


def to_multiset(result, *columns):
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in result.select(*columns or result.columns).collect()
    )


class FileStreamSource:
    """A log table that tests append files to, exposed as the streaming DataFrame `stream`."""

    def __init__(self, spark, data_dir, name):
        self._name = name
        self._path = Path(table_path(data_dir, name))
        self._path.mkdir(parents=True)
        self.stream = stream_table(spark, str(data_dir), name)

    def add(self, rows):
        file_name = f"{len(list(self._path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self._name, rows), self._path / f"_{file_name}")
        return (self._path / f"_{file_name}").rename(self._path / file_name)


def delete_last_commit(checkpoint_dir):
    """Delete a checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order. Floats use a tolerance; other types must be equal."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatch_index = next(
                (index for index, (left, right) in enumerate(pairs) if left != right),
                None,
            )
            assert (
                mismatch_index is None
            ), f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"


def get_parquet_file_sizes(directory):
    """Return the size in bytes of each Parquet file in a directory tree, keyed by path."""
    return {path: path.stat().st_size for path in Path(directory).rglob("*.parquet")}
