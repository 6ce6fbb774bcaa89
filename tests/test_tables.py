"""Stored tables are read with their declared schemas, as batches and as streams."""

import os

from brook.tables import SCHEMAS, read_stream_table, read_table, stream_path, table_path
from tests.conftest import data_root


def test_declared_schemas(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for name, schema in SCHEMAS.items():
        df = read_table(spark, folder, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_single_file_streams_through_a_glob(spark):
    assert stream_path("/data/x/txn_lines.parquet") == "/data/x/{txn_lines.parquet}"
    assert stream_path("/data/landing/") == "/data/landing/"
    folder = os.path.join(data_root(), "sf0.001")
    stream = read_stream_table(spark, table_path(folder, "counter_feed"), "counter_feed")
    assert stream.isStreaming and stream.columns == [f.name for f in SCHEMAS["counter_feed"].fields]
