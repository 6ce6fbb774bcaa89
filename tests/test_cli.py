"""The command-line jobs take their paths as arguments and write their outputs."""

import os

from brook.cli import main
from brook.tables import table_path
from tests.conftest import data_root


def _dir():
    return os.path.join(data_root(), "sf0.001")


def test_batch_jobs_write_outputs(spark, scratch):
    main(["running-avg", table_path(_dir(), "profit_feed"), f"{scratch}/avg"])
    assert spark.read.parquet(f"{scratch}/avg").columns == ["seq", "month", "avg_profit"]
    main(["join", table_path(_dir(), "person_names"), table_path(_dir(), "person_places"), f"{scratch}/join",
          "--strategy", "shuffle_hash_right"])
    assert spark.read.text(f"{scratch}/join").count() > 0
    main(["select-route", table_path(_dir(), "counter_feed"), f"{scratch}/routes"])
    assert sorted(f for f in os.listdir(f"{scratch}/routes") if f.startswith("route=")) == ["route=even", "route=odd"]
    main(["prefix-line-count", table_path(_dir(), "message_log"), f"{scratch}/prefix"])
    assert all(r.value.startswith("N") for r in spark.read.text(f"{scratch}/prefix").collect())
    main(["ingest-transactions", table_path(_dir(), "txn_lines"), f"{scratch}/valid", f"{scratch}/quarantine"])
    valid = spark.read.parquet(f"{scratch}/valid").count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    lines = spark.read.parquet(table_path(_dir(), "txn_lines")).select("seq").distinct().count()
    assert valid + quarantined == lines


def test_stream_jobs_resume_from_checkpoint(spark, scratch):
    src = table_path(_dir(), "counter_feed")
    main(["count-batch-sum-stream", src, f"{scratch}/ck", f"{scratch}/out"])
    first = spark.read.parquet(f"{scratch}/out").count()
    main(["count-batch-sum-stream", src, f"{scratch}/ck", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == first > 0
