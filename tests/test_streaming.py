"""Tests that streaming matches batch results regardless of arrival order, batching and restarts."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.columns import UNLABELLED_COLUMNS
from riskloom.sources.tables import DataFolder
from riskloom.streaming import payments
from tests import odd_tables


def make_csv_text(*transactions):
    records = [
        {"transaction_id": txn_id, "customer_id": "newcomer", "txn_timestamp": day}
        for txn_id, day in transactions
    ]
    lines = [
        UNLABELLED_COLUMNS,
        *([record.get(name) for name in UNLABELLED_COLUMNS] for record in records),
    ]
    return "".join(odd_tables.csv_line(line) + "\n" for line in lines)


def test_stream_uses_rocksdb_state_store_in_new_session(spark, odd_dir, tmp_path):
    stream = payments.stream_deduplicated_export(
        spark.newSession(),
        DataFolder(odd_dir).export,
        f"{tmp_path}/out",
        f"{tmp_path}/progress",
    )
    stream.result()
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
