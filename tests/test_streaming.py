"""Streams give the batch answer whatever the batch boundaries, stops and restarts."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from marketlens.sources import store
from marketlens.sources.world import load_world_tables


def split_table(src, dest, table, parts):
    """Write the rows of `table` in their stored order as `parts` consecutive files."""
    data = pq.read_table(f"{src}/{table}.parquet")
    size = -(-data.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        name = f"{dest}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), name)
        names.append(name)
    return names


def test_log_keeps_changes_and_is_folded(spark, scratch, monkeypatch):
    """A batch that is written twice and one that changes nothing leave the table right."""
    monkeypatch.setattr(store, "CHANGES_KEPT", 3)
    schema, best = "key bigint, value bigint", lambda rows: rows.groupBy("key").agg(F.max("value").alias("value"))
    expected = {}
    for i in (0, 1, 1, 2, 3, 4, 5, 6):
        changes = [(k, i * 10 + k) for k in range(i, i + 2)] if i != 4 else []
        store.append_log(spark.createDataFrame(changes, schema), scratch, schema, best)
        expected |= {k: max(v, expected.get(k, 0)) for k, v in changes}
        assert dict(map(tuple, best(store.read_log(spark, scratch, schema)).collect())) == expected
    whole = [name for name in os.listdir(scratch) if name.endswith("-whole")]
    assert len(whole) == 2 and len(os.listdir(scratch)) == 10
    assert store.read_log(spark, f"{scratch}/none", schema).count() == 0
