"""Connected groups of a graph: the right groups, without a task for every shuffle partition."""

from pathlib import Path

import pytest

from marketlens.llm.components import LEAST_TASKS, connected_groups


@pytest.fixture()
def many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_few_links_are_written_by_few_tasks(spark, many_partitions):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    found = {(r.node, r.group) for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 120)}
    written = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    last = max(written, key=lambda folder: int(folder.name.split("-")[1]))
    assert len(list(last.glob("part-*"))) <= LEAST_TASKS
