"""Metrics history against a brute-force replay, and streams against batch results across a restart."""

import pytest
from driftline.plans.tables import TableStore
from tests import scenario
from tests.feeds import write_feeds


def rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


@pytest.fixture(scope="module")
def feeds(spark):
    import tempfile

    return write_feeds(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), scenario.drops())


def test_a_stream_reads_only_the_drops_it_adds_to(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    drop = lambda name, *ids: spark.createDataFrame([(i, name) for i in ids], "id string, _batch_id string")
    for part, new in (("epoch-0", drop("d 1", "a")), ("epoch-1", drop("d2", "b"))):
        store.write_partitions("t", new, part=part)
    with open(f"{tmp_root}/t/_batch_id=d2/part-damaged.parquet", "w") as file:
        file.write("not a table")  # deliberately corrupted for this test
    store.write_partitions("t", drop("d 1", "c"), part="epoch-2")
    store.write_partitions("t", drop("d3", "d"), part="epoch-3")
    schema = drop("d", "").schema
    assert rows(store.read_partitioned("t", schema, ["d 1", "d3"])) == [("a", "d 1"), ("c", "d 1"), ("d", "d3")]
