"""Visits whatever the order and cut of the messages, and the topic sources."""

import pytest

from shopflow.sources import read_jdbc_table
from shopflow.sources.topics import kafka_messages, kafka_options
from shopflow.streaming import visits
from shopflow.streaming.common import DRAIN, run_all
from shopflow.streaming.quarantine import read_rejected
from tests.builders import T0, at, event, launch, messages


def test_late_records_join_visits_and_copies_count_once(spark, scratch):
    def run(launches, events):
        for name, rows in (("start", launches), ("event", events)):
            messages(spark, rows, f"topic_{name}").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        run_all(*visits.visit_job(spark, f"{scratch}/start", f"{scratch}/event", f"{scratch}/out", DRAIN))
        return sorted((r.mid, r.visit_start - T0, r.visit_end - T0, r.n_launches, r.n_events, r.n_uids)
                      for r in visits.read_visits(spark, f"{scratch}/out/visits").collect())

    far = 2**63 - 1 - T0
    launches = [launch(0), launch(5401, uid="u2"), "not json", launch(0, mid="m2", uid=None), {"mid": "m2", "ts": 2**63 - 1}]
    events = [event(1800, "u1")]
    others = [("m2", 0, 0, 1, 0, 0), ("m2", far, far, 1, 0, 0)]
    assert run(launches, events) == [("m1", 0, 1_800_000, 1, 1, 1), ("m1", 5_401_000, 5_401_000, 1, 0, 1), *others]
    # The first rows come again; a late one closes the pause.
    assert run(launches, [*events, event(3601, "u1")]) == [("m1", 0, 1_800_000, 1, 1, 1), ("m1", 3_601_000, 5_401_000, 1, 1, 2), *others]
    assert run(launches, [*events, event(3601, "u1"), event(3600, "u3")]) == [("m1", 0, 5_401_000, 2, 3, 3), *others]
    assert [r.reason for r in read_rejected(spark, f"{scratch}/out/rejected/launches").collect()] == ["not_object"]


def test_kafka_records_become_messages(spark):
    records = spark.createDataFrame([(None, bytearray(b"{}"), "t", 3, 42, at(1), 0)],
                                    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    row = kafka_messages(records).first()
    assert (row.kafka_offset, row.kafka_partition, row.topic, row.msg_key, row.value) == (42, 3, "t", None, "{}")
    options = kafka_options("kafka://a:9092,b:9092/topic_start")
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == ("a:9092,b:9092", "topic_start")
    with pytest.raises(ValueError):
        kafka_options("kafka://a:9092")


class Database:
    """Stands in for a session whose table has the given ids; keeps the options of each read."""

    def __init__(self, ids):
        self.ids, self.reads, self.read = ids, [], self

    def jdbc(self, url, table, **options):
        self.reads.append((table, options))
        return self.ids.selectExpr("min(id)", "max(id)") if "lowest" in table else self.ids


def test_database_read_gives_tasks_equal_shares(spark):
    # Nearly all ids crowd at the end of their range.
    ids = spark.range(7, 1007, 10).union(spark.range(10**12, 10**12 + 9900)).selectExpr("id").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    full, empty = Database(ids), Database(ids.where("false"))
    read_jdbc_table(full, "jdbc:x", "orders", "id", num_partitions=4)
    table, options = full.reads[-1]
    counts = [ids.where(condition).count() for condition in options["predicates"]]
    assert table == "orders" and len(counts) == 4 and sum(counts) == 10_001 and max(counts) < 2_800
    read_jdbc_table(empty, "jdbc:x", "orders", "id")
    assert empty.reads[1:] == [("orders", dict(properties={}))]
