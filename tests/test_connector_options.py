"""Option wiring of the JDBC and Kafka connectors, recorded instead of connecting.

No database or broker is reachable from the tests, so the readers' and
writers' ``option``/``load``/``save`` calls are captured and checked.
"""

import pytest
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader

from quarry.plans import loads
from quarry.sinks.jdbc import write_jdbc, write_jdbc_batched
from quarry.sources.jdbc import read_jdbc, read_jdbc_partitioned, read_jdbc_query


@pytest.fixture
def recorded(monkeypatch):
    calls = {"options": {}, "format": None, "action": None, "mode": None}

    def option(self, key, value):
        calls["options"][key] = str(value)
        return self

    def options(self, **kw):
        calls["options"].update({k: str(v) for k, v in kw.items()})
        return self

    def fmt(self, name):
        calls["format"] = name
        return self

    def mode(self, m):
        calls["mode"] = m
        return self

    def done(name):
        def f(self, *a, **k):
            calls["action"] = name
            return None
        return f

    for cls in (DataFrameReader, DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(cls, "option", option)
        monkeypatch.setattr(cls, "options", options)
        monkeypatch.setattr(cls, "format", fmt)
    monkeypatch.setattr(DataFrameWriter, "mode", mode)
    monkeypatch.setattr(DataFrameReader, "load", done("load"))
    monkeypatch.setattr(DataFrameWriter, "save", done("save"))
    monkeypatch.setattr(DataStreamReader, "load", done("load"))
    return calls


URL = "jdbc:postgresql://db.example/payments"  # made-up address for the test


def test_partitioned_read(spark, recorded):
    read_jdbc_partitioned(spark, URL, "transactions", "transaction_id", 1, 1_000_000, 10,
                          user="u", password="p")
    o = recorded["options"]
    assert recorded["format"] == "jdbc" and recorded["action"] == "load"
    assert (o["dbtable"], o["partitionColumn"], o["lowerBound"], o["upperBound"], o["numPartitions"]) == (
        "transactions", "transaction_id", "1", "1000000", "10")
    assert o["url"] == URL and o["user"] == "u" and o["password"] == "p"


def test_whole_table_and_query_reads(spark, recorded):
    read_jdbc(spark, URL, "transactions")
    assert recorded["options"]["dbtable"] == "transactions"
    recorded["options"].clear()
    read_jdbc_query(spark, URL, "SELECT * FROM transactions WHERE amount > 0")
    assert "dbtable" not in recorded["options"]
    assert recorded["options"]["query"].startswith("SELECT")


def test_batched_append(spark, recorded):
    df = spark.range(10)
    write_jdbc_batched(df, URL, "payments", n=4, user="u", password="p")
    o = recorded["options"]
    assert recorded["mode"] == "append" and recorded["action"] == "save"
    assert (o["dbtable"], o["batchsize"], o["isolationLevel"]) == ("payments", "5000", "READ_COMMITTED")
    recorded["options"].clear()
    write_jdbc(df, URL, "payments")
    assert recorded["options"]["dbtable"] == "payments" and recorded["mode"] == "append"


def test_topic_load_subscribes_to_all_topics(spark, recorded, monkeypatch):
    loaded = []
    monkeypatch.setattr(loads, "load_messages", lambda records, output, checkpoint: loaded.append((output, checkpoint)))
    loads.load_topics(spark, "b1:9092", ["profile-updates", "profile-updates-retry"], "out", "ckpt")
    assert recorded["options"]["subscribe"] == "profile-updates,profile-updates-retry"
    assert recorded["options"]["kafka.bootstrap.servers"] == "b1:9092" and loaded == [("out", "ckpt")]
