import json
from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    create_df,
    create_df_with_columns,
    stopping,
)
from tradehall.purchases.checkout import SALES
from tradehall.schemas import SESSIONS, VISITS
from tradehall.sources import scratch
from tradehall.sources.database import AccountDatabase
from tradehall.sources.extract import read_files
from tradehall.sources.topic import Topic, from_kafka_records, to_kafka_records

SALE = (1, at(), 2**40, "lämp", "sale-1", 49.9900016784668, 7)
OTHER_SALE = (2, at(days=30), 5, "desk", "sale-2", 3.0, 7)


@pytest.fixture
def kafka_keys(monkeypatch) -> list[str]:
    """Stub the producer to capture record keys without connecting to Kafka."""
    keys = []
    monkeypatch.setattr(
        Topic,
        "_produce",
        lambda _, records_df: keys.extend(r.key.decode() for r in records_df.collect()),
    )
    return keys


def test_serializes_sale_as_keyed_utf8_record(spark):
    [(key, value)] = to_kafka_records(create_df(spark, SALES, [SALE])).collect()
    assert key == b"sale-1"
    assert list(json.loads(value.decode()).items()) == list(
        zip(SALES.columns[2:], SALE[2:])
    )


def test_deserializes_kafka_record_to_purchase_message(spark):
    record = (3, 17, at(hours=2).replace(tzinfo=UTC), "é".encode())
    records_df = create_df_with_columns(
        spark, "partition offset timestamp value", [record]
    )
    assert_same_rows(from_kafka_records(records_df), [(3, 17, at(hours=2), "é")])


def test_sale_is_sent_once_unless_resend_is_requested(spark, warehouse, kafka_keys):
    topic = Topic(warehouse, brokers="unused")
    topic.send(create_df(spark, SALES, [SALE]))
    topic.send(create_df(spark, SALES, [SALE, OTHER_SALE]))
    topic.send(create_df(spark, SALES, [SALE]), again=True)
    assert kafka_keys == ["sale-1", "sale-2", "sale-1"]
    assert sorted(
        json.loads(row.payload)["sell_id"] for row in topic.sent().collect()
    ) == ["sale-1", "sale-2"]


def test_retry_after_interrupted_send_delivers_at_least_once(
    spark, warehouse, kafka_keys
):
    topic = Topic(warehouse, brokers="unused")
    with stopping(), pytest.raises(Stopped):
        topic.send(create_df(spark, SALES, [SALE]))
    topic.send(create_df(spark, SALES, [SALE]))
    assert kafka_keys == ["sale-1", "sale-1"]


def test_jdbc_read_is_partitioned_by_range(spark):
    # Derby is bundled with Spark and runs embedded in its JVM here.
    url = "jdbc:derby:memory:accounts;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for table, columns in (
        ("visits", "visit_id INT, user_id INT, visit_time TIMESTAMP"),
        (
            "sessions",
            "session_token CHAR(36), user_id INT, session_start TIMESTAMP, session_end TIMESTAMP",
        ),
    ):
        connection.createStatement().execute(f"CREATE TABLE {table} ({columns})")
    visits = [(i * i, 7, at(hours=i)) for i in range(10)]
    values_sql = ", ".join(
        f"({visit_id}, {user_id}, '{visit_time}')"
        for visit_id, user_id, visit_time in visits
    )
    connection.createStatement().execute(f"INSERT INTO visits VALUES {values_sql}")
    connection.close()

    database = AccountDatabase(spark, url, connections=3)
    assert database.read(VISITS).rdd.getNumPartitions() == 3
    assert_same_rows(database.read(VISITS), visits)
    assert_same_rows(database.read(SESSIONS), [])


def test_read_files_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"visit_id": 1, "user_id": 2}')
    (tmp_path / "bad.json").write_text('{"visit_id": "one", "user_id": 2}')
    assert_same_rows(
        read_files(spark, str(tmp_path / "good.json"), VISITS, "json"), [(1, 2, None)]
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_files(spark, str(tmp_path / "bad.json"), VISITS, "json").collect()


def test_intermediate_results_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_file() and scratch_file.is_relative_to(
            spark.conf.get(scratch.CHECKPOINT_SETTING)
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_materialize_and_clean_up_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert scratch.materialize_and_clean_up(spark, compute).count() == 2
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_checkpoint_root(make_fake_session("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(make_fake_session("yarn"))
