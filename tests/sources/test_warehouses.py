from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import count, groupby
from pathlib import Path

import pytest

from tests.awkward import CATEGORIES
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    settings,
    stopping,
)
from tradehall.schemas import LONG, SESSIONS, TEXT
from tradehall.sources import compaction
from tradehall.sources.scratch import materialize
from tradehall.sources.warehouse import (
    MissingTableError,
    UnfinishedWriteError,
    Warehouse,
)
from tradehall.table import Table, optional, required

STOCK = Table(
    "stock",
    (required("id", LONG), required("shelf", TEXT), optional("note", TEXT)),
    ("id",),
    "shelf",
)
UNPARTITIONED_STOCK = replace(STOCK, partition_by=None)

RECORDS = [(1, "a", "x"), (2, "a", None), (3, "b", "y")]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.append(STOCK, create_df(spark, STOCK, RECORDS))
    return warehouse


def test_table_lifecycle_from_create_to_drop(spark, warehouse):
    with pytest.raises(MissingTableError, match="stock"):
        warehouse.read(STOCK)
    warehouse.create(STOCK)
    assert_same_rows(warehouse.read(STOCK), [])

    warehouse.append(STOCK, create_df(spark, STOCK, RECORDS))
    warehouse.create(STOCK)
    assert_same_rows(warehouse.read(STOCK), RECORDS)

    warehouse.drop(STOCK)
    warehouse.drop(STOCK)
    assert not warehouse.exists(STOCK)
    warehouse.create(STOCK)
    assert_same_rows(warehouse.read(STOCK), [])


def test_replace_accepts_rows_derived_from_target_table(spark, warehouse):
    warehouse.replace(STOCK, create_df(spark, STOCK, RECORDS))
    warehouse.replace(STOCK, warehouse.read(STOCK).filter("id > 1"))
    assert_same_rows(warehouse.read(STOCK), RECORDS[1:])


def test_append_new_skips_existing_keys(spark, warehouse):
    warehouse.append_new(STOCK, create_df(spark, STOCK, RECORDS[:2]))
    warehouse.append_new(
        STOCK, create_df(spark, STOCK, [(2, "c", "changed"), RECORDS[2]])
    )
    assert_same_rows(warehouse.read(STOCK), RECORDS)


def test_timestamps_are_partitioned_by_week(spark, warehouse):
    sunday_row = ("s", 1, at(hours=23), None)
    monday_row = ("m", 1, at(hours=24), None)
    null_time_row = ("n", 1, None, None)
    warehouse.append(
        SESSIONS, create_df(spark, SESSIONS, [sunday_row, monday_row, null_time_row])
    )
    assert_same_rows(warehouse.read(SESSIONS, [date(2025, 3, 10)]), [monday_row])
    assert_same_rows(warehouse.read(SESSIONS), [sunday_row, monday_row, null_time_row])


def test_schema_evolution_adds_missing_optional_columns(spark):
    catalog = Warehouse(spark, "inherited")
    evolved_table = STOCK.plus(optional("origin", TEXT))
    catalog.append(STOCK, create_df(spark, STOCK, [(1, "a", "x")]))
    catalog.append(
        evolved_table, create_df(spark, evolved_table, [(2, "b", "y", "here")])
    )
    assert_same_rows(
        catalog.read(evolved_table), [(1, "a", "x", None), (2, "b", "y", "here")]
    )


def test_externally_created_table_supports_append_and_replace(spark, warehouse):
    warehouse.create(SESSIONS)
    create_df(spark, STOCK, RECORDS[:2]).write.partitionBy("shelf").saveAsTable(
        warehouse.name(STOCK)
    )
    warehouse.append(STOCK, create_df(spark, STOCK, RECORDS[2:]))
    warehouse.replace(STOCK, warehouse.read(STOCK))
    assert_same_rows(warehouse.read(STOCK, ["a", "b"]), RECORDS)


def test_failed_initial_load_leaves_no_table(spark, warehouse):
    with stopping(), pytest.raises(Stopped):
        warehouse.replace(STOCK, create_df(spark, STOCK, RECORDS))
    assert not warehouse.exists(STOCK)


def test_arbitrary_strings_map_to_distinct_partitions(spark, warehouse):
    records = [
        (row_id, shelf, None) for row_id, shelf in enumerate(sorted(set(CATEGORIES)))
    ]
    warehouse.append(STOCK, create_df(spark, STOCK, records))
    assert_same_rows(warehouse.read(STOCK), records)
    partition_files = [
        tuple(warehouse.read(STOCK, [shelf]).inputFiles()) for _, shelf, _ in records
    ]
    assert len(set(partition_files)) == len(records) and {
        len(paths) for paths in partition_files
    } == {1}


def test_upsert_does_not_rewrite_unaffected_partitions(spark, stocked):
    original_files = stocked.read(STOCK, ["b"]).inputFiles()
    stocked.upsert(STOCK, create_df(spark, STOCK, [(2, "a", "new"), (4, "c", None)]))
    assert_same_rows(
        stocked.read(STOCK),
        [(1, "a", "x"), (2, "a", "new"), (3, "b", "y"), (4, "c", None)],
    )
    assert stocked.read(STOCK, ["b"]).inputFiles() == original_files


def test_catalog_and_path_reads_return_only_current_rows(spark, stocked):
    stocked.replace(STOCK, create_df(spark, STOCK, RECORDS))
    stocked.replace_partitions(
        STOCK, ["a", "c"], create_df(spark, STOCK, [(4, "c", None)])
    )
    catalog_df = spark.newSession().table(stocked.name(STOCK))
    parquet_df = spark.read.parquet(f"{stocked.location}/stock")
    for df in (catalog_df, parquet_df):
        assert_same_rows(df.select(*STOCK.columns), [RECORDS[2], (4, "c", None)])
    stocked.drop(STOCK)
    assert list(Path(stocked.location).iterdir()) == []


@pytest.mark.parametrize("whole", [True, False], ids=["table", "partitions"])
def test_overwrite_interrupted_at_any_step_recovers_to_old_or_new_rows(
    spark, warehouse, whole
):
    new_rows, outcomes = [(4, "b", None)], []
    overwrite = (
        partial(warehouse.replace, STOCK)
        if whole
        else partial(warehouse.replace_partitions, STOCK, ["a", "b"])
    )
    for steps_before_failure in count():
        warehouse.drop(STOCK)
        warehouse.append(STOCK, create_df(spark, STOCK, RECORDS))
        with suppress(Stopped), stopping(steps_before_failure, ("_insert", "_execute")):
            overwrite(create_df(spark, STOCK, new_rows))
            break
        warehouse.require(STOCK)
        outcomes.append(sorted(collect_rows(warehouse.read(STOCK))))
    assert [rows for rows, _ in groupby(outcomes)] == [RECORDS, new_rows]


def test_partially_overwritten_table_is_unreadable_until_recovered(spark, stocked):
    with stopping(after_writes=1), pytest.raises(Stopped):
        stocked.upsert(STOCK, create_df(spark, STOCK, [(2, "a", "new")]))
    [partition_dir] = Path(stocked.location).glob("stock/*=a-*")
    stocked._drop_partitions(STOCK, [partition_dir.name.partition("=")[2]])
    with pytest.raises(UnfinishedWriteError):
        stocked.read(STOCK)
    stocked.require(STOCK)
    assert_same_rows(
        stocked.read(STOCK), [(1, "a", "x"), (2, "a", "new"), (3, "b", "y")]
    )


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, stocked):
    with pytest.raises(ValueError, match="outside"):
        stocked.replace_partitions(
            STOCK, ["a"], create_df(spark, STOCK, [(4, "b", None)])
        )
    assert_same_rows(stocked.read(STOCK), RECORDS)


def test_append_rejects_missing_required_column(spark, warehouse):
    with pytest.raises(ValueError, match="shelf"):
        warehouse.append(STOCK, spark.range(1))


@pytest.mark.parametrize(
    ("table", "files"),
    [(STOCK, 2), (UNPARTITIONED_STOCK, 1)],
    ids=["partitioned", "flat"],
)
def test_compaction_leaves_one_file_per_small_partition(spark, warehouse, table, files):
    for _ in range(3):
        warehouse.append(table, create_df(spark, table, RECORDS))
    compaction.compact(warehouse, table)
    assert len(warehouse.read(table).inputFiles()) == files
    assert_same_rows(warehouse.read(table), RECORDS * 3)


def test_compaction_splits_large_partition_into_multiple_files(
    spark, as_if_large, warehouse
):
    duplicate_rows = [(1, "a", "x")] * 50
    for _ in range(8):
        warehouse.append(STOCK, create_df(spark, STOCK, duplicate_rows))
    partition_bytes = compaction.count_files(warehouse, STOCK).first()["bytes"]
    compaction.compact(warehouse, STOCK, target_bytes=partition_bytes // 6 + 1)
    assert 1 < len(warehouse.read(STOCK).inputFiles()) <= 6
    assert_same_rows(warehouse.read(STOCK), duplicate_rows * 8)


def test_compaction_aborts_if_rows_would_be_lost(spark, stocked, monkeypatch):
    stocked.append(STOCK, create_df(spark, STOCK, RECORDS))
    original_insert = stocked._insert
    monkeypatch.setattr(
        stocked, "_insert", lambda name, df: original_insert(name, df.distinct())
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(stocked, STOCK)
    assert_same_rows(stocked.read(STOCK), RECORDS * 2)


def test_partition_larger_than_its_input_is_written_by_multiple_tasks(spark, warehouse):
    notes_df = materialize(
        spark.range(100_000).selectExpr("id", "sha2(string(id), 256) AS note")
    )
    exploded_df = notes_df.selectExpr(
        "id", "'a' AS shelf", "explode(split(note, 'f')) AS note"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        warehouse.append(STOCK, exploded_df)
    assert len(list(Path(warehouse.location).rglob("*.parquet"))) > 1
    assert warehouse.read(STOCK).count() == exploded_df.count()
