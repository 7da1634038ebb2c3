"""Tests for warehouse tables, their write operations, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sectorscope import scratch
from sectorscope.operators.frames import create_literal_df
from sectorscope.operators.keys import KeyViolation
from sectorscope.warehouse import TableSpec, Warehouse, changes
from tests.support.compare import assert_frame_equal
from tests.support.stops import SimulatedCrash, stop_at_write

COLUMNS = {"code": "string", "year": "int", "amount": "int"}
UNPARTITIONED_SPEC = TableSpec("plain", COLUMNS, key=("code",))
PARTITIONED_SPEC = TableSpec(
    "by_year", COLUMNS, key=("code",), partition="year", sort=("code",)
)
INITIAL_ROWS = [("a", 2021, 1), ("b", 2022, 2), ("c", None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, COLUMNS)


@pytest.fixture(
    params=[UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def table(request, warehouse, rows):
    seeded_table = warehouse.table(request.param)
    seeded_table.append(rows(*INITIAL_ROWS))
    return seeded_table


def list_parquet_files(table):
    return set(Path(table.folder).rglob("*.parquet"))


def test_new_table_is_empty_with_declared_schema(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(UNPARTITIONED_SPEC)
    assert warehouse.table(UNPARTITIONED_SPEC).read().dtypes == list(COLUMNS.items())
    assert warehouse.read(UNPARTITIONED_SPEC).isEmpty()


def test_reopening_table_preserves_rows(spark, warehouse, table):
    assert_frame_equal(
        Warehouse(spark, warehouse.root).table(table.spec).read(), INITIAL_ROWS
    )


def test_labelled_append_is_idempotent(table, rows):
    for label in ("run2", "run2", "", ""):
        table.append(rows(("d", 2021, 4)), label)
    assert_frame_equal(table.read(), INITIAL_ROWS + [("d", 2021, 4)] * 3)


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("amount > 2"))
    assert_frame_equal(table.read(), INITIAL_ROWS[2:])
    assert_frame_equal(snapshot_df, INITIAL_ROWS)


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    amount = F.when(F.col("id") == 7, F.raise_error("stop")).otherwise(1)
    failing_df = spark.range(0, 8, numPartitions=8).select(
        F.col("id").alias("code"), F.lit(2021).alias("year"), amount.alias("amount")
    )
    with pytest.raises(Exception, match="stop"):
        getattr(table, write)(failing_df)
    assert_frame_equal(table.read(), INITIAL_ROWS)


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, rows):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(rows(*INITIAL_ROWS))
    (unaffected_folder,) = (
        folder for folder in table.current_folders() if folder.endswith("2021")
    )
    table.replace_partitions(rows(("x", None, 9)), [2022, None])
    table.append(rows(("y", 2022, 8)))
    assert_frame_equal(table.read(), [("a", 2021, 1), ("x", None, 9), ("y", 2022, 8)])
    assert unaffected_folder in table.current_folders()


def test_deleting_obsolete_files_preserves_current_rows(table, rows):
    changes.upsert(table, rows(("a", 2021, 9)))
    with stop_at_write(table.spec.name, "append"), pytest.raises(SimulatedCrash):
        table.append(rows(("lost", 2021, 0)))
    obsolete_folders = [
        Path(folder.removeprefix("file:")) for folder in table.obsolete_folders()
    ]
    assert len(obsolete_folders) == 2
    for file in list_parquet_files(table):
        if file.parent in obsolete_folders:
            file.unlink()
    assert_frame_equal(table.read(), [("a", 2021, 9), *INITIAL_ROWS[1:]])


def test_drop_deletes_only_files_written_by_current_run(
    spark, warehouse, table, rows, monkeypatch
):
    previous_run_files = list_parquet_files(table)
    monkeypatch.setattr("sectorscope.warehouse.table._made", {})
    reopened_warehouse = Warehouse(spark, warehouse.root)
    reopened_warehouse.table(table.spec).append(rows(("d", 2021, 4)), "run2")
    for _ in range(2):
        reopened_warehouse.drop(table.spec)
    assert not warehouse.has(table.spec)
    assert list_parquet_files(table) == previous_run_files
    assert reopened_warehouse.table(table.spec).read().isEmpty()
    assert not reopened_warehouse.table(table.spec).has_batch("run2")


def test_insert_if_absent_does_not_update_existing_rows(table, rows):
    changes.insert_if_absent(table, rows(("a", 2030, 99), ("d", 2021, 4)))
    assert_frame_equal(table.read(), [*INITIAL_ROWS, ("d", 2021, 4)])


@pytest.mark.parametrize("bad_row", [(None, 2021, 5), ("d", 2022, 5)])
def test_insert_if_absent_rejects_null_or_duplicate_keys_before_writing(
    table, rows, bad_row
):
    stored_files = list_parquet_files(table)
    with pytest.raises(KeyViolation):
        changes.insert_if_absent(table, rows(("d", 2021, 4), bad_row))
    assert list_parquet_files(table) == stored_files


def test_upsert_can_move_row_to_another_partition(table, rows):
    for _ in range(2):
        changes.upsert(table, rows(("a", 2023, 10), (None, 2023, 11)))
        assert_frame_equal(
            table.read(), [("a", 2023, 10), (None, 2023, 11), *INITIAL_ROWS[1:]]
        )


def test_delete_matching_can_empty_a_partition(table, rows):
    changes.delete_matching(table, rows(*INITIAL_ROWS[1:]).select("year"))
    assert_frame_equal(table.read(), INITIAL_ROWS[:1])


def test_scratch_cleanup_removes_only_copies_created_in_scope(spark, rows):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = scratch.materialize(rows(*INITIAL_ROWS))
    with scratch.tidying_up(spark):
        with scratch.temporary_copy(outer_df, spark) as temp_df:
            inner_df = scratch.materialize(temp_df)
        assert [exists(temp_df), exists(inner_df)] == [False, True]
    assert [exists(outer_df), exists(inner_df)] == [True, False]


def fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_folder(
            fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.shared_folder(fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(fake_session("yarn", {}))
