"""Tests for streaming jobs with incremental input, out-of-order arrival and mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sectorscope.ingest.feeds import TAX_FEED
from sectorscope.ingest.staging import quarantine_spec, skipped_files_spec
from sectorscope.jobs import JOBS
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.plans import streams
from sectorscope.plans.common import load_annual_reports
from sectorscope.sources.inputs import stream_input
from sectorscope.streaming import logs, tax
from sectorscope.streaming.files import read_ingested_rows
from sectorscope.warehouse.layout import STG_TAX
from tests.support.compare import (
    assert_frame_equal,
    assert_matches_reference_sql,
    to_tuples,
)
from tests.support.files import TAX_HEADER, day
from tests.support.hostile_files import make_malformed_tax_files
from tests.support.inputs import (
    add_rows,
    generate_edge_case_tables,
    read_rows,
    write_inputs,
)
from tests.support.plain_loader import load_files
from tests.support.stops import stop_at_write


@pytest.mark.parametrize(
    ("name", "streamed", "stop"),
    [
        (
            "stream_annual_tax_turnover",
            ["tax_quarters"],
            ("annual_tax_totals_log", "append"),
        ),
        (
            "stream_current_companies",
            ["tax_quarters"],
            ("current_companies_log", "append"),
        ),
        (
            "stream_completed_tax_years",
            ["tax_quarters"],
            ("completed_tax_years_log", "append"),
        ),
        ("stream_load_monitor", ["tax_quarters"], ("tax_load_windows_log", "append")),
        (
            "stream_fact_join",
            ["revenue_lines", "annual_reports"],
            ("fact_revenue", "append"),
        ),
        (
            "stream_fact_join",
            ["revenue_lines", "annual_reports"],
            ("seen_reports", "append"),
        ),
        ("stream_sector_leaders", ["revenue_lines"], ("sector_leaders", "partitions")),
    ],
)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, tmp_path, warehouse, name, streamed, stop
):
    tables = generate_edge_case_tables()
    data_dir = write_inputs(
        tmp_path,
        **{table: rows for table, rows in tables.items() if table not in streamed},
    )

    def run_increment(part):
        for table in streamed:
            add_rows(data_dir, table, tables[table][part::3])
        return JOBS[name](spark, data_dir, warehouse_dir=warehouse.root)

    run_increment(0)
    with stop_at_write(*stop), pytest.raises(
        StreamingQueryException, match="stopped while writing"
    ):
        run_increment(1)
    assert_matches_reference_sql(run_increment(2), name, data_dir)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, warehouse_dir=warehouse.root), name, data_dir
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path, warehouse):
    rows = generate_edge_case_tables()["tax_quarters"]
    data_dir = write_inputs(tmp_path)
    for part in range(3):
        add_rows(data_dir, "tax_quarters", rows[part::3])
    tax.track_annual_totals(
        warehouse, stream_input(spark, data_dir, "tax_quarters", max_batch_bytes=1)
    )
    assert (
        len(
            {
                year_dir.parent
                for year_dir in tmp_path.glob(
                    "warehouse/annual_tax_totals_log/batch=*/tax_year=*"
                )
            }
        )
        == 3
    )
    assert_matches_reference_sql(
        cast_decimals_to_double(logs.read_current_rows(warehouse, tax.ANNUAL_TOTALS)),
        "stream_annual_tax_turnover",
        data_dir,
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_uses_latest_download_per_file_name_regardless_of_arrival_order(
    spark, tmp_path, warehouse, newest_first
):
    rows = make_malformed_tax_files()
    data_dir = write_inputs(tmp_path)
    first_batch = [row for row in rows if (row[2] >= day(5)) == newest_first]
    add_rows(data_dir, "tax_files", first_batch)
    streams.stream_tax_file_loads(spark, data_dir, warehouse_dir=warehouse.root)
    add_rows(data_dir, "tax_files", [row for row in rows if row not in first_batch])
    with stop_at_write("tax_quarantine", "append"), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_tax_file_loads(spark, data_dir, warehouse_dir=warehouse.root)
    streams.stream_tax_file_loads(spark, data_dir, warehouse_dir=warehouse.root)

    files = load_files(rows, "tax")
    expected_staged_rows = [
        (file.file_id, file.name, *row) for file in files for row in file.rows
    ]
    assert_frame_equal(
        read_ingested_rows(warehouse, TAX_FEED, STG_TAX), expected_staged_rows
    )
    quarantined_df = read_ingested_rows(warehouse, TAX_FEED, quarantine_spec(TAX_FEED))
    assert_frame_equal(
        quarantined_df.select("file_id", "record_no", "column_name", "raw_value"),
        [(file.file_id, *fault) for file in files for fault in file.faults],
    )
    assert_frame_equal(
        read_ingested_rows(warehouse, TAX_FEED, skipped_files_spec(TAX_FEED)).select(
            "file_id", "status"
        ),
        [
            (file.file_id, file.status)
            for file in files
            if file.status not in ("loaded", "superseded")
        ],
    )


def test_downward_revenue_correction_changes_sector_leader(spark, tmp_path, warehouse):
    reports = [(code, code, 2023, None, day(0)) for code in "ab"]
    lines = [("a", "62011", 100, None, day(1)), ("b", "62011", 50, None, day(1))]
    data_dir = write_inputs(tmp_path, annual_reports=reports, revenue_lines=lines)

    def run_sector_leaders():
        return streams.stream_sector_leaders(
            spark, data_dir, warehouse_dir=warehouse.root, k=1
        )

    assert_frame_equal(run_sector_leaders(), [("62011", 2023, 1, "a", 100.0)])
    add_rows(
        data_dir,
        "revenue_lines",
        [("a", "62011", 10, None, day(2)), ("a", "62011", 999, None, day(0))],
    )
    assert_frame_equal(run_sector_leaders(), [("62011", 2023, 1, "b", 50.0)])


ONE_TAX_ROW = ("tax_quarters", ("made up", "Uus OÜ", 5, "Harju", 2023, "i", day(900)))
SINGLE_ROW_BATCH_JOBS = [
    "stream_annual_tax_turnover",
    "stream_current_companies",
    "stream_completed_tax_years",
]
SINGLE_ROW_BATCH_JOBS += [
    "stream_tax_file_loads",
    "stream_fact_join",
    "stream_sector_leaders",
]


def make_extra_row(name, tables):
    """Return a synthetic (table, row) for the job: a replacement file, a line of an existing report, or a new company."""
    if name == "stream_tax_file_loads":
        file_name = next(
            file.name for file in load_files(tables["tax_files"], "tax") if file.rows
        )
        return "tax_files", (
            -1,
            file_name,
            day(900),
            f"{TAX_HEADER}\n1;Uus OÜ;Harju;5".encode(),
        )
    if name in ("stream_fact_join", "stream_sector_leaders"):
        report_id = next(row[0] for row in tables["annual_reports"] if all(row))
        return "revenue_lines", (report_id, "99999", 5, None, day(900))
    return ONE_TAX_ROW


@pytest.mark.parametrize("name", SINGLE_ROW_BATCH_JOBS)
def test_single_row_batch_does_not_reprocess_history(
    spark, sample_dir, tmp_path, warehouse, name
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.root).rglob("*.parquet")
        )

    table_names = ("tax_quarters", "tax_files", "revenue_lines", "annual_reports")
    tables = {table: read_rows(sample_dir, table) for table in table_names}
    data_dir = write_inputs(tmp_path / "inputs", **tables)
    JOBS[name](spark, data_dir, warehouse_dir=warehouse.root)
    initial_count = count_stored_rows()

    table, row = make_extra_row(name, tables)
    bucket_key = (
        ["report_id"]
        if name == "stream_fact_join"
        else ["activity_code", "report_year"]
    )
    report_df = load_annual_reports(spark, data_dir).where(
        F.col("report_id") == str(row[0])
    )
    affected_buckets = to_tuples(
        report_df.withColumn("activity_code", F.lit("99999")).select(
            logs.hash_bucket(*bucket_key)
        )
    )
    # Corrupt the partitions the new row doesn't affect so that any attempt to read them fails.
    for file in Path(warehouse.root).glob("*/batch=*/bucket=*/*.parquet"):
        if (int(file.parent.name.removeprefix("bucket=")),) not in affected_buckets:
            file.write_bytes(b"PAR1" + bytes(16) + file.read_bytes()[20:])
    add_rows(data_dir, table, [row])
    JOBS[name](spark, data_dir, warehouse_dir=warehouse.root)
    assert count_stored_rows() - initial_count <= (
        initial_count / logs.NUM_BUCKETS if name == "stream_sector_leaders" else 3
    )


@pytest.mark.parametrize(
    ("name", "table", "log"),
    [
        ("stream_current_companies", "tax_quarters", "current_companies_log"),
        ("stream_fact_join", "revenue_lines", "seen_lines"),
        ("stream_sector_leaders", "revenue_lines", "line_versions"),
    ],
)
def test_compaction_preserves_results_even_when_interrupted(
    spark, tmp_path, warehouse, monkeypatch, name, table, log
):
    monkeypatch.setattr(logs, "COMPACT_EVERY", 2)
    tables = generate_edge_case_tables()
    data_dir = write_inputs(tmp_path, **tables | {table: tables[table][::3]})
    JOBS[name](spark, data_dir, warehouse_dir=warehouse.root)
    add_rows(data_dir, table, tables[table][1::3])
    with stop_at_write(log, "replace"), pytest.raises(
        StreamingQueryException, match="stopped while writing"
    ):
        JOBS[name](spark, data_dir, warehouse_dir=warehouse.root)
    add_rows(data_dir, table, tables[table][2::3])
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, warehouse_dir=warehouse.root), name, data_dir
    )
