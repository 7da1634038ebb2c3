"""Test the CSV and ZIP ingestion jobs against a reference loader, using sample and malformed downloads."""

import collections
import hashlib
import io
import itertools
import zipfile
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sectorscope.ingest import lake, records, staging, strict
from sectorscope.ingest.feeds import REGISTER_FEED, TAX, TAX_FEED
from sectorscope.plans import ingestion, modelling, streams
from sectorscope.sources.inputs import read_input
from sectorscope.warehouse.layout import STG_TAX
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.files import TAX_HEADER, make_downloads_df, lines
from tests.support.hostile_files import (
    make_malformed_archives,
    make_malformed_tax_files,
)
from tests.support.inputs import generate_edge_case_tables, read_rows, write_inputs
from tests.support.plain_loader import (
    REQUIRED_COLUMNS,
    dataset_of,
    get_latest_file_ids,
    load_files,
    parse_csv,
)


@pytest.fixture(scope="module", params=["sample", "hostile"])
def given(request, sample_dir, tmp_path_factory):
    data_dir = sample_dir
    if request.param == "hostile":
        files = {
            "tax_files": make_malformed_tax_files(),
            "register_archives": make_malformed_archives(),
        }
        data_dir = write_inputs(
            tmp_path_factory.mktemp("hostile"), **files, **generate_edge_case_tables()
        )
    raw = {
        "tax": read_rows(data_dir, "tax_files"),
        "register": read_rows(data_dir, "register_archives"),
    }
    return SimpleNamespace(
        folder=data_dir,
        raw=raw,
        **{source: load_files(rows, source) for source, rows in raw.items()}
    )


def decimals_to_floats(row):
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def total(amounts):
    non_null_amounts = [amount for amount in amounts if amount is not None]
    return sum(non_null_amounts) if non_null_amounts else None


def get_dataset_rows(files, dataset):
    return [row for file in files if file.dataset == dataset for row in file.rows]


def skipped(files):
    return [
        (file.file_id, file.name, file.dataset, file.status)
        for file in files
        if file.status != "loaded"
    ]


def test_tax_ingestion_matches_reference_and_is_idempotent(spark, given, warehouse):
    expected = [
        decimals_to_floats((file.file_id, *row))
        for file in given.tax
        for row in file.rows
    ]
    for _ in range(2):
        assert_frame_equal(
            ingestion.ingest_tax_files(
                spark, given.folder, warehouse_dir=warehouse.root
            ),
            expected,
        )
        assert_frame_equal(
            warehouse.read(staging.skipped_files_spec(TAX_FEED)), skipped(given.tax)
        )


def test_register_ingestion_matches_reference_and_is_idempotent(
    spark, given, warehouse
):
    def pad_to_union_schema(dataset, row):
        return (
            (*row, None, None, None)
            if dataset == "revenue"
            else (row[0], None, None, None, *row[1:])
        )

    expected = [
        decimals_to_floats(
            (file.dataset, file.file_id, *pad_to_union_schema(file.dataset, row))
        )
        for file in given.register
        for row in file.rows
    ]
    for _ in range(2):
        assert_frame_equal(
            ingestion.ingest_register_archives(
                spark, given.folder, warehouse_dir=warehouse.root
            ),
            expected,
        )
        assert_frame_equal(
            warehouse.read(staging.skipped_files_spec(REGISTER_FEED)),
            skipped(given.register),
        )


def test_tax_audit(spark, given):
    def count_records(file):
        encoding_error_count = sum(
            "\N{REPLACEMENT CHARACTER}" in "".join(record) for record in file.records
        )
        return (
            (len(file.records), encoding_error_count)
            if file.status == "loaded"
            else (None, None)
        )

    expected = [
        (file.file_id, file.name, file.status, *count_records(file))
        for file in given.tax
    ]
    assert_frame_equal(ingestion.tax_file_audit(spark, given.folder), expected)


def test_register_audit(spark, given):
    expected = [
        (
            file.file_id,
            file.name,
            file.dataset,
            file.status,
            len(file.records) if file.status == "loaded" else None,
        )
        for file in given.register
    ]
    assert_frame_equal(ingestion.register_archive_audit(spark, given.folder), expected)


def test_quarantine(spark, given):
    expected = [
        (file.dataset, file.file_id, *error)
        for file in given.tax + given.register
        for error in file.faults
    ]
    assert_frame_equal(ingestion.quarantined_values(spark, given.folder), expected)


def test_tax_header_drift(spark, given):
    fetch_dates_by_header = collections.defaultdict(list)
    for _, _, fetched_at, content in given.raw["tax"]:
        fetch_dates_by_header["|".join(next(iter(parse_csv(content)[0]), []))].append(
            fetched_at.date()
        )
    expected = [
        (
            header,
            len(fetch_dates),
            min(fetch_dates),
            max(fetch_dates),
            ",".join(
                name
                for name in REQUIRED_COLUMNS["tax"]
                if name not in header.split("|")
            ),
        )
        for header, fetch_dates in fetch_dates_by_header.items()
    ]
    assert_frame_equal(ingestion.tax_header_drift(spark, given.folder), expected)


def test_tax_file_revisions(spark, given):
    def sum_turnover_by_company(file):
        return {
            code: total(row[2] for row in file.rows if row[0] == code)
            for code, *_ in file.rows
        }

    versions = collections.defaultdict(list)
    for download in sorted(given.raw["tax"], key=lambda row: (row[2], row[0])):
        versions[download[1]] += [
            file for file in load_files([download], "tax") if file.status == "loaded"
        ]
    expected = []
    for previous, file in itertools.chain.from_iterable(
        map(itertools.pairwise, versions.values())
    ):
        old, new = sum_turnover_by_company(previous), sum_turnover_by_company(file)
        counts = (
            len(new.keys() - old),
            len(old.keys() - new),
            sum(old[code] != new[code] for code in old.keys() & new),
        )
        turnover_delta = (total(new.values()) or 0) - (total(old.values()) or 0)
        expected.append(
            (file.name, file.file_id, previous.file_id, *counts, float(turnover_delta))
        )
    assert expected
    assert_frame_equal(ingestion.tax_file_revisions(spark, given.folder), expected)


def test_streaming_tax_ingestion(spark, given):
    expected = [
        decimals_to_floats(
            (
                file.name,
                file.file_id,
                *file.rows[0][4:],
                len(file.rows),
                total(row[2] for row in file.rows),
            )
        )
        for file in given.tax
        if file.rows
    ]
    assert_frame_equal(streams.stream_tax_file_loads(spark, given.folder), expected)


def test_quarterly_run_matches_reference_and_is_idempotent(spark, given, warehouse):
    turnover, reports, markets = (collections.defaultdict(list) for _ in range(3))
    for code, _, amount, _, year, _ in get_dataset_rows(given.tax, "tax"):
        if code is not None:
            turnover[code, year].append(amount)
    tax_registry_codes = {code for code, _ in turnover}
    for report_id, *header in set(get_dataset_rows(given.register, "reports")):
        if report_id is not None:
            reports[report_id].append(header)
    for report_id, activity, revenue in {
        row[:3] for row in get_dataset_rows(given.register, "revenue")
    }:
        for code, year, _ in reports[report_id]:
            markets[activity, year].append((revenue, total(turnover[code, year]), code))
    expected = []
    for market, facts in markets.items():
        revenues, tax_turnovers, codes = zip(*facts)
        expected.append(
            decimals_to_floats(
                (
                    *market,
                    len(facts),
                    total(revenues),
                    total(tax_turnovers),
                    len(tax_registry_codes.intersection(codes)),
                )
            )
        )
    for _ in range(2):
        assert_frame_equal(
            modelling.quarterly_run(spark, given.folder, warehouse_dir=warehouse.root),
            expected,
        )


def test_strict_loads(spark, given):
    counts_by_table = {}
    for table, dataset in {
        "stg_tax": "tax",
        "stg_revenue": "revenue",
        "stg_report": "reports",
    }.items():
        files = [file for file in given.tax + given.register if file.dataset == dataset]
        valid_count = len(get_dataset_rows(files, dataset))
        counts_by_table[table] = (
            sum(len(file.records) for file in files),
            valid_count,
            valid_count,
        )
    for table, (source, column_index) in {
        "dim_company": ("tax_quarters", 0),
        "dim_activity": ("revenue_lines", 1),
    }.items():
        codes = [row[column_index] for row in read_rows(given.folder, source)]
        counts_by_table[table] = (
            len(codes),
            len(codes) - codes.count(None),
            len(set(codes) - {None}),
        )
    expected = []
    for table, (input_count, valid_count, stored_count) in counts_by_table.items():
        rejected_attempts = (
            [(table, 1, input_count, input_count - valid_count, False, 0)]
            if valid_count < input_count
            else []
        )
        expected += [
            *rejected_attempts,
            (table, len(rejected_attempts) + 1, valid_count, 0, True, stored_count),
        ]
    assert_frame_equal(ingestion.strict_loads(spark, given.folder), expected)


def test_rejected_load_reports_cause_and_writes_no_rows(spark, warehouse):
    downloads_df = make_downloads_df(
        spark,
        {
            "tasutud_maksud_2023_i.csv": lines(
                TAX_HEADER, "1;Alfa;Ranna;5", "2;Beeta;Ranna;abc"
            )
        },
    )
    load = strict.build_strict_staging_load(
        warehouse,
        records.validate_records(records.read_downloads(downloads_df, TAX_FEED)),
        TAX,
    )
    with pytest.raises(
        strict.LoadRejectedError,
        match="Kaive 'abc' in record 2 of tasutud_maksud_2023_i.csv",
    ):
        load.run()
    assert warehouse.read(STG_TAX).isEmpty()


def test_raw_file_landing_matches_reference_and_is_idempotent(spark, given, warehouse):
    expected = [
        (
            source,
            name,
            file_id,
            len(content),
            hashlib.sha256(content).hexdigest(),
            dataset_of(name, source),
        )
        for source, rows in given.raw.items()
        for file_id, name, _, content in rows
        if file_id in get_latest_file_ids(rows)
    ]
    content_row_counts = set()
    for _ in range(2):
        assert_frame_equal(
            ingestion.land_raw_files(spark, given.folder, warehouse_dir=warehouse.root),
            expected,
        )
        content_row_counts.add(warehouse.read(lake.LAKE_CONTENTS).count())
    assert len(content_row_counts) == 1


def test_staging_from_lake_handles_out_of_order_files(spark, given, warehouse):
    downloads_df = read_input(spark, given.folder, "tax_files").withColumn(
        "source_name", F.lit("tax")
    )
    is_recent = F.col("fetched_at") >= "2024-10-01"
    for batch_filter in (is_recent, ~is_recent):
        lake.land_downloads(warehouse, downloads_df.where(batch_filter))
    staging.stage_files(
        warehouse, records.read_downloads(lake.read_lake(warehouse, TAX_FEED), TAX_FEED)
    )
    assert_frame_equal(
        warehouse.read(STG_TAX),
        [(file.file_id, file.name, *row) for file in given.tax for row in file.rows],
    )


def test_archive_member_extraction(spark, given, warehouse):
    members, unreadable_ids = {}, set()
    for file_id, name, _, content in given.raw["register"]:
        if file_id in get_latest_file_ids(given.raw["register"]) and dataset_of(
            name, "register"
        ):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                entries = [
                    (entry.filename, archive.read(entry))
                    for entry in archive.infolist()
                ]
            except zipfile.BadZipFile:
                entries = []
            members |= {
                (file_id, member_no): entry
                for member_no, entry in enumerate(entries, 1)
                if entry[0][-1] != "/"
            }
            unreadable_ids |= set() if entries else {file_id}

    members_df = ingestion.extract_archive_members(
        spark, given.folder, warehouse_dir=warehouse.root
    )
    assert_frame_equal(
        members_df,
        [
            (*key, name, len(data), hashlib.sha256(data).hexdigest())
            for key, (name, data) in members.items()
        ],
    )
    assert_frame_equal(
        warehouse.read(lake.MEMBER_CONTENTS),
        [(*key, 1, data) for key, (_, data) in members.items()],
    )
    assert {
        row[0] for row in to_tuples(warehouse.read(lake.UNREADABLE_ARCHIVES))
    } == unreadable_ids
