"""Test star schema loads and crash recovery on files small enough to check by hand. All companies are fictional."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sectorscope.analytics import coefficients, markets, sectors
from sectorscope.functions.periods import is_before
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.operators.keys import KeyViolation
from sectorscope.plans import competition, ingestion, modelling, turnover
from sectorscope.sources.inputs import read_delivery
from sectorscope.star import corrections, fact_table, quarterly, refresh
from sectorscope.star.dimensions import COMPANY, load_dimension
from sectorscope.star.facts import turnover_facts, turnover_facts_with_duplicates
from sectorscope.star.views import read_star
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import (
    FACT_REVENUE,
    FACT_TURNOVER,
    STAGING_TABLES,
    STG_TAX,
)
from tests.support.compare import (
    assert_frame_equal,
    assert_matches_reference_sql,
    to_tuples,
)
from tests.support.files import (
    REPORT_HEADER,
    REVENUE_HEADER,
    TAX_HEADER,
    make_zip_archive,
    day,
    make_download_rows,
    lines,
)
from tests.support.inputs import add_rows, write_inputs
from tests.support.stops import SimulatedCrash, stop_at_write

REVENUE = lines(
    REVENUE_HEADER,
    "1;62011;600;jah",
    "1;63111;400;ei",
    "2;62011;1500;jah",
    "2;63111;500;ei",
    "2;63111;500;ei",
    "3;62011;900;jah",
    "4;62011;5000;jah",
    "5;01111;0;jah",
    "99;47911;7;jah",
)
REPORTS = lines(
    REPORT_HEADER,
    "1;10000001;2022;31.12.2022",
    "2;10000001;2023;31.12.2023",
    "3;10000002;2023;01.06.2023",
    "4;10000003;2023;31.12.2023",
    "5;10000004;2023;31.12.2023",
    "6;10000002;2022;31.12.2022",
)
ARCHIVES = {
    "sample_EMTAK.zip": make_zip_archive(("revenue.csv", REVENUE)),
    "sample_yldandmed.zip": make_zip_archive(("report.csv", REPORTS)),
}
TAX_FILES = {
    "tasutud_maksud_2022_iv_kvartal.csv": lines(
        TAX_HEADER, "10000001;Alfa OÜ;Harju;1 100,00"
    ),
    "tasutud_maksud_2023_i_kvartal.csv": lines(
        TAX_HEADER,
        "10000001;Alfa OÜ;Harju;1 000,50",
        "10000002;Beeta AS;Tartu;990,00",
        "10000004;Delta OÜ;Võru;10,00",
    ),
    "tasutud_maksud_2023_ii_kvartal.csv": lines(
        "Kaive;Registrikood;Nimi;Maakond",
        "1 199,50;10000001;Alfa Grupp OÜ;Harju",
        ";10000002;Beeta AS;Tartu",
    ),
    "tasutud_maksud_2023_iii_kvartal.csv": lines(
        "Registrikood;Nimi;Maakond", "10000005;Epsilon OÜ;Pärnu"
    ),
}
LATE_QUARTER = {
    "tasutud_maksud_2023_iv_kvartal.csv": lines(
        TAX_HEADER, "10000001;Alfa Uus OÜ;Harju;300,00"
    )
}
ALL_STAGING_TABLES = (*STAGING_TABLES, *refresh.STAGED_CHANGES)
EXPECTED_TREND = [
    ("01111", 2023, 0),
    ("62011", 2022, 600),
    ("62011", 2023, 7400),
    ("63111", 2022, 400),
    ("63111", 2023, 500),
]
EXPECTED_COMPANIES = [
    ("10000001", 1, "Alfa Grupp OÜ", "Harju"),
    ("10000002", 1, "Beeta AS", "Tartu"),
    ("10000004", 1, "Delta OÜ", "Võru"),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        tax_files=make_download_rows(TAX_FILES),
        register_archives=make_download_rows(ARCHIVES),
    )


@pytest.fixture
def run(spark, data_dir, warehouse):
    def run_once(mode="append"):
        modelling.quarterly_run(
            spark, data_dir, warehouse_dir=warehouse.root, mode=mode
        )
        return read_star(warehouse)

    return run_once


def test_star_schema_and_business_queries_match_expected_results(run, warehouse):
    companies_df, activities_df, facts_df = run()
    assert_frame_equal(companies_df, EXPECTED_COMPANIES)
    assert_frame_equal(
        activities_df,
        [(code, code[:4], 1) for code in ("01111", "47911", "62011", "63111")],
    )
    assert sorted(row.id for row in facts_df.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert facts_df.where("report_id = '3'").first().period_end == date(2023, 6, 1)
    assert facts_df.where("report_id = '4'").first().tax_turnover is None
    assert_frame_equal(warehouse.read(refresh.COMPLETED_RUNS), [(1, 3, 4, 7, 0, 0)])

    assert to_tuples(sectors.compute_revenue_trend(facts_df)) == EXPECTED_TREND
    top_df = markets.get_top_facts(facts_df, companies_df, 2023, 10).select(
        "registry_code", "revenue"
    )
    assert to_tuples(top_df) == [
        ("10000001", 1500),
        ("10000002", 900),
        ("10000001", 500),
        ("10000004", 0),
    ]
    assert to_tuples(
        coefficients.compute_per_fact_coefficients(facts_df, companies_df, [2022, 2023])
    ) == [
        ("Alfa Grupp OÜ", "10000001", 2.2),
        ("Beeta AS", "10000002", 1.1),
        ("Delta OÜ", "10000004", None),
    ]
    assert coefficients.compute_per_fact_coefficients(
        facts_df, companies_df, [2022, 2023], "10000003"
    ).isEmpty()


def test_quarterly_run_drops_staging_and_is_idempotent(run, warehouse):
    first_run_rows = [to_tuples(df) for df in run()]
    assert not any(warehouse.has(spec) for spec in ALL_STAGING_TABLES)
    assert not list(Path(warehouse.root).glob("stg_*/**/*.parquet"))
    for df, rows in zip(run(), first_run_rows):
        assert_frame_equal(df, rows)


@pytest.mark.parametrize(
    ("mode", "fact_count", "software_2023"), [("append", 9, 8900), ("rebuild", 7, 7400)]
)
def test_late_arriving_quarter_in_append_and_rebuild_modes(
    run, data_dir, mode, fact_count, software_2023
):
    run()
    add_rows(data_dir, "tax_files", make_download_rows(TAX_FILES | LATE_QUARTER)[-1:])
    star = run(mode)
    assert star.fact_turnover.count() == fact_count
    assert ("62011", 2023, software_2023) in to_tuples(
        sectors.compute_revenue_trend(star.fact_turnover)
    )
    assert_frame_equal(star.dim_company, EXPECTED_COMPANIES)


@pytest.mark.parametrize(
    ("table", "action"),
    [
        ("stg_tax", "replace"),
        ("stg_new_facts", "replace"),
        ("dim_company", "append"),
        ("fact_turnover", "append"),
        ("completed_runs", "append"),
        ("stg_new_companies", "drop"),
        ("stg_revenue", "drop"),
    ],
)
def test_rerun_after_crash_matches_uninterrupted_run(run, warehouse, table, action):
    with stop_at_write(table, action), pytest.raises(SimulatedCrash):
        run()
    star = run()
    assert sorted(row.id for row in star.fact_turnover.collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert (
        to_tuples(sectors.compute_revenue_trend(star.fact_turnover)) == EXPECTED_TREND
    )
    assert_frame_equal(star.dim_company, EXPECTED_COMPANIES)
    assert not any(warehouse.has(spec) for spec in ALL_STAGING_TABLES)


def test_interrupted_rebuild_resumes_in_rebuild_mode(spark, awkward_dir, warehouse):
    full_delivery = read_delivery(spark, awkward_dir)
    refresh.refresh_star(warehouse, full_delivery.where(is_before("2024-01-01")))
    refresh.stage_changes(warehouse, full_delivery, "rebuild")
    refresh.resume_refresh(Warehouse(spark, warehouse.root))
    assert_matches_reference_sql(
        cast_decimals_to_double(warehouse.read(FACT_TURNOVER)),
        "rebuild_star_schema",
        awkward_dir,
    )


def test_key_violation_in_one_table_blocks_publishing_all_tables(
    spark, awkward_dir, warehouse
):
    staged_run = refresh.stage_changes(warehouse, read_delivery(spark, awkward_dir))
    staging_table = warehouse.table(refresh.NEW_ACTIVITIES)
    staging_table.append(staging_table.read())
    with pytest.raises(KeyViolation, match="activity_code"):
        refresh.publish_changes(warehouse, staged_run)
    assert all(df.isEmpty() for df in read_star(warehouse))


def test_modelling_requires_all_staging_tables_to_be_loaded(spark, data_dir, warehouse):
    ingestion.ingest_register_archives(spark, data_dir, warehouse_dir=warehouse.root)
    warehouse.table(STG_TAX)
    with pytest.raises(quarterly.StagingIncomplete, match="stg_tax"):
        quarterly.model_staged_files(warehouse)
    assert not warehouse.has(FACT_TURNOVER)

    ingestion.ingest_tax_files(spark, data_dir, warehouse_dir=warehouse.root)
    assert quarterly.model_staged_files(warehouse) == 1
    assert (
        to_tuples(sectors.compute_revenue_trend(warehouse.read(FACT_TURNOVER)))
        == EXPECTED_TREND
    )


@pytest.mark.parametrize(
    "job", [modelling.append_fact_rows, modelling.refresh_star_schema]
)
def test_fact_ids_are_consecutive_from_one_in_run_order(
    spark, like_a_cluster, awkward_dir, job
):
    ids = [row.id for row in job(spark, awkward_dir).orderBy("run_no", "id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_null_key_rows_are_quarantined_and_counted(spark, awkward_dir, warehouse):
    tax_df = read_delivery(spark, awkward_dir).tax
    null_key_rows = to_tuples(tax_df.where("registry_code IS NULL").drop("loaded_at"))
    for _ in range(2):
        assert load_dimension(warehouse, COMPANY, tax_df, run_no=1) == len(
            null_key_rows
        )
    assert_frame_equal(warehouse.read(COMPANY.set_aside).drop("run_no"), null_key_rows)


def test_deduplication_keeps_lowest_ids_after_crash_and_rerun(
    spark, awkward_dir, warehouse
):
    delivery = read_delivery(spark, awkward_dir)
    for run_no in (1, 2):
        fact_table.append_facts(
            warehouse, turnover_facts_with_duplicates(delivery), run_no
        )
    stored_rows = sorted(to_tuples(warehouse.read(FACT_TURNOVER)))
    duplicate_groups = {}
    for row in stored_rows:
        duplicate_groups.setdefault(row[2:], []).append(row)

    with stop_at_write("fact_turnover", "partitions"), pytest.raises(SimulatedCrash):
        fact_table.delete_duplicates(warehouse)
    assert_frame_equal(warehouse.read(FACT_TURNOVER), stored_rows)
    for _ in range(2):
        fact_table.delete_duplicates(warehouse)
        expected = [
            (*first_row, len(duplicates), duplicates[0][0])
            for first_row, *duplicates in duplicate_groups.values()
        ]
        assert_frame_equal(fact_table.facts_with_duplicate_counts(warehouse), expected)

    fact_table.append_facts(warehouse, turnover_facts(delivery), run_no=3)
    assert (
        min(
            row.id
            for row in warehouse.read(FACT_TURNOVER).where("run_no = 3").collect()
        )
        == len(stored_rows) + 1
    )


def test_facts_are_clustered_by_company_within_year_partitions(
    spark, like_a_cluster, sample_dir, warehouse
):
    fact_table.append_facts(
        warehouse, turnover_facts(read_delivery(spark, sample_dir)), run_no=1
    )
    facts_df = (
        warehouse.read(FACT_TURNOVER)
        .dropna(subset=["report_year"])
        .withColumn("file", F.input_file_name())
    )
    file_ranges_df = (
        facts_df.groupBy("report_year", "file")
        .agg(F.min("registry_code"), F.max("registry_code"))
        .drop("file")
    )
    range_bounds = [
        (year, code)
        for year, *codes in sorted(to_tuples(file_ranges_df.dropna()))
        for code in codes
    ]
    assert len(range_bounds) > 2 * 5
    assert range_bounds == sorted(range_bounds)


def test_unaffected_year_partitions_are_not_rewritten(spark, awkward_dir, warehouse):
    full_delivery = read_delivery(spark, awkward_dir)
    is_before_cutoff = is_before("2025-01-01")
    fact_table.append_facts(
        warehouse, turnover_facts(full_delivery.where(is_before_cutoff)), run_no=1
    )
    initial_folders = set(warehouse.table(FACT_TURNOVER).current_folders())
    assert set(
        fact_table.rebuild_affected_years(
            warehouse, full_delivery, full_delivery.where(~is_before_cutoff), 2
        )
    ) == {2019, 2022, None}
    unchanged_folders = initial_folders.intersection(
        warehouse.table(FACT_TURNOVER).current_folders()
    )
    assert {folder[-4:] for folder in unchanged_folders} == {"2017", "2021", "2023"}


def test_merging_delivery_is_idempotent(spark, awkward_dir, warehouse):
    late_delivery = read_delivery(spark, awkward_dir).where(~is_before("2024-01-01"))
    fact_rows = to_tuples(
        modelling.upsert_facts(spark, awkward_dir, warehouse_dir=warehouse.root)
    )
    declaration_rows = to_tuples(
        modelling.upsert_tax_declarations(
            spark, awkward_dir, warehouse_dir=warehouse.root
        )
    )
    corrections.merge_facts(warehouse, late_delivery, delivery_no=2)
    corrections.merge_declarations(warehouse, late_delivery.tax, delivery_no=2)
    for spec, rows in (
        (corrections.CURRENT_FACTS, fact_rows),
        (corrections.DECLARATIONS, declaration_rows),
    ):
        assert_frame_equal(
            cast_decimals_to_double(
                corrections.read_with_change_kind(warehouse, spec, delivery_no=2)
            ),
            rows,
        )


def test_deleting_superseded_reports_is_idempotent(spark, awkward_dir, warehouse):
    modelling.delete_superseded_reports(
        spark, awkward_dir, warehouse_dir=warehouse.root
    )
    remaining_rows = to_tuples(warehouse.read(FACT_REVENUE))
    corrections.delete_superseded(
        warehouse.table(FACT_REVENUE), read_delivery(spark, awkward_dir).reports
    )
    assert_frame_equal(warehouse.read(FACT_REVENUE), remaining_rows)


def test_sector_trend_is_sorted_with_nulls_last(spark, awkward_dir):
    sort_keys = [
        row[:2] for row in to_tuples(competition.sector_trend(spark, awkward_dir))
    ]
    assert sort_keys == sorted(
        sort_keys, key=lambda key: [(value is None, value) for value in key]
    )


def test_conversion_coefficient_filters_by_registry_code(spark, awkward_dir):
    expected = to_tuples(
        turnover.conversion_coefficient(spark, awkward_dir).where(
            "registry_code = '007'"
        )
    )
    assert len(expected) == 1
    assert_frame_equal(
        turnover.conversion_coefficient(spark, awkward_dir, registry_code="007"),
        expected,
    )


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    assert modelling.company_lookup_sql(
        spark, awkward_dir, registry_code="x' OR '1' = '1"
    ).isEmpty()


@pytest.mark.parametrize(
    ("register_files", "flags"),
    [
        (ARCHIVES, []),
        ({"a_EMTAK.csv": REVENUE, "a_yldandmed.csv": REPORTS}, ["--unzipped"]),
    ],
    ids=["zipped", "unzipped"],
)
def test_cli_loads_folder_and_runs_sql_query(
    spark, command, tmp_path, register_files, flags
):
    downloads_dir, warehouse_dir, output_dir = (
        tmp_path / name for name in ("downloads", "star", "answer")
    )
    downloads_dir.mkdir()
    for name, content in (TAX_FILES | register_files).items():
        (downloads_dir / name).write_bytes(content)
    command("load", downloads_dir, warehouse_dir, *flags)
    query = """SELECT activity_code, report_year, sum(revenue) AS total
                  FROM fact_turnover WHERE report_year = ? GROUP BY ALL"""
    command(
        "sql", warehouse_dir, query, "--parameters", "[2023]", "--output", output_dir
    )
    assert sorted(to_tuples(spark.read.parquet(str(output_dir)))) == [
        row for row in EXPECTED_TREND if row[1] == 2023
    ]


def test_warehouse_coefficients_reflect_late_and_replaced_files(
    spark, tmp_path, warehouse
):
    replacement_files = {
        "tasutud_maksud_2022_iv_kvartal.csv": lines("<html>503</html>")
    }
    tax_downloads = [
        (file_id, name, day(0), content)
        for file_id, name, _, content in make_download_rows(TAX_FILES)
    ]
    tax_downloads += [
        (file_id + 9, name, day(9), content)
        for file_id, name, _, content in make_download_rows(
            LATE_QUARTER | replacement_files
        )
    ]
    data_dir = write_inputs(
        tmp_path / "inputs",
        tax_files=tax_downloads,
        register_archives=make_download_rows(ARCHIVES),
    )
    expected = [
        ("10000001", 2, 3000.0, 2500.0, 2500 / 3000),
        ("10000002", 1, 900.0, 990.0, 1.1),
    ]
    expected += [("10000004", 1, 0.0, 10.0, None)]
    assert_frame_equal(
        turnover.warehouse_coefficients(spark, data_dir, warehouse_dir=warehouse.root),
        expected,
    )
    assert not any(warehouse.has(spec) for spec in ALL_STAGING_TABLES)
    modelling.quarterly_run(spark, data_dir, warehouse_dir=warehouse.root)
    assert_frame_equal(turnover.coefficient_table(spark, warehouse.root), expected)


def test_previews_remain_readable_after_staging_is_dropped(spark, data_dir, warehouse):
    previews_df = modelling.load_previews(spark, data_dir, warehouse_dir=warehouse.root)
    assert not any(warehouse.has(spec) for spec in ALL_STAGING_TABLES)
    sizes_df = previews_df.groupBy("table_name", "stored_rows").agg(
        F.max("preview_no"), F.max("column_no")
    )
    expected = [("stg_revenue", 9, 5, 4), ("stg_report", 6, 5, 4), ("stg_tax", 6, 5, 6)]
    assert_frame_equal(
        sizes_df, [*expected, ("dim_company", 3, 3, 3), ("dim_activity", 4, 4, 2)]
    )
    company_pivot = (
        previews_df.where("table_name = 'dim_company'")
        .groupBy("preview_no")
        .pivot("column_no", [1, 2, 3])
    )
    assert_frame_equal(
        company_pivot.agg(F.max("cell_text")).drop("preview_no"),
        [(code, *attributes) for code, _, *attributes in EXPECTED_COMPANIES],
    )
