"""Test operations on a populated warehouse. The two-company synthetic dataset is small enough to verify by hand."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sectorscope.jobs import JOBS
from sectorscope.plans import competition, modelling, turnover
from sectorscope.plans.common import WarehouseInUse
from sectorscope.sources.inputs import read_delivery
from sectorscope.star import dimensions, fact_table, maintenance, publication, refresh
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import FACT_TURNOVER, STAR_SCHEMA_TABLES
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.inputs import write_inputs

EARLY = datetime(2023, 12, 1)
LATE = datetime(2025, 2, 1)
REPORTS = [("ra", "a", 2023, None, EARLY), ("rb", "b", 2023, None, EARLY)]
LINES = [
    ("ra", "62011", 300, None, EARLY),
    ("ra", "63111", 100, None, EARLY),
    ("rb", "62011", 100, None, EARLY),
]
TAX = [("a", "A", 600, None, 2023, "i", EARLY), ("b", "B", 100, None, 2023, "i", EARLY)]
LATE_TAX = [
    ("a", "A", 200, None, 2023, "ii", LATE),
    ("a", "A", 1000, None, 2024, "i", LATE),
]
CURRENT_FACTS = [
    ("ra", "62011", 300, 800),
    ("ra", "63111", 100, 800),
    ("rb", "62011", 100, 100),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    def write_tables(tax=(), lines=LINES, reports=REPORTS):
        data_dir = tmp_path_factory.mktemp("inputs")
        return write_inputs(
            data_dir, tax_quarters=tax, revenue_lines=lines, annual_reports=reports
        )

    return write_tables


@pytest.fixture
def refreshed(spark, inputs, warehouse):
    """Return a warehouse where a late-arriving quarter has left two versions of each of company a's facts."""
    for tax_rows in (TAX, TAX + LATE_TAX):
        refresh.refresh_star(warehouse, read_delivery(spark, inputs(tax_rows)))
    return warehouse


def read_facts(warehouse):
    return warehouse.read(FACT_TURNOVER).select(
        "report_id", "activity_code", "revenue", "tax_turnover"
    )


def test_analyses_deduplicate_facts_and_use_current_tax_turnover(spark, refreshed):
    root = refreshed.root
    assert read_facts(refreshed).count() == 5
    assert_frame_equal(
        turnover.coefficient_table(spark, root),
        [("a", 1, 400.0, 800.0, 2.0), ("b", 1, 100.0, 100.0, 1.0)],
    )
    assert_frame_equal(
        turnover.company_revenue_nowcast(spark, root),
        [("a", 2024, 1, 1000.0, 2.0, 500.0)],
    )
    assert_frame_equal(
        turnover.sector_nowcast(spark, root),
        [("62011", 400.0, 1, 475.0), ("63111", 100.0, 1, 125.0)],
    )
    shares_df = competition.market_shares(spark, root).select(
        "activity_code", "registry_code", "market_share"
    )
    assert_frame_equal(
        shares_df, [("62011", "a", 0.75), ("62011", "b", 0.25), ("63111", "a", 1.0)]
    )
    lookup_df = modelling.company_lookup_sql(spark, root, registry_code="a").select(
        "revenue", "tax_turnover"
    )
    assert_frame_equal(lookup_df, [(300.0, 800.0), (100.0, 800.0)])
    with pytest.raises(LookupError, match="needs the input table revenue_lines"):
        competition.main_activity_bias(spark, root)


def test_replay_jobs_reject_non_empty_tables(spark, inputs, refreshed):
    data_dir = inputs(TAX)
    upsert_jobs = ["upsert_facts", "upsert_tax_declarations"]
    for name in upsert_jobs:
        JOBS[name](spark, data_dir, warehouse_dir=refreshed.root)
    replay_jobs = [
        "refresh_star_schema",
        "rebuild_star_schema",
        "resume_stopped_refresh",
        "append_fact_rows",
    ]
    replay_jobs += [
        "load_company_dimension",
        "load_activity_dimension",
        "publish_star",
        "warehouse_coefficients",
    ]
    for name in upsert_jobs + replay_jobs:
        with pytest.raises(WarehouseInUse):
            JOBS[name](spark, data_dir, warehouse_dir=refreshed.root)


def test_only_stale_facts_are_deleted(spark, inputs, refreshed):
    for _ in range(2):
        modelling.delete_stale_facts(
            spark, inputs(TAX + LATE_TAX), warehouse_dir=refreshed.root
        )
        assert_frame_equal(read_facts(refreshed), CURRENT_FACTS)


def test_reverted_tax_total_becomes_current_again(spark, command, inputs, refreshed):
    refresh.refresh_star(refreshed, read_delivery(spark, inputs(TAX)))
    command("delete-stale", refreshed.root)
    assert_frame_equal(
        read_facts(refreshed),
        [("ra", "62011", 300, 600), ("ra", "63111", 100, 600), CURRENT_FACTS[-1]],
    )


def test_rebuilding_changed_years_matches_full_rebuild(spark, inputs, warehouse):
    refresh.refresh_star(warehouse, read_delivery(spark, inputs(TAX)))
    for _ in range(2):
        modelling.rebuild_changed_years(
            spark, inputs(TAX + LATE_TAX), warehouse_dir=warehouse.root
        )
        assert_frame_equal(read_facts(warehouse), CURRENT_FACTS)
    assert (
        turnover.company_revenue_nowcast(spark, warehouse.root)
        .first()
        .estimated_revenue
        == 500
    )


def test_new_delivery_is_loaded_idempotently(spark, command, inputs, warehouse):
    for job in (modelling.upsert_facts, modelling.append_fact_rows):
        job(spark, inputs(TAX), warehouse_dir=warehouse.root)
    lines = [("rb", "62011", 150, None, LATE), ("rc", "01111", 5, None, LATE)]
    new_delivery_dir = inputs(
        lines=lines, reports=[REPORTS[1], ("rc", "c", 2022, None, LATE)]
    )
    for _ in range(2):
        changes_df = maintenance.merge_facts(
            warehouse, read_delivery(spark, new_delivery_dir), "2025-q1"
        )
        assert_frame_equal(
            changes_df.select("report_id", "revenue", "change_kind"),
            [
                ("ra", 300, "unchanged"),
                ("ra", 100, "unchanged"),
                ("rb", 150, "updated"),
                ("rc", 5, "inserted"),
            ],
        )
        command("deliver", "append-rows", new_delivery_dir, warehouse.root, "2025-q1")
        assert_frame_equal(
            warehouse.read(FACT_TURNOVER).select("id", "run_no"),
            enumerate([1, 1, 1, 2, 2, 2, 3, 3], start=1),
        )


def test_resumed_refresh_leaves_no_staged_files(spark, inputs, warehouse):
    modelling.resume_stopped_refresh(
        spark, inputs(TAX + LATE_TAX), warehouse_dir=warehouse.root
    )
    assert not list(Path(warehouse.root).glob("stg_*/**/*.parquet"))


def test_published_tables_match_current_warehouse_tables(
    spark, command, refreshed, tmp_path, monkeypatch
):
    def assert_published_matches_warehouse():
        for spec in STAR_SCHEMA_TABLES:
            published_df = spark.read.parquet(f"{publish_dir}/{spec.name}")
            assert published_df.dtypes == list(spec.columns.items())
            assert_frame_equal(published_df, to_tuples(refreshed.read(spec)))

    publish_dir = tmp_path / "published"
    command("publish", refreshed.root, publish_dir)
    assert_published_matches_warehouse()
    maintenance.delete_stale_facts(refreshed)
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr("sectorscope.filesystem.FileSystem.rename", lambda *_: 1 / 0)
        publication.publish_star(refreshed, str(publish_dir))
    publication.publish_star(refreshed, str(publish_dir))
    monkeypatch.setattr(publication, "_published", {})
    publication.publish_star(Warehouse(spark, refreshed.root), str(publish_dir))
    assert_published_matches_warehouse()
    assert {path.name for path in publish_dir.iterdir()} == {
        spec.name for spec in STAR_SCHEMA_TABLES
    }


def test_publish_does_not_delete_unmanaged_files(refreshed, tmp_path):
    unmanaged_file = tmp_path / "published" / "dim_company" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    with pytest.raises(FileExistsError):
        publication.publish_star(refreshed, str(tmp_path / "published"))
    assert list((tmp_path / "published").rglob("*.*")) == [unmanaged_file]


def test_refresh_processes_only_new_companies_and_deduplicates_facts(
    spark, inputs, refreshed
):
    tax_rows = [*TAX, *LATE_TAX, ("c", "C", 5, None, 2023, "i", LATE)]
    delivery = read_delivery(
        spark,
        inputs(tax_rows, LINES * 2 + [("rb", None, None, None, LATE)] * 3, REPORTS * 2),
    )
    new_companies_df = dimensions.prefilter_new_key_rows(
        refreshed, dimensions.COMPANY, delivery.tax
    )
    assert_frame_equal(new_companies_df.select("company_name"), [("C",)])
    assert_frame_equal(
        fact_table.unseen_facts(refreshed, delivery),
        [("rb", None, None, "b", 2023, None, 100)],
    )
    refresh.refresh_star(refreshed, delivery)
    assert dimensions.prefilter_new_key_rows(
        refreshed, dimensions.COMPANY, delivery.tax
    ).isEmpty()
    assert fact_table.unseen_facts(refreshed, delivery).isEmpty()


def test_stale_fact_deletion_handles_hash_collisions(refreshed):
    with mock.patch(
        "pyspark.sql.functions.xxhash64", return_value=F.lit(0)
    ) as mock_hash:
        fact_table.delete_stale_facts(refreshed)
    assert mock_hash.called
    assert_frame_equal(read_facts(refreshed), CURRENT_FACTS)


def test_tax_rows_are_aggregated_before_sorting_for_latest_name(spark, inputs, capsys):
    name_history = [
        ("Z", "x", 2022, "iv"),
        ("M", "x", 2023, "II"),
        ("M", "x", 2019, "i"),
        ("Y", "x", 2023, "kokku"),
    ]
    name_history += [
        ("Later", None, 2024, "i"),
        (None, "x", 2024, "ii"),
        ("B", "x", 2023, "2"),
    ]
    tax_rows = [
        ("a", name, 1, county, year, quarter, EARLY)
        for name, county, year, quarter in name_history
    ]
    companies_df = dimensions.companies(read_delivery(spark, inputs(tax_rows)).tax)
    companies_df.explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
    assert_frame_equal(companies_df, [("a", "M", "x")])
