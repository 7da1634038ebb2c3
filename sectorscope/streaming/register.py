"""Incrementally maintain facts and rankings from the revenue line and annual report streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.analytics.markets import aggregate_company_revenue, revenue_rank_order
from sectorscope.operators.frames import collect_distinct_values, isin_null_safe
from sectorscope.operators.joins import broadcast_if_small, join_null_safe, join_skewed
from sectorscope.operators.ranking import max_row_per_key, top_k_per_group
from sectorscope.schemas import ANNUAL_REPORT, LOADED_AT, MONEY_SUM, REVENUE_LINE
from sectorscope.scratch import materialize, temporary_copy
from sectorscope.session import run_concurrently
from sectorscope.star.facts import COMPANY_YEAR, LINE_KEY, LINE_VALUES, MARKET
from sectorscope.streaming.logs import BUCKET, hash_bucket, compact_if_due
from sectorscope.streaming.runner import process_available_batches
from sectorscope.warehouse import Table, TableSpec, Warehouse
from sectorscope.warehouse.changes import replace_matching
from sectorscope.warehouse.layout import FACT_REVENUE

_LINE_COLUMNS = {name: REVENUE_LINE[name] for name in LINE_VALUES}
_SEEN_COLUMNS = {"batch_no": "bigint"} | BUCKET

SEEN_LINES = TableSpec(
    "seen_lines",
    _LINE_COLUMNS | _SEEN_COLUMNS,
    key=tuple(_LINE_COLUMNS),
    partition="bucket",
)
SEEN_REPORTS = TableSpec(
    "seen_reports",
    ANNUAL_REPORT | _SEEN_COLUMNS,
    key=tuple(ANNUAL_REPORT),
    partition="bucket",
)

LINE_VERSIONS = TableSpec(
    "line_versions",
    _LINE_COLUMNS
    | LOADED_AT
    | {"registry_code": "string", "report_year": "int"}
    | BUCKET,
    key=(*LINE_KEY, *COMPANY_YEAR),
    partition="bucket",
    sort=tuple(MARKET),
)
SECTOR_LEADERS = TableSpec(
    "sector_leaders",
    {"activity_code": "string", "report_year": "int", "rank_no": "int"}
    | {"registry_code": "string", "revenue": MONEY_SUM}
    | BUCKET,
    key=(*MARKET, "rank_no"),
    partition="bucket",
)


def join_revenue_facts(
    warehouse: Warehouse, lines: DataFrame, reports: DataFrame
) -> None:
    """Append each fact to `FACT_REVENUE` exactly once, as soon as both its line and its report have arrived.

    The two may arrive years apart, so the join state is the full history. It is kept in two
    Parquet tables rather than in the state store, where a hot join key could not be split across tasks.
    Both are partitioned by a hash of `report_id`, and each batch reads only the affected partitions.
    """
    facts, seen_lines, seen_reports = map(
        warehouse.table, (FACT_REVENUE, SEEN_LINES, SEEN_REPORTS)
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        label = f"batch{batch_no}"
        is_new = F.col("batch_no") == batch_no

        def update_state(
            state_table: Table, df: DataFrame, buckets: list[int]
        ) -> DataFrame:
            incoming = (
                df.where(F.col("side") == state_table.spec.name)
                .select(*state_table.spec.key, "bucket")
                .distinct()
            )
            new_rows = join_null_safe(
                incoming,
                state_table.read().where(isin_null_safe("bucket", buckets)),
                state_table.spec.key,
                "left_anti",
            )
            state_table.append(new_rows.withColumn("batch_no", F.lit(batch_no)), label)
            return (
                state_table.read()
                .where(isin_null_safe("bucket", buckets))
                .drop("bucket")
            )

        with temporary_copy(
            batch.withColumn("bucket", hash_bucket("report_id")), warehouse.spark
        ) as batch_copy:
            affected_buckets = collect_distinct_values(batch_copy, "bucket")
            batch_row_count = batch_copy.count()
            line_state, report_state = run_concurrently(
                warehouse.spark,
                lambda: update_state(seen_lines, batch_copy, affected_buckets),
                lambda: update_state(seen_reports, batch_copy, affected_buckets),
            )
        # Broadcast small batches to avoid shuffling the history.
        facts_from_new_lines = broadcast_if_small(
            line_state.where(is_new), batch_row_count
        ).join(report_state, "report_id")
        new_reports = broadcast_if_small(report_state.where(is_new), batch_row_count)
        facts_from_new_reports = line_state.where(~is_new).join(
            new_reports, "report_id"
        )
        facts.append(facts_from_new_lines.union(facts_from_new_reports), label)
        for state_table in (seen_lines, seen_reports):
            compact_if_due(state_table, batch_no)

    combined_stream = lines.withColumn("side", F.lit(SEEN_LINES.name)).unionByName(
        reports.withColumn("side", F.lit(SEEN_REPORTS.name)), allowMissingColumns=True
    )
    joinable = combined_stream.select("side", *FACT_REVENUE.columns).dropna(
        subset=["report_id"]
    )
    process_available_batches(warehouse, FACT_REVENUE.name, joinable, process_batch)


def track_sector_leaders(
    warehouse: Warehouse, lines: DataFrame, reports: DataFrame, k: int
) -> None:
    """Maintain each market's top `k` companies by revenue in `SECTOR_LEADERS`; `reports` is a static DataFrame.

    Only the latest line per report and activity is used. A downward correction can move any company
    into the top `k`, so all lines are retained, partitioned by a hash of their market. Each batch
    appends its lines and re-ranks only the affected markets.
    """
    versions = warehouse.table(LINE_VERSIONS)
    leaders = warehouse.table(SECTOR_LEADERS)
    report_lookup = reports.select("report_id", *COMPANY_YEAR).dropna().distinct()

    def select_latest_lines(df: DataFrame) -> DataFrame:
        return max_row_per_key(df, LINE_VERSIONS.key, ["loaded_at", "revenue"])

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with temporary_copy(batch, warehouse.spark) as batch_copy:
            enriched = batch_copy.join(report_lookup, "report_id").withColumn(
                "bucket", hash_bucket(*MARKET)
            )
            with temporary_copy(enriched, warehouse.spark) as incoming:
                affected_markets = materialize(
                    incoming.select(*MARKET, "bucket").distinct()
                )
                versions.append(incoming, f"batch{batch_no}")
        candidate_lines = versions.read().where(
            isin_null_safe(
                "bucket", collect_distinct_values(affected_markets, "bucket")
            )
        )
        market_keys = broadcast_if_small(
            affected_markets.select(MARKET), affected_markets.count()
        )
        revenues = aggregate_company_revenue(
            select_latest_lines(
                join_skewed(candidate_lines, market_keys, MARKET, "left_semi")
            )
        )
        top_companies = top_k_per_group(revenues, MARKET, revenue_rank_order(), k)
        replace_matching(
            leaders,
            affected_markets,
            materialize(top_companies.withColumn("bucket", hash_bucket(*MARKET))),
        )
        compact_if_due(versions, batch_no, select_latest_lines)

    process_available_batches(
        warehouse,
        SECTOR_LEADERS.name,
        lines.select(*LINE_VALUES, *LOADED_AT).dropna(),
        process_batch,
    )
