"""Run jobs on skewed tables and report the number of shuffle records read by each task.

This runs as a separate process because the event log must be enabled before Spark starts:

    python -m tests.support.hot_keys <data folder> <work folder> <job>...
"""

import collections
import json
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import functions as F

from sectorscope.jobs import JOBS
from sectorscope.sources.inputs import read_delivery
from tests.support.sessions import create_local_session

HOT_COMPANY = "20000000"

# AQE thresholds for splitting and coalescing partitions, scaled down to fit the sample tables.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


def write_skewed_inputs(spark, data_dir, output_dir):
    """Write inputs with synthetic skew: one company, name, report and activity each cover about a third of the rows."""

    def inject_hot_key(column, hot_key, *hash_columns):
        return F.when(
            F.pmod(F.hash(F.lit(column), *hash_columns), F.lit(3)) == 0, hot_key
        ).otherwise(F.col(column))

    tax_df, revenue_df, reports_df = read_delivery(spark, data_dir)
    hot_report_id = (
        reports_df.where("report_year = 2023")
        .dropna()
        .agg(F.min("report_id"))
        .first()[0]
    )
    skewed_company = inject_hot_key("registry_code", HOT_COMPANY, "registry_code")
    skewed_name = inject_hot_key("company_name", "Sama OÜ", "registry_code")
    skewed_report = inject_hot_key("report_id", hot_report_id, "report_id")
    skewed_activity = inject_hot_key(
        "activity_code", "62011", "report_id", "activity_code"
    )
    tables = {
        "tax_quarters": tax_df.withColumns(
            {"registry_code": skewed_company, "company_name": skewed_name}
        ),
        "revenue_lines": revenue_df.withColumns(
            {"report_id": skewed_report, "activity_code": skewed_activity}
        ),
        "annual_reports": reports_df.withColumn("registry_code", skewed_company),
    }
    for table, df in tables.items():
        df.repartition(8).write.parquet(f"{output_dir}/{table}.parquet")


def parse_shuffle_reads(event_log):
    """Return the number of shuffle records read by each task, grouped by job and stage."""
    job_by_stage = {}
    shuffle_reads = collections.defaultdict(lambda: collections.defaultdict(list))
    with event_log.open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    "job"
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                shuffle_reads[job_by_stage[event["Stage ID"]]][
                    event["Stage ID"]
                ].append(records_read)
    return shuffle_reads


def main(data_dir, work_dir, *job_names):
    work_path = Path(work_dir)
    (work_path / "events").mkdir()
    spark = create_local_session(
        work_path / "catalog",
        SMALL_CLUSTER_CONF | {"spark.eventLog.dir": str(work_path / "events")},
    )
    write_skewed_inputs(spark, data_dir, work_path)

    def run_job(job_name):
        spark.sparkContext.setLocalProperty("job", job_name)
        JOBS[job_name](spark, str(work_path)).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, job_names))
    spark.stop()
    (event_log,) = (work_path / "events").glob("local-*")
    (work_path / "reads.json").write_text(json.dumps(parse_shuffle_reads(event_log)))


if __name__ == "__main__":
    main(*sys.argv[1:])
