"""Run operators on skewed corpora, where one group holds a third of the rows, and report shuffle reads per task.

This is a standalone script because event logging must be enabled before Spark starts:

    python -m tests.llm.hot_groups <work folder>
"""

import itertools
import json
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import functions as F

from sectorscope.llm.exact_dedup import drop_exact_duplicates
from sectorscope.llm.sharding import assign_shards
from sectorscope.llm.simhash import drop_near_duplicates
from sectorscope.scratch import materialize
from tests.support.hot_keys import SMALL_CLUSTER_CONF, parse_shuffle_reads
from tests.support.sessions import create_local_session

ROW_COUNT = 30_000
OPERATORS = {
    "exact_dedup": drop_exact_duplicates,
    "near_dedup": drop_near_duplicates,
    "sharding": lambda df: assign_shards(
        df, 10, F.xxhash64("text"), F.col("doc_id"), F.length("text")
    ),
}
DUPLICATE_KINDS = ("copies", "repeats")
CASES = list(itertools.product(OPERATORS, DUPLICATE_KINDS))


def make_skewed_corpus(spark, duplicate_kind):
    """Generate a synthetic corpus where every third text is identical. 'copies' have distinct ids; 'repeats' share one."""
    text_seed = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text = F.concat_ws(
        " ",
        *(F.hex(F.xxhash64(text_seed, F.lit(word_index))) for word_index in range(5)),
    )
    doc_id = text_seed if duplicate_kind == "repeats" else F.col("id")
    return spark.range(0, ROW_COUNT, 1, 16).select(
        doc_id.alias("doc_id"), text.alias("text")
    )


def main(work_dir):
    work_path = Path(work_dir)
    (work_path / "events").mkdir()
    settings = {
        "spark.eventLog.dir": str(work_path / "events"),
        "spark.sql.shuffle.partitions": "24",
    }
    spark = create_local_session(work_path / "catalog", SMALL_CLUSTER_CONF | settings)

    def run_case(case):
        operator, duplicate_kind = case
        spark.sparkContext.setLocalProperty("job", name := "-".join(case))
        return (
            name,
            materialize(
                OPERATORS[operator](make_skewed_corpus(spark, duplicate_kind))
            ).count(),
        )

    with ThreadPoolExecutor(len(CASES)) as pool:
        row_counts = dict(pool.map(run_case, CASES))
    spark.stop()
    (event_log,) = (work_path / "events").glob("local-*")
    (work_path / "report.json").write_text(
        json.dumps({"rows": row_counts, "reads": parse_shuffle_reads(event_log)})
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
