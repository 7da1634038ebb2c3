import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sectorscope.llm import queries, simhash
from tests.llm.support import (
    collect_and_check,
    make_documents,
    reference_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, max_distance=3):
    pairs = itertools.combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    components = reference_components(fingerprints)
    report = {
        row[0]: row[1:3]
        for row in queries.simhash_components(spark, sample_dir).collect()
    }
    assert report == {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**10, 10**12])
def test_every_near_duplicate_pair_shares_bucket_and_passes_chain_filter(fingerprints):
    ring = simhash.plan_ring(fingerprints, 3)
    n_segments = len(ring.segments)
    differences = np.array(
        [sum(2**bit for bit in bits) for bits in itertools.combinations(range(64), 3)],
        np.uint64,
    )
    is_covered = np.zeros(len(differences), bool)
    for table in ring.tables:
        is_candidate = differences & np.uint64(table.mask) == 0
        for length in range(1, n_segments + 1):
            chain_mask = sum(
                ring.segments[(table.start + offset) % n_segments]
                for offset in range(length)
            )
            is_candidate &= (
                np.bitwise_count(differences & np.uint64(chain_mask))
                <= length * 3 / n_segments
            )
        is_covered |= is_candidate
    assert is_covered.all()
    assert (
        fingerprints / 2 ** min(table.mask.bit_count() for table in ring.tables) <= 16
    )


@pytest.mark.parametrize("planned_for, max_distance", [(10, 3), (10**10, 3), (10, 5)])
def test_components_match_brute_force_with_skewed_buckets(
    spark, settings, planned_for, max_distance
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {
        rng.choice(centres) ^ sum(2**bit for bit in rng.sample(range(1, 64, 3), 5))
        for _ in range(700)
    }
    fingerprints = {value - 2**64 * (value >= 2**63): value for value in values}
    nodes_df = spark.createDataFrame([(node,) for node in fingerprints], "node long")
    edges = simhash.hamming_edges(
        nodes_df, simhash.plan_ring(planned_for, max_distance), block_rows=8
    ).collect()
    assert reference_connected_components(fingerprints, edges) == reference_components(
        fingerprints, max_distance
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(80_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one  Two"),
        (6, "É a\xa0b c d"),
        (7, "é a\xa0b c d"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (10, "same old row"),
        (10, "same old row"),
        (None, "ONE"),
        (None, "alone"),
    ]
    df = make_documents(spark, rows).withColumn("kept", F.lit("old"))
    marked_rows = collect_and_check(simhash.mark_near_duplicates(df))
    assert len(marked_rows) == len(rows) and all(
        row.fingerprint % 2**64 == reference_fingerprint(row.text)
        for row in marked_rows
    )
    components = {(row.doc_id, row.text): row.component_id for row in marked_rows}
    assert [components[row] for row in rows] == [
        1,
        1,
        1,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
        4,
        None,
    ]

    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in collect_and_check(deduplicated_df)) == [
        0,
        1,
        4,
        5,
        6,
        7,
        8,
        10,
    ]


def test_handles_empty_input(spark):
    assert (
        collect_and_check(simhash.mark_near_duplicates(make_documents(spark, []))) == []
    )
