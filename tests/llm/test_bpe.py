import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorscope.llm import bpe, queries
from sectorscope.llm.fragments import find_forced_boundaries, find_fragment_bounds
from sectorscope.llm.vocabulary import default_tokenizer_path, load_vocabulary
from tests.llm.support import collect_and_check, make_documents, with_colliding_columns

TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'T",
    "s",
    "e",
    "ve",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "a",
    "the",
    "1",
]
TEXT_FRAGMENTS += [
    "²",
    ".",
    "!",
    "é",
    "漢",
    "😀",
    "\0",
    "\u0558",
    "\U00011de0",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_tokenizer_path())


@pytest.fixture(scope="module")
def assert_encodes_alike(library, vocabulary):
    codec = bpe.Codec(vocabulary)

    def check(texts):
        token_ids = codec.encode(pa.array(texts, pa.string()))
        assert token_ids.to_pylist() == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert codec.decode(token_ids).to_pylist() == texts

    return check


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_batches_match_reference_tokenizer(assert_encodes_alike, texts):
    assert_encodes_alike(texts)


def test_adjacent_edge_case_fragments_match_reference_tokenizer(assert_encodes_alike):
    rng = random.Random(3)
    assert_encodes_alike(
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(8)))
            for _ in range(30_000)
        ]
    )


def test_long_words_match_reference_tokenizer(assert_encodes_alike):
    rng = random.Random(4)
    runs = [
        unit * repeats
        for unit in ("a", "ab", " ", "-", "0", "漢")
        for repeats in (63, 64, 65, 20_001)
    ]
    assert_encodes_alike(
        [
            *runs,
            *(
                "".join(rng.choices(alphabet, k=30_000))
                for alphabet in ("ACGT", "etaoinshr")
            ),
        ]
    )


def test_forced_boundaries_align_with_token_boundaries(library, vocabulary):
    word = "".join(random.Random(5).choices("abcqxzABCQXZ", k=2000))
    word_bytes = np.frombuffer(word.encode(), np.uint8)
    boundaries = np.flatnonzero(find_forced_boundaries(word_bytes, vocabulary)) + 1
    assert len(boundaries) > 500 and set(boundaries) <= {
        end for _, end in library.encode(word).offsets
    }
    assert find_fragment_bounds(
        word_bytes, np.array([0, 2000]), vocabulary
    ).tolist() == [0, *boundaries, 2000]


def test_handles_edge_case_rows(spark, library, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's"),
        (4, "so long, " * 300_000),
        (5, "twice"),
        (5, "twice"),
    ]
    df = make_documents(spark, rows).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(0)}
    )
    result = collect_and_check(bpe.decode(bpe.encode(df, vocabulary), vocabulary))
    assert [(row.doc_id, row.decoded) for row in result] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert all(row.token_ids == library.encode(row.decoded).ids for row in result)
    assert (
        collect_and_check(bpe.round_trip(make_documents(spark, []), vocabulary)) == []
    )


def test_decode_handles_invalid_token_ids(spark, library, vocabulary):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [partial_emoji_ids + [64], [50256, 99_999, 64], [None, -1, 64], [], None]
    df = with_colliding_columns(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists[:2]
    ] + ["a", "", ""]
    assert [
        row.decoded for row in collect_and_check(bpe.decode(df, vocabulary))
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_report_matches_reference_tokenizer(spark, sample_dir, sample_texts, library):
    def build_expected_row(text):
        token_ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, token_ids)),
            library.decode(token_ids, skip_special_tokens=False),
        )
        return (
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    report = {
        row[0]: row[1:] for row in queries.token_round_trip(spark, sample_dir).collect()
    }
    assert report == {
        doc_id: build_expected_row(text) for doc_id, text in sample_texts.items()
    }
