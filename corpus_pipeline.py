"""Pipeline from raw documents to a tokenised training mixture: toxicity filtering, deduplication, mixing and BPE.

Each stage takes `(spark, docs, sf_dir)`. It transforms `docs`, the full output of the previous stage,
and reads the corpus directory `sf_dir` only to train its model. All stages treat null text as empty,
process text without truncation, return no rows for empty input, and pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import bpe, corpus
from sectorscope.llm.batches import text_of
from sectorscope.llm.exact_dedup import drop_exact_duplicates
from sectorscope.llm.mixing import mix_documents
from sectorscope.llm.simhash import drop_near_duplicates
from sectorscope.llm.toxicity import drop_toxic
from sectorscope.llm.vocabulary import default_tokenizer_path, load_vocabulary
from sectorscope.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Duplicate rows are all kept or all dropped."""
    return drop_toxic(docs, corpus.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case. Each group keeps one row, with the largest `doc_id`."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates. Each cluster keeps one row, with the smallest `doc_id`.

    Documents are linked if the SimHashes of their three-word shingles are within a Hamming distance of 3.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows so that each domain gets its target share of the input token count."""
    return mix_documents(
        docs, corpus.train_domain_classifier(spark, sf_dir), corpus.DOMAIN_WEIGHTS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    Input columns with those names are overwritten, and an input column named `decoded` is dropped.
    """
    encoded = bpe.round_trip(docs, load_vocabulary(default_tokenizer_path()))
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == text_of("text"),
    }
    return encoded.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_domains),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
