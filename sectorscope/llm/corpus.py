"""Table loading, model training and settings for corpus preparation.

A corpus directory contains the tables `documents (doc_id, text, lang, ...)`, `labels (doc_id, quality, toxic)`,
`pages (page_id, url, ...)` and `embeddings (vec_id, embedding, ...)`, each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm.domains import DomainClassifier, fit_domain_classifier
from sectorscope.llm.toxicity import ToxicityModel, fit_toxicity_model, label_tokens

# Target token proportions: high-quality text by language, plus a small fraction of low-quality text.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, "low_quality": 0.05}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus's labelled documents, excluding the holdout split."""
    documents_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_toxicity_model(
        label_tokens(documents_df, labels_df.where(~is_held_out()))
    )


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier for the domains in `DOMAIN_WEIGHTS` on documents with a quality label."""
    documents_df, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    quality_df = labels_df.select("doc_id", "quality").join(
        documents_df.select("doc_id", "lang"), "doc_id"
    )
    domain = F.when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, F.col("lang")
    )
    return fit_domain_classifier(documents_df, quality_df.withColumn("domain", domain))
