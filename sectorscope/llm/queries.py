"""Report queries that apply an operator to a full corpus table, replacing long values with hashes.

Each `..._SQL` constant is the equivalent DuckDB query, used as a reference in the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import bpe, corpus
from sectorscope.llm.batches import text_of
from sectorscope.llm.corpus import read_table
from sectorscope.llm.embedding_dedup import mark_near_duplicate_vectors
from sectorscope.llm.exact_dedup import mark_exact_duplicates, normalised_text
from sectorscope.llm.mixing import with_mixing_rates
from sectorscope.llm.secret_scan import BASE_KINDS, scan_secrets
from sectorscope.llm.sharding import assign_shards
from sectorscope.llm.simhash import mark_near_duplicates
from sectorscope.llm.toxicity import score_toxicity
from sectorscope.llm.url_filter import classify_urls
from sectorscope.llm.vocabulary import default_tokenizer_path, load_vocabulary
from sectorscope.operators.frames import create_literal_df

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
RECORD_OVERHEAD_BYTES = 16


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a hash of the non-checksummed spans."""
    base_names = [kind.name for kind in BASE_KINDS]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(filter_by_kind(*base_names)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_by_kind(*base_names)))
        .cast("long")
        .alias("n_checksummed"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate for a mixture with the corpus token count and target domain weights."""
    documents = read_table(spark, data_dir, "documents")
    classifier = corpus.train_domain_classifier(spark, data_dir)
    posteriors = (
        F.zeroifnull(F.col("posterior")[domain]).alias(f"p_{domain}")
        for domain in corpus.DOMAIN_WEIGHTS
    )
    rates_df = with_mixing_rates(documents, classifier, corpus.DOMAIN_WEIGHTS)
    return rates_df.select(
        "doc_id", "source", "n_tokens", "rate", "copies", *posteriors
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_path or default_tokenizer_path())
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, {"verdict": "string", "host": "string", "path": "string"}
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url FROM pages
), urls AS (
    SELECT page_id, url.path AS path,
        translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
), rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring ASCII case."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(normalised_text(), 256)
    )
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)
"""


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Assign documents to shards balanced by byte size, sorted by text hash so that duplicates are adjacent."""
    text = text_of("text")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    return assign_shards(
        records, shards, F.col("key"), F.col("doc_id"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.95."""
    marked_df = mark_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return marked_df.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans as `start:end`. Held-out labels are never read."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"),
        corpus.train_toxicity_model(spark, data_dir),
    )
    spans = F.transform(
        "toxic_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return scored_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("spans"),
    )
