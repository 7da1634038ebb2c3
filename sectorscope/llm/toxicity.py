"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

`fit_toxicity_tagger` trains on token-level labels. When only document-level labels are available,
`label_tokens` derives token labels, and `fit_toxicity_model` fits the tagger and a document-level
threshold. `score_toxicity` then tags every word of every text in a single map, without a shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import to_list_array, map_slices, text_of
from sectorscope.llm.crf import (
    PREFIX_LENGTHS,
    Tagger,
    find_words,
    fit_tagger,
    pack_pretokenised_words,
)
from sectorscope.llm.rows import with_struct_fields
from sectorscope.llm.training import labelled_sample
from sectorscope.operators.frames import union_by_name
from sectorscope.operators.joins import broadcast_if_small
from sectorscope.scratch import materialize

MAX_TOXIC_DOCUMENTS = 1200
MAX_CLEAN_DOCUMENTS = 4800
MAX_PASSAGES = 12_000

_PASSAGE_WORDS = 16
_WORD = r"[\p{L}\p{N}]+"
# Minimum odds of a cue appearing in a toxic document, relative to those of an average word.
_MIN_CUE_ODDS_RATIO = 20
# A word that matches a cue must also exceed this odds ratio, or boilerplate could qualify by prefix alone.
_MIN_WORD_ODDS_RATIO = 4
_THRESHOLDS = np.geomspace(0.25, 4, 33)
_STEEPNESS = 4
_SCORE_SCHEMA = "struct<evidence:double,score:double,toxic_spans:array<struct<start:int,end:int,probability:double>>>"


class ToxicityModel(NamedTuple):
    """A CRF tagger and the evidence threshold at which a document scores 0.5."""

    tagger: Tagger
    threshold: float = 0.5


def fit_toxicity_model(
    passages: DataFrame, max_passages: int = MAX_PASSAGES
) -> ToxicityModel:
    """Fit the tagger on the output of `label_tokens` and select the threshold that maximises document accuracy."""
    model = ToxicityModel(fit_toxicity_tagger(passages, max_passages))
    by_document = _with_evidence(passages, model.tagger).groupBy("document", "is_toxic")
    documents = by_document.agg(F.sum("evidence").alias("evidence")).toArrow()
    predictions = documents["evidence"].to_numpy() >= _THRESHOLDS[:, None]
    num_correct = (predictions == documents["is_toxic"].to_numpy()).sum(axis=1)
    return model._replace(
        threshold=float(np.median(_THRESHOLDS[num_correct == num_correct.max()]))
    )


def label_tokens(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC_DOCUMENTS,
    max_clean: int = MAX_CLEAN_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Split documents labelled 1 or 0 into passages `(document, is_toxic, words, tags)`, with toxic words tagged true.

    Samples up to `max_toxic` toxic and `max_clean` clean documents in full, by id hash. A word is tagged
    if its document is toxic and it matches a cue: a word or prefix significantly associated with toxic
    documents. Passages of a toxic document that contain no cue get null tags, because they cannot be
    assumed clean. Unlabelled rows are ignored, and duplicate ids count once.
    """
    texts = documents.select(id_column, text_column)
    label = F.col(label_column).cast("int")
    class_samples = (
        labelled_sample(
            texts, labels.where(label == value).select(id_column, label == 1), limit
        )
        for value, limit in ((1, max_toxic), (0, max_clean))
    )
    words = F.regexp_extract_all(F.lower(text_of("text")), F.lit(_WORD), 0).alias(
        "words"
    )
    sample = union_by_name(class_samples).select(
        F.xxhash64("id").alias("document"), F.col("label").alias("is_toxic"), words
    )
    starts = F.explode_outer(
        F.sequence(
            F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(_PASSAGE_WORDS)
        )
    )
    passages = materialize(
        sample.withColumn("start", starts).withColumn(
            "words", F.slice("words", F.col("start"), _PASSAGE_WORDS)
        )
    )

    cue_words = materialize(_cued_words(passages))
    tokens = passages.where("is_toxic").select(
        "document", "start", F.explode("words").alias("word")
    )
    matches = tokens.join(
        broadcast_if_small(cue_words, cue_words.count()), "word"
    ).groupBy("document", "start")
    annotated = passages.join(
        matches.agg(F.collect_set("word").alias("cued")), ["document", "start"], "left"
    )
    tags = F.transform(
        "words", lambda word: F.array_contains(F.coalesce("cued", F.array()), word)
    )
    is_labelled = F.col("cued").isNotNull() | ~F.col("is_toxic")
    return materialize(
        annotated.select(
            "document", "is_toxic", "words", F.when(is_labelled, tags).alias("tags")
        )
    )


def fit_toxicity_tagger(
    passages: DataFrame, max_passages: int = MAX_PASSAGES
) -> Tagger:
    """Fit the tagger on roughly sentence-length passages `(words, tags)`.

    Samples up to `max_passages` distinct passages per class (toxic and clean) by hash, then refits with
    up to `max_passages // 10` extra hard negatives: the clean passages that the first fit scored highest.
    Passages with nulls or mismatched word and tag counts are ignored. If no word is tagged, the tagger
    predicts nothing as toxic.
    """
    is_complete = F.forall(
        F.arrays_zip("words", "tags"),
        lambda token: token["words"].isNotNull() & token["tags"].isNotNull(),
    )
    deduplicated = passages.where(is_complete).select("words", "tags").distinct()
    ranked = materialize(deduplicated.withColumn("rank", F.xxhash64("words", "tags")))
    toxic, clean = (
        ranked.where(F.array_contains("tags", True) == is_toxic)
        for is_toxic in (True, False)
    )
    sample = (
        union_by_name(df.orderBy("rank").limit(max_passages) for df in (toxic, clean))
        .toArrow()
        .sort_by("rank")
    )
    by_evidence = _with_evidence(clean, _fit_on_sample(sample)).orderBy(
        F.round("evidence", 6).desc(), "rank"
    )
    hard_negatives = by_evidence.limit(max_passages // 10).drop("evidence").toArrow()
    return _fit_on_sample(pa.concat_tables([sample, hard_negatives]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score`, from 0 to 1, and `toxic_spans`: `(start, end, probability)` in code points, end exclusive.

    A span is a run of words whose marginal probability of being toxic is at least 0.5. The score
    increases with the evidence, the sum of squared marginals. Confident predictions count regardless
    of position, while squaring keeps small probabilities over thousands of clean words from accumulating.
    A text without words scores 0, and duplicate rows get the same score. Existing `score` and
    `toxic_spans` columns are overwritten.
    """
    return with_struct_fields(
        documents, _score_column(model, text_of(text_column)), ["score", "toxic_spans"]
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    cutoff: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `cutoff`, preserving the input schema."""
    return documents.where(_score_column(model, text_of(text_column))["score"] < cutoff)


def _cued_words(passages: DataFrame) -> DataFrame:
    """Return the distinct words that match a toxicity cue.

    A word counts once per distinct (previous word, next word) context, so duplicated text adds no
    evidence. To correct for multiple testing, the likelihood ratio must be at least the vocabulary size.
    A cue must also occur in more than one toxic document.
    """
    position = F.col("place")
    context_hash = F.xxhash64(
        F.get("words", position - 1), F.get("words", position + 1)
    )
    tokens = passages.select("*", F.posexplode("words").alias("place", "word"))
    frequency = F.count("*").alias("times")
    contexts = tokens.groupBy("word", "is_toxic", context_hash).agg(
        F.min("document").alias("document"), frequency
    )
    toxic_document = F.when(F.col("is_toxic"), F.col("document"))
    counts = materialize(
        contexts.groupBy("word").agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("clean"),
            F.sum(F.col("times") * F.col("is_toxic").cast("int")).alias("toxic_times"),
            F.sum("times").alias("times"),
            F.min(toxic_document).alias("first_document"),
            F.max(toxic_document).alias("last_document"),
        )
    )
    vocab_size, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (total_toxic and total_clean):
        return counts.select("word").limit(0)

    whole_word = F.concat("word", F.lit(" "))
    cues = F.array_distinct(
        F.array(
            whole_word,
            *(F.left(whole_word, F.lit(length)) for length in PREFIX_LENGTHS),
        )
    )
    by_cue = counts.withColumn("cue", F.explode(cues))
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")

    def llr_term(count: Column, total: int) -> Column:
        return F.zeroifnull(
            count
            * F.log(
                count
                / (toxic_count + clean_count)
                * ((total_toxic + total_clean) / total)
            )
        )

    is_cue = (
        (
            llr_term(toxic_count, total_toxic) + llr_term(clean_count, total_clean)
            >= math.log(vocab_size)
        )
        & (
            toxic_count
            >= clean_count * (_MIN_CUE_ODDS_RATIO * total_toxic / total_clean)
        )
        & (F.min("first_document") < F.max("last_document"))
    )
    selected_cues = by_cue.groupBy("cue").agg(is_cue.alias("is_cue")).where("is_cue")
    clean_frequency = F.col("times") - F.col("toxic_times")
    exceeds_min_odds = F.col("toxic_times") > clean_frequency * (
        _MIN_WORD_ODDS_RATIO * total_toxic / total_clean
    )
    return (
        by_cue.where(exceeds_min_odds)
        .join(selected_cues, "cue", "left_semi")
        .select("word")
        .distinct()
    )


def _fit_on_sample(sample: pa.Table) -> Tagger:
    bounds = np.r_[0, np.cumsum(pc.list_value_length(sample["words"]).to_numpy())]
    words = pack_pretokenised_words(
        pc.list_flatten(sample["words"]).to_pylist(), bounds
    )
    return fit_tagger(words, pc.list_flatten(sample["tags"]).to_numpy())


def _with_evidence(passages: DataFrame, tagger: Tagger) -> DataFrame:
    return passages.withColumn(
        "evidence",
        _score_column(ToxicityModel(tagger), F.array_join("words", " "))["evidence"],
    )


def _score_column(model: ToxicityModel, text: Column) -> Column:
    return map_slices(text, lambda texts: _score_texts(texts, model), _SCORE_SCHEMA)


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words, text_offsets = find_words(texts.to_pylist())
    marginals = model.tagger.marginals(words)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    evidence = np.bincount(text_indices, marginals**2, len(texts)).astype(float)
    odds = (evidence / model.threshold) ** _STEEPNESS

    in_span = marginals >= 0.5
    continues_span = in_span & np.roll(in_span, 1) & ~words.is_first()
    first_idx = np.flatnonzero(in_span & ~continues_span)
    last_idx = np.flatnonzero(in_span & ~np.roll(continues_span, -1))
    base_offsets = text_offsets[text_indices[first_idx]]
    spans = pa.StructArray.from_arrays(
        [
            (words.starts[first_idx] - base_offsets).astype(np.int32),
            (words.ends[last_idx] - base_offsets).astype(np.int32),
            np.maximum.reduceat(marginals, first_idx),
        ],
        ["start", "end", "probability"],
    )
    spans_by_text = to_list_array(np.searchsorted(first_idx, words.bounds), spans)
    return pa.StructArray.from_arrays(
        [evidence, odds / (1 + odds), spans_by_text],
        ["evidence", "score", "toxic_spans"],
    )
