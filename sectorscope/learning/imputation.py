"""Impute missing or invalid activity codes so that revenue lines can be attributed to a sector.

Each evidence source produces a prediction: a struct of its best `candidate`, that candidate's
`support`, and the `total` support of all candidates. The one with the highest weighted support is used.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.amounts import round_score
from sectorscope.functions.codes import ACTIVITY_CODE_LENGTH
from sectorscope.learning.companions import CooccurrenceModel, fit_cooccurrence_model
from sectorscope.operators.baskets import (
    item_counts,
    build_baskets,
    merge_identical_baskets,
)
from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import checkpoint, materialize
from sectorscope.star.facts import LINE_VALUES

# Maximum weight of each evidence source. A company's own history is by far the best predictor.
_EVIDENCE_WEIGHTS = {
    "spelling": 100.0,
    "company_history": 1.0,
    "companion": 0.05,
    "popularity": 0.01,
}
# Weight reserved for "none of the candidates", which keeps confidence low when evidence is weak.
_CONFIDENCE_SMOOTHING = 0.05


def infer_activity_codes(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the most likely `inferred_code` for each distinct line with a missing or invalid code.

    Candidates must start with the invalid code's leading digits. They come from the code's own `spelling`
    ('62011.0'); from `company_history` codes absent from the report, favouring those with similar
    amounts; from co-occurrence with the report's other codes (`companion`); or from overall
    `popularity`. `evidence` names the strongest source, and `confidence` is between 0 and 1.
    All three columns are null if no known code matches.
    """
    is_valid = (
        F.col("activity_code")
        .rlike(rf"\A[0-9]{{{ACTIVITY_CODE_LENGTH}}}\z")
        .eqNullSafe(True)
    )
    valid_lines = lines.where(is_valid).dropna(subset=["report_id"])
    report_codes = materialize(build_baskets(valid_lines, "report_id", "activity_code"))
    baskets = checkpoint(merge_identical_baskets(report_codes))
    invalid_lines = materialize(
        _find_invalid_code_lines(lines.where(~is_valid), report_codes)
    )

    from_spelling = _build_prediction(
        "spelling", F.col("digits"), F.lit(1.0), F.lit(1.0)
    )
    scored = invalid_lines.withColumn(
        "spelling", F.when(F.length("digits") == ACTIVITY_CODE_LENGTH, from_spelling)
    )
    scored = scored.withColumn(
        "companion", _predict_from_cooccurrence(fit_cooccurrence_model(baskets))
    ).drop("siblings")
    scored = scored.join(
        _predict_from_history(invalid_lines, valid_lines, reports), "line", "left"
    )
    scored = join_skewed(scored, _predict_from_popularity(baskets), ["digits"], "left")

    best = F.greatest(*_EVIDENCE_WEIGHTS)
    total_support = sum(
        F.zeroifnull(f"{evidence}.total") for evidence in _EVIDENCE_WEIGHTS
    )
    return scored.select(
        *LINE_VALUES,
        best["candidate"].alias("inferred_code"),
        best["evidence"].alias("evidence"),
        (best["support"] / (total_support + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def _find_invalid_code_lines(lines: DataFrame, report_codes: DataFrame) -> DataFrame:
    """Deduplicate lines and add a `line` id, the code's leading `digits` and the report's other codes."""
    digits = F.coalesce(
        F.regexp_extract("activity_code", r"\A\s*([0-9]*)", 1), F.lit("")
    )
    new_columns = {
        "line": F.monotonically_increasing_id(),
        "digits": digits,
        "siblings": F.coalesce("items", F.array()),
    }
    joined = join_skewed(
        lines.select(LINE_VALUES).distinct(), report_codes, ["report_id"], "left"
    )
    return joined.withColumns(new_columns).drop("items")


def _predict_from_history(
    invalid_lines: DataFrame, valid_lines: DataFrame, reports: DataFrame
) -> DataFrame:
    """Predict each line's code from all codes its company has used, scored by frequency and amount similarity.

    Candidates are joined and aggregated in the same stage, so the line-candidate pairs are never shuffled.
    """
    report_companies = reports.select("report_id", "registry_code").distinct()
    company_lines = materialize(
        join_skewed(invalid_lines, report_companies, ["report_id"])
    )
    history_reports = join_skewed(
        report_companies,
        company_lines.select("registry_code").distinct(),
        ["registry_code"],
        "left_semi",
    )
    relative_frequency = F.col("times") / (
        F.max("times").over(Window.partitionBy("registry_code")) + 1
    )
    code_stats = (
        join_skewed(valid_lines, history_reports, ["report_id"])
        .groupBy("registry_code", F.col("activity_code").alias("candidate"))
        .agg(F.avg(_log_abs_revenue()).alias("usual_size"), F.count("*").alias("times"))
        .withColumn("regularity", relative_frequency)
    )
    log_diff = F.coalesce(_log_abs_revenue() - F.col("usual_size"), F.lit(1.0))
    candidates = join_skewed(company_lines, code_stats, ["registry_code"]).where(
        ~F.array_contains("siblings", F.col("candidate"))
    )
    # The square root keeps a large company's rarely used codes ranked above the popularity fallback.
    return _vote(
        candidates.withColumn("support", F.sqrt("regularity") / (1 + log_diff**2)),
        ["line"],
        "company_history",
    )


def _predict_from_cooccurrence(model: CooccurrenceModel) -> Column:
    """Predict a code matching the line's leading digits from co-occurrence with the report's other codes."""

    def predict_line(sibling_codes: np.ndarray, digits: str) -> tuple:
        start, end = np.searchsorted(model.codes, [digits, f"{digits}~"])
        support = (
            model.affinities(sibling_codes)[start:end].clip(min=0)
            * _EVIDENCE_WEIGHTS["companion"]
        )
        if not support.any():
            return None, None, None, None
        return (
            support.max(),
            model.codes[start + support.argmax()],
            "companion",
            support.sum(),
        )

    @F.pandas_udf("support double, candidate string, evidence string, total double")
    def predict_udf(sibling_codes: pd.Series, digits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(predict_line, sibling_codes, digits),
            columns=["support", "candidate", "evidence", "total"],
        )

    return predict_udf("siblings", "digits")


def _predict_from_popularity(baskets: DataFrame) -> DataFrame:
    """Return the most frequent code for each prefix of a known code, including the empty prefix."""
    prefixes = F.array(
        *(F.substring("item", 1, length) for length in range(ACTIVITY_CODE_LENGTH))
    )
    completions = item_counts(baskets).withColumn("digits", F.explode(prefixes))
    top_code = F.max(F.struct("owners", "item"))["item"]
    share = F.max("owners") / F.sum("owners")
    return completions.groupBy("digits").agg(
        _build_prediction("popularity", top_code, share, F.lit(1.0))
    )


def _log_abs_revenue() -> Column:
    return F.log(F.abs("revenue"))


def _vote(candidates: DataFrame, group_keys: list[str], evidence: str) -> DataFrame:
    matching = candidates.where(F.col("candidate").startswith(F.col("digits")))
    best = F.max(F.struct(round_score(F.col("support")).alias("support"), "candidate"))
    return matching.groupBy(group_keys).agg(
        _build_prediction(
            evidence, best["candidate"], best["support"], F.sum("support")
        )
    )


def _build_prediction(
    evidence: str, candidate: Column, support: Column, total: Column
) -> Column:
    weight = _EVIDENCE_WEIGHTS[evidence]
    return F.struct(
        (support * weight).alias("support"),
        candidate.alias("candidate"),
        F.lit(evidence).alias("evidence"),
        (total * weight).alias("total"),
    ).alias(evidence)
