"""URL filtering with allow/block rules, falling back to a character-level Markov classifier for unmatched URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from kithmart.llm.arrays import rebatch_by_bytes
from kithmart.llm.calibration import Calibration, fit_platt_scaling
from kithmart.llm.corpus import lower_ascii, to_utf8_bytes
from kithmart.llm.markov import (
    CHUNK_BYTES,
    DEFAULT_CONTEXT_LENGTH,
    MarkovModel,
    fit_markov,
)
from kithmart.llm.runtime import prepare_workers

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
CALIBRATION_FOLDS = 5
SAMPLE_URLS, SAMPLE_BYTES = 20_000, 1 << 20
THRESHOLD = 0.5


class UrlRule(NamedTuple):
    """A rule matching URLs on a lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    calibration: Calibration

    def block_probability(self, spark: SparkSession) -> Column:
        """Return the calibrated probability that the ``url`` column belongs to the blocked class."""
        return self.calibration.probability(
            [_log_likelihood_ratio(spark, self.accepted, self.rejected)]
        )


def fit_url_model(
    examples: DataFrame,
    context: int = DEFAULT_CONTEXT_LENGTH,
    sample_urls: int = SAMPLE_URLS,
    sample_bytes: int = SAMPLE_BYTES,
) -> UrlModel | None:
    """Fit a classifier on ``url`` and ``verdict`` rows, or return None if either class has no training data.

    A fifth of the URLs are held out by hash, and all of those are used for calibration. Each class's Markov model is
    fitted without pruning on a sample of the remaining distinct URLs, taken in hash order until it reaches
    ``sample_urls`` URLs or ``sample_bytes`` bytes.
    """
    examples = examples.select("url", "verdict").filter(
        col("verdict").isin("allow", "block")
    )
    is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    is_blocked = col("verdict") == "block"

    def sample_class(class_filter: Column) -> DataFrame:
        urls = examples.filter(~is_holdout & class_filter).select("url").distinct()
        sampled = urls.orderBy(xxhash64("url"), "url").limit(sample_urls)
        preceding_bytes_sql = "sum(octet_length(url)) OVER (ORDER BY xxhash64(url), url) - octet_length(url) AS earlier"
        return sampled.selectExpr("url", preceding_bytes_sql).filter(
            f"zeroifnull(earlier) < {sample_bytes}"
        )

    accepted, rejected = (
        fit_markov(sample_class(class_filter), "url", context)
        for class_filter in (~is_blocked, is_blocked)
    )
    if not accepted or not rejected:
        return None
    holdout = examples.filter(is_holdout).withColumn(
        "ratio", _log_likelihood_ratio(examples.sparkSession, accepted, rejected)
    )
    return UrlModel(
        accepted, rejected, fit_platt_scaling(holdout, [col("ratio")], is_blocked)
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and its ``verdict`` (both null if none matches).

    A null URL, or one without ``://``, has an empty host and path. Ties in rule length go to the first rule listed.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))

    def get_first_match(values: list[str]) -> Column:
        dotted_host = concat(lit("."), "host")
        matches = [
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
            for rule in rules
        ]
        return coalesce(*map(when, matches, values), lit(None).cast("string"))

    return pages.withColumns({"host": lower_ascii(host), "path": path}).withColumns(
        {
            "rule": get_first_match([rule.host + rule.path for rule in rules]),
            "verdict": get_first_match([rule.verdict for rule in rules]),
        }
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``verdict`` from the matching rule, blocking unmatched rows if ``block_probability`` exceeds the threshold.

    The probability is calibrated from the per-character log-likelihood ratio between the rejected and accepted URL
    models. By default the models are trained on the rows that match a rule; if those all belong to one class, the
    probability is null and unmatched rows are allowed. Each row is scored independently, without truncation or
    deduplication, and a null URL is treated as empty. Columns added here or by ``apply_rules`` overwrite input columns
    of the same name; all other columns are preserved.
    """
    labeled = apply_rules(pages, rules)
    model = model or fit_url_model(labeled)
    probability = (
        model.block_probability(pages.sparkSession)
        if model
        else lit(None).cast("double")
    )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return labeled.withColumn("block_probability", probability).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def _log_likelihood_ratio(
    spark: SparkSession, accepted: MarkovModel, rejected: MarkovModel
) -> Column:
    def score_urls(urls: pa.Array) -> pa.Array:
        chunks = [
            chunk["url"]
            for chunk in rebatch_by_bytes(
                [pa.record_batch({"url": urls})], "url", CHUNK_BYTES
            )
        ]
        ratios = [
            rejected.log_likelihoods(chunk) - accepted.log_likelihoods(chunk)
            for chunk in chunks
        ]
        return pa.chunked_array(ratios, pa.float64()).combine_chunks()

    prepare_workers(spark)
    return arrow_udf(score_urls, "double")(to_utf8_bytes("url"))
