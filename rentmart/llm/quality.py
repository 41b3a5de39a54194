"""Rule-based document quality filtering with host-level blocking.

Each document's metrics are checked against the rules. Failures are then counted per host, and each
host's failure rate is shrunk towards a beta prior fitted to all hosts. This avoids blocking a small
site over two bad pages, while a large site with mostly bad pages is blocked entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    trim,
    try_parse_url,
    var_pop,
    when,
)

from rentmart.llm.texts import (
    Columns,
    RangeHasher,
    TextBlock,
    Words,
    map_texts,
    lengths_to_parent_indices,
)
from rentmart.operators.joins import broadcast_if_small
from rentmart.sources.workspace import checkpoint

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Bounds on the prior's effective sample size, in documents, regardless of between-host variance.
PRIOR_STRENGTHS = (2.0, 1000.0)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds (ratios in percent) and the failure rate above which a host is blocked."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 60
    max_capital_percent: int = 40
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        return {
            "too_short": col("n_words") < self.min_words,
            "repeated_words": _exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
        }

    def failures(self) -> dict[str, Column]:
        return self.base_failures() | {
            "symbols": _exceeds_percent(
                "n_symbols", self.max_symbols_per_100_words, "n_words"
            ),
            "repeated_lines": _exceeds_percent(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
            "capitals": _exceeds_percent(
                "n_capitals", self.max_capital_percent, "word_chars"
            ),
        }


def evaluate_documents(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its metrics, failed rules and host status.

    ``origin`` names a column of URLs or host names. A document is ``kept`` if it passes all rules
    and its host isn't blocked; ``base_failed`` flags documents that are too short or too repetitive.

    Null text has no words and fails. Documents without an origin skip the host check. Duplicate
    rows and rows with a null id are evaluated and counted like any other, and other columns are
    ignored. Text is never shuffled, and large hosts are partially aggregated within each task.
    """
    docs_with_host = docs.select("doc_id", host_name(col(origin)).alias("host"), "text")
    schema = "doc_id bigint, host string, " + ", ".join(
        f"{name} bigint" for name in METRIC_COLUMNS
    )
    failed_rules = [
        when(condition, name) for name, condition in rules.failures().items()
    ]
    metrics = checkpoint(
        map_texts(docs_with_host, _compute_metrics, schema, ("doc_id", "host"))
    ).select(
        "doc_id",
        *METRIC_COLUMNS,
        greatest(*rules.base_failures().values()).alias("base_failed"),
        array_compact(array(*failed_rules)).alias("failed_rules"),
        "host",
    )
    host_stats = evaluate_hosts(metrics, rules.max_host_failure_rate)
    host_lookup = broadcast_if_small(
        host_stats.select("host", "host_failure_rate", "host_blocked")
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return metrics.join(host_lookup, "host", "left").select(
        *metrics.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def evaluate_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each host's document count, failure count, smoothed failure rate and blocked flag."""
    host_stats = checkpoint(
        evaluated_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = F.round((col("failures") + alpha) / (col("documents") + alpha + beta), 9)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates using the method of moments.

    Hosts are weighted equally regardless of size. Sampling variance, which inflates the spread of
    small hosts' rates, is subtracted first.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = PRIOR_STRENGTHS
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def host_name(origin: Column) -> Column:
    """Return a URL's host, or else the value itself, lowercased and without a leading ``www.``."""
    value = trim(origin.cast("string"))
    host = lower(coalesce(try_parse_url(value, lit("HOST")), value))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def _compute_metrics(block: TextBlock) -> Columns:
    words = block.words()
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    doc_lines = [
        list(filter(bytes.strip, block.text(row).split(b"\n")))
        for row in range(len(block))
    ]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(block.bounds)
        - block.count(block.blanks() | block.continuations()),
        "n_symbols": block.count(is_symbol[block.data]),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in doc_lines],
        "n_repeat_words": _count_repeated_words(block, words),
        "n_lines": [len(lines) for lines in doc_lines],
        "n_capitals": block.count(block.between("A", "Z")),
    }


def _count_repeated_words(block: TextBlock, words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    rows = lengths_to_parent_indices(words.counts)
    ngram_hashes = RangeHasher(block.word_hashes(words)).sliding(REPEAT_WINDOW)
    starts = np.flatnonzero(rows[: len(ngram_hashes)] == rows[REPEAT_WINDOW - 1 :])
    doc_ngram_keys = ngram_hashes[starts] + rows[starts].astype(np.uint64)
    _, ngram_ids, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(rows), bool)
    covered[starts[counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(rows[covered], minlength=len(block))
