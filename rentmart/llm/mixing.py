"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), scales the cells' sampling probabilities to each
dimension's targets in turn until they converge. Each document is then sampled with its cell's
probability.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from rentmart.llm.texts import Columns, TextBlock, map_texts, lengths_to_parent_indices
from rentmart.operators.joins import broadcast_if_small, fits_in_memory, join_null_safe
from rentmart.sources.workspace import checkpoint

# Shorter words are mostly function words, which indicate the language rather than the topic.
CONTENT_WORD_BYTES = 5
SAMPLING_RESOLUTION = 1 << 53


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling ``token_share`` of all tokens, weighted along each dimension.

    ``targets`` maps a dimension to the weights of its values; omitted values get zero weight.
    In a dimension without targets, a value's weight is its token count to the power ``smoothing``,
    which upweights rare values: 1 preserves the original shares and 0 makes them uniform.
    """

    dimensions: Sequence[str] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[object, float]] = field(default_factory=dict)
    token_share: float = 0.5
    smoothing: float = 0.5
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 1000


def describe_documents(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Return doc_id, source, lang, ``topic`` and ``n_tokens`` (word count) for each input row.

    Intended for corpora without topic labels. A text's content word counts are projected onto
    ``n_topics`` random axes, and the axis with the largest magnitude is its topic, so texts with
    similar vocabulary tend to share one. A text without content words gets topic 0, and a null
    text is treated as empty.
    """

    def describe_block(block: TextBlock) -> Columns:
        words = block.words()
        is_content_word = words.ends - words.starts >= CONTENT_WORD_BYTES
        hashes = block.word_hashes(words, lower=True)[is_content_word].view(np.int64)
        buckets = (
            lengths_to_parent_indices(words.counts)[is_content_word] * n_topics
            + hashes % n_topics
        )
        projections = np.bincount(
            buckets, np.sign(hashes), len(block) * n_topics
        ).reshape(-1, n_topics)
        return {"topic": np.abs(projections).argmax(axis=1), "n_tokens": words.counts}

    schema = "doc_id bigint, source string, lang string, topic bigint, n_tokens bigint"
    return map_texts(docs, describe_block, schema, ("doc_id", "source", "lang"))


def sample_mixture(doc_features: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each row's doc_id, dimensions, n_tokens, ``probability`` and ``sampled`` flag.

    Sampling is without replacement, so a value with too few tokens is included in full and falls
    short of its target. The random draw depends only on the id and the seed: duplicate rows each
    count towards the totals and share the same draw, as do rows with a null id. Null is a regular
    dimension value, a null token count is treated as 0, and a cell without tokens is never
    sampled. Other columns are ignored.
    """
    dimensions = list(mixture.dimensions)
    df = checkpoint(doc_features.select("doc_id", *dimensions, "n_tokens"))
    cells = broadcast_if_small(
        calibrate(df, mixture).select(*dimensions, "probability")
    )
    uniform_draw = (
        pmod(xxhash64("doc_id", lit(mixture.seed)), lit(SAMPLING_RESOLUTION))
        / SAMPLING_RESOLUTION
    )
    return join_null_safe(df, cells, dimensions).select(
        *df.columns, "probability", (uniform_draw < col("probability")).alias("sampled")
    )


def calibrate(doc_features: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each cell's ``tokens`` and sampling ``probability``; warn if raking doesn't converge.

    If the cell table is small enough to broadcast, it is raked in memory on the driver. Otherwise
    the same steps run as distributed aggregations and joins.
    """
    tokens = coalesce(F.sum("n_tokens"), lit(0)).alias("tokens")
    totals = cells = checkpoint(doc_features.groupBy(*mixture.dimensions).agg(tokens))
    for dimension in mixture.dimensions:
        cells = join_null_safe(
            cells, _compute_target_tokens(totals, dimension, mixture), [dimension]
        )
    initial_probability = when(
        col("tokens") > 0, float(min(mixture.token_share, 1))
    ).otherwise(0.0)
    cells = checkpoint(cells.withColumn("probability", initial_probability))

    rake = _rake_in_memory if fits_in_memory(cells) else _rake_distributed
    raked, max_delta = rake(cells, mixture)
    if max_delta > mixture.tolerance:
        warnings.warn(
            f"Raking still moved a probability by {max_delta:.2g}", stacklevel=2
        )
    probability = F.round("probability", 9).alias("probability")
    return raked.select(*mixture.dimensions, "tokens", probability)


def _compute_target_tokens(
    cells: DataFrame, dimension: str, mixture: Mixture
) -> DataFrame:
    """Return the sample's target token count for each value of ``dimension``."""
    weight = when(col("tokens") > 0, F.pow("tokens", mixture.smoothing))
    if dimension in mixture.targets:
        weight = lit(None)
        for value, target_weight in mixture.targets[dimension].items():
            weight = when(
                col(dimension).eqNullSafe(value), float(target_weight)
            ).otherwise(weight)
    marginals = (
        cells.groupBy(dimension)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", coalesce(weight, lit(0.0)))
    )
    (tokens_per_weight,) = marginals.agg(
        try_divide(F.sum("tokens"), F.sum("weight"))
    ).first()
    target = col("weight") * (tokens_per_weight or 0.0) * mixture.token_share
    return marginals.select(dimension, target.alias(f"{dimension}_target"))


def _rake_in_memory(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    probability = table["probability"].to_numpy()
    marginals = [
        (
            table[dimension]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy(),
            table[f"{dimension}_target"].to_numpy(),
        )
        for dimension in mixture.dimensions
    ]
    for _ in range(mixture.max_sweeps):
        prev_probability = probability
        for codes, target in marginals:
            expected_tokens = np.bincount(codes, tokens * probability)[codes]
            factor = np.divide(
                target,
                expected_tokens,
                out=np.zeros(len(expected_tokens)),
                where=expected_tokens > 0,
            )
            probability = np.minimum(probability * factor, 1)
        if (
            max_delta := np.abs(probability - prev_probability).max(initial=0)
        ) <= mixture.tolerance:
            break
    raked = table.drop_columns("probability").append_column(
        "probability", [probability]
    )
    return cells.sparkSession.createDataFrame(raked), max_delta


def _rake_distributed(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    probability = col("probability")
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("before", probability)
        for dimension in mixture.dimensions:
            expected_tokens = cells.groupBy(dimension).agg(
                F.sum(col("tokens") * probability).alias("drawn")
            )
            factor = coalesce(try_divide(f"{dimension}_target", "drawn"), lit(0.0))
            cells = checkpoint(
                join_null_safe(cells, expected_tokens, [dimension])
                .withColumn("probability", least(probability * factor, lit(1.0)))
                .drop("drawn")
            )
        max_delta = (
            cells.agg(F.max(F.abs(probability - col("before")))).first()[0] or 0.0
        )
        if max_delta <= mixture.tolerance:
            break
    return cells, max_delta
