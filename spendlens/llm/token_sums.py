"""Count the tokens in a corpus and sum per-token scores for each document.

The vocabulary grows with the corpus, so it cannot be broadcast, and a plain shuffle join would be
skewed by tokens such as "the". Instead, a bounded number of the most frequent tokens is broadcast
and scored map-side, which covers most occurrences and all hot keys. The remaining tokens go through
a shuffle join, so every token is scored exactly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    when,
)

from spendlens.llm.identity import IDENTITY_COLUMNS, select_with_row_id
from spendlens.llm.texts import ROW_BITS, Texts, lengths_to_offsets, iter_slices
from spendlens.sources.scratch import materialize

COMMON_TOKENS = 1 << 19
# Longer tokens are never broadcast, which bounds the broadcast size in bytes as well as rows.
COMMON_TOKEN_BYTES = 32


@dataclass(frozen=True)
class Bag:
    """Sparse token counts: ``distinct[which[i]]`` occurs ``counts[i]`` times in row ``rows[i]``."""

    distinct: pa.Array
    which: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, row_indices: np.ndarray) -> "Bag":
        """Build a bag from the integer code and row index of each token occurrence."""
        pairs, counts = np.unique(
            codes.astype(np.int64) << ROW_BITS | row_indices, return_counts=True
        )
        tokens = pairs >> ROW_BITS
        is_new = np.diff(tokens, prepend=-1) != 0
        return cls(
            pa.array(tokens[is_new]),
            is_new.cumsum() - 1,
            pairs % (1 << ROW_BITS),
            counts,
        )


@dataclass(frozen=True)
class Tokenization:
    bag: Callable[[Texts], Bag]
    token_type: str


def count_tokens(documents: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Return each distinct ``token`` and its ``count`` across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_slices(batch["text"]):
                bag = tokenization.bag(texts)
                counts = np.bincount(bag.which, bag.counts).astype(np.int64)
                yield pa.record_batch({"token": bag.distinct, "count": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, f"token {tokenization.token_type}, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def sum_token_scores(
    documents: DataFrame,
    tokenization: Tokenization,
    counts: DataFrame,
    with_scores: Callable[[DataFrame], DataFrame],
    max_broadcast_tokens: int = COMMON_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` and ``score`` for each row.

    ``with_scores`` adds ``score`` and ``known`` to a DataFrame with a ``token`` column. ``counts``
    and ``max_broadcast_tokens`` only control which tokens are broadcast, not the result.
    """
    candidates = (
        counts.filter(octet_length(col("token").cast("string")) <= COMMON_TOKEN_BYTES)
        .withColumn("scale", floor(log2("count")))
        .select("token", "scale")
    )
    common_tokens = candidates.filter(
        col("scale") >= _find_count_threshold(candidates, max_broadcast_tokens)
    )
    common_scores = (
        with_scores(common_tokens.select("token"))
        .select("token", "score", "known")
        .toArrow()
    )
    partial_sums = materialize(
        _score_common_tokens(documents, tokenization, common_scores)
    )
    rare_sums = (
        with_scores(partial_sums.select("row", inline("rest")))
        .groupBy("row")
        .agg(
            F.sum(when(col("known"), col("times"))).alias("rest_known"),
            F.sum(col("score") * col("times")).alias("rest_score"),
        )
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        *IDENTITY_COLUMNS,
        "n_tokens",
        (col("n_known") + coalesce("rest_known", lit(0))).alias("n_known"),
        (col("score") + coalesce("rest_score", lit(0.0))).alias("score"),
    )


def _find_count_threshold(tokens: DataFrame, max_tokens: int) -> int:
    """Return the lowest log2 count threshold that selects at most ``max_tokens`` tokens.

    The histogram has at most 64 buckets, so it is safe to collect.
    """
    cumulative_count = 0
    for scale, count in sorted(tokens.groupBy("scale").count().collect(), reverse=True):
        cumulative_count += count
        if cumulative_count > max_tokens:
            return scale + 1
    return 0


def _score_common_tokens(
    documents: DataFrame, tokenization: Tokenization, common_scores: pa.Table
) -> DataFrame:
    """Sum each row's common token scores, and return its unscored tokens in ``rest``."""
    broadcast_scores = documents.sparkSession.sparkContext.broadcast(
        common_scores.combine_chunks()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, scores, known = (column.to_numpy() for column in broadcast_scores.value)
        # Lookup misses get index -1, so append a sentinel that adds nothing to the sums.
        index, scores, known = (
            pd.Index(tokens),
            np.append(scores, 0.0),
            np.append(known, False),
        )
        for batch in batches:
            for start_row, texts in iter_slices(batch["text"]):
                bag = tokenization.bag(texts)
                positions = index.get_indexer(
                    bag.distinct.to_numpy(zero_copy_only=False)
                )[bag.which]
                rare_indices = np.flatnonzero(positions < 0)
                rare_indices = rare_indices[np.argsort(bag.rows[rare_indices])]
                rare_tokens = {
                    "token": bag.distinct.take(bag.which[rare_indices]),
                    "times": bag.counts[rare_indices],
                }
                n_tokens, n_known, score, n_rare = (
                    np.bincount(bag.rows, weights, len(texts))
                    for weights in (
                        bag.counts,
                        bag.counts * known[positions],
                        bag.counts * scores[positions],
                        positions < 0,
                    )
                )
                yield pa.record_batch(
                    {
                        name: batch[name].slice(start_row, len(texts))
                        for name in ("row", *IDENTITY_COLUMNS)
                    }
                    | {
                        "n_tokens": n_tokens.astype(np.int64),
                        "n_known": n_known.astype(np.int64),
                        "score": score,
                        "rest": pa.ListArray.from_arrays(
                            lengths_to_offsets(n_rare),
                            pa.record_batch(rare_tokens).to_struct_array(),
                        ),
                    }
                )

    return select_with_row_id(documents).mapInArrow(
        score_partition,
        "row long, doc_id long, text_hash long, n_tokens long, n_known long, score double, "
        f"rest array<struct<token: {tokenization.token_type}, times: long>>",
    )
