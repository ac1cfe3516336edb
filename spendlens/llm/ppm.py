"""Text scoring with prediction by partial matching (PPM) over UTF-8 bytes.

The model is a trie of byte contexts stored as a table. Each byte is predicted by the longest
preceding context in which it was observed. Every longer context first encodes an escape, whose
count is the number of distinct bytes observed in that context (method C; Moffat, 1990). Those bytes
are then excluded from shorter contexts. After the empty context, the model falls back to a uniform
distribution over the remaining bytes.

Counts are fixed after training, so a byte's code length depends only on its n-gram: the byte and
the ``order`` bytes before it. Each distinct n-gram is scored once by joining against the trie.
"""

from dataclasses import dataclass
from functools import partial
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log10,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from spendlens.llm.identity import IDENTITY_COLUMNS
from spendlens.llm.texts import Texts, sliding_window_starts
from spendlens.llm.token_sums import (
    COMMON_TOKENS,
    Bag,
    Tokenization,
    count_tokens,
    sum_token_scores,
)
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize

MAX_ORDER = 5
ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"

_NODE_KEYS = ["depth", "context"]
_EDGE_KEYS = [*_NODE_KEYS, "symbol"]


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model, stored as edge and node tables.

    ``edges`` holds the ``count`` of each ``symbol`` following each ``context`` of ``depth`` bytes.
    ``nodes`` holds each context's ``total`` count, its ``escapes`` count, and ``excluded``: the
    total count of its symbols in the next shorter context, which is subtracted after an escape.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame


def train_ppm(documents: DataFrame, order: int = 4) -> ContextTrie:
    """Train a PPM model by counting contexts of up to ``order`` bytes in ASCII-lowercased text.

    Duplicate rows are counted each time. Empty input yields a uniform distribution over bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    ngrams = count_tokens(documents, _ngram_tokenization(order))
    edges = materialize(
        _expand_contexts(ngrams, order)
        .groupBy(*_EDGE_KEYS)
        .agg(F.sum("count").alias("count"))
    )
    backoff_edges = edges.toDF(
        "shorter_depth", "shorter_context", "symbol", "shorter_count"
    )
    keyed_edges = edges.withColumn("shorter_depth", col("depth") - 1).withColumn(
        "shorter_context", _last_bytes(col("context"), col("shorter_depth"))
    )
    nodes = (
        keyed_edges.join(
            backoff_edges, ["shorter_depth", "shorter_context", "symbol"], "left"
        )
        .groupBy(*_NODE_KEYS)
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("escapes"),
            F.sum(coalesce("shorter_count", lit(1))).alias("excluded"),
        )
    )
    return ContextTrie(order, edges, materialize(nodes))


def ppm_scores(
    documents: DataFrame, trie: ContextTrie, common_tokens: int = COMMON_TOKENS
) -> DataFrame:
    """Return each row's identity columns, log10 probability (``score``) and ``bits_per_byte``.

    The end-of-text symbol is encoded and counts as a byte, so null and empty texts are also scored.
    """

    def with_scores(df: DataFrame) -> DataFrame:
        return skew_join(df, score_ngrams(df.select("token").distinct(), trie), "token")

    counts = trie.edges.filter(col("depth") == trie.order).select(
        (col("context") * ALPHABET_SIZE + col("symbol")).alias("token"), "count"
    )
    scores = sum_token_scores(
        documents, _ngram_tokenization(trie.order), counts, with_scores, common_tokens
    )
    bits = -col("score") * log2(10)
    return scores.select(
        *IDENTITY_COLUMNS, "score", (bits / col("n_tokens")).alias("bits_per_byte")
    )


def score_ngrams(ngrams: DataFrame, trie: ContextTrie) -> DataFrame:
    """Return the log10 probability (``score``) of the last byte of each distinct ``token``.

    ``known`` is true if the byte was observed in the longest context. A context's symbols are a
    superset of those of any longer context, so only the last escape matters for exclusion.
    """
    contexts = skew_join(
        _expand_contexts(ngrams, trie.order), trie.nodes, _NODE_KEYS, "left"
    )
    contexts = skew_join(contexts, trie.edges, _EDGE_KEYS, "left")
    node_stats = struct("depth", "total", "escapes", "excluded", "count")
    path = sort_array(
        collect_list(when(col("total").isNotNull(), node_stats)), asc=False
    )

    def make_state(score: Column, excluded: Column, is_coded: Column) -> Column:
        return struct(
            score.alias("score"), excluded.alias("excluded"), is_coded.alias("coded")
        )

    def update_state(acc: Column, node: Column) -> Column:
        denominator = node["total"] - acc["excluded"] + node["escapes"]
        score = acc["score"] + log10(
            coalesce(node["count"], node["escapes"]) / denominator
        )
        next_state = make_state(score, node["excluded"], node["count"].isNotNull())
        return when(acc["coded"], acc).otherwise(next_state)

    def finalize_score(acc: Column) -> Column:
        uniform_score = -log10(ALPHABET_SIZE - acc["excluded"])
        return acc["score"] + when(acc["coded"], 0.0).otherwise(uniform_score)

    initial_state = make_state(lit(0.0), lit(0).cast("bigint"), lit(False))
    return contexts.groupBy("token").agg(
        aggregate(path, initial_state, update_state, finalize_score).alias("score"),
        (count("count") > trie.order).alias("known"),
    )


def _expand_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context depth, with the keys of its trie edge."""
    return ngrams.withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    ).withColumns(
        {
            "context": _last_bytes(shiftright("token", 8), col("depth")),
            "symbol": col("token").bitwiseAND(ALPHABET_SIZE - 1),
        }
    )


def _last_bytes(packed: Column, n_bytes: Column) -> Column:
    return packed.bitwiseAND(
        call_function("shiftleft", lit(1).cast("bigint"), 8 * n_bytes) - 1
    )


def _ngram_tokenization(order: int) -> Tokenization:
    return Tokenization(partial(_bag_of_ngrams, order=order), "long")


def _bag_of_ngrams(texts: Texts, order: int) -> Bag:
    # Rolling turns all but one of a text's trailing boundary bytes into the next text's context.
    padded = texts.lowered().terminated(BOUNDARY * (order + 1))
    data = np.roll(padded.data, order)
    rows, starts = sliding_window_starts(padded.bounds, order + 1)
    ngrams = np.zeros(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    return Bag.of(ngrams[starts], rows)
