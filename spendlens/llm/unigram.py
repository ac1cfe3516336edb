"""A word unigram model with add-one smoothing, the baseline for the byte model in ``ppm``.

Texts are split on ASCII whitespace and ASCII letters are lowercased. Each text also gets one
end-of-text token, stored as the empty string.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log10

from spendlens.llm.texts import Texts
from spendlens.llm.token_sums import (
    COMMON_TOKENS,
    Bag,
    Tokenization,
    count_tokens,
    sum_token_scores,
)
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize


def count_words(documents: DataFrame) -> DataFrame:
    """Materialize the ``count`` per ``token``, including end-of-text. Rows are not deduplicated."""
    return materialize(count_tokens(documents, _WORD_TOKENIZATION))


def unigram_scores(
    documents: DataFrame, counts: DataFrame, max_broadcast_tokens: int = COMMON_TOKENS
) -> DataFrame:
    """Score each document with the unigram model.

    Returns the identity columns, ``n_tokens``, ``n_known``, the log10 ``score`` and
    ``train_tokens``. Null or empty text counts as a single end-of-text token. A model trained on
    no documents scores every text as zero.
    """
    total_tokens, vocabulary_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()

    def with_scores(tokens: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        return skew_join(tokens, counts, "token", "left").withColumns(
            {
                "known": count > 0,
                "score": log10((count + 1) / (total_tokens + vocabulary_size + 1)),
            }
        )

    scores = sum_token_scores(
        documents, _WORD_TOKENIZATION, counts, with_scores, max_broadcast_tokens
    )
    return scores.withColumn("train_tokens", lit(total_tokens).cast("bigint"))


def _bag_of_words(texts: Texts) -> Bag:
    words = texts.lowered().words()
    vocabulary, codes = words.encoded()
    row_indices, _ = words.runs(1)
    bag = Bag.of(
        np.append(codes, np.full(len(texts), len(vocabulary))),
        np.append(row_indices, range(len(texts))),
    )
    return replace(
        bag, distinct=pa.concat_arrays([vocabulary.cast(pa.binary()), pa.array([b""])])
    )


_WORD_TOKENIZATION = Tokenization(_bag_of_words, "binary")
