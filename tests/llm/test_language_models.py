import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftright

from spendlens.llm import jobs
from spendlens.llm.ppm import ppm_scores, score_ngrams, train_ppm
from spendlens.llm.unigram import count_words, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)

TRAINING_ROWS = [(n, generate_text(n, 60)) for n in range(12)] + [
    (None, None),
    (50, "x" * 100),
    (50, "x" * 100),
]


def count_ngrams(text: str | None, order: int) -> Counter:
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


def reference_ppm(texts: list[str | None], order: int):
    """Return a log10 probability scorer using textbook PPM method C with symbol exclusion."""
    trie = defaultdict(Counter)
    for text in texts:
        for ngram, count in count_ngrams(text, order).items():
            for start in range(order + 1):
                trie[ngram[start:-1]][ngram[-1]] += count

    def probability(ngram: bytes) -> float:
        excluded, escape_prob = set(), 1.0
        for counts in filter(
            None, (trie[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if ngram[-1] in counts:
                return escape_prob * counts[ngram[-1]] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * log10(probability(g)) for g, n in count_ngrams(text, order).items()
    )


def reference_unigram(texts: list[str | None]):
    counts = Counter(
        token for text in texts for token in [*split_words(ascii_lower(text)), None]
    )
    total = counts.total()

    def score(text: str | None) -> tuple:
        token_counts = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        log_prob = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), total, log_prob

    return score


@pytest.mark.parametrize("order, common_tokens", [(0, 1000), (2, 100), (5, 0)])
def test_ppm_scores_match_reference_for_any_broadcast_size(spark, order, common_tokens):
    rows = EDGE_CASE_ROWS + TRAINING_ROWS[:3]
    score = reference_ppm([text for _, text in TRAINING_ROWS], order)
    with settings(spark, NO_BROADCAST_CONF):
        trie = train_ppm(make_documents_df(spark, TRAINING_ROWS), order)
        actual = collect_rows(
            ppm_scores(make_documents_df(spark, rows), trie, common_tokens),
            "doc_id",
            "score",
        )
    expected = [(doc_id, score(text)) for doc_id, text in rows]
    assert_same_rows(
        *(sorted(scores, key=lambda row: row[1]) for scores in (actual, expected))
    )


def test_next_byte_probabilities_sum_to_one_for_any_context(spark):
    contexts = [
        int.from_bytes(context) for context in (b"xxx", b"\xff\xff\xff", b"?ba", b"???")
    ]
    tokens = explode(array(*(col("id") + 256 * context for context in contexts)))
    scores_df = score_ngrams(
        spark.range(256).select(tokens.alias("token")),
        train_ppm(make_documents_df(spark, TRAINING_ROWS), 3),
    )
    totals_df = scores_df.groupBy(shiftright("token", 8)).agg(
        F.sum(F.pow(10, "score")).alias("total")
    )
    assert_same_rows(collect_rows(totals_df, "total"), [(1.0,)] * 4)


@pytest.mark.parametrize("common_tokens", [0, 30, 10_000])
def test_unigram_scores_match_reference_for_any_broadcast_size(spark, common_tokens):
    rows = EDGE_CASE_ROWS + TRAINING_ROWS
    score = reference_unigram([text for _, text in TRAINING_ROWS])
    scores_df = unigram_scores(
        make_documents_df(spark, rows),
        count_words(make_documents_df(spark, TRAINING_ROWS)),
        common_tokens,
    )
    actual = collect_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "score"
    )
    expected = [(doc_id, *score(text)) for doc_id, text in rows]
    assert_same_rows(
        *(sorted(scores, key=lambda row: row[-1]) for scores in (actual, expected))
    )


def test_models_handle_empty_training_and_scoring_input(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "ab")])
    trie = train_ppm(empty_df)
    counts = count_words(empty_df)
    assert_same_rows(
        collect_rows(ppm_scores(single_doc_df, trie), "bits_per_byte"), [(8.0,)]
    )
    assert collect_rows(
        unigram_scores(single_doc_df, counts), "n_tokens", "n_known", "score"
    ) == [(2, 0, 0.0)]
    assert (
        ppm_scores(empty_df, trie).count()
        == unigram_scores(empty_df, counts).count()
        == 0
    )


def test_report_fits_on_training_split_and_scores_all_documents(spark, small_sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_sample, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    score_unigram = reference_unigram(training_texts)
    score_ppm = reference_ppm(training_texts, 4)
    actual = collect_rows(jobs.language_model_scores(spark, str(small_sample)))
    expected = [
        (doc_id, doc_id in held_out_ids, *score_unigram(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    held_out_scores = [(row[0], row[6]) for row in actual if row[1]]
    assert_same_rows(
        held_out_scores, [(doc_id, score_ppm(texts[doc_id])) for doc_id in held_out_ids]
    )
