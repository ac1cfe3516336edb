"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words, and each window is represented as a set
of (shingle, offset) pairs. A document span matches a window if it has enough of those shingles at
the same offsets. By default all are required, which is an exact match.

With a window's shingles sorted by ascending corpus frequency, a span missing at most ``k`` of them
must contain one of the first ``k + 1`` (Chaudhuri, Ganti and Kaushik, ICDE 2006). Only this prefix
is joined to the documents, so common phrases generate no candidates. Candidates are then filtered
by length and position, and verified against the actual words.

Words are runs of ASCII alphanumeric and non-ASCII characters. Only A to Z are lowercased.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from spendlens.llm.bloom import BloomFilter
from spendlens.llm.identity import (
    IDENTITY_COLUMNS,
    select_with_row_id,
    exclude_documents,
)
from spendlens.llm.spans import let, merge_spans
from spendlens.llm.texts import RangeHasher, Texts, Words, concat_ranges, iter_slices
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class MatchingConfig:
    """Window sizes and thresholds for contamination matching.

    An item shorter than ``window_words`` forms a single window, and a window shorter than
    ``shingle_words`` forms a single shingle. A match requires ``containment_percent`` of a window's
    shingles. A document is contaminated if matches cover at least one word and at least
    ``contaminated_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment_percent: int = 100
    contaminated_percent: int = 5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Compute benchmark overlap for each document row.

    Returns the identity columns, ``n_words``, ``n_hit``, ``hit_spans``, ``items`` and
    ``contaminated``. Spans are zero-based, end-exclusive word ranges. ``items`` holds the sorted,
    distinct ``item_id`` values of matched benchmark items; items with a null ID count toward hits
    but are not listed. Null text is treated as empty in both inputs, and neither has a size limit.
    """
    item_windows = materialize(_build_windows(benchmark, config.window_words))
    shingles = materialize(
        _build_shingles(item_windows.select("window").distinct(), config)
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    frequencies = _count_shingle_frequencies(
        documents, BloomFilter.of(shingles.select("shingle")), widths
    )
    prefixes = materialize(_select_prefix_shingles(shingles, frequencies, config))
    prefix_filter = BloomFilter.of(prefixes.select("shingle"))
    probed_docs = materialize(
        _probe_documents(documents, prefix_filter, widths, config.window_words)
    )

    matches = _find_window_matches(probed_docs, prefixes)
    hit_spans = matches.groupBy("row").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("hit_spans")
    )
    item_matches = skew_join(
        matches.select("row", "window").distinct(), item_windows, "window"
    )
    items = item_matches.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("items")
    )

    spans = coalesce("hit_spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )
    meets_threshold = 100 * n_hit >= config.contaminated_percent * col("n_words")
    return (
        probed_docs.join(hit_spans, "row", "left")
        .join(items, "row", "left")
        .select(
            *IDENTITY_COLUMNS,
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("hit_spans"),
            coalesce("items", array()).alias("items"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Drop contaminated documents, preserving all columns and any remaining duplicate rows."""
    report = find_contamination(documents, benchmark, config)
    return exclude_documents(
        documents, materialize(report.filter("contaminated").select(*IDENTITY_COLUMNS))
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with words joined by single spaces."""

    def build_sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, window_words))
        )

    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    window = explode(
        let(regexp_extract_all(lowercased, lit(_WORD), 0), build_sliding_windows)
    )
    return (
        benchmark.select("item_id", window.alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _build_shingles(windows: DataFrame, config: MatchingConfig) -> DataFrame:
    """Explode each ``window`` of ``length`` words into ``shingle``, ``offset``, ``width`` rows."""

    def generate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Texts.of(batch["window"]).words()
            lengths = np.diff(words.bounds)
            widths = np.minimum(lengths, config.shingle_words)
            counts = lengths - widths + 1
            rows = np.repeat(np.arange(len(batch)), counts)
            offsets = concat_ranges(0, counts)
            start_indices = words.bounds[rows] + offsets
            starts = words.offsets[start_indices]
            ends = words.offsets[start_indices + widths[rows]]
            yield pa.record_batch(
                {
                    "window": batch["window"].take(rows),
                    "length": lengths[rows],
                    "shingle": RangeHasher(words.data)(starts, ends).view(np.int64),
                    "offset": offsets,
                    "width": widths[rows],
                }
            )

    return windows.mapInArrow(
        generate_shingles,
        "window string, length long, shingle long, offset long, width long",
    )


def _count_shingle_frequencies(
    documents: DataFrame, bloom_filter: BloomFilter, widths: list[int]
) -> DataFrame:
    """Compute the corpus ``frequency`` of each document ``shingle`` passing the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_slices(batch["text"]):
                _, hashes = _find_candidate_shingles(
                    texts.lowered().words(_SEPARATORS), bloom_filter, widths
                )
                shingles, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"shingle": shingles, "count": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Select each window's least frequent shingles, with its minimum overlap as ``required``.

    Shingles absent from the corpus count toward the prefix length but are dropped, since they
    cannot match in the join.
    """
    n_shingles = col("length") - col("width") + 1
    min_overlap = greatest(ceil(n_shingles * config.containment_percent / 100), lit(1))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        skew_join(shingles, frequencies, "shingle", "left")
        .withColumns({"rank": row_number().over(by_frequency), "required": min_overlap})
        .filter(
            (col("rank") <= n_shingles - col("required") + 1)
            & col("frequency").isNotNull()
        )
        .drop("rank", "frequency")
    )


def _probe_documents(
    documents: DataFrame,
    bloom_filter: BloomFilter,
    widths: list[int],
    window_words: int,
) -> DataFrame:
    """Return each row's ``n_words`` and ``probes`` (candidate shingles with their context)."""

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_slices(batch["text"]):
                words = texts.lowered().words(_SEPARATORS)
                positions, hashes = _find_candidate_shingles(
                    words, bloom_filter, widths
                )
                rows = np.searchsorted(words.bounds, positions, "right") - 1
                starts = np.maximum(positions - window_words + 1, words.bounds[rows])
                ends = np.minimum(positions + window_words, words.bounds[rows + 1])
                probes = {
                    "shingle": hashes,
                    "position": positions - words.bounds[rows],
                    "context_start": starts - words.bounds[rows],
                    "context": words.joined(starts, ends - starts).cast(pa.binary()),
                }
                yield pa.record_batch(
                    {
                        name: batch[name].slice(row_offset, len(texts))
                        for name in ("row", *IDENTITY_COLUMNS)
                    }
                    | {
                        "n_words": np.diff(words.bounds),
                        "probes": pa.ListArray.from_arrays(
                            np.searchsorted(positions, words.bounds),
                            pa.record_batch(probes).to_struct_array(),
                        ),
                    }
                )

    return select_with_row_id(documents).mapInArrow(
        extract_probes,
        "row long, doc_id long, text_hash long, n_words long, probes array<struct<"
        "shingle: long, position: long, context_start: long, context: binary>>",
    )


def _find_candidate_shingles(
    words: Words, bloom_filter: BloomFilter, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word positions and hashes of shingles passing the Bloom filter, sorted by position."""
    hasher = RangeHasher(words.data)
    candidates = [np.zeros((2, 0), np.int64)]
    for width in widths:
        _, start_indices = words.runs(width)
        hashes = hasher(
            words.offsets[start_indices], words.offsets[start_indices + width]
        )
        mask = bloom_filter.may_contain(hashes)
        candidates.append(np.stack([start_indices[mask], hashes[mask].view(np.int64)]))
    positions, hashes = np.concatenate(candidates, axis=1)
    order = np.argsort(positions)
    return positions[order], hashes[order]


def _find_window_matches(probed_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row``, ``window``, ``start`` and ``end`` for each span that matches a window."""
    probes = probed_docs.select("row", "n_words", inline("probes"))
    start = col("position") - col("offset")
    length = col("length")
    is_long_enough = length <= col("n_words")
    is_in_bounds = (start >= 0) & (start + length <= col("n_words"))

    def count_shared_shingles(word_matches: Column) -> Column:
        offsets = sequence(lit(1), length - col("width") + 1)
        return size(
            F.filter(
                offsets,
                lambda offset: array_min(F.slice(word_matches, offset, col("width"))),
            )
        )

    context = split(col("context").cast("string"), " ")
    span_words = F.slice(context, start - col("context_start") + 1, length)
    word_matches = zip_with(
        span_words, split("window", " "), lambda left, right: left == right
    )
    overlap = when(
        is_long_enough & is_in_bounds, let(word_matches, count_shared_shingles)
    )
    return (
        skew_join(probes, prefixes, "shingle")
        .filter(overlap >= col("required"))
        .select("row", "window", start.alias("start"), (start + length).alias("end"))
    )
