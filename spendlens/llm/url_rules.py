"""Allow or block URLs using a site list and association rules mined from labelled URLs.

The site list takes precedence. For URLs it does not cover, FP-growth mines frequent token itemsets
from the URLs labelled bad, and those that meet the confidence threshold become blocking rules.
"""

import string
from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_HOST, _PATH, _QUERY = 1, 2, 3
_GROUP_TOKENS = 3
_RULE_SCHEMA = (
    "antecedent array<string>, token string, support bigint, confidence double"
)


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least a ``min_support`` fraction of the bad URLs, and no fewer than
    ``min_count``. At least a ``min_confidence`` fraction of the labelled URLs it matches must be
    bad. Its antecedent has at most ``rule_tokens`` tokens.
    """

    min_support: float = 0.001
    min_count: int = 5
    min_confidence: float = 0.7
    rule_tokens: int = 3


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``), or empty."""
    return translate(
        _extract_url_part(url, _HOST), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``), or an empty string."""
    return _extract_url_part(url, _PATH)


def tokenize_url(url: Column) -> Column:
    """Split host, path and query into distinct lowercase alphabetic tokens like ``host:casino``."""

    def tokenize_part(name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    parts = (
        tokenize_part("host", _HOST),
        tokenize_part("path", _PATH),
        tokenize_part("query", _QUERY),
    )
    return array_distinct(concat(*parts))


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and boolean ``is_bad``, skipping null labels.

    Each rule has a sorted ``antecedent``, its rarest ``token``, its ``support`` (the number of
    matching bad URLs) and its ``confidence``. Rules that are supersets of another rule are pruned.
    Input rows are not deduplicated. The result is empty if there are no bad URLs.
    """
    urls = labelled_urls.filter(col("is_bad").isNotNull()).select(
        "is_bad", sort_array(tokenize_url(col("url"))).alias("tokens")
    )
    baskets = materialize(
        urls.groupBy("tokens").agg(
            count_if("is_bad").alias("bad"), count("*").alias("all")
        )
    )
    bad_url_count = baskets.agg(F.sum("bad")).first()[0] or 0
    min_count = max(config.min_count, ceil(config.min_support * bad_url_count), 1)
    frequent_tokens = materialize(
        baskets.select(explode("tokens").alias("token"), "bad", "all")
        .groupBy("token")
        .agg(F.sum("bad").alias("token_bad"), F.sum("all").alias("token_all"))
        .filter(col("token_bad") >= min_count)
    )
    if frequent_tokens.isEmpty():
        return labelled_urls.sparkSession.createDataFrame([], _RULE_SCHEMA)

    # Don't combine tokens that are rules on their own, since the longer rules would be redundant.
    is_confident = col("token_bad") / col("token_all") >= config.min_confidence
    singletons = frequent_tokens.filter(is_confident).select(
        explode(array_repeat(array("token"), min_count))
    )
    combinations = _build_transactions(
        baskets, frequent_tokens.filter(~is_confident), min_count, config.rule_tokens
    )
    transactions = materialize(combinations.union(singletons))
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_count - 0.5) / transactions.count(),
        numPartitions=int(
            labelled_urls.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        size("items") <= config.rule_tokens
    )
    candidate_rules = (
        skew_join(
            itemsets.withColumn("token", explode("items")), frequent_tokens, "token"
        )
        .groupBy(sort_array("items").alias("antecedent"))
        .agg(min_by("token", struct("token_all", "token")).alias("token"))
    )
    confident_rules = materialize(
        _match_rules(baskets, candidate_rules)
        .groupBy("antecedent", "token")
        .agg(
            F.sum("bad").alias("support"),
            (F.sum("bad") / F.sum("all")).alias("confidence"),
        )
        .filter(
            (col("support") >= min_count) & (col("confidence") >= config.min_confidence)
        )
    )
    return materialize(
        confident_rules.join(
            _find_redundant_antecedents(confident_rules), "antecedent", "left_anti"
        )
    )


def classify_urls(pages: DataFrame, sites: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host``, ``path`` and ``verdict`` for each row's ``url``.

    ``sites`` has a lowercase ``host``, a ``path`` and a ``verdict``. An entry matches URLs on its
    host or any subdomain by path prefix. The longest match sets the verdict and is returned as
    ``rule``, with ties resolved in favour of blocking. Entries containing nulls are ignored. Other
    URLs are blocked if they match any of ``rules``; the match with the highest confidence is
    returned as ``mined_rule``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Output columns
    overwrite any columns of the same name in ``pages``.
    """
    url = col("url")
    urls = pages.select("url").distinct()
    rule_matches = _match_rules(
        urls.withColumn("tokens", tokenize_url(url)), rules
    ).select("url", struct("confidence", "antecedent").alias("mined"))
    best_matches = (
        _match_site_entries(urls, sites)
        .unionByName(rule_matches, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": col("listed.rule"),
        "verdict": coalesce(
            "listed.verdict", when(col("mined").isNotNull(), BLOCK).otherwise(ALLOW)
        ),
        "mined_rule": array_join("mined.antecedent", " "),
        "confidence": col("mined.confidence"),
    }
    nested_pages = pages.drop(*output_columns).select("url", struct("*").alias("page"))
    return skew_join(nested_pages, best_matches, "url", "left").select(
        "page.*", *(value.alias(name) for name, value in output_columns.items())
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _build_transactions(
    baskets: DataFrame, frequent_tokens: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Build transactions (``items``) from bad URLs to mine itemsets of up to ``max_size`` tokens.

    FP-growth would enumerate all ``2 ** n`` subsets of a frequent URL with ``n`` tokens. To avoid
    this, its frequent tokens are split into small groups, and each combination of ``max_size``
    groups becomes a transaction. No short itemset is lost, but some are overcounted, which the
    later exact count corrects. A basket is repeated at most ``min_count`` times, since that is
    enough to make it frequent.
    """
    basket_tokens = baskets.filter("bad > 0").withColumn("token", explode("tokens"))
    combinations = (
        skew_join(basket_tokens, frequent_tokens, "token", "left_semi")
        .groupBy("tokens", "bad")
        .agg(sort_array(collect_list("token")).alias("pool"))
        .withColumns({"items": array().cast("array<string>"), "group": lit(-1)})
    )
    n_groups = greatest(F.ceil(size("pool") / _GROUP_TOKENS).cast("int"), lit(max_size))
    for remaining in range(max_size, 0, -1):
        group_tokens = F.slice("pool", col("group") * _GROUP_TOKENS + 1, _GROUP_TOKENS)
        next_group = explode(sequence(col("group") + 1, n_groups - remaining))
        combinations = combinations.withColumn("group", next_group)
        combinations = combinations.withColumn("items", concat("items", group_tokens))
    copies = array_repeat("items", least("bad", lit(min_count)).cast("int"))
    return combinations.select(explode(copies).alias("items"))


def _find_redundant_antecedents(rules: DataFrame) -> DataFrame:
    """Return the antecedents that are proper supersets of another rule's antecedent."""
    antecedent = col("antecedent")
    bitmask = col("picks")
    subset_masks = sequence(lit(0), F.pow(2, size(antecedent)).cast("int") - 2)
    subsets = rules.withColumn("picks", explode(subset_masks)).select(
        antecedent,
        F.filter(antecedent, lambda _, i: getbit(bitmask, i) == 1).alias("subset"),
    )
    return skew_join(
        subsets, rules.select(antecedent.alias("subset")), "subset", "left_semi"
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose antecedent is a subset of the row's ``tokens``.

    The rules form an inverted index keyed on each rule's rarest ``token``, so a row joins to a
    rule at most once, and very common tokens produce few candidates.
    """
    candidates = skew_join(df.withColumn("token", explode("tokens")), rules, "token")
    return candidates.filter(size(array_except("antecedent", "tokens")) == 0)


def _match_site_entries(urls: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each ``url`` to its matching entries, as ``listed`` structs that sort by precedence."""
    rule = concat("host", "path")
    entries = sites.dropna(subset=["host", "path", "verdict"]).select(
        col("host").alias("domain"),
        col("path").alias("prefix"),
        struct(length(rule).alias("length"), "verdict", rule.alias("rule")).alias(
            "listed"
        ),
    )
    host = extract_host(col("url"))
    max_labels = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    domain_matches = skew_join(
        urls.withColumn("domain", explode(array_distinct(domains))), entries, "domain"
    )
    return domain_matches.filter(startswith(extract_path(col("url")), "prefix")).select(
        "url", "listed"
    )
