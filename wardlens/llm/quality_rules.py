"""Heuristic document quality rules, with host-level rejection based on failure rates.

Words are delimited by ASCII whitespace. The two base rules reject a document directly if it has
too few words or too many words in repeated passages. Two further rules, on symbols and duplicate
lines, only contribute to its host's failure rate. If that rate still exceeds the limit after
shrinkage towards the mean across hosts, all of the host's documents are rejected.

Only built-in Spark SQL functions are used, and computing the signals does not shuffle any text.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.columns import bind, documents, restore_original_rows
from wardlens.plans.frames import get_shuffle_partitions
from wardlens.plans.groups import HotKeys
from wardlens.plans.lookups import fits_broadcast, salted_join
from wardlens.plans.scratch import checkpoint_to_parquet

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class RuleThresholds:
    """Rule thresholds. Percentages are integers so that comparisons at a threshold are exact."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5
    # Minimum prior weight, in documents, regardless of the variance between hosts.
    min_prior_documents: float = 10.0


class BetaPrior(NamedTuple):
    """A beta distribution with mean ``rate`` and concentration (alpha + beta) ``weight``."""

    rate: float
    weight: float


def apply_rules(docs: DataFrame, rules: RuleThresholds = RuleThresholds()) -> DataFrame:
    """Evaluate the rules on rows with ``doc_id``, ``text`` and ``source`` (a host name or URL).

    Return ``doc_id``, the ``SIGNALS``, ``base_failed``, ``kept``, ``host``, the smoothed
    ``host_failure_rate`` and ``host_rejected``.

    Every row is evaluated on its full text and counted, including duplicates and rows with a null
    id. Null or empty text has no words and fails. A null or blank source has no host, so only the
    base rules apply. A rate exactly at the threshold passes. Empty input produces no rows.
    """
    signals_df = checkpoint_to_parquet(compute_signals(docs, rules))
    joined_df = _join_hosts(signals_df, evaluate_hosts(signals_df, rules), "left")
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined_df.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~F.col("base_failed") & ~host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def filter_by_rules(
    docs: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, with their original columns."""
    signals_df = checkpoint_to_parquet(compute_signals(docs, rules, keep_row=True))
    rejected_hosts_df = evaluate_hosts(signals_df, rules).filter("host_rejected")
    return restore_original_rows(
        _join_hosts(signals_df.filter("NOT base_failed"), rejected_hosts_df, "anti"),
        docs,
    )


def compute_signals(
    docs: DataFrame, rules: RuleThresholds = RuleThresholds(), keep_row: bool = False
) -> DataFrame:
    """Compute each row's ``host``, quality signals, ``base_failed`` and ``failed`` (any rule).

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the non-blank lines
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by an n-gram that
    occurs more than once, including its first occurrence.
    """
    docs_df = documents(docs, keep_row, source="string")
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    signals = bind(
        words,
        lambda words: bind(lines, lambda lines: _signals_struct(words, lines, rules)),
    )
    # The inline generator ensures the signals are computed once, however many columns use them.
    signals_df = docs_df.select(
        "*", _extract_host().alias("host"), F.inline(F.array(signals))
    )

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbol_percent, "word_chars")
        | exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    failure_flags = {"base_failed": base_failed, "failed": failed}
    return signals_df.drop("text", "source").withColumns(failure_flags)


def evaluate_hosts(
    signals_df: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return per-host document and failure counts, posterior mean rate and rejection flag."""
    hosts_df = checkpoint_to_parquet(
        signals_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior = fit_prior(hosts_df, rules.min_prior_documents)
    posterior_rate = (F.col("failures") + prior.rate * prior.weight) / (
        F.col("documents") + prior.weight
    )
    return hosts_df.withColumns(
        {
            "host_failure_rate": posterior_rate,
            "host_rejected": posterior_rate > rules.max_host_failure_rate,
        }
    )


def fit_prior(hosts_df: DataFrame, min_weight: float) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, weighting hosts equally.

    A host's observed rate has variance ``p (1 - p) (1/n + (1 - 1/n) / (weight + 1))``. If there is
    no overdispersion, the prior weight falls back to the mean number of documents per host.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size, mean_size = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents")), F.avg("documents")
    ).first()
    if mean is None:
        return BetaPrior(0.0, min_weight)
    overdispersion = (
        variance / (mean * (1 - mean)) - mean_inverse_size if variance else 0.0
    )
    weight = (
        (1 - mean_inverse_size) / overdispersion - 1
        if overdispersion > 0
        else mean_size
    )
    return BetaPrior(mean, max(weight, min_weight))


def _extract_host() -> Column:
    source = F.trim("source")
    hostname = F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), source))
    return bind(
        F.regexp_replace(hostname, r"^www\.|\.$", ""),
        lambda host: F.when(host != "", host),
    )


def _signals_struct(words: Column, lines: Column, rules: RuleThresholds) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, rules.window_words),
        "n_lines": F.size(lines),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words in repeated n-grams. A hash check skips exact comparison for most texts."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )

    def ngram_at(start: Column) -> Column:
        text = F.array_join(F.slice(words, start, ngram_size), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["text"] == prev_ngram["text"]) | (
                ngram["text"] == next_ngram["text"]
            )

        return F.sort_array(
            F.transform(F.filter(ngrams, is_duplicate), lambda ngram: ngram["start"])
        )

    def count_covered_words(dup_starts: Column) -> Column:
        # The first n-gram has no predecessor; ``least`` ignores that null, so it counts in full.
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    sorted_ngrams = F.sort_array(F.transform(starts, ngram_at))
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - ngram_size, 0)
        .otherwise(
            bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )
    )


def _join_hosts(signals_df: DataFrame, hosts_df: DataFrame, how: str) -> DataFrame:
    """Use a broadcast join if the host table is small; otherwise salt the join for skewed hosts."""
    if fits_broadcast(hosts_df):
        return signals_df.join(F.broadcast(hosts_df), "host", how)
    num_partitions = get_shuffle_partitions(signals_df.sparkSession)
    # At most 4 * num_partitions hosts can exceed this threshold. Null hosts are salted as well.
    hot_hosts_df = hosts_df.filter(
        F.col("documents") > signals_df.count() / (4 * num_partitions)
    ).select("host")
    null_host_df = signals_df.sparkSession.range(1).select(F.lit(None).cast("string"))
    return salted_join(
        signals_df,
        hosts_df,
        ["host"],
        how,
        HotKeys(hot_hosts_df.union(null_host_df), num_partitions),
    )
