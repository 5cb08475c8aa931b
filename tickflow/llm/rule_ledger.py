"""Rule-based quality filtering with failure bitmasks, using only DataFrame operations.

The texts are scanned once. The *ledger* table stores each document's metrics and a bitmask of the rules it
fails. A *policy* is a mask over those bits, so applying a new policy or measuring a rule's impact reads
only a few bytes per document and no text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickflow.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    split_words,
)
from tickflow.sources.scratch import new_scratch_path

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "small_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    "bullet_list": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        """Return a predicate that is true for ledger rows that fail any rule in this policy."""
        return F.col("failed_bits").bitwiseAND(self.mask) != 0


BASE_POLICY = FilterPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = FilterPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "small_vocabulary",
    ),
)
WEB_POLICY = FilterPolicy(
    3, (*PROSE_POLICY.rules, "repeated_lines", "bullet_list", "cut_off_lines")
)


def write_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Evaluate all rules on ``docs`` and write the ledger to ``path``, or to scratch space by default.

    The path must not already exist. The ledger has ``doc_id``, the metrics and ``failed_bits`` for every input
    row, including duplicates. For null or blank text, all metrics are 0 and only ``too_short`` fails.
    """
    path = path or new_scratch_path(docs.sparkSession, "rule-ledger")
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics = tokenized.select(
        "doc_id",
        *[
            col.cast("long").alias(name)
            for name, col in _build_metric_columns().items()
        ],
    )
    failed_bits = sum(
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    metrics.withColumn("failed_bits", failed_bits).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: FilterPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and ``rejected_by`` (the failed policy rules, comma-separated)."""
    reasons = [
        when(F.col("failed_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": ~policy.rejects(),
            "policy_version": lit(policy.version),
            "rejected_by": concat_ws(",", *reasons),
        }
    )


def compute_ablations(
    ledger: DataFrame, policy: FilterPolicy = WEB_POLICY
) -> DataFrame:
    """Compute the marginal impact on ``policy`` of each ``rule`` that at least one document fails.

    ``n_failing`` counts the documents that fail the rule. ``n_decided`` and ``decided_words`` count the
    documents and words whose filter result would flip if the rule were removed from the policy (or added,
    if it is not ``in_policy``). ``implied_bits`` is a bitmask of the other rules that all failing documents
    also fail.
    """
    rules = [
        struct(lit(name).alias("rule"), lit(bit).alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    passes_other_rules = f"failed_bits & {policy.mask} & ~bit = 0"
    return (
        _aggregate_by_failed_bits(ledger)
        .select("*", inline(array(*rules)))
        .where("failed_bits & bit != 0")
        .groupBy("rule", expr(f"bit & {policy.mask} != 0").alias("in_policy"))
        .agg(
            expr("sum(n_documents) AS n_failing"),
            expr(f"sum(if({passes_other_rules}, n_documents, 0)) AS n_decided"),
            expr(f"sum(if({passes_other_rules}, n_words, 0)) AS decided_words"),
            expr("bit_and(failed_bits & ~bit) AS implied_bits"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: FilterPolicy, new_policy: FilterPolicy
) -> DataFrame:
    """Return ``n_documents`` and ``n_words`` for each ``(kept_before, kept_after)`` combination."""
    return (
        _aggregate_by_failed_bits(ledger)
        .groupBy(
            (~old_policy.rejects()).alias("kept_before"),
            (~new_policy.rejects()).alias("kept_after"),
        )
        .agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
        )
    )


def _aggregate_by_failed_bits(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failed_bits").agg(
        count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _build_metric_columns() -> Mapping[str, Column]:
    """Build the metric expressions over the ``text``, ``words`` and non-blank ``lines`` columns."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, let(words, _count_repeated_words)
        ).otherwise(0),
        "n_distinct_words": size(array_distinct(words)),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin("-", "*", "•"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    ngrams = transform(
        starts, lambda i: concat_ws(" ", *[words[i + k] for k in range(REPEAT_WINDOW)])
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
        )
        # Most texts have no duplicate n-grams, so a hash-based check lets them skip the sort.
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
        )

    return let(ngrams, count_from_ngrams)
