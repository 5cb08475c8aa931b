"""Detect credentials in text with regex patterns and a randomness model, using only DataFrame operations.

Regex patterns detect credentials with a known format. Others are detected with two character-level Markov
chains, one trained on random strings and one on ordinary identifiers. A token is flagged if it, or any of its
substrings, is much more likely under the first chain. The scan is a single projection with no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    least,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    repeat,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from tickflow.llm.columns import let, prefix_sums, text_or_empty
from tickflow.llm.rows import bounded_sample

# A character's state is its 1-based index in this string. State 0 is the start state or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_N_STATES = len(ALPHABET) + 1

# Weight, in pseudo-counts, of the overall character frequencies used to smooth each state's transitions.
_PRIOR_WEIGHT = 20

_EXCERPT_LENGTH = 120

# Cap on evidence per character. Without it, one bigram unseen in identifiers, such as "+1", would flag a secret.
_MAX_STEP_EVIDENCE = 3.0

# At or below this log ratio, a path or name component is treated as a word rather than part of a key.
_WORD_LOG_RATIO = -4.0

_PART_OR_SEPARATORS_PATTERN = "[^/_-]+|[/_-]+"

# Matches the text between the masked parts of a token, excluding separators adjacent to those parts.
_SPACE_DELIMITED_PATTERN = "(?:^[/_-]*+)?[^ /_-](?:[^ ]*+$|[^ ]*[^ /_-])?"


@dataclass(frozen=True)
class SecretPattern:
    """Detection rule that flags a full ``regex`` match if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (secret vs. ordinary identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train on ``(sample, is_secret)`` rows, skipping those with a null.

        Only the transition counts of the two classes are collected. If either class is missing, every string scores 0.
        """
        transitions_df = samples.dropna(subset=["sample", "is_secret"]).select(
            "is_secret", explode(_transition_indices(col("sample"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, transition, count in (
            transitions_df.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret][transition] = count
        if not all(counts.values()):
            return cls((0.0,) * _N_STATES**2)
        log_prob_pairs = zip(
            _log_probabilities(counts[True]), _log_probabilities(counts[False])
        )
        return cls(
            tuple(
                round(secret_logp - identifier_logp, 3)
                for secret_logp, identifier_logp in log_prob_pairs
            )
        )

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character, which is positive if ``token`` looks random."""
        return self.log_ratio(token) / greatest(length(token), lit(1))

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of ``token``, summed over its characters."""
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + self._table()[transition],
        )

    def has_random_stretch(self, token: Column, min_evidence: float) -> Column:
        """Return whether the capped log ratios of any substring of ``token`` sum to at least ``min_evidence``."""

        def accumulate_evidence(acc: Column, transition: Column) -> Column:
            total = acc + least(self._table()[transition], lit(_MAX_STEP_EVIDENCE))
            return when(acc >= min_evidence, acc).otherwise(greatest(total, lit(0.0)))

        return (
            aggregate(_transition_indices(token), lit(0.0), accumulate_evidence)
            >= min_evidence
        )

    def _table(self) -> Column:
        return split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: tuple[SecretPattern, ...] = BASE_PATTERNS,
    min_length: int = 20,
    min_score: float = 0.5,
    min_evidence: float = 15.0,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end)``, for each row, including duplicates.

    Offsets are 0-based code points with an exclusive end. Each pattern yields its leftmost non-overlapping
    matches. Spans cover the full match, so the span of an assignment starts at its keyword.
    Tokens that reach both ``min_length`` characters and ``min_score`` are reported with the kind "random".
    Other tokens of any length are also reported if a substring reaches ``min_evidence``, and are trimmed to
    the key by dropping words delimited by "/", "_" and "-". Random spans inside a pattern match are omitted.
    Spans are sorted by start, then in ``patterns`` order with "random" last. Null or empty text yields an empty array.
    """
    text = text_or_empty()
    random_spans = _find_random_spans(
        text, model, len(patterns), min_length, min_score, min_evidence
    )
    all_spans = concat(
        *[
            _find_pattern_matches(text, pattern, rank)
            for rank, pattern in enumerate(patterns)
        ],
        random_spans,
    )
    kinds = lit([pattern.kind for pattern in patterns] + [RANDOM_KIND])

    def filter_and_label_spans(spans: Column) -> Column:
        def is_pattern_match(span: Column) -> Column:
            return span["rank"] < len(patterns)

        def drop_covered_spans(max_pattern_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: is_pattern_match(span)
                | (span["end"] > max_pattern_ends[i]),
            )

        pattern_ends = transform(
            spans, lambda span: when(is_pattern_match(span), span["end"]).otherwise(0)
        )
        return transform(
            let(prefix_sums(pattern_ends, add=greatest), drop_covered_spans),
            lambda span: struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    return docs.select(
        "doc_id", let(sort_array(all_spans), filter_and_label_spans).alias("secrets")
    )


def generate_training_samples(docs: DataFrame, max_documents: int = 5000) -> DataFrame:
    """Generate synthetic ``(sample, is_secret)`` training rows from at most ``max_documents`` unlabelled documents.

    Negative samples are words from the middle of each text, joined in common identifier and URL styles.
    Positive samples are digests of the same excerpt, encoded in the alphabets of common key formats.
    """
    text = text_or_empty()
    excerpts_df = docs.select(
        substr(text, length(text) / 2, lit(_EXCERPT_LENGTH)).alias("excerpt")
    )
    sampled_df = bounded_sample(excerpts_df, max_documents)
    words = regexp_extract_all(
        lower("excerpt"), lit(r"(?<![a-z0-9])[a-z]+(?![a-z0-9])"), 0
    )
    phrase = array_join(words, " ")
    number = pmod(F.hash("excerpt"), lit(10**8)).cast("string")
    identifiers = [
        translate(case_variant, " ", separator)
        for case_variant in (phrase, upper(phrase), initcap(phrase))
        for separator in ("", "_", "-", "/")
    ] + [
        concat_ws(
            "-",
            F.slice(words, 1, 4),
            number.substr(1, 4),
            number.substr(5, 2),
            get(words, 4),
        ),
        concat_ws("/", lit(""), F.slice(words, 1, 4), number, get(words, 4)),
    ]
    digest = sha2("excerpt", 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    secrets = [
        base64,
        translate(base64, "+/=", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
        digest.substr(1, 32),
        upper(digest.substr(33, 32)),
    ]
    labelled_samples = [
        struct(sample.alias("sample"), lit(is_secret).alias("is_secret"))
        for is_secret, samples in ((False, identifiers), (True, secrets))
        for sample in samples
    ]
    return sampled_df.select(inline(array(*labelled_samples)))


def _find_random_spans(
    text: Column,
    model: RandomnessModel,
    rank: int,
    min_length: int,
    min_score: float,
    min_evidence: float,
) -> Column:
    """Return an array of ``(start, rank, end, value)`` for the secrets detected by ``model``."""
    # Shorter tokens cannot satisfy either detection rule.
    min_token_length = max(
        min(min_length, math.ceil(min_evidence / _MAX_STEP_EVIDENCE)), 1
    )
    token_pattern = SecretPattern(
        RANDOM_KIND,
        f"(?=[A-Za-z0-9+/_=-]{{{min_token_length}}})[A-Za-z0-9+/_-]+={{0,2}}",
    )

    def is_random_token(token: Column) -> Column:
        return (length(rtrim(token, lit("="))) >= min_length) & (
            model.score(token) >= min_score
        )

    def has_random_substring(token: Column) -> Column:
        return model.has_random_stretch(token, min_evidence)

    def is_candidate(token: Column) -> Column:
        return has_random_substring(token) | is_random_token(token)

    def mask_if_word(part: Column) -> Column:
        is_word = (
            ~part.rlike("^[/_-]")
            & (model.log_ratio(part) <= _WORD_LOG_RATIO)
            & ~has_random_substring(part)
        )
        return when(is_word, repeat(lit(" "), length(part))).otherwise(part)

    def extract_key_spans(token: Column) -> Column:
        def to_text_offsets(key: Column) -> Column:
            return key.withField("start", token["start"] + key["start"]).withField(
                "end", token["start"] + key["end"]
            )

        parts = regexp_extract_all(token["value"], lit(_PART_OR_SEPARATORS_PATTERN), 0)
        masked_token = array_join(transform(parts, mask_if_word), "")
        unmasked_spans = let(
            masked_token,
            lambda masked: _find_pattern_matches(
                masked, SecretPattern(RANDOM_KIND, _SPACE_DELIMITED_PATTERN), rank
            ),
        )
        return let(
            transform(
                F.filter(
                    unmasked_spans, lambda span: has_random_substring(span["value"])
                ),
                to_text_offsets,
            ),
            lambda keys: when(
                (size(keys) == 0) | is_random_token(token["value"]), array(token)
            ).otherwise(keys),
        )

    # Most texts have no candidates, so check first to avoid computing their token offsets.
    has_candidate = exists(
        array_distinct(regexp_extract_all(text, lit(token_pattern.regex), 0)),
        is_candidate,
    )
    candidates = F.filter(
        _find_pattern_matches(text, token_pattern, rank),
        lambda token: is_candidate(token["value"]),
    )
    return when(
        has_candidate, flatten(transform(candidates, extract_key_spans))
    ).otherwise(array())


def _transition_indices(token: Column) -> Column:
    """Return the flat index of the (previous state, current state) transition for each character of ``token``."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(ALPHABET))
    )

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _N_STATES + state,
        )

    return when(token == "", array()).otherwise(let(states, encode_transitions))


def _log_probabilities(counts: Counter) -> list[float]:
    """Return transition log probabilities, smoothing sparse counts towards the overall character frequencies."""
    states = range(_N_STATES)
    incoming_counts = [
        1 + sum(counts[src * _N_STATES + dst] for src in states) for dst in states
    ]
    outgoing_counts = [
        sum(counts[src * _N_STATES + dst] for dst in states) for src in states
    ]
    prior = [_PRIOR_WEIGHT * count / sum(incoming_counts) for count in incoming_counts]
    return [
        math.log(
            (counts[src * _N_STATES + dst] + prior[dst])
            / (outgoing_counts[src] + _PRIOR_WEIGHT)
        )
        for src in states
        for dst in states
    ]


def _find_pattern_matches(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return an array of ``(start, rank, end, value)`` for the secrets matched by ``pattern``.

    Spark's regex functions return the matches and the gaps between them, so offsets are prefix sums of their lengths.
    """
    regex = lit(pattern.regex)

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        groups = (
            regexp_extract_all(text, regex, pattern.group) if pattern.group else matches
        )
        end_deltas = zip_with(
            split(text, pattern.regex),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        spans = zip_with(matches, prefix_sums(end_deltas), build_span)
        spans_or_nulls = zip_with(
            spans,
            groups,
            lambda span, group: when(length(group) >= pattern.min_length, span),
        )
        return when(
            size(matches) > 0, F.filter(spans_or_nulls, lambda span: span.isNotNull())
        ).otherwise(array())

    return let(regexp_extract_all(text, regex, 0), locate_matches)
