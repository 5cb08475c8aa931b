import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    WORD_PATTERN,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tickflow.llm import rule_ledger
from tickflow.llm.rule_ledger import BASE_POLICY, RULE_BITS, WEB_POLICY, FilterPolicy

# Synthetic texts mapped to the quality rules that each one fails.
EXAMPLES = {
    generate_text(1, 200): "",
    "too few words": "too_short",
    f"{generate_text(2, 20)} " * 2: "repeated_phrases",
    "\nMenu\n\nHome\n".join(
        generate_text(seed, 3).replace("\n", " ") for seed in range(10, 30)
    ): "repeated_lines",
    generate_text(3, 50).replace(" ", "# "): "many_symbols",
    " ".join("abcdefghijklmnop"): "odd_word_length",
    " ".join(map(str, range(1000, 1040))): "few_letters",
    generate_text(4, 50).upper(): "shouting",
    "BUY NOW " * 30: "repeated_phrases,shouting,small_vocabulary",
    "\n".join(f"- {word}" for word in generate_text(5, 30).split()): "bullet_list",
    "\n".join(f"{word}…" for word in generate_text(6, 30).split()): "cut_off_lines",
}


def compute_expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return rule_ledger.write_ledger(documents(spark, list(enumerate(EXAMPLES))))


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "😀\n", "<#> ", "\n", "\r\n", " \n"]
    rows = [
        *make_edge_case_rows(),
        *[
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
            for doc_id in range(300)
        ],
    ]

    actual = rule_ledger.write_ledger(documents(spark, rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert sort_rows(actual.select(columns)) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert sort_rows(actual.where("n_words = 0").select("failed_bits").distinct()) == [
        (RULE_BITS["too_short"],)
    ]


def test_rules_reject_low_quality_text_and_accept_prose(ledger):
    verdicts = rule_ledger.apply_policy(ledger).select(
        "doc_id", "rejected_by", "kept", "policy_version"
    )
    assert sort_rows(verdicts) == sort_rows(
        (doc_id, rules, not rules, 3) for doc_id, rules in enumerate(EXAMPLES.values())
    )


@pytest.mark.parametrize("policy", [BASE_POLICY, WEB_POLICY], ids=["base", "web"])
def test_ablations_predict_effect_of_toggling_one_rule(ledger, policy):
    def count_rejected(rules) -> int:
        return sum(
            bool(set(failed.split(",")) & set(rules)) for failed in EXAMPLES.values()
        )

    ablations = {
        row.rule: row for row in rule_ledger.compute_ablations(ledger, policy).collect()
    }
    assert ablations.keys() == RULE_BITS.keys()
    for rule, row in ablations.items():
        assert (row.in_policy, row.n_failing) == (
            rule in policy.rules,
            count_rejected([rule]),
        )
        assert row.n_decided == abs(
            count_rejected(policy.rules) - count_rejected(set(policy.rules) ^ {rule})
        )
    assert (
        ablations["small_vocabulary"].implied_bits
        == RULE_BITS["repeated_phrases"] | RULE_BITS["shouting"]
    )


def test_compares_policies_using_only_the_ledger(ledger):
    changes = rule_ledger.compare_policies(
        ledger, BASE_POLICY, FilterPolicy(9, ("shouting",))
    ).drop("n_words")
    assert sort_rows(changes) == [
        (False, False, 1),
        (False, True, 2),
        (True, False, 1),
        (True, True, 7),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_ledger = rule_ledger.write_ledger(documents(spark, []))
    assert (
        rule_ledger.apply_policy(empty_ledger).collect()
        == rule_ledger.compute_ablations(empty_ledger).collect()
        == []
    )
