import pytest

from roaslake.llm import quality_rules as rules
from tests.llm import brute_force
from tests.llm.corpora import corpus, generate_text, tangled_texts
from tests.support import collect_sorted_rows

CLEAN_TEXT = generate_text(1, 100)

# Synthetic texts with deliberate quality defects, mapped to the rules they violate.
EXPECTED_VIOLATIONS = {
    CLEAN_TEXT: set(),
    generate_text(2, 50): set(),
    generate_text(2, 49): {"too_few_words"},
    "": {"too_few_words"},
    f"{CLEAN_TEXT} again {CLEAN_TEXT}".replace("\n", " "): {"repeated_phrases"},
    CLEAN_TEXT.replace("\n", "\nMenu.\nHome.\nHelp.\n"): {"repeated_lines"},
    CLEAN_TEXT.replace(" ", "## "): {"many_symbols"},
    CLEAN_TEXT.replace(" ", "abcdefghijk "): {"odd_word_length"},
    CLEAN_TEXT.upper(): {"shouting"},
    CLEAN_TEXT.upper().replace(" ", "$ "): {"shouting", "many_symbols"},
    CLEAN_TEXT.replace(" ", " 1234 "): {"few_real_words"},
    CLEAN_TEXT.replace(".", ""): {"unfinished_lines"},
}
RULE_MASKS = {rule.name: rule.mask for rule in rules.RULES}


@pytest.fixture(scope="module")
def stored_ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules") / "ledger")
    rules.build_ledger(corpus(spark, list(EXPECTED_VIOLATIONS))).write.parquet(path)
    return spark.read.parquet(path)


def test_text_metrics_match_brute_force(spark):
    texts = tangled_texts()
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert collect_sorted_rows(rules.build_ledger(corpus(spark, texts)), *columns) == [
        (doc_id, *brute_force.compute_text_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_sets_its_own_bit(stored_ledger):
    assert collect_sorted_rows(stored_ledger, "doc_id", "failure_bits") == [
        (doc_id, sum(map(RULE_MASKS.get, violations)))
        for doc_id, violations in enumerate(EXPECTED_VIOLATIONS.values())
    ]


def test_policies_need_only_the_stored_ledger(stored_ledger):
    policies = [rules.BASE_POLICY, rules.STANDARD_POLICY, rules.STRICT_POLICY]
    comparison = rules.compare_policies(stored_ledger, policies)
    assert collect_sorted_rows(comparison, "policy_version", "kept_docs") == [
        (1, 9),
        (2, 3),
        (3, 2),
    ]
    assert collect_sorted_rows(
        rules.apply_policy(stored_ledger).filter("kept"), "doc_id"
    ) == [(0,), (1,), (11,)]
    with pytest.raises(ValueError, match="unknown rules: typo"):
        rules.BASE_POLICY.tightened("typo")


def test_ablation_recovers_only_documents_that_pass_all_other_rules(stored_ledger):
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(stored_ledger).collect()
    }
    assert ablations.keys() == rules.STANDARD_POLICY.rules
    combined_mask = RULE_MASKS["shouting"] | RULE_MASKS["many_symbols"]
    assert ablations["shouting"][2:] == (
        2,
        1,
        100,
        RULE_MASKS["shouting"],
        combined_mask,
    )


def test_filter_returns_passing_rows_unchanged(spark):
    docs = corpus(
        spark,
        [CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT, None, CLEAN_TEXT.upper()],
        ids=[1, 1, None, 2, 3],
    )
    filtered = rules.filter_by_policy(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "tokens") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
