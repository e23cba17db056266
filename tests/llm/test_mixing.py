import math
import random
from collections import defaultdict

import pytest

from roaslake.llm import mixing
from tests.llm.corpora import corpus
from tests.support import make_df, collect_sorted_rows


def make_sizes_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return make_df(spark, rows_with_ids, "doc_id long, source string, size long")


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sizes = make_sizes_df(
        spark, [(source, 1) for source in [None, "😀", "\uffff", "a", "Z", "", "a"]]
    )
    assert dict(mixing.assign_cyclic_weights(sizes).collect()) == dict(
        zip(["", "Z", "a", "\uffff", "😀", None], [1, 2, 3, 1, 2, 3])
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 1,000-word budget, c is capped immediately and the null source has no words.
    # b only reaches its cap once their excess is redistributed.
    sizes = make_sizes_df(spark, [("a", 840), ("b", 150), ("c", 10), (None, 0)])
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    assert collect_sorted_rows(targets, "source", "target") == [
        (None, 0),
        ("a", 520),
        ("b", 450),
        ("c", 30),
    ]


def test_missing_or_negative_weight_gives_zero_target(spark):
    sizes = make_sizes_df(spark, [("a", 100), ("b", 10), ("c", 10)])
    weights = make_df(
        spark, [("b", 1.0), ("c", -1.0), ("d", 5.0)], "source string, weight double"
    )
    targets = mixing.compute_source_targets(sizes, weights)
    assert collect_sorted_rows(targets, "source", "target") == [
        ("a", 0),
        ("b", 30),
        ("c", 0),
    ]


@pytest.mark.parametrize("fan_in", [6, mixing.FAN_IN])
def test_each_source_is_within_half_a_document_of_its_target(spark, fan_in):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", "d", None], [10, 3, 2, 1, 4], k=3000)
    sizes = make_sizes_df(spark, [(source, rng.randrange(200)) for source in sources])
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    plan = collect_sorted_rows(mixing.plan_copies(sizes, targets, fan_in=fan_in))

    sampled_words = defaultdict(int)
    for _, source, size, source_size, target, copies in plan:
        rate = target / source_size if size else 0
        assert math.floor(rate) <= copies <= math.ceil(rate) <= mixing.MAX_REPEATS
        sampled_words[source, target] += size * copies
    assert len(plan) == 3000 and all(
        abs(actual - expected) < 100 for (_, expected), actual in sampled_words.items()
    )
    assert (
        collect_sorted_rows(
            mixing.plan_copies(sizes.repartition(7), targets, fan_in=fan_in)
        )
        == plan
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    sizes = make_sizes_df(spark, [("a", size) for size in (1, 10, 100)] * 4000)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes), budget_share=0.3
    )
    rates = mixing.plan_copies(sizes, targets).groupBy("size").avg("copies")
    assert [rate for _, rate in rates.collect()] == pytest.approx([0.3] * 3, abs=0.025)


def test_skewed_document_sizes_meet_target_without_sampling_bias(spark):
    lengths = [1500, 400, 300] + [20] * 190
    sizes = make_sizes_df(
        spark, [(str(source), size) for source in range(400) for size in lengths]
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, 1), budget_share=1.4
    )
    plan = mixing.plan_copies(sizes, targets).selectExpr("*", "size * copies AS taken")
    assert {words for _, words in plan.groupBy("source").sum("taken").collect()} == {
        8400
    }
    rates = plan.groupBy("size").avg("copies")
    assert [rate for _, rate in rates.collect()] == pytest.approx([1.4] * 4, abs=0.08)


@pytest.mark.parametrize(
    ("share", "taken"), [(0.1, 100), (0.45, 200), (0.55, 800), (0.9, 900)]
)
def test_dominant_document_copies_are_rounded_to_minimise_target_error(
    spark, share, taken
):
    sizes = make_sizes_df(spark, [(None, size) for size in [800] + [5] * 40])
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes), budget_share=share
    )
    assert collect_sorted_rows(
        mixing.plan_copies(sizes, targets), "sum(size * copies)"
    ) == [(taken,)]


def test_replicated_documents_preserve_input_columns(spark):
    docs = corpus(spark, ["a b", "a b", "c", None], ids=[1, 1, None, 2])
    docs = docs.selectExpr("*", "string(NULL) AS source")
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes), budget_share=2
    )
    mix = mixing.replicate_documents(docs, mixing.plan_copies(sizes, targets))
    assert mix.columns == [*docs.columns, "copy_no"]
    assert collect_sorted_rows(mix, "doc_id", "copy_no") == [
        (None, 1),
        (None, 2),
        *[(1, 1)] * 2,
        *[(1, 2)] * 2,
    ]
