import random

from roaslake.llm.decontamination import (
    ContainmentRule,
    decontaminate,
    find_leaks,
    find_leak_candidates,
    build_sketch_index,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def test_leaks_match_brute_force(spark):
    rng = random.Random(0)
    items = [
        generate_text(size, size) for size in (3, 5, 6, 14, 19, 20, 36, 54, 67, 68, 300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        items[0],
        f"{generate_text(1, 100_000)} {items[3]} {generate_text(2, 40_000)}",
    ]
    for seed in range(150):
        words = rng.choice(items).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.75, 1))])
        injected_text = rng.choice(
            [
                excerpt,
                replace_random_words(excerpt, seed, 1),
                excerpt.upper().replace(" ", "!! "),
            ]
        )
        texts.append(
            f"{generate_text(1000 + seed, seed)} {injected_text}\n{generate_text(2000 + seed, 50)}"
        )
    texts.append(
        " gap ".join(map(" ".join, brute_force.sliding_windows(items[6].split(), 5)))
    )
    items += [None, "", "?!"]

    expected = brute_force.find_benchmark_leaks(texts, items)
    assert 40 < len(expected) < 130
    assert (
        collect_sorted_rows(
            find_leaks(corpus(spark, texts), benchmark(spark, enumerate(items)))
        )
        == expected
    )


def test_containment_threshold_is_inclusive(spark):
    words = generate_text(1, 19).split()
    docs = corpus(spark, [" ".join(words[:16]), " ".join(words[:15])])
    assert collect_sorted_rows(
        find_leaks(docs, benchmark(spark, [(7, " ".join(words))]))
    ) == [(0, 7, 0.8)]


def test_shared_item_template_produces_no_candidates(spark):
    template = generate_text(1, 30)
    rule = ContainmentRule()
    items = benchmark(
        spark, [(n, f"{template} {generate_text(10 + n, 20)}") for n in range(30)]
    )
    index = build_sketch_index(items.withColumnRenamed("item_id", "item"), rule)
    assert (
        find_leak_candidates(
            corpus(spark, [f"{template} {generate_text(2, 50)}"] * 20), index, rule
        ).count()
        == 0
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    item_text = generate_text(1, 30)
    unrelated_text = generate_text(2, 30)
    docs = corpus(
        spark,
        [item_text, item_text, item_text, unrelated_text, None],
        ids=[None, 1, 1, 2, 3],
    )
    items = benchmark(spark, [(None, item_text), (None, item_text), (4, None)])
    assert collect_sorted_rows(find_leaks(docs, items)) == [(1, None, 1.0)]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs, "doc_id"
    ) == [(None,), (2,), (3,)]
    assert decontaminate(docs, items.limit(0)).count() == 5
