import random

import numpy as np
import pytest

from roaslake.llm import minimisers
from roaslake.llm.batches import select_id_and_text
from roaslake.llm.substring_dedup import WordWindows, remove_repeated_passages
from roaslake.llm.suffix_dedup import ByteWindows, remove_repeated_bytes
from roaslake.llm.suffix_sort import SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import corpus, generate_text, tangled_texts
from tests.support import collect_sorted_rows


def monotonous_texts():
    """Generate texts from a two-word vocabulary, so minimisers are frequent and windows repeat by chance."""
    rng = random.Random(0)
    return [
        " ".join(rng.choices(["ab", "ü"], k=rng.randrange(300))) for _ in range(200)
    ]


@pytest.mark.parametrize(
    ("texts", "search"),
    [
        (tangled_texts, WordWindows()),
        (monotonous_texts, WordWindows(bucket_bytes=20_000)),
        (monotonous_texts, WordWindows(window=4, minimiser=4, bucket_bytes=2_000)),
    ],
)
def test_passage_deduplication_matches_brute_force(spark, texts, search):
    sequences = [tuple(brute_force.split_words(text)) for text in texts()]
    expected = zip(
        sequences, brute_force.remove_duplicate_spans(sequences, search.window, False)
    )
    assert collect_sorted_rows(
        remove_repeated_passages(corpus(spark, texts()), search)
    ) == [
        (
            doc_id,
            len(original),
            len(original) - len(deduplicated),
            spans,
            " ".join(deduplicated),
        )
        for doc_id, (original, (deduplicated, spans)) in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("texts", "search"),
    [
        (tangled_texts, ByteWindows()),
        (monotonous_texts, ByteWindows(window=50)),
        (monotonous_texts, ByteWindows(window=50, bucket_bytes=20_000)),
    ],
)
def test_byte_deduplication_matches_brute_force(spark, texts, search):
    sequences = [(text or "").encode() for text in texts()]
    expected = zip(
        sequences, brute_force.remove_duplicate_spans(sequences, search.window, True)
    )
    assert collect_sorted_rows(
        remove_repeated_bytes(corpus(spark, texts()), search)
    ) == [
        (
            doc_id,
            len(original),
            len(original) - len(deduplicated),
            spans,
            bytes(deduplicated),
        )
        for doc_id, (original, (deduplicated, spans)) in enumerate(expected)
    ]


@pytest.mark.parametrize("kind", [WordWindows, ByteWindows])
def test_only_minimisers_exceeding_bucket_size_are_flagged_as_frequent(spark, kind):
    texts = select_id_and_text(corpus(spark, monotonous_texts()))
    assert (
        len(minimisers._find_frequent_minimisers(texts, kind(bucket_bytes=20_000))) > 0
    )
    assert len(minimisers._find_frequent_minimisers(texts, kind())) == 0


def test_duplicate_spans_shorter_than_the_window_are_kept(spark):
    twelve_words = generate_text(1, 12)
    thirteen_words = generate_text(2, 13)
    result = remove_repeated_passages(
        corpus(spark, [twelve_words, twelve_words, thirteen_words, thirteen_words])
    )
    assert collect_sorted_rows(result, "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 13),
    ]
    result = remove_repeated_bytes(
        corpus(spark, ["a" * 99, "a" * 99, "b" * 100, "c" * 101])
    )
    assert collect_sorted_rows(result, "doc_id", "n_removed") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 100),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_null_duplicate_and_boundary_ids(spark, remove):
    min_id = -(2**63)
    max_id = 2**63 - 1
    text = generate_text(1, 40)
    docs = corpus(
        spark,
        [text, text, text, text, "short"],
        ids=[None, min_id, min_id, max_id, max_id],
    )
    assert collect_sorted_rows(remove(docs), "doc_id", "n_removed > 0") == [
        (None, False),
        *[(min_id, False)] * 2,
        *[(max_id, True)] * 2,
    ]


@pytest.mark.parametrize("depth", [3, 10, 18, 19, 100])
def test_suffix_array_is_sorted_in_byte_order(depth):
    rng = random.Random(depth)
    blocks = [bytes(rng.choices([0, 97, 255], k=size)) for size in (1, 2, 30, 70, 150)]
    data = b"".join(rng.choices(blocks, k=80)) + bytes(300)
    starts = np.arange(len(data) - depth + 1)
    suffixes = SuffixArray(np.frombuffer(data, np.uint8), starts, starts % 2, depth)
    keys = [(start % 2, data[start : start + depth]) for start in suffixes.starts]
    assert sorted(suffixes.starts) == list(starts) and keys == sorted(keys)
    assert list(suffixes.first) == [
        key != prev_key for prev_key, key in zip([None, *keys], keys)
    ]
