import random

import pytest
import tiktoken

from roaslake.llm import token_counts
from roaslake.llm.token_counts import SegmentTree, TokenCounter, edit_text
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def count_whole():
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=token_counts.PRE_TOKEN,
        mergeable_ranks=token_counts.read_ranks(),
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def edit(start, end, replacement):
    return {"start": start, "end": end, "replacement": replacement}


@pytest.mark.parametrize("segment_chars", [1, 8])
def test_incremental_counts_match_full_recount_after_each_edit(
    count_whole, segment_chars
):
    rng = random.Random(0)
    segmenter = token_counts.make_segmenter(token_counts.read_ranks(), segment_chars)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "'",
        "s",
        "ll",
        "the",
        "42",
        "!",
        "é",
        "😀",
    ]

    def make_random_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    for _ in range(300):
        text = make_random_text(60)
        tree = SegmentTree.over(segmenter(text))
        for _ in range(8):
            offsets = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 3)))
            edits = [
                edit(start, rng.randint(start, stop), make_random_text(9))
                for start, stop in zip(offsets, [*offsets[1:], len(text)])
            ]
            expected = text
            for change in reversed(edits):
                expected = (
                    expected[: change["start"]]
                    + change["replacement"]
                    + expected[change["end"] :]
                )
            text, _ = edit_text(text, tree, edits, segmenter)
            assert (text, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(text),
                count_whole(text),
            )


def test_pre_tokens_of_any_length_are_counted(count_whole, monkeypatch):
    segmenter = token_counts.make_segmenter(token_counts.read_ranks())
    assert segmenter("a" * 2_000_000) == [(2_000_000, 1000 * count_whole("a" * 2000))]
    assert segmenter(" " * 2_000_000) == [(2_000_000, 1000 * count_whole(" " * 2000))]

    monkeypatch.setattr(token_counts, "LONGEST_SAFE_TEXT", 0)
    text = " it's  ".join(filter(None, EDGE_CASE_TEXTS))
    assert sum(tokens for _, tokens in segmenter(text)) == count_whole(text)


def test_handles_out_of_range_overlapping_and_null_edits():
    segmenter = token_counts.make_segmenter(token_counts.read_ranks())
    text = "0123456789"
    edits = [edit(8, 99, "Z"), edit(3, 6, "B"), edit(2, 4, "A"), edit(-5, 1, None)]
    edits += [None, edit(None, 3, "never")]
    assert (
        edit_text(text, SegmentTree.over(segmenter(text)), edits, segmenter)[0]
        == "1A67Z"
    )


def test_stored_trees_apply_edits_without_full_reencoding(spark, tmp_path, count_whole):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 100_000)]
    counter = TokenCounter()
    path = str(tmp_path / "trees")
    counter.count(corpus(spark, texts)).write.parquet(path)
    edits_expr = (
        "array(named_struct('start', 2000, 'end', 2003, 'replacement', ' new words'))"
    )
    updated = counter.apply_edits(
        spark.read.parquet(path), f"if(doc_id = 3, NULL, {edits_expr})"
    )

    rows = collect_sorted_rows(
        updated, "doc_id", "text", "previous_tokens", "n_tokens", "n_encoded"
    )
    for before, (doc_id, after, previous_tokens, n_tokens, _) in zip(
        texts, rows, strict=True
    ):
        before = before or ""
        assert after == (
            before if doc_id == 3 else f"{before[:2000]} new words{before[2003:]}"
        )
        assert (previous_tokens, n_tokens) == (count_whole(before), count_whole(after))
    assert rows[3][-1] == 0 and rows[-1][-1] < 3 * token_counts.SEGMENT_CHARS


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    counts = TokenCounter().count(corpus(spark, ["the cat"] * 3, ids=[None, 1, 1]))
    assert collect_sorted_rows(counts, "doc_id", "n_tokens") == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]
