"""Incremental token counting that avoids re-encoding the full text after each edit.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. Each
text is therefore split into segments of whole pre-tokens, with a segment tree summing their
character and token counts. The trees are plain columns that can be stored alongside the texts. An
edit re-encodes only the affected segments and updates the sums in their ancestor nodes.

Rows are processed independently: there is no shuffle, duplicate rows get equal counts and ids do
not affect the result. Null text is treated as empty. Special tokens are encoded as ordinary text.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from roaslake.llm.batches import chunk_batches, select_id_and_text

SEGMENT_CHARS = 256
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# The tokenizer's splitter overflows its stack on a run of about a million similar characters.
LONGEST_SAFE_TEXT = 100_000

# Pre-tokenization pattern used by the byte-level BPE vocabularies.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token always ends here regardless of the surrounding text, so the boundary can only move if
# one of these two characters is edited.
_FIRM_BOUNDARY = re.compile(r"(?<=\S)[ \t\n]")

_TREE = "struct<chars: array<int>, tokens: array<int>>"
_ARROW_TREE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})

Segment = tuple[int, int]
Segmenter = Callable[[str], list[Segment]]


class SegmentTree:
    """Segment tree of character and token counts. The root is 1; node i has children 2i, 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, segments: list[Segment]) -> "SegmentTree":
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * 2 * num_leaves, [0] * 2 * num_leaves)
        tree._assign(num_leaves, 2 * num_leaves - 1, segments)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing a character position and that leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def touched(self, start: int, end: int) -> tuple[int, int]:
        """Return the segment-aligned range covering a span plus one character on either side."""
        _, low = self.locate(max(start - 1, 0))
        leaf, high = self.locate(max(min(end, self.chars[1] - 1), 0))
        return low, high + self.chars[leaf]

    def replace(self, low: int, high: int, segments: list[Segment]) -> None:
        """Replace a range with new segments, rebuilding only if they outnumber its leaves."""
        first = self.locate(low)[0]
        last = self.locate(max(high - 1, low))[0]
        if len(segments) <= last - first + 1:
            self._assign(first, last, segments)
            return
        nodes = list(zip(self.chars, self.tokens))
        leaves = [*nodes[len(nodes) // 2 : first], *segments, *nodes[last + 1 :]]
        rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _assign(self, first: int, last: int, segments: list[Segment]) -> None:
        padded = segments + [(0, 0)] * (last - first + 1 - len(segments))
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*padded)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def edit_text(
    text: str, tree: SegmentTree, edits: Iterable[dict | None], segmenter: Segmenter
) -> tuple[str, int]:
    """Apply edits to a text and its tree; return the new text and re-encoded character count."""
    regions: list[tuple[int, int, list[str]]] = []
    prev_end = 0
    for start, end, replacement in _merge_overlapping_edits(edits, len(text)):
        low, high = tree.touched(start, end)
        if regions and low < regions[-1][1]:
            low, _, pieces = regions.pop()
            pieces[-1] = text[prev_end:start]
        else:
            pieces = [text[low:start]]
        pieces += [replacement, text[end:high]]
        regions.append((low, high, pieces))
        prev_end = end

    parts, n_encoded, prefix_end = [], 0, len(text)
    for low, high, pieces in reversed(regions):
        region_text = "".join(pieces)
        tree.replace(low, high, segmenter(region_text))
        parts += [text[high:prefix_end], region_text]
        n_encoded = n_encoded + len(region_text)
        prefix_end = low
    return text[:prefix_end] + "".join(reversed(parts)), n_encoded


def _merge_overlapping_edits(edits: Iterable[dict | None], length: int) -> list[list]:
    spans = sorted(
        (
            min(max(edit["start"], 0), length),
            min(edit["end"], length),
            edit["replacement"] or "",
        )
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    merged: list[list] = []
    for start, end, replacement in spans:
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, max(start, end), replacement])
    return merged


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a vocabulary from a rank file, defaulting to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _make_token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Return a token-counting function that handles arbitrarily long pre-tokens."""

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding("bpe", **options).encode_ordinary

    def count_tokens(text: str) -> int:
        if len(text) <= LONGEST_SAFE_TEXT:
            return len(get_encoder(PRE_TOKEN)(text))
        return sum(
            len(get_encoder("(?s).+")(piece))
            for piece in regex.findall(PRE_TOKEN, text)
        )

    return count_tokens


def make_segmenter(
    ranks: dict[bytes, int], segment_chars: int = SEGMENT_CHARS
) -> Segmenter:
    """Return a function that splits text at stable boundaries and counts tokens per segment."""
    count_tokens = _make_token_counter(ranks)

    def segment_text(text: str) -> list[Segment]:
        segments, start = [], 0
        while start < len(text):
            # Keep a short remainder in the same segment so a small insertion does not add a leaf.
            match = _FIRM_BOUNDARY.search(
                text, start + segment_chars, len(text) - segment_chars // 2
            )
            stop = match.start() if match else len(text)
            segments.append((stop - start, count_tokens(text[start:stop])))
            start = stop
        return segments

    return segment_text


class TokenCounter:
    """Builds and incrementally updates token-count segment trees for one vocabulary."""

    def __init__(
        self, ranks_path: str | None = None, segment_chars: int = SEGMENT_CHARS
    ):
        if segment_chars < 1:
            raise ValueError("segment_chars must be positive")
        self._settings = read_ranks(ranks_path), segment_chars

    def count(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``doc_id``, ``text``, the ``passthrough_cols``, ``tree`` and ``n_tokens``."""
        settings = docs.sparkSession.sparkContext.broadcast(self._settings)
        texts = select_id_and_text(docs, *passthrough_cols)

        def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segmenter = make_segmenter(*settings.value)
            for chunk in chunk_batches(batches):
                trees = [
                    vars(SegmentTree.over(segmenter(t)))
                    for t in chunk["text"].to_pylist()
                ]
                yield chunk.append_column("tree", pa.array(trees, _ARROW_TREE))

        schema = texts.selectExpr("*", f"CAST(NULL AS {_TREE}) AS tree").schema
        return _with_token_count(texts.mapInArrow(build_trees, schema))

    def apply_edits(
        self, counted_docs: DataFrame, edits_col: str = "edits"
    ) -> DataFrame:
        """Update ``text``, ``tree`` and ``n_tokens``, adding ``previous_tokens`` and ``n_encoded``.

        ``edits_col`` names an array of ``(start, end, replacement)`` with code point offsets into
        the original text; null means no edits. Offsets are clamped to the text, edits with a null
        offset are ignored, and a null replacement deletes the span. Overlapping edits are merged,
        keeping the first replacement. ``n_encoded`` is the number of re-encoded characters.
        """
        settings = counted_docs.sparkSession.sparkContext.broadcast(self._settings)

        def update_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segmenter = make_segmenter(*settings.value)
            for chunk in chunk_batches(batches):
                has_edits = chunk["edits"].value_lengths().fill_null(0).to_numpy() > 0
                unchanged = chunk.filter(~has_edits).drop_columns("edits")
                rows = chunk.filter(has_edits).to_pylist()
                for row in rows:
                    tree = SegmentTree(**row["tree"])
                    text, n_encoded = edit_text(
                        row["text"], tree, row["edits"], segmenter
                    )
                    row.update(text=text, tree=vars(tree), n_encoded=n_encoded)
                yield unchanged
                yield pa.RecordBatch.from_pylist(rows, unchanged.schema)

        input_df = select_id_and_text(
            counted_docs,
            "tree",
            "n_tokens AS previous_tokens",
            "0L AS n_encoded",
            f"{edits_col} AS edits",
        )
        return _with_token_count(
            input_df.mapInArrow(update_trees, input_df.drop("edits").schema)
        )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "bigint(tree.tokens[1]) AS n_tokens")
