"""Detect benchmark items in training documents using MinHash containment search.

A document contains an item if it has at least a ``threshold`` fraction of the item's distinct word
shingles. Words are lowercased runs of letters and digits, so matching ignores case and punctuation.

1. Items are partitioned by size, in powers of two. Each gets a bottom-k MinHash sketch, where k
   exceeds the number of missing shingles allowed for any item in its partition.
2. A document's sketch also holds its smallest hashes, up to the maximum hash needed by the
   partitions whose items it is large enough to contain. The fraction of an item's sketch found
   there estimates containment regardless of document length. Since k exceeds the allowed misses,
   there are no false negatives.
3. Candidates are verified against the actual shingles.

A text shorter than one shingle uses its whole word sequence as its only shingle, so such an item
matches only documents with exactly those words. Texts without words match nothing. Rows with the
same ``doc_id`` count as one document, and rows with a null id are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from roaslake.frames import broadcast_if_small, materialize
from roaslake.functions.sql import named_columns
from roaslake.llm.expressions import index_range, let, regex_matches

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Extra sketch values beyond the allowed misses. Increasing this reduces false positive candidates.
_SPARE_SAMPLES = 4

# An index row is four numbers, so this is about 200 MB. A larger index uses a shuffle join.
MAX_BROADCAST_VALUES = 4_000_000


@dataclass(frozen=True)
class ContainmentRule:
    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold within (0, 1]"
            )

    def shingles(self, template: str = "concat_ws(' ', {})") -> str:
        """Return all shingles of ``text``, with duplicates. ``template`` combines a shingle's words."""
        width = self.shingle_words
        shingle = template.format(
            ", ".join(f"get(tokens, at + {offset})" for offset in range(width))
        )
        num_shingles = f"greatest(size(tokens) - {width - 1}, least(size(tokens), 1))"
        return let(
            f"transform({index_range('0', num_shingles)}, at -> {shingle})",
            tokens=regex_matches("lower(text)", _WORD_PATTERN),
        )

    def hashes(self) -> str:
        return self.shingles("xxhash64({})")

    def required(self, size: str) -> str:
        """Return how many of ``size`` shingles must match. Decimals keep the boundary exact."""
        return f"bigint(ceil({self.threshold}BD * {size}))"


def build_sketch_index(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Build an inverted index with one row per ``item`` and sketch ``value``.

    A document that contains the item has at least ``min_hits`` of its sketch values and at least
    ``min_doc_size`` shingles. Shingles shared by several items, such as a question template, rank
    last; otherwise one common phrase would pair each of those items with many documents.
    """
    item_hashes = items.selectExpr(
        "item", f"explode(array(array_distinct({rule.hashes()}))) AS hashes"
    ).selectExpr("item", "size(hashes) AS size", "explode(hashes) AS value")
    frequencies = item_hashes.groupBy("value").agg(*named_columns(sharers="count(*)"))
    rarity_window = Window.partitionBy("item").orderBy("sharers", "value")
    max_item_size = "(2 * smallest - 1)"
    return (
        item_hashes.join(frequencies, "value")
        .withColumn("rank", row_number().over(rarity_window))
        .selectExpr("*", "shiftleft(1L, length(bin(size)) - 1) AS smallest")
        .selectExpr(
            "*",
            f"least(size, {max_item_size} - {rule.required(max_item_size)} + {_SPARE_SAMPLES}) AS samples",
        )
        .filter("rank <= samples")
        .select(
            "item",
            "value",
            *named_columns(
                min_hits=f"samples - (size - {rule.required('size')})",
                min_doc_size=rule.required("smallest"),
            ),
        )
    )


def find_leak_candidates(
    docs: DataFrame, index: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return candidate pairs ``(doc_id, item)``. If the index is broadcast, only hits are shuffled."""
    index = broadcast_if_small(index, MAX_BROADCAST_VALUES)
    partition_bounds = index.groupBy("min_doc_size").agg(F.max("value")).collect()
    predicates = [
        f"doc_size >= {min_size} AND value <= {max_hash}L"
        for min_size, max_hash in partition_bounds
    ]
    sketches = (
        docs.selectExpr("doc_id", f"explode(array({rule.hashes()})) AS hashes")
        .selectExpr("doc_id", "size(hashes) AS doc_size", "explode(hashes) AS value")
        .filter(" OR ".join(predicates) or "false")
    )
    return (
        sketches.join(index, "value")
        .filter("doc_size >= min_doc_size")
        .groupBy("doc_id", "item", "min_hits")
        .agg(*named_columns(hits="count(DISTINCT value)"))
        .filter("hits >= min_hits")
        .select("doc_id", "item")
    )


def verify_leak_candidates(
    docs: DataFrame, items: DataFrame, candidates: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the candidates that meet the threshold, with ``n_shingles`` and ``n_found``."""
    shingles = f"array_distinct({rule.shingles()})"
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id"
    )
    doc_shingles = candidate_docs.selectExpr(
        "doc_id", f"explode({shingles}) AS shingle"
    )
    item_shingles = (
        items.selectExpr("item", f"explode(array({shingles})) AS own")
        .join(candidates, "item")
        .selectExpr(
            "doc_id", "item", "size(own) AS n_shingles", "explode(own) AS shingle"
        )
    )
    return (
        item_shingles.join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "n_shingles")
        .agg(*named_columns(n_found="count(*)"))
        .filter(f"n_found >= {rule.required('n_shingles')}")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item in each document.

    ``benchmark`` has ``item_id`` and ``text``. Its texts are deduplicated before the search. An
    ``item_id`` (including null) with several texts gets the maximum containment among them.
    """
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    keyed_benchmark = benchmark.selectExpr("item_id", "text", "xxhash64(text) AS item")
    items = keyed_benchmark.select("item", "text").distinct()
    candidates = materialize(
        find_leak_candidates(texts, build_sketch_index(items, rule), rule)
    )
    return (
        verify_leak_candidates(texts, items, candidates, rule)
        .join(keyed_benchmark.select("item", "item_id").distinct(), "item")
        .groupBy("doc_id", "item_id")
        .agg(*named_columns(containment="max(n_found / n_shingles)"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents that contain a benchmark item, leaving all other rows unchanged."""
    contaminated_ids = find_leaks(docs, benchmark, rule).select("doc_id").distinct()
    contaminated_ids = broadcast_if_small(contaminated_ids).alias("leaking")
    return docs.alias("doc").join(
        contaminated_ids, expr("doc.doc_id = leaking.doc_id"), "left_anti"
    )
