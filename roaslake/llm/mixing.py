"""Mix sources to target weights, using pivotal sampling to select whole copies of documents.

To upsample a source to 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent draws would miss the target by about the square root of the source's
size. Pivotal sampling instead transfers expected word count between two undecided documents until
one is decided, preserving both the total and each inclusion probability. Small groups are sampled
in parallel, and each passes its one undecided document to the next level of a tree aggregation.
The last one in a source is rounded to the nearest whole copy, so a source misses its target by at
most half a document.

Without special handling, that last document would be the longest, because short documents have too
little mass to decide it. The few oversized documents in a source are therefore sampled first,
longest first, and the probabilities of the shorter ones are adjusted to offset the rounding error.

All draws are hashes of ids and a seed, so results are deterministic regardless of partitioning.
Null is treated as an ordinary source or id. Rows with the same source and id count as one document
with their sizes summed. Documents with no words get no copies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roaslake.frames import broadcast_if_small, materialize, union_all
from roaslake.functions.sql import named_columns
from roaslake.llm.expressions import let, struct_expr, split_words

MAX_REPEATS = 3
FAN_IN = 128

_EMPTY_ID_ARRAY = "CAST(array() AS array<bigint>)"
_DOCUMENT_JOIN_CONDITION = "doc.doc_id <=> plan.doc_id AND doc.source <=> plan.source"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized so texts are read once."""
    sizes = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "source", f"size({split_words('text')}) AS size"
    )
    return materialize(
        sizes.groupBy("doc_id", "source").agg(*named_columns(size="sum(size)"))
    )


def assign_cyclic_weights(sizes: DataFrame, period: int = 3) -> DataFrame:
    """Cycle ``weight`` from 1 to ``period`` over the sources in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(col("source").asc_nulls_last()))
    return (
        sizes.select("source")
        .distinct()
        .withColumn("weight", (row_number - 1) % period + 1)
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Return ``n_docs``, ``source_size`` and the ``target`` word count for each ``source``.

    The budget is ``budget_share`` of all words, allocated by ``weight``; sources without a positive
    weight get nothing. Each target is capped at ``max_repeats`` times the source's size, and the
    excess is redistributed. The capped sources are those with the lowest capacity per weight, so
    one sorted pass over the sources finds the words per weight for the uncapped ones.
    """
    totals = (
        union_all([sizes.select("source", "size"), weights.select("source", "weight")])
        .groupBy("source")
        .agg(
            *named_columns(
                n_docs="count(size)",
                source_size="sum(size)",
                weight="double(max(weight))",
            )
        )
        .filter("n_docs > 0")
        .withColumn("weight", expr("greatest(weight, 0)"))
        .withColumn("room", expr(f"{max_repeats} * source_size"))
    )
    order = "ORDER BY try_divide(room, weight) NULLS LAST, source"
    capped_words = f"sum(room) OVER ({order} ROWS UNBOUNDED PRECEDING) - room"
    remaining_weight = f"sum(weight) OVER () - sum(weight) OVER ({order} ROWS UNBOUNDED PRECEDING) + weight"
    budget = f"{budget_share}D * sum(source_size) OVER ()"
    return totals.selectExpr(
        "*",
        f"if(weight > 0, try_divide({budget} - ({capped_words}), {remaining_weight}), 0) AS per_weight",
    ).selectExpr(
        "source",
        "n_docs",
        "source_size",
        "least(room, weight * max(per_weight) OVER ()) AS target",
    )


def _seeded_uniform(seed: int, level: int, candidate: str) -> str:
    """Build SQL for a uniform value in [0, 1), deterministic per seed, level and document."""
    return f"shiftrightunsigned(xxhash64({seed}, {level}, {candidate}.doc_id, source), 11) / {2**53}D"


def _pivotal_sampling_expr(seed: int, level: int) -> str:
    """Build SQL that applies pivotal sampling to a group's candidates (``entrants``).

    The result holds the selected ids (``winners``) and the one undecided candidate (``open``).
    A candidate's ``mass`` is its expected extra word count, between 0 and its size. In each pair,
    one receives as much of the combined mass as its size allows, with a probability that preserves
    both expected values.
    """
    draw = _seeded_uniform(seed, level, "rival")
    merge = let(
        struct_expr(
            winners="if(full, concat(state.winners, array(taker.doc_id)), state.winners)",
            open=f"""if(
                full,
                {struct_expr(doc_id="giver.doc_id", size="giver.size", mass="pot - taker.size")},
                {struct_expr(doc_id="taker.doc_id", size="taker.size", mass="pot")}
            )""",
        ),
        pot="state.open.mass + rival.mass",
        lowest="greatest(0, pot - rival.size)",
        holds=f"{draw} * (least(state.open.size, pot) - lowest) < state.open.mass - lowest",
        taker="if(holds, state.open, rival)",
        giver="if(holds, rival, state.open)",
        full="pot >= taker.size",
    )
    initial = struct_expr(winners=_EMPTY_ID_ARRAY, open="entrants[0]")
    return f"aggregate(slice(entrants, 2, size(entrants)), {initial}, (state, rival) -> {merge})"


def _sample_oversized_docs(oversized_docs: DataFrame, seed: int) -> DataFrame:
    """Return each source's selected ids (``winners``) and the ``fraction`` for its other documents.

    Documents are sampled within tiers of similar size. Each tier's undecided document is rounded
    at random, which preserves all expected values, unless the shorter documents can offset the
    rounding error better in one direction than in the other.
    """
    candidate = struct_expr(
        doc_id="member.doc_id", size="member.size", mass="member.size * done.fraction"
    )
    adjustment = "(undecided.mass - if(up, undecided.size, 0)) / greatest(shorter, 1)"
    random_round_up = (
        f"{_seeded_uniform(seed, -2, 'undecided')} * undecided.size < undecided.mass"
    )
    merge = let(
        struct_expr(
            winners="done.winners || played.winners || if(up, array(undecided.doc_id), array())",
            fraction=f"least(1, greatest(0, done.fraction + {adjustment}))",
            words_left="shorter",
        ),
        entrants=f"transform(tier.members, member -> {candidate})",
        played=_pivotal_sampling_expr(seed, -1),
        undecided="played.open",
        shorter="done.words_left - tier.words",
        excess="greatest(0, undecided.size - undecided.mass - done.fraction * shorter)",
        shortfall="greatest(0, undecided.mass - (1 - done.fraction) * shorter)",
        up=f"if(excess = shortfall, {random_round_up}, excess < shortfall)",
    )
    initial = struct_expr(
        winners=_EMPTY_ID_ARRAY, fraction="fraction", words_left="source_size"
    )
    source_columns = "source", "source_size", "fraction"
    return (
        oversized_docs.groupBy(
            *source_columns, *named_columns(rank="-length(bin(size))")
        )
        .agg(
            *named_columns(
                words="sum(size)",
                members="sort_array(collect_list(struct(doc_id, size)))",
            )
        )
        .groupBy(*source_columns)
        .agg(
            *named_columns(
                tiers="sort_array(collect_list(struct(rank, words, members)))"
            )
        )
        .selectExpr(
            "source",
            f"inline(array(aggregate(tiers, {initial}, (done, tier) -> {merge})))",
        )
    )


def _sample_fractional_copies(
    fractions: DataFrame, max_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the ``source`` and ``doc_id`` of the documents selected for an extra copy."""
    candidates = fractions.selectExpr(
        "source",
        f"pmod(xxhash64({seed}, doc_id), ceil(n_docs / {fan_in})) AS node",
        "struct(doc_id, size, size * fraction AS mass) AS open",
    )
    selected, level = [], 0
    while level == 0 or fan_in**level < max_docs:
        sampled_groups = materialize(
            candidates.groupBy("source", "node")
            .agg(*named_columns(entrants="sort_array(collect_list(open))"))
            .selectExpr(
                "source",
                "node",
                f"inline(array({_pivotal_sampling_expr(seed, level)}))",
            )
        )
        selected.append(
            sampled_groups.selectExpr("source", "explode(winners) AS doc_id")
        )
        candidates = sampled_groups.selectExpr(
            "source", f"node DIV {fan_in} AS node", "open"
        )
        level += 1
    rounded_up = candidates.filter("2 * open.mass >= open.size").select(
        "source", "open.doc_id"
    )
    return union_all([*selected, rounded_up])


def _select_extra_copies(
    fractions: DataFrame, max_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Select all documents that get an extra copy, sampling the oversized ones first.

    A source has fewer than ``fan_in`` oversized documents, so they fit in one group.
    """
    is_oversized = f"{fan_in} * size > source_size"
    oversized_sample = materialize(
        _sample_oversized_docs(fractions.filter(is_oversized), seed)
    )
    adjusted = broadcast_if_small(oversized_sample.select("source", "fraction")).alias(
        "shifted"
    )
    regular_docs = (
        fractions.filter(f"NOT {is_oversized}")
        .alias("doc")
        .join(adjusted, expr("doc.source <=> shifted.source"), "left")
        .select(
            "doc.source",
            "doc_id",
            "size",
            "n_docs",
            *named_columns(fraction="coalesce(shifted.fraction, doc.fraction)"),
        )
    )
    selected_oversized = oversized_sample.selectExpr(
        "source", "explode(winners) AS doc_id"
    )
    return selected_oversized.union(
        _sample_fractional_copies(regular_docs, max_docs, seed, fan_in)
    )


def plan_copies(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Return ``sizes`` with ``source_size``, ``target`` and the number of ``copies`` in the mix.

    Each sampling group holds about ``fan_in`` documents, regardless of the source's size.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets = broadcast_if_small(targets)
    doc_rates = (
        sizes.alias("doc")
        .join(targets.alias("goal"), expr("doc.source <=> goal.source"))
        .selectExpr("doc.*", "n_docs", "source_size", "target")
        .selectExpr("*", "if(size = 0, 0, target / source_size) AS rate")
    )
    fractions = doc_rates.selectExpr("*", "rate - floor(rate) AS fraction").filter(
        "fraction > 0"
    )
    max_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    extra_copies = _select_extra_copies(fractions, max_docs, seed, fan_in).withColumn(
        "extra", lit(1)
    )
    return (
        doc_rates.alias("doc")
        .join(extra_copies.alias("plan"), expr(_DOCUMENT_JOIN_CONDITION), "left")
        .select(
            "doc.doc_id",
            "doc.source",
            "size",
            "source_size",
            "target",
            *named_columns(copies="int(floor(rate)) + coalesce(extra, 0)"),
        )
    )


def replicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per planned copy, numbered from 1 in ``copy_no``."""
    copy_counts = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", "source", "copies")
    )
    return (
        docs.drop("copy_no")
        .alias("doc")
        .join(copy_counts.alias("plan"), expr(_DOCUMENT_JOIN_CONDITION))
        .selectExpr("doc.*", "explode(sequence(1, plan.copies)) AS copy_no")
    )
