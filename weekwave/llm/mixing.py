"""Mix sources to target weights using pivotal sampling (dependent rounding), with DataFrame operations only.

A source's target divided by its size is the expected number of copies of each of its documents, e.g. 1.4. Independent
Bernoulli sampling would meet the target only in expectation. Pivotal sampling instead randomly transfers probability
mass between two undecided documents until one reaches 0 or 1. This preserves each document's inclusion probability
and keeps the sampled word count on target.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weekwave.llm.columns import (
    WORD_PATTERN,
    count_matches,
    fields,
    let,
    text_or_empty,
    uniform,
)
from weekwave.llm.frames import repeated
from weekwave.operators.joins import join_null_safe, join_salted
from weekwave.workspace import checkpoint_dataframe

MAX_EPOCHS = 3
DEFAULT_FAN_IN = 64


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    The budget, a fraction ``share`` of all words, is allocated in proportion to weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. Sources
    without a positive weight get a target of 0.
    """
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = checkpoint_dataframe(
        join_null_safe(sizes, positive_weights, ["source"], "left")
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)

    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        state = sources.agg(
            (
                F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("words_left"),
            F.sum(when(~is_capped, weight)).alias("weight_left"),
            count_if(is_capped).alias("n_full"),
        ).first()
        if state.n_full <= n_capped or not state.weight_left:
            return sources.select(
                *sizes.columns, least(weight * words_per_weight, cap).alias("target")
            )
        words_per_weight = state.words_left / state.weight_left
        n_capped = state.n_full


def _pivotal_step(state: Column, candidate: Column, random_value: Column) -> Column:
    """Transfer mass between the pivot and a candidate until one has probability 0 or 1; the other is the next pivot."""
    pivot = state["open"]
    gain = least(pivot["size"] - pivot["mass"], candidate["mass"])
    loss = least(pivot["mass"], candidate["size"] - candidate["mass"])
    total_mass = pivot["mass"] + candidate["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("open"),
            array_append(state["chosen"], recipient["item"]).alias("chosen"),
        )
        donor_rejected = struct(
            recipient.withField("mass", total_mass).alias("open"),
            state["chosen"].alias("chosen"),
        )
        return when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    # The pivot gains mass with probability loss / (gain + loss), so its expected mass is unchanged.
    return when(
        random_value * (gain + loss) < loss, transfer_mass(pivot, candidate)
    ).otherwise(transfer_mass(candidate, pivot))


def _sample_tree_node(candidates: Column, seed: int, level: int) -> Column:
    """Sample one tree node's candidates, returning the ``chosen`` items and the undecided (``open``) item."""
    initial_state = struct(
        candidates[0].alias("open"), F.slice(candidates["item"], 1, 0).alias("chosen")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)),
        initial_state,
        lambda state, candidate: _pivotal_step(
            state, candidate, uniform(candidate["item"], lit(seed), lit(level))
        ),
    )


def pivotal_sample(
    items: DataFrame, seed: int = 0, fan_in: int = DEFAULT_FAN_IN
) -> DataFrame:
    """Sample each ``item`` with probability ``chance``, keeping the total ``size`` per ``group`` near its expectation.

    ``items`` must also have ``group_items``, the number of items in the group. Sampling runs as a tree aggregation,
    so groups of any size are distributed across the cluster: items are hashed into leaves of about ``fan_in`` items,
    and each parent node receives one undecided item from each of its ``fan_in`` children. The item still undecided
    at the root is rounded to the nearest integer, so a group deviates from its expectation by at most half an item.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    max_group_items = items.agg(F.max("group_items")).first()[0] or 0
    item_hash = xxhash64("item", lit(seed))
    candidate = struct(
        item_hash.alias("order"),
        "item",
        "size",
        (col("chance") * col("size")).alias("mass"),
    )
    undecided = items.filter((col("chance") > 0) & (col("size") > 0)).select(
        "group",
        pmod(item_hash, ceil(col("group_items") / fan_in)).alias("node"),
        candidate.alias("open"),
    )
    selected = items.select("item").limit(0)
    for level in count(1):
        nodes = undecided.groupBy("group", "node").agg(
            collect_list("open").alias("entrants")
        )
        node_result = let(
            sort_array("entrants"),
            lambda candidates: _sample_tree_node(candidates, seed, level),
        )
        sampled_nodes = checkpoint_dataframe(
            nodes.select("group", "node", fields(node_result))
        )
        selected = selected.union(sampled_nodes.select(explode("chosen")))
        undecided = sampled_nodes.select(
            "group", floor(col("node") / fan_in).alias("node"), "open"
        )
        if fan_in**level >= max_group_items:
            return selected.union(
                undecided.filter(2 * col("open.mass") >= col("open.size")).select(
                    "open.item"
                )
            )


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("item")


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per distinct document with its input count (``n_rows``) and output count (``copies``)."""
    doc_sizes = docs.select(
        _document_key(),
        "source",
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
    )
    distinct_docs = checkpoint_dataframe(
        doc_sizes.groupBy("item", "source", "size").agg(F.count("*").alias("n_rows"))
    )
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        F.count("*").alias("group_items"),
    )
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size") * col("n_rows")
    ).otherwise(0.0)
    plan = checkpoint_dataframe(
        join_salted(
            distinct_docs,
            compute_source_targets(source_sizes, weights, share, max_epochs),
            "source",
        ).withColumns(
            {
                "certain": floor(expected_copies),
                "chance": expected_copies - floor(expected_copies),
            }
        )
    )
    extra_copies = pivotal_sample(
        plan.withColumnRenamed("source", "group"), seed
    ).withColumn("extra", lit(1))
    return plan.join(extra_copies, "item", "left").withColumn(
        "copies", col("certain") + coalesce("extra", lit(0))
    )


def build_mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, given ``weights`` with ``source`` and ``weight``.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` (see ``compute_source_targets``),
    ``taken`` (size times copies), ``source`` and ``copies``. The result is deterministic for the same rows and
    ``seed``, regardless of row order or partitioning. The same seeded hashes break ties between equal-size documents.

    Null sources and ids are treated as regular values. Null or empty texts have size 0 and no copies. Duplicate rows
    are all counted, and their copies are distributed as evenly as possible. Long texts are never split or truncated.
    Empty input returns an empty plan, and extra columns are ignored.
    """
    rows = repeated(
        _compute_copy_counts(docs, weights, share, max_epochs, seed), "n_rows", "row"
    )
    copies = floor((col("copies") + col("row")) / col("n_rows"))
    sampled_words = (copies * col("size")).alias("taken")
    return rows.select(
        "item.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to the copy counts of ``build_mixing_plan``, preserving ids.

    Rows with the same ``doc_id``, ``source`` and ``text`` are deduplicated before they are replicated.
    """
    copy_counts = _compute_copy_counts(docs, weights, share, max_epochs, seed).select(
        "item", "copies"
    )
    distinct_docs = docs.select(
        _document_key(), struct("*").alias("document")
    ).dropDuplicates(["item"])
    return repeated(distinct_docs.join(copy_counts, "item"), "copies", "copy").select(
        "document.*"
    )
