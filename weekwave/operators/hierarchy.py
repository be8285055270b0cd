"""Traversal of the area code list: parent-child hierarchies and code replacements.

Both link columns may contain cycles and chains of any length. They are traversed by pointer doubling, so a chain of
n links takes about log2(n) iterations, each a many-to-one join on the code list alone. The join is salted to avoid
skew, since most codes may point to the same target.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from weekwave.operators.joins import join_salted
from weekwave.operators.totals import COUNTRY_WEEK_KEY
from weekwave.workspace import checkpoint_dataframe


def compute_transitive_closure(edges_df: DataFrame) -> DataFrame:
    """Return every ``(code, target)`` pair where ``target`` is reachable from a start code in one or more steps.

    ``edges_df`` has columns ``(code, target, is_start)`` and one row per code. Each iteration extends paths of up to
    n steps with a jump of exactly n, giving paths of up to 2n. Non-start codes keep only that jump. A traversal that
    has terminated or completed a cycle reaches no new codes after n steps and is no longer extended.
    """
    paths_df = checkpoint_dataframe(edges_df.withColumn("steps", lit(1)))
    jump_size = 1
    while not paths_df.filter(col("is_start") & (col("steps") == jump_size)).isEmpty():
        jumps_df = paths_df.filter(col("steps") == jump_size).select(
            col("code").alias("via"), "target"
        )
        extended_df = join_salted(
            paths_df.withColumnRenamed("target", "via"), jumps_df, "via"
        )
        paths_df = checkpoint_dataframe(
            paths_df.filter("is_start")
            .unionByName(
                extended_df.drop("via").withColumn("steps", col("steps") + jump_size)
            )
            .groupBy("code", "target", "is_start")
            .agg(F.min("steps").alias("steps"))
        )
        jump_size *= 2
    return paths_df.filter("is_start").select("code", "target")


def resolve_current_codes(areas_df: DataFrame) -> DataFrame:
    """Return ``(country, current_code, links)`` for each replaced code whose replacement chain terminates.

    Each iteration advances every unresolved pointer to its target's target. An unresolved acyclic chain resolves at
    least one code per iteration, so once an iteration resolves none, all remaining chains lead into a cycle.
    """
    pointers_df = areas_df.filter(col("replaced_by").isNotNull()).select(
        "country",
        col("replaced_by").alias("target"),
        lit(1).alias("links"),
        lit(False).alias("ended"),
    )
    n_resolved = 0
    while True:
        next_hop_df = pointers_df.toDF(
            "target", "next_target", "next_links", "next_ended"
        )
        pointers_df = checkpoint_dataframe(
            join_salted(pointers_df, next_hop_df, "target", "left").select(
                "country",
                coalesce("next_target", "target").alias("target"),
                (col("links") + coalesce("next_links", lit(0))).alias("links"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        )
        prev_n_resolved = n_resolved
        n_resolved, n_codes = pointers_df.agg(count_if("ended"), count("*")).first()
        if n_resolved in (prev_n_resolved, n_codes):
            return pointers_df.filter("ended").select(
                "country", col("target").alias("current_code"), "links"
            )


def merge_recoded_series(totals_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Merge totals into one series per current code. For overlapping weeks, use the code fewest replacements away."""
    candidates_df = totals_df.join(
        resolve_current_codes(areas_df), "country", "left"
    ).select(
        coalesce("current_code", "country").alias("current_code"),
        "week_label",
        struct(coalesce("links", lit(0)).alias("links"), "country", "deaths").alias(
            "source"
        ),
    )
    return (
        candidates_df.groupBy("current_code", "week_label")
        .agg(F.min("source").alias("source"))
        .select(
            "current_code",
            "week_label",
            col("source.country").alias("source_code"),
            "source.links",
            "source.deaths",
        )
    )


def _sum_by_parent(totals_df: DataFrame, members_df: DataFrame) -> DataFrame:
    return (
        totals_df.join(members_df.select("country", "parent_code"), "country")
        .groupBy(col("parent_code").alias("country"), "week_label")
        .agg(F.sum("deaths").alias("member_sum"), count("*").alias("n_reporting"))
    )


def roll_up(totals_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Compute weekly deaths for every parent area by summing its leaf descendants at any depth.

    Leaves are pre-aggregated by direct parent, and only those sums are propagated to higher ancestors.
    """
    children_df = areas_df.filter(col("parent_code").isNotNull())
    parents_df = children_df.select(col("parent_code").alias("country")).distinct()
    leaves_df = children_df.join(parents_df, "country", "left_anti")
    leaf_parents_df = leaves_df.select(col("parent_code").alias("code")).distinct()
    edges_df = (
        children_df.join(parents_df, "country", "left_semi")
        .select(col("country").alias("code"), col("parent_code").alias("target"))
        .join(leaf_parents_df.withColumn("is_start", lit(True)), "code", "left")
        .fillna(False, "is_start")
    )
    ancestors_df = (
        compute_transitive_closure(edges_df)
        .filter(col("code") != col("target"))
        .unionByName(leaf_parents_df.withColumn("target", col("code")))
        .withColumnRenamed("code", "country")
    )
    return (
        _sum_by_parent(totals_df, leaves_df)
        .join(ancestors_df, "country")
        .groupBy(col("target").alias("country"), "week_label")
        .agg(
            F.sum("member_sum").alias("deaths"), F.sum("n_reporting").alias("n_leaves")
        )
    )


def compare_with_members(totals_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Compare each parent area's weekly total with the sum of its direct members for that week."""
    members_df = areas_df.filter(col("parent_code") != col("country"))
    member_counts_df = members_df.groupBy(col("parent_code").alias("country")).agg(
        count("*").alias("n_members")
    )
    return (
        totals_df.join(member_counts_df, "country")
        .join(_sum_by_parent(totals_df, members_df), list(COUNTRY_WEEK_KEY), "left")
        .select(
            *COUNTRY_WEEK_KEY,
            "deaths",
            "n_members",
            coalesce("n_reporting", lit(0)).alias("n_reporting"),
            "member_sum",
            (col("deaths") - col("member_sum")).alias("difference"),
        )
    )
