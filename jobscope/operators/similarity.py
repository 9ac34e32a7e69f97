"""Set equality and similarity joins. Sets are stored as distinct (id, item) rows and are never collected."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    conv,
    greatest,
    least,
    sha2,
    substring,
)

from jobscope.operators.joins import block_join, lookup_join
from jobscope.operators.ordered import with_row_number
from jobscope.storage import materialize


def group_identical_sets(items: DataFrame) -> DataFrame:
    """Group identical sets and return (id, size, group_id, group_size), where `group_id` is the group's minimum id.

    Each set is fingerprinted with three sums of 60-bit chunks of its items' SHA-256 digests. Items must be
    strings. Sums are order-independent and allow partial aggregation, and the collision risk is negligible.
    """
    digests = items.select("id", sha2("item", 256).alias("digest"))
    chunks = [
        conv(substring("digest", start, 15), 16, 10).cast("decimal(28, 0)")
        for start in (1, 16, 31)
    ]
    sets = materialize(
        digests.groupBy("id").agg(
            F.count("*").alias("size"), array(*map(F.sum, chunks)).alias("fingerprint")
        )
    )
    groups = sets.groupBy("fingerprint").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(sets, groups, ["fingerprint"], "inner").drop("fingerprint")


def find_similar_sets(
    items: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return (id_a, id_b, shared, similarity) for all pairs with a Jaccard similarity of at least `threshold`.

    The result is exact. Identical sets are deduplicated to one representative, and two sets are compared only
    if they share one of their rarest items, so an item found in nearly every set generates no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    items = materialize(items)
    sets = materialize(group_identical_sets(items).filter(col("size") >= min_size))
    representatives = sets.filter(col("id") == col("group_id"))

    ranked_items = _rank_items_by_rarity(
        lookup_join(items, representatives.select("id", "size"), ["id"], "inner")
    )
    overlaps = _count_shared(
        _generate_candidate_pairs(ranked_items, threshold_ratio), items
    )
    similar_pairs = overlaps.filter(
        col("shared") >= _ceil_fraction(col("either"), threshold_ratio)
    )
    self_pairs = representatives.filter("group_size > 1").select(
        "id", "id", "size", "size"
    )
    group_pairs = materialize(
        similar_pairs.select("small", "large", "shared", "either").union(self_pairs)
    )

    def get_members(side: str) -> DataFrame:
        return sets.select(
            col("group_id").alias(side), col("id").alias(f"{side}_member")
        )

    pairs = block_join(
        lookup_join(group_pairs, get_members("small"), ["small"], "inner"),
        get_members("large"),
        "large",
    )
    return pairs.filter("small != large OR small_member < large_member").select(
        least("small_member", "large_member").alias("id_a"),
        greatest("small_member", "large_member").alias("id_b"),
        "shared",
        (col("shared") / col("either")).alias("similarity"),
    )


def _rank_items_by_rarity(items: DataFrame) -> DataFrame:
    """Rank each set's items from rarest to most common, and keep those that occur in more than one set.

    `remain` is the suffix length: the number of items in the set at or after this item's rank.
    """
    frequencies = items.groupBy("item").agg(F.count("*").alias("frequency"))
    ranked_items = with_row_number(
        lookup_join(items, frequencies, ["item"], "inner"),
        ["id"],
        ["frequency", "item"],
        "rank",
    )
    suffix_length = col("size") - col("rank") + 1
    return materialize(
        ranked_items.filter("frequency > 1").select(
            "item", "id", "size", suffix_length.alias("remain")
        )
    )


def _generate_candidate_pairs(
    ranked_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008).

    Starting at their rarest common item, both sets must have enough items left to reach the threshold.
    """

    def get_prefix(side: str, min_overlap: Fraction) -> DataFrame:
        prefix_items = ranked_items.filter(
            col("remain") >= _ceil_fraction(col("size"), min_overlap)
        )
        return prefix_items.toDF("item", side, f"{side}_size", f"{side}_remain")

    matches = block_join(
        get_prefix("small", 2 * threshold / (1 + threshold)),
        get_prefix("large", threshold),
        "item",
    )
    total_size = col("small_size") + col("large_size")
    return (
        matches.filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            least("small_remain", "large_remain")
            >= _ceil_fraction(total_size, threshold / (1 + threshold))
        )
        .select("small", "large", total_size.alias("sizes"))
        .distinct()
    )


def _count_shared(candidates: DataFrame, items: DataFrame) -> DataFrame:
    small_items = lookup_join(
        candidates, items.withColumnRenamed("id", "small"), ["small"], "inner"
    )
    shared_items = lookup_join(
        small_items, items.withColumnRenamed("id", "large"), ["large", "item"], "semi"
    )
    shared_counts = shared_items.groupBy("small", "large", "sizes").agg(
        F.count("*").alias("shared")
    )
    return shared_counts.withColumn("either", col("sizes") - col("shared"))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return `ceil(count * fraction)`. Dividing last avoids floating-point error when the result is an integer."""
    return ceil(count * fraction.numerator / fraction.denominator)
