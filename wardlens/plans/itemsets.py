"""Exact level-wise frequent itemset mining, using only steps that can spill to disk.

Each intermediate row holds a frequent itemset, the items that can extend it in some baskets, and
the count of those baskets. An item is a candidate extension only if every subset it would form is
frequent (Apriori pruning), so nothing ruled out by smaller itemsets is counted or carried forward.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.plans.frames import union_by_name
from wardlens.plans.lookups import Lookup
from wardlens.plans.scratch import checkpoint


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each sorted set of ``items`` found in at least ``min_count`` baskets, with its ``freq``.

    The ``items`` within a basket must be distinct.
    """
    prefixes_df = baskets.selectExpr(
        "slice(items, 1, 0) items", "sort_array(items) later", "1L freq"
    )
    frequent_dfs = []
    for size in count(1):
        merged_df = checkpoint(
            prefixes_df.groupBy("items", "later").agg(F.sum("freq").alias("freq"))
        )
        extended_df = merged_df.withColumn("item", F.explode("later")).select(
            F.array_append("items", F.col("item")).alias("items"), "later", "freq"
        )
        counts_df = extended_df.groupBy("items").agg(F.sum("freq").alias("freq"))
        frequent_dfs.append(checkpoint(counts_df.filter(F.col("freq") >= min_count)))

        candidates_df = checkpoint(_generate_candidates(frequent_dfs[-1], size))
        if candidates_df.isEmpty():
            return union_by_name(frequent_dfs)
        prefixes_df = (
            Lookup(candidates_df, ["items"])
            .join(extended_df, "inner")
            .withColumn("later", F.array_intersect("later", "allowed"))
            .filter(F.size("later") > 0)
        )


def _generate_candidates(frequent_df: DataFrame, size: int) -> DataFrame:
    """Return the itemsets that can be extended, with their candidate extensions in ``allowed``."""
    items = F.col("items")
    last_item = F.element_at("items", -1)
    # Each collected list is bounded by the number of frequent items.
    extensions_df = frequent_df.groupBy(
        F.slice(items, 1, size - 1).alias("subset")
    ).agg(F.collect_list(last_item).alias("followers"))
    subsets = F.explode(F.transform(items, lambda item: F.array_remove(items, item)))
    extensions = F.filter("followers", lambda item: item > last_item)
    extension_lists = F.col("lists")
    return (
        frequent_df.select(items, subsets.alias("subset"))
        .join(extensions_df, "subset")
        .groupBy(items)
        .agg(F.collect_list(extensions).alias("lists"))
        .filter(F.size(extension_lists) == size)
        .select(
            items,
            F.aggregate(extension_lists, extension_lists[0], F.array_intersect).alias(
                "allowed"
            ),
        )
        .filter(F.size("allowed") > 0)
    )
