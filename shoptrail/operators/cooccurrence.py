"""Exact co-occurrence counts for item pairs that share at least two baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import shuffle_tasks
from shoptrail.storage.scratch import materialize

BLOCK_ITEMS = 128


def find_repeated_pairs(
    basket_items: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return (item_a, item_b, together, baskets_a, baskets_b) from distinct (basket, item) rows.

    Each item is first removed from the largest basket that contains it (the ``home`` column). This
    lowers a pair's count by at most one, so every repeated pair is still found, and a lookup then
    corrects the count. It also prunes items bought only once and oversized bot baskets, whose pairs
    are never enumerated. ``basket_items`` is read several times.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    sized_df = basket_items.join(basket_sizes, "basket")
    items = materialize(
        sized_df.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket"))["basket"].alias("home"),
        )
    )
    pruned_df = sized_df.join(
        items.selectExpr("item", "home AS basket"), ["item", "basket"], "left_anti"
    )
    pairs = _count_pairs(pruned_df.where("size > 1"), block_items)

    for side, other_side in (("a", "b"), ("b", "a")):
        item_stats = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = pairs.join(item_stats, f"item_{side}")
        basket_lookup = basket_items.selectExpr(
            f"basket AS home_{side}",
            f"item AS item_{other_side}",
            f"1 AS met_at_{side}",
        )
        pairs = pairs.join(
            basket_lookup, [f"home_{side}", f"item_{other_side}"], "left"
        )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "together + coalesce(met_at_a, met_at_b, 0) AS together",
        "baskets_a",
        "baskets_b",
    ).where("together >= 2")


def _count_pairs(sized_df: DataFrame, block_items: int) -> DataFrame:
    """Count item pairs with a blocked self-join that spreads large baskets across tasks."""
    blocks = (
        sized_df.withColumn(
            "block", F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / block_items))
        )
        .groupBy("basket", "block")
        .agg(F.collect_list("item").alias("members"))
    )
    partner_blocks = blocks.selectExpr(
        "basket", "block AS partner", "members AS others"
    )
    block_pairs = (
        blocks.withColumn("partner", F.explode(F.sequence(F.lit(0), "block")))
        .join(partner_blocks, ["basket", "partner"])
        .repartition(shuffle_tasks(sized_df.sparkSession), "basket", "block", "partner")
    )
    return (
        block_pairs.withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("others"))
        .where("block != partner OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("together"))
    )
