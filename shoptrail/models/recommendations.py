"""Recommend products to known users by collaborative filtering on product views.

The model is a matrix factorization for implicit feedback (Hu, Koren and Volinsky, 2008). It trains
on all views, at a cost linear in the number of views.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_known_user
from shoptrail.functions.time import utc_literal
from shoptrail.operators.frames import union_all
from shoptrail.operators.ranking import build_global_sequence, top_per_key
from shoptrail.session import shuffle_tasks
from shoptrail.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10
NUM_FACTORS = 32
EVENT_INPUTS = ("page_url_path", "user_custom_id")

# Dimensions of the user-product block scored by one task. Its score matrix takes 32 MB.
TILE_USERS, TILE_PRODUCTS = 2048, 4096

_USER = "user_custom_id"
_PRODUCT = "page_url_path"


def recommend_products(
    events: DataFrame,
    cutoff: datetime,
    top_k: int = NUM_RECOMMENDATIONS,
    rank: int = NUM_FACTORS,
) -> DataFrame:
    """Return the ``top_k`` unseen products per user, trained on clean events before ``cutoff``."""
    is_view = (F.col("stage") == "product") & is_known_user()
    train_events = events.where(
        is_view & (F.col("event_timestamp") < utc_literal(cutoff))
    )
    seen = materialize(train_events.select(_USER, _PRODUCT).distinct())
    if seen.isEmpty():
        return seen.selectExpr(_USER, "1 AS rnk", _PRODUCT, "0D AS score")

    users = _index_values(seen, _USER, "user")
    products = _index_values(seen, _PRODUCT, "item")
    views = materialize(
        seen.join(users, _USER).join(products, _PRODUCT).select("user", "item")
    )
    als = ALS(rank=rank, maxIter=8, regParam=1, implicitPrefs=True, alpha=10, seed=0)
    als.setNumBlocks(shuffle_tasks(seen.sparkSession))
    model = als.fit(views.withColumn("rating", F.lit(1.0)))

    block_row = F.expr(f"user DIV {TILE_USERS}")
    block_col = F.expr(f"item DIV {TILE_PRODUCTS}")
    block_inputs = [
        _assign_blocks(views, block_row, block_col),
        _assign_blocks(
            model.userFactors.toDF("user", "taste"),
            block_row,
            _each(products, TILE_PRODUCTS),
        ),
        _assign_blocks(
            model.itemFactors.toDF("item", "taste"), _each(users, TILE_USERS), block_col
        ),
    ]
    candidates = _top_products_per_block(union_all(block_inputs), top_k)
    ranked = top_per_key(candidates, ["user"], [F.desc("score"), "item"], top_k, "rnk")
    return (
        ranked.join(users, "user")
        .join(products, "item")
        .select(_USER, "rnk", _PRODUCT, "score")
    )


def _index_values(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Assign zero-based indices to a column's distinct values in sorted order."""
    ordered = build_global_sequence(df.select(column).distinct(), [column]).position(
        index_col
    )
    return materialize(
        ordered.rows().selectExpr(column, f"int({index_col} - 1) AS {index_col}")
    )


def _each(indexed: DataFrame, block_size: int) -> Column:
    return F.expr(f"explode(sequence(0L, {(indexed.count() - 1) // block_size}L))")


def _assign_blocks(df: DataFrame, block_row: Column, block_col: Column) -> DataFrame:
    return df.withColumn("row", block_row).withColumn("column", block_col)


def _top_products_per_block(blocks: DataFrame, top_k: int) -> DataFrame:
    """Return each user's ``top_k`` unseen products per block, from its factors and views."""

    def top_items(block: pa.Table) -> pa.Table:
        def get_factors(id_col: str) -> tuple[np.ndarray, np.ndarray]:
            factors = block.select([id_col, "taste"]).drop_null().sort_by(id_col)
            values = factors["taste"].combine_chunks().flatten().to_numpy()
            return factors[id_col].to_numpy(), values.reshape(len(factors), -1)

        (users, user_factors), (items, item_factors) = get_factors("user"), get_factors(
            "item"
        )
        scores = user_factors @ item_factors.T
        views = block.select(["user", "item"]).drop_null()
        scores[
            views["user"].to_numpy() - users[0], views["item"].to_numpy() - items[0]
        ] = -np.inf
        top_indices = np.argpartition(-scores, min(top_k, len(items)) - 1, axis=1)[
            :, :top_k
        ]
        scores = np.take_along_axis(scores, top_indices, axis=1).astype(float)
        unseen = np.nonzero(scores > -np.inf)
        return pa.table(
            {
                "user": users[unseen[0]],
                "item": items[top_indices[unseen]],
                "score": scores[unseen],
            }
        )

    return blocks.groupBy("row", "column").applyInArrow(
        top_items, "user int, item int, score double"
    )
