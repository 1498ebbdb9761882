"""Products that are bought together, and what to suggest from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.text import trimmed_ids
from shoplytics.operators.categories import action_kind
from shoplytics.operators.topk import top_k_per_group

# Products of an order that are paired with each other at a time.
BLOCK = 32


def order_products(actions: DataFrame) -> DataFrame:
    """The orders with their distinct products as the sorted array ``products``.

    Products are text without surrounding blanks; empty ones are dropped.
    """
    products = F.array_sort(F.array_distinct(trimmed_ids("order_product_ids")))
    return actions.where(action_kind() == "order").withColumn("products", products).where(F.size("products") > 0)


def also_ordered(actions: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` others most often in the same order, ties by id as text.

    An order's products are cut into blocks, and every two blocks are one row.  Equal
    rows are counted before their products are paired: this merges orders of the same
    products, and deals a very large order to many tasks.
    """
    size = F.size("products")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / F.lit(BLOCK)).cast("int")), lambda i: F.slice("products", i * BLOCK + 1, BLOCK))
    halves = order_products(actions).where(size > 1).select(F.explode(blocks).alias("left"), blocks.alias("all"))
    pairs = halves.select("left", F.explode("all").alias("right")).groupBy("left", "right").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.select(F.explode("left").alias("product_id"), "right", "n").select("product_id", F.explode("right").alias("other_product_id"), "n")
    counts = both.where("product_id <> other_product_id").groupBy("product_id", "other_product_id").agg(F.sum("n").alias("order_count"))
    best = [F.desc("order_count"), F.asc("other_product_id")]
    return top_k_per_group(counts, ["product_id"], best, n, "rank").select("product_id", "rank", "other_product_id", "order_count")


def product_suggestions(actions: DataFrame, n: int = 10, companions: int = 10) -> DataFrame:
    """For each user, the ``n`` products that go best with what they have ordered.

    Every product a user ordered gives points to its closest companions, most to the
    first.  Products the user has ordered are not suggested.
    """
    owned = order_products(actions).select("user_id", F.explode("products").alias("product_id")).distinct()
    points = also_ordered(actions, companions).select(
        "product_id", F.col("other_product_id").alias("suggested"), (companions + 1 - F.col("rank")).alias("points")
    )
    scores = owned.join(points, "product_id").groupBy("user_id", F.col("suggested").alias("product_id")).agg(F.sum("points").alias("score"))
    new = scores.join(owned, ["user_id", "product_id"], "left_anti")
    return top_k_per_group(new, ["user_id"], [F.desc("score"), F.asc("product_id")], n, "rank").select("user_id", "rank", "product_id", "score")
