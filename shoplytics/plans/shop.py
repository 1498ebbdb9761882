"""Jobs that join the action table with the dimension tables, and the tables' publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.topk import top_k_per_group
from shoplytics.plans.params import REPORT, ReportParams
from shoplytics.schemas import CITY_INFO, PRODUCT_INFO, USER_INFO
from shoplytics.sinks.catalog import publish_table
from shoplytics.sources.actions import actions_in_range, read_actions
from shoplytics.sources.tables import read_table

DIMENSIONS = {"user_info": USER_INFO, "product_info": PRODUCT_INFO, "city_info": CITY_INFO}

AREA_TOP_PRODUCTS = """
WITH counted AS (
    SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count
    FROM user_visit_action a JOIN city_info c USING (city_id)
    WHERE a.date BETWEEN '2026-06-01' AND '2026-06-07'
      AND a.click_category_id <> -1 AND a.click_product_id <> -1
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank FROM counted
)
SELECT area, rank, product_id, p.product_name, click_count
FROM ranked LEFT JOIN product_info p USING (product_id) WHERE rank <= 3
"""


def area_top_products(spark: SparkSession, data_dir: str, p: ReportParams = REPORT) -> DataFrame:
    """The three most clicked products of each sales area, with their names.

    Clicks are counted per city and product before any join, so the joins see
    one row per pair however often a product is clicked.
    """
    clicks = actions_in_range(read_actions(spark, data_dir), p.start, p.end).where("click_category_id is not null and click_product_id is not null")
    per_city = clicks.groupBy("city_id", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("n"))
    cities = read_table(spark, data_dir, "city_info", CITY_INFO).select("city_id", "area")
    counts = per_city.join(cities, "city_id").groupBy("area", "product_id").agg(F.sum("n").alias("click_count"))
    top = top_k_per_group(counts, ["area"], [F.desc("click_count"), F.asc("product_id")], 3, "rank")
    products = read_table(spark, data_dir, "product_info", PRODUCT_INFO).select("product_id", "product_name")
    return top.join(products, "product_id", "left").select("area", F.col("rank").cast("long").alias("rank"), "product_id", "product_name", "click_count")


def publish_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user, product and city tables, and return the rows that they then hold.

    Each new version is complete before it takes the place of the old one.
    """
    keys = {"user_info": "user_id", "product_info": "product_id", "city_info": "city_id"}
    rest = [f for schema in DIMENSIONS.values() for f in schema.fields if f.name not in keys.values()]
    parts = []
    for name, schema in DIMENSIONS.items():
        table = publish_table(read_table(spark, data_dir, name, schema), name)
        own = [F.col(f.name) if f.name in schema.names else F.lit(None).cast(f.dataType).alias(f.name) for f in rest]
        parts.append(table.select(F.lit(name).alias("table_name"), F.col(keys[name]).alias("id"), *own))
    return reduce(DataFrame.union, parts)
