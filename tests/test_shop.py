import os

import duckdb
import pytest

from shoplytics.plans import shop
from tests.helpers import bag, rows_of


def test_area_top_products_match_sql(spark, sf0001):
    con = duckdb.connect()
    for name in ("user_visit_action", "city_info", "product_info"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf0001, name)}.parquet'")
    assert rows_of(shop.area_top_products(spark, sf0001)) == bag(con.sql(shop.AREA_TOP_PRODUCTS).fetchall())


def test_publishing_dimensions_twice_keeps_their_rows(spark, sf0001):
    first = rows_of(shop.publish_dimensions(spark, sf0001))
    assert rows_of(shop.publish_dimensions(spark, sf0001)) == first
    stored = spark.read.parquet(f"{sf0001}/product_info.parquet")
    assert rows_of(spark.table("product_info").select(stored.columns)) == rows_of(stored)
    assert sum(first.values()) == sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in shop.DIMENSIONS)


@pytest.fixture(autouse=True)
def drop_published(spark):
    yield
    for name in shop.DIMENSIONS:
        spark.sql(f"DROP VIEW IF EXISTS {name}")
