"""Fixed schemas of the stored tables and of the typed rows the jobs work on."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The action table as stored: one row per user action, text dates and lists.
RAW_ACTION = StructType(
    [
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", StringType()),
        StructField("order_product_ids", StringType()),
        StructField("pay_category_ids", StringType()),
        StructField("pay_product_ids", StringType()),
        StructField("city_id", LongType()),
    ]
)

_IDS = ArrayType(StringType())

# The typed action rows every batch job starts from.
ACTION = StructType(
    [
        StructField("date", DateType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", TimestampType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", _IDS),
        StructField("order_product_ids", _IDS),
        StructField("pay_category_ids", _IDS),
        StructField("pay_product_ids", _IDS),
        StructField("city_id", LongType()),
    ]
)

# One ad-click topic message with its position in the topic.
CLICK_MESSAGE = StructType(
    [
        StructField("value", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

# A parsed ad click.
CLICK = StructType(
    [
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ts", TimestampType()),
        StructField("area", StringType()),
        StructField("city", StringType()),
        StructField("userid", StringType()),
        StructField("adid", StringType()),
    ]
)

BAN = StructType([StructField("userid", StringType())])

USER_INFO = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("professional", StringType()),
        StructField("gender", StringType()),
    ]
)

PRODUCT_INFO = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("extend_info", StringType()),
    ]
)

CITY_INFO = StructType(
    [
        StructField("city_id", LongType()),
        StructField("city_name", StringType()),
        StructField("area", StringType()),
    ]
)
