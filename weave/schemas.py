"""Declared schemas of the inputs and records the jobs exchange."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One log record; ``times`` stays zoneless text as the logging database stores it.
LOG = StructType(
    [
        StructField("id", LongType()),
        StructField("type", StringType()),
        StructField("level", StringType()),
        StructField("ip", StringType()),
        StructField("url", StringType()),
        StructField("times", StringType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG.fields]

# A record as a topic (or its file stand-in) delivers it.
TOPIC_RECORD = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("rec_key", StringType()),
        StructField("value", StringType()),
        StructField("arrived", TimestampType()),
    ]
)

# A decoded message fragment: ``sort`` is the 0-based position, ``len`` the fragment count.
FRAGMENT = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("sort", IntegerType()),
        StructField("len", IntegerType()),
    ]
)

# A line of text from a topic or file.
WORD_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("arrived", TimestampType()),
        StructField("value", StringType()),
    ]
)

# One stored version of one wide-column cell.
CELL = StructType(
    [
        StructField("tbl", StringType()),
        StructField("rowkey", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("version", LongType()),
    ]
)
CELL_KEY = ["tbl", "rowkey", "family", "qualifier"]

# One changed cell of a row-change event; a null value means the cell was deleted.
ROW_CHANGE = StructType(
    [
        StructField("seq", LongType()),
        StructField("tbl", StringType()),
        StructField("rowkey", StringType()),
        StructField("pos", IntegerType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("change_ts", TimestampType()),
    ]
)

COLUMN_FAMILY = StructType(
    [
        StructField("tbl", StringType()),
        StructField("family", StringType()),
        StructField("replicated", BooleanType()),
        StructField("max_versions", IntegerType()),
    ]
)

TRADE = StructType(
    [
        StructField("tradeId", StringType()),
        StructField("tradeType", StringType()),
        StructField("tradeTime", LongType()),
    ]
)

TRADE_OP = StructType(
    [
        StructField("op_id", LongType()),
        StructField("op", StringType()),
        StructField("tradeId", StringType()),
        StructField("fields", ArrayType(StringType())),
        StructField("tradeType", StringType()),
        StructField("tradeTime", LongType()),
        StructField("op_ts", TimestampType()),
    ]
)

# The person record built from change events of table ``people``.
PERSON_FIELDS = ["name", "age", "email", "payload"]
