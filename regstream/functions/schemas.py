"""Declared schemas of the service's records.

Nothing is inferred: every reader and parser is handed one of these.
"""

from pyspark.sql import types as T

# The 13 declared user fields, in their declared order. Ids are read as 64-bit
# integers so that keys wider than 32 bits are kept rather than nulled.
USER_FIELDS = T.StructType(
    [
        T.StructField("registration_dttm", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

USER_FIELD_NAMES = [f.name for f in USER_FIELDS.fields]

# Landed user files: the declared fields plus where each row came from.
USER_FILE = T.StructType(
    USER_FIELDS.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
    ]
)

USER_FILE_COLUMNS = [f.name for f in USER_FILE.fields]

# JSON payload of a registration message. The time arrives as text and is
# parsed separately, so that every ISO-8601 variant is handled one way.
REGISTRATION_PAYLOAD = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "registration_dttm" else f.dataType)
        for f in USER_FIELDS.fields
    ]
)

# JSON payload of a sale message.
SALE_PAYLOAD = T.StructType(
    [
        T.StructField("sale_dt", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
    ]
)

# A broker record, as a topic hands it out.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The stored per-country count table and the per-batch counts merged into it.
COUNTS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("count_by_country", T.LongType()),
    ]
)

COUNT_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("count_by_country", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
)

# Landed streaming query events.
PROGRESS_LOG = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
