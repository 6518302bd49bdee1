"""Schemas of the message and delivery tables."""

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("domain", T.StringType()),
    ]
)
ADDRESS_LIST = T.ArrayType(ADDRESS)

SUBJECT = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("is_forward", T.BooleanType()),
        T.StructField("is_reply", T.BooleanType()),
    ]
)


def _header(ts_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("timestamp", ts_type),
            T.StructField("from", ADDRESS),
            T.StructField("to", ADDRESS_LIST),
            T.StructField("cc", ADDRESS_LIST),
            T.StructField("bcc", ADDRESS_LIST),
            T.StructField("subject", SUBJECT),
            T.StructField("content_type", T.StringType()),
            T.StructField("charset", T.StringType()),
            T.StructField("attachment", T.StringType()),
        ]
    )


def _body(ts_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("text", T.StringType()),
            T.StructField("sent_at", ts_type),
        ]
    )


HEADER_FIELDS = [f.name for f in _header(T.StringType()).fields]

# The message store as written to disk: instants are ISO 8601 text.
STORED_MESSAGE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("header", _header(T.StringType())),
        T.StructField("body", _body(T.StringType())),
    ]
)

# Messages as the reports read them: instants are typed timestamps and the
# three recipient lists are never null.
MESSAGE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("header", _header(T.TimestampType())),
        T.StructField("body", _body(T.TimestampType())),
    ]
)

# Raw message files, one row per file version.
MAIL_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Column order of the delivery table (the `exploded` view).
DELIVERY_COLUMNS = [
    "id",
    "charset",
    "content_type",
    "tstamp",
    "subject",
    "sender",
    "sender_domain",
    "receiver",
    "receiver_domain",
    "receiver_type",
    "is_direct",
    "is_reply",
    "is_forward",
    "has_attachment",
    "origin_tstamp",
]
