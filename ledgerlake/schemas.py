"""Declared schemas of the records the jobs read and write.

Declaring them avoids a schema-inference pass over the whole lake and keeps a
scalar entity (``S``) apart from a list entity (``L``).
"""

from pyspark.sql import types as T

#: One extracted entity: either a scalar ``S`` or a list ``L`` of ``{S}`` items.
ENTITY = T.StructType(
    [
        T.StructField("S", T.StringType()),
        T.StructField("L", T.ArrayType(T.StructType([T.StructField("S", T.StringType())]))),
    ]
)
ENTITIES = T.MapType(T.StringType(), ENTITY)

#: One lake line (JSON Lines, partitioned by export day).
LAKE_LINE = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("entities", ENTITIES),
        T.StructField("category", T.StringType()),
        T.StructField("processed_at", T.StringType()),
    ]
)
LAKE_PARTITIONS = ["year", "month", "day"]
LAKE_RECORD = T.StructType(
    LAKE_LINE.fields + [T.StructField(name, T.IntegerType()) for name in LAKE_PARTITIONS]
)

#: Keyed saves of processed documents.
DOCUMENT_WRITE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("entities", ENTITIES),
        T.StructField("category", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

#: A type-tagged attribute value of the keyed store's change stream.
TAGGED_VALUE = T.StructType(
    [
        T.StructField("S", T.StringType()),
        T.StructField("N", T.StringType()),
        T.StructField("BOOL", T.BooleanType()),
        T.StructField("M", T.StringType()),
        T.StructField("L", T.StringType()),
        T.StructField("NULL", T.BooleanType()),
    ]
)
CHANGE_RECORD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("new_image", T.MapType(T.StringType(), TAGGED_VALUE)),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

#: Exported lake line as the change export writes it (attributes unwrapped).
EXPORTED_LINE = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("processed_at", T.StringType()),
        T.StructField("entities", T.StringType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("reviewed", T.BooleanType()),
    ]
)

_BOX = T.StructType(
    [
        T.StructField("Width", T.DoubleType()),
        T.StructField("Height", T.DoubleType()),
        T.StructField("Left", T.DoubleType()),
        T.StructField("Top", T.DoubleType()),
    ]
)
BLOCK = T.StructType(
    [
        T.StructField("BlockType", T.StringType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Confidence", T.DoubleType()),
        T.StructField("Geometry", T.StructType([T.StructField("BoundingBox", _BOX)])),
    ]
)
OCR_RESPONSE = T.StructType(
    [
        T.StructField("s3_key", T.StringType()),
        T.StructField("s3_bucket", T.StringType()),
        T.StructField("blocks", T.ArrayType(BLOCK)),
    ]
)

_S3_ADDRESS = T.StructType(
    [
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "object",
            T.StructType([T.StructField("key", T.StringType()), T.StructField("size", T.LongType())]),
        ),
    ]
)
OBJECT_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("detail", _S3_ADDRESS),
        T.StructField("records", T.ArrayType(T.StructType([T.StructField("s3", _S3_ADDRESS)]))),
        T.StructField("event_time", T.TimestampType()),
    ]
)

CATEGORY_SUMMARY = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("average_spend", T.DoubleType()),
    ]
)
