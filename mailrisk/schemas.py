"""Spark schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

PART = T.StructType([
    T.StructField("content_type", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("md5", T.StringType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("html_tags", T.ArrayType(T.StringType())),
    T.StructField("html_attrs", T.ArrayType(T.StringType())),
    T.StructField("html_links", T.ArrayType(T.StringType())),
])

# Columns added by the MIME decoder.
DECODED_FIELDS = [
    T.StructField("decode_error", T.StringType()),
    T.StructField("header_list", T.ArrayType(HEADER)),
    T.StructField("is_multipart", T.BooleanType()),
    T.StructField("parts", T.ArrayType(PART)),
]

# A raw message table: one row per collected message file.
RAW_MAIL = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("mailbox", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

GATEWAY_VERDICTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("triggered", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
])

ANALYST_LABELS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

ATTACHMENT = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("is_dangerous", T.BooleanType()),
])

VERDICT = T.StructType([
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("triggered", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])
