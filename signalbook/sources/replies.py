"""Archived statistics replies stored as XML, read into typed nested records.

A reply document holds one ``<reply>`` element per request. Its attributes become fields with a
``_`` prefix, repeated child elements become arrays, and an element marked ``xsi:nil="true"`` is
null. Spark's XML source splits the files on the row tag, so a folder of archived replies is read in
parallel like any other file source; :func:`parse_xml_replies` does the same for replies already
held in a text column.

Reply layout (our archive format)::

    <reply device=".." mp=".." from_ns=".." to_ns=".." width_s="..">
      <stat name=".." unit=".." factor="..">
        <bucket start_ns=".."><count>..</count><sum>..</sum><max>..</max></bucket> ...
        <error xsi:nil="true"/>            (or the reason this statistic failed)
      </stat> ...
      <fault><code>..</code><reason>..</reason></fault>   (only when the whole request failed)
    </reply>

A reply that is not well-formed XML is kept: its text lands in ``_corrupt_record`` and every other
field is null, so bad input is reported instead of dropped.

Archives may hold whole documents (``<replies>`` root, read with :func:`read_xml_replies` split on
the row tag) or one reply element per text line (:func:`read_xml_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTE_PREFIX = "_"
NIL_ATTRIBUTE = "_xsi:nil"
VALUE_TAG = "_VALUE"
CORRUPT = "_corrupt_record"
XSI_NAMESPACE = "http://www.w3.org/2001/XMLSchema-instance"


def nillable(data_type: T.DataType) -> T.StructType:
    """Reader type of an element that may be marked nil: its text plus the nil attribute."""
    return T.StructType([T.StructField(VALUE_TAG, data_type), T.StructField(NIL_ATTRIBUTE, T.BooleanType())])


BUCKET_XML = T.StructType([
    T.StructField("_start_ns", T.LongType()),
    T.StructField("count", nillable(T.LongType())),
    T.StructField("sum", nillable(T.LongType())),
    T.StructField("max", nillable(T.LongType())),
])
STAT_XML = T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("_unit", T.StringType()),
    T.StructField("_factor", T.LongType()),
    T.StructField("bucket", T.ArrayType(BUCKET_XML)),
    T.StructField("error", nillable(T.StringType())),
])
FAULT_XML = T.StructType([T.StructField("code", T.StringType()), T.StructField("reason", T.StringType())])
REPLY_XML = T.StructType([
    T.StructField("_device", T.StringType()),
    T.StructField("_mp", T.StringType()),
    T.StructField("_from_ns", T.LongType()),
    T.StructField("_to_ns", T.LongType()),
    T.StructField("_width_s", T.LongType()),
    T.StructField("stat", T.ArrayType(STAT_XML)),
    T.StructField("fault", FAULT_XML),
    T.StructField(CORRUPT, T.StringType()),
])


def _is_nillable(dt: T.DataType) -> bool:
    return isinstance(dt, T.StructType) and sorted(dt.names) == sorted([VALUE_TAG, NIL_ATTRIBUTE])


def typed_type(dt: T.DataType) -> T.DataType:
    """The record type once nil wrappers are unwrapped."""
    if _is_nillable(dt):
        return dt[VALUE_TAG].dataType
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, typed_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(typed_type(dt.elementType))
    return dt


def unwrap_nil(col: Column, dt: T.DataType) -> Column:
    """Recursively replace each nil-marked element by null and every other one by its value."""
    if _is_nillable(dt):
        return F.when(F.coalesce(col.getField(NIL_ATTRIBUTE), F.lit(False)), F.lit(None).cast(dt[VALUE_TAG].dataType)) \
            .otherwise(col.getField(VALUE_TAG))
    if isinstance(dt, T.StructType):
        fields = [unwrap_nil(col.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]
        return F.when(col.isNull(), F.lit(None).cast(typed_type(dt))).otherwise(F.struct(*fields))
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda x: unwrap_nil(x, dt.elementType))
    return col


def typed_records(raw: DataFrame) -> DataFrame:
    """Top-level columns of a raw reader result with nil elements made null."""
    return raw.select(*[unwrap_nil(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in raw.schema.fields])


def read_xml_replies(spark: SparkSession, path: str, schema: T.StructType = REPLY_XML, row_tag: str = "reply") -> DataFrame:
    """Reply files under ``path`` as typed nested records, one per ``row_tag`` element."""
    raw = (
        spark.read.option("rowTag", row_tag)
        .option("attributePrefix", ATTRIBUTE_PREFIX)
        .option("valueTag", VALUE_TAG)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema)
        .xml(path)
    )
    return typed_records(raw)


def read_xml_lines(spark: SparkSession, path: str, schema: T.StructType = REPLY_XML) -> DataFrame:
    """Reply files under ``path`` holding one reply element per line, as typed nested records.

    Line-split text splits across tasks like any text file, and each line parses on its own, so
    one bad reply cannot spoil its neighbours.
    """
    return parse_xml_replies(spark.read.text(path), "value", schema)


def parse_xml_replies(df: DataFrame, column: str, schema: T.StructType = REPLY_XML) -> DataFrame:
    """Typed records parsed from a text column holding one reply element per row; the other
    columns of ``df`` are kept beside the parsed fields."""
    opts = {"attributePrefix": ATTRIBUTE_PREFIX, "valueTag": VALUE_TAG, "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT}
    parsed = df.withColumn("_reply", F.from_xml(F.col(column), schema, opts))
    keep = [F.col(f"`{c}`") for c in df.columns if c != column]
    fields = [unwrap_nil(F.col("_reply").getField(f.name), f.dataType).alias(f.name)
              for f in schema.fields if f.name != CORRUPT]
    if CORRUPT in schema.names:
        # from_xml leaves the corrupt-record field empty; a reply whose parse gave no fields at
        # all is kept with its raw text instead.
        parsed_any = F.lit(False)
        for f in schema.fields:
            if f.name != CORRUPT:
                parsed_any = parsed_any | F.col("_reply").getField(f.name).isNotNull()
        fields.append(F.when(F.col("_reply").isNull() | ~parsed_any, F.col(column)).alias(CORRUPT))
    return parsed.select(*keep, *fields)
