"""Objects of delimited records, read with a declared schema.

With quoting, a field in quotes can hold separators, line breaks and (doubled)
quotes; an empty field is null and a quoted empty one is the empty string. Without
it, fields are split on the separator only and quotes are ordinary characters.
Extra fields are ignored and missing ones are null.
Whole numbers must be plain (optional sign, ASCII digits, in range) or they
read as null, as does any other value that its declared type can't hold.
Partition folders (key=value) under the root become columns, as with any
Spark file source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from wordtide import schemas
from wordtide.functions.ngrams import plain_integer

#: Stands for an empty field while a quoted object is read, to tell it from a quoted
#: empty one; no text is equal to it.
NOTHING = "\0\0"


def _typed(text: Column, field: StructField) -> Column:
    kind = field.dataType
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, IntegralType):
        return plain_integer(text, kind.simpleString())
    return text.try_cast(kind)


def scan_tab_objects(spark: SparkSession, root: str, sep: str = "\t",
                     schema: StructType = schemas.NGRAM_OBJECT) -> DataFrame:
    """Records of every object under ``root``, fields split on ``sep`` and
    typed by ``schema``; by default the fields of a 2-gram corpus."""
    raw = spark.read.option("lineSep", "\n").text(root)
    partition_cols = [c for c in raw.columns if c != "value"]
    pattern = r"\Q" + sep.replace(r"\E", r"\E\\E\Q") + r"\E"
    record = F.split(F.regexp_replace(F.col("value"), r"\r\z", ""), pattern, -1)
    return raw.select(*partition_cols, *[_typed(F.get(record, i), f).alias(f.name) for i, f in enumerate(schema)])


def scan_objects(spark: SparkSession, root: str, schema: StructType, sep: str = ",", quote: str | None = '"') -> DataFrame:
    """Records of every object under ``root``, typed by ``schema``.

    A quoted field may run over many lines, so an object with quoting is read by one
    task from its start; store large tables as several objects. ``quote=None`` reads
    records without quoting, which are split within objects as well."""
    if quote is None:
        return scan_tab_objects(spark, root, sep, schema)
    text = StructType([StructField(f.name, StringType()) for f in schema])
    raw = spark.read.schema(text).csv(root, sep=sep, quote=quote, escape=quote, multiLine=True, lineSep="\n", nullValue=NOTHING, emptyValue="",
                                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1, mode="PERMISSIVE")
    return raw.select(*[_typed(F.col(f"`{f.name}`"), f).alias(f.name) for f in schema])
