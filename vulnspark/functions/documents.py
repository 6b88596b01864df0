"""Parsing raw JSON documents into the declared record struct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.schema import RECORD

# The document column and the two columns that parse_documents adds.
DOC = "doc"
MALFORMED = "malformed"

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Field of an object that is put behind a document to see where it ends.
_END = "__end"


def parse_whole(text: Column, schema: T.StructType) -> Column:
    """Parse a text as the first of two array elements, the second marking the end.

    Text that closes the array or adds elements of its own moves or hides the
    end marker; `whole_object` tells by it whether the text is one object.
    """
    marked = T.StructType(schema.fields + [T.StructField(_END, T.BooleanType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), T.ArrayType(marked), _OPTIONS)


def whole_object(parsed: Column) -> Column:
    """The object of a text parsed by `parse_whole`; null unless it is exactly one."""
    first = F.get(parsed, F.lit(0))
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END], first)


def parse_documents(df: DataFrame, column: str = "json_data", schema: T.StructType = RECORD) -> DataFrame:
    """Add `doc` (the parsed record, null when malformed) and `malformed`.

    A value is malformed when it is not a JSON object: cut off, empty, an
    array or a scalar.  A valid object whose field has an unexpected type
    keeps its other fields; only that field reads as null.

    Anything before or after the object, except white space, makes the value
    malformed.

    The parse runs inside a one-element generator (`inline`), which the
    optimizer does not push filters through: a filter on parsed fields (the
    year filter, the malformed test) would otherwise be rewritten to call
    the parser itself, parsing every document twice.
    """
    staged = df.select("*", F.inline(F.array(F.struct(parse_whole(F.col(column), schema).alias("__parsed")))))
    return staged.withColumn(DOC, whole_object(F.col("__parsed"))).withColumn(MALFORMED, F.col(DOC).isNull()).drop("__parsed")


def metadata(field: str) -> Column:
    return F.col(f"{DOC}.cveMetadata.{field}")


def cna(field: str) -> Column:
    return F.col(f"{DOC}.containers.cna.{field}")
