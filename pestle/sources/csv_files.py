"""The CSV dialect shared by all exports, and a reader for it.

The dialect is RFC 4180 in UTF-8 with a header. All values round-trip, including quotes, backslashes,
line breaks, leading and trailing whitespace, and microseconds. The only exception is the empty
string, which is read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pestle.errors import SchemaError

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {
    **DIALECT,
    "emptyValue": "",
    # Multiline CSV files are not splittable, so cap the file size to bound the size of each read task.
    "maxRecordsPerFile": "1000000",
}
READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # Validate each file's header against the schema, and fail on values that do not match their type.
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by name, ignoring column order and any extra columns in the files.

    Raises :class:`SchemaError` listing any columns missing from the header.
    """
    header = spark.read.options(**READ_OPTIONS).csv(str(location)).columns
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise SchemaError(
            f"the CSV header in {location} lacks {', '.join(missing_columns)}"
        )
    fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    return (
        spark.read.options(**READ_OPTIONS)
        .schema(StructType(fields))
        .csv(str(location))
        .select(*schema.names)
    )
