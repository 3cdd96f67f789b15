"""Landing of source files.

Source files arrive as JSON arrays of flat objects (masters) and a quoted CSV
with a header (incidents).  Both are read with a fixed all-text schema, so a
value such as ``52.0`` keeps its text, and a malformed record fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightrisk.schemas import raw_schema

# Ends no record: JSON text holds no bare control characters.
NO_SEPARATOR = "\x01\x02\x03\x04"


def scan_json_array(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """One row per element of a top-level JSON array, named fields as text.

    Missing or null fields become NULL; other fields are ignored.  ``path`` may
    be a file or a folder of files; each file is parsed whole, unless ``multi_line`` is
    off for files with one object a line, which are read in parallel.

    A file parsed whole is taken as a single long line.  Spark's own multi-line mode goes
    back to the file for the text of each bare number, which reads it many times over.
    """
    reader = (spark.read.schema(raw_schema(table))
              .option("mode", "FAILFAST")
              .option("primitivesAsString", True))
    return (reader.option("lineSep", NO_SEPARATOR) if multi_line else reader).json(path)


def scan_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Quoted CSV with a header: fields by position, all text, quotes doubled.

    Empty fields become NULL; leading and trailing spaces are kept.  With ``multi_line``
    off, fields can't hold line breaks, and one large file is read in parallel.
    """
    return (spark.read.schema(raw_schema(table))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
