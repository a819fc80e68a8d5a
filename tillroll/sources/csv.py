"""CSV readers and writers that keep text intact.

Spark's CSV defaults split fields holding doubled quotes, keep ``NA``-style
tokens as text and trim white space on write.  These helpers fix the options
so a write followed by a read gives back the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.csv_records import csv_records

# Tokens read as missing values, as common CSV tooling does.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "None", "nan", "n/a"]

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The characters Windows code page 1252 places on bytes 0x80-0x9F, which
# ISO-8859-1 decodes as C1 control characters; computed from Python's codec.
_CP1252_BYTES = [b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")]
_C1_CHARS = "".join(chr(b) for b in _CP1252_BYTES)
_CP1252_CHARS = "".join(bytes([b]).decode("cp1252") for b in _CP1252_BYTES)


ORDINAL_COLUMN = "_ordinal"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
    encoding: str = "UTF-8",
    ordinal: bool = False,
) -> DataFrame:
    """Read CSV with a header line; null tokens become NULL.

    With a schema, every field is read as text, nulled, then cast with
    ``try_cast`` so a bad value becomes NULL instead of failing the job.
    ``multi_line`` allows newlines inside quoted fields; large files are still
    read by many tasks, at the price of a shuffle.  ``ordinal`` adds ``_ordinal``, a struct of file
    path, split start and a row id increasing within each split, whose order
    is the order of the rows in the files; it lets "first rows" and "last
    rows" of a keyless file be taken in a stable order.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("encoding", encoding)
    raw = reader.option("multiLine", "true" if multi_line else "false").csv(path)
    data_columns = list(raw.columns)
    place = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
             F.monotonically_increasing_id()]
    if multi_line:
        names = [f"c{i}" for i in range(len(data_columns))]
        options = {k: v for k, v in _READ_OPTIONS.items() if k != "header"} | {"multiLine": "true"}
        fields = F.from_csv("record", ", ".join(f"{name} string" for name in names), options)
        raw = csv_records(spark, path, encoding).select(
            fields.alias("fields"), F.struct("file", "start", "row").alias("_place")).select(
            *[F.col(f"fields.{name}").alias(c) for name, c in zip(names, data_columns, strict=True)],
            "_place")
        place = [F.col("_place.file"), F.col("_place.start"), F.col("_place.row")]
    cleaned = raw.select(
        *[
            F.when(F.col(f"`{c}`").isin(NULL_TOKENS), None)
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in data_columns
        ],
        *([F.struct(
            place[0].alias("file"), place[1].alias("start"), place[2].alias("row"),
        ).alias(ORDINAL_COLUMN)] if ordinal else []),
    )
    if schema is None:
        return cleaned
    return cleaned.select(
        *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields],
        *([ORDINAL_COLUMN] if ordinal else []),
    )


# What the text of a value must look like for each type that a column may get.
_TYPE_PATTERNS = {"timestamp": r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"}


def infer_types(df: DataFrame) -> DataFrame:
    """Give text columns the type that all their values have, found in one pass over all rows.

    A column becomes whole numbers or doubles only if each value is written as that
    type writes it, so codes with leading zeros and prices such as ``1.50`` stay text.
    Timestamps need a date and a time.  Columns without values stay text.
    """

    def fits(column: str, kind: str):
        value, typed = F.col(f"`{column}`"), F.col(f"`{column}`").try_cast(kind)
        same = value.rlike(_TYPE_PATTERNS[kind]) if kind in _TYPE_PATTERNS else (
            typed.cast("string") == value)
        return F.bool_and(value.isNull() | F.coalesce(typed.isNotNull() & same, F.lit(False)))

    kinds = ["bigint", "double", "timestamp"]
    texts = [c for c, t in df.dtypes if t == "string"]
    found = df.agg(*[
        F.when(F.count(f"`{c}`") == 0, None).otherwise(F.coalesce(
            *[F.when(fits(c, kind), F.lit(kind)) for kind in kinds])).alias(c)
        for c in texts
    ]).first() if texts else None
    return df.select(*[
        F.col(f"`{c}`").try_cast(found[c]).alias(c) if c in texts and found[c] else F.col(f"`{c}`")
        for c in df.columns])


def _unless_ascii(column: str, changed: Column) -> Column:
    """``changed`` for text with characters beyond ASCII; other text stays, which is much faster."""
    text = F.col(f"`{column}`")
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(changed)


def fix_cp1252(df: DataFrame) -> DataFrame:
    """Map C1 control characters to the Windows-1252 characters of the same bytes.

    Applied to values and to column names, after reading a Windows-1252 file
    as ISO-8859-1 (which Spark accepts without legacy settings).
    """
    table = str.maketrans(_C1_CHARS, _CP1252_CHARS)
    return df.select(
        *[
            (_unless_ascii(c, F.translate(F.col(f"`{c}`"), _C1_CHARS, _CP1252_CHARS))
             if t == "string" else F.col(f"`{c}`")).alias(c.translate(table))
            for c, t in df.dtypes
        ]
    )


def read_csv_encoded(
    spark: SparkSession, path: str, encoding: str = "windows-1252", multi_line: bool = False
) -> DataFrame:
    """Read a legacy-encoded CSV, such as a Windows-1252 sales export."""
    if encoding.lower().replace("_", "-") in ("windows-1252", "cp1252"):
        return fix_cp1252(read_csv(spark, path, multi_line=multi_line, encoding="ISO-8859-1"))
    return read_csv(spark, path, multi_line=multi_line, encoding=encoding)


def write_cp1252_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder in Windows-1252; characters it lacks become one ``?`` each."""
    # The writer puts ``?`` for what ISO-8859-1 lacks, but would keep C1 control characters.
    control = "".join(map(chr, range(0x80, 0xA0)))
    encoded = df.select(*[
        (_unless_ascii(c, F.translate(
            F.col(f"`{c}`"), _CP1252_CHARS + control, _C1_CHARS + "?" * len(control)))
         if t == "string" else F.col(f"`{c}`")).alias(c) for c, t in df.dtypes])
    encoded.write.options(**CSV_WRITE_OPTIONS).option("encoding", "ISO-8859-1").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header line and no index column.

    NULL is written as an empty field and empty text as ``""``; quotes are
    doubled and fields holding commas, quotes or newlines are quoted.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


# Marker for unquoted empty fields when reading back: those are NULL, while a
# quoted empty field ("") is empty text.
_EMPTY_FIELD = "\u0000"


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by :func:`write_csv` with its schema.

    An empty unquoted field reads as NULL and ``""`` as empty text, the reverse
    of how :func:`write_csv` wrote them.
    """
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _EMPTY_FIELD)
        .option("emptyValue", "")
        .csv(path)
    )
