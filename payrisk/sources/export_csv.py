"""CSV exports of the transaction feed, parsed line by line with column functions.

The parser takes rows of (file_name, line_number, line) and works the same on
a table of lines and on files, read as a batch or a stream. A large file is read by
many tasks, a block each; lines are numbered from the blocks' line counts. Per line: a trailing carriage
return and a leading byte-order mark are dropped; line 1 of a file (the
header), blank lines and repeated header lines are skipped. Fields split on
commas outside double quotes; a quoted field loses its quotes (a doubled quote
inside stands for one quote). ``NA``, ``N/A``, ``null``, ``NaN`` and empty
fields are null. A line with other than 16 fields, or a non-null field that
does not parse to its column type, is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from payrisk.functions.timestamps import parse_event_time
from payrisk.operators.running import stored
from payrisk.sources.transactions import CLEAN_SCHEMA

CSV_FIELDS = [f for f in CLEAN_SCHEMA.fields if f.name != "ReceivedAt"]
CSV_COLUMNS = [f.name for f in CSV_FIELDS]
HEADER = ",".join(CSV_COLUMNS)
MISSING = ["NA", "N/A", "null", "NaN", ""]
WHOLE = r"^\s*[+-]?\d+\s*$"
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
WRONG_FIELD_COUNT = "wrong_field_count"


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return or a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")


def fields_of(line: Column) -> Column:
    """The fields of a line, cut at its commas outside double quotes.

    Every second piece between quotes lies outside them. Its commas are marked,
    and the line, put together again, is cut at the marks. Each step reads the line once, however many
    quotes it has.
    """
    mark, comma = "\x1f", "\x1f,"
    pieces = F.split(F.replace(line, F.lit(mark), F.lit(mark + "0")), '"', -1)
    marked = F.transform(pieces, lambda piece, at: F.when(at % 2 == 0, F.replace(piece, F.lit(","), F.lit(comma))).otherwise(piece))
    quoted = F.transform(F.split(F.array_join(marked, '"'), comma, -1), lambda field: F.replace(field, F.lit(mark + "0"), F.lit(mark)))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def typed(text: Column, dtype) -> tuple[Column, Column]:
    """(value, parse failed) of a field's text for a column type."""
    if isinstance(dtype, StringType):
        return text, F.lit(False)
    if isinstance(dtype, DoubleType):
        v = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    elif isinstance(dtype, LongType):
        v = F.when(text.rlike(WHOLE), text.try_cast("bigint"))
    elif isinstance(dtype, TimestampNTZType):
        v = parse_event_time(text)
    else:
        raise TypeError(dtype)
    return v, text.isNotNull() & v.isNull()


def content_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry records: header, blank and repeated header lines removed."""
    c = lines.withColumn("_text", clean_line(F.col("line")))
    return c.where((F.col("line_number") != 1) & (F.trim(F.col("_text")) != "") & (F.col("_text") != F.lit(HEADER)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every content line with its typed fields and a reject reason (null when accepted)."""
    c = content_lines(lines).withColumn("_f", fields_of(F.col("_text")))
    texts = c.select(
        "file_name",
        "line_number",
        "line",
        F.size("_f").alias("_n"),
        *[unquote(F.get(F.col("_f"), i)).alias(f"_t{i}") for i in range(len(CSV_FIELDS))],
    )
    fields = {}
    failures = []
    for i, f in enumerate(CSV_FIELDS):
        raw = F.col(f"_t{i}")
        text = F.when(~raw.isin(MISSING), raw)
        value, failed = typed(text, f.dataType)
        fields[f.name] = value
        failures.append(F.when(failed, F.lit(f"invalid_{f.name}")))
    complete = F.col("_n") == len(CSV_FIELDS)
    reason = F.when(~complete, F.lit(WRONG_FIELD_COUNT)).otherwise(F.coalesce(*failures))
    return texts.select(
        "file_name",
        "line_number",
        "line",
        reason.alias("reason"),
        *[F.when(complete, v).alias(k) for k, v in fields.items()],
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_number", *CSV_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def read_files(reader, folder: str) -> DataFrame:
    """(path, block, value): the lines of the text files in ``folder``; ``reader`` is ``spark.read`` or ``spark.readStream``.

    ``block`` is where the part of the file that Spark read the line with begins.
    """
    lines = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")


def file_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_number, line) of ``files``, as ``read_files`` gives them.

    A block's lines reach one task in order. They are stored once with their
    place there, as another read may cut the files elsewhere; a line's number is that place
    plus the lines of the file's earlier blocks.
    """
    lines = stored(files.withColumn("at", F.monotonically_increasing_id()), "file_lines")
    blocks = lines.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")), "file_blocks")
    name = F.url_decode(F.replace(F.regexp_extract("path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    return lines.join(blocks, ["path", "block"]).select(name.alias("file_name"), (F.col("at") + F.col("shift")).alias("line_number"), F.col("value").alias("line"))
