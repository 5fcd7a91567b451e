"""Agency CSV files delivered as a table of physical lines.

A file's records are rebuilt from its lines in parallel.  A line starts a new
record when the quotes seen before it in the file are balanced, which needs a
running quote count over the file.  That count is a two-level scan: lines are
cut into chunks of ``CHUNK`` consecutive lines, each chunk is scanned on its
own (bounded work per task), and a small table with one row per chunk carries
the state between chunks.  A file holding a large share of the lines is thus
spread over many tasks.

Records are then parsed with the declared listing schema (never inferred):
a record is good when it has exactly 23 fields and every non-empty field
converts to its column type; other records go to a quarantine with their file,
first line, raw text and the reason.  A quote that never closes runs to the end of
its file; such a record is never put together, its lines go to quarantine one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import RAW_LISTING_COLUMNS, RAW_LISTING_FIELDS

CHUNK = 4096
# Possessive, so that matching takes no stack for each escaped quote.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
NOT_CLOSED = "unterminated quote"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing carriage return per line and a byte-order mark at the
    start of a file's first line."""
    text = F.expr("if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.select("file_id", "line_no", text.alias("line"))


def number_records(lines: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Add ``record_no`` (1-based within the file) and ``closed`` to each cleaned line;
    only the last record of a file with an odd number of quotes isn't closed."""
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    rows = lines.withColumn("__q", quotes).withColumn("__chunk", F.floor((F.col("line_no") - 1) / chunk))
    in_chunk = Window.partitionBy("file_id", "__chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Local parity of the quotes before the line, and running counts of lines
    # that would start a record if the chunk began with even or odd parity.
    rows = rows.withColumn("__lp", F.coalesce(F.sum("__q").over(before), F.lit(0)) % 2)
    rows = rows.withColumn("__ce", F.sum((F.col("__lp") == 0).cast("int")).over(upto)).withColumn(
        "__co", F.sum((F.col("__lp") == 1).cast("int")).over(upto)
    )
    chunks = rows.groupBy("file_id", "__chunk").agg(
        (F.sum("__q") % 2).alias("__parity"),
        F.sum((F.col("__lp") == 0).cast("int")).alias("__se"),
        F.sum((F.col("__lp") == 1).cast("int")).alias("__so"),
    )
    earlier = Window.partitionBy("file_id").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__inpar", F.coalesce(F.sum("__parity").over(earlier), F.lit(0)) % 2)
    chunks = chunks.withColumn("__starts", F.when(F.col("__inpar") == 0, F.col("__se")).otherwise(F.col("__so")))
    chunks = chunks.withColumn("__inrec", F.coalesce(F.sum("__starts").over(earlier), F.lit(0)))
    file = Window.partitionBy("file_id")
    chunks = chunks.withColumn("__open", F.when(F.sum("__parity").over(file) % 2 == 1, F.sum("__starts").over(file)))
    joined = rows.join(chunks.select("file_id", "__chunk", "__inpar", "__inrec", "__open"), ["file_id", "__chunk"])
    record = F.col("__inrec") + F.when(F.col("__inpar") == 0, F.col("__ce")).otherwise(F.col("__co"))
    closed = F.col("__open").isNull() | (record != F.col("__open"))
    return joined.select("file_id", "line_no", "line", record.alias("record_no"), closed.alias("closed"))


def assemble_records(lines: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per closed record: file_id, record_no, first line_no and text (its
    lines joined by line feeds).  A record that isn't closed has a row per line."""
    numbered = number_records(clean_lines(lines), chunk)
    alone = F.when(F.col("closed"), F.lit(0)).otherwise(F.col("line_no"))
    return numbered.groupBy("file_id", "record_no", "closed", alone.alias("__line")).agg(
        F.min("line_no").alias("line_no"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n"
        ).alias("text"),
    ).drop("__line")


def _converts(value, kind: str):
    """True when a non-empty text converts to the declared type."""
    if kind in ("bigint", "int"):
        return value.rlike(r"^-?[0-9]+\z") & value.try_cast(kind).isNotNull()
    if kind.startswith("decimal"):
        scale = int(kind.split(",")[1].rstrip(")"))
        pattern = r"^-?[0-9]+\z" if scale == 0 else rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
        return value.rlike(pattern) & value.try_cast(kind).isNotNull()
    return F.lit(True)


def has_header(line: Column, separator: str) -> Column:
    """Whether a cleaned first line is the declared column names joined by ``separator``."""
    return line == separator.join(RAW_LISTING_COLUMNS)


def classify_records(records: DataFrame, lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse the records of ``lines`` with the declared schema and mark each good or bad.

    Output: file_id, line_no, text, reason (NULL when good) and the 23 typed
    columns.  The file's first record is its header and is dropped; when the
    first line is not the 23 names joined by ``separator``, all the file's records are bad.
    """
    headers = clean_lines(lines.where(F.col("line_no") == 1)).select("file_id", has_header(F.col("line"), separator).alias("__header_ok"))
    # Headers are one short row per file; a shuffled join would gather a file's records in one task.
    data = records.where(F.col("record_no") > 1).join(F.broadcast(headers), "file_id", "left")
    outside = F.regexp_replace(F.col("text"), QUOTED, "")
    fields = F.length(outside) - F.length(F.translate(outside, separator, "")) + 1
    text_schema = ", ".join(f"`{c}` string" for c in RAW_LISTING_COLUMNS)
    parsed = data.withColumn("__n", fields).withColumn("__f", F.from_csv(F.col("text"), text_schema, {**CSV_OPTIONS, "sep": separator}))
    problems = []
    for name, kind in RAW_LISTING_FIELDS:
        value = F.col(f"__f.`{name}`")
        problems.append(F.when(value.isNotNull() & ~_converts(value, kind), F.lit(f"bad {kind} in {name}")))
    reason = (
        F.when(~F.col("closed"), F.lit(NOT_CLOSED))
        .when(~F.coalesce(F.col("__header_ok"), F.lit(False)), F.lit("header mismatch"))
        .when(F.col("__n") != len(RAW_LISTING_COLUMNS), F.concat(F.lit("expected 23 fields, found "), F.col("__n").cast("string")))
        .otherwise(F.coalesce(*problems))
    )
    typed = [F.col(f"__f.`{name}`").try_cast(kind).alias(name) for name, kind in RAW_LISTING_FIELDS]
    return parsed.select("file_id", "line_no", "text", reason.alias("reason"), *typed)


def records_of_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """The records of the files whose ids are in ``files``, without moving any record."""
    return records.join(F.broadcast(files), "file_id", "left_semi")


def good_records(classified: DataFrame) -> DataFrame:
    """Good records as typed raw rows with their file_id."""
    return classified.where(F.col("reason").isNull()).select(*RAW_LISTING_COLUMNS, "file_id")


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad records: file_id, first line_no, raw text and reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_id", "line_no", "text", "reason")


def quarantined_records(classified: DataFrame) -> DataFrame:
    """Bad records as they were before they were parsed, to be classified again."""
    bad = classified.where(F.col("reason").isNotNull())
    # Headers never get into a quarantine, so none of these is a file's first record.
    return bad.select("file_id", F.lit(2).alias("record_no"), "line_no", "text", (F.col("reason") != NOT_CLOSED).alias("closed"))


def records_per_file(records: DataFrame) -> DataFrame:
    """Data records (header excluded) per file, good and bad together."""
    return records.where(F.col("record_no") > 1).groupBy("file_id").agg(
        (F.count_if("closed") + F.max((~F.col("closed")).cast("int"))).alias("records")
    )
