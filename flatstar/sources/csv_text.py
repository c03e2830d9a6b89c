"""Headerless comma-separated text: export, bulk load and line parsing.

Format. Each line holds the table's fields in column order, each followed by
a comma, so a line ends with a comma for an empty filler field. NULL is an
empty unquoted field. A text value is wrapped in double quotes, inner quotes
doubled, when it is empty or holds a comma, a quote, a carriage return or a
line feed, or begins or ends with white space; otherwise it is written as is.
Integers are base 10, dates ``yyyy-MM-dd``.

The exporter builds each line with column expressions and writes it with the
text writer, so the quoting is exactly the rule above. The bulk loader reads
files with Spark's CSV reader under a fixed schema and ``FAILFAST``. The line
parser validates raw lines already held in a table (a landed feed) with
built-in string functions, keeping every line's verdict so that malformed
lines can be set aside instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.schemas import STAR_TABLES, table_columns, table_schema
from flatstar.sources import fs

# Reader settings that keep every value: quoted "" stays an empty string
# while an unquoted empty field is NULL (the NUL character never occurs as a
# whole field), a doubled quote is one quote, backslashes are plain text,
# and blanks are never trimmed.
READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

COMPRESSIONS = ("none", "gzip", "bzip2")
# Text with quoted line breaks, or compressed, is read back one file a task.
LINES_PER_FILE = 500_000

_NEEDS_QUOTES = r'(?s)^\z|[,"\r\n]|^\s|\s\z'


def csv_field(col: Column, dtype: T.DataType) -> Column:
    """One field's text: empty for NULL, quoted text where needed."""
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(col.rlike(_NEEDS_QUOTES), quoted).otherwise(col)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """One ``line`` per row: every field followed by a comma."""
    schema = schema or df.schema
    parts = []
    for f in schema.fields:
        parts += [csv_field(F.col(f.name), f.dataType), F.lit(",")]
    return df.select(F.concat(*parts).alias("line"))


def table_lines(df: DataFrame, table: str) -> DataFrame:
    """The CSV lines of a star table, fields in table order, no filler."""
    return csv_lines(df.select(*table_columns(table)), table_schema(table))


def write_lines(lines: DataFrame, path: str, compression: str = "none") -> str:
    """Write lines as headerless text files of at most ``LINES_PER_FILE`` lines; an
    existing target is refused."""
    if compression not in COMPRESSIONS:
        raise ValueError(f"compression must be one of {COMPRESSIONS}")
    (lines.write.mode("errorifexists").option("compression", compression)
     .option("lineSep", "\n").option("maxRecordsPerFile", LINES_PER_FILE).text(path))
    return path


def export_table(df: DataFrame, table: str, path: str, compression: str = "none") -> str:
    """Write a star table as headerless CSV text at ``path``."""
    return write_lines(table_lines(df, table), path, compression)


def read_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The lines of an exported star table, one per row of the table: a quoted
    line break stays inside its line."""
    return table_lines(read_csv(spark, path, table), table)


def read_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True,
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Bulk-read headerless CSV of a star table with its fixed schema.

    The schema ends with the filler that absorbs the trailing comma; a
    non-empty filler, a bad number or date, or a wrong field count fails the
    job on first evaluation. ``multi_line`` allows quoted line breaks but
    makes each file one task, so export large tables as many files.
    """
    columns, _, filler = STAR_TABLES[table]
    options = dict(READ_OPTIONS, dateFormat=date_format, multiLine=str(multi_line).lower())
    # As text, the filler also takes the carriage return of a CRLF line end.
    schema = T.StructType(table_schema(table).fields + [T.StructField(filler, T.StringType(), True)])
    raw = spark.read.schema(schema).options(**options).csv(path)
    check = F.when(F.col(filler) != "\r", F.raise_error(
        F.concat(F.lit(f"{table}: the field after the last column must be empty, found "),
                 F.col(filler))))
    out = [F.col(name) for name, _ in columns]
    # The filler check rides along in the first column, so any full read
    # evaluates it.
    out[0] = F.coalesce(check, F.col(columns[0][0])).alias(columns[0][0])
    return raw.select(*out)


def load_table(spark: SparkSession, source: str, table: str, target: str,
               multi_line: bool = True) -> DataFrame:
    """Load CSV files into a typed Parquet table at ``target``.

    The load is written to a staging folder first and moved into place only
    when every line parsed, so a malformed line leaves nothing behind.
    Returns the stored table.
    """
    if fs.exists(spark, target):
        raise FileExistsError(f"load target {target} already exists")
    staged = fs.sibling(target, "staging")
    try:
        read_csv(spark, source, table, multi_line).write.mode("errorifexists") \
            .option("compression", "zstd").parquet(staged)
        fs.rename(spark, staged, target)
    finally:
        fs.delete_own(spark, staged)
    return spark.read.schema(table_schema(table)).parquet(target)


# ------------------------------------------------------------- line parser

# A comma outside double quotes: an even number of quotes follows it.
# Possessive quantifiers keep the look-ahead linear on unbalanced quotes.
_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_INTEGER = r'[+-]?[0-9]++'
_DATE = r'[0-9]{4}-[0-9]{2}-[0-9]{2}'


def _field_pattern(dtype: T.DataType) -> str:
    """What a field of this type may look like, with or without quotes."""
    if isinstance(dtype, T.StringType):
        return r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
    value = _DATE if isinstance(dtype, T.DateType) else _INTEGER
    return f'(?:{value}|"{value}")?+'


def _unquoted(raw: Column) -> Column:
    """A field's text: without its quotes and its doubled ones made single; an
    unquoted empty field is NULL."""
    inner = F.substring(raw, F.lit(2), F.char_length(raw) - 2)
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(raw != F.lit(""), raw)


def parse_lines(df: DataFrame, table: str = "lineorder", line_col: str = "line") -> DataFrame:
    """Parse raw CSV lines of a star table held in ``line_col``.

    Adds ``well_formed`` and the table's typed columns (NULL on a malformed
    line). A good line, after one final carriage return is dropped, splits on
    commas outside double quotes into the table's fields plus an empty
    filler; numbers are base 10 and fit their column, dates are real
    ``yyyy-MM-dd`` days, an unquoted empty field is NULL and quoted "" is an
    empty string.

    Everything is built-in expressions. One pattern judges the form of a whole
    line, and only lines with quotes take the costly split, so that little is
    left to do per field and the generated code stays small enough for the JVM
    to compile.
    """
    columns = STAR_TABLES[table][0]
    keep = df.columns
    form = "^" + "".join(_field_pattern(dtype) + "," for _, dtype in columns) + r"\z"
    step = df.withColumn("_line", F.regexp_replace(F.col(line_col), r"\r\z", ""))
    step = step.select(*keep, F.when(F.col("_line").rlike(form), F.col("_line")).alias("_line"))
    step = step.select(*keep, F.when(F.col("_line").contains('"'), F.transform(F.split("_line", _SPLIT, -1), _unquoted))
                       .otherwise(F.split("_line", ",", -1)).alias("_texts"), F.col("_line").contains('"').alias("_quotes"))
    values, fits = [], F.col("_texts").isNotNull()
    for i, (_, dtype) in enumerate(columns):
        text = F.get("_texts", F.lit(i))
        if isinstance(dtype, T.StringType):
            values.append(F.when(F.col("_quotes") | (text != F.lit("")), text).alias(f"_val{i}"))
        else:
            values.append(text.try_cast(dtype.simpleString()).alias(f"_val{i}"))
            # Of the right form, yet no value: out of range, or no day of the calendar.
            fits = fits & (F.col(f"_val{i}").isNotNull() | (F.coalesce(text, F.lit("")) == F.lit("")))
    step = step.select(*keep, "_texts", *values)
    step = step.select(*keep, fits.alias("well_formed"), *[f"_val{i}" for i in range(len(columns))])
    return step.select(*keep, "well_formed", *[
        F.when(F.col("well_formed"), F.col(f"_val{i}")).alias(name) for i, (name, _) in enumerate(columns)])
