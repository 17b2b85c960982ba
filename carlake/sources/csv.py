"""Dealer CSV exports: reading, landing with quarantine, and validation.

Dealers deliver comma-separated files with a header line.  Fields holding
commas, quotes, line breaks or edge blanks are enclosed in double quotes,
with quotes inside doubled; quoted fields may span lines; an empty field
means null; lines end with LF or CRLF.

Three reader dialects exist:

* :func:`read_csv_quoted` - the dialect above (doubled-quote escape,
  multi-line records); the one to use;
* :func:`read_csv_backslash` - backslash as the escape character, as older
  cleaning jobs read the files; a record holding doubled quotes is then
  split in the wrong places;
* :func:`read_csv_plain` - one physical line per record, as quick previews
  read the files.

Every reader takes all columns as text and binds them by header name, also
where files order their columns differently: Spark binds by position, so the
headers are read first, and if they differ, each record's values are put in
place by the header of its own file.

A multi-line CSV file cannot be split, so each file is read by one task;
many files give the parallelism.  :func:`land_csv_files` converts them once
to Parquet so that later jobs read a splittable columnar table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.operators.joins import broadcast_if_small

CORRUPT_COLUMN = "_corrupt_record"

_QUOTED = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
           "multiLine": "true", "recursiveFileLookup": "true"}
_BACKSLASH = dict(_QUOTED, escape="\\")
_PLAIN = {"header": "true", "sep": ",", "recursiveFileLookup": "true"}


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``names``, the column names in the first line, of every file under ``path``.

    One pass over the files as plain lines; only the first line of each is kept.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("line"))
    return first.select("file", F.split(F.regexp_replace("line", '^\ufeff|"|\r$', ""), ",").alias("names"))


def _text_schema(columns: list[str], corrupt: bool = False) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns]
    if corrupt:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType()))
    return T.StructType(fields)


def bind_by_header(records: DataFrame, headers: DataFrame, values: list[str], columns: list[str]) -> DataFrame:
    """Put the values of each record under the names in its file's header.

    ``records`` has the columns ``values``, in the order of the file, and ``file``; its other columns stay.
    A name that a file lacks is null in its records.
    """
    others = [c for c in records.columns if c not in values]
    placed = headers.select("file", *[F.array_position("names", c).cast("int").alias(f"place_{i}") for i, c in enumerate(columns)])
    rows = records.select(*others, F.array(*values).alias("cells")).join(broadcast_if_small(placed, 16 * len(columns) + 256), "file")
    return rows.select(*[F.get("cells", F.col(f"place_{i}") - 1).alias(c) for i, c in enumerate(columns)], *others)


def _read(spark: SparkSession, path: str, options: dict, columns: list[str] | None,
          corrupt: bool = False) -> DataFrame:
    """Records with the wanted ``columns`` (by default all that occur) and ``file``, their file's address."""
    headers = file_headers(spark, path)
    kinds = [r["names"] for r in headers.groupBy("names").agg(F.min("file").alias("file")).orderBy("file").collect()]
    columns = columns or list(dict.fromkeys(name for names in kinds for name in names))
    same = len(kinds) == 1 and set(columns) <= set(kinds[0])
    values = kinds[0] if same else [f"value_{i}" for i in range(max(map(len, kinds), default=len(columns)))]
    reader = spark.read.options(**options).option("mode", "PERMISSIVE").schema(_text_schema(values, corrupt))
    if corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    records = reader.csv(path).withColumn("file", F.col("_metadata.file_path"))
    if not same:
        return bind_by_header(records, headers, values, columns)
    return records.select(*columns, *([CORRUPT_COLUMN] if corrupt else []), "file")


def read_csv_quoted(spark: SparkSession, path: str, columns: list[str] | None = None,
                    infer: bool = False) -> DataFrame:
    """Doubled-quote, multi-line dialect; every record kept, all columns text.

    A record with too few fields gets nulls for the missing trailing columns;
    fields beyond the header are ignored.  ``infer`` instead lets Spark infer
    column types (a full extra pass over the files).
    """
    if infer:
        return spark.read.options(**_QUOTED).option("inferSchema", "true").csv(path)
    return _read(spark, path, _QUOTED, columns).drop("file")


def read_csv_backslash(spark: SparkSession, path: str, columns: list[str] | None = None,
                       infer: bool = False) -> DataFrame:
    """Backslash-escape, multi-line dialect; all columns text unless ``infer``."""
    if infer:
        return spark.read.options(**_BACKSLASH).option("inferSchema", "true").csv(path)
    return _read(spark, path, _BACKSLASH, columns).drop("file")


def read_csv_plain(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """One physical line per record, all columns text."""
    return _read(spark, path, _PLAIN, columns).drop("file")


def relative_path(uri, root: str):
    """``uri`` (a file URI column) as a plain path relative to the folder ``root``, else whole."""
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    uri = F.col(uri) if isinstance(uri, str) else uri
    # Spark encodes blanks, percent signs and the like; a plus sign stands for itself.
    uri = F.coalesce(F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), uri)
    pos = F.locate(root_path, uri)
    start = pos + F.lit(len(root_path))
    return F.when(pos > 0, uri.substr(start, F.lit(1 << 30))).otherwise(uri)


def read_csv_checked(spark: SparkSession, path: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Quoted dialect with ``_corrupt_record`` (the raw record text when its
    field count differs from the header's) and ``source_file``, the file's
    path relative to ``path``."""
    return (_read(spark, path, _QUOTED, columns, corrupt=True)
            .withColumn("source_file", relative_path("file", path)).drop("file"))


def split_landed(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`read_csv_checked` rows into landed rows and quarantined records.

    Landed rows are the records whose field count equals the header's, with
    ``source_file``.  Quarantined rows hold ``source_file`` and the raw
    ``record`` text.
    """
    data_columns = [c for c in checked.columns if c not in (CORRUPT_COLUMN, "source_file")]
    landed = (checked.where(F.col(CORRUPT_COLUMN).isNull())
              .select(*data_columns, "source_file"))
    quarantined = (checked.where(F.col(CORRUPT_COLUMN).isNotNull())
                   .select("source_file", F.col(CORRUPT_COLUMN).alias("record")))
    return landed, quarantined


def land_csv_files(spark: SparkSession, path: str, landed_path: str,
                   quarantine_path: str, columns: list[str] | None = None) -> None:
    """Land CSV files as a text-typed Parquet table; quarantine malformed records.

    Records with too few or too many fields go to ``quarantine_path`` with
    their file path instead of the landed table.  The files are parsed once:
    the parsed rows are staged as Parquet with the malformed-record column,
    and both outputs are selected from that stage.
    """
    from carlake.plans.workspace import new_run_dir, remove_run_dir

    stage = new_run_dir(spark, "csv-stage")
    read_csv_checked(spark, path, columns).write.mode("overwrite").parquet(stage)
    try:
        landed, quarantined = split_landed(spark.read.parquet(stage))
        landed.write.mode("overwrite").parquet(landed_path)
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    finally:
        remove_run_dir(spark, stage)


def record_stream(spark: SparkSession, path: str, width: int, options: dict | None = None) -> DataFrame:
    """Stream of the CSV records of new files, headers among them, as ``value_0`` to ``value_<width - 1>`` and ``file``."""
    schema = _text_schema([f"value_{i}" for i in range(width)], corrupt=True)
    return (spark.readStream.options(**_QUOTED | {"header": "false"} | (options or {})).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).schema(schema).csv(path)
            .withColumn("file", F.col("_metadata.file_path")))


def bind_batch(batch: DataFrame, columns: list[str]) -> DataFrame:
    """A batch of :func:`record_stream`, numbered by ``at``, without headers and with the values bound by them."""
    values = [c for c in batch.columns if c.startswith("value_")]
    headers = batch.groupBy("file").agg(F.min_by(F.array(*values), "at").alias("names"), F.min("at").alias("at"))
    records = batch.join(broadcast_if_small(headers.select("file", "at"), 256), ["file", "at"], "left_anti").drop("at")
    return bind_by_header(records, headers, values, columns)


# ------------------------------------------------------------------ validation

# One CSV record: quoted fields (doubled quotes inside, line breaks allowed) or
# runs of other characters, up to a line break outside quotes or the end.
# Possessive quantifiers keep the matcher linear and its stack flat on long fields.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)'
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def _field_count(record):
    return F.size(F.split(F.regexp_replace(record, QUOTED_FIELD_PATTERN, ""), ",", -1))


def csv_records(content) -> "F.Column":
    """Records of a whole CSV text, header first; a final line break adds none."""
    found = F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)
    n = F.size(found)
    return F.when((n > 0) & (F.element_at(found, -1) == ""), F.slice(found, 1, n - 1)) \
            .otherwise(found)


def validate_csv_contents(files: DataFrame) -> DataFrame:
    """Per file (``path``, ``content``): data records, malformed and repeated records.

    ``bad_records`` have a field count other than the header's;
    ``repeated_records`` repeat the text of an earlier record of the file.
    Each file is one row and is checked with array functions on that row,
    so no shuffle is needed.
    """
    recs = files.select("path", csv_records(F.col("content")).alias("recs"))
    data = F.slice(F.col("recs"), 2, F.greatest(F.size("recs") - 1, F.lit(0)))
    header_fields = _field_count(F.col("recs")[0])
    return (recs.select("path", data.alias("data"), header_fields.alias("header_fields"))
            .select("path",
                    F.size("data").cast("long").alias("records"),
                    F.size(F.filter("data", lambda r: _field_count(r) != F.col("header_fields")))
                     .cast("long").alias("bad_records"),
                    (F.size("data") - F.size(F.array_distinct("data")))
                     .cast("long").alias("repeated_records")))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, content)`` rows, one per text file under ``path``."""
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
            .text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))
