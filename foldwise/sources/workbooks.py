"""Ingesting uploaded measurement workbooks (.xlsx) into one table, one row per sheet row.

A workbook is a zip of XML parts. The only Python step unzips each upload inside its task and
hands back the first sheet's XML and the shared-string table as text; Spark parses them with
``from_xml``, explodes rows and cells, resolves shared strings by join, maps header names to
columns and pivots cells into typed rows. Uploads are processed in parallel, one per row.
Byte-identical uploads count once (lowest upload_id); unreadable ones are quarantined.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.exprs import strip_unicode
from foldwise.schema import SHAPE_COLUMNS, TARGET, UPLOAD_SCHEMA

EXPECTED = SHAPE_COLUMNS + [TARGET]
OUTPUT_COLUMNS = ["upload_id", "row_number"] + EXPECTED

SHEET_SCHEMA = ("sheetData struct<row: array<struct<_r: string, c: array<struct<_r: string, _t: string, v: string, "
                "`is`: struct<t: string, r: array<struct<t: string>>>>>>>>")
STRINGS_SCHEMA = "si array<struct<t: string, r: array<struct<t: string>>>>"
# Cell text is kept exactly as stored, surrounding spaces included.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}

_SHEET = re.compile(rb"<sheet\b[^>]*?\br:id=\"([^\"]+)\"")
_REL = re.compile(rb"<Relationship\b[^>]*?\bId=\"([^\"]+)\"[^>]*?\bTarget=\"([^\"]+)\"|"
                  rb"<Relationship\b[^>]*?\bTarget=\"([^\"]+)\"[^>]*?\bId=\"([^\"]+)\"")

#: Text of a number as a sheet stores it. Casts would also take words such as NaN and suffixes such as 1d.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def load_uploads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UPLOAD_SCHEMA).parquet(path)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    """Part name of the workbook's first sheet, following the workbook relationships."""
    names = set(z.namelist())
    try:
        first = _SHEET.search(z.read("xl/workbook.xml")).group(1)
        for m in _REL.finditer(z.read("xl/_rels/workbook.xml.rels")):
            rid, target = (m.group(1), m.group(2)) if m.group(1) else (m.group(4), m.group(3))
            if rid == first:
                t = target.decode()
                part = t.lstrip("/") if t.startswith("/") else f"xl/{t}"
                if part in names:
                    return part
    except (KeyError, AttributeError):
        pass
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    raise ValueError("workbook has no sheet")


SHEET_PARTS = pa.schema([("upload_id", pa.int64()), ("sheet_xml", pa.string()), ("strings_xml", pa.string()), ("error", pa.string())])


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hands back each upload on its own: sheets are many times larger than their files, so a task holds only one's text."""
    for batch in batches:
        for uid, content in zip(batch.column("upload_id"), batch.column("content")):
            sheet, strings, error = None, None, None
            try:
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as z:
                    sheet = z.read(_first_sheet_path(z)).decode("utf-8")
                    if "xl/sharedStrings.xml" in z.namelist():
                        strings = z.read("xl/sharedStrings.xml").decode("utf-8")
            except Exception as err:  # not a readable workbook: quarantined with the reason
                sheet, error = None, f"{type(err).__name__}: {err}"
            yield pa.RecordBatch.from_pylist([{"upload_id": uid.as_py(), "sheet_xml": sheet, "strings_xml": strings, "error": error}], SHEET_PARTS)


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose bytes were not uploaded before under a lower upload_id."""
    hashed = uploads.withColumn("content_hash", F.sha2(F.col("content"), 256))
    keep = hashed.groupBy("content_hash").agg(F.min("upload_id").alias("upload_id")).select("upload_id")
    return hashed.join(keep, "upload_id", "left_semi")


def unzip_sheets(uploads: DataFrame) -> DataFrame:
    """(upload_id, sheet_xml, strings_xml, error): the first sheet of every upload, in parallel."""
    return uploads.select("upload_id", "content").mapInArrow(
        _unzip, "upload_id long, sheet_xml string, strings_xml string, error string")


def _column_index(ref) -> F.Column:
    letters = F.regexp_extract(ref, r"^([A-Za-z]+)", 1)
    return F.aggregate(F.split(F.upper(letters), ""), F.lit(0),
                       lambda acc, ch: acc * 26 + F.ascii(ch) - 64)


def _rich_text(struct_col) -> F.Column:
    runs = F.array_join(F.transform(struct_col["r"], lambda x: x["t"]), "")
    return F.coalesce(struct_col["t"], runs)


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Typed rows from parsed sheets: upload_id, row_number, 16 shape doubles and Class text."""
    ok = sheets.where(F.col("error").isNull())
    rows = ok.select("upload_id", F.posexplode(F.from_xml("sheet_xml", SHEET_SCHEMA, XML_OPTIONS)["sheetData"]["row"])
                     .alias("rpos", "row"))
    cells = rows.select(
        "upload_id", F.coalesce(F.col("row._r").cast("int"), F.col("rpos") + 1).alias("sheet_row"),
        F.posexplode("row.c").alias("cpos", "cell"))
    cells = cells.select(
        "upload_id", "sheet_row",
        F.when(F.col("cell._r").isNotNull(), _column_index(F.col("cell._r"))).otherwise(F.col("cpos") + 1)
        .alias("col"),
        F.col("cell._t").alias("t"), F.col("cell.v").alias("v"), _rich_text(F.col("cell.is")).alias("inline"))
    strings = ok.where(F.col("strings_xml").isNotNull()).select(
        "upload_id", F.posexplode(F.from_xml("strings_xml", STRINGS_SCHEMA, XML_OPTIONS)["si"]).alias("idx", "si")) \
        .select("upload_id", "idx", _rich_text(F.col("si")).alias("shared"))
    shared_ref = F.when(F.col("t") == "s", F.col("v").cast("int"))
    resolved = cells.withColumn("idx", shared_ref).join(strings, ["upload_id", "idx"], "left").select(
        "upload_id", "sheet_row", "col",
        F.when(F.col("t") == "s", F.col("shared")).when(F.col("t") == "inlineStr", F.col("inline"))
        .otherwise(F.col("v")).alias("text"))
    header = resolved.where(F.col("sheet_row") == 1).select(
        "upload_id", "col", strip_unicode(F.col("text")).alias("name")) \
        .where(F.col("name").isin(EXPECTED))
    body = resolved.where(F.col("sheet_row") > 1).join(header, ["upload_id", "col"])
    present = rows.select("upload_id", F.coalesce(F.col("row._r").cast("int"), F.col("rpos") + 1).alias("sheet_row")) \
        .where(F.col("sheet_row") > 1)
    values = body.groupBy("upload_id", "sheet_row").agg(
        *[F.max(F.when(F.col("name") == c, F.col("text"))).alias(c) for c in EXPECTED])
    typed = present.join(values, ["upload_id", "sheet_row"], "left").select(
        "upload_id", (F.col("sheet_row") - 1).cast("int").alias("row_number"),
        *[F.when(F.trim(c).rlike(NUMBER), F.trim(c).try_cast("double")).alias(c) for c in SHAPE_COLUMNS],
        F.when(F.col(TARGET) == "", F.lit(None)).otherwise(F.col(TARGET)).alias(TARGET))
    return typed.select(*OUTPUT_COLUMNS)


def read_workbooks(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): ingested sheet rows, and unreadable uploads with the reason."""
    sheets = unzip_sheets(distinct_uploads(uploads))
    quarantine = sheets.where(F.col("error").isNotNull()).select("upload_id", "error")
    return parse_sheets(sheets), quarantine
