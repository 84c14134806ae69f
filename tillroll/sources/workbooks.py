"""Distributed ingestion of spreadsheet exports (``.xlsx``) of invoice lines.

Files come from a folder (Spark's ``binaryFile`` source) or from a table that
holds their bytes. Each is decoded inside a task, as a workbook is a zip of XML
parts and cannot be split; parallelism is across files. Only the first sheet is
read; its first row holds the headers, which are matched by name, so column
order does not matter. Values are converted to the declared types of the lines
table: numeric cells in text columns become their integer text, date cells are
spreadsheet serial days, and ``loaded_at`` is the file's modification time.
Files that are no workbooks of this layout are reported, not loaded.

``sync_workbooks`` keeps the lines of a changing set of files: a manifest says
which load holds each file's lines, so a rerun decodes new and changed files only.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import store
from tillroll.sources.schemas import INVOICE_LINES, WORKBOOK_HEADERS

# Decoding runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
EXCEL_EPOCH = dt.datetime(1899, 12, 30)

TEXT_COLUMNS = {"invoice_no", "stock_code", "description", "country"}


class WorkbookLayoutError(ValueError):
    """A workbook's first sheet lacks an expected header."""


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    for si in root.iter(f"{MAIN_NS}si"):
        out.append("".join(t.text or "" for t in si.iter(f"{MAIN_NS}t")))
    return out


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = next(book.iter(f"{MAIN_NS}sheet"))
    rel_id = sheet.get(f"{REL_NS}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise WorkbookLayoutError("first sheet not found")


def sheet_rows(content: bytes) -> Iterator[dict[int, object]]:
    """Rows of the first sheet as {column index: raw value}; numbers stay floats."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        with zf.open(_first_sheet_path(zf)) as sheet:
            for _, elem in ElementTree.iterparse(sheet, events=("end",)):
                if elem.tag != f"{MAIN_NS}row":
                    continue
                row: dict[int, object] = {}
                for cell in elem.iter(f"{MAIN_NS}c"):
                    kind = cell.get("t", "n")
                    value_el = cell.find(f"{MAIN_NS}v")
                    if kind == "inlineStr":
                        value = "".join(t.text or "" for t in cell.iter(f"{MAIN_NS}t"))
                    elif value_el is None or value_el.text is None:
                        continue
                    elif kind == "s":
                        value = strings[int(value_el.text)]
                    elif kind in ("str", "e"):
                        value = value_el.text
                    elif kind == "b":
                        value = value_el.text == "1"
                    else:
                        value = float(value_el.text)
                    row[_column_index(cell.get("r"))] = value
                elem.clear()
                yield row


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _as_int(v):
    if v is None or v == "":
        return None
    return int(float(v))


def _as_time(v):
    if v is None or v == "":
        return None
    if isinstance(v, float):
        stamp = EXCEL_EPOCH + dt.timedelta(days=v)
        return stamp.replace(microsecond=0) + dt.timedelta(seconds=round(stamp.microsecond / 1e6))
    return dt.datetime.fromisoformat(str(v))


def _as_money(v):
    if v is None or v == "":
        return None
    return Decimal(repr(v) if isinstance(v, float) else str(v)).quantize(Decimal("0.001"))


CONVERT = {
    "invoice_no": _as_text, "stock_code": _as_text, "description": _as_text,
    "country": _as_text, "quantity": _as_int, "customer_id": _as_int,
    "invoice_date": _as_time, "unit_price": _as_money,
}


def decode_workbook(content: bytes, loaded_at: dt.datetime) -> pd.DataFrame:
    """Lines of one workbook as a pandas frame with the lines table's columns."""
    rows = sheet_rows(content)
    header = next(rows, {})
    names = {str(v).strip(): i for i, v in header.items()}
    missing = [h for h in WORKBOOK_HEADERS if h not in names]
    if missing:
        raise WorkbookLayoutError(f"missing headers: {', '.join(missing)}")
    positions = {col: names[h] for h, col in WORKBOOK_HEADERS.items()}
    records = {col: [] for col in positions}
    for row in rows:
        if not row:
            continue
        for col, pos in positions.items():
            records[col].append(CONVERT[col](row.get(pos)))
    frame = pd.DataFrame(records)
    frame["loaded_at"] = pd.Series(loaded_at, frame.index, "datetime64[us]")
    frame["invoice_date"] = frame["invoice_date"].astype("datetime64[us]")
    frame["quantity"] = frame["quantity"].astype("Int32")
    frame["customer_id"] = frame["customer_id"].astype("Int64")
    return frame[[f.name for f in INVOICE_LINES.fields]]


# One row per file, with its number of lines or its problem, then one per line.
DECODED = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("problem", T.StringType()),
    T.StructField("n_lines", T.LongType()), *INVOICE_LINES.fields,
])


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in DECODED.fields]
    for files in batches:
        for name, modified, content in zip(files["name"], files["modified_at"], files["content"], strict=True):
            problem, lines = None, None
            try:
                lines = decode_workbook(bytes(content), pd.Timestamp(modified).to_pydatetime())
            except (zipfile.BadZipFile, ElementTree.ParseError, WorkbookLayoutError, KeyError) as error:
                problem = f"{type(error).__name__}: {error}"
            count = None if lines is None else len(lines)
            yield pd.DataFrame([dict.fromkeys(columns) | {"name": name, "problem": problem, "n_lines": count}], dtype=object)
            if count:
                yield lines.assign(name=name, problem=None, n_lines=None)[columns]


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode files given as ``name``, ``modified_at`` and ``content``.

    Each file has one row with ``n_lines``, or a ``problem`` if it isn't a
    workbook with the expected headers, and one row per line, where both are null.
    """
    return files.select("name", "modified_at", "content").repartition("name").mapInPandas(_decode_files, DECODED)


def _lines(decoded: DataFrame) -> DataFrame:
    return decoded.where("problem is null and n_lines is null").select(*INVOICE_LINES.names)


def files_in(spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> DataFrame:
    """The files under ``folder`` as ``name``, ``modified_at``, ``size_bytes`` and ``content``."""
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return found.select(F.col("path").alias("name"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length").alias("size_bytes"), "content")


def read_workbooks(spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> DataFrame:
    """The typed invoice-lines table of every workbook under ``folder``; other files are left out."""
    return _lines(decode_workbooks(files_in(spark, folder, file_glob)))


def sync_workbooks(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bring the stored lines of ``files`` up to date; returns the manifest and the lines.

    ``files`` has ``name`` (unique), ``modified_at``, ``size_bytes`` and
    ``content``. Only files whose name, time or size is new are decoded. Lines
    of a changed file are replaced and those of a missing one dropped.

    The manifest has per file ``loaded``, ``n_lines``, its ``problem``, and
    ``same_as``: the earliest file with the same bytes, if that is another one.
    A load counts only once the manifest names it, so a stopped run does no harm.
    """
    spark = files.sparkSession
    identity = ["name", "modified_at", "size_bytes"]
    known = store.read_current(spark, f"{folder}/manifest")
    present = files.select(*identity)
    kept = None if known is None else known.join(present, identity, "left_semi")
    fresh = files if kept is None else files.join(kept.select(*identity), identity, "left_anti")
    if known is None or not fresh.select("name").isEmpty() or kept.count() < known.count():
        load = uuid.uuid4().hex
        decode_workbooks(fresh).write.parquet(f"{folder}/loads/load={load}")
        status = spark.read.schema(DECODED).parquet(f"{folder}/loads/load={load}").where(
            "problem is not null or n_lines is not null")
        added = fresh.select(*identity, F.sha2("content", 256).alias("digest")).join(
            status.select("name", "problem", "n_lines"), "name").withColumn("load", F.lit(load))
        store.commit_version(spark, f"{folder}/manifest", added if kept is None else kept.unionByName(added))
    manifest = store.read_current(spark, f"{folder}/manifest")
    first = F.first("name").over(Window.partitionBy("digest", "size_bytes").orderBy("modified_at", "name"))
    report = manifest.select(*identity, F.col("problem").isNull().alias("loaded"), "n_lines", "problem",
                             F.nullif(first, F.col("name")).alias("same_as"))
    stored = spark.read.schema(T.StructType([*DECODED.fields, T.StructField("load", T.StringType())])).parquet(
        f"{folder}/loads")
    return report, _lines(stored.join(manifest.select("name", "load"), ["name", "load"], "left_semi"))
