"""Spreadsheet ingestion on workbooks written by the test (made-up lines)."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest

from tests.conftest import data_root
from tillroll.plans import ingestion
from tillroll.sources.workbooks import WorkbookLayoutError, decode_workbook, read_workbooks, sync_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def xlsx(rows_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook {NS} xmlns:r="{REL}"><sheets>'
                    f'<sheet name="Lines" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" '
                    f'Type="{REL}/worksheet" Target="worksheets/lines.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml",
                    f"<sst {NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/lines.xml", f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


# Headers in a different order than the table, a numeric invoice number, a
# text invoice number in an inline string, a date as a serial number, a
# sparse row (no customer) and an empty row.
HEADERS = ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
           "UnitPrice", "CustomerID", "United Kingdom", "PARASOL", "EIRE"]
ROWS = (
    '<row r="1">' + "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8)) + "</row>"
    '<row r="2"><c r="A2" t="s"><v>8</v></c><c r="B2"><v>536365</v></c><c r="C2"><v>15056</v></c>'
    '<c r="D2" t="s"><v>9</v></c><c r="E2"><v>6</v></c><c r="F2"><v>40546.333333333336</v></c>'
    '<c r="G2"><v>2.55</v></c><c r="H2"><v>12353</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>10</v></c><c r="B3" t="inlineStr"><is><t>C536366</t></is></c>'
    '<c r="C3" t="str"><v>POST</v></c><c r="E3"><v>-1</v></c><c r="F3"><v>40546.5</v></c>'
    '<c r="G3"><v>18</v></c></row>'
    '<row r="4"></row>'
)


def test_decode_workbook_types_and_layout():
    loaded = dt.datetime(2021, 3, 2, 6, 0)
    frame = decode_workbook(xlsx(ROWS, HEADERS), loaded)
    assert list(frame.columns) == ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                                   "unit_price", "customer_id", "country", "loaded_at"]
    first, second = frame.to_dict("records")
    assert first["invoice_no"] == "536365" and first["stock_code"] == "15056"
    assert first["description"] == "PARASOL" and first["quantity"] == 6
    assert first["invoice_date"] == dt.datetime(2011, 1, 3, 8, 0)
    assert first["unit_price"] == Decimal("2.550") and first["customer_id"] == 12353
    assert second["invoice_no"] == "C536366" and second["stock_code"] == "POST"
    assert second["description"] is None and second["quantity"] == -1
    assert second["customer_id"] is None or str(second["customer_id"]) == "<NA>"
    assert second["country"] == "EIRE" and second["loaded_at"] == loaded


def test_missing_header_is_rejected():
    rows = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    with pytest.raises(WorkbookLayoutError):
        decode_workbook(xlsx(rows, ["InvoiceNo"]), dt.datetime(2021, 1, 1))


def test_read_workbooks_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(xlsx(ROWS, HEADERS))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    with open(os.path.join(folder, "~$a.xlsx"), "wb") as fh:
        fh.write(b"owner")
    lines = read_workbooks(spark, folder)
    assert lines.count() == 4
    assert {r["invoice_no"] for r in lines.collect()} == {"536365", "C536366"}
    assert dict(lines.dtypes)["unit_price"] == "decimal(12,3)"


FILES = "name string, modified_at timestamp_ntz, size_bytes long, content binary"
HEADER_ROW = ROWS[:ROWS.index('<row r="2">')]


def listed(spark, *files):
    return spark.createDataFrame([(n, dt.datetime(2022, 1, day), len(c), c) for n, day, c in files], FILES)


def test_only_new_and_changed_files_are_loaded(spark, tmp_path):
    book, empty = xlsx(ROWS, HEADERS), xlsx(HEADER_ROW, HEADERS)
    start = [("a", 2, book), ("b", 1, book), ("~$a", 1, b"owner"), ("c", 3, empty), ("d", 3, xlsx(HEADER_ROW, ["x"] * 8))]
    manifest, lines = sync_workbooks(listed(spark, *start), str(tmp_path))
    got = {r["name"]: (r["loaded"], r["n_lines"], r["same_as"]) for r in manifest.collect()}
    assert got == {"a": (True, 2, "b"), "b": (True, 2, None), "~$a": (False, None, None), "c": (True, 0, None),
                   "d": (False, None, None)}
    assert lines.count() == 4

    def loads():
        return sorted(p.name for p in (tmp_path / "loads").glob("load=*"))

    once = loads()
    again, lines = sync_workbooks(listed(spark, *start), str(tmp_path))
    assert loads() == once and again.count() == 5 and lines.count() == 4
    # The lines of the changed file are replaced, those of the file that is gone are dropped.
    manifest, lines = sync_workbooks(listed(spark, ("a", 5, empty), ("c", 3, empty), ("e", 6, book)), str(tmp_path))
    assert {r["name"]: (r["n_lines"], r["same_as"]) for r in manifest.collect()} == {
        "a": (0, "c"), "c": (0, None), "e": (2, None)}
    assert {r.loaded_at.day for r in lines.collect()} == {6} and lines.count() == 2


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delivered_workbooks_load(spark, folder):
    data = os.path.join(data_root(), folder)
    manifest = ingestion.workbook_manifest(spark, data).collect()
    lines = ingestion.ingest_workbooks(spark, data)
    assert sum(r["n_lines"] or 0 for r in manifest) == lines.count() > 1000
    assert all(r["loaded"] != r["name"].startswith("~$") for r in manifest)
    assert lines.where("invoice_date is null or invoice_no is null or country is null").count() == 0
