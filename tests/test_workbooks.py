"""Workbook ingest against workbooks built here (made-up measurements, written for the test)."""

import datetime
import io
import tracemalloc
import zipfile

import pyarrow as pa

from foldwise.schema import SHAPE_COLUMNS, UPLOAD_SCHEMA
from foldwise.sources.workbooks import _unzip, read_workbooks

HEADER = SHAPE_COLUMNS + ["Class"]


def _col(i):
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _xlsx(rows, shared=False, second_sheet=False, pad_header=False):
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            if shared:
                strings.append(v)
                return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = []
    for r, values in enumerate(rows, start=1):
        cells = "".join(cell(f"{_col(c)}{r}", v) for c, v in enumerate(values, start=1))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(body) + "</sheetData></worksheet>")
    sheets = '<sheet name="Measurements" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/>')
    if second_sheet:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId2"/>'
        rels += ('<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
                 'worksheet" Target="worksheets/sheet2.xml"/>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   + sheets + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships">' + rels + "</Relationships>")
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", '<worksheet><sheetData><row r="1"><c r="A1" t="inlineStr">'
                       '<is><t>note</t></is></c></row></sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", "<sst>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_round_trip(spark):
    header = [h + " " if (pad and i == 2) else h for pad in [True] for i, h in enumerate(HEADER)]
    row1 = [float(i + 1) for i in range(16)] + ["MERLOW"]
    row2 = [None, "n/a"] + [2.5] * 14 + [" okari"]
    row3 = [3.0] * 16 + [None]
    good = _xlsx([header, row1, row2, row3], shared=True, second_sheet=True)
    other = _xlsx([HEADER, row1], shared=False)
    t = datetime.datetime(2025, 10, 1)
    uploads = spark.createDataFrame([
        (10, "a.xlsx", t, "lab-01", len(good), good),
        (11, "b.xlsx", t, "lab-02", len(other), other),
        (12, "a.xlsx", t, "lab-03", len(good), good),          # the same bytes again
        (13, "cut.xlsx", t, "lab-04", 100, good[:100]),        # cut short: not a workbook
    ], UPLOAD_SCHEMA)
    rows, quarantine = read_workbooks(uploads)
    got = {(r.upload_id, r.row_number): r for r in rows.collect()}
    assert set(got) == {(10, 1), (10, 2), (10, 3), (11, 1)}
    assert [getattr(got[(10, 1)], c) for c in SHAPE_COLUMNS] == [float(i + 1) for i in range(16)]
    assert got[(10, 1)].Class == "MERLOW" and got[(11, 1)].Class == "MERLOW"
    assert got[(10, 2)].Area is None and got[(10, 2)].Perimeter is None and got[(10, 2)].Solidity == 2.5
    assert got[(10, 2)].Class == " okari"
    assert got[(10, 3)].Class is None
    assert [r.upload_id for r in quarantine.collect()] == [13]


def _parse_first_sheet(content):
    """Independent reading of a workbook's first sheet with the standard library."""
    import re as _re
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter("{%s}t" % ns["m"])) for si in sst]
    rows = {}
    for row in root.iter("{%s}row" % ns["m"]):
        cells = {}
        for c in row:
            ref = c.get("r")
            col = 0
            for ch in _re.match(r"[A-Z]+", ref).group(0):
                col = col * 26 + ord(ch) - 64
            t = c.get("t")
            if t == "inlineStr":
                text = "".join(x.text or "" for x in c.iter("{%s}t" % ns["m"]))
            else:
                v = c.find("m:v", ns)
                text = None if v is None else v.text
                if t == "s" and text is not None:
                    text = shared[int(text)]
            cells[col] = text
        rows[int(row.get("r"))] = cells
    header = {col: (name or "").strip() for col, name in rows.get(1, {}).items()}
    out = {}
    for r, cells in rows.items():
        if r == 1:
            continue
        rec = {}
        for col, name in header.items():
            if name in HEADER:
                rec[name] = cells.get(col)
        out[r - 1] = rec
    return out


def test_matches_independent_reading(spark, data_root):
    import os

    import pyarrow.parquet as pq

    from foldwise.sources.workbooks import load_uploads

    path = os.path.join(data_root, "sf0.01", "sheet_uploads.parquet")
    rows, quarantine = read_workbooks(load_uploads(spark, path))
    got = {(r.upload_id, r.row_number): r for r in rows.collect()}
    table = pq.read_table(path).to_pandas().sort_values("upload_id")
    seen, expected = set(), {}
    for uid, content in zip(table.upload_id, table.content):
        if content in seen:
            continue
        seen.add(content)
        try:
            parsed = _parse_first_sheet(content)
        except Exception:  # not a workbook: must be quarantined
            assert int(uid) in {r.upload_id for r in quarantine.collect()}
            continue
        for rn, rec in parsed.items():
            expected[(int(uid), rn)] = rec
    assert set(got) == set(expected)
    for key, rec in expected.items():
        row = got[key]
        for c in SHAPE_COLUMNS:
            text = rec.get(c)
            try:
                want = float(text) if text is not None and text.strip() != "" else None
            except ValueError:
                want = None
            assert getattr(row, c) == want
        assert row.Class == (rec.get("Class") or None)


def test_unzipping_holds_one_sheet_whatever_the_number_of_uploads():
    content = _xlsx([HEADER] + [[1.5] * 16 + ["SEKER"]] * 5000)
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        size = z.getinfo("xl/worksheets/sheet1.xml").file_size
    uploads = pa.RecordBatch.from_pydict({"upload_id": list(range(20)), "content": [content] * 20})
    tracemalloc.start()
    try:
        found = [(out.column("upload_id")[0].as_py(), out.num_rows) for out in _unzip(iter([uploads]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [(i, 1) for i in range(20)]
    assert peak < 6 * size
