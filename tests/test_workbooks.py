"""Scanning a folder of .xlsx statements: cell kinds, skipped preamble, unreadable files."""

from __future__ import annotations

import io
import os
import zipfile

from ledgerflow.sources.tables import read_path
from ledgerflow.sources.workbooks import decode_workbooks, read_workbook_rows, scan_statement_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS_NS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _workbook(sheet_rows: str, shared: list[str], sheet_target: str = "worksheets/sheet1.xml") -> bytes:
    """A workbook whose first sheet holds ``sheet_rows`` (raw <row> XML); all text is made up."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships {RELS_NS}><Relationship Id="rId7" Type="worksheet" Target="{sheet_target}"/>'
            "</Relationships>",
        )
        items = "".join(f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return buffer.getvalue()


HEADER = '<row r="20">' + "".join(f'<c r="{c}20" t="inlineStr"><is><t>h</t></is></c>' for c in "ABCDEF") + "</row>"


def test_cell_kinds_and_rows():
    rows = (
        '<row r="2"><c r="A2" t="inlineStr"><is><t>Statement of account</t></is></c></row>'
        + HEADER
        + '<row r="21"><c r="A21"><v>45356</v></c><c r="C21" t="s"><v>0</v></c>'
        '<c r="E21"><v>250.75</v></c><c r="G21" t="s"><v>1</v></c></row>'
        '<row r="23"><c r="A23" t="inlineStr"><is><t> 5 Mar 2024 </t></is></c>'
        '<c r="B23"><v>45356.5</v></c><c r="D23" t="b"><v>1</v></c><c r="F23" t="str"><v>_x0009_7</v></c></row>'
        '<row r="24"></row>'
    )
    got = read_workbook_rows(_workbook(rows, ["UPI/DR/1/SHOP/x", "ignored"]))
    assert got == [
        (21, ["2024-03-05", None, "UPI/DR/1/SHOP/x", None, "250.75", None]),
        (23, [" 5 Mar 2024 ", "2024-03-05 12:00:00", None, "TRUE", None, "\t7"]),
    ]


def test_folder_scan_with_bad_files(spark, scratch):
    good = _workbook(HEADER + '<row r="21"><c r="C21" t="inlineStr"><is><t>x</t></is></c></row>', [])
    narrow = _workbook('<row r="21"><c r="A21"><v>1</v></c><c r="E21"><v>2</v></c></row>', [])
    for user, name, data in [
        ("u1", "Statement_1.xlsx", good),
        ("u1", "Statement_2.xlsx", b"not a zip file"),
        ("u 2", "Statement 3.xlsx", narrow),
        ("u1", "notes.txt", b"skipped"),
    ]:
        folder = os.path.join(scratch, "username=" + user.replace(" ", "%20"))
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
    rows = scan_statement_workbooks(spark, scratch).collect()
    by_file = {(r.username, r.source_file): r for r in rows}
    assert len(rows) == 3
    assert by_file[("u1", "Statement_1.xlsx")].c3 == "x"
    assert by_file[("u1", "Statement_1.xlsx")].error is None
    assert by_file[("u1", "Statement_2.xlsx")].row_no is None
    assert "unreadable" in by_file[("u1", "Statement_2.xlsx")].error
    assert "fewer than 6" in by_file[("u 2", "Statement 3.xlsx")].error


def _statement_workbook(rows: list[tuple[int, list[str | None]]]) -> bytes:
    """A statement workbook with inline-string cells; the rows are made up for the test."""
    body = HEADER
    for row_no, cells in rows:
        body += f'<row r="{row_no}">' + "".join(
            f'<c r="{chr(65 + i)}{row_no}" t="inlineStr"><is><t>{v}</t></is></c>'
            for i, v in enumerate(cells)
            if v is not None
        ) + "</row>"
    return _workbook(body, [])


def _upload(folder: str, user: str, name: str, data: bytes) -> None:
    target = os.path.join(folder, "username=" + user)
    os.makedirs(target, exist_ok=True)
    with open(os.path.join(target, name), "wb") as handle:
        handle.write(data)


FIRST = [
    (21, ["2024-03-05", None, "UPI/DR/11/SHOP/x", None, "120.50", None]),
    (22, ["2024-03-06", None, "cash deposit", None, None, "900"]),
    (23, ["Closing balance", None, None, None, None, None]),
]
SECOND = [(21, ["2024-04-01", None, "UPI/DR/11/SHOP/x", None, "120.50", None]), (22, ["2024-04-02", None, "UPI/DR/12/CAFE/x", None, "80", None])]


def test_workbook_import_into_the_ledger(spark, scratch):
    from builders import rules
    from ledgerflow.plans.statements import run_workbook_import

    inbox = f"{scratch}/inbox"
    _upload(inbox, "u1", "Statement_1_202403.xlsx", _statement_workbook(FIRST))
    _upload(inbox, "u1", "Statement_1_202404.xlsx", _statement_workbook(SECOND))
    _upload(inbox, "u1", "broken.xlsx", b"PK not really")
    ledger, errors = f"{scratch}/ledger", f"{scratch}/errors"
    added = run_workbook_import(spark, inbox, rules(spark, [("SHOP", "Groceries")]), ledger, 7, errors)
    assert added == 3
    rows = {(r.source_file, r.row_no): (r.txn_id, r.category, r.debit, r.credit) for r in read_path(spark, ledger, "ledger").collect()}
    assert rows[("Statement_1_202403.xlsx", 21)] == ("11", "Groceries", 120, None)
    assert rows[("Statement_1_202404.xlsx", 22)][0:2] == ("12", "Uncategorized")
    assert rows[("Statement_1_202403.xlsx", 22)][0].startswith("gen:")
    assert [r.source_file for r in spark.read.parquet(errors).collect()] == ["broken.xlsx"]
    assert run_workbook_import(spark, inbox, rules(spark, []), ledger, 8) == 0


def test_workbook_stream_matches_batch_import(spark, scratch):
    from builders import ledger_rows, rules
    from ledgerflow.operators.statements import import_statements
    from ledgerflow.sources.workbooks import statement_lines_from_cells
    from ledgerflow.streaming import imports

    inbox = f"{scratch}/inbox"
    _upload(inbox, "u1", "Statement_1_202403.xlsx", _statement_workbook(FIRST))
    base = ledger_rows(spark, [{"txn_id": "12"}])
    stream = imports.read_workbook_stream(spark, inbox, max_files_per_trigger=1)
    query = imports.start_statement_import(stream, rules(spark, []), base, f"{scratch}/added", f"{scratch}/ck")
    query.awaitTermination()
    _upload(inbox, "u1", "Statement_1_202404.xlsx", _statement_workbook(SECOND))
    imports.start_statement_import(
        imports.read_workbook_stream(spark, inbox), rules(spark, []), base, f"{scratch}/added", f"{scratch}/ck"
    ).awaitTermination()
    got = sorted((r.source_file, r.row_no, r.txn_id) for r in imports.added_rows(spark, f"{scratch}/added").collect())
    lines = statement_lines_from_cells(scan_statement_workbooks(spark, inbox))
    expected = sorted((r.source_file, r.row_no, r.txn_id) for r in import_statements(lines, rules(spark, []), base, 1).collect())
    assert got == expected and len(got) == 2


def test_uploads_from_a_table(spark):
    good, cut = _statement_workbook(FIRST), _statement_workbook(SECOND)[:200]
    uploads = [("u1", "a.xlsx", good), ("u1", "a.xlsx", good), ("u2", "a.xlsx", good), ("u1", "b.xlsx", cut), ("u1", "c.xlsx", b"")]
    table = spark.createDataFrame([(u, f, bytearray(c)) for u, f, c in uploads], "username string, source_file string, content binary")
    rows = decode_workbooks(table).collect()
    cells = {(r.username, r.source_file, r.row_no, r.c1) for r in rows if not r.error}
    assert cells == {(u, "a.xlsx", n, c[0]) for u in ("u1", "u2") for n, c in FIRST}
    assert sorted((r.source_file, r.row_no) for r in rows if r.error) == [("b.xlsx", None), ("c.xlsx", None)]
    assert len(rows) == len(cells) + 2
    assert decode_workbooks(table.where("false")).count() == 0
