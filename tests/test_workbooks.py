"""The workbook reader round-trips a small workbook built by the test."""

from __future__ import annotations

import os
import tempfile
import zipfile

from retentia.schema import REQUIRED_COLUMNS
from retentia.sources.workbooks import first_sheet_rows, read_workbooks


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, rows: list[list[str]]) -> None:
    """A minimal workbook: strings shared, numbers as values, one inline string."""
    shared: list[str] = []
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{_col(c)}{r}"
            if value == "":
                continue
            if value.replace(".", "", 1).lstrip("-").isdigit():
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif value in ("True", "False"):
                cells.append(f'<c r="{ref}" t="b"><v>{1 if value == "True" else 0}</v></c>')
            elif value.startswith("inline:"):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value[7:]}</t></is></c>')
            else:
                shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="Customers" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   + "".join(sheet_rows) + "</sheetData></worksheet>")


def test_workbook_rows_bind_by_header(spark):
    # Made-up customer rows for the test, with a gap cell and an inline string.
    header = list(reversed(REQUIRED_COLUMNS))
    values = {c: "1" for c in REQUIRED_COLUMNS}
    values.update(customer_id="CUST-000000042", gender="Female", region="inline:Europe", discount_used="True",
                  monthly_revenue="99.5", payment_method="ACH", satisfaction_score="")
    folder = tempfile.mkdtemp(prefix="retentia-xlsx-")
    path = os.path.join(folder, "book.xlsx")
    write_xlsx(path, [header, [values[c] for c in header]])
    with open(path, "rb") as fh:
        raw = first_sheet_rows(fh.read())
    assert raw[0] == header
    rows = read_workbooks(spark, folder).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["upload_id"] == "book.xlsx" and row["line_no"] == 1
    assert row["customer_id"] == "CUST-000000042" and row["region"] == "Europe"
    assert row["discount_used"] is True and row["monthly_revenue"] == 99.5
    assert row["satisfaction_score"] is None and row["age"] == 1 and row["churn"] is None
