"""Workbooks read into the columns of the CSV exports."""

from __future__ import annotations

import io
import zipfile
from cashlake.sources.workbooks import read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(without: str = "") -> bytes:
    """A made-up workbook whose first sheet is the second part, with a skipped row and cell. Its parts
    lack the text ``without``."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="L" r:id="b"/><sheet name="R" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>Valor</t></si><si><r><t>Da</t></r><r><t>ta</t></r></si><si><t>001547</t></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'''<worksheet {MAIN}><sheetData>
            <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Número Documento</t></is></c></row>
            <row r="2"><c r="A2"><v>-1234.5</v></c><c r="B2"><v>45474.75</v></c><c r="C2" t="s"><v>2</v></c></row>
            <row r="4"><c r="B4"><v>45475</v></c><c r="C4"><v>202570</v></c></row></sheetData></worksheet>'''}
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text.replace(without, "") if without else text)
    return file.getvalue()


def test_cells_are_written_as_in_csv_exports(spark):
    files = spark.createDataFrame([(1, workbook()), (2, b"broken"), (3, None), (4, workbook("<si><t>001547</t></si>"))], "object_id long, content binary")
    rows = read_workbooks(files).select("object_id", "linha", "data_texto", "valor_texto", "numero_documento", "conta").collect()
    assert sorted(map(tuple, rows), key=lambda r: (r[0], r[1] or 0)) == [
        (1, 1, "01/07/2024 18:00:00", "-1.234,50", "001547", None), (1, 2, "02/07/2024", None, "202570", None),
        (2, None, None, None, None, None), (3, None, None, None, None, None), (4, None, None, None, None, None)]
