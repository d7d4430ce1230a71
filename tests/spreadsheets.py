"""Helpers for building XLSX test files."""

import datetime
import io
import zipfile
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 and 2 are date formats. The others are numeric, even where the format code contains a d, y or m.
STYLES = f"""<styleSheet {MAIN_XMLNS}><numFmts>
    <numFmt numFmtId="164" formatCode="[$-409]mmm\\-yy;@"/>
    <numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;;[Red]0.0\\y"/>
    <numFmt numFmtId="166" formatCode="hh:mm"/>
</numFmts><cellXfs>
    <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
</cellXfs></styleSheet>"""


def xlsx(sheet_rows: list[list], first_row: int = 1) -> bytes:
    """Build a workbook whose first sheet contains the given strings, numbers and dates; None leaves a cell blank."""
    xml = ""
    for row_number, values in enumerate(sheet_rows, first_row):
        cells = (
            _cell(f"{chr(ord('A') + index)}{row_number}", value)
            for index, value in enumerate(values)
        )
        xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    return xlsx_from_xml(xml)


def xlsx_from_xml(
    sheet_data: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from XML row elements. The first sheet is stored in `data.xml`, not `sheet1.xml`."""
    relationships = [
        ("rId1", "worksheet", "worksheets/sheet1.xml"),
        ("rId2", "worksheet", "/xl/worksheets/data.xml"),
        ("rId3", "styles", "styles.xml"),
        ("rId4", "sharedStrings", "sharedStrings.xml"),
    ]
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": STYLES,
        "xl/worksheets/sheet1.xml": _worksheet(
            f'<row r="99">{_cell("A99", "a note")}</row>'
        ),
        "xl/worksheets/data.xml": _worksheet(sheet_data),
    }
    if shared_strings:
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _worksheet(sheet_data: str) -> str:
    return f"<worksheet {MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"


def _cell(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, datetime.date):
        return f'<c r="{address}" s="1"><v>{(value - datetime.date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'
