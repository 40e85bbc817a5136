"""Build and read XLSX files independently of the library under test."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
COLUMN_LETTERS = [
    first + second for first in ("", "A") for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
]


def build_workbook_from_markup(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first tab is sheet2.xml, with dummy data in sheet1.xml to catch incorrect lookups."""

    def render_relationships(*targets):
        relationships = (
            f'<Relationship Id="r{index}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{path}"/>'
            for index, (rel_type, path) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    dummy_data = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Vegetables</t></is></c></row>'
    )
    dummy_data += '<row r="2"><c r="A2"><v>9</v></c></row>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>'
        '<sheet name="List" sheetId="2" r:id="r1"/><sheet name="Old" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{dummy_data}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, markup in parts.items():
            archive.writestr(name, markup)
    return buffer.getvalue()


def build_workbook(*rows) -> bytes:
    """Build a workbook from rows of strings and numbers; ``None`` skips a cell."""

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_number, values):
        cells = "".join(
            render_cell(f"{COLUMN_LETTERS[index]}{row_number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return build_workbook_from_markup(
        "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values
        )
    )


def read_first_sheet(content: bytes | None) -> dict[int, dict[int, str]] | None:
    """Return the first sheet's non-empty cell text by row number and column index, or ``None`` if unreadable."""

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    def read_elements(path, tag):
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        target = targets[
            read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        ]
        has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            [
                get_text(item, "t")
                for item in read_elements("xl/sharedStrings.xml", "si")
            ]
            if has_shared_strings
            else []
        )
        cells = read_elements(
            target[1:] if target.startswith("/") else f"xl/{target}", "c"
        )
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    sheet = {}
    for cell in cells:
        letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell_type == "s"
            else get_text(cell, "t" if cell_type == "inlineStr" else "v")
        )
        if value:
            sheet.setdefault(int(row_number), {})[COLUMN_LETTERS.index(letters)] = value
    return sheet
