"""Per-file XLSX helpers for the workbook jobs: read the first sheet of a workbook, or write a single-sheet one."""

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain
from lzma import LZMAError
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP64_LIMIT, ZIP_DEFLATED, BadZipFile, ZipFile

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
# Sheets with less XML than this are read and written in memory; larger ones are streamed.
MAX_FAST_PATH_BYTES = 8 * 2**20
# Placeholders: the cell reference and the escaped cell text.
TEXT_CELL_TEMPLATE = (
    '<c r="{}" t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
)

# Exceptions that the zip and XML readers raise on a corrupt or non-XLSX file.
READ_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATION_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATION_NAMESPACE}/{{}}" Target="{{}}"/></Relationships>'
)
# Package parts that are identical in every single-sheet workbook.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATION_NAMESPACE}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SHEET_START = f'{_XML_DECLARATION}<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>'
_SHEET_END = "</sheetData></worksheet>"
_ZIP_VERSION = 20
_ZIP_FIRST_DAY = 0x21
_ZIP_HEADER_BYTES = 30
_BYTES_PER_READ = 4_096
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
# The ampersand must come last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&#13;": "\r", "&amp;": "&"}
_FAST_PATH_TEXT_PATTERN = (
    rf"((?:[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]++|{'|'.join(_ENTITIES)})++)"
)
_MAX_FAST_PATH_COLUMNS = 256


def column_letters(index: int) -> str:
    """Convert a zero-based column index to letters: 0 is ``A``, 26 is ``AA``."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def zip_workbook(row_markup: Iterable[bytes], size: int) -> bytes:
    """Build a single-sheet workbook from ``<row>`` elements that total about ``size`` bytes."""
    chunks = chain([_SHEET_START.encode()], row_markup, [_SHEET_END.encode()])
    if size < MAX_FAST_PATH_BYTES:
        sheet_xml = b"".join(chunks)
        return _zip_small_workbook(sheet_xml, _deflate(sheet_xml))
    content = io.BytesIO()
    needs_zip64 = size > 0.9 * ZIP64_LIMIT
    with ZipFile(content, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, markup in _STATIC_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + markup)
        with archive.open(_SHEET_PART, "w", force_zip64=needs_zip64) as stream:
            stream.writelines(chunks)
    return content.getvalue()


def _deflate(data: bytes) -> bytes:
    return zlib.compress(data, 1, -zlib.MAX_WBITS)


def _zip_small_workbook(sheet_xml: bytes, deflated: bytes) -> bytes:
    """Append the sheet to the cached static parts. ``ZipFile`` overhead would exceed the cost of the sheet itself."""
    body, directory = _append_zip_entry(
        *_zip_static_parts(), _SHEET_PART, sheet_xml, deflated
    )
    count = len(_STATIC_PARTS) + 1
    return (
        body
        + directory
        + struct.pack("<4s4x2H2I2x", b"PK\5\6", count, count, len(directory), len(body))
    )


@cache
def _zip_static_parts() -> tuple[bytes, bytes]:
    zipped = b"", b""
    for name, markup in _STATIC_PARTS.items():
        data = (_XML_DECLARATION + markup).encode()
        zipped = _append_zip_entry(*zipped, name, data, _deflate(data))
    return zipped


def _append_zip_entry(
    body: bytes, directory: bytes, name: str, data: bytes, deflated: bytes
) -> tuple[bytes, bytes]:
    """Return the body and central directory of a zip file with one entry appended."""
    sizes = len(deflated), len(data), len(name)
    header = struct.pack(
        "<H2xH2xH3IH2x",
        _ZIP_VERSION,
        ZIP_DEFLATED,
        _ZIP_FIRST_DAY,
        zlib.crc32(data),
        *sizes,
    )
    directory_header = struct.pack(
        "<4sH26s10xI", b"PK\1\2", _ZIP_VERSION, header, len(body)
    )
    return (
        b"".join((body, b"PK\3\4", header, name.encode(), deflated)),
        directory + directory_header + name.encode(),
    )


def plain_table(content: bytes) -> list[tuple[str, ...]] | None:
    """Return all rows including the header, with ``''`` for missing cells, or ``None`` if this is not a plain table.

    A plain table is the output of ``zip_workbook`` for consecutive rows of ``TEXT_CELL_TEMPLATE`` cells below a full
    header. Each row is validated and parsed by one regex match, which is several times faster than building its XML
    elements. Use ``iter_first_sheet_rows`` for any other file, and for sheets too large to hold in memory.
    """
    static_prefix = _zip_static_parts()[0]
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    if len(content) > MAX_FAST_PATH_BYTES or not content.startswith(static_prefix):
        return None
    try:
        remainder = content[len(static_prefix) + _ZIP_HEADER_BYTES + len(_SHEET_PART) :]
        sheet_xml = decompressor.decompress(remainder, MAX_FAST_PATH_BYTES)
        is_valid = decompressor.eof and content == _zip_small_workbook(
            sheet_xml, remainder.removesuffix(decompressor.unused_data)
        )
        return _parse_rows_fast_path(sheet_xml.decode()) if is_valid else None
    except READ_ERRORS:
        return None


def _parse_rows_fast_path(sheet_xml: str) -> list[tuple[str, ...]] | None:
    width = sheet_xml.count("</c>", 0, sheet_xml.find("</row>"))
    if not (sheet_xml.startswith(_SHEET_START) and 0 < width <= _MAX_FAST_PATH_COLUMNS):
        return None
    rows = []
    offset = len(_SHEET_START)
    pattern = _compile_row_pattern(width)
    while (row_match := pattern.match(sheet_xml, offset)) and int(row_match[1]) == len(
        rows
    ) + 1:
        markup = row_match[0]
        cells = row_match.groups("")[1:]
        offset = row_match.end()
        rows.append(
            tuple(map(_plain_text, cells)) if "&" in markup or "_x" in markup else cells
        )
    return rows if sheet_xml[offset:] == _SHEET_END else None


@lru_cache
def _compile_row_pattern(width: int) -> re.Pattern:
    """Compile a regex for a row with at least one cell, capturing the row number and the text of each column."""
    cell_patterns = (
        f"(?:{TEXT_CELL_TEMPLATE.format(column_letters(index) + '[0-9]++', _FAST_PATH_TEXT_PATTERN)}|)"
        for index in range(width)
    )
    return re.compile(f'<row r="([0-9]++)">(?=<c){"".join(cell_patterns)}</row>')


def _plain_text(text: str) -> str:
    if "&" in text:
        for entity, character in _ENTITIES.items():
            text = text.replace(entity, character)
    return _unescape_characters(text)


def _unescape_characters(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[str, str]]]:
    """Stream the first sheet in tab order, yielding each row's number and its non-empty cells by column letters."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = [
            path
            for _, rel_type, path in _read_relationships(archive, "")
            if rel_type == "officeDocument"
        ][0]
        relationships = _read_relationships(archive, workbook_path)
        first_tab = ElementTree.fromstring(archive.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        tab_ids = [value for name, value in first_tab.items() if name.endswith("}id")]
        sheet_path = [path for rel_id, _, path in relationships if rel_id in tab_ids][0]
        string_parts = [
            path
            for _, rel_type, path in relationships
            if rel_type == "sharedStrings" and path in archive.namelist()
        ]
        reader = _CellReader(namespace=first_tab.tag.removesuffix("sheet"))
        shared_strings = [
            reader.rich_text(item)
            for path in string_parts
            for item in _iter_children(archive, path, "{*}sst")
        ]

        row_number = 0
        for row in _iter_children(archive, sheet_path, "*/{*}sheetData"):
            previous_number, row_number = row_number, int(row.get("r", row_number + 1))
            if not previous_number < row_number <= MAX_SHEET_ROWS:
                raise ValueError(f"row {row_number} is out of place")
            cells, letters = {}, ""
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789") or column_letters(
                    column_index(letters) + 1
                )
                if text := reader.text(cell, shared_strings):
                    cells[letters] = text
            yield row_number, cells


def column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: ``A`` is 0, ``AA`` is 26."""
    index = (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )
    if index >= MAX_SHEET_COLUMNS:
        raise ValueError(f"there is no column {letters}")
    return index


def _read_relationships(archive: ZipFile, part: str) -> list[tuple[str, str, str]]:
    """Return the ID, type and target path of each relationship of ``part``."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return [
        (
            relationship.attrib["Id"],
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in relationships
    ]


def _iter_children(archive: ZipFile, part: str, parent_path: str) -> Iterator[Element]:
    """Stream the children of the element at ``parent_path``, discarding each once it is parsed to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    with archive.open(part) as stream:
        while data := stream.read(_BYTES_PER_READ):
            parser.feed(data)
            parent = document.find(parent_path) if parent is None else parent
            if parent is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


class _CellReader:
    def __init__(self, namespace: str):
        self._value, self._inline, self._text, self._run = (
            namespace + name for name in ("v", "is", "t", "r")
        )

    def text(self, cell: Element, shared_strings: list[str]) -> str | None:
        """Return the cell value as text: the full string, the number as stored, or the cached formula result."""
        cell_type = cell.get("t")
        for child in cell:
            if child.tag == self._inline:
                return self.rich_text(child)
            if child.tag == self._value and child.text:
                return (
                    shared_strings[int(child.text)] if cell_type == "s" else child.text
                )
        return None

    def rich_text(self, item: Element) -> str:
        """Concatenate the plain text and formatted runs of a string, skipping phonetic hints."""
        text = ""
        for child in item:
            if child.tag == self._text:
                text += child.text or ""
            elif child.tag == self._run:
                text += child.findtext(self._text, "")
        return _unescape_characters(text)
