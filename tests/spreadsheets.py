"""Build xlsx files from raw XML cell fragments."""

import io
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from tillbook.schema import HEADER_NAMES

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"


def text(value: str | None) -> str | None:
    """Return an inline string cell fragment. None and empty strings are returned unchanged."""
    return (
        value and f't="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is>'
    )


def number_cell(value: str) -> str:
    return f"><v>{value}</v>"


def shared_string_cell(index: int) -> str:
    return f't="s"><v>{index}</v>'


def error(code: str) -> str:
    return f't="e"><v>{code}</v>'


def build_workbook(
    rows: Mapping[int, Sequence[str | None]],
    shared_strings: Sequence[str] = (),
    date_1904: bool = False,
) -> bytes:
    """Build a workbook with ``rows`` (keyed by row number) in its first tab, stored as sheet2.xml."""
    parts = {
        "_rels/.rels": _relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><workbookPr date1904="{int(date_1904)}"/>'
            '<sheets><sheet name="Lines" sheetId="2" r:id="lines"/>'
            '<sheet name="Notes" sheetId="1" r:id="notes"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            {
                "notes": ("worksheet", "worksheets/sheet1.xml"),
                "lines": ("worksheet", "/xl/worksheets/sheet2.xml"),
                "strings": ("sharedStrings", "sharedStrings.xml"),
            }
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(
            {1: [text("InvoiceNo")], 2: [text("a note")]}
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook_from_lines(lines: Iterable[dict]) -> bytes:
    """Build a workbook with the standard header row followed by the raw lines as text cells."""
    table = [HEADER_NAMES, *lines]
    cells = ([text(row[field]) for field in HEADER_NAMES] for row in table)
    return build_workbook(dict(enumerate(cells, start=1)))


def _sheet_xml(rows: Mapping[int, Sequence[str | None]]) -> str:
    def render_row(row_no: int) -> str:
        cells = zip(ascii_uppercase, rows[row_no])
        cells_xml = "".join(
            f'<c r="{column}{row_no}" {cell}</c>' for column, cell in cells if cell
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    return f"<worksheet {_MAIN_XMLNS}><sheetData>{''.join(map(render_row, rows))}</sheetData></worksheet>"


def _relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{entries}</Relationships>'
