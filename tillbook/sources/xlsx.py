"""Parse the first sheet of an xlsx file inside a task, as Spark has no reader for zipped XML."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from lzma import LZMAError
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# Exceptions raised by a corrupt archive, a missing part or malformed XML. The content is in memory,
# so an OSError can only come from decompression.
_BAD_ARCHIVE = (BadZipFile, zlib.error, LZMAError, EOFError, OSError, RuntimeError)
DAMAGE = (*_BAD_ARCHIVE, LookupError, SyntaxError, ValueError, OverflowError)

# A cell's text, and whether it is stored as a number.
Cell = tuple[str, bool]

# xlsx escapes characters that are invalid in XML as _xHHHH_.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def read_first_sheet(
    content: bytes,
) -> tuple[bool, Iterator[tuple[int, dict[int, Cell]]]]:
    """Return the 1904 date system flag, and each row's number and non-empty cells by column."""
    archive = ZipFile(io.BytesIO(content))
    workbook_part = _filter_parts_by_type(
        _read_relationships(archive, ""), "officeDocument"
    )[0]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    rels = _read_relationships(archive, workbook_part)
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    shared_strings = [
        _rich_text(item)
        for part in _filter_parts_by_type(rels, "sharedStrings")
        for item in _iter_elements(archive, part, "si")
    ]
    return uses_1904_epoch, _rows(
        _iter_elements(archive, rels[rel_id][1], "row"), shared_strings
    )


def _rows(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, Cell]]]:
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        column, cells = 0, {}
        for cell in row:
            column = _column_number(cell.get("r", "").rstrip(digits)) or column + 1
            if text := _cell_text(cell, shared_strings):
                cells[column] = (text, cell.get("t", "n") == "n")
        if cells:
            yield row_no, cells


def _cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}is"):
            return _rich_text(child)
        if child.tag.endswith("}v") and child.text and cell_type != "e":
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return None


def _rich_text(item: Element) -> str:
    """Concatenate the text of all rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if child.tag.endswith("}r") else [child])
    ]
    text = "".join([node.text or "" for node in nodes if node.tag.endswith("}t")])
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_elements(archive: ZipFile, part: str, name: str) -> Iterator[Element]:
    suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and path of each part that ``part`` references, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _filter_parts_by_type(
    rels: dict[str, tuple[str, str]], part_type: str
) -> list[str]:
    return [path for rel_type, path in rels.values() if rel_type == part_type]
