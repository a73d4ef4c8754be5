"""Extract cell values from a single XLSX file. This is the Python side of the workbook reader.

The module depends only on the standard library and is shipped to the executors with their tasks.
"""

import io
import math
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Container, Iterator
from itertools import product
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

# Map column letters to zero-based indexes: A to Z, then AA to ZZ, then AAA to ZZZ.
_LETTERS = [
    "".join(name)
    for n in (1, 2, 3)
    for name in product(string.ascii_uppercase, repeat=n)
]
_COLUMNS = {letters: index for index, letters in enumerate(_LETTERS)}

# Exceptions raised when reading a truncated, encrypted or corrupt file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Row number, cell texts starting at column A, and the values of the numeric cells.
SheetRow = tuple[int, list[str | None], list[float | None]]

# XLSX escapes invalid XML characters as _xHHHH_, and likewise the underscore of a literal _xHHHH_.
_ESCAPED = re.compile(r"_x(00[01][0-9A-F]|005F)_", re.IGNORECASE)


def read_sheets(
    content: bytes, wanted: Container[str] | None = None
) -> dict[str, list[SheetRow]]:
    """Return the non-empty rows by sheet name. Raises one of ``READ_ERRORS`` for a corrupt file.

    Sheets excluded by ``wanted`` are only checked for well-formed XML and map to an empty list.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, shared_strings = {}, []
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
            part_paths[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _plain_text(item)
                    for item in _iter_elements(archive.open(part), "si")
                ]
        sheets = {}
        for sheet in _iter_elements(archive.open("xl/workbook.xml"), "sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            part = archive.open(part_paths[attributes["id"]])
            if wanted is None or attributes["name"] in wanted:
                sheets[attributes["name"]] = list(_iter_rows(part, shared_strings))
            else:
                expat.ParserCreate().ParseFile(part)
                sheets[attributes["name"]] = []
    if not sheets:
        raise ValueError("the workbook has no sheets")
    return sheets


def _iter_elements(part: IO[bytes], tag: str) -> Iterator[Element]:
    """Yield the elements named ``tag``, clearing each one after use to free memory."""
    suffix = "}" + tag
    for _, element in ElementTree.iterparse(part):
        if element.tag.endswith(suffix):
            yield element
            element.clear()


def _iter_rows(part: IO[bytes], shared_strings: list[str]) -> Iterator[SheetRow]:
    row_number = 0
    for row in _iter_elements(part, "row"):
        row_number = int(row.get("r", row_number + 1))
        value_tag, inline_tag = (
            row.tag.removesuffix("row") + tag for tag in ("v", "is")
        )
        texts, numbers, column = {}, {}, -1
        for cell in row:
            address = cell.get("r")
            column = _COLUMNS[address.rstrip(string.digits)] if address else column + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                text = "".join(map(_plain_text, cell.findall(inline_tag)))
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "n" and text and math.isfinite(number := float(text)):
                numbers[column] = number
            if text and cell_type != "e":
                texts[column] = text
        if texts:
            columns = range(max(texts) + 1)
            yield row_number, list(map(texts.get, columns)), list(
                map(numbers.get, columns)
            )


def _plain_text(item: Element) -> str:
    """Return the unescaped text of ``item``, joining rich text runs and skipping phonetic runs."""
    namespace = item.tag[: item.tag.index("}") + 1]
    elements = [item, *item.findall(namespace + "r")]
    text = "".join(element.findtext(namespace + "t", "") for element in elements)
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
