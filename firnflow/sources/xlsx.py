"""Read the stored cell values of an .xlsx file as strings. Styles are ignored and formulas are not evaluated."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# XLSX escape sequence for characters that XML cannot preserve, such as _x000D_ for a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class Workbook:
    """An open workbook. Opening or reading a corrupt or incomplete file raises an exception."""

    def __init__(self, content: bytes) -> None:
        self._package = zipfile.ZipFile(io.BytesIO(content))
        if self._package.testzip() is not None:
            raise zipfile.BadZipFile("A part of the workbook fails its checksum")
        main_part = dict(self._related("").values())["officeDocument"]
        relationships = self._related(main_part)

        self.sheets: dict[str, zipfile.ZipInfo] = {}
        for sheet in self._elements(main_part, "sheet"):
            (rel_id,) = (
                value for name, value in sheet.attrib.items() if name.endswith("}id")
            )
            self.sheets[sheet.attrib["name"]] = self._package.getinfo(
                relationships[rel_id][1]
            )

        strings_part = dict(relationships.values()).get("sharedStrings")
        self._strings = (
            [_extract_text(item) for item in self._elements(strings_part, "si")]
            if strings_part
            else []
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and its non-empty cells keyed by column number. Both numbers are 1-based."""
        row_number = 0
        for row in self._elements(self.sheets[sheet], "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                if value := self._value_of(cell):
                    cells[column] = value
            yield row_number, cells

    def _value_of(self, cell: Element) -> str | None:
        for child in cell:
            name = _local_name(child)
            if name == "is":
                return _extract_text(child)
            if name == "v" and child.text:
                return (
                    self._strings[int(child.text)]
                    if cell.get("t") == "s"
                    else child.text
                )
        return None

    def _elements(self, part: str | zipfile.ZipInfo, name: str) -> Iterator[Element]:
        """Stream a part's XML elements with the given local name, clearing each after use to free memory."""
        with self._package.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(name) and _local_name(element) == name:
                    yield element
                    element.clear()

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as ``(type, target path)`` pairs keyed by relationship id."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._elements(
                posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
            )
        }


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _extract_text(item: Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    nodes = (
        node
        for child in item
        for node in (child if _local_name(child) == "r" else [child])
    )
    text = "".join(node.text or "" for node in nodes if _local_name(node) == "t")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, such as 28 for ``AB7``, or 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
