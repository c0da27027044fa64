"""Read cell values from an Office Open XML workbook (ECMA-376), a ZIP archive of XML parts."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from casemill.sources.spool import SpillBuffer


class XlsxWorkbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        self._parts = self._links(workbook_part)
        self._sheets = [
            (
                sheet.attrib["name"],
                next(value for key, value in sheet.items() if key.endswith("}id")),
            )
            for sheet in self._elements(workbook_part, "sheet")
        ]
        self.sheet_names = [name for name, _ in self._sheets]

    def cells(self, sheet_idx: int) -> Iterator[tuple[int, int, str]]:
        """Yield (row, column, text) for each stored cell. Numbers are returned exactly as stored."""
        strings_part = self._parts.get("sharedStrings")
        with SpillBuffer() as shared_strings:
            for item in self._elements(strings_part, "si") if strings_part else ():
                shared_strings.add(_extract_rich_text(item).encode())
            yield from self._cells(sheet_idx, shared_strings)

    def _cells(
        self, sheet_idx: int, shared_strings: SpillBuffer
    ) -> Iterator[tuple[int, int, str]]:
        row_idx = -1
        for row in self._elements(self._parts[self._sheets[sheet_idx][1]], "row"):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            col_idx = -1
            for cell in row.iterfind("{*}c"):
                col_idx = (
                    _parse_column_index(cell.get("r")) if cell.get("r") else col_idx + 1
                )
                value = cell.findtext("{*}v", "")
                if cell.get("t") == "s" and value:
                    value = shared_strings[int(value)].decode()
                elif cell.get("t") == "str":
                    value = _unescape(value)
                elif (inline_string := cell.find("{*}is")) is not None:
                    value = _extract_rich_text(inline_string)
                yield row_idx, col_idx, value

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of `part`, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._elements(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield each element with the given tag, pruning parsed elements from the tree to bound memory use."""
        ancestors = []
        match_depth = 0
        tag_suffix = f"}}{tag}"
        with self._archive.open(part) as stream:
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                is_match = element.tag.endswith(tag_suffix) or element.tag == tag
                if event == "start":
                    ancestors.append(element)
                    match_depth += is_match
                    continue
                ancestors.pop()
                if is_match:
                    match_depth -= 1
                    yield element
                    element.clear()
                if ancestors and not match_depth:
                    ancestors[-1].remove(element)


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic guides."""
    return _unescape(
        "".join(
            run.text or ""
            for path in ("{*}t", "{*}r/{*}t")
            for run in item.iterfind(path)
        )
    )


def _unescape(text: str) -> str:
    """Decode escapes such as _x000D_. Each is one UTF-16 code unit, so two may form a surrogate pair."""

    def decode_escapes(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return re.sub("(?:_x[0-9A-Fa-f]{4}_)+", decode_escapes, text)


def _parse_column_index(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
