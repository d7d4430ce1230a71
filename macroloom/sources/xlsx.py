"""Decode XLSX files into cells, the only step that Spark has no built-in function for.

This module runs on executors and is pickled by value, so it imports nothing from the library.
Headers, dates and numbers are interpreted downstream, in Spark.
"""

import datetime
import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

CELL_SCHEMA = (
    "row_no int, col_no int, cell_type string, cell_text string, problem string"
)
CELL_FIELDS = [
    ("row_no", pa.int32()),
    ("col_no", pa.int32()),
    ("cell_type", pa.string()),
    ("cell_text", pa.string()),
    ("problem", pa.string()),
]
CELLS_PER_BATCH = 50_000

# Sheet limits and built-in date formats of the XLSX format (ECMA-376).
MAX_ROW, MAX_COLUMN = 1_048_576, 16_384
DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 32), 34, 35, 36, *range(50, 59)}
DAY_ZERO = datetime.date(1899, 12, 30)
DAY_ZERO_1904 = datetime.date(1904, 1, 1)

# Quoted text, bracketed colours or locales and escaped characters are ignored when detecting date formats.
FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's `content` with one row per cell, or with a single row that reports a `problem`."""
    for batch in batches:
        file_metadata = batch.drop_columns(["content"])
        file_indices, rows = [], []
        for index, content in enumerate(batch["content"]):
            cells = _try_read_cells(content.as_py())
            file_indices += [index] * len(cells)
            rows += cells
            if len(rows) >= CELLS_PER_BATCH or index == len(batch) - 1:
                decoded = file_metadata.take(file_indices)
                for (name, data_type), values in zip(CELL_FIELDS, zip(*rows)):
                    decoded = decoded.append_column(name, pa.array(values, data_type))
                yield decoded
                file_indices, rows = [], []


def _try_read_cells(content: bytes | None) -> list[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            cells = [(*cell, None) for cell in _read_first_sheet(archive)]
        problem = "the first sheet is empty"
    except DAMAGE as error:
        cells, problem = [], f"unreadable: {error}"
    return cells or [(None, None, None, None, problem)]


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[tuple[int, int, str, str]]:
    """Yield the row, column, type and text of each non-empty cell in the first sheet listed in the workbook."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    part_paths = _read_part_paths(archive)
    sheet_attrs = {
        key.rpartition("}")[2]: value
        for key, value in workbook.findall("{*}sheets/*")[0].items()
    }
    shared_strings = [
        _extract_text(item)
        for item in _read_optional_part(archive, part_paths.get("sharedStrings"))
    ]
    date_styles = _find_date_styles(
        _read_optional_part(archive, part_paths.get("styles"))
    )
    is_1904 = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.iterfind("{*}workbookPr")
    )
    epoch = DAY_ZERO_1904 if is_1904 else DAY_ZERO
    namespace = workbook.tag.removesuffix("workbook")

    row_no = 0
    for _, row in ElementTree.iterparse(archive.open(part_paths[sheet_attrs["id"]])):
        if row.tag != namespace + "row":
            continue
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.findall(namespace + "c"):
            col_no = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or col_no + 1
            )
            if not (0 < row_no <= MAX_ROW and 0 < col_no <= MAX_COLUMN):
                raise ValueError("a cell lies outside the sheet")
            cell_type = cell.get("t", "n")
            text = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(namespace + "is")))
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "n" and text and cell.get("s", "0") in date_styles:
                cell_type = "d"
                text = _serial_to_iso_date(epoch, text)
            if text and cell_type not in ("b", "e"):
                yield row_no, col_no, {"n": "number", "d": "date"}.get(
                    cell_type, "text"
                ), text
        row.clear()


def _read_part_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the paths of the workbook's parts, keyed by both relationship ID and relationship type."""
    part_paths = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return part_paths


def _read_optional_part(archive: zipfile.ZipFile, path: str | None) -> Element:
    return (
        ElementTree.fromstring(archive.read(path))
        if path in archive.namelist()
        else Element("absent")
    )


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    format_codes = {
        int(item.attrib["numFmtId"]): item.attrib["formatCode"]
        for item in styles.iterfind("{*}numFmts/*")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id not in format_codes:
            return format_id in DATE_FORMAT_IDS
        letters = set(FORMAT_LITERALS.sub("", format_codes[format_id]).lower())
        return bool(letters & {"d", "y"}) or (
            "m" in letters and not letters & {"h", "s"}
        )

    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/*")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }


def _serial_to_iso_date(epoch: datetime.date, serial: str) -> str | None:
    """Convert an Excel serial date to ISO format. Invalid or out-of-range values count as error cells and return None."""
    try:
        return (epoch + datetime.timedelta(math.floor(float(serial)))).isoformat()
    except (OverflowError, ValueError):
        return None


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
