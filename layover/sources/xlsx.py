"""Parse the first sheet of XLSX workbooks, the only step Spark has no built-in function for.

This module is shipped to executors and runs inside tasks, so it imports nothing from the package.
It only extracts cells from the zip archive; casting, validation and storage are left to Spark.
"""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

CELL_SCHEMA = (
    "row_index bigint, texts array<string>, numbers array<string>, problem string"
)

_CELLS = pa.list_(pa.string())
_ROW_TYPE = pa.struct(
    {
        "row_index": pa.int64(),
        "texts": _CELLS,
        "numbers": _CELLS,
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
_BYTES_PER_READ = 1 << 16

# A row's cells, as a mapping of column letter to (is_number, value as a string).
Cells = dict[str, tuple[bool, str]]


def unpack_workbooks(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Expand each ``content`` value into its sheet rows, or a single error row if unreadable."""
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            for rows in _read_rows_or_error(content.as_py(), columns):
                row_metadata = metadata.take(pa.repeat(index, len(rows)))
                yield pa.record_batch(
                    [*row_metadata.columns, *rows.flatten()],
                    [*row_metadata.column_names, *_ROW_TYPE.names],
                )


def sheet_rows(
    content: bytes, columns: Sequence[str]
) -> Iterator[tuple[int, list, list]]:
    """Yield each data row's index and its text and numeric values for ``columns``.

    Columns are selected by header (the leftmost, if duplicated) or by letter, as in ``$C``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        rows = iter_numbered_rows(workbook)
        header_no, header = next(rows, (0, {}))
        letters = {name: name[1:] for name in columns if name.startswith("$")}
        letters |= {
            heading: letter for letter, (_, heading) in reversed(header.items())
        }
        selected = [
            (index, letters[name])
            for index, name in enumerate(columns)
            if name in letters
        ]
        for row_no, cells in rows:
            texts, numbers = [None] * len(columns), [None] * len(columns)
            for index, letter in selected:
                if letter in cells:
                    is_number, value = cells[letter]
                    (numbers if is_number else texts)[index] = value
            yield row_no - header_no - 1, texts, numbers


def _read_rows_or_error(
    content: bytes | None, columns: Sequence[str]
) -> list[pa.StructArray]:
    """Buffer the whole sheet in compact arrays, so a corrupt sheet returns only an error row."""
    error_message = "nothing was downloaded"
    if content is not None:
        try:
            rows = ((*row, None) for row in sheet_rows(content, columns))
            chunks = iter(lambda: list(islice(rows, _ROWS_PER_BATCH)), [])
            return [pa.array(chunk, _ROW_TYPE) for chunk in chunks]
        except MemoryError:
            raise
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"
    return [pa.array([(None, None, None, error_message)], _ROW_TYPE)]


def iter_numbered_rows(workbook: zipfile.ZipFile) -> Iterator[tuple[int, Cells]]:
    """Yield the row number and cells of each row in the first sheet, including the header."""
    sheet_path, string_parts = locate_parts(workbook)
    shared_strings = [
        _extract_text(item)
        for part in string_parts
        for item in _iter_children(workbook, part, "{*}sst")
    ]
    row_no = 0
    for row in _iter_children(workbook, sheet_path, "*/{*}sheetData"):
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        cells, letter = {}, ""
        for cell in row:
            letter = cell.get("r", "").rstrip("0123456789") or _next_column_letter(
                letter
            )
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                cells[letter] = False, "".join(map(_extract_text, cell))
            elif cell_type == "n" and value:
                cells[letter] = True, _normalize_number(value)
            elif cell_type != "e" and value:
                cells[letter] = False, (
                    shared_strings[int(value)] if cell_type == "s" else value
                )
        yield row_no, cells


def locate_parts(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the paths of the first sheet (by tab order, not file name) and the shared strings."""
    paths, string_parts = {}, []
    for rel in ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        paths[rel.get("Id")] = path
        if rel.get("Type").endswith("/sharedStrings"):
            string_parts.append(path)
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
    return paths[rel_id], string_parts


def _iter_children(
    workbook: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream an XML element's children.

    After each read, every child but the last is fully parsed and can be yielded and freed.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with workbook.open(part) as stream:
        while data := stream.read(_BYTES_PER_READ):
            parser.feed(data)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _extract_text(item: ElementTree.Element) -> str:
    if len(item) == 1 and not len(item[0]):
        return item[0].text or ""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _normalize_number(raw_value: str) -> str:
    if raw_value.removeprefix("-").isdigit():
        return raw_value
    number = float(raw_value)
    return str(int(number)) if number.is_integer() else repr(number)


def _next_column_letter(letter: str) -> str:
    if letter.endswith("Z"):
        return _next_column_letter(letter[:-1]) + "A"
    return letter[:-1] + chr(ord(letter[-1]) + 1) if letter else "A"
