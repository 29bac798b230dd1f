"""A minimal XLSX writer that lets tests define workbooks as lists of cell values."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

# Placeholder XML namespaces are enough for tests because the readers match on local names.
MAIN, LINKS = "urn:test:sheets", "urn:test:links"


def build_workbook(*sheets):
    """Return XLSX bytes. Each sheet is a list of rows, and each row is a list of cell values."""
    string_indices = {}
    sheet_rows = [
        "".join(
            _build_row_xml(*row, string_indices) for row in enumerate(rows, start=1)
        )
        for rows in sheets
    ]
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in string_indices
    )
    return build_workbook_from_xml(*sheet_rows, shared_strings=strings_xml)


def build_workbook_from_xml(*sheet_rows, shared_strings=""):
    """Return XLSX bytes built from raw row XML. Sheet files are numbered in reverse tab order."""
    sheet_names = [f"sheet{number}" for number in range(len(sheet_rows), 0, -1)]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{name}"/>' for name in sheet_names
    )
    targets = [(name, "worksheet", f"worksheets/{name}.xml") for name in sheet_names]
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{LINKS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in [
            *targets,
            ("texts", "sharedStrings", "/xl/sharedStrings.xml"),
        ]
    )
    namespaces = f'xmlns="{MAIN}" xmlns:r="{LINKS}"'
    parts = {
        "workbook.xml": f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{LINKS}">{relationships_xml}</Relationships>',
        "sharedStrings.xml": f"<sst {namespaces}>{shared_strings}</sst>",
    }
    for name, rows_xml in zip(sheet_names, sheet_rows):
        worksheet_xml = (
            f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"worksheets/{name}.xml"] = worksheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part_xml in parts.items():
            archive.writestr(f"xl/{name}", part_xml)
    return buffer.getvalue()


def build_feed_sheet(service, feed_rows):
    """Convert feed rows to the service's published sheet layout, including the header row."""
    header = [field.heading for field in service.fields]
    return [
        header,
        *([row[field.column] for field in service.fields] for row in feed_rows),
    ]


def _build_row_xml(row_no, values, string_indices):
    cells = []
    for column_index, value in enumerate(values):
        ref_attr = f'r="{chr(ord("A") + column_index)}{row_no}"'
        if isinstance(value, str):
            cells.append(
                f'<c {ref_attr} t="s"><v>{string_indices.setdefault(value, len(string_indices))}</v></c>'
            )
        elif isinstance(value, date):
            serial_date = value.toordinal() - date(1899, 12, 30).toordinal()
            cells.append(f"<c {ref_attr}><v>{serial_date}</v></c>")
        elif value is not None:
            cells.append(f"<c {ref_attr}><v>{value}</v></c>")
    return f'<row r="{row_no}">{"".join(cells)}</row>'
