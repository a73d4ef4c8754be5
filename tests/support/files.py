"""Builders for synthetic CSV files and workbooks in the format that markets deliver."""

import csv
import io
import zipfile
from datetime import datetime
from itertools import zip_longest
from xml.sax.saxutils import escape, quoteattr

from cellwave.layout import (
    ATTRIBUTE_HEADERS,
    COUNT_HEADERS,
    ESTIMATE_HEADERS,
    MAP_HEADERS,
)

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
ERROR = object()


def csv_bytes(records, header=ESTIMATE_HEADERS, line_end="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([header, *records])
    return buffer.getvalue().encode("latin-1")


def make_csv_record(universe, geo="G1", stratum="U-1", outlet="GR", bev=1, cig=0):
    return [1, stratum, geo, "Upland", 1, outlet, universe, bev, cig, 8]


def make_estimate_file(file_id, market_id, content):
    return {
        "file_id": file_id,
        "market_id": market_id,
        "file_name": f"market_{market_id}_file_{file_id}.csv",
        "received_at": datetime(2024, 3, 1),
        "file_bytes": content,
    }


def workbook(market_id, content):
    file_name = f"market_{market_id} summary.xlsx"
    return {"market_id": market_id, "file_name": file_name, "file_bytes": content}


def summary_sheet(measures, rows):
    """Build a history sheet from rows of (region, urbanity, outlet type, measures..., two counts)."""
    header = [*ATTRIBUTE_HEADERS, *measures, *COUNT_HEADERS]
    default_attributes = ["Y", *[None] * (len(ATTRIBUTE_HEADERS) - 5)]
    return [header] + [
        [" ".join(map(str, row[:3])), *row[:3], *default_attributes, *row[3:]]
        for row in rows
    ]


def map_sheet(
    catalog,
    geo=(("G1", "North"), ("G2", "South")),
    urbanity=(("U", "Urban"), ("R", "Rural")),
    outlet=(("GR", "Grocery"), ("KI", "Kiosk")),
):
    rows = zip_longest(geo, urbanity, outlet, catalog, fillvalue=(None, None))
    return [
        [value for pair in row for value in pair]
        for row in [MAP_HEADERS.values(), *rows]
    ]


def xlsx_bytes(**sheets):
    """Build XLSX bytes from rows of strings, numbers, ``ERROR`` and None."""
    xml = {
        name: "".join(map(_row_to_xml, enumerate(rows, 1)))
        for name, rows in sheets.items()
    }
    return xlsx_from_xml(xml)


def xlsx_from_xml(sheets, shared_strings=None):
    """Build XLSX bytes from the row XML of each sheet."""
    sheets_xml, rels_xml, parts = "", "", {}
    for sheet_id, (name, rows) in enumerate(sheets.items(), 1):
        part = f"worksheets/tab{sheet_id}.xml"
        target = part if sheet_id % 2 else f"/xl/{part}"
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="rId{sheet_id}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="{target}"/>'
        parts[part] = (
            f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows}</sheetData></worksheet>'
        )
    if shared_strings is not None:
        rels_xml += f'<Relationship Id="texts" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="texts.xml"/>'
        parts["texts.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings}</sst>'
        )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _row_to_xml(numbered_values):
    row_no, values = numbered_values
    cells_xml = ""
    for column_index, value in enumerate(values):
        high, low = divmod(column_index, 26)
        address = f"{chr(64 + high) if high else ''}{chr(65 + low)}{row_no}"
        if value is ERROR:
            cells_xml += f'<c r="{address}" t="e"><v>#N/A</v></c>'
        elif isinstance(value, str):
            cells_xml += (
                f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        elif value is not None:
            cells_xml += f'<c r="{address}"><v>{value}</v></c>'
    return f'<row r="{row_no}">{cells_xml}</row>'
