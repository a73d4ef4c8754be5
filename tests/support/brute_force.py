"""Row-by-row reference implementations of the raw-file queries, which cannot be expressed in SQL."""

import csv
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product
from xml.dom import minidom

from cellwave.layout import (
    ATTRIBUTE_HEADERS,
    COUNT_HEADERS,
    ESTIMATE_HEADERS,
    MAP_HEADERS,
)
from tests.support.tables import read_table

NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"}
NEW_MEASURES = {"Bev_W8910": "BEV", "Tob_W8910": "TOB", "W8910_UE_all": "FMCG"}
FAMILIES = ("FMCG", "BEV", "TOB")


class NumericCell(str):
    """The raw string value of a numeric cell."""


@cache
def parse_csv_records(content):
    """Parse CSV bytes into dicts keyed by header, or return None if a required column is missing."""
    # csv.reader treats a lone carriage return as a line terminator, so swap in a placeholder.
    text = re.sub(
        "\r(?!\n)", "\N{SYMBOL FOR CARRIAGE RETURN}", content.decode("latin-1")
    )
    rows = [
        [field.replace("\N{SYMBOL FOR CARRIAGE RETURN}", "\r") for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    header = [name.strip() for name in rows[0]] if rows else []
    if not set(ESTIMATE_HEADERS) <= set(header):
        return None
    records = []
    for row in rows[1:]:
        record = {name: _get_cell(row, header.index(name)) for name in ESTIMATE_HEADERS}
        record = {
            name: None if text in NULL_MARKERS else text
            for name, text in record.items()
        }
        numeric_fields = {
            name: _parse_float(record[name])
            for name in ("UNIVERSE", "BEV_HAND", "CIG_HAND")
        }
        records.append(record | numeric_fields)
    return records


@cache
def parse_workbook_sheets(content):
    """Return cells keyed by sheet name and row number, or None if the content is not a ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        xml = archive.read("xl/" + part.removeprefix("/xl/"))
        return minidom.parseString(xml).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        target for target in targets.values() if target == "sharedStrings.xml"
    ]
    shared_strings = [
        get_text(item, "t")
        for part in shared_strings
        for item in find_elements(part, "si")
    ]
    cell_parsers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "e": lambda cell: None,
        "": lambda cell: NumericCell(get_text(cell, "v")),
    }
    column_letters = [a + b for a in ["", *"ABC"] for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            if value := cell_parsers[cell.getAttribute("t")](cell):
                column, row_no = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                row = rows.setdefault(int(row_no), [])
                row += [None] * (column_letters.index(column) - len(row)) + [value]
    return sheets


def load_markets(data_dir):
    files = read_table(data_dir, "estimate_files")
    workbooks = read_table(data_dir, "workbooks")
    workbook_by_market = {row["market_id"]: row["file_bytes"] for row in workbooks}
    return {
        market_id: Market(
            [f for f in files if f["market_id"] == market_id],
            workbook_by_market.get(market_id),
        )
        for market_id in {row["market_id"] for row in files + workbooks}
    }


class Market:
    def __init__(self, files, workbook):
        self.files, self.workbook = files, workbook
        self.sheets = parse_workbook_sheets(workbook or b"") or {}

    def header(self, sheet):
        return [name and name.strip() for name in self.sheets.get(sheet, {}).get(1, [])]

    def body(self, sheet):
        return {
            row_no: row
            for row_no, row in self.sheets.get(sheet, {}).items()
            if row_no > 1
        }

    def scan_workbooks(self):
        return [
            (sheet, *row) for sheet, rows in self.sheets.items() for row in rows.items()
        ]

    def split_map_sheets(self):
        for start, name in zip((0, 2, 4, 6), MAP_HEADERS):
            headers = [
                _get_cell(self.header("MAP"), start + offset) or "" for offset in (0, 1)
            ]
            code_offsets = [
                offset
                for offset in (0, 1)
                if re.fullmatch(".*_ToolOutput|Columns", headers[offset])
            ]
            for row_no, row in (
                self.body("MAP").items() if len(code_offsets) == 1 else ()
            ):
                code = _get_cell(row, start + code_offsets[0])
                label = _get_cell(row, start + 1 - code_offsets[0])
                if code or label:
                    yield name, row_no, (
                        code.strip() if code and name == "catalog" else code
                    ), label

    def entries(self, mapping_name):
        return [
            (code, label)
            for name, _, code, label in self.split_map_sheets()
            if name == mapping_name
        ]

    def history(self):
        header = self.header("Summary")
        for row_no, cells in self.body("Summary").items():
            row = {
                name: _get_cell(cells, header.index(name)) for name in header if name
            }
            attributes = [row.pop(name, None) for name in ATTRIBUTE_HEADERS]
            values = {
                k: float(v) if isinstance(v, NumericCell) else None
                for k, v in row.items()
            }
            yield row_no, attributes, values

    def read_summary_sheets(self):
        for row_no, attributes, values in self.history():
            yield from ((row_no, *attributes[:3], *item) for item in values.items())

    def market_input_checks(self):
        problems = {("no_estimates", "")} if not self.files else set()
        for file in self.files:
            if parse_csv_records(file["file_bytes"]) is None:
                problems.add(("bad_estimate_file", file["file_name"]))
        return problems | self._workbook_problems()

    def _workbook_problems(self):
        if not self.sheets:
            return {
                ("no_workbook" if self.workbook is None else "unreadable_workbook", "")
            }
        if missing := {"Summary", "MAP"} - set(self.sheets):
            return {("missing_sheet", name) for name in missing}
        header = set(self.header("Summary"))
        missing = {*ATTRIBUTE_HEADERS, *COUNT_HEADERS} - header
        for start, pair in zip((0, 2, 4, 6), MAP_HEADERS.values()):
            missing |= set(pair) - set(self.header("MAP")[start : start + 2])
        if missing:
            return {("missing_column", name) for name in missing}
        measure_counts = Counter(
            name for name, _ in self.entries("catalog") if name is not None
        )
        return (
            {("unknown_measure", name) for name in measure_counts if name not in header}
            | {
                ("repeated_measure", name)
                for name, count in measure_counts.items()
                if count > 1
            }
            | {("cycle_present", name) for name in NEW_MEASURES if name in header}
        )

    def updated_history(self):
        if self.market_input_checks():
            return []
        mappings = [self.entries(name) for name in ("geo", "urbanity", "outlet")]
        totals = defaultdict(Counter)
        for record in (
            r for file in self.files for r in parse_csv_records(file["file_bytes"])
        ):
            urbanity = (record["PSU_STRATUM"] or "nan").split("-")[0]
            codes = record["GEO_CODE"], urbanity, record["OUTTYPENM"]
            labels = (
                [label for key, label in mapping if key == code and label]
                for mapping, code in zip(mappings, codes)
            )
            for cell in product(*labels):
                for name, flag in zip(
                    NEW_MEASURES, (record["BEV_HAND"], record["CIG_HAND"], 1)
                ):
                    if flag == 1:
                        totals[" ".join(cell)][name] += round(record["UNIVERSE"] or 0)
        return [
            (row_no, attributes, values | totals[attributes[0]])
            for row_no, attributes, values in self.history()
        ]

    def catalog(self):
        existing_measures = {
            name: family for name, family in self.entries("catalog") if name
        }
        return {} if self.market_input_checks() else existing_measures | NEW_MEASURES

    def series(self, family):
        return [
            name
            for name, measure_family in self.catalog().items()
            if measure_family == family
        ]

    def pairs(self):
        return [
            (family, *pair)
            for family in FAMILIES
            for pair in pairwise(self.series(family))
        ]

    def groups(self):
        sums = defaultdict(Counter)
        for _, attributes, values in self.updated_history():
            group = attributes[1] or "0", attributes[2] or "0"
            sums[group].update({name: value or 0 for name, value in values.items()})
        return sums

    def market_cell_summary(self):
        for row_no, attributes, values in self.updated_history():
            totals = map(values.get, ("W8910_UE_all", "Bev_W8910", "Tob_W8910"))
            yield row_no, *attributes[:3], *totals

    def pair_catalog(self):
        names = list(self.catalog())
        for family, a, b in self.pairs():
            yield names.index(a) + 1, f"{a} vs {b}", family, f"% {a} vs {b}", family

    def market_dashboards(self):
        for (group, sums), (family, a, b) in product(
            self.groups().items(), self.pairs()
        ):
            labels = f"{a} vs {b}", family, f"% {a} vs {b}", family
            yield *group, *labels, sums[a] - sums[b], _relative_change(
                sums[a], sums[b], 100
            ) or 0

    def market_cell_long(self):
        rows = self.updated_history()
        fill_values = [
            "0" if any(column) else None for column in zip(*(row[1] for row in rows))
        ]
        for (row_no, attributes, values), (name, family) in product(
            rows, self.catalog().items()
        ):
            if (values.get(name) or 0) > 0:
                filled_attributes = (
                    text or fill_value
                    for text, fill_value in zip(attributes, fill_values)
                )
                yield row_no, *filled_attributes, name, values[name], family or "0"

    def market_contributions(self):
        groups = self.groups()
        for name in self.series("FMCG"):
            total = sum(sums[name] for sums in groups.values())
            for group, sums in groups.items():
                yield *group, f"{name}_UniContri", (
                    sums[name] / total * 100 if total else None
                )

    def market_region_figures(self):
        sum_columns = [
            name for family in FAMILIES for name in self.series(family)
        ] + list(COUNT_HEADERS)
        pairs = self.pairs()
        shares = list(self.market_contributions())
        for group, sums in self.groups().items():
            metrics = [
                *((name, sums[name]) for name in sum_columns),
                (
                    "% CBA Growth",
                    _relative_change(sums["CBA_CURR_YR"], sums["CBA_PREV_COUNTS"], 1),
                ),
                *((f"{a} vs {b}", sums[a] - sums[b]) for _, a, b in pairs),
                *(
                    (f"% {a} vs {b}", _relative_change(sums[a], sums[b], 100))
                    for _, a, b in pairs
                ),
                *(share[2:] for share in shares if share[:2] == group),
            ]
            yield from (
                (*group, position, *metric)
                for position, metric in enumerate(metrics, 1)
            )


def compute_market_consolidation(data_dir):
    """Yield the expected rows of ``market_consolidation``."""
    sums_by_key = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for market_id, market in sorted(load_markets(data_dir).items()):
        for (_, attributes, values), pair in product(
            market.updated_history(), market.pairs()
        ):
            sums = sums_by_key[attributes[2] or "0", attributes[3] or "0", *pair][
                market_id
            ]
            sums[:] = [
                total + (values.get(name) or 0) for total, name in zip(sums, pair[1:])
            ]
    for key, market_sums in sums_by_key.items():
        before, after = map(sum, zip(*market_sums.values()))
        abs_deltas = {
            market_id: round(abs(a - b), 6) for market_id, (a, b) in market_sums.items()
        }
        top_market_id = max(abs_deltas, key=abs_deltas.get)
        yield *key, len(market_sums), before, after, _relative_change(
            before, after, 100
        ) or 0, top_market_id


def _get_cell(cells, position):
    return cells[position] if position < len(cells) else None


def _parse_float(text):
    try:
        number = float(text)
    except (TypeError, ValueError):
        return None
    return (
        number
        if set(text) <= set("0123456789+-.eE ") and math.isfinite(number)
        else None
    )


def _relative_change(value, baseline, scale):
    return (value / baseline - 1) * scale if baseline else None
