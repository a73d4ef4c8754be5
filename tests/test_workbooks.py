from cellwave.plans.ingest import scan_workbooks
from cellwave.sources import xlsx
from cellwave.sources.workbooks import (
    parse_mapping_lists,
    read_blocks,
    sheet_cells,
    unreadable_workbooks,
)
from tests.support.compare import assert_same_rows
from tests.support.files import workbook, xlsx_bytes, xlsx_from_xml
from tests.support.tables import create_df


def read_workbook_blocks(spark, *contents):
    return read_blocks(
        create_df(spark, "workbooks", [workbook(*item) for item in enumerate(contents)])
    )


def test_read_sheets_parses_all_cell_types():
    shared_strings_xml = (
        '<si><t xml:space="preserve"> Café </t></si>'
        "<si><r><rPr><b/></rPr><t>North </t></r><r><t>Urban</t></r><rPh><t>guide</t></rPh></si>"
        "<si><t/></si>"
    )
    cells_xml = (
        '<c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c>'
        '<c r="E3"><v>101</v></c><c><f>E3/2</f><v>5.05E1</v></c>'
        '<c t="str"><f>A1</f><v>12</v></c><c t="e"><v>#DIV/0!</v></c><c t="b"><v>1</v></c>'
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c><c r="AB3" s="4"/>'
    )
    rows_xml = f'<row r="2"><c r="A2"/></row><row r="3">{cells_xml}</row>'
    content = xlsx_from_xml({"Tab": rows_xml}, shared_strings_xml)

    ((row_no, texts, numbers),) = xlsx.read_sheets(content)["Tab"]

    assert row_no == 3
    assert texts[:4] == [" Café ", "North Urban", None, None]
    assert texts[4:] == ["101", "5.05E1", "12", None, "1", "a\rb_x000D_"]
    assert numbers == [None] * 4 + [101, 50.5] + [None] * 4


def test_large_sheet_round_trips_exactly(spark):
    rows = [[f"{row}:{column}" for column in range(row % 60 + 1)] for row in range(500)]
    cells_df = sheet_cells(read_workbook_blocks(spark, xlsx_bytes(Long=rows)))
    assert_same_rows(cells_df, [(0, "Long", *row) for row in enumerate(rows, 1)])


def test_corrupt_workbooks_are_skipped_without_affecting_valid_ones(spark):
    # These workbooks are intentionally corrupted.
    valid_file = xlsx_bytes(Tab=[["a"]])
    corrupt_files = [
        b"",
        b"PSU,WAVE",
        valid_file[:-40],
        valid_file[:80] + bytes(20) + valid_file[100:],
        xlsx_from_xml({"Sound": '<row r="1"><c><v>1</v></c></row>', "Cut": "<row"}),
        xlsx_from_xml({"Tab": '<row r="1"><c t="s"><v>5</v></c></row>'}),
        xlsx_from_xml({"Tab": '<row r="1"><c r="ZZZZZZZ1"><v>5</v></c></row>'}),
        xlsx_from_xml({}),
    ]
    blocks_df = read_workbook_blocks(spark, valid_file, *corrupt_files)
    assert_same_rows(sheet_cells(blocks_df), [(0, "Tab", 1, ["a"])])
    assert unreadable_workbooks(blocks_df).count() == len(corrupt_files)


def test_mapping_list_requires_exactly_one_code_header(spark):
    header = [
        "Label",
        " X_ToolOutput\t",
        "A_ToolOutput",
        "B_ToolOutput",
        "a",
        None,
        "Columns",
    ]
    content = xlsx_bytes(
        MAP=[header, [" North", 101, "a", "b", "c", "d", "\xa0W1 ", " FMCG"]]
    )
    assert_same_rows(
        parse_mapping_lists(read_workbook_blocks(spark, content)),
        [(0, "geo", 2, "101", " North"), (0, "catalog", 2, "W1", " FMCG")],
    )


def test_scan_workbooks_reads_selected_sheet_and_reports_unreadable_files(
    spark, tmp_path, destination
):
    source_dir = tmp_path / "workbooks"
    source_dir.mkdir()
    (source_dir / "market_3 summary.xlsx").write_bytes(
        xlsx_bytes(MAP=[["a"]], Notes=[["b"]])
    )
    (source_dir / "market_4 summary.xlsx").write_bytes(b"not a workbook")

    cells_df = scan_workbooks(spark, str(tmp_path), destination.folder, sheet="Notes")

    assert_same_rows(cells_df, [(3, "Notes", 1, ["b"])])
    unreadable_df = destination.snapshot("unreadable_workbooks").read()
    assert_same_rows(unreadable_df.drop("reason"), [(4, "market_4 summary.xlsx")])
