"""Tests for decoding and parsing workbooks. The corrupt files are synthetic."""

import datetime
import os
from dataclasses import replace

from macroloom.catalog import STANDARD_HEADER_RULES
from macroloom.jobs.workbook_store import WorkbookStore
from macroloom.plans import sheets
from macroloom.sources.tables import Tables
from tests.inputs import NOON, day, write_tables, rows, monthly_history_rows, workbook
from tests.spreadsheets import xlsx, xlsx_from_xml

VALUE_COLUMNS = ("text_value", "date_value", "number_value")


def test_scan_handles_all_cell_types(spark, tmp_path):
    shared_strings = "<si><t> Head </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    sheet_xml = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2"><v>2024</v></c></row>
        <row r="4">
            <c r="A4" t="s"><v>1</v></c><c r="B4" t="inlineStr"><is><t>12</t></is></c>
            <c r="C4" s="1"><v>45292.75</v></c><c r="D4" s="2"><v>45292</v></c>
            <c r="E4" s="3"><v>1.5E-3</v></c><c r="F4" s="4"><v>0.5</v></c>
            <c r="G4"><f>1+1</f><v>2</v></c><c r="H4" t="str"><f>A1</f><v>text</v></c>
            <c r="I4" t="b"><v>1</v></c><c r="J4" t="e"><v>#N/A</v></c><c r="K4" s="1"/>
            <c r="L4" t="s"><v>2</v></c><c r="M4" s="1"><v>1e30</v></c><c r="AA4" t="d"><v>2024-01-02T00:00:00</v></c>
        </row>
        <row><c/><c><v>7</v></c></row>"""
    data_dir = write_tables(
        tmp_path,
        workbooks=[workbook(xlsx_from_xml(sheet_xml, shared_strings), "real_fx")],
    )
    assert rows(
        sheets.scan_workbooks(spark, data_dir),
        "row_no",
        "col_no",
        "header",
        *VALUE_COLUMNS
    ) == [
        (4, 1, " Head ", "rich", None, None),
        (4, 2, None, "12", None, None),
        (4, 3, None, None, day("2024-01-01"), None),
        (4, 4, None, None, day("2024-01-01"), None),
        (4, 5, None, None, None, 0.0015),
        (4, 6, None, None, None, 0.5),
        (4, 7, None, None, None, 2.0),
        (4, 8, None, "text", None, None),
        (4, 27, None, None, day("2024-01-02"), None),
        (5, 2, None, None, None, 7.0),
    ]


def test_scan_supports_1904_date_system(spark, tmp_path):
    content = xlsx_from_xml(
        '<row r="3"><c s="1"><v>1</v></c></row>',
        properties='<workbookPr date1904="1"/>',
    )
    cells = sheets.scan_workbooks(
        spark, write_tables(tmp_path, workbooks=[workbook(content, "real_fx")])
    )
    assert rows(cells, "date_value") == [(day("1904-01-02"),)]


def test_corrupt_files_are_skipped_and_reported(spark, tmp_path, output):
    valid_xlsx = xlsx([[1.0]], first_row=3)
    valid_row_xml = '<row r="3"><c><v>1</v></c></row>'
    corrupt_contents = [
        None,
        b"",
        b"<html>",
        valid_xlsx[:-40],
        xlsx_from_xml(valid_row_xml + "<row>"),
        xlsx_from_xml(valid_row_xml + '<row><c t="s"><v>5</v></c></row>'),
        xlsx_from_xml(valid_row_xml + '<row r="9999999999"><c><v>5</v></c></row>'),
    ]
    files = [
        workbook(content, "real_fx", file_id)
        for file_id, content in enumerate([valid_xlsx, *corrupt_contents])
    ]
    cells = sheets.scan_workbooks(
        spark, write_tables(tmp_path, workbooks=files), output.root.path
    )
    assert rows(cells, "file_id", "number_value") == [(0, 1.0)]
    assert rows(output.latest().load("unreadable_files"), "file_id") == [
        (n + 1,) for n in range(len(corrupt_contents))
    ]


def test_single_byte_corruption_does_not_fail_job_or_change_values(
    spark, tmp_path, output
):
    valid_xlsx = xlsx([[1.0]], first_row=3)
    files = [
        workbook(
            valid_xlsx[:i] + bytes([valid_xlsx[i] ^ 0xFF]) + valid_xlsx[i + 1 :],
            "real_fx",
            i,
        )
        for i in range(len(valid_xlsx))
    ]
    cells = sheets.scan_workbooks(
        spark, write_tables(tmp_path, workbooks=files), output.root.path
    )
    assert set(rows(cells, "number_value")) == {(1.0,)}
    assert cells.count() + output.latest().load("unreadable_files").count() == len(
        valid_xlsx
    )


def test_real_fx_columns_follow_header_rules(spark, tmp_path):
    sheet = [
        [
            "Notas",
            " Período\n",
            "\tITCRM ",
            "Chile y Brasil",
            "ITCRM Brasil",
            "ITCRM (var.)",
            "Fecha de carga",
        ],
        ["x", day("2024-01-02"), 1.0, " 2.5 ", 3.0, 4.0, day("2030-01-01")],
        [None, "2024-01-02", "s/d", day("2024-01-01")],
        [None, 45293.0, 5.0],
        [None, "A footer"],
    ]
    indices = sheets.real_fx_indices(
        spark, write_tables(tmp_path, workbooks=[workbook(xlsx(sheet, 2), "real_fx")])
    )
    assert rows(indices, "row_no", "obs_date", "itcrm", "tcr_brasil", "tcr_chile") == [
        (3, day("2024-01-02"), 1.0, 2.5, None),
        (4, day("2024-01-02"), None, None, None),
    ]


def test_fx_bands_keep_first_row_per_date_and_require_all_columns(
    spark, tmp_path, output
):
    sheet = [
        ["Superior", "Fecha", "Inferior"],
        [20.0, day("2024-01-02")],
        [30.0, day("2024-01-02"), 10.0],
    ]
    files = [
        workbook(xlsx(sheet, 7), "bands", 1),
        workbook(xlsx([row[1:] for row in sheet], 7), "bands", 2),
        workbook(xlsx(sheet, 8), "bands", 3),
    ]
    bands = sheets.fx_bands(
        spark, write_tables(tmp_path, workbooks=files), output.root.path
    )
    assert rows(bands) == [(1, "a", day("2024-01-02"), None, 20.0)]
    assert rows(output.latest().load("rejected_files"), "file_id", "problem") == [
        (2, "missing columns: banda_superior"),
        (3, "missing columns: fecha,banda_inferior,banda_superior"),
    ]


def test_preferred_folder_takes_precedence_over_newer_file(spark, tmp_path):
    later = NOON + datetime.timedelta(days=1)
    files = [
        workbook(None, "downloads", 1),
        workbook(None, "downloads", 2),
        workbook(None, "project", 3, modified_at=later),
        workbook(None, "downloads", 4, "b", "seriesreport.xlsx", later),
        workbook(None, "project", 5, "b", "SERIESREPORT.XLSX"),
        workbook(None, "project", 6, "c", "SeriesReport.xlsx.bak"),
    ]
    selected_files = sheets.pick_latest_file(
        spark, write_tables(tmp_path, workbooks=files)
    )
    assert rows(selected_files, "entity", "file_id", "n_candidates") == [
        ("a", 2, 2),
        ("b", 5, 1),
    ]


def test_latest_workbook_is_merged_into_cpi_history(spark, tmp_path):
    sheet = [
        ["Year", "Jan", "Feb", "Mar", "HALF1"],
        [2023.0, None, 9.0, 103.0, 1.0],
        ["2023.0", None, 102.0],
        [23.0, 1.0],
    ]
    files = [
        workbook(xlsx(sheet, 12), "downloads", n, entity)
        for n, entity in enumerate("ab")
    ]
    files.append(workbook(b"cut", "downloads", 9, "b"))
    history = monthly_history_rows("us_cpi", [100.0, 101.0]) + monthly_history_rows(
        "us_cpi", [100.0, None], "b"
    )
    levels = sheets.cpi_history(
        spark, write_tables(tmp_path, workbooks=files, series_history=history)
    )
    assert rows(levels) == [
        ("a", day("2023-01"), 100.0, "history"),
        ("a", day("2023-02"), 102.0, "workbook"),
        ("a", day("2023-03"), 103.0, "workbook"),
        ("b", day("2023-01"), 100.0, "history"),
    ]


def test_stored_sheets_are_validated_against_required_columns(spark, tmp_path, output):
    def make_cell(sheet_id, row_no, col_no, text):
        position = {"sheet_id": sheet_id, "row_no": row_no, "col_no": col_no}
        return {
            **position,
            "entity": "a",
            "layout": "cpi",
            "cell_text": text,
            "is_date": False,
        }

    cells = [
        make_cell(1, 12, 1, "Year"),
        make_cell(1, 12, 2, "Jan"),
        make_cell(1, 13, 1, "2024"),
        make_cell(1, 13, 2, "5"),
    ]
    cells += [
        make_cell(2, 12, 1, "Year "),
        make_cell(2, 12, 2, "Jan"),
        make_cell(3, 1, 1, "A preamble"),
    ]
    validation_results = sheets.require_columns(
        spark, write_tables(tmp_path, sheet_cells=cells), output.root.path
    )
    assert rows(validation_results.drop("entity", "layout")) == [
        (1, True, "", 1),
        (2, False, "Year", 0),
        (3, False, "Year,Jan", 0),
    ]
    assert rows(output.latest().load("accepted_cells"), "sheet_id") == [(1,)] * 4
    assert rows(output.latest().load("rejected_cells"), "sheet_id") == [
        (2,),
        (2,),
        (3,),
    ]


def test_workbooks_can_be_read_from_raw_xlsx_files(spark, tmp_path):
    path = tmp_path / "workbooks" / "São Tomé" / "downloads" / "SeriesReport (1).xlsx"
    path.parent.mkdir(parents=True)
    path.write_bytes(xlsx([["Year", "Jan"], [2024.0, 5.0]], 12))
    os.utime(path, (0, NOON.replace(tzinfo=datetime.UTC).timestamp()))
    data_dir = write_tables(tmp_path, series_history=[])

    files = Tables(spark, data_dir).read("workbooks")
    assert rows(files, "folder", "file_name", "modified_at") == [
        ("downloads", path.name, NOON)
    ]
    assert rows(sheets.cpi_history(spark, data_dir)) == [
        ("São Tomé", day("2024-01"), 5.0, "workbook")
    ]


HAND_FILLED_BANDS = [
    ["Fecha", "Inferior", "Superior", "Notas"],
    [day("2024-01-02"), 1.0, "s/d"],
    ["31/1/2024 ", 2.0, 3.0, 99.0],
    ["01.02.2024", 4.0, 5.0],
    [None, 6.0],
    [None, None, None, "A footer"],
]


def test_loader_accepts_date_patterns_and_reports_undated_rows(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, workbooks=[workbook(xlsx(HAND_FILLED_BANDS, 7), "bands")]
    )
    bands = sheets.fx_bands(
        spark, data_dir, output.root.path, date_patterns=["DD.MM.YYYY"]
    )
    assert rows(bands, "obs_date", "banda_inferior") == [
        (day("2024-01-02"), 1.0),
        (day("2024-02-01"), 4.0),
    ]
    assert rows(output.latest().load("undated_rows")) == [
        (1, "a", 9, "31/1/2024 ", 2),
        (1, "a", 11, None, 1),
    ]


def test_store_loads_all_layouts_into_one_table_and_deduplicates_files(
    spark, tmp_path, output
):
    files = [
        workbook(xlsx(HAND_FILLED_BANDS, 7), "bands", 1),
        workbook(
            xlsx(
                [
                    ["Year", "Jan", "Mar", "Jan"],
                    ["2023.0", 7.0, 8.0, 9.0],
                    ["1/1/2023"],
                ],
                12,
            ),
            "project",
            2,
        ),
        workbook(
            xlsx([["Fecha", "ITCRM"], [day("2024-01-02"), "s/d"]], 2), "real_fx", 3
        ),
        workbook(xlsx([row[:2] for row in HAND_FILLED_BANDS], 7), "bands", 4),
        workbook(b"made-up damage", "real_fx", 5),
        workbook(None, "downloads", 6, file_name="Other.xlsx"),
    ]
    store = WorkbookStore(replace(output, merge_every=2), ["D/M/YYYY"])
    for step, batch in enumerate([files[:2], files]):
        store.load(
            Tables(spark, write_tables(tmp_path / str(step), workbooks=batch)).read(
                "workbooks"
            ),
            STANDARD_HEADER_RULES,
        )

    assert rows(store.files().drop("entity", "problem")) == [
        (1, "partial", 5, 3, 3, 3, day("2024-01-02"), day("2024-01-31")),
        (2, "loaded", 2, 1, 2, 0, day("2023-01"), day("2023-03")),
        (3, "empty", 1, 0, 0, 0, None, None),
        *((file_id, "rejected", 0, 0, 0, 0, None, None) for file_id in (4, 5)),
    ]
    assert rows(store.observations().drop("entity")) == [
        ("banda_inferior", day("2024-01-02"), 1.0, 1, 8),
        ("banda_inferior", day("2024-01-31"), 2.0, 1, 9),
        ("banda_superior", day("2024-01-31"), 3.0, 1, 9),
        ("us_cpi", day("2023-01"), 7.0, 2, 13),
        ("us_cpi", day("2023-03"), 8.0, 2, 13),
    ]
    assert rows(store.quarantine().drop("entity")) == [
        (1, 10, "01.02.2024", [("banda_inferior", 4.0), ("banda_superior", 5.0)]),
        (1, 11, None, [("banda_inferior", 6.0)]),
        (1, 12, None, []),
        (2, 14, "1/1/2023", []),
    ]
    assert rows(store.versions.latest().load("rejected_files"), "file_id") == [
        (4,),
        (5,),
    ]
