"""Pure Python reference implementations of the workbook queries, used to verify results on the sample data."""

import datetime
import io
import re
import zipfile
from functools import partial
from xml.dom import minidom

from tests.inputs import day

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
PADDING = " \t\r\n\xa0"


def header_row(file: dict) -> int:
    return {"real_fx": 2, "bands": 7}.get(file["folder"], 12)


def read_sheet(file: dict) -> dict[int, dict[int, object]]:
    """Read the string, numeric and date cells of a workbook's first sheet, keyed by row and column."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"] or b""))
    except zipfile.BadZipFile:
        return {}

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def map_attributes(nodes, key_attr, value_attr):
        return {
            node.getAttribute(key_attr): node.getAttribute(value_attr) for node in nodes
        }

    targets = map_attributes(
        find_elements("_rels/workbook.xml.rels", "Relationship"), "Id", "Target"
    )
    formats = {
        "14": "yyyy",
        **map_attributes(
            find_elements("styles.xml", "numFmt"), "numFmtId", "formatCode"
        ),
    }
    styles = [
        formats.get(xf.getAttribute("numFmtId"), "")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]

    sheet = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(get_text(cell, "v"))]
        elif cell.getAttribute("t") == "inlineStr":
            value = get_text(cell, "t")
        elif "yy" in styles[int(cell.getAttribute("s") or 0)]:
            value = datetime.date(1899, 12, 30) + datetime.timedelta(
                int(float(get_text(cell, "v")))
            )
        else:
            value = float(get_text(cell, "v"))
        address = cell.getAttribute("r")
        if value != "":
            sheet.setdefault(int(address[1:]), {})[
                ord(address[0]) - ord("A") + 1
            ] = value
    return sheet


def extract_typed_cells(files: list[dict]) -> list[dict]:
    cells = []
    for file in files:
        sheet = read_sheet(file)
        for row_no in (number for number in sheet if number > header_row(file)):
            for col_no, value in sheet[row_no].items():
                header = sheet.get(header_row(file), {}).get(col_no)
                value_col = {
                    str: "text_value",
                    datetime.date: "date_value",
                    float: "number_value",
                }[type(value)]
                cell_key = {
                    "file_id": file["file_id"],
                    "row_no": row_no,
                    "col_no": col_no,
                }
                cells.append(
                    {
                        **cell_key,
                        "header": header if isinstance(header, str) else None,
                        value_col: value,
                    }
                )
    return cells


def extract_dated_rows(
    files: list[dict], rules: list[dict], layout: str, required: set[str]
) -> list[dict]:
    """Return rows with a valid date from a layout's files, in sheet order, with their file's fields."""
    records = []
    for file in (file for file in files if file["folder"] == layout):
        for row_no, fields in (
            _extract_named_rows(
                file, partial(_match_header_target, rules, layout), required
            )
            or []
        ):
            if date := _as_date(fields.pop("fecha")):
                numbers = {name: _as_number(value) for name, value in fields.items()}
                records.append({**file, "row_no": row_no, "obs_date": date, **numbers})
    return records


def real_fx_indices(files: list[dict], rules: list[dict]) -> list[dict]:
    return extract_dated_rows(files, rules, "real_fx", {"fecha"})


def fx_bands(files: list[dict], rules: list[dict]) -> list[dict]:
    rows = extract_dated_rows(
        files, rules, "bands", {"fecha", "banda_inferior", "banda_superior"}
    )
    return list(
        {(row["file_id"], row["obs_date"]): row for row in reversed(rows)}.values()
    )


def get_cpi_files(files: list[dict]) -> list[dict]:
    """Return the CPI workbooks, oldest first."""
    patterns = {
        "downloads": r"SeriesReport.*\.xlsx",
        "project": r"(?i)SeriesReport.*\.xlsx",
    }
    cpi_files = [
        f
        for f in files
        if f["folder"] in patterns
        and re.fullmatch(patterns[f["folder"]], f["file_name"])
    ]
    return sorted(cpi_files, key=lambda file: (file["modified_at"], file["file_id"]))


def get_latest_cpi_files(files: list[dict]) -> list[dict]:
    by_priority = sorted(
        get_cpi_files(files), key=lambda file: file["folder"] == "downloads"
    )
    return list({file["entity"]: file for file in by_priority}.values())


def merge_price_levels(files: list[dict], history: list[dict]) -> list[dict]:
    """Upsert each file's price levels into the historical levels, in file order."""
    levels = {
        (row["entity"], row["period"]): {"us_cpi": row["value"], "origin": "history"}
        for row in history
        if (row["grain"], row["series"]) == ("month", "us_cpi")
        and _as_number(str(row["value"])) is not None
    }
    for file in files:
        for _, fields in (
            _extract_named_rows(file, lambda header: header, {"Year", "Jan"}) or []
        ):
            year = _as_number(fields["Year"])
            for month_no, month_name in enumerate(MONTHS, 1):
                value = _as_number(fields.get(month_name))
                if (
                    year
                    and year.is_integer()
                    and 1000 <= year <= 9999
                    and value is not None
                ):
                    level = {
                        "us_cpi": value,
                        "origin": "workbook",
                        "file_id": file["file_id"],
                    }
                    levels[file["entity"], datetime.date(int(year), month_no, 1)] = (
                        level
                    )
    return [
        {"entity": entity, "period": period, **level}
        for (entity, period), level in levels.items()
    ]


def summarize_ingested_files(files: list[dict], rules: list[dict]) -> list[dict]:
    """Return counts and the outcome for each file with a known layout. Also accepts day/month/year dates."""
    summaries = []
    for file, rows in _rows_by_layout(files, rules):
        dates, dropped_counts = [], []
        for _, fields in rows or []:
            date = (
                _as_year(fields.pop("Year"))
                if "Year" in fields
                else _parse_date(fields.pop("fecha"))
            )
            names = [
                name for name, value in fields.items() if _as_number(value) is not None
            ]
            if date:
                dates += [
                    (
                        date.replace(month=MONTHS.index(name) + 1)
                        if name in MONTHS
                        else date
                    )
                    for name in names
                ]
            else:
                dropped_counts.append(len(names))
        outcome = (
            "rejected"
            if rows is None
            else "partial" if sum(dropped_counts) else "loaded" if dates else "empty"
        )
        counts = {
            "n_rows": len(rows or []),
            "n_undated": len(dropped_counts),
            "n_observations": len(dates),
        }
        date_range = {
            "first_date": min(dates, default=None),
            "last_date": max(dates, default=None),
        }
        summaries.append(
            {
                **file,
                "outcome": outcome,
                "n_values_lost": sum(dropped_counts),
                **counts,
                **date_range,
            }
        )
    return summaries


def merge_workbooks_into_history(
    files: list[dict], rules: list[dict], history: list[dict]
) -> list[dict]:
    """Upsert the values of all sheets into the history, ordered by date, file and row."""
    updates = []
    for file, rows in _rows_by_layout(files, rules):
        seen_dates = set()
        for row_no, fields in rows or []:
            date = (
                _as_year(fields.pop("Year"))
                if "Year" in fields
                else _parse_date(fields.pop("fecha"))
            )
            numbers = {
                name: _as_number(value)
                for name, value in fields.items()
                if _as_number(value) is not None
            }
            if (
                not date
                or not numbers
                or (file["folder"] == "bands" and date in seen_dates)
            ):
                continue
            seen_dates.add(date)
            for name, value in numbers.items():
                series, obs_date = (
                    ("us_cpi", date.replace(month=MONTHS.index(name) + 1))
                    if name in MONTHS
                    else (name, date)
                )
                updates.append(
                    (
                        obs_date,
                        file["modified_at"],
                        file["file_id"],
                        row_no,
                        file["entity"],
                        series,
                        value,
                    )
                )

    key_cols = ("entity", "grain", "series", "period")
    cells = {
        tuple(map(row.get, key_cols)): {"value": _as_number(str(row["value"]))}
        for row in history
    }
    for date, _, file_id, row_no, entity, series, value in sorted(updates):
        cell = {"value": value, "file_id": file_id, "row_no": row_no, "obs_date": date}
        cells[entity, "month", series, date.replace(day=1)] = cell
        if series.startswith("banda_"):
            cells[entity, "day", series, date] = cell
    return [dict(zip(key_cols, cell_key), **cell) for cell_key, cell in cells.items()]


def _rows_by_layout(files, rules):
    required = {
        "real_fx": {"fecha"},
        "bands": {"fecha", "banda_inferior", "banda_superior"},
    }
    for file in files:
        if file["folder"] in required:
            yield file, _extract_named_rows(
                file,
                partial(_match_header_target, rules, file["folder"]),
                required[file["folder"]],
            )
    for file in get_cpi_files(files):
        yield file, _extract_named_rows(
            file, lambda header: header in ("Year", *MONTHS) and header, {"Year", "Jan"}
        )


def _match_header_target(rules, layout, header):
    label = str(header).strip(PADDING).lower()
    for rule in sorted(rules, key=lambda rule: rule["priority"]):
        matches = (
            label == rule["pattern"]
            if rule["match_mode"] == "equals"
            else rule["pattern"] in label
        )
        if rule["layout"] == layout and matches:
            return rule["target"]


def _as_year(value):
    year = _as_number(value)
    return (
        datetime.date(int(year), 1, 1)
        if year and year.is_integer() and 1000 <= year <= 9999
        else None
    )


def _parse_date(value):
    try:
        return (
            _as_date(value)
            or datetime.datetime.strptime(str(value).strip(PADDING), "%d/%m/%Y").date()
        )
    except ValueError:
        return None


def _extract_named_rows(file, resolve_header, required):
    sheet = read_sheet(file)
    reversed_headers = sorted(sheet.get(header_row(file), {}).items(), reverse=True)
    columns = {
        resolve_header(header): col_no
        for col_no, header in reversed_headers
        if resolve_header(header)
    }
    if not required <= set(columns):
        return None
    data_row_nos = sorted(row_no for row_no in sheet if row_no > header_row(file))
    return [
        (row_no, {name: sheet[row_no].get(col_no) for name, col_no in columns.items()})
        for row_no in data_row_nos
    ]


def _as_number(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(PADDING)
    ):
        return float(value.strip(PADDING))
    return value if isinstance(value, float) else None


def _as_date(value):
    if isinstance(value, str) and re.fullmatch(
        r"\d{4}-\d\d(-\d\d([T ].*)?)?", value.strip(PADDING)
    ):
        try:
            return day(value.strip(PADDING))
        except ValueError:
            return None
    return value if isinstance(value, datetime.date) else None
