"""Plain Python reference implementations of the file jobs, used to verify the Spark results."""

import gzip
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from decimal import Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin

from hazelot.functions.csv_text import NULL_MARKERS
from hazelot.schemas import AIR_FILE_SCHEMA, CAR_FILE_SCHEMA
from tests.support import read_table_rows, utc

FIXED_NOW = utc("2025-02-03")


@dataclass
class CsvFile:
    header: list
    records: list
    texts: list

    def row(self, fields):
        values = [None if field in NULL_MARKERS else field for field in fields] + [
            None
        ] * len(self.header)
        return {name: values[self.header.index(name)] for name in self.header}

    @property
    def read(self):
        return [fields for fields in self.records if len(fields) <= len(self.header)]

    @property
    def rows(self):
        return [self.row(fields) for fields in self.read]


def parse_csv(content, normalize_column=str):
    """Parse CSV bytes into a header and records, or return None if the file is unreadable."""
    try:
        text = content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    records = []
    raw_records = []
    fields = [""]
    start = 0
    pos = 0
    state = "start"
    while pos <= len(text):
        character = text[pos : pos + 1]
        if state == "quoted":
            if not character:
                return None
            if text[pos : pos + 2] == '""':
                fields[-1] += '"'
                pos += 1
            elif character == '"':
                state = "plain"
            else:
                fields[-1] += character
        elif character in ("\n", "") or text[pos : pos + 2] == "\r\n":
            if pos > start:
                records.append(fields)
                raw_records.append(text[start:pos])
            pos += character == "\r"
            fields, start, state = [""], pos + 1, "start"
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state == "start":
            state = "quoted"
        else:
            fields[-1] += character
            state = "plain"
        pos += 1
    return (
        CsvFile(
            [normalize_column(name) for name in records[0]],
            records[1:],
            raw_records[1:],
        )
        if records
        else None
    )


def parse_float(text):
    is_number = text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if is_number else None


def parse_integer(text):
    if parse_float(text) is None or not -(2**63) <= Decimal(text) < 2**63:
        return None
    return int(Decimal(text)) if Decimal(text) == int(Decimal(text)) else None


def parse_date(text, pattern):
    try:
        return (
            date(*map(int, text.split("-")))
            if text and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def parse_date_in_range(text):
    parsed_date = parse_date(text, r"\d{4}-\d\d?-\d\d?")
    return (
        parsed_date
        if parsed_date and date(1677, 9, 22) <= parsed_date <= date(2262, 4, 11)
        else None
    )


def pollution_category(color_id):
    if color_id is None or color_id >= 4:
        return "Very High"
    return "High" if color_id >= 3 else "Moderate" if color_id >= 2 else "Very Low"


def compute_price_per_mile(price, mileage):
    if price is None or mileage is None:
        return None
    return (
        price / mileage
        if mileage
        else math.copysign(math.inf, price) if price else math.nan
    )


def read_archive_files(data_dir, table, suffixes=".csv"):
    files = {
        row["file_name"]: row["content"] for row in read_table_rows(data_dir, table)
    }
    return {name: content for name, content in files.items() if name.endswith(suffixes)}


def read_pending_files(data_dir, table, dataset):
    processed = {
        row["file_name"]
        for row in read_table_rows(data_dir, "transformed_files")
        if row["dataset"] == dataset
    }
    return {
        name: content
        for name, content in read_archive_files(data_dir, table).items()
        if f"transformed_{name}" not in processed
    }


def has_unparseable_values(file, columns, parse):
    return any(
        row.get(name) is not None and parse(row[name]) is None
        for row in file.rows
        for name in columns
    )


def build_report_row(name, file, status, rows_kept):
    record_count, parsed_count = (len(file.records), len(file.read)) if file else (0, 0)
    return {
        "file_name": name,
        "status": status,
        "records": record_count,
        "over_long": record_count - parsed_count,
        "rows_kept": rows_kept,
    }


def air_file_status(file):
    if not file:
        return "unreadable"
    if "date" not in file.header:
        return "no_date_column"
    return (
        "bad_color"
        if has_unparseable_values(file, ["pm25_color_id"], parse_float)
        else "ok"
    )


def clean_air_rows(files):
    parsers = {
        "string": lambda text: text,
        "double": parse_float,
        "date": parse_date_in_range,
    }
    result = []
    for name, content in files.items():
        file = parse_csv(content)
        for row in file.rows if air_file_status(file) == "ok" else []:
            if parsed_date := parse_date_in_range(row["date"]):
                typed_row = {
                    column: parsers[dtype](row.get(column))
                    for column, dtype in AIR_FILE_SCHEMA.items()
                }
                category = (
                    pollution_category(typed_row["pm25_color_id"])
                    if "pm25_color_id" in row
                    else None
                )
                date_parts = {
                    "year": parsed_date.year,
                    "month": parsed_date.month,
                    "day": parsed_date.day,
                }
                result.append(
                    {
                        "file_name": name,
                        **typed_row,
                        **date_parts,
                        "pm25_category": category,
                    }
                )
    return result


def air_transform(data_dir):
    return clean_air_rows(read_pending_files(data_dir, "pm25_files", "pm25"))


def air_report(data_dir):
    return [
        build_report_row(
            name,
            file := parse_csv(content),
            air_file_status(file),
            len(clean_air_rows({name: content})),
        )
        for name, content in read_archive_files(data_dir, "pm25_files").items()
    ]


def parse_raw_rows(files, columns):
    return [
        {"file_name": name, **{column: row.get(column) for column in columns}}
        for name, content in files.items()
        if (file := parse_csv(content))
        for row in file.rows
    ]


def air_union(data_dir):
    return parse_raw_rows(read_archive_files(data_dir, "pm25_files"), AIR_FILE_SCHEMA)


def rejected_air_records(files):
    result = []
    for name, content in files.items():
        if air_file_status(file := parse_csv(content)) == "ok":
            for record_no, (fields, text) in enumerate(
                zip(file.records, file.texts), 1
            ):
                has_extra_fields = len(fields) > len(file.header)
                if has_extra_fields or not parse_date_in_range(
                    file.row(fields)["date"]
                ):
                    reason = "over_long" if has_extra_fields else "bad_date"
                    result.append(
                        {
                            "file_name": name,
                            "record_no": record_no,
                            "reason": reason,
                            "record": text,
                        }
                    )
    return result


def air_quarantine(data_dir):
    return rejected_air_records(read_archive_files(data_dir, "pm25_files"))


def infer_narrowest_type(values):
    type_checks = {
        "bigint": lambda text: re.fullmatch(r"[+-]?[0-9]+", text)
        and parse_integer(text) is not None,
        "double": lambda text: parse_float(text) is not None,
        "date": lambda text: parse_date(text, r"\d{4}-\d\d-\d\d"),
    }
    return next(
        (
            dtype
            for dtype, is_valid in type_checks.items()
            if values and all(map(is_valid, values))
        ),
        "string",
    )


def build_cumulative_batches(data_dir, cutoff):
    """Return two numbered batches of air-quality files: those modified before ``cutoff``, then all files."""
    initial_names = {
        row["file_name"]
        for row in read_table_rows(data_dir, "pm25_files")
        if row["modified_at"] < utc(cutoff)
    }
    files = read_archive_files(data_dir, "pm25_files")
    return [
        (
            1,
            {name: content for name, content in files.items() if name in initial_names},
        ),
        (2, files),
    ]


def inferred_appends(data_dir):
    result = []
    for load_no, files in build_cumulative_batches(data_dir, "2024-01-01"):
        values_by_column = defaultdict(lambda: defaultdict(list))
        for name, content in files.items():
            file = parse_csv(content)
            for row in file.rows if air_file_status(file) == "ok" else []:
                if parsed_date := parse_date_in_range(row["date"]):
                    row |= {
                        "date": parsed_date,
                        "year": parsed_date.year,
                        "month": parsed_date.month,
                        "day": parsed_date.day,
                    }
                    row |= (
                        {
                            "pm25_category": pollution_category(
                                parse_float(row["pm25_color_id"])
                            )
                        }
                        if "pm25_color_id" in row
                        else {}
                    )
                    for column in (column for column in row if row[column] is not None):
                        values_by_column[column][name].append(str(row[column]))
        for column, values_by_file in values_by_column.items():
            dtype = infer_narrowest_type(
                [text for values in values_by_file.values() for text in values]
            )
            for name, values in values_by_file.items():
                numbers = [
                    parse_float(text)
                    for text in values
                    if parse_float(text) is not None
                ]
                metadata = {
                    "load_no": load_no,
                    "file_name": name,
                    "column_name": column,
                    "column_type": dtype,
                }
                stats = {
                    "filled": len(values),
                    "number_sum": sum(numbers) if numbers else None,
                }
                max_text = max(
                    (text for text in values if parse_float(text) is None), default=None
                )
                result.append(metadata | stats | {"max_text": max_text})
    return result


def inferred_types(data_dir):
    result = []
    for name, content in read_archive_files(data_dir, "pm25_files").items():
        file = parse_csv(content)
        for position, column in enumerate(file.header if file else []):
            raw_values = [
                fields[position] for fields in file.read if position < len(fields)
            ]
            values = [text for text in raw_values if text not in NULL_MARKERS]
            metadata = {"file_name": name, "position": position, "column_name": column}
            result.append(
                metadata
                | {"inferred_type": infer_narrowest_type(values), "filled": len(values)}
            )
    return result


def header_drift(data_dir):
    result = []
    datasets = {
        "pm25": ("pm25_files", AIR_FILE_SCHEMA, str),
        "cars": ("car_files", CAR_FILE_SCHEMA, normalize_car_column),
    }
    for dataset, (table, schema, normalize_column) in datasets.items():
        files_by_header = {}
        for name, content in read_archive_files(data_dir, table).items():
            if file := parse_csv(content, normalize_column):
                files_by_header.setdefault(tuple(file.header), []).append(name)
        result += [
            {
                "dataset": dataset,
                "header": ",".join(header),
                "files": len(names),
                "first_file": min(names),
                "missing_columns": ",".join(sorted(set(schema) - set(header))),
                "extra_columns": ",".join(sorted(set(header) - set(schema))),
            }
            for header, names in files_by_header.items()
        ]
    return result


class AnchorParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.hrefs = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        self.hrefs += [
            value or "" for name, value in attrs if tag == "a" and name == "href"
        ][:1]


def file_name_from_href(href):
    return href.rpartition("/")[2].strip().replace("pm_data_hourly-", "")


def page_links(data_dir):
    return [
        {"page_id": page["page_id"], "pos": pos, "href": href}
        for page in sorted(
            read_table_rows(data_dir, "portal_pages"), key=lambda page: page["page_id"]
        )
        for pos, href in enumerate(
            AnchorParser((page["body"] or b"").decode("utf-8", "replace")).hrefs
        )
    ]


def download_plan(data_dir):
    decisions = dict.fromkeys(
        read_archive_files(data_dir, "pm25_files", ""), "present"
    ) | {"data_dictionary.csv": "dictionary"}
    result = []
    for link in reversed(page_links(data_dir)):
        if link["href"].endswith("csv"):
            name = file_name_from_href(link["href"])
            result.append(
                link | {"file_name": name, "decision": decisions.get(name, "fetch")}
            )
            decisions.setdefault(name, "superseded")
    return result


def resolve_downloads(data_dir):
    """Map each new file name to its URL and response body. The body is None if the download failed."""
    page_urls = {
        page["page_id"]: page["url"]
        for page in read_table_rows(data_dir, "portal_pages")
    }
    bodies = {
        row["url"]: row["body"]
        for row in read_table_rows(data_dir, "portal_responses")
        if row["status"] == 200
    }
    links = [link for link in download_plan(data_dir) if link["decision"] == "fetch"]
    urls = {
        link["file_name"]: urljoin(page_urls[link["page_id"]], link["href"])
        for link in links
    }
    return {name: (url, bodies.get(url)) for name, url in urls.items()}


def extract(data_dir):
    return [
        {
            "file_name": name,
            "url": url,
            "outcome": "failed" if body is None else "downloaded",
            "size_bytes": None if body is None else len(body),
            "sha256": None if body is None else hashlib.sha256(body).hexdigest(),
        }
        for name, (url, body) in resolve_downloads(data_dir).items()
    ]


def air_end_to_end(data_dir):
    new_files = {
        name: body
        for name, (_, body) in resolve_downloads(data_dir).items()
        if body is not None and name.endswith(".csv")
    }
    return get_latest_features(
        clean_air_rows(read_archive_files(data_dir, "pm25_files") | new_files),
        "0001-01-01",
        "2024-03-01",
    )


def transformed_loads(data_dir):
    result, features_by_station, bounds = (
        [],
        {},
        ["0001-01-01", "2024-02-01", "2024-03-01"],
    )
    for run_no, files in build_cumulative_batches(data_dir, "2024-02-01"):
        loaded_rows = clean_air_rows(files)
        counts = Counter(row["station_id"] for row in loaded_rows)
        features_by_station |= {
            row["station_id"]: row
            for row in get_latest_features(
                loaded_rows, *bounds[run_no - 1 : run_no + 1]
            )
        }
        result += [
            {"run_no": run_no} | row | {"rows_loaded": counts[station]}
            for station, row in features_by_station.items()
        ]
    return result


def get_latest_features(loaded_rows, start, end):
    counts = Counter(row["station_id"] for row in loaded_rows)
    candidates = {}
    for row in loaded_rows:
        if row["station_id"] is not None and re.fullmatch(
            r"([01][0-9]|2[0-3]):[0-5][0-9]", row["time"] or ""
        ):
            row["event_ts"] = datetime.combine(
                row["date"], time.fromisoformat(row["time"]), UTC
            )
            if utc(start) <= row["event_ts"] <= utc(end):
                candidates.setdefault(row["station_id"], []).append(row)

    def recency_key(row):
        sort_columns = [
            "event_ts",
            "file_name",
            "pm25_value",
            "pm25_aqi",
            "pm25_color_id",
        ]
        return [(row[name] is not None, row[name] or 0) for name in sort_columns]

    output_columns = [
        "station_id",
        "event_ts",
        "file_name",
        "pm25_color_id",
        "pm25_aqi",
        "pm25_value",
        "pm25_category",
    ]
    latest_rows = (max(rows, key=recency_key) for rows in candidates.values())
    return [
        {name: row[name] for name in output_columns}
        | {"rows_loaded": counts[row["station_id"]]}
        for row in latest_rows
    ]


def replace_republished(data_dir):
    responses = sorted(
        read_table_rows(data_dir, "portal_responses"), key=lambda row: row["url"]
    )
    remote_files = {
        file_name_from_href(row["url"]): row["body"]
        for row in responses
        if row["status"] == 200
    }
    result = []
    for name, content in read_archive_files(data_dir, "pm25_files").items():
        remote_content = remote_files.get(name, content)
        outcome = (
            "kept"
            if remote_content == content
            else (
                "replaced"
                if air_file_status(parse_csv(remote_content)) == "ok"
                else "rejected"
            )
        )
        before, after = (
            len(clean_air_rows({name: body}))
            for body in (content, remote_content if outcome == "replaced" else content)
        )
        result.append(
            {
                "file_name": name,
                "outcome": outcome,
                "rows_before": before,
                "rows_after": after,
            }
        )
    return result


def normalize_car_column(name):
    return "car_doors" if name.lower() == "doors" else name.lower()


def car_file_status(file):
    if not file:
        return "unreadable"
    violations = {
        "duplicate_column": len(set(file.header)) < len(file.header),
        "missing_column": not set(CAR_FILE_SCHEMA) <= set(file.header),
        "not_a_number": has_unparseable_values(
            file,
            [name for name, dtype in CAR_FILE_SCHEMA.items() if dtype != "string"],
            parse_float,
        ),
        "not_whole": has_unparseable_values(
            file,
            [name for name, dtype in CAR_FILE_SCHEMA.items() if dtype == "bigint"],
            parse_integer,
        ),
    }
    return next(
        (status for status, is_violated in violations.items() if is_violated), "ok"
    )


def parse_car_rows(name, file, bigint_parser):
    parsers = {
        "string": lambda text: text,
        "double": parse_float,
        "bigint": bigint_parser,
    }
    for row in file.rows:
        typed_row = {
            column: parsers[dtype](row.get(column))
            for column, dtype in CAR_FILE_SCHEMA.items()
        }
        price_per_mile = compute_price_per_mile(
            typed_row["price"], typed_row["mileage"]
        )
        yield {
            "file_name": name,
            **typed_row,
            "price_per_mile": price_per_mile,
            "event_timestamp": FIXED_NOW,
        }


def transformed_cars(files):
    result = []
    for name, content in files.items():
        file = parse_csv(content, normalize_car_column)
        if car_file_status(file) not in ("unreadable", "duplicate_column"):
            if not (
                {"price", "mileage"} <= set(file.header)
                and has_unparseable_values(file, ["price", "mileage"], parse_float)
            ):
                result += parse_car_rows(name, file, parse_float)
    return result


def loaded_cars(files):
    return [
        row
        | {
            "price_per_mile": (
                None if row["price"] == row["mileage"] == 0 else row["price_per_mile"]
            )
        }
        for name, content in files.items()
        if car_file_status(file := parse_csv(content, normalize_car_column)) == "ok"
        for row in parse_car_rows(name, file, parse_integer)
    ]


def car_transform(data_dir):
    return transformed_cars(read_pending_files(data_dir, "car_files", "cars"))


def car_report(data_dir):
    return [
        build_report_row(
            name,
            file := parse_csv(content, normalize_car_column),
            car_file_status(file),
            len(loaded_cars({name: content})),
        )
        for name, content in read_archive_files(data_dir, "car_files").items()
    ]


def car_table(data_dir):
    cars = loaded_cars(read_archive_files(data_dir, "car_files"))
    return [{name: car[name] for name in car if name != "file_name"} for car in cars]


def decompress_gzip(content):
    try:
        return gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return b""


def appended_cars(data_dir):
    decompressed = {
        name: decompress_gzip(content)
        for name, content in read_archive_files(
            data_dir, "car_files", ".csv.gz"
        ).items()
    }
    cars_by_file = {}
    for row in read_table_rows(data_dir, "car_listings") + loaded_cars(
        read_archive_files(data_dir, "car_files") | decompressed
    ):
        cars_by_file.setdefault(row.get("file_name", ""), []).append(row)
    result = []
    for name, cars in cars_by_file.items():
        prices, mileages = (
            [car[column] for car in cars if car[column] is not None]
            for column in ("price", "mileage")
        )
        mean_price = sum(prices) / len(prices) if prices else None
        max_mileage = max(mileages, default=None)
        result.append(
            {
                "file_name": name,
                "cars": len(cars),
                "mean_price": mean_price,
                "max_mileage": max_mileage,
            }
        )
    return result
