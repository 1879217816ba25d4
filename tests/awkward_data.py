"""A small test dataset of edge cases. All data, including the corrupt files, is synthetic."""

import gzip
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq

from hazelot.schemas import AIR_FILE_SCHEMA
from tests.support import create_arrow_table, utc

AIR_HEADER = ",".join(AIR_FILE_SCHEMA)
CAR_HEADER = "Brand,Model,Year,Engine_Size,Fuel_Type,Transmission,Mileage,Doors,Owner_Count,Price"
CAR_SCHEMA = (
    "brand string, model string, year bigint, engine_size double, fuel_type string, transmission string,"
    " mileage bigint, car_doors bigint, owner_count bigint"
)
READING_SCHEMA = (
    "reading_id bigint, source_file string, arrived_at timestamp, station_id string, name_th string,"
    " name_en string, area_th string, area_en string, station_type string, lat double, long double,"
    " date string, time string, pm25_color_id bigint, pm25_aqi bigint, pm25_value double"
)

TEXTS = [
    *[None, "", " ", " a ", "NA", "null", "ถนน", "\ufeffb"],
    *["a,b", 'say "hi"', '"', "a\nb", "a\r\nb", "a\r", "\\", "#x"],
]
STATIONS = ["hot"] * 8 + [
    "a",
    "A",
    "a ",
    "",
    "NA",
    "\uffee",
    "\U0001f600",
    None,
    *(f"s{n}" for n in range(9)),
]
DATES = [
    *[
        "2024-01-14",
        "2024-01-15",
        "2024-1-15",
        "2024-01-31",
        "2024-2-1",
        "2024-02-15",
        "2024-02-29",
    ]
    * 4,
    *["2024-03-01", "1969-12-31", "1970-01-01", "1677-09-22", "2262-04-11"],
    *[
        "1677-09-21",
        "2262-04-12",
        "2024-02-30",
        "2567-01-05",
        "2024",
        "2024-01-05\n",
        " 2024-01-05",
        "",
        None,
    ],
]
TIMES = [
    *["00:00", "00:30", "01:00", "01:31", "02:00", "22:00", "23:00", "23:59"] * 3,
    *["7:00", "24:00", "07:00\n", "", None],
]
VALUES = [None, -1.0, 0.0, 1e-7, 12.5, 37.25, 1e21, math.nan, math.inf, -math.inf]
LABELS = [
    "a",
    "a",
    "a",
    "B",
    "b",
    "",
    " a",
    "\xe9",
    "e\u0301",
    "\uffee",
    "\U0001f600",
    None,
]

AIR_FILES = {
    "plain.csv": f'{AIR_HEADER}\ns1,ถนน,"A, ""B""",x,"two\nlines",G,1.5,2e1,2024-02-29,07:00,2,30,12.5\n',
    "_hidden.csv": (
        "date,time,station_id,pm25_color_id,pm25_value\r\n2024-2-29,07:00,s1,3.5,\r\n\r\n2024-3-1,00:00,s2,,x"
    ),
    ".dot [1] 100% ใหม่.csv": (
        '\ufeff"date",station_id,time\n"2024-01-05",NA,01:00\n2024-01-05,"N/A"\n2024-03-01,s2,00:01\n'
    ),
    "a:b.csv": (
        "\n\ndate,date,year,pm25_category,station_id,time\n"
        "2024-1-5,junk,1999,mine,s3,23:59\nbad,2024-01-05\n2024-01-06\n"
    ),
    "ragged.csv": (
        'date,pm25_color_id\n2024-01-01,x,extra\n2024-01-02\n"2024-01-03"x,1\n2567-01-01,4\n,\n \n2024-01-02\n'
    ),
    "quotes.csv": 'station_id,date,name_en\n5" dish,2024-01-01,"a"b""c\n"",2024-01-01,"\r\n"\ns\r4,2024-01-01,x\r',
    "ties.csv": "station_id,date,time,pm25_value,pm25_aqi\ns5,2024-01-01,01:00,,9\ns5,2024-01-01,01:00,1,\n",
    "numbers.csv": (
        "a,b,c,d,e,f,date\n+1,1.,9223372036854775808,0001-01-01,0000-01-01, 1\n-0,.5e3,1,2024-02-29,,2,2024-01-01"
    ),
    "header only.csv": AIR_HEADER,
    "empty.csv": "",
    "blank.csv": "\r\n\n",
    "upper.csv": "DATE,PM25_COLOR_ID\n2024-01-01,x\n",
    "bad color.csv": "date,pm25_color_id\n2024-01-01,1\nnever,Infinity\n",
    "cut.csv": 'date,name_en\n2024-01-01,"never closed""\n',
    "legacy.csv": "date,name_th\n2024-01-01,ถนน\n".encode("tis-620"),
    "other.CSV": "date\n2024-01-01\n",
    "exportcsv": "date\n2024-01-01\n",
    "done.csv": "date\n2024-01-09\n",
    "cases.csv": "Date,date,Year,source_file,file_name,load,a.b,`\nTuesday,2024-01-02,2567,x,y,1,2.5,z\n",
    f"{'x' * 251}.csv": "date,station_id,time\n2024-01-10,long,10:00\n",
}

_CAR_CSV_ROWS = "".join(
    f"b{n % 3},m{n % 5},{2000 + n % 26},1.5,Petrol,Manual,{900 * n},4,1,{500 * (n % 26) + 900}\n"
    for n in range(52)
)
CAR_FILES = {
    "plain.csv": f"{CAR_HEADER}\n{_CAR_CSV_ROWS}",
    "_zero.csv": (
        f'{CAR_HEADER}\n"A, B",NA,2026,0,E,A,0,4.0,1e0,0\nA,,2020,1e999,E,A,0,4,1,-5\n'
        ",m,2020,2,E,A,9,4,1\n1,2,3,4,5,6,7,8,9,10,11\n"
    ),
    "limits.csv": f"{CAR_HEADER}\nA,m,,1,E,A,9223372036854775807,40e-1,0.0e99,-9223372036854775808.0\n",
    "too big.csv": f"{CAR_HEADER}\nA,m,2020,1,E,A,9223372036854775808,4,1,1\n",
    "fraction.csv": f"{CAR_HEADER}\nA,m,2020,1,E,A,5,4.00000000000000000000000000000000000000001,1,1\n",
    "words.csv": f"{CAR_HEADER}\nA,m,2020.5,1,E,A,5,4,1,1\nA,m,2020,big,E,A,5,4,1,1\n",
    "bad price.csv": f"{CAR_HEADER}\nA,m,2020,1,E,A,5,4,1,call us\n",
    "no mileage.csv": "PRICE,Brand,price_per_mile\ncall us,A,3\n7,B,3\n",
    "stamped.csv": f"Event_Timestamp,Price_Per_Mile,{CAR_HEADER},Paint\nlong ago,x,A,m,2020,1,E,A,8,4,1,2,red\n",
    "twice.csv": f"{CAR_HEADER},car_doors\n",
    "header only.csv": CAR_HEADER.upper(),
    "empty.csv": "",
    "packed.csv.gz": gzip.compress(f"\ufeff{CAR_HEADER}\n{_CAR_CSV_ROWS}".encode()),
    "broken.csv.gz": gzip.compress(f"{CAR_HEADER}\n{_CAR_CSV_ROWS}".encode())[:-9],
    "not packed.csv.gz": f"{CAR_HEADER}\n{_CAR_CSV_ROWS}",
    "done.csv": f"{CAR_HEADER}\nA,m,2020,1,E,A,5,4,1,11000\n",
    f"{'x' * 251}.csv": f"{CAR_HEADER}\nLong,m,2020,1,E,A,5,4,1,12000\n",
}

PAGES = [
    (
        "https://portal.example/data/index",
        b"""<a href="a/pm_data_hourly-new.csv">x</a><A class=x HREF='/b/ pm_data_hourly-pm_data_hourly-two.csv'>
        <!-- <a href="comment.csv"> --><script>if (a<b) "<a href='script.csv'>"</script>
        <style><a href=style.csv></style><img alt='<a href="alt.csv">'><abbr href=no.csv><area href="area.csv">
        <a title="1 > 0 href='no.csv'" data-href="no.csv" href = ../up.csv><a name=top><a href="">
        <a href="get?a=1&amp;f=/&#x71;uery.csv"><a href="x.CSV"><a href="x.csv "><a href="dead.csv">
        \xff<a href="/docs/data_dictionary.csv"><a href=//portal.example/plain.csv><a href="gone.csv">""",
    ),
    (
        "https://portal.example/data/index",
        b'<a\nhref="c/new.csv"/><a href="/docs/data_dictionary.csv"><a href="zero.csv">',
    ),
    ("https://portal.example/failed", None),
    ("https://portal.example/bare", b"no links < here"),
]

RESPONSES = [
    (
        "https://portal.example/data/a/pm_data_hourly-new.csv",
        200,
        b"date\n2020-01-01\n",
    ),
    (
        "https://portal.example/data/c/new.csv",
        200,
        b"date,time,station_id\n2024-02-29,07:00,s9\n",
    ),
    (
        "https://portal.example/b/ pm_data_hourly-pm_data_hourly-two.csv",
        200,
        b"<html>sorry</html>",
    ),
    (
        "https://portal.example/up.csv",
        200,
        b"date,time,station_id\n2024-02-29,07:00,s1\n",
    ),
    ("https://portal.example/data/get?a=1&f=/query.csv", 200, b"\xff"),
    ("https://portal.example/data/gone.csv", 404, b"gone"),
    ("https://portal.example/data/zero.csv", 200, b""),
    ("https://portal.example/plain.csv", 200, AIR_FILES["plain.csv"].encode()),
    ("https://portal.example/1/pm_data_hourly-ragged.csv", 200, b"nonsense"),
    ("https://portal.example/2/ragged.csv", 200, b"date\n"),
    ("https://portal.example/3/ragged.csv", 500, b"date\n2024-01-01\n"),
    ("https://portal.example/quotes.csv", 200, b'date\n"2024'),
    ("https://portal.example/cut.csv", 200, b"date\n2024-01-01\n2024-01-02\n"),
]


def readings(count=2500, seed=7):
    choice = random.Random(seed).choice
    arrival_times = [
        utc(text)
        for text in ("2024-01-14", "2024-01-15", "2024-02-01", "2024-02-20 00:00:00.5")
    ]
    rows = [
        (
            n,
            choice(["big.csv"] * 3 + ["a/b.csv", "a%2Fb.csv", "_x", "", "ใหม่ 1.gz"]),
            choice(arrival_times),
            choice(STATIONS),
        )
        + (
            *(choice(TEXTS) for _ in range(5)),
            choice(VALUES),
            choice(VALUES),
            choice(DATES),
            choice(TIMES),
        )
        + (
            choice([None, 0, 1, 2, 3, 4, 4, 5, 5]),
            choice([None, -1, 0, 50, 2**63 - 1]),
            choice(VALUES),
        )
        for n in range(-5, count)
    ]
    return rows + rows[::7] + [rows[11]] * 300


def cars(count, seed, labels=LABELS):
    choice = random.Random(seed).choice
    years = [1986, 2005, 2018, 2018, 2020, 2025, 2026, 2027, None]
    engine_sizes = [0.0, *[1.1, 2.0] * 4, math.nan, math.inf, None]
    fuel_types = [*["Petrol", "petrol"] * 4, None]
    return [
        (
            n - 3,
            choice(labels),
            choice(labels),
            choice(years),
            choice(engine_sizes),
            choice(fuel_types),
            "Manual",
        )
        + (choice([0, 1, 23, 23, 60000, 60000, -8, None]), 4, choice([1, 2, 3]))
        for n in range(count)
    ]


def write(folder):
    choice = random.Random(3).choice

    def write_parquet(name, schema, rows):
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")

    def build_file_rows(files):
        return [
            (
                name,
                utc("2024-01-25") + timedelta(days=n),
                content.encode() if isinstance(content, str) else content,
            )
            for n, (name, content) in enumerate(files.items())
        ]

    file_schema = "file_name string, modified_at timestamp, content binary"
    write_parquet("pm25_files", file_schema, build_file_rows(AIR_FILES))
    write_parquet("car_files", file_schema, build_file_rows(CAR_FILES))
    write_parquet(
        "portal_pages",
        "page_id bigint, url string, body binary",
        [(n, *page) for n, page in enumerate(PAGES)],
    )
    write_parquet("portal_responses", "url string, status int, body binary", RESPONSES)
    outputs = [
        ("transformed_done.csv", "pm25"),
        ("transformed_done.csv", "cars"),
        ("transformed_other.CSV", "pm25"),
        ("Transformed_plain.csv", "pm25"),
        ("transformed_ragged.csv", "cars"),
        ("transformed_plain.csv", "boats"),
    ]
    outputs = [(*output, utc("2024-01-01")) for output in outputs]
    write_parquet(
        "transformed_files",
        "file_name string, dataset string, modified_at timestamp",
        outputs,
    )
    write_parquet("pm25_readings", READING_SCHEMA, readings())
    stored_event_times = {
        "hot": "2024-02-15",
        "a": "2024-01-01",
        "A": "2262-04-11 23:59",
        "s1": "2024-02-16",
        "closed": "2023-01-01",
    }
    write_parquet(
        "stored_features",
        "station_id string, event_ts timestamp, pm25_color_id bigint, pm25_aqi bigint, pm25_value double",
        [
            (station, utc(event_time), choice([None, 1]), 7, 7.5)
            for station, event_time in stored_event_times.items()
        ],
    )
    end_times = ["2024-02-01", "2024-01-15", "2024-01-15", "1970-01-01"]
    end_times += ["2024-01-15 00:30", "2024-01-15 01:10:05.5", "2024-02-29 23:00"]
    write_parquet(
        "materialize_runs",
        "run_id bigint, end_ts timestamp",
        list(enumerate(map(utc, end_times))),
    )
    request_times = ["1500-01-01", "2024-01-15", "2024-01-20", "2400-01-01"]
    request_times += [
        "1969-12-31 23:59:59.5",
        "2024-01-15 00:29:59.9",
        "2024-02-01 01:00",
    ]
    requests = [
        (
            n,
            choice([*STATIONS, "closed", "unknown"]),
            choice([None, *map(utc, request_times)]),
        )
        for n in range(300)
    ]
    write_parquet(
        "feature_requests",
        "request_id bigint, station_id string, request_ts timestamp",
        requests + requests[::9],
    )
    prices = [None, 0, -3, 460, 500, 501, 12000, 12001, 10**15]
    listings = [(*car, choice(prices), utc("2025-01-01")) for car in cars(900, 1)]
    write_parquet(
        "car_listings",
        f"car_id bigint, {CAR_SCHEMA}, price bigint, event_timestamp timestamp",
        listings,
    )
    write_parquet(
        "car_inquiries",
        f"inquiry_id bigint, {CAR_SCHEMA}",
        cars(200, 2, [*LABELS, "new", "A"]),
    )
