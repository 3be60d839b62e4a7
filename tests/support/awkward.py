"""Small synthetic input tables covering ties, hot keys, duplicates, nulls and malformed text.

Values are drawn from low-cardinality domains so that collisions that are rare in crawled data occur frequently.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from ontime.schemas import (
    ARRIVAL_COLUMNS,
    DEPARTURE_COLUMNS,
    LIST_FIELDS,
    MOMENTS,
    ROUTE_COLUMNS,
)
from tests.support.awkward_pages import make_detail_page, make_list_page

CARRIERS = ["AAA", "AAA", "AAA", "BBB", "007", "a/b", "", "UNLISTED"]
AIRPORTS = [
    ("Hub Int'l", "HUB", "XHUB"),
    ("Hub Int'l", "HUB", "XHUB"),
    ("\u3000Hub Intl\u00a0", "HUB", "XHUB"),
    ("HUB INT'L", "OLD", "XHUB"),
    ("InInt'ltl  North", "NOR", "NOR"),
    ('Quote "x", \\ back\\', "001", "OLD"),
    ("Line\nbreak\r\nand\rreturn ", "LIN", ""),
    ("Intl", "", "XEMP"),
    ("機場 😀", "NA", None),
    (None, "NUL", "XNUL"),
]
ZONES = [
    ("HUB", "CST", "America/Chicago"),
    ("HUB", "CDT", "America/Chicago"),
    ("TPE", "CST", "Asia/Taipei"),
    ("LAX", "CDT", "America/Los_Angeles"),
    ("LAX", "PST", "America/Los_Angeles"),
]
DISTANCES = [
    "1500 km",
    "1,499 公里",
    "\u00a0932 mi",
    "4000 km\n",
    "5  km",
    "km",
    "",
    None,
]
BAD_CLOCKS = [
    None,
    "",
    "24:00",
    "9:05",
    "12:60",
    "12:30\n",
    " 12:30",
    "１２:３０",
    "--:--",
]
BAD_DATES = [
    None,
    "",
    "今天",
    "2025年 02月 30日",
    "2025年 11月  2日",
    "2025年 13月 1日",
    "2025年 11月 02日x",
]


def _make_sightings(rng: Random) -> list[dict]:
    rows = []
    for i in range(1200):
        hour = rng.choice(
            [*range(20, 28), 30, 31, 47, 48, 49, 50, 51, 75, 100, 123, 124]
        )
        offset = rng.choice(
            [timedelta(0), timedelta(minutes=30), timedelta(minutes=30, microseconds=1)]
        )
        row = {
            "row_id": i * 10**12 - 5,
            "corp": rng.choice(CARRIERS),
            "query_date": datetime(2025, 10, 3) + timedelta(hours=hour) + offset,
            "flight_no": rng.choice(["A1", "A1", "A1", " a1", "#2", "null", "", None]),
            "flight_type": rng.choice(["T1", "T1", "T1", "T1", "T2", "", None]),
            "link": rng.choice(
                [
                    "hidden",
                    "hidden",
                    None,
                    "",
                    *(f"L{rng.randrange(250)}" for _ in range(4)),
                ]
            ),
            "sync": rng.choice([0, 0, 1, None]),
        }
        for airport_columns in (DEPARTURE_COLUMNS, ARRIVAL_COLUMNS):
            rare_airport = (f"Field {hour}", f"F{hour}", f"F{hour + 1}")
            row |= dict(
                zip(
                    airport_columns,
                    rare_airport if rng.random() < 0.05 else rng.choice(AIRPORTS),
                )
            )
        rows += [row] * (40 if i == 7 else rng.choice([1] * 9 + [2]))
    return rng.sample(rows, len(rows))


def _records(rng: Random) -> list[dict]:
    def make_time(minute):
        return (
            rng.choice(BAD_CLOCKS)
            if rng.random() < 0.03
            else f"{minute // 60 % 24:02}:{minute % 60:02}"
        )

    def make_page_date():
        formats = [
            "2025年 11月 {:02}日 (星期日)",
            "\n\t2025年 11月 {}日\u00a0(x) ",
            "2025年 11月 {}日",
        ]
        return (
            rng.choice(BAD_DATES)
            if rng.random() < 0.04
            else rng.choice(formats).format(rng.randint(1, 2))
        )

    rows = []
    for i in range(2500):
        flight_type = rng.choice(["Wide", "Wide", "Wide", "Slow", "", None])
        row = {
            "record_id": i - 3,
            "corp": rng.choice(CARRIERS),
            "dt": date(2025, 10, 3)
            + timedelta(days=rng.choice([0, 0, 1, 2, 4, 9, 10, 30])),
            "fetched_at": datetime(2025, 10, 6)
            + timedelta(minutes=30 * rng.randrange(-200, 200)),
            "flight_no": rng.choice(
                ["A1", "A1", "A1", "a1", "B2", "C3", "", None, f"R{rng.randrange(40)}"]
            ),
            "flight_type": flight_type,
            "flight_company": "Air & Co",
            "fly_distance": rng.choice(DISTANCES),
            "departure_airport_code": rng.choice(
                ["HUB", "HUB", "HUB", "TPE", "LAX", "", None]
            ),
            "arrival_airport_code": rng.choice(
                ["HUB", "HUB", "HUB", "TPE", "LAX", "END", None]
            ),
            "departure_timezone": rng.choice(["CST", "CST", "CDT", "PST", "cst", None]),
            "arrive_timezone": rng.choice(["CST", "CST", "CDT", "PST", None]),
            "departure_date": make_page_date(),
            "arrival_date": make_page_date(),
            "link": (
                rng.choice(["hidden", None, ""])
                if rng.random() < 0.1
                else f"L{rng.randrange(2500)}"
            ),
        }
        for event in MOMENTS:
            scheduled_minute = 15 * rng.randrange(96)
            delays = [16, 30, 45, 60, 120] + (
                []
                if flight_type == "Slow"
                else [-30, -15, 0, 0, 0, 0, 0, 1, 15, 15] * 2
            )
            delay = (
                rng.choice([240, 720, -719])
                if rng.random() < 0.03
                else rng.choice(delays)
            )
            row |= {
                f"{event}_estimate": make_time(scheduled_minute),
                f"{event}_actual": make_time(scheduled_minute + delay),
            }
        if rng.random() < 0.1:
            row["landing_time_actual"] = None
        rows += [row] * rng.choice([1] * 9 + [2])
    return rng.sample(rows, len(rows))


def _make_files(rng: Random) -> list[dict]:
    paths = [
        "20250901_AAA_FlightList.csv",
        "a/b/20250902_B_B_FlightList.csv",
        "c/20250901_AAA_FlightList.csv",
    ] * 6
    paths += [
        "20250231_AAA_FlightList.csv",
        "x20250901_AAA_FlightList.csv",
        "20250901_AAA_FlightList.csv\n",
        "notes",
    ]
    values = [
        "plain",
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "",
        "NA",
        "na",
        "None",
        "機場",
        "\\",
    ]
    timestamps = [
        "2025-09-01 10:00:00",
        "2025-10-05 02:30:00",
        "2025-02-30 10:00:00",
        "2025-09-01 24:00:00",
        "2025-9-1",
        "",
    ]
    files = []
    for path in paths:
        header = rng.sample(["query_date", *LIST_FIELDS, "sync"], rng.randint(9, 11))
        line_ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "\ufeff", f"\ufeff{line_ending}"]))
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.randrange(8)):
            record = [
                rng.choice(timestamps if column == "query_date" else values)
                for column in header
            ]
            writer.writerow(
                rng.choice(
                    [record, record, record, record[:3], [*record, ""], ["", ""]]
                )
            )
            buffer.write(rng.choice(["", "", line_ending]))
        files.append(
            {
                "file_path": path,
                "csv_text": buffer.getvalue().removesuffix(
                    rng.choice(["", line_ending])
                ),
            }
        )
    files += [
        {"file_path": paths[0], "csv_text": text}
        for text in ["", "\ufeff", "\r\n\n", 'link\n \nx"y']
    ]
    return [{"file_id": i, **file} for i, file in enumerate(files)]


def _make_place_lookups() -> list[dict]:
    full_result = {
        "name": ' Café, "Zero"\n',
        "formatted_address": "",
        "adr_address": "<span class='a>b'>1 Quay &amp; Yard</span> &lt;b&gt; &#x6a5f;&eacute;",
        "formatted_phone_number": "001 555\u00a00100",
        "rating": 4,
        "user_ratings_total": 12,
        "geometry": {"location": {"lat": -1.5, "lng": 2}},
        "opening_hours": {
            "weekday_text": ["星期一: 09:00\u00a0–\t12:00", "星期二: 休息"]
        },
        "reviews": [{"time": 86399}, {"text": "no time"}, {"time": 1759622400}],
    }
    results = [
        full_result,
        {},
        None,
        {
            "name": "",
            "formatted_address": "Plain",
            "adr_address": "unused",
            "reviews": [],
            "geometry": {},
        },
        {
            "adr_address": "<span></span>",
            "reviews": [{"time": -1}],
            "opening_hours": {"weekday_text": [None]},
        },
        {
            "name": "NA",
            "adr_address": "",
            "opening_hours": {"weekday_text": ["星期一: 9", None]},
        },
    ]
    responses = [json.dumps({"result": result}) for result in results]
    responses += [
        None,
        "",
        "null",
        "[]",
        f"[{responses[0]}]",
        "7",
        responses[0][:-1],
        "{'result': {}}",
        " {} ",
        "{} x",
    ]
    cases = [(f"p{i % 12}", response) for i, response in enumerate(responses)]
    cases += [(place_id, responses[0]) for place_id in [None, "", "nan", "NaN", " "]]
    return [
        {
            "lookup_id": i,
            "ori_name": f"asked {i}",
            "place_id": place_id,
            "response": response,
        }
        for i, (place_id, response) in enumerate(cases)
    ]


def _make_place_hours() -> list[dict]:
    values = [
        "09:00 – 12:00, 22:00 – 02:00",
        "9:05-9:05",
        "\u3000休息 ",
        "24 小時營業",
        "0:00\u00a0–\t23:59",
        "",
    ]
    values += [
        "09:00 – 24:00",
        "上午9:00 – 12:00",
        "09:00 – 12:00,",
        "休息, 09:00-10:00",
        "1:00-2:00-3:00",
        "a: 1:00-2:00",
    ]
    schedules = [[f"星期一: {value}", "星期二: 10:00-10:20"] for value in values]
    schedules += [[], [None, None], [None, "星期一: 休息"], ["星期一 09:00–17:00"]]
    texts = [repr(entries) for entries in schedules] + [
        json.dumps(entries) for entries in schedules
    ]
    texts += [
        "",
        "0",
        "NaN",
        "NONE",
        " nan",
        "5",
        "['星期一: 休息'",
        "['星期一: 休息'] x",
        " [ 'a: 1:00-2:00' , ] ",
        "[1]",
    ]
    rows = [{"weekday_text": entries, "hours_number": 1.0} for entries in schedules]
    rows += [{"hours_text": text, "hours_number": 2.0} for text in texts]
    rows += [{"hours_number": hours} for hours in [8.5, 0.0, -3.0, float("nan"), None]]
    return [{"entry_id": i, **row} for i, row in enumerate(rows)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    hub = ("Hub", "HUB", "XHUB")
    north = ("North", "NOR", "NOR")
    raw_hub = AIRPORTS[0]
    routes = [
        dict(zip(ROUTE_COLUMNS, origin + destination))
        for origin, destination in [(hub, hub), (raw_hub, hub), (hub, north)]
    ]
    flight = {
        "flight_no": "S1",
        "corp": "AAA",
        "flight_type": "",
        "query_date": datetime(2025, 10, 5, 2, 30, 0, 7),
    }
    flight_ids = ["FLT_010", "FLT_9", "FLT_0009", "FLT_5000000000", "FLT_", "FLT_000"]
    airports = {
        "APT998": hub,
        "APT99": raw_hub,
        "APT099": AIRPORTS[2],
        "APT": ("Hub Intl", "HUB", "XHUB"),
        "A5": north,
    }
    polls = [
        {"corp": corp, "query_date": datetime(2025, 10, day, hour, minute)}
        for corp in ["AAA", "007", "", "UNLISTED"]
        for day, hour, minute in [
            (4, 1, 40),
            (4, 2, 0),
            (4, 2, 10),
            (5, 2, 30),
            (20, 0, 0),
        ]
    ]
    offsets = [0, 0, 20, 20, 40, 60, 30, -20, 2**31 - 1]
    return {
        "flight_list": _make_sightings(rng),
        "flight_info": _records(rng),
        "list_pages": [
            {
                "page_id": i,
                **rng.choice(polls),
                "page_offset": rng.choice(offsets),
                "html": make_list_page(rng),
            }
            for i in range(120)
        ],
        "detail_pages": [
            {
                "page_id": i,
                "corp": rng.choice(CARRIERS),
                "link": rng.choice(
                    [
                        "hidden",
                        f"L{rng.randrange(200, 300)}",
                        f"L{rng.randrange(200, 300)}",
                    ]
                ),
                "fetched_at": datetime(2025, 10, rng.randint(5, 7), 2, 30),
                "html": make_detail_page(rng),
            }
            for i in range(300)
        ],
        "list_files": _make_files(rng),
        "stored_flights": [
            {"flight_id": flight_id, "link": f"L{i}", **flight, **routes[i % 3]}
            for i, flight_id in enumerate(flight_ids)
        ],
        "stored_airports": [
            dict(zip(["apt_id", "airport", "code_1", "code_2"], [apt_id, *airport]))
            for apt_id, airport in airports.items()
        ],
        "stored_routes": [
            {"arl_id": f"ARL00{i}", **route} for i, route in enumerate(routes[:2])
        ],
        "carriers": [
            {"corp": corp, "corp_order": order, "company": corp}
            for order, corp in enumerate(
                ["BBB", "007", "IDLE", "AAA", "a/b", ""], start=-1
            )
        ],
        "airport_zones": [
            dict(zip(["airport_code", "abbrev", "zone_id"], zone)) for zone in ZONES
        ],
        "place_lookups": _make_place_lookups(),
        "place_hours": _make_place_hours(),
    }
