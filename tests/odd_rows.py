"""A small dataset of edge-case rows. All values, including malformed text, are synthetic."""

import json
from datetime import date, datetime
from math import inf, nan

from tablewright.sources import schemas

INVALID_DATES = [
    "2024-02-30",
    "2024-3-01",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03",
    "",
    "0000-01-01",
]
SPECIAL_CHARS_TEXT = ' Say "hi", \\ then\tleave\nnow\r\n🎧 '

# In the test time zone, daylight saving time skips 00:00-01:00 on this date.
DST_GAP_TIMESTAMP = datetime(2024, 9, 8, 0, 30)


def _make_request(timestamp, endpoint, status=200, millis=100, user="u1", method="GET"):
    return timestamp, endpoint, method, status, millis, user, "192.0.2.1"


_NOON = datetime(2024, 9, 9, 12)

SERVER_LOGS = [
    _make_request(datetime(2024, 9, 7, 23, 45), "/a"),
    _make_request(DST_GAP_TIMESTAMP, "/a", status=400),
    _make_request(datetime(2024, 9, 8, 1, 0), "/A", status=399),
    _make_request(datetime(2024, 9, 8, 1, 30, 1), "/a/", status=None, method="get"),
    # The mean of these 200 response times is exactly 1.005.
    *[_make_request(_NOON, "/half", millis=1, user="u2")] * 199,
    _make_request(_NOON, "/half", millis=2, user="U2"),
    _make_request(_NOON, None, status=500, millis=7, user=None, method=None),
    _make_request(_NOON, "", millis=-5, user=""),
    _make_request(_NOON, "/untimed", millis=None),
    _make_request(_NOON, '/find?q="a,b"', status=503, millis=None, user="u3"),
    _make_request(datetime(2024, 9, 8, 0, 10), "/bridge"),
    _make_request(DST_GAP_TIMESTAMP, "/a", status=400),
]

SHOP_ORDERS = [
    *[(1, "c1", "Ann", "pen", "Office", 2, 1.5, "2024-01-05", "X", 3)] * 3,
    (1, "c1", "Ann", "pen", "Office", 3, 1.5, None, "X", 5),
    (2, "c1", "ANN", "ink", "Office", -1, None, "2024-01-05", "X", -4),
    (2, "c1", "ANN", "ink", "Office", -1, nan, "2024-01-05", "X", -4),
    (3, "c1", "Ann", None, "office", None, 8.0, "2024-04-01", None, None),
    (4, None, None, "pen", "Office", 1, 1000.0, "2024-01-06", "X", 1000),
    (5, None, None, "Pen", None, 1, None, "1900-01-01", "X", 3),
    (6, "c2", "Bo", "kit", None, 1, None, "1900-01-01", "", None),
    (7, "c2", "Bo", "kit", None, 1, 9.0, "1970-01-01", "X", None),
    (8, "c3", "Cy", "box", "Unpriced", 4, None, "2024-02-29", "X", 3),
    (9, "c3", "Cy", SPECIAL_CHARS_TEXT, "Office", 1, 6.0, "2024-03-01", "X", 0),
    (10, "", "", "", "", 0, 0.0, "0001-01-01", "", 0),
    *[(11, "c4", "Di", "pen", "Toys", 1, 2.0, day, "X", 1) for day in INVALID_DATES],
    (1, "c1", "Ann", "pen", "Office", 2, 1.5, "2024-01-05", "X", 3),
]

_AGES = [17.0, 17.5, 25.0, 35.0, 45.0, 55.0, 65.0, 65.1, -3.0, inf, nan, None]
USER_PROFILES = [
    (f"u{n}", [None, "", "a@example.org"][n % 3], age) for n, age in enumerate(_AGES)
]

_SLEEP_HOURS = [
    "7.5h",
    "7,5H",
    "-1h",
    ".5h",
    "8.h",
    "about 6 hours",
    "no data",
    "",
    "٧h",
    None,
]
USER_HEALTH = [
    *[
        (f"u{n}", "2024-03-01", 60.0, 90.0, _SLEEP_HOURS[n % 10], n * 10 - 10)
        for n in range(13)
    ],
    *[("u1", "2024-03-05", nan, None, "7h", None)] * 2,
    ("u1", "2024-03-05", 0.0, 80.0, "9h", 100),
    *[("u2", day, 1.0, 1.0, "1h", 1) for day in INVALID_DATES],
]

SUPPLEMENT_USAGE = [
    *[("u1", "2024-03-05", "Zinc", 500.0, "MG", True, 1)] * 2,
    ("u1", "2024-03-05", None, 500.0, "mg ", False, 1),
    ("u1", "2024-03-05", "No intake", None, None, None, None),
    ("u1", "2024-03-09", "Zinc", 2.0, "g", True, 1),
    ("u2", "2024-03-01", "Iron", nan, "Milligrams", False, 99),
    ("u3", "2024-03-01", "Iron", 5.0, "mcg", False, 0),
    ("nobody", "2024-03-02", "Iron", 5.0, "milligram", False, 0),
    *[("u2", day, "Zinc", 1.0, "mg", True, 1) for day in INVALID_DATES],
]

_AUTHOR_AND_NARRATOR = "Writtenby:A,Writtenby:B", "Narratedby:N"
_RATING_TEXT = "4.5 out of 5 stars1,204 ratings"
AUDIOBOOKS = [
    (
        9,
        "Tide",
        *_AUTHOR_AND_NARRATOR,
        "1 hr",
        "01-01-69",
        "ENGLISH",
        _RATING_TEXT,
        "1,156.00",
    ),
    (
        2,
        "Tide",
        *_AUTHOR_AND_NARRATOR,
        "1 hr",
        "31-12-68",
        "english",
        "Not rated yet",
        "1,156.00",
    ),
    (3, "Tide", *_AUTHOR_AND_NARRATOR, "1 hr", "soon", "old NORSE", None, "1,156.00"),
    (
        4,
        "Tide",
        *_AUTHOR_AND_NARRATOR,
        "60 mins",
        None,
        "élvish",
        "5 out of 5 stars1 rating",
        "1156",
    ),
    (
        5,
        "TIDE",
        *_AUTHOR_AND_NARRATOR,
        "Less than 1 minute",
        "29-02-00",
        "",
        "",
        "Free",
    ),
    (6, None, None, None, None, None, None, None, None),
    (7, None, None, None, None, "29-02-01", None, None, None),
    (
        8,
        SPECIAL_CHARS_TEXT,
        "NA",
        "null",
        "2 hrs and 5 mins",
        "05-06-07",
        " x",
        "x 3 ratings",
        "0",
    ),
    (1, "#1\\", '"', "", "to be announced", "1-1-20", "NaN", "007", "free"),
    (
        10,
        "long " * 5000,
        *_AUTHOR_AND_NARRATOR,
        "3 mins",
        "10-10-10",
        "\U0001f3a7",
        "～",
        "1.2.30",
    ),
]

GROCERY_SALES = [
    (1, 1, "2024-01-05", 10000.0),
    (2, 1, "2023-01-06", 10000.25),
    (3, 1, "2024-02-02", None),
    (4, 1, "2024-02-09", nan),
    (5, 2, None, 90000.0),
    (6, 2, "", 30000.5),
    (7, 2, "2024-03-01", 0.0),
    (8, 2, "2024-03-08", -5.0),
    (2**63 - 1, 3, "2024-03-08", 1e9),
    (-(2**63), 3, "2024-03-08", inf),
]


def _make_store_extras(row_index, is_holiday, dept, cpi):
    return {"row_index": row_index, "is_holiday": is_holiday, "dept": dept, "cpi": cpi}


STORE_EXTRAS = [
    _make_store_extras(1, 0, 1, 200.125) | {"temperature": 20.0, "store_type": "A"},
    *[_make_store_extras(2, 1, 1, nan)] * 2,
    _make_store_extras(2, 0, 2, None),
    *[_make_store_extras(row_index, 0, 1, 210.0) for row_index in (3, 4, 5, 6)],
    _make_store_extras(7, 2, 3, 1.005),
    _make_store_extras(8, 1, 3, -0.001),
    _make_store_extras(99, 0, 1, 0.0),
]


def _make_contact(
    row_id, client_id, job, education, answer, month, day, price_index=93.2
):
    client_fields = row_id, client_id, 30, job, "single", education, answer, answer
    return *client_fields, month, day, 60, 1, 0, "success", price_index, 4.8, answer


BANK_MARKETING = [
    _make_contact(7, 1, "lab.tech.", "basic.4y", "yes", "may", 31),
    _make_contact(1, 1, "unknown", "unknown", "Yes", "FEB", 29),
    _make_contact(2, 2, "", "Unknown", "yes ", "may ", 1, price_index=nan),
    _make_contact(3, 5, "lab_tech_", "basic_4y", "no", "sept", 1),
    _make_contact(4, -5, SPECIAL_CHARS_TEXT, None, "unknown", "Dec", 0),
    _make_contact(5, 3, "NaN", "none", "yes", "jan", 2**40),
    _make_contact(6, 4, "clerk", "none", "no", "Jun", 5),
    {"row_id": 8, "client_id": 2},
]

_HIRE_DATE = date(2020, 2, 29)
_MANAGERS = {
    1: None,
    2: 1,
    3: 2,
    4: 404,
    5: 4,
    6: 6,
    7: 6,
    8: 9,
    9: 10,
    10: 8,
    11: 8,
    12: 11,
}
_DEPARTMENTS = [0, 1, None, 77]
EMPLOYEES = [
    *[
        (n, f"E{n % 5}", _DEPARTMENTS[n % 4], manager, _HIRE_DATE)
        for n, manager in _MANAGERS.items()
    ],
    (13, None, 0, 13, None),
]

SALARIES = [
    *[(2, 100, date(2024, 12, 31))] * 2,
    (2, 101, date(2024, 12, 31)),
    (2, 900, date(2025, 1, 1)),
    (3, None, date(2024, 6, 1)),
    (3, 50, date(2020, 1, 1)),
    (5, 70, None),
    (8, 10, date(2020, 1, 1)),
    (12, -5, date(2020, 1, 1)),
    (13, None, None),
    (404, 1, date(2020, 1, 1)),
]

_MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[{}]",
    '{"a":1',
    '{"a":1} x',
    "{}{}",
    "{'a':1}",
    "<html>",
]
_COUNTRY = {
    "name": {"common": "Zé", "official": 'The "Zé"'},
    "capital": ["Port", "Hill"],
    "region": "North",
    "population": 5_000_000_000,
    "area": 12,
    "languages": {"zz": "Zed", "aa": "Ay"},
    "currencies": {"ZZZ": {"name": "zinc"}, "AAA": {"name": "amber"}},
    "cca3": "ZEE",
}
_PLANT = {
    "period": "2024-01",
    "state": {"id": "Q"},
    "plant": {"name": "{Dam}", "owner": {"name": "Öl"}},
    "capability": {"summer": {"value": 3}, "winter": {"value": None}},
    "sectors": ["b", "a"],
    "outages": [{"days": 1, "cause": "ice"}],
}
_BODIES = {
    "countries": [
        json.dumps(_COUNTRY),
        json.dumps(_COUNTRY, indent=2, ensure_ascii=False),
        json.dumps(
            _COUNTRY | {"name": None, "capital": "Port", "population": "5", "area": "1"}
        ),
        json.dumps(
            _COUNTRY
            | {"capital": [], "languages": {}, "population": 5.0, "cca3": "zee"}
        ),
        json.dumps(
            {"currencies": {"B": {}, "A": {"name": "a"}}, "region": "", "area": -1.5}
        ),
        json.dumps(
            {"languages": ["x"], "currencies": "coin", "region": "South", "cca3": ""}
        ),
        " {} ",
        *_MALFORMED_JSON,
    ],
    "electricity_capability": [
        json.dumps(_PLANT),
        json.dumps(_PLANT | {"sectors": [], "plant": None, "source": {}}, indent=1),
        json.dumps({"a.b": 1, "a": {"b": None, "": {'it\'s "so"': True}}, "Period": 7}),
        '{"deep":' * 12 + "1.5" + "}" * 12,
        *_MALFORMED_JSON,
    ],
    "electricity_sales": [
        '2024-07,QA,"North, ""Isles""",RS,residential,10.5,cents',
        '2024-07,QA,North,RS,"residential","-11",NA',
        "2024-07,QA,North,RS,residential,N/A,cents",
        "2024-7,NA,North,TR,transportation,1234567890123456789,",
        "7,QB,North,TR,transportation,1,cents\n",
        ",QB,North,TR,transportation,1,cents",
        "2024-07,QA,North,RS,Residential,1,cents",
        *[
            f"2024-07,QA,North,RS,residential,{n},c"
            for n in ("1e3", "+1", "1.", " 1", "na")
        ],
        *[
            f"2024-07,QA,{name},RS,residential,1,c"
            for name in ('No"rth', '"North', '"N"x', "a,b")
        ],
        "2024-07,QA",
        "",
        None,
    ],
    "smartphones": [
        'acme,"Max 6.5""",19999,8.5,2.4,5000,8,6.5,droid',
        "acme,Mini,9999,,2.0,3000,4,5.5,droid",
        "NA,Mini,null,7,2.0,3000,4,5.5,Droid",
        "acme,Free,0,7,NaN,3000,4,5.5,droid",
        "acme,Flat,5000,7,2.0,,4,5.5,droid",
        'acme,Bare,5000,7,2.0,3000,4,5.5,""',
        "acme,Odd,5000,7,2.0,3000,four,5.5,droid",
        "acme,Short,5000",
    ],
    "Countries": ["{}", None],
}
LANDED_RECORDS = [
    (n, feed, f"{feed}/batch.txt", datetime(2024, 1 + n * 5 % 12, 8, 0, 30), body)
    for n, (feed, body) in enumerate(
        (f, body) for f, bodies in _BODIES.items() for body in bodies
    )
]

LOOKUPS = [
    (schemas.NATION, [(0, "Sales"), (1, "Legal"), (2, "Vacant")]),
    (schemas.REGION, [(0, "Sleep"), (1, "Focus")]),
]

TABLES = [
    (schemas.SERVER_LOGS, SERVER_LOGS),
    (schemas.SHOP_ORDERS, SHOP_ORDERS),
    (schemas.USER_PROFILES, USER_PROFILES),
    (schemas.USER_HEALTH, USER_HEALTH),
    (schemas.SUPPLEMENT_USAGE, SUPPLEMENT_USAGE),
    (schemas.AUDIOBOOKS, AUDIOBOOKS),
    (schemas.SELLER_LISTINGS, [(*row[:5], row[-1]) for row in AUDIOBOOKS]),
    (schemas.GROCERY_SALES, GROCERY_SALES),
    (schemas.STORE_EXTRAS, STORE_EXTRAS),
    (schemas.BANK_MARKETING, BANK_MARKETING),
    (schemas.EMPLOYEES, EMPLOYEES),
    (schemas.SALARIES, SALARIES),
    (schemas.LANDED_RECORDS, LANDED_RECORDS),
]
