"""Small edge-case input tables. All data is synthetic.

Values are sampled from short lists so that nulls, duplicates, ties and boundary values often co-occur.
"""

from __future__ import annotations

import datetime
import random

from tests.support import day, parse_utc_timestamp

MARKETS = ["Austin", "Austin", "Boston", "LA"]
CITIES = [None, None, None, "", "Elm Vale", "elm vale ", "Ñandú", "Boston"]
AREAS = [
    None,
    "",
    " ",
    "78701",
    "78702",
    "Old Mill",
    " OLD MILL",
    "École",
    "école",
    "\U0001f335",
]
ROOM_TYPES = [
    None,
    *["Entire home"] * 2,
    " entire HOME",
    "Private room",
    "Hotel room",
    "Tent",
]
# The last two sort one way by code point and the other way in UTF-16.
NAMES = [
    None,
    "",
    'The "blue", room\nwith a view',
    "Loft",
    "loft ",
    "\U0000ff5e",
    "\U0001f335",
]
CAPTURE_TIMESTAMPS = [
    parse_utc_timestamp(text)
    for text in (
        "2020-01-31T23:30",
        "2020-02-01T00:10",
        "2020-02-01T00:20",
        "2020-11-30T12:00",
    )
]
LISTING_IDS = [None, -5, 0, 2**40, *range(1, 45)]
HOST_IDS = [None, -1, 2**41, *range(100, 260)]

CALENDAR_HEADER = "listing_id,date,available,price,minimum_nights,maximum_nights"

# Deliberately malformed CSV: byte-order marks, mixed line endings, invalid and missing fields.
EDGE_CASE_FILES = [
    (
        "listings",
        "Austin",
        "\N{BYTE ORDER MARK}"
        '"ID",Name,host_id,price,neighbourhood,last_review,permit,availability_365\r\n'
        '1,"Comma, ""quote""\r\nand\n\nbreaks",100,"$1,200.00",78701,2020-02-29,x,10\r\n'
        "\r\n"
        '2, outer spaces \\,101,12.5,078702,,"a,b",0\n'
        '2,stray quote 55",101,,,,,\n'
        '3,"",,,,,,\n'
        '3,"""",+7,-3,,,,5\n'
        ",no id,100,0,Ñandú,,,1\n"
        "4,bad day,100,1,,2021-02-30,,1\n"
        "4,bad price,100,n/a,,,,1\n"
        '"5\n",id with a break,100,1,,,,1\n'
        "6,too few\n"
        "7,too many,100,1,,,,1,1",
    ),
    ("listings", None, "name,id,host_id\nno market,8,100\n"),
    ("listings", "Boston", "id,name"),
    ("listings", "Boston", ""),
    (
        "calendar",
        "Austin",
        f"\n{CALENDAR_HEADER}\n"
        "1,2020-06-29,t,$10.00,1,30\n"
        "1,2020-06-29,FALSE,11,1,2147483647\n"
        '"2","2021-11-01","True","$1,000",,\n'
        "2,2021-11-02,yes,1,1,1\n"
        "2,2021-11-2,t,1,1,1\n"
        "2,2021-11-03,t,1e3,1,1\n"
        "2,2021-11-04,t,1,3.5,1\n"
        "2,2021-11-05,t,1, 3,1\n"
        "2,2021-11-06,t,$,1,1\n"
        "9223372036854775808,2021-11-07,t,1,1,1\n"
        ",,,,,\n"
        " \n"
        f"{CALENDAR_HEADER}\n",
    ),
    (
        "calendar",
        "Boston",
        'Date,note,AVAILABLE,listing_id\r\n2020-06-30,55" screen,f,3\r\n,,,3\r\n2021-01-01,,t,\r\n',
    ),
    ("calendar", "New/Town + 100% é*", f"{CALENDAR_HEADER}\n4,2020-07-01,t,5,1,7"),
    ("reviews", "", "listing_id,date\n1,2020-01-01\n1,2020-01-01\n1,soon\n"),
    ("neighbourhoods", "LA", "neighbourhood\nOld Mill\n \nneighbourhood\n"),
    (
        "rental",
        None,
        'Date,USA,Austin,Boston,LA,city\n2018-01-01,1,"$1,500",,900,\n2019-01-01,,1100,1200,,\n'
        "2019-06-01,,5,7,,Elm Vale\n2030-01-01,,1,,,\n,1,1,1,1,\n2018-02-01,n/a,1,1,1,\n",
    ),
    ("rental", None, "la,date\n950,2018-01-01\n,2019-01-01\n"),
    ("homevalue", None, "Date,Austin,usa\n2017-01-31,300000,n/a\n"),
    (
        "inventory",
        None,
        "Date,Austin\n2017-01-07,10\n2018-01-06,12\n2018-01-13,3.5\n2018-01-20,$3\n",
    ),
    ("../weather", "Austin", "day,degrees\n2020-01-01,-3.5\n"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **choices) -> list[dict]:
        sampled_rows = [
            {name: rng.choice(choices[name]) for name in choices} for _ in range(count)
        ]
        return sampled_rows + sampled_rows[::9]

    def generate_dates(*start_dates: str, num_days: int) -> list[datetime.date | None]:
        return [
            None,
            *(
                day(s) + datetime.timedelta(n)
                for s in start_dates
                for n in range(num_days)
            ),
        ]

    def generate_series(values: list, **extra_columns) -> list[dict]:
        years = (2014, 2015, 2016, 2018, 2019, 2020, 2021)
        dates = [
            None,
            *(datetime.date(y, m, 1) for y in years for m in (1, 2, 6, 7, 12)),
        ]
        markets = {"austin": values, "boston": values, "la": [None, 0]}
        return generate_rows(300, date=dates, **markets, city=CITIES, **extra_columns)

    files_with_duplicate = [*EDGE_CASE_FILES, EDGE_CASE_FILES[0]]
    return {
        "listings": generate_rows(
            130,
            id=LISTING_IDS,
            name=NAMES,
            host_id=HOST_IDS + [None, 100] * 8,
            host_name=[None, "Ana", "ana "],
            neighbourhood_group=[None, "East"],
            neighbourhood=AREAS,
            latitude=[None, 0.0, -97.7, *[30.25, 30.2501, 30.258, 30.266] * 3],
            longitude=[0.0, *[-97.75, -97.7501, -97.743] * 3],
            room_type=ROOM_TYPES,
            price=[None, 0.0, 9.99, 10.0, 20.0, 20.0, 135.5, 7000.0],
            minimum_nights=[None, 0, 1, 9, 10, 90, 91, 400],
            number_of_reviews=[None, 0, 3, 120],
            last_review=generate_dates("2019-12-30", num_days=3),
            reviews_per_month=[None, 0.1, 2.5],
            calculated_host_listings_count=[None, 1, 2],
            availability_365=[None, -1, 0, 0, 29, 30, 365, 400],
            city=CITIES,
            market=MARKETS,
            scraped_at=CAPTURE_TIMESTAMPS,
        ),
        "listing_calendar": generate_rows(
            1200,
            listing_id=[*LISTING_IDS[:35], 999, *[1] * 18],
            date=generate_dates(
                "1969-12-30", "2020-02-27", "2020-06-28", "2020-12-29", num_days=5
            ),
            available=[None, True, True, False, False, False],
            price=[None, 0.0, -4.0, 0.1, 50.0, 50.01, 50.02, 80.0, 9000.0],
            minimum_nights=[None, 1, 10, 11, 14],
            maximum_nights=[None, -1, 30, 1095, 1096, 2**31 - 1],
            market=MARKETS,
            scraped_at=CAPTURE_TIMESTAMPS,
        ),
        "listing_reviews": generate_rows(
            600,
            listing_id=[*LISTING_IDS[:20], 999, *[1] * 15],
            date=generate_dates("2015-12-20", "2019-11-01", num_days=80),
            market=MARKETS,
            scraped_at=CAPTURE_TIMESTAMPS,
        ),
        "neighbourhoods": generate_rows(
            14, neighbourhood=[*AREAS, "Unused"], market=MARKETS
        ),
        "rent_series": generate_series(
            [None, 0.0, 1000.0, 1100.0, 1234.5], usa=[None, 1500.0]
        ),
        "home_value_series": generate_series([None, 0.0, 200000.0, 250000.0, 300000.0]),
        "inventory_series": generate_series([None, 0, 100, 110, 111]),
        "csv_deliveries": [
            {
                "file_id": index - 1,
                "entity": entity,
                "market": market,
                "content": content,
                "delivered_at": parse_utc_timestamp("2021-10-01")
                - datetime.timedelta(microseconds=index % 3),
            }
            for index, (entity, market, content) in enumerate(files_with_duplicate)
        ],
    }
