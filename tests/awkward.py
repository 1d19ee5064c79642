"""Small source tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed lines.
"""

import json
import random
from datetime import date, timedelta

from tests.support import make_city_row, make_line_rows, make_temperature_row, record

# Codes that look like a number or a null, need escaping in a path, or differ only in case.
EDGE_CASE_STATES = [
    ("Alpha", "QV"),
    ("Alpha Again", "QV"),
    ("Twice", "12"),
    ("Twice", "NA"),
    ('Sémi;co,lon "Q"', "%/"),
    ("Nobody", "qv"),
]
ADDRESS_CODES = ["QV"] * 6 + [
    "12",
    "12",
    "NA",
    "NA",
    "%/",
    "qv",
    " na",
    "XX",
    "ß",
    "",
    None,
]
MALFORMED_JSON = [
    "",
    "   ",
    "\t",
    "null",
    "[]",
    "{}",
    "not json",
    '{"i94mode":1,"i94addr":"QV","arrdate":2',
    '{"i94mode":1,"i94addr":"QV"} trailing',
    '{"i94mode":1,"i94addr":"QV"},{"i94mode":1}',
    '{"i94mode":1,"i94addr":"QV"}],"x":[1',
    '{"i94mode":1,"i94addr":"QV"}],"x":null}}',
    '[{"i94mode":1,"i94addr":"QV"}]',
    "{'i94mode':1,'i94addr':'QV'}",
    '{"i94mode":"1","i94addr":"QV"}',
    '{"i94mode":1,"i94addr":12}',
    '{"i94mode":1,"i94addr":"QV","gender":["F"]}',
    '{"i94mode":1,"i94addr":"QV","i94bir":"NaN"}',
    '{"i94mode":1,"i94addr":"QV","i94bir":true}',
    '{"i94mode":1,"i94addr":"QV"}',
    '{"I94MODE":1,"i94addr":"QV","":0}',
    ' { "i94addr" : "\\u0051V", "i94mode" : 1.0, "gender" : null, "extra" : {"i94yr": "x"} } ',
    '{"i94mode":1,"i94addr":"12","i94yr":2016,"i94mon":4.5,"arrdate":20574.9,"depdate":1e300}',
    '{"i94mode":1,"i94addr":"12","i94yr":2016,"i94mon":4.5,"arrdate":20574.1,"depdate":-21914.5}',
    '{"i94mode":1,"i94addr":"NA","i94yr":1e12,"i94mon":13,"arrdate":87659,"occup":1,"occup":"\\"x\\":1"}',
]
CITY_LINES = [
    "City;State;Male Population;Female Population;Total Population;Foreign-born;State Code;Race;Count",
    "Town;Alpha;1;2;3;4;QV;White;5",
    "Town;Alpha;1;2;3;4;QV;White;5",
    '"A;B";Twice;40;60;100;10;12;White;',
    "Town;Twice;+7;-2;2147483647;;NA;White;1",
    "Other;Twice;many;1.5;2147483647;2147483648;NA;White;1",
    "Town; Padded ;1; 2;3;4;PP;White;5",
    "Town;;1;2;3;4;;White;5",
    'Town;"";1;2;3;4;EE;White;5',
    "Town;New;1;2;3;4;NN;white;5",
    r"Back\slash;New\;1;2;3;4;NN;White;5",
    "#Town;New;1;2;3;4;NN;White",
    "Town;New;1;2;3;4;NN;White;5;extra",
    "Town;New;1;2;3;4;NN;White;5;",
    "Town;New",
    ";;;;;;;;",
    "",
    "  ",
    "City;State;again",
]
TEMPERATURE_LINES = [
    "dt,AverageTemperature,AverageTemperatureUncertainty,State,Country",
    "2012-01-01,1.5,0.1,Alpha,United States",
    "2012-01-01,1.5,0.1,Alpha,United States",
    "2012-01-01,-2,0.1,Alpha,United States",
    "2012-02-01,,,Alpha,United States",
    "2012-03-01,NaN,0.1,Twice,United States",
    '2012-04-01,"3,5",0.1,Twice,United States',
    "2012-05-01,1e1,x,Twice,United States",
    "2012-06-01,1e999,0.1,Twice,United States",
    "2012-02-30,1,0.1,Alpha,United States",
    "2012-2-1,1,0.1,Alpha,United States",
    "2012,1,0.1,Alpha,United States",
    '2012-07-01,20,0.1,"Far, Away/é=%41",United States',
    "2012-07-01,20,0.1,alpha ,United States",
    "2012-07-01,20,0.1,,United States",
    "2012-08-01,20,0.1,Alpha,United States,extra",
    "2012-08-01,20,0.1,Alpha",
    "2012-08-01,20,0.1,Alpha,Elsewhere",
    "2014-01-01,+0.25,0.1,Alpha,United States",
    "",
]


def tables() -> dict[str, list[dict]]:
    """Return deterministic rows for every source table, keyed by table name."""
    rng = random.Random(7)
    records = _generate_arrival_records(rng)
    return {
        "arrival_records": records,
        "arrival_json_lines": _generate_json_lines(rng, records),
        "city_demographics": _generate_cities(),
        "city_csv_lines": make_line_rows(CITY_LINES),
        "state_temperatures": _generate_temperature_readings(rng),
        "temperature_csv_lines": make_line_rows(TEMPERATURE_LINES),
        "entry_ports": [
            {"port_code": "PA1", "city": "Town", "state_code": "QV"},
            {"port_code": "P:2", "city": "Town", "state_code": "QV"},
            {"port_code": "PB1", "city": "TOWN", "state_code": "12"},
            {"port_code": "", "city": "Town", "state_code": "qv"},
            {"port_code": "FAR", "city": "Abroad"},
        ],
    }


def _generate_arrival_records(rng: random.Random) -> list[dict]:
    pick, records = rng.choice, []
    for cicid in range(900):
        peak_week_date = date(2015, 12, 29) + timedelta(rng.randrange(6))
        arrival = (
            peak_week_date
            if cicid % 8 == 0
            else date(2014, 11, 1) + timedelta(rng.randrange(670))
        )
        file_date = arrival + timedelta(pick([-1, 0, 0, 1, 2, 7, 8, 31, 32, 90, 91]))
        fields = {
            "cicid": cicid,
            "source_file": f"entries_{file_date:%Y_%m}{pick(['', '', '', '.v2'])}.sas7bdat",
            "admnum": pick([None, 0, 0, 0, -5, 2**62, *[cicid // 3] * 4]),
            "i94mon": pick([*[arrival.month] * 19, 1]),
            "i94res": pick([111, 111, -1, None]),
            "i94port": pick(["PA1", "PA1", "P:2", "PB1", "FAR", "???", "", None]),
            "i94mode": pick([*[1] * 9, 2, 9, None]),
            "i94addr": pick(ADDRESS_CODES),
            "i94bir": pick([None, -3, 0, 9, 10, 34, 79, 80, 120, 121, 99999]),
            "i94visa": pick([1, 2, 2, 3, 9, None]),
            "dtadfile": pick(
                [
                    *[f"{file_date:%Y%m%d}"] * 15,
                    None,
                    "20160230",
                    "2016041",
                    " 20160401",
                    "18991231",
                ]
            ),
            "occup": pick(
                [
                    None,
                    None,
                    "",
                    " padded ",
                    'a "quote", a \\ and\r\na break',
                    "日本語 🛫 ",
                ]
            ),
            "gender": pick(["F", "F", "M", "M", "X", "m", "", "~", None]),
            "visatype": pick(["B1", "B2", "b2", "B2 ", "É", "", None]),
        }
        records.append(
            record(
                arrival.isoformat(),
                pick([None, None, -2, 0, 1, 5, 30, 31, 365, 366, 9000]),
                **fields,
            )
        )
    resent = [
        row | {"source_file": "entries_2016_07 re+sent=100%.sas7bdat"}
        for row in rng.sample(records, 40)
    ]
    with_duplicates = records + resent + rng.choices(records, k=60) + [records[1]] * 200
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_json_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    valid_lines = [
        json.dumps({name: value for name, value in row.items() if value is not None})
        for row in records[:200]
    ]
    folders = ["first", "second part", "third+%20", "wrecked"]
    entries = [(rng.choice(folders), line) for line in valid_lines] + [
        ("wrecked", line) for line in MALFORMED_JSON
    ]
    entries += [("first", line) for line in MALFORMED_JSON[-6:]] + [("void", "")]
    return [
        {"line_id": line_id, "folder": folder, "line_text": line}
        for line_id, (folder, line) in enumerate(entries)
    ]


def _generate_cities() -> list[dict]:
    null_counts = dict.fromkeys(
        ["male_population", "female_population", "total_population", "foreign_born"]
    )
    return [
        *(make_city_row(name, code) for name, code in EDGE_CASE_STATES[:-1]),
        make_city_row(*EDGE_CASE_STATES[-1], **null_counts),
        make_city_row("Alpha", "QV"),
        make_city_row("Alpha", "QV", race="Asian", total_population=150),
        make_city_row(
            "Alpha", "QV", city='Line\nbreak; "Town"', total_population=2**31 - 1
        ),
        make_city_row("Alpha", "QV", city="Lost", race="white"),
        make_city_row("Unvisited", "UU"),
        make_city_row("Left Out", "XX", race="Black"),
    ]


def _generate_temperature_readings(rng: random.Random) -> list[dict]:
    def sample_temperature() -> float | None:
        return rng.choice([None, 10.0, -5.0, *[round(rng.uniform(-12, 30), 3)] * 2])

    return [
        make_temperature_row(
            f"{year}-{month:02d}",
            sample_temperature(),
            state_name=name,
            country=country,
        )
        for country in ("United States", "Elsewhere")
        for name in [*dict(EDGE_CASE_STATES), "alpha", "Twicé", "Alpha (State)"]
        for year in (1981, 1982, 2011, 2012, 2015)
        for month in range(1, 13)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
