"""Sites whose logs, files, settings and marks have every flaw that the inputs allow.

All names, addresses and broken lines here are made up for the tests.
"""

import datetime
import math
import random
from pathlib import Path

from tests.support import (
    HEADER,
    NO_PROGRAM,
    PASS,
    RETURN,
    SCHEMAS,
    csv_text,
    delivery,
    events,
    mark,
    read_input,
    site,
    write_inputs,
)

# Clocks in the test session's zone skip from 02:00 to 03:00 on this Sunday.
CLOCK_CHANGE = datetime.date(2025, 3, 9)

PROGRAMS = [
    "A.tap",
    "A (ala 2.5).tap",
    'B, "x" (1\\2).tap',
    "\U0001f529",
    "\uff21",
    "",
    None,
]
USERS = ["OP 1", "OP 1", "op 1 ", "admin", "ADMIN", "Pc-Corte-1", None]
MACHINES = ["M", " m ", "LÁSER", "LA\u0301SER", "", None]
READINGS = [None, math.nan, math.inf, -math.inf, -0.0, 4500.0, -4500.001, 1e12]


def march(day: int) -> datetime.date:
    return datetime.date(2025, 3, day)


def odd_day(rng: random.Random, start: float, **fields) -> list[dict]:
    """A head that wanders, stops, jumps, repeats itself and loses readings."""
    rows, second, x, y = [], start, 0.0, 0.0
    for _ in range(rng.randint(1, 14)):
        program = rng.choice([*PROGRAMS, "A.tap", NO_PROGRAM])
        user = rng.choice(USERS)
        feed = rng.choice([100, 100, 80, 0, None, math.nan])
        x_vel = rng.choice([0, 10, -10, 50, -35])
        y_vel = rng.choice([0, 0, 4, -50])
        for _ in range(rng.randint(1, 14)):
            [row] = events([(second, round(x, 4), round(y, 4))], **fields)
            row |= {"program": program, "user_name": user, "feed_override": feed}
            if rng.random() < 0.15:
                row["program"] = rng.choice([NO_PROGRAM, NO_PROGRAM, *PROGRAMS])
            if rng.random() < 0.08:
                row[rng.choice("xy")] = rng.choice(READINGS)
            if rng.random() < 0.04:
                row[rng.choice(["ts", "user_name"])] = None
            late = row | {
                "synced_on": row["synced_on"] + datetime.timedelta(rng.randint(0, 5))
            }
            rows += rng.choices([[row], [late], [row, late]], [20, 1, 1])[0]
            step = rng.choice([0, 0.000001, 1, 1.5, 2, 2, 3, 3])
            second = second + step
            x = x + x_vel * step
            y = y + y_vel * step
        second += rng.choice([0, 0.000001, 0.5, 20, 20, 400, 600, 4000, 7200])
    return rows


def odd_log() -> list[dict]:
    rng = random.Random(7)
    rows = []
    for site_id, machines in ((101, MACHINES), (102, ["M"]), (103, ["M"]), (-1, ["M"])):
        for machine in machines:
            for day in (3, 4, 5, 8, 9, 10, 13, 14):
                # Shifts start just before 02:00 or just before midnight.
                start = -6 * 3600 - 40 if march(day) == CLOCK_CHANGE else 16 * 3600 - 90
                rows += odd_day(
                    rng, start, on=march(day), site_id=site_id, machine=machine
                )
    rows += events(PASS, march(7), site_id=101, user_name="ADMIN")
    rows += events(PASS, march(1), site_id=101, synced_on=march(12))
    rows += events(PASS, march(4), site_id=104, machine="only undated", ts=None)
    rows += events(PASS + RETURN, march(16), site_id=101)
    rng.shuffle(rows)
    return rows


def odd_files() -> list[dict]:
    fresh = events(PASS + RETURN, march(18))
    resent = events(PASS + [(12, 125), (12, 125)], march(16))
    time = "2025-03-18 08:00:00"
    faulty = [
        f'{time},"a, ""b""",+1.,.5e1,fast,N/A,M',
        f'{time}.123456,in"side"quotes,1e999,-0,,"",""',
        f'"{time}","ab"cd,"1","NaN","100","None","M"',
        f"{time},short",
        f"{time},lone\rreturn,1,1,1,u,M\r\r",
        "",
        " ",
        ",,,,,,",
        "NA,A,x,1,1,u,M",
        f"{time},A,1,1,1,u,M,extra",
        f'{time},"open,1,1,1,u,M',
        f'{time},a"b,1,1,1,"u,M',
        HEADER,
        *(
            f"{bad},A,1,1,1,u,M"
            for bad in ("2025-02-30 08:00:00", "2025-03-18 24:00:00")
        ),
        *(
            f"{bad},A,1,1,1,u,M"
            for bad in (f"{time}.", f"{time}.1234567", f"{time}Z", f" {time}")
        ),
        *(
            f"{time},A,1,{bad},1,u,M"
            for bad in ("inf", " 1", "1d", "0x10", ".", "\u0661")
        ),
        "2025-03-09 02:30:00,A,1,1,1,u,M\r",
    ]
    contents = [
        (101, 19, csv_text(fresh[3:])),
        (101, 18, "\ufeff" + csv_text(resent + fresh[:6]).replace("\n", "\r\n")),
        (101, 19, HEADER),
        (
            101,
            20,
            f'"MACHINE",USER,Y_POS,X_POS,X_POS,G-CODE,DATE_TIME\nM,u,1,2,oops,A,{time}',
        ),
        (102, 18, "\n".join([HEADER, *faulty])),
        (103, 20, ""),
        (104, 18, f"\n{HEADER}\n"),
        (104, 19, "\ufeff"),
        (104, 20, "a\nb"),
        (-1, 18, f"DATE_TIME,G-CODE,x_pos,Y_POS, USER,MACHINE\n{time},A,1,1,u,M\n"),
    ]
    files = [
        delivery(9000 + index, content, site_id, march(day))
        for index, (site_id, day, content) in enumerate(contents)
    ]
    return [*files, files[0], files[5]]


def odd_settings() -> list[dict]:
    due = {"last_report_date": "2025-2-28"}
    return [
        site(
            101,
            machine_names=["LÁSER", None, "M", "", "retired", "M", "m"],
            report_days=[6, 0, 0, None, 9, 1, 2, 4, 5],
            report_file_base_name="../update date.pdf",
            mail={
                "sender": None,
                "recipients": ["a@plant.example", None, "a@plant.example"],
            },
            **due,
        ),
        site(102, report_file_base_name=None, mail=None, **due),
        site(
            103,
            machine_names=[None],
            mail={"sender": None, "recipients": [None]},
            **due,
        ),
        site(104, machine_names=None, report_days=None, **due),
        site(105, machine_names=[], mail={"sender": None, "recipients": None}, **due),
        site(106, last_report_date=None),
        site(107, last_report_date=" 2025-03-04"),
        site(108, last_report_date="2025-02-30"),
        site(109, last_report_date="2026-01-01"),
        site(110, **due),
        site(111, **due),
    ]


def odd_marks() -> list[dict]:
    regular = [mark(march(day), 101) for day in (2, 4, 5, 5, 9, 10, 11, 15, 21)]
    single = [mark(march(12), site_id) for site_id in range(102, 111)]
    texts = ("2025-03-20", None, "", "2025", "2025-03-21 05:00", "\f2025-03-21")
    return regular + single + [mark(march(20), 110, mark_text=text) for text in texts]


def write_with_odd_sites(sample: Path, folder: Path) -> str:
    """Copy a sample fleet's input tables to a folder, with the odd sites added."""
    odd = dict(
        zip(SCHEMAS, (odd_log(), odd_files(), odd_settings(), odd_marks()), strict=True)
    )
    odd["sync_marks"] = [
        {"mark_id": 10**9 + n} | row for n, row in enumerate(odd["sync_marks"])
    ]
    return write_inputs(
        folder, **{name: odd[name] + read_input(sample, name) for name in SCHEMAS}
    )
