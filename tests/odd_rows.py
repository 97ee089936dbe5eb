"""Edge-case rows for each rule. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CUTOFF = datetime(2016, 9, 7)
TICK = timedelta(microseconds=1)
# DST transitions in the test time zone: the hour after SPRING is skipped; after AUTUMN it repeats.
SPRING = datetime(2016, 3, 13, 2)
AUTUMN = datetime(2016, 11, 6, 1)

VALUES = [
    *(
        "1",
        "+2",
        "-3.5",
        ".5",
        "5.",
        "1e2",
        "1E-2",
        " 7 ",
        "\t8\r",
        "9;extra",
        "1e-999",
    ),
    *(
        "",
        " ",
        "ERR",
        "NaN",
        "Infinity",
        "41,7",
        "41.7F",
        "4d",
        "0x1p3",
        "1e999",
        "1_0",
        ".",
    ),
    *("1e", "1 2", '"6"', "\u0663", "3\u00a0", "4\u2028", "\x0b5"),
]
TIMES = [
    *("2016-03-13 02:30:00.000", "2016-09-08 00:00:00.000", "2016-02-30 10:00:00.000"),
    *("2016-09-07 24:00:00.000", "2016-09-07 10:00:60.000", "2016-9-7 10:00:00.000"),
    *("2016-09-07 10:00:00", "2016-09-07T10:00:00.000", " 2016-09-07 10:00:00.000", ""),
    *("2016-09-07 10:00:00.1234", "0000-01-01 00:00:00.000"),
]
MATRIX_LINES = [
    *(
        "1",
        "0.0 3:5",
        "+1 2:3",
        "1e0 1:.5 2:2. 3:1E1",
        "-0 1:-0.0 2:1",
        "  1.0  1:2  2:3 ",
    ),
    *(
        "",
        "   ",
        " # note",
        "2 1:1",
        "0.5 1:1",
        "99 1:1",
        "1 1:1 1:2",
        "1 2:1 1:1",
        "1 4:1",
    ),
    *(
        "1 01:1",
        "1 1:",
        "1 :1",
        "1 1:1:1",
        "1 1:NaN",
        "1 1:1e999",
        "1,0 1:7,5",
        "1\t1:1",
    ),
    *("1 1:1 # note", "1 1:1\n", "1:1 2:2", "1 1:5d", "1 11:1"),
]


def make_sensor_file_content(
    *values: object, time: str = "2016-09-07 10:00:00.000"
) -> str:
    """Return sensor CSV content with a header and one row per value."""
    return "date;series;value\n" + "".join(
        f"{time};eventData;{value}\n" for value in values
    )


def _make_sensor_file_rows() -> list[tuple]:
    valid_csv = make_sensor_file_content(10, 20, 30)
    contents = {
        "070916-AAA-BBB-0001-ZZ-ODD.csv": make_sensor_file_content(*VALUES),
        "070916-AAA-BBB-0002-ZZ-ODD.csv": "".join(
            f"{time};other;1\n" for time in TIMES
        ),
        "070916-AAA-BBB-0003-ZZ-ODD.csv": "DATE;SERIES;VALUE\n\n\r\nx;y\nx;update;1\n;;4\r;;5\n;;6",
        "080916-AAA-BBB-0004-ZZ-ODD.csv": "",
        "080916-AAA-BBB-0005-ZZ-ODD.csv": "\ufeffdate;series;value\r\n",
        "080916-AAA-BBB-0006-ZZ-ODD.csv": "only a bad line",
        "080916-AAA-BBB-0007-ZZ-ODD.csv": "only a bad line",
        "290216-AAA-BBB-0008-ZZ-ODD.csv": valid_csv,
        "290215-AAA-BBB-0009-ZZ-ODD.csv": valid_csv,
        "311299-AAA-BBB-0010-ZÉ+O%D.csv": valid_csv,
        "+10916-AAA-BBB-0011-ZZ-ODD.csv": valid_csv,
        "070916-AAA-BBB-012-ZZ-ODD.csv": valid_csv,
        "070916-AAA-BBB-0013-ZZ-ODD.CSV": valid_csv,
        "x.csv": valid_csv,
        **{
            f"{day}-AAA-BBB-0014-ZZ-ODD.csv": valid_csv
            for day in ("310516", "010616", "310816")
        },
        "010916-AAA-BBB-0015-ZZ-ODD.csv": valid_csv,
    }
    duplicates = [
        ("b 090916-AAA-BBB-0016-ZZ-ODD.csv", CUTOFF - TICK, valid_csv),
        ("a 090916-AAA-BBB-0016-ZZ-ODD.csv", CUTOFF - TICK, valid_csv),
        ("090916-AAA-BBB-0016-ZZ-ODD.csv", CUTOFF, valid_csv),
        ("090916-AAA-BBB-0017-ZZ-ODD.csv", CUTOFF, valid_csv.replace("\n", "\r\n")),
    ]
    return [(name, CUTOFF, content) for name, content in contents.items()] + duplicates


def _make_sensor_reading_rows() -> list[tuple]:
    def make_flight(
        name: str, start: datetime, minutes: list[float], values: list
    ) -> list[tuple]:
        timestamps = [start + timedelta(minutes=minute) for minute in minutes]
        return [
            (
                name,
                "ZZ-ODD",
                start.date(),
                ts,
                "eventData",
                value,
                ts + timedelta(hours=1),
            )
            for ts, value in zip(timestamps, values, strict=True)
        ]

    noon = datetime(2016, 9, 9, 12)
    day = date(2016, 9, 9)
    return [
        *make_flight("spring", SPRING, [-10, 0, 30, 60, 90.001], [61, 62, 63, 60, 70]),
        *make_flight("autumn", AUTUMN, [50, 59.9, 65, 95, 109.9], [61, 62, 63, 64, 65]),
        *make_flight(
            "midnight", CUTOFF, [1435, 1440, 1445, 1450], [70, math.nan, 70, 70]
        ),
        *make_flight(
            "holes", noon, [0, 5, 10, 15, 20], [1, None, math.inf, -math.inf, 2]
        ),
        *make_flight("instant", noon - timedelta(days=1), [0, 0, 0], [1, 2, 4]),
        *make_flight("quick", noon + timedelta(days=1), [0, 0.0001, 0.0003], [1, 2, 5]),
        *make_flight(
            "frozen", noon, [20, 25, 30, 35, 40, 45, 50, 55], [7, 7, 7, 8, 7, 7, 7, 7]
        ),
        *make_flight("single", noon + timedelta(days=2), [0], [5]),
        *make_flight("ancient", datetime(1969, 12, 31, 23, 45), [0, 10, 20], [1, 2, 3]),
        *make_flight(
            "unset clock", datetime(1, 1, 2), [0, 5, 10, 15], [61, 62, 63, 64]
        ),
        (
            "tied",
            "ZZ-TWO",
            day,
            noon,
            "eventData",
            1.0,
            noon + timedelta(hours=1) + TICK,
        ),
        ("tied", "ZZ-TWO", day, noon, None, 3.0, noon),
        ("tied", "zz-two", day, noon, "other", 2.0, noon),
        ("tied", "ZZ-TWO", day + timedelta(days=1), noon, "eventData", 2.0, noon),
        ("tied", "ZZ-TWO", day + timedelta(days=2), noon, "eventData", 2.0, noon),
        ("tied", None, day, noon, "eventData", 0.0, noon),
        ("tied", "ZZ-TWO", None, noon, "eventData", 0.0, noon),
        ("untimed", "ZZ-ODD", day, None, "eventData", 9.0, noon),
    ]


def _make_stored_mean_rows() -> list[tuple]:
    days = [
        *(
            "2016-09-07",
            "2016-09-07",
            "2016-05-31",
            "2016-06-01",
            "2016-08-31",
            "2016-09-01",
        ),
        *(
            "2016-9-7",
            "2016/09/07",
            "2016-02-30",
            "2016-09-07 ",
            "2016-09-07\n",
            "0000-01-01",
        ),
        *("2016-09-07T00:00", "", None),
    ]
    key = {"aircraft": "ZZ-ODD", "day_text": "2016-09-09"}
    return [
        *(({**key, "day_text": day}, float(i)) for i, day in enumerate(days)),
        *((key, value) for value in (None, math.nan, math.inf, -math.inf, 1.0)),
        ({**key, "aircraft": None}, 1.0),
        (None, 1.0),
    ]


def _make_utilization_rows() -> list[tuple]:
    def make_row(
        day: int | None, *measures: str | None, aircraft: str | None = "ZZ-ODD"
    ) -> tuple:
        hours, cycles, delay, out_of_service = (
            text and Decimal(text) for text in measures
        )
        row_date = None if day is None else CUTOFF.date() + timedelta(days=day)
        return (aircraft, row_date, hours, out_of_service, cycles, delay, CUTOFF)

    return [
        *(make_row(day, "6", "3", "90", "0") for day in range(-20, 0) if day != -5),
        make_row(0, "2.675", "2.9", "21.9", "0.5"),
        make_row(0, "2.675", "2.9", "21.9", "0.5"),
        make_row(0, "2.675", "2.9", "22.0", None),
        make_row(0, "0.125", "1", "-2.7", "1.5"),
        (*make_row(0, "30", "9", "500", "2.5")[:-1], CUTOFF - TICK),
        (*make_row(2, "4.5", "1", "0", "0")[:-1], CUTOFF - TICK),
        make_row(2, None, "1", "0", "0"),
        make_row(3, "24", None, None, "0"),
        make_row(30, "-8.345", "-0.5", "0", "-0.5"),
        make_row(80, "9999.999", "9999.9", "999999.9", "999.99"),
        make_row(None, "1", "1", "1", "0"),
        make_row(0, "1", "1", "1", "0", aircraft=None),
        make_row(0, "1", "1", "1", "0", aircraft=""),
        make_row(0, "1", "1", "1", "0", aircraft="ZZ-ODD "),
    ]


def _make_maintenance_log_rows() -> list[tuple]:
    def cutoff_plus(days: int) -> datetime:
        return CUTOFF + timedelta(days=days)

    entries = [
        ("ZZ-ODD", cutoff_plus(-11), "3453", "Delay", CUTOFF - TICK),
        ("ZZ-ODD", cutoff_plus(-4) - TICK, "3453", "Safety", CUTOFF),
        ("ZZ-ODD", cutoff_plus(-4) - TICK, "3453", "Safety", CUTOFF),
        ("ZZ-ODD", cutoff_plus(2), "3453", "AircraftOnGround", cutoff_plus(40)),
        ("ZZ-ODD", SPRING + timedelta(minutes=30), "3453", "Delay", CUTOFF),
        ("ZZ-ODD", cutoff_plus(31), "3453", "delay", CUTOFF),
        ("ZZ-ODD", cutoff_plus(31), "3453", "Maintenance", CUTOFF),
        *(
            ("ZZ-ODD", cutoff_plus(31), code, "Delay", CUTOFF)
            for code in ("3453 ", "03453", "", None, None)
        ),
        ("ZZ-ODD", None, "3453", "Delay", CUTOFF),
        ("ZZ-ODD", cutoff_plus(31), "3453", None, CUTOFF),
        (None, cutoff_plus(0), "3453", "Delay", CUTOFF),
        ("", cutoff_plus(6), "3453", "Delay", CUTOFF),
        ("ZZ-NEW", cutoff_plus(0), "3453", "Delay", CUTOFF),
    ]
    return [(-i, *entry) for i, entry in enumerate(entries, start=1)]


def _make_register_rows() -> list[tuple]:
    intervals = [
        ("ZZ-ODD", date(2016, 3, 13), date(2016, 5, 1)),
        ("ZZ-ODD", date(2016, 8, 1), date(2016, 9, 9)),
        ("ZZ-NEW", date(2016, 9, 7), date(2017, 5, 1)),
        ("ZZ-NEW", date(2016, 9, 7), None),
        ("", date(2016, 10, 1), date(2016, 1, 1)),
        (None, date(2015, 1, 1), None),
    ]
    return [(-i, *interval) for i, interval in enumerate(intervals, start=1)]


# Table name -> (space-separated column names, edge-case rows).
EDGE_CASE_ROWS = {
    "sensor_files": ("file_name arrived_at content", _make_sensor_file_rows()),
    "sensor_readings": (
        "flight_id aircraft_id day ts series value received_at",
        _make_sensor_reading_rows(),
    ),
    "stored_means": ("mean_key mean_value", _make_stored_mean_rows()),
    "aircraftutilization": (
        "aircraftid timeid flighthours unscheduledoutofservice flightcycles delayedminutes "
        "loaded_at",
        _make_utilization_rows(),
    ),
    "maintenanceevents": (
        "event_id aircraftregistration starttime subsystem kind logged_at",
        _make_maintenance_log_rows(),
    ),
    "matrix_lines": (
        "line_id line",
        [(-i, line) for i, line in enumerate(MATRIX_LINES, 1)],
    ),
    "saved_tree": ("", []),
    "fleet_register": (
        "register_id aircraft_id entered_on left_on",
        _make_register_rows(),
    ),
}


def write_edge_case_fleet(source_dir: str, output_dir: Path) -> str:
    """Copy the fleet tables to ``output_dir`` with the edge-case rows appended."""
    for name, (columns, rows) in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(columns.split(), row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_fleet(source_dir: str, output_dir: Path) -> str:
    """Copy the saved model and write the other fleet tables empty, preserving their schemas."""
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        output_table = table if name == "saved_tree" else table.schema.empty_table()
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)
