"""Generate a full set of input tables dense with edge cases. All data, including the corrupt text, is synthetic."""

import math
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from dockpulse.columns import HISTORY_NUMERIC_COLUMNS, WEATHER_COLUMNS
from dockpulse.sources.tables import table_path
from tests.builders import (
    CSV_HEADER,
    at,
    listing,
    make_message,
    reading,
    make_request,
    make_response,
    stations_json,
    weather_json,
    write_rows,
)

_CITIES = ["Alpha", "Alpha", "Alpha", "alpha", ' Beta, "Upper" ', "Γάμμα"]
_STATION_IDS = ["a1", "a1", "A1", "7", 7, "007", "", None]
_COUNTS = [0, 0, 0, 1, 4, 9, 30, -2, 3.0, "3", None, True, 2**31, [1]]
_CAPACITIES = [10, 10, 10, 10, 20, 0, -4, 12.0, "12", None]
_WEATHER_VALUES = [
    0,
    2.5,
    7,
    75.9,
    281.25,
    -3.5,
    "4.5",
    " 6 ",
    "calm",
    "NaN",
    None,
    False,
]
_INVALID_TIMESTAMPS = [
    "soon",
    "",
    "2024-02-30 10:00:00",
    "2024-01-08 24:00:00",
    "2024-1-8 10:00:00",
    "2024-01-08T10:00:00Z",
]
_CELLS = [
    "20.5",
    "7",
    "1e1",
    "-3.9",
    " 4.25",
    "8 ",
    '"6.5"',
    "+.5",
    "",
    "NULL",
    " NULL",
    "n/a",
    "NaN",
    "1d",
    "1e999",
]
_CITY_CELLS = [
    "Alpha",
    "Alpha",
    " Alpha",
    "Alpha ",
    '"Beta, ""Upper"""',
    ' "Γάμμα"',
    "",
    '""',
    "NULL",
]


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.pick = self.draw.choice

    def time(self) -> datetime:
        """Return a random timestamp. Most are on a 150-second grid spanning midnight, to hit ties and boundaries."""
        return at("20:00") + timedelta(
            seconds=150 * self.draw.randrange(200),
            milliseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def spoil(self, text: str) -> str | None:
        if self.draw.random() < 0.85:
            return text
        truncated = text[: self.draw.randrange(len(text))]
        return self.pick(
            [
                None,
                "",
                "null",
                "<html>",
                truncated,
                f"[{text}]",
                text + text,
                text + "}",
                '{"data": 5}',
            ]
        )

    def listing(self) -> dict:
        return listing(
            self.pick(_STATION_IDS),
            self.pick(_CAPACITIES),
            name=self.pick(["Quay", "Mill é", "Pier", 5]),
        )

    def reading(self) -> dict:
        return reading(self.pick(_STATION_IDS), self.pick(_COUNTS), self.pick(_COUNTS))

    def stations(self, make_station: Callable[[], dict]) -> str | None:
        elements = [make_station() for _ in range(self.pick([0, 1, 1, 2, 5]))]
        if self.draw.random() < 0.1:
            elements.insert(0, self.pick([None, 5, "x", [make_station()], {}]))
        timestamp = self.time().replace(tzinfo=UTC).timestamp()
        return self.spoil(
            stations_json(
                *elements,
                last_updated=self.pick(
                    [int(timestamp)] * 6 + [timestamp, 17, -1, "17"]
                ),
            )
        )

    def weather(self) -> str | None:
        values = [self.pick(_WEATHER_VALUES) for _ in range(4)]
        payload = weather_json(
            self.pick([*_CITIES, "Nowhere", None]),
            values[0],
            wind={"speed": values[1]},
            rain={self.pick(["1h", "3h"]): values[2]},
            clouds=self.pick([{"all": values[3]}, {"all": values[3]}, {"All": 5}, []]),
            dt=self.pick(
                [self.time().replace(tzinfo=UTC).timestamp()] * 6 + [None, 1e11]
            ),
        )
        return self.spoil(payload)

    def document(self, feed: str) -> str | None:
        if "weather" in feed:
            return self.weather()
        return self.stations(self.listing if "information" in feed else self.reading)

    def messages(self, feed: str, count: int) -> list[dict]:
        rows = [
            make_message(
                0,
                self.time(),
                self.document(feed),
                self.pick(_CITIES),
                self.pick([1, 2]),
            )
            for _ in range(count)
        ]
        arrivals = sorted(
            rows + rows[::10],
            key=lambda row: row["sent_at"] + timedelta(hours=self.draw.random() ** 9),
        )
        return [
            row | {"message_id": 7 * index - 100} for index, row in enumerate(arrivals)
        ]

    def responses(self) -> list[dict]:
        rows = []
        for index in range(600):
            feed = self.pick(
                ["weather", "station_information", "station_status"] * 4
                + ["weather/station_status", "X"]
            )
            status = self.pick([200] * 12 + [None, 304, 399, 400, 429, 599, 600])
            rows.append(
                make_response(index, feed, self.document(feed), status)
                | {"fetched_at": self.time()}
            )
        return rows + rows[::15]

    def snapshots(self) -> list[dict]:
        rows = []
        for index in range(240):
            name = self.pick(
                [
                    "a_weather.json",
                    "_weather.json",
                    "station_information.json",
                    "station_status.json",
                ]
            )
            folder = self.pick(["plain", "with space+%41", "_hidden", "10:05", "é"])
            path = f"{folder}/{index}{'/' if index < 24 else '-'}{name}{self.pick([''] * 9 + ['.bak'])}"
            text = (self.document(name) or "").replace(', "', ',\n  "')
            rows.append(
                {
                    "file_path": path,
                    "collector_id": 1,
                    "city_name": self.pick(_CITIES),
                    "file_text": text,
                }
            )
        return rows

    def time_text(self) -> str:
        time = at("00:00", day=-3) + timedelta(
            hours=self.draw.randrange(10) * 24 + self.draw.randrange(-4, 4)
        )
        iso = f"{time:%Y-%m-%dT%H:%M:%S}.000"
        variants = [str(time)] * 4 + [
            iso + "Z",
            iso + "+02:00",
            iso + "-05:30",
            self.pick(_INVALID_TIMESTAMPS),
        ]
        return self.pick(variants)

    def line(self) -> str:
        cells = [
            self.time_text(),
            self.pick(_CITY_CELLS),
            *(self.pick(_CELLS) for _ in range(9)),
        ]
        return self.pick(
            [",".join(cells[: self.pick([10] * 6 + [1, 4, 11])])] * 12
            + ["", "  ", CSV_HEADER]
        )

    def daily_files(self) -> list[dict]:
        folders = [
            "date=20240108",
            "date=20240109",
            "date=20240109/late",
            "date=20240230",
            "old/date=20240108",
        ]
        rows = []
        for index in range(20):
            lines = [self.line() for _ in range(self.pick([0, 10, 30]))]
            text = self.pick(["\n", "\r\n"]).join(
                [CSV_HEADER, *lines, *lines[:2]]
            ) + self.pick(["", "\n"])
            rows.append(
                {
                    "file_path": f"{self.pick(folders)}/{self.pick('aBé_')}{index}.csv",
                    "file_text": text,
                }
            )
        return rows

    def history(self) -> list[dict]:
        def random_number() -> float | None:
            return self.pick(
                [self.draw.randrange(-40, 800) / 8] * 8
                + [None, math.nan, math.inf, -math.inf]
            )

        rows = [
            {"timestamp_text": self.pick([self.time_text()] * 20 + [None])}
            | {"city_name": self.pick([*_CITIES, None, "", "NULL", "two\nlines\\"])}
            | {name: random_number() for name in HISTORY_NUMERIC_COLUMNS}
            for _ in range(500)
        ]
        return [
            row | {"row_id": 3 * index} for index, row in enumerate(rows + rows[::10])
        ]

    def requests(self) -> list[dict]:
        texts = ["285", "3.5", " 7 ", "+1e1", "-.5"] * 3 + [
            None,
            "",
            "nan",
            "Infinity",
            "3,5",
            "5 mm",
            "0x10",
            "1f",
        ]
        rows = [
            make_request(
                index,
                self.time_text(),
                **{name: self.pick(texts) for name in WEATHER_COLUMNS},
            )
            for index in range(80)
        ]
        return rows + rows[::7]


def write_edge_case_tables(folder: str, seed: int = 1) -> None:
    """Write all nine tables into ``folder``."""
    generator = _EdgeCaseRowGenerator(seed)
    tables = {
        "api_responses": generator.responses(),
        "station_info_feed": generator.messages("station_information", 400),
        "station_status_feed": generator.messages("station_status", 600),
        "weather_feed": generator.messages("weather", 60),
        "snapshot_files": generator.snapshots(),
        "daily_files": generator.daily_files(),
        "training_lines": [
            {"line_id": 2 * index, "line_text": generator.line()}
            for index in range(300)
        ],
        "usage_history": generator.history(),
        "prediction_requests": generator.requests(),
    }
    for name, rows in tables.items():
        write_rows(table_path(folder, name), name, rows)
