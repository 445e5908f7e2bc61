"""Sample data and test input builders. All names, text and data quality issues are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staygrid.sources.csv_load import DATASETS
from staygrid.sources.tables import SCHEMAS

day = dt.date.fromisoformat
at = dt.datetime.fromisoformat

# Small enough to compute expected results by hand. Passes all data quality checks.
TINY_DELIVERY = {
    "LISTINGS": [
        {
            "id": 1,
            "host_id": 10,
            "host_location": "Boston, Massachusetts, United States",
            "neighborhood": "Back Bay",
            "room_type": "Entire home/apt",
            "bathrooms_text": "1.5 baths",
            "price": "$1,250.00",
            "host_verifications": '["email","phone"]',
        },
        {
            "id": 2,
            "host_id": 20,
            "host_location": "Massachusetts",
            "neighborhood": " Back  Bay ",
            "room_type": "Private room",
            "bathrooms_text": "1 shared bath",
            "price": "$80.00",
            "host_verifications": "[]",
        },
        {
            "id": 3,
            "host_id": 30,
            "host_location": "Boston, MA",
            "price": "$50.00",
            "host_verifications": '["email"]',
        },
        {
            "host_id": 40,
            "host_location": "US",
            "neighborhood": "Fenway",
            "price": "$10.00",
        },
    ],
    "AMENITIES_CHANGELOG": [
        (
            1,
            at("2021-07-01"),
            '["Air conditioning","Lockbox","First aid kit","Shampoo","Conditioner"]',
        ),
        (1, at("2022-07-01"), '["HDTV with Netflix, standard cable"]'),
        (2, at("2021-07-01"), '["Lockbox","First aid kit"]'),
        (2, at("2022-07-01"), "[]"),
    ],
    "CALENDAR": [
        (1, day("2021-07-12"), "t", "NULL", 100, 1, 2),
        (1, day("2021-07-13"), "t", "NULL", 100, 1, 30),
        (1, day("2021-07-14"), "t", "NULL", 100, 1, 30),
        (1, day("2021-07-15"), "f", "501", 120, 1, 30),
        (1, day("2021-07-15"), "t", "NULL", 150, 1, 30),
        (1, day("2021-07-16"), "t", "NULL", 100, 1, 30),
        (1, day("2021-07-17"), "t", "NULL", 100, 1, 30),
        (1, day("2022-07-11"), "f", "502", 130, 1, 30),
        (2, day("2021-07-12"), "f", "503", 50, 1, 7),
        (2, day("2021-07-13"), "t", "NULL", 50, 1, None),
        (2, day("2022-07-11"), "f", "504", 70, 1, 7),
        (3, day("2021-07-12"), "t", "NULL", 40, 1, 7),
        (3, day("2022-07-11"), "t", "NULL", 90, 1, 7),
    ],
}


def arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build a raw Arrow table from sequences in column order or mappings, where omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def raw(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def tiny_exports(spark: SparkSession, **extra_rows: list) -> dict[str, DataFrame]:
    """Return the raw DataFrames for TINY_DELIVERY, appending any extra rows passed by table name."""
    return {
        name: raw(spark, name, TINY_DELIVERY[dataset] + extra_rows.get(name, []))
        for dataset, name in DATASETS.items()
    }


def write_tables(output_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all raw tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def csv_text(
    dataset: str, rows: Iterable[Mapping | Sequence], line_end: str = "\n"
) -> str:
    table = arrow_table(DATASETS[dataset], rows)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(name.upper() for name in table.schema.names)
    writer.writerows(row.values() for row in table.to_pylist())
    return buffer.getvalue()


def write_delivery(
    output_dir: Path, datasets: Mapping[str, list] = TINY_DELIVERY
) -> str:
    output_dir.mkdir()
    for dataset, rows in datasets.items():
        (output_dir / f"{dataset}.csv").write_text(csv_text(dataset, rows))
    return str(output_dir)


_IDS = [None, -5, 0, 2**62, *[1] * 12, *range(2, 22)]
_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "Loft",
    " loft ",
    "LOFT\u3000",
    "\xa0Dock\xa0 Row",
    "\tDock  Row\r\n",
    'a "b", c\\',
    "🏠",
]
_LOCATIONS = [
    None,
    "US",
    " us",
    "MASSACHUSETTS",
    "A, B",
    "A, B, US",
    "A,  B, C",
    ", , x",
    "A, B, C, D",
    "A,B,C",
]
_PRICES = [
    None,
    "",
    "$1,180.00",
    " $55.50 ",
    "-$45.00",
    "+7",
    "$0",
    "on request",
    "€95,00",
    "1e3",
    "NaN",
    "$.5",
    "80",
]
_METHODS = [
    "email",
    "Email",
    " email",
    "phone",
    "price",
    "listing price",
    "listing id",
    "update_id",
    "lockbox",
    "",
    None,
]
_COMMON_LABELS = [
    "Wifi",
    "Oven",
    "Iron",
    "Towels",
    "Heating",
    "Kettle",
    "Crib",
    "Gym",
    "Lockbox",
    "First aid kit",
]
_EDGE_CASE_LABELS = [
    None,
    "",
    ".",
    "a`b",
    "100%",
    "it's",
    "back\\slash",
    "Valid from",
    "first day",
    "calendar date month",
    "phone",
    "Air conditioning",
    "Air conditioning",
    "Air  conditioning",
    "air-conditioning",
    "air conditioning 1",
    " lockbox",
    "Wi-fi",
    "Wi fi",
    "Café",
    "cafe",
    "畳の部屋",
    "畳の部",
    "🔥 pit",
    "￮ pit",
    "Shampoo",
    "Portable air conditioner",
    'HDTV 55" with HBO, premium cable',
    "HDTV with Netflix",
    "TV with standard cable",
    "baking sheet",
    "coffee machine",
]
_MALFORMED_LISTS = [
    None,
    "",
    " ",
    "[]",
    "[null]",
    "None",
    "null",
    "7",
    "['Wifi']",
    '{"a": 1}',
    '["Wifi", "Ov',
    '["a"] x',
]
_RESERVATIONS = [
    *["NULL"] * 25,
    *["7", "8", "90000000000"] * 3,
    None,
    "",
    " NULL ",
    "\tNULL",
    "null",
    "N/A",
    "007",
    " 8\n",
    "+7",
    "-3",
    "1.5",
    "1e3",
    "0",
    "9223372036854775807",
    "9223372036854775808",
]


class _DirtyRowGenerator:
    """Generates random rows from small value pools so that nulls, ties, duplicates and name collisions co-occur."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def date(self) -> dt.date | None:
        start, days = self.pick(
            [
                ("2021-07-12", 2),
                *[("2022-02-15", 60)] * 8,
                ("2022-07-10", 3),
                ("2022-07-29", 6),
            ]
        )
        return self.pick(
            [None, *[day(start) + dt.timedelta(self.random.randrange(days))] * 40]
        )

    def time(self) -> dt.datetime:
        base_date = self.pick(
            [
                "2021-06-01",
                "2022-03-12",
                "2022-03-13",
                "2022-03-14",
                "2022-07-31",
                self.date(),
            ]
        )
        seconds = self.pick([0, 0, 0, 0, 0.25, 60, 2.5 * 3600, 86399.999999])
        return at(str(base_date or "2019-01-01")) + dt.timedelta(seconds=seconds)

    def labels(self) -> str | None:
        common_labels = self.random.sample(_COMMON_LABELS, self.pick([3, 9, 10, 10]))
        labels = common_labels + self.random.choices(
            _EDGE_CASE_LABELS, k=self.pick([0, 1, 2, 4])
        )
        return self.pick(
            [
                self.pick(_MALFORMED_LISTS),
                *[json.dumps(labels, ensure_ascii=self.pick([True, False]))] * 4,
            ]
        )

    def listing(self) -> dict:
        verifications = json.dumps(self.random.choices(_METHODS, k=2))
        return {
            "id": self.pick([*_IDS, *range(100, 140)]),
            "listing_name": self.pick(_TEXTS),
            "host_id": self.pick([None, *range(1, 9)]),
            "host_name": self.pick(_TEXTS),
            "host_since": self.pick([None, self.time()]),
            "host_location": self.pick(_LOCATIONS),
            "host_verifications": self.pick(
                [self.pick(_MALFORMED_LISTS), verifications, verifications]
            ),
            "neighborhood": self.pick([None, "Quay", "Quay", " Quay", "quay", "Hill"]),
            "property_type": self.pick(_TEXTS),
            "room_type": self.pick(
                [
                    None,
                    "",
                    "Entire home/apt",
                    "PRIVATE room",
                    "entire private",
                    "Hotel room",
                ]
            ),
            "accommodates": self.pick([None, 0, 2, 4, 4, 4, 6, 6]),
            "bathrooms_text": self.pick(
                [
                    None,
                    "",
                    "1 bath",
                    "Baths: 2.5 (1 shared)",
                    "Half-bath",
                    "-3.",
                    "1.2.3",
                ]
            ),
            "bedrooms": self.pick([None, -1, *range(8)]),
            "beds": self.pick([None, 1, 2**31 - 1]),
            "amenities": self.labels(),
            "price": self.pick(_PRICES),
            "number_of_reviews": self.pick([None, -1, *range(9)]),
            "first_review": self.pick([None, self.date()]),
            "last_review": self.date(),
            "review_scores_rating": self.pick(
                [None, -1.0, float("nan"), float("inf"), *[4.5] * 8]
            ),
        }

    def record(self) -> dict:
        return {
            "listing_id": self.pick(_IDS),
            "calendar_date": self.date(),
            "available": self.pick([*"t" * 30, "f", "f", "T", " t", "", None]),
            "reservation_id": self.pick([self.pick(_RESERVATIONS), "NULL"]),
            "price": self.pick([None, 0, -20, 3, 90_000, *range(80, 100)]),
            "minimum_nights": self.pick([None, -1, 1, 1, 2, 7, 8]),
            "maximum_nights": self.pick([None, -1, 0, 3, 7, 2**31 - 1]),
        }

    def change(self) -> dict:
        change_at = self.pick([None, *[self.time()] * 12])
        return {
            "listing_id": self.pick([*_IDS[:-2], 99]),
            "change_at": change_at,
            "amenities": self.labels(),
        }

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order with 10% duplicates added."""
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def calendar_update(self, update_id: int) -> dict:
        updated_at = self.time()
        delay = dt.timedelta(hours=self.pick([-1, 0, 1, 72, 72.001, 300]))
        return {
            "update_id": update_id,
            **self.record(),
            "updated_at": updated_at,
            "received_at": updated_at + delay,
        }


def generate_dirty_tables(seed: int = 1) -> dict[str, list]:
    """Generate a small version of every input table with dirty values that still conform to its schema."""
    generator = _DirtyRowGenerator(seed)
    tables = {
        "listings": generator.delivered([generator.listing() for _ in range(70)]),
        "listing_calendar": generator.delivered(
            [generator.record() for _ in range(3500)]
        ),
        "amenities_changelog": generator.delivered(
            [generator.change() for _ in range(160)]
        ),
        "listing_updates": generator.delivered(
            [
                {"update_id": n, **generator.listing(), "exported_at": generator.time()}
                for n in range(70)
            ]
        ),
        "calendar_updates": generator.delivered(
            [generator.calendar_update(n) for n in range(600)]
        ),
        "amenity_updates": generator.delivered(
            [
                {"update_id": n, **generator.change(), "received_at": generator.time()}
                for n in range(40)
            ]
            + [
                (
                    40,
                    2,
                    at("2022-03-20"),
                    '["Aardvark", "air/conditioning", "email"]',
                    at("2022-03-21"),
                )
            ]
        ),
        "amenity_rules": [
            (9, [], ["wi", "%"], ["net", "net", None, "misc"]),
            (-1, ["a", None], [".", "`", "cond"], []),
            (4, ["tv", "cable"], [None], ["wifi"]),
            (2**40, ["\\"], [], ["it's"]),
        ],
    }
    tables["csv_files"] = [
        (
            f"{dataset}_{part}.csv",
            dataset,
            csv_text(dataset, tables[name][part::2], eol) + f"{eol}1,2{eol}  {eol}x",
        )
        for dataset, name in DATASETS.items()
        for part, eol in enumerate(["\n", "\r\n"])
    ]
    return tables
