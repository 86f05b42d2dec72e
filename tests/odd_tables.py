"""Small input tables that exercise edge cases. All data, including the corrupt files, is synthetic."""

import hashlib
import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tests.support import INF, NAN, box, get_data_folder, geom, write_inputs

Y = 6_600_000
POINTS = [
    (x, Y + y) for x, y in product(range(-3000, 6001, 1500), range(0, 4501, 1500))
]


def _offset_box(west, south, east, north):
    return box(west, Y + south, east, Y + north)


def _random_measurement(random: Random, low: int, high: int):
    """Return a missing value, a threshold value or a multiple of 0.25, so that sums are exact in any order."""
    if random.random() < 0.3:
        return random.choice([None, NAN, 0.0, 5.0, 25.0])
    return random.randint(low * 4, high * 4) / 4


def grid_daily(random: Random):
    years = (1957, 1968, 1990, 1991, 2020, 2022, 2024)
    days = [
        date(year, *day)
        for year, day in product(years, ((1, 1), (6, 30), (7, 1), (12, 24), (12, 31)))
    ]
    for day, (x, y) in product([*days, date(2020, 2, 29)], POINTS[::2]):
        for delay_days in random.sample(
            [1, 7, 8, 15, 400, 30000], random.choice([0, 1, 1, 2, 3])
        ):
            values = [
                None if x == -3000 else _random_measurement(random, *bounds)
                for bounds in ((-9, 9), (0, 9), (0, 60))
            ]
            row = (
                day,
                x,
                y,
                *values,
                datetime(day.year, day.month, day.day) + timedelta(delay_days),
            )
            yield from [row] * random.choice([1, 1, 1, 3])
    yield date(2023, 3, 1), 0.0, Y, INF, INF, INF, datetime(2023, 3, 12, 2, 30)


def grid_annual(random: Random):
    metrics = [
        "temperature",
        "precipitation",
        "snow_depth",
        "ski_days",
        "snow_days",
        ' "Wind", gusts ',
        "",
    ]
    edge_case_names = [
        "backup.csv",
        "ø b=%41+_2013.csv",
        "1960.csv",
        "a_1969.CSV",
        "0042",
        "",
    ]
    for year, metric, (x, y) in product(
        (1959, 1960, 1961, 1969, 1990, 1991, 2013, 2020, 2022), metrics, POINTS
    ):
        for _ in range(random.choice([0, 1, 1, 1, 2])):
            name = random.choice([f"a_{year}.csv"] * 12 + edge_case_names)
            yield year, metric, x, y, _random_measurement(
                random, -5, 90 if year < 2000 else 20
            ), name
    for year, value in ((1960, 0.0), (2013, -3.0)):
        yield year, "from zero", 0.0, Y, value, f"z_{year}.csv"
        yield year, "unbounded", 0.0, Y, -INF if value else 1e-7, f"z_{year}.csv"
        yield year, "still zero", 0.0, Y, 0.0, f"z_{year}.csv"
    for metric in ("two\nlines", "back\\slash\\", '""', "#", " ", "nan"):
        yield 1900, metric, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, "~a/b+_1900.csv"


def grid_slabs(random: Random):
    variables_by_path = {
        "raw/grid2020_1960.nc": ["tg", "rr", "tx"],
        "raw/grid2020_2013.nc": ["tg", "rr"],
        "raw/grid2020_1961.nc": ["tg"],
        "raw/sd_1960.nc": ["snow_depth", "tg"],
        "old_fixed/sd_1960.nc": ["snow_depth"],
        "sd_2013.nc": ["snow_depth"],
        "raw/sd_fixed_2013.nc": ["snow_depth"],
        "it's \\${spark.app.name}/sd_v2013.nc": ["snow_depth"],
        "rå data/sd_latest.nc": ["snow_depth"],
        "raw/SD_2013.nc": ["snow_depth"],
        "raw/sd_2013.nc.tmp": ["snow_depth"],
        "raw/notes": ["tg"],
    }
    times = [
        (357, "days since 2013-01-01"),
        (-3, "hours since 1960-12-24 06:00:00"),
        (1, "seconds since 1960-12-31 23:59:59"),
        (1, "months since 2013-01-01"),
        (1, "days since 2013-02-30"),
    ]
    for (path, variables), (offset, units), y in product(
        variables_by_path.items(), times, (Y, Y + 1500, Y + 1500)
    ):
        for variable in variables:
            xs = [-1500.0, 0.0, 1500.0, 3000.0][: random.choice([0, 4, 4, 4])]
            raw = [
                _random_measurement(random, 0, 60)
                for _ in range(random.choice([2, 4, 4, 6]))
            ]
            packing = (
                random.choice(choices)
                for choices in ([None, NAN, 25.0], [None, 0.5], [None, -1.0])
            )
            yield path, variable, offset, units, y, xs, raw, *packing


def pop_cells(random: Random):
    for cell_id, (x, y) in enumerate(
        product(range(-4000, 8000, 1000), range(-1000, 6000, 1000))
    ):
        ring = _offset_box(x, y, x + 1000, y + 1000)
        hole = _offset_box(x + 400, y + 400, x + 600, y + 700)
        geometry = geom(
            random.choice([[ring]] * 4 + [[ring[::-1]], [ring[:3]], [ring, hole]]),
            srid=32633,
        )
        population = random.choice([None, 0, -5, 7, 7, 50, 50, 900, 2_000_000_000])
        row = (
            cell_id,
            population,
            random.choice([None, NAN, INF, 40.5, 30.0]),
            random.choice([None, 3]),
            4,
            geometry,
        )
        yield from [row] * random.choice([0, 1, 1, 1, 1, 1, 2])
    yield 100, 60, None, None, None, None
    yield 101, 60, None, None, None, geom([_offset_box(0, 0, 1000, 1000)], srid=3857)
    yield 102, 2_100_000_000, None, None, None, geom(
        [[(20100, Y + 100), (20200, Y + 200), (20300, Y + 300)]]
    )
    yield 103, 60, None, None, None, geom([_offset_box(29000, -1000, 32000, 2000)])
    yield 104, 70, None, None, None, geom([_offset_box(50000, 0, 51000, 1000)])
    yield 104, 80, None, None, None, geom([_offset_box(32000, 2000, 33000, 3000)])
    yield 105, 55, None, None, None, geom([box(15.1, 60.1, 15.2, 60.2)], srid=4326)


def zones(_: Random):
    west_polygon = [
        _offset_box(-3500, -500, 2000, 5500),
        _offset_box(-1200, 800, 1200, 3200),
    ]
    yield 1, 301, ["Sør", "South"], ["sme", "nor"], geom(west_polygon)
    yield 2, 12345, ["A", "B", "C"], [None, "fkv", "nor"], geom(
        [_offset_box(2000, -500, 7500, 5500)[:-1]], srid=32633
    )
    yield 3, 301, None, None, geom(
        [_offset_box(30000, 0, 30100, 100)], [_offset_box(30500, 0, 30600, 100)]
    )
    yield 4, 7, ["Only"], ["sme", "nor"], geom(
        [[(20000, Y), (20000, Y), *_offset_box(20000, 0, 21000, 1000)]]
    )
    yield 5, None, ["Nameless"], ["nor"], geom(west_polygon)
    yield 6, 42, ["Degrees"], [], geom([box(15.0, 60.0, 15.5, 60.5)], srid=4326)
    yield 7, 8, [], ["NOR"], geom([[(0, Y), (1, Y), (0, Y), (1, Y)]])
    yield 8, 9, ["Empty"], ["nor"], geom()
    yield 9, 9, ["No ring"], ["nor"], geom(west_polygon, [])
    yield 10, 10, ["Not finite"], ["nor"], geom(
        [[(0, Y), (NAN, Y), (5, INF), (None, 4)]]
    )
    yield 11, 11, ["No system"], ["nor"], geom(west_polygon, srid=None)
    ((ring, _hole),) = geom(west_polygon)["polygons"]
    for feature_id, polygons in enumerate(
        [None, [[ring], None], [[ring, None]], [[[*ring, None]]], [[ring, []]]], 12
    ):
        yield feature_id, 12, [None], ["nor"], {"polygons": polygons, "srid": 25833}


def land(_: Random):
    yield 1, geom(
        [_offset_box(-3000, 0, 1500, 4500), _offset_box(-1500, 1000, 500, 3000)]
    )
    yield 2, geom(
        [[(1500, Y), (6000, Y + 4500), (6000, Y), (1500, Y + 4500)]],
        [_offset_box(1000, -100, 2000, 100)],
    )
    yield 3, geom([_offset_box(-3000, 0, 1500, 4500)], srid=32633)
    yield 4, geom([box(7.123456, 59.5, 8.0, 60.0)], srid=4326)
    yield 5, None


def landed_files(random: Random):
    names = [
        "grid2020_1957.nc",
        "sd_1957.nc",
        "grid2020_1958.nc",
        "sd_1958.nc",
        "sd_2023.nc",
        "grid2020_2024.nc",
    ]
    names += [
        "SD_1959.nc",
        "sd_01960.nc",
        "xsd_1961.nc",
        "sd_1962_fixed.nc",
        "a.b.1999",
        "sd_١٩٦٣.nc",
    ]
    names += [".nc", "README", "sd_1964.nc ", ""]
    for folder, name in product(["", "a_fixed/2001/", "snø v1.2/"], names):
        for _ in range(random.choice([0, 1, 2, 3])):
            yield folder + name, random.choice([None, 0, 5, 2**40]), datetime(
                2024, 3, random.choice([9, 10]), 2, 30
            )


def mirror_transfers(random: Random):
    # The payloads are synthetic, and some are deliberately corrupted.
    names = [
        f"{prefix}_{year}.nc"
        for prefix in ("grid2020", "sd", "SD")
        for year in (*range(1957, 1966), 2024)
    ]
    for folder, name in product(["", "snø v1.2", "unlisted"], names):
        for attempt in random.sample(range(1, 6), random.choice([0, 1, 3, 4])):
            payload = f"{folder} {name} {attempt}".encode()
            digest = hashlib.sha256(payload).hexdigest()
            declared_metadata = random.choice([len(payload), None]), random.choice(
                [digest, digest.upper(), None]
            )
            content = random.choice(
                [payload, payload, payload, payload[:-1], payload[::-1], b"", None]
            )
            row = (
                folder,
                name,
                attempt,
                random.choice([200, 200, 200, 503, None]),
                *declared_metadata,
                content,
            )
            yield from [row] * random.choice([1, 2])


def series_files(random: Random):
    line_endings = {
        "out/0301.csv": "\n",
        "old/0301.csv": "\r\n",
        "12345.csv": "\n",
        "a.b.csv": "\n",
        "0009.CSV": "\n",
    }
    keys = list(
        product(
            ("ski_days", "Ski_days ", '"x"'),
            (1959, 1960, 1960, 1961, 1969, 1990, 2013, 2014, 2022),
        )
    )
    values = [
        "",
        "nan",
        "NaN",
        "Infinity",
        " 2",
        "1d",
        "0",
        "0",
        "1e1",
        "-.5",
        "3.",
        "+4.25",
        "7",
        "8.5",
    ]
    malformed_lines = [
        "",
        "a,total,3",
        ",1960,3",
        "a,1960",
        "a,1960,1,2",
        "a, 1960,1",
        "a,19600,1",
    ]
    edge_case_lines = ["far,1960,2", "far,2013,-inf", "zero,1960,0", "zero,2013,1"]
    for path, line_ending in line_endings.items():
        lines = [f"{metric},{year},{random.choice(values)}" for metric, year in keys]
        yield path, line_ending.join(
            ["ski_days,1960,99", *lines, *malformed_lines, *edge_case_lines]
        )
    yield "out/0042.csv", "type,year,value\n"
    yield "out/0043.csv", ""


def areas(_: Random):
    yield "NO", "Øvre Zøl (kyst)", None
    yield "R1", "øvre  zøl/kyst!", ""
    yield "C3", ' Isle_2, "x"', "03"
    yield "C4", "", None


def projection_documents(random: Random):
    def generate_entries(num_values: int):
        for year in random.choices(
            [2030, 2031, 2060, 2071, 2100, None], k=random.choice([0, 5, 8])
        ):
            entry = [
                year,
                *(random.choice([None, -1, 0.5, 2, 2]) for _ in range(num_values)),
            ]
            yield entry[: random.choice([1, 3, 3, 3])]

    variables = ("precipitation_amount", "air_temperature", "wind")
    scenarios = ("RCP45", "RCP85", "rcp85")
    for request in product(("NO", "R1", "C4", "gone"), variables, scenarios):
        for day in range(1, random.choice([1, 3, 4])):
            data = {
                "minMaxModelValues": [*generate_entries(2)],
                "modelValues": [*generate_entries(1), None, []],
                "obsValues": [*generate_entries(1)],
            }
            body = json.dumps({"data": data})
            malformed = [
                None,
                "",
                body[:-1],
                body + "}",
                f"[{body}]",
                json.dumps({"data": data | {"obsValues": {}}}),
            ]
            row = (
                *request,
                datetime(2024, 1, day),
                random.choice([body] * 9 + malformed),
            )
            yield from [row] * random.choice([1, 2])
    bands = [[2031, 1, 2], [2031, 3, 0]]
    observed = [[2031, value] for value in (0, 1, 2, 4)]
    data = {
        "minMaxModelValues": bands,
        "modelValues": [[2031, 1.5], [2100, 4]],
        "obsValues": observed,
    }
    yield "C3", "air_temperature", "RCP45", datetime(2024, 1, 1), json.dumps(
        {"data": data}
    )


def anomaly_files(_: Random):
    def build_csv(header: str, *lines: str, line_ending: str = "\n") -> bytes:
        return line_ending.join(
            ["Title, °F", "", "1999,1", '"a, b"', "", "", header, *lines]
        ).encode("latin-1")

    surface_column = "Earth's surface (land and ocean)"
    lines = ["1956,1", "1957,-.5", " 1961 , 2 ", '"1990","1.5"', "1990,2.5"]
    lines += ["2020,", "2021", "2022,n/a", "", "Note ±,1", "1999.5,1"]
    yield 1, "temperature", build_csv(
        f'"Air, °F", "{surface_column}" ,Year',
        '"1,5",0.25,1961',
        ",1e0,2013",
        line_ending="\r\n",
    )
    yield 2, "temperature", build_csv(f"Year,{surface_column}", "1961,")
    yield 1, "precipitation", build_csv("Year,Anomaly", "1960,9")
    yield 2, "precipitation", build_csv(" Year , Anomaly ", *lines)
    yield 3, "precipitation", build_csv("year,Anomaly", *lines)
    yield 3, "wind", build_csv("Year,Anomaly", *lines)
    yield 4, "precipitation", b"too short"


def build(seed: int = 7) -> dict[str, list[tuple]]:
    generators = [
        grid_daily,
        grid_annual,
        grid_slabs,
        pop_cells,
        zones,
        land,
        landed_files,
        series_files,
        areas,
    ]
    generators += [projection_documents, anomaly_files, mirror_transfers]
    return {
        generator.__name__: list(generator(Random(seed))) for generator in generators
    }


def prepare_input_folder(dataset: str, tmp_path_factory) -> str:
    """Return the input folder for the "sample", "odd" (edge case) or "empty" dataset."""
    if dataset == "sample":
        return get_data_folder("sf0.01")
    tables = {name: rows if dataset == "odd" else [] for name, rows in build().items()}
    return write_inputs(tmp_path_factory.mktemp(dataset), **tables)
