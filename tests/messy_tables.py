"""Generate a small test dataset with far more data quality issues than real data. All text is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, iso_week_labels

REGULAR_CODES = [
    "EU27_2020",
    "DE",
    "A1",
    "A2",
    "A3",
    "B1",
    "B2",
    "C1",
    "C2",
    "FLAT",
    "HUGE",
]
EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "eu",
    "pl",
    "DE ",
    "Ünï",
    "😀",
    "￮",
    'q"t',
    "a,b",
    "x\ny",
    "c\rr",
    "b\\",
    "#1",
    "null",
]
EDGE_CASE_SEXES = [None, "", "t", "UNK"]
EDGE_CASE_LABELS = [
    None,
    "",
    "note",
    "2020W12",
    "2020-W00",
    "2020-W99",
    "2021-W53",
    "2019-W7 ",
    "2019-W-1",
    "2019-W05\n",
]
EDGE_CASE_LABELS += [
    "+202-W05",
    " 202-W05",
    "202 -W05",
    "2019-W.5",
    "2019-W5\x01",
    "2019",
]
MILD_EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        ":",
        " : z",
        "12 p",
        " 7 ep ",
        "12  p",
        "1e3",
        "12,0",
        "12 ",
        "١٢",
        "\x0112",
        "+",
        "1.2.3",
    ),
    *(
        " 12",
        "12\n",
        "\t12\r\n",
        "+5",
        "-1",
        "0012",
        "12.",
        "-12.7",
        ".5",
        ".",
        "-.",
        "0",
        'say "hi"',
        "a\\",
        '\\"',
    ),
]
EDGE_CASE_CELLS = [
    *MILD_EDGE_CASE_CELLS,
    "2147483647",
    "-2147483648",
    "2147483648",
    "0" * 30 + "7",
    "12\x01",
]


def _generate_regular_cell(rng, code, week_index):
    if code == "FLAT":
        return "100"
    if code == "HUGE":
        return str(2_147_483_647 - rng.randrange(2) * rng.randrange(2**32))
    return str(
        rng.randint(90, 110)
        + 60 * (week_index % 52 < 9)
        + 80 * (230 < week_index < 240)
    )


def _generate_feed(rng):
    labels = iso_week_labels(2018, 365)
    cells = []
    for code in REGULAR_CODES:
        for week_index, label in enumerate(labels):
            for sex in "FMT" if code == "DE" else "T":
                for _ in range(rng.choice([0, *[1] * 20, 2, 2, 3])):
                    is_edge_case = code != "FLAT" and rng.random() < 0.02
                    text = (
                        rng.choice(MILD_EDGE_CASE_CELLS)
                        if is_edge_case
                        else _generate_regular_cell(rng, code, week_index)
                    )
                    cells.append((sex, code, label, text))
    for _ in range(2500):
        label = rng.choice(EDGE_CASE_LABELS if rng.random() < 0.3 else labels[::13])
        cells.append(
            (
                rng.choice([*EDGE_CASE_SEXES, *"FMTTT"]),
                rng.choice(EDGE_CASE_CODES),
                label,
                rng.choice(EDGE_CASE_CELLS),
            )
        )
    cells += [
        ("T", "MUTE", "2020-W01", ":"),
        ("T", "UNDATED", "note", "5"),
        ("T", "GONE", "2020-W01", None),
    ]

    new_year_offsets = [timedelta(microseconds=-1), timedelta(0), timedelta(days=115)]
    timestamps = [
        datetime(year, 1, 1) + offset
        for year in range(2014, 2027)
        for offset in new_year_offsets
    ]
    cell_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 20_000), len(cells) - 2)]
    rows = [
        (cell_id, "W", sex, "NR", *rest, rng.choice(timestamps))
        for cell_id, (sex, *rest) in zip(cell_ids, cells)
    ]
    rows += rng.choices(rows, k=300)
    return rng.sample(rows, len(rows))


def _generate_wide_table(rng):
    codes = [*REGULAR_CODES, *REGULAR_CODES[:4], *EDGE_CASE_CODES, *EDGE_CASE_CODES[:5]]
    columns = {
        "geo_time_period": [*codes, "MUTE", "GONE"],
        "sex": [
            rng.choice([*EDGE_CASE_SEXES, *"FMTTT"]) for _ in range(len(codes) + 2)
        ],
        "freq": ["W"] * (len(codes) + 2),
        "unit": ["NR"] * (len(codes) + 2),
    }
    for year in (2018, 2019, 2021):
        for week in (*range(1, 54, 4), 99):
            cells = [
                (
                    rng.choice(EDGE_CASE_CELLS)
                    if rng.random() < 0.3
                    else _generate_regular_cell(rng, code, week)
                )
                for code in codes
            ]
            columns[f"w{year}_{week:02d}"] = [*cells, ":", None]
    return pa.table(
        {
            name: pa.array(columns[name], pa.string())
            for name in rng.sample(list(columns), len(columns))
        }
    )


def _generate_csv_field(rng, column_name):
    if column_name in ("geo\\TIME_PERIOD", "country", "geo"):
        return rng.choice(["DE", "DE", "A1", "pl", "", '"a,b"', "😀"])
    if column_name == "sex":
        return rng.choice(["T", "T", "F", ""])
    return rng.choice(
        [
            "",
            '""',
            ":",
            "1",
            "2",
            "3",
            "40",
            " 12",
            "12.7",
            '"1,5"',
            '1"2,"3',
            '"a""b"',
            "2147483648",
        ]
    )


def _generate_releases(rng):
    id_column_variants = [
        *[["freq", "sex", "unit", "geo\\TIME_PERIOD"]] * 5,
        ["country", "sex"],
        ["geo\\TIME_PERIOD"],
        ["sex", "country", "geo\\TIME_PERIOD", "sex"],
        ["sex", "geo"],
    ]
    labels = [
        *iso_week_labels(2020, 53)[::6],
        "2020-W01",
        "2020W12",
        "note",
        "",
        "2020-W99",
    ]
    files, lines = [], []
    for file_id in range(1, 61):
        if file_id % 15:
            files.append(
                (
                    file_id,
                    f"office-{rng.randrange(7)}",
                    "weeks.csv",
                    datetime(2021, rng.randint(1, 4), 1),
                )
            )
        column_names = rng.choice(id_column_variants) + rng.sample(
            labels, rng.choice([0, 5, 8, 10, 12, 14])
        )
        if rng.random() < 0.3:
            rng.shuffle(column_names)
        csv_lines = [
            ",".join(
                f'"{name}"' if rng.random() < 0.1 else name for name in column_names
            )
        ]
        for _ in range(rng.choice([0, 3, 6, 12])):
            fields = [_generate_csv_field(rng, name) for name in column_names]
            line = ",".join(
                rng.choice(
                    [fields] * 6
                    + [fields[:-2], [*fields, "9"], [*fields[:-2], '"open', "5"]]
                )
            )
            csv_lines += rng.choice([[line]] * 6 + [[line, line], [""]])
        n_skipped_lines = rng.choice([0] * 12 + [1, len(csv_lines)])
        lines += [
            (file_id, line_no, text) for line_no, text in enumerate(csv_lines, 1)
        ][n_skipped_lines:]
    return files, rng.sample(lines, len(lines))


def _generate_areas():
    chain = [(f"L{i}", f"L{i + 1}", f"L{i + 1}") for i in range(11)]
    return [
        *chain,
        ("L11", "EU27_2020", "A2"),
        ("DE", "EU27_2020", None),
        ("A1", "DE", "L0"),
        ("A2", "DE", "A3"),
        ("A3", "L0", None),
        ("B1", "B2", "B2"),
        ("B2", "B1", "B1"),
        ("C1", "B1", "B1"),
        ("C2", "C2", "C2"),
        ("FLAT", "C2", "UNLISTED"),
        ("HUGE", "DE", "UNLISTED"),
        ("", "UNLISTED", None),
        ("pl", None, ""),
    ]


def write_messy_tables(output_dir, seed=0):
    rng = random.Random(seed)
    files, lines = _generate_releases(rng)
    population_sizes = [None, 0, -5, 1000, 2500, 80_000_000]
    tables = {
        "weekly_cells": _generate_feed(rng),
        "extract_files": files,
        "extract_lines": lines,
        "country_names": [
            ("DE", "Deutschland, 100%"),
            ("pl", "d'Żółć"),
            ("A1", "Twin"),
            ("A2", "Twin"),
            ("ZZ", "No"),
        ],
        "areas": _generate_areas(),
        "populations": [
            (
                rng.choice(REGULAR_CODES),
                rng.randint(2015, 2025),
                rng.choice(population_sizes),
            )
            for _ in range(70)
        ],
    }
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), output_dir / f"{name}.parquet")
    pq.write_table(_generate_wide_table(rng), output_dir / "weekly_wide.parquet")
