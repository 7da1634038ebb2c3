"""Input tables for tests. All companies, names and amounts are synthetic."""

import random
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sectorscope.sources.inputs import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

# Timestamps around the jobs' cutoffs, plus one in Tallinn's spring DST gap.
_LOAD_TIMES = [
    datetime(2021, 7, 11, 0, 5),
    datetime(2023, 3, 26, 3, 30),
    datetime(2023, 3, 26, 23, 59, 59),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 7, 11, 0, 10),
]
_ACTIVITIES = ["62011"] * 6 + [
    "63111",
    "63111",
    "62012",
    "01111",
    "01112",
    "47911",
    "62011 ",
    "6201",
    "011",
    "",
    None,
]
_AMOUNTS = [
    "0",
    "-50",
    "50",
    "100",
    "100",
    "200",
    "200.01",
    "400",
    "0.01",
    "123456.78",
    "2500000",
    None,
]
_QUARTERS = ["i", "ii", "iii", "iv"]
_NONSTANDARD_QUARTERS = ["I", "iV", "3", "kokku", " i", "5", ""]


def add_rows(data_dir, table, rows):
    """Append row tuples to an input table as a new Parquet file."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table].items()
        }
    )
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(data_dir, **tables):
    """Write all input tables, empty where no rows are given, and return the directory path."""
    for table in INPUT_TABLES:
        add_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    """Read an input table as row tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    ]


def generate_edge_case_tables(seed=7):
    """Generate small typed tables with many nulls, duplicates, ties, conflicts and rows at cutoff boundaries."""
    rng = random.Random(seed)
    registry_codes = [
        "20000000",
        "",
        "007",
        "9",
        *(str(100 + index) for index in range(26)),
    ]

    def random_amount():
        text = rng.choice(_AMOUNTS)
        return None if text is None else Decimal(text)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    tax_rows = []
    for company_index, code in enumerate(registry_codes[:24]):
        for year in range(2021, 2025):
            for quarter in _QUARTERS:
                for _ in range(
                    6 if code == "20000000" else rng.choice([0, 1, 1, 1, 1, 2])
                ):
                    name = f"Õun {company_index + (rng.random() < 0.03)} OÜ"
                    tax_rows.append(
                        (
                            maybe_null(code),
                            rng.choice(
                                [name] * 12 + [name.upper(), f" {name} ", " ", None]
                            ),
                            random_amount() if rng.random() < 0.5 else Decimal(300),
                            rng.choice(
                                ["Mäeküla"] * 6 + ["MÄEKÜLA", "Ranna", "ranna ", None]
                            ),
                            year,
                            (
                                quarter
                                if rng.random() < 0.9
                                else rng.choice(_NONSTANDARD_QUARTERS)
                            ),
                            rng.choice(_LOAD_TIMES),
                        )
                    )

    report_rows, revenue_rows = [], []
    for report_id in range(150):
        code = rng.choice(registry_codes)
        year = rng.choice([2017, 2019, 2021, 2022, 2022, 2023, 2023, 2023])
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            period_end = rng.choice(
                [date(year, 12, 31)] * 3 + [date(year, 5, 31), date(year + 1, 1, 1)]
            )
            filer_code = code if rng.random() < 0.9 else rng.choice(registry_codes)
            values = (str(report_id), filer_code, year, period_end)
            report_rows.append((*map(maybe_null, values), rng.choice(_LOAD_TIMES)))
        for _ in range(rng.randrange(8)):
            main_activity = rng.choice(["jah", "Jah", "ei", "ei", "EI", "jah ", None])
            revenue_rows.append(
                (
                    maybe_null(str(report_id)),
                    rng.choice(_ACTIVITIES),
                    random_amount(),
                    main_activity,
                    rng.choice(_LOAD_TIMES),
                )
            )
    late_load_time = datetime(2025, 1, 1)
    report_rows += [
        ("late", "101", 2019, None, _LOAD_TIMES[0]),
        ("late", "101", None, None, _LOAD_TIMES[0]),
    ]
    revenue_rows.append(("late", "99999", Decimal(5), "jah", late_load_time))
    tax_rows.append(("102", "Hiline OÜ", Decimal(9), None, 2022, "i", late_load_time))

    tables = {
        "tax_quarters": tax_rows,
        "revenue_lines": revenue_rows,
        "annual_reports": report_rows,
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables
