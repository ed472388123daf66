"""Build a copy of the small tables containing the edge cases that the jobs must handle.

All the bad data here is synthetic: infinities, constant and all-null columns, a duplicated
reading that makes up a third of all rows, and many kinds of malformed text.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "DATE,HEAT_DEMAND_HOUR_MEAN,REG_DT"

# Columns to overwrite with a single constant value.
CONSTANT_COLUMNS = {
    "compressor_readings": {"h1": None, "motor_current": 0.1, "pressure_switch": 0.0},
    "particle_events": {"der_pt_tot": None, "pri_tau_eta": 0.1},
    "card_payments": {"v3": None, "v28": 0.1},
    "wine_samples": {"ph": None, "sugar": 0.1},
}

# Values that overwrite the first rows of a column.
EDGE_CASE_VALUES = {
    "loan_applications": {
        "home": ["", " ", "RENT", "a.b`c", "${env:HOME}", "Missing", "two\nlines"],
        "desk_code": ["", "\U0001f600 7", "-12.5", "007x9", "٣"],
        "flags": [
            "0x7FFFFFFFFFFFFFFF",
            "0x8000000000000000",
            "-9223372036854775808",
            "0b",
            "-0x1",
            "\t0B101\n",
            "1_0",
        ],
        "applied_at": [
            "2023-02-29",
            "2024-03-10 2:30",
            "1/1/2021T12:00 am",
            "2024-1-5",
            "0:00:00.25",
        ],
        "call_time": ["13:00 PM", "24:00"],
        "due_on": [
            "2/30/2024",
            "2024-02-29 ",
            "2024/02-03",
            "2024-02-03\n",
            "02/3/2024",
        ],
        "details": [
            '{"a": 1, "a": "x"}',
            '{"b": 1, "b": null}',
            '{"c": 1e2}',
            '{"d": "1"} x',
            "null",
            '{"": {"e": []}}',
        ],
    },
    "fault_intervals": {
        "start_text": [
            "1/1/2020 0:00",
            "2/30/2024 1:00",
            None,
            " 01/5/2024 7:5 ",
            "1/5/2024 24:00",
        ]
    },
    "heat_feed_files": {
        "csv_text": [
            "",
            HEADER,
            f'\r\n{HEADER}\r\n\r\n2024-03-10 11:30:00," 1e3 ","a,""b"""\r\n2024-02-30 00:00:00,1,\r\n',
            f"{HEADER}\n2024-01-01 24:00:00,1,x\n2024-01-01 01:00:00,inf,\n"
            "2024-01-01 01:00:00,2\n2024-01-01 01:00:00,3,",
        ]
    },
}


def _with_column(table: pa.Table, name: str, values: list) -> pa.Table:
    return table.set_column(
        table.column_names.index(name), name, pa.array(values, table[name].type)
    )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    rng = np.random.default_rng(0)
    for path in sorted(Path(source_dir).glob("*.parquet")):
        table = pq.read_table(path)
        for name in [
            field.name for field in table.schema if field.type == pa.float64()
        ]:
            values = table[name].to_pylist()
            for row_index, value in zip(
                rng.permutation(len(values)), [np.nan, np.inf, -np.inf, None, -0.0, 0.0]
            ):
                values[row_index] = value
            table = _with_column(table, name, values)
        for name, value in CONSTANT_COLUMNS.get(path.stem, {}).items():
            table = _with_column(table, name, [value] * len(table))
        for name, values in EDGE_CASE_VALUES.get(path.stem, {}).items():
            table = _with_column(
                table, name, values + table[name].to_pylist()[len(values) :]
            )
        if path.stem == "compressor_readings":
            table = pa.concat_tables([table, table.take([700] * (len(table) // 2))])
        pq.write_table(table, output_dir / path.name)
