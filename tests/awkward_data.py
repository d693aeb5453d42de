"""Generate a small dataset made up mostly of edge cases.

All data is synthetic, including the deliberately corrupted files and API responses.
"""

import json
from calendar import monthrange
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_parquet
from tradepanel.functions.months import month_range
from tradepanel.queries.campaign import COMMODITIES
from tradepanel.queries.modelling_sql import EXOGENOUS_COLUMNS
from tradepanel.sources import schemas

HEADER = (
    "typeCode,freqCode,refPeriodId,refYear,period,flowDesc,partnerISO,partnerDesc,cmdCode,cmdDesc,"
    "qty,primaryValue"
)

_REPORTERS = ["QBA", "QBB", "007", ""]
_PARTNERS = ["xav", "XAV", "xav ", "xbb", "XCC", "W00", "s19", "", None]
_PARTNER_NAMES = [
    "Avia",
    "Côte d'Or",
    'The "Isles", Rep. of',
    "￮",
    "\U0001f30d",
    " ",
    "",
    None,
]
_PRODUCT_CODES = [
    "010121",
    "0101",
    "101",
    "01",
    "0102999999",
    "ab12cd",
    "TOTAL",
    "",
    None,
]
_VALUES = [None, 0.0, -0.0, -1.0, -2.0, -50.0, 1.0, 7.0, 7.0, 200.0, 201.0, 1e12]
_MONTHS = [202012, 202101, 202212, 202301, 202312, 202401, 202412, 202509, 202510, None]
_LANDING_TIMESTAMPS = [
    datetime(2022, 9, 30, 23, 59, 59, 999999),
    datetime(2022, 10, 1),
    datetime(2023, 4, 1),
    datetime(2025, 2, 28, 23, 59, 59),
    datetime(2025, 3, 1),
    datetime(2025, 12, 1),
]


def write_all_tables(output_dir: Path) -> None:
    """Generate every table and write it to `output_dir` as Parquet."""
    month_columns = [f"y{month // 100}_m{month % 100:02}" for month in _MONTHS if month]
    tables = {
        "customs_lines": (_generate_customs_lines, schemas.CUSTOMS_LINES),
        "extract_rows": (_generate_extract_rows, schemas.EXTRACT_ROWS),
        "extract_lines": (_generate_extract_lines, schemas.EXTRACT_LINES),
        "trade_panel": (
            _generate_trade_panel,
            _add_double_columns(schemas.TRADE_PANEL, EXOGENOUS_COLUMNS),
        ),
        "submission_rows": (_generate_submission_rows, schemas.SUBMISSION_ROWS),
        "published_actuals": (_generate_published_actuals, schemas.PUBLISHED_ACTUALS),
        "hs4_names": (_generate_hs4_names, schemas.HS4_NAMES),
        "fx_payloads": (_generate_fx_payloads, schemas.FX_PAYLOADS),
        "commodity_catalog": (_generate_commodity_catalog, schemas.COMMODITY_CATALOG),
        "commodity_obs": (_generate_commodity_obs, schemas.COMMODITY_OBS),
        "indicators_long": (_generate_indicators, schemas.INDICATORS_LONG),
        "reer_wide": (
            _generate_reer,
            _add_double_columns(schemas.REER_WIDE, month_columns),
        ),
    }
    for name, (generate_rows, schema) in tables.items():
        random = Random(name)
        rows = list(generate_rows(random))
        random.shuffle(rows)
        if schema.names[0] == "row_no":
            row_numbers = random.sample(range(3 * len(rows)), len(rows))
            rows = [(row_no, *row) for row_no, row in zip(row_numbers, rows)]
        write_parquet(output_dir / f"{name}.parquet", rows, schema)


def build_extract_files() -> dict[str, bytes]:
    """Return the file contents for a landing directory, keyed by file name."""

    def csv_line(
        code="0101",
        partner_name="Côte",
        description='"Horses, ""live"""',
        qty="300",
        value="5",
    ):
        return f"C,M,20210101,2021,202101,Import,xav,{partner_name},{code},{description},{qty},{value}"

    def csv_file(*lines, header=HEADER, encoding="utf-8", newline="\n"):
        return newline.join([header, *lines, ""]).encode(encoding)

    quantities = [
        "-1",
        "0",
        "200",
        "201",
        "",
        "n.a.",
        "NaN",
        "inf",
        "1e3",
        " 7",
        '"8"',
        "1e999",
    ]
    edge_case_lines = [
        *[csv_line(qty=qty) for qty in quantities],
        *[csv_line(value=value) for value in ("", "n.a.", "-3.5", '"1,000"', "12d")],
        csv_line(partner_name='""', description=" padded "),
        csv_line(description='"' + "long, " * 5000 + '"'),
        csv_line() + ",true,",
        csv_line().rpartition(",")[0],
        csv_line().replace(",202101,", ",202101.0,"),
        csv_line().replace(",2021,", ",,"),
        csv_line().replace("Import", ""),
        csv_line().replace("Import", "Re-Export"),
        "",
        ",,,",
    ]
    shifted_lines = [
        line.removeprefix("C,") + ",true" if line else line for line in edge_case_lines
    ]
    return {
        "QBA_M_202101_HS4.csv": csv_file(
            *[csv_line(code=str(code)) for code in range(95, 245)], *edge_case_lines
        ),
        "QBA_M_202101 (1)+50%_HS4.csv": csv_file(
            *edge_case_lines, encoding="latin-1", newline="\r\n"
        ),
        "QBA_X_2022_HS4.csv": csv_file(
            "5,202,é", header='"qty",cmdCode,cmdDesc', encoding="utf-8-sig"
        ),
        "QBA_X_202502_HS4.csv": b"\xef\xbb\xbfqty,cmdDesc\r\r\n1,\xc3\xa9\n2,\xe9\r\n",
        "QBA_X_202503_HS4.csv": csv_file(csv_line(), csv_line(description='"cut off')),
        "QBA_X_202504_HS4.csv": csv_file(
            csv_line(), header=HEADER.replace("qty", "Qty")
        ),
        "QBA_X_202505_HS4.csv": csv_file(),
        "QBA_X_202506_HS4.csv": csv_file(HEADER, csv_line(), header=""),
        "QBA_X_202507_HS4.csv": csv_file("<p>Busy</p>", header="<html>"),
        "QBA_X_202508_HS4.csv": csv_file("1,2,3", header="qty,,qty"),
        "QBA_X_202301_HS4.csv": csv_file(csv_line()),
        "qba_X_202101_HS4.csv": csv_file(csv_line()),
        "QBA_X_202101_HS4.csv.bak": csv_file(csv_line()),
        "QBA_combined.csv": csv_file(
            *[csv_line(f"{code:04}")[2:] for code in range(240, 300)], *shifted_lines
        ),
        "QBB_combined_2.csv": csv_file(
            *shifted_lines, header=HEADER.replace("qty", "weight")
        ),
        "QBB_combined_3.csv": csv_file(
            *shifted_lines, header=HEADER.replace("refYear", "year")
        ),
        "QBB_combined_4.csv": csv_file("Import,300", header="refYear,flowDesc,qty"),
        "QBB_combined_5.csv": csv_file("2021,Export,1", header="qty,refYear,flowDesc"),
        "notes.txt": b"nothing to load",
    }


def _add_double_columns(schema, column_names):
    column_types = {field.name: field.dataType for field in schema}
    return schemas.schema(**column_types, **dict.fromkeys(column_names, schemas.DOUBLE))


def _generate_random_rows(random, n_rows, *column_choices):
    return [tuple(map(random.choice, column_choices)) for _ in range(n_rows)]


def _generate_customs_lines(random):
    flows = ["Exports", "Imports", "Re-exports", "Export", "", None]
    choices = (
        _REPORTERS,
        _MONTHS,
        flows,
        _PARTNERS,
        _PARTNER_NAMES,
        _PRODUCT_CODES,
        _VALUES,
        [None],
        _LANDING_TIMESTAMPS,
    )
    yield from 2 * _generate_random_rows(random, 800, *choices)
    yield ("NUL", None, None, None, None, None, None, None, _LANDING_TIMESTAMPS[0])
    high_cardinality_partners = [
        ("QBA", month, "xav", "Avia", 203) for month in month_range(202312, 202408)
    ]
    high_cardinality_partners += [
        ("QBB", 202401, f"x{n:02}", _PARTNER_NAMES[n % 7], 201) for n in range(33)
    ]
    high_cardinality_partners += [
        ("QBA", 202401, "XAV", "Avia", 201),
        ("QBA", 202412, "xdd", "Dale", 200),
    ]
    high_cardinality_partners += [
        ("", 202510, "xav", "", 201),
        ("007", 202301, "s19", "Areas", 202),
    ]
    for reporter, month, partner, partner_name, n_products in high_cardinality_partners:
        for code in range(100, 100 + n_products):
            value = 5.0 if reporter == "QBB" else random.choice(_VALUES)
            flow = flows[code % 2]
            landed_at = random.choice(_LANDING_TIMESTAMPS[: 4 + (code < 102)])
            yield (
                reporter,
                month,
                flow,
                partner,
                partner_name,
                f"{code:04}10",
                value,
                "R1",
                landed_at,
            )


def _generate_extract_rows(random):
    flows = ["Export", "Import", "Exports", "export", "Ré/export", "", None]
    choices = (
        _MONTHS,
        flows,
        _PARTNERS,
        _PARTNER_NAMES,
        _PRODUCT_CODES,
        _PARTNER_NAMES,
        _VALUES,
        _VALUES,
        _LANDING_TIMESTAMPS,
    )
    yield from 2 * _generate_random_rows(
        random, 900, _REPORTERS, "C", "M", [None], [2021, None], *choices
    )
    high_cardinality_partners = [
        (202101, "XAV", 201),
        (202101, "xbb", 200),
        (202101, "W00", 205),
    ]
    for month, partner, n_products in [
        *high_cardinality_partners,
        (202401, "xav", 210),
        (202509, "XAV", 230),
    ]:
        for code in [
            *range(100, 100 + n_products),
            *random.choices(range(100, 120), k=60),
        ]:
            partner_name = random.choice(_PARTNER_NAMES)
            raw_code = random.choice([f"{code}", f"{code:04}"])
            dimensions = partner, partner_name, raw_code, "Goods"
            sampled_fields = _generate_random_rows(
                random, 1, [0.0, 3.0], _VALUES, _LANDING_TIMESTAMPS
            )[0]
            yield (
                "QBA",
                "C",
                "M",
                None,
                month // 100,
                month,
                "Export",
                *dimensions,
                *sampled_fields,
            )


def _generate_extract_lines(_):
    for file_name, content in build_extract_files().items():
        for line_no, raw_line in enumerate(
            content.removesuffix(b"\n").split(b"\n"), start=1
        ):
            yield (file_name, line_no, raw_line, _LANDING_TIMESTAMPS[0])
    yield (
        "QBC_M_202101_HS4.csv",
        2,
        b"a file whose first line was lost",
        _LANDING_TIMESTAMPS[0],
    )


def _generate_series_keys():
    partners = [f"X{first}{second}" for first in "AB" for second in "ABCDEFGHIJKL"]
    yield from (("QBA", "0101", partner, "Export") for partner in partners)
    yield from (("QBB", f"020{n % 3}", partners[n], "Import") for n in range(12))
    yield from [("QBA", "101", "XAA", "Export"), ("QBA", "0101", "xaa", "Re-export")]
    yield ("007", "", "", "")
    yield from ((reporter, "0101", "XAA", "Export") for reporter in ("", "NUL"))


def _generate_trade_panel(random):
    all_months = month_range(202011, 202511)
    value_generators = [
        lambda month: float(int(random.lognormvariate(8, 0.4) * (1 + month % 100 / 6))),
        lambda month: float(int(random.lognormvariate(5, 2))),
        lambda month: random.choice(_VALUES),
        lambda month: random.choice([0.0, 0.0, 0.0, 0.0, None, 90.0]),
        lambda month: 100.0,
        lambda month: random.choice([10.0, 11.0, 12.0, 13.0, 14.0, -1.0, None, 9000.0]),
        lambda month: 0.0,
    ]
    for index, key in enumerate(_generate_series_keys()):
        months = random.sample(
            all_months, [61, 61, 1, 2, 6, 7, 8, 13, 25, 40, 58][index % 11]
        )
        for month in months + random.choices(months, k=4):
            value = (
                None
                if key[0] == "NUL"
                else value_generators[index % len(value_generators)](month)
            )
            trend = float(month % 7)
            features = [
                trend,
                trend,
                None,
                3.25,
                random.choice([None] * 60 + [1.0, 2.0]),
            ]
            features += [
                random.choice([None, 0.0, -0.0, 0.1]),
                1e6 + random.randint(0, 99),
            ]
            features += [
                random.choice([None, random.random(), trend]) for _ in range(16)
            ]
            yield (
                *key,
                month,
                value,
                *([None] * 22 + [trend] if key[0] == "QBB" else features),
            )


def _generate_submission_keys():
    return [
        (reporter, partner, code, flow)
        for reporter, code, partner, flow in _generate_series_keys()
    ]


def _generate_submission_rows(random):
    raw_values = ["0", "5", "1e3", "2.5E+02"]
    raw_values += ["1.", ".5", "-1", "+1", "1e999", "NaN", "1,000", "５", "5\n"]
    for key in _generate_submission_keys()[:36]:
        yield from [
            ("exact", *key, "7"),
            ("equally exact", *key, "7.0"),
            ("zeros", *key, "0"),
        ]
        yield ("far off", *key, "1e15")
    for key, raw_value in _generate_random_rows(
        random, 200, _generate_submission_keys(), [*raw_values, "", None]
    ):
        yield ("sloppy", *key, raw_value)
    countries = ["QBA", "QBA\n", None], ["XAA", "ＸAA", None]
    key_choices = *countries, ["0101 ", "０101", None], ["Exports", None]
    yield from _generate_random_rows(random, 60, ["hopeless"], *key_choices, raw_values)


def _generate_published_actuals(random):
    keys = [
        *_generate_submission_keys()[3:],
        ("QBZ", "XAA", "0101", "Export"),
        ("QBA", None, "0101", None),
    ]
    values = [7.0, 7.0, 7.0, 0.0, -5.0, None]
    for key, value, landed_at in _generate_random_rows(
        random, 120, keys, values, _LANDING_TIMESTAMPS
    ):
        yield (*key, value, landed_at)


def _generate_hs4_names(random):
    return _generate_random_rows(
        random, 60, ["0100", "0101", "0102", "101", "0103 ", "", None], _PARTNER_NAMES
    )


def _generate_fx_payloads(random):
    invalid_payloads = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        "{}",
        '"{}"',
        '{"rates": null}',
        '{"rates": [1]}',
    ]
    invalid_payloads += [
        '{"rates": {"OBA": 1',
        '{"rates": {"OBA": 1}} trailing',
        "{'rates': {'OBA': 1}}",
    ]
    rates = [1, 1, 1.25, 0.8, 1.26, 0, -1, 1e-7, 1e22, "2", None, True, {"nested": 1}]
    for month in month_range(202211, 202412):
        month_end = date(
            month // 100, month % 100, monthrange(month // 100, month % 100)[1]
        )
        payloads = [
            json.dumps({"rates": dict(zip(("OBA", "OBE", "oba", "Z"), sampled_rates))})
            for sampled_rates in _generate_random_rows(random, 8, *[rates] * 4)
        ]
        days = [month_end] * 5 + [month_end - timedelta(1)]
        statuses = [200] * 5 + [500, None]
        base_currencies = ["USD"] * 5 + ["usd"]
        yield from _generate_random_rows(
            random,
            5,
            days,
            base_currencies,
            statuses,
            payloads + invalid_payloads,
            _LANDING_TIMESTAMPS,
        )


def _generate_commodity_catalog(_):
    return [
        (f"S{n}", f"Good No.{n} (raw)", key, "farm")
        for n, key in enumerate(COMMODITIES)
    ]


def _generate_commodity_obs(random):
    days = [
        date(2022, 12, 30),
        date(2022, 12, 31),
        date(2023, 12, 1),
        date(2023, 12, 29),
        None,
    ]
    days += [
        date(2020, 12, 31),
        date(2024, 11, 30),
        date(2024, 12, 1),
        date(2025, 9, 30),
    ]
    return _generate_random_rows(
        random, 150, ["S0", "S1", "S2", "S3", "S4", "s0", "other", None], days, _VALUES
    )


def _generate_indicators(random):
    names = [
        "GDP",
        "Gross domestic product (gdp)",
        "Gross domestic product",
        "gdp deflator",
        None,
    ]
    names += ["Final consumption expenditure", "Household consumption expenditure"]
    names += ["Gross capital formation, % of GDP", "Gross capital formation"]
    names += ["Changes in inventories"]
    price_types = ["Constant prices"] * 6 + ["constant prices", None]
    adjustments = ["Seasonally adjusted (SA)"] * 6 + ["Not adjusted", None]
    return _generate_random_rows(
        random, 1500, _PARTNERS, _MONTHS, names, price_types, adjustments, _VALUES
    )


def _generate_reer(random):
    names = ["REER, prices", "Real index (reer)", "NEER", None]
    return _generate_random_rows(
        random, 40, _PARTNERS, names, *[[None, None, 99.5, 101.0]] * (len(_MONTHS) - 1)
    )
