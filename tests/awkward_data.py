"""Small test tables that cover many edge cases.

All IDs, vendors and values are synthetic, and many files are intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta

from shelfpulse.sources.tables import SCHEMAS
from shelfpulse.sources.vocabulary import DEFAULT_METRIC_ALIASES
from tests.support import write_table

PRODUCTS = [f"B{n:09d}" for n in range(1, 15)] + [
    "b000000001",
    " B000000002",
    "",
    "Ünï-😀",
    "\uffee",
]
HOT_PRODUCT = PRODUCTS[0]
VENDORS = ["V0001", "V0002", "00123", "1E234", "a/b=c", "", " ", None]
WEEKS = [
    (2025, 52),
    (2025, 53),
    (2026, 0),
    (2026, 1),
    (2026, 2),
    (2026, 14),
    (2026, 48),
]
WEEKS += [(2026, 49), (2026, 50), (2026, 52), (2026, 53), (2026, 54), (2027, 1)]
CELLS = [
    *(
        "0",
        "1",
        "12.5",
        "-3",
        "0.25",
        "45%",
        "115.00%",
        "(9.85)%",
        "12,55%",
        "↓2.5%",
        "▲ 3",
    ),
    *(
        "$1,234.56",
        "AED 7",
        "1.234,56",
        "1,23",
        "(1,234)",
        "25 bps",
        "10bp",
        "5 GBP",
        "3 PCT",
    ),
    *(
        "8.5E+01",
        "+4",
        " 7 ",
        "1\u00a0000,5",
        "$-2",
        ".5",
        "5.",
        "1,234,56",
        "-0",
        "(0.00)%",
    ),
    *(
        "",
        " ",
        "N/A",
        "--",
        "NaN",
        "inf",
        "7d",
        "1f",
        "#REF!",
        "1.2.3",
        "0x10",
        "()",
        "%",
        "٣",
    ),
]
METRIC_HEADERS = [
    *(
        "Product GMS($)({})",
        "Product Sales($)({})",
        "Net Ordered Units({})",
        "GV({})",
        "ASP({})",
    ),
    *(
        "Net PPM({})(%)",
        "SoROOS(%)({})(%)",
        "SoROOS(%)({})",
        "Net Receipts (Units)({})",
    ),
    *("Net Receipts($)({})", "CP($)({})", " Deal \t GMS ($)({})", "Revenue WoW({})(%)"),
    *("Mobile GV({})", "Clicks (% Of All)({})(%)", "PPM($)({})(%)", "GV (Units)({})"),
]
OTHER_HEADERS = [
    "Brand Name",
    "SKU",
    "Product Title",
    "ASIN",
    "",
    "Notes",
    "GV(week 1)",
    "(Week 1)",
]
EXPORT_PERIODS_BY_FILE = {
    "V0001-W49-W50-2026.csv": ("Week 49 ", "Week 50", "T12M"),
    "V0001-W50-2026 (copy).CSV": ("Week050", "Q 42026"),
    "V0002-w52-w1.csv": ("Week 52 ", "Week 53 ", "Week 1 ", "Month 13"),
    "V0002-W53-2025.csv": ("Week 52", "Week 53", "Week 0", "September2026 "),
    "NEW01-ranges.csv": (
        "11/29/2026-12/6/2026",
        "12/06/2026-12/13/2026",
        "2/30/2026-3/9/2026",
    ),
    "W2-ALL.csv": ("Week 1", "Week 2", "11/1/2026-11/30/2026", "07", "Quarter 5"),
    "V0001--months.csv": ("Nov", "Quarter 4 2026"),
}
DAILY_REPORT_CSV = (
    'Orders by day\nNote,"two\nlines"\n\nSelected period,All,NET_OPS,1\n'
    "period,MERCHANT TYPE,Metric Type,Sat Dec 05 2026,Mon Dec 06 2026,Mon Feb 30 2026,Total,"
    "Sat Dec 05 2026\n"
    "Selected period so far,All,NET_OPS,{0},N/A,5,9,1\nSelected period so far,All,NET_OPS,2\n"
    "Selected period so far,All,NET_UNITS,-2.75,3.5\nSelected period so far,All,NET_GMS,8,8\n"
    'Selected period so far 3P,3P,NET_OPS,"1,234.5",{1}\nselected period,All,NET_SPOT_CP,7,7\n'
    "Previous year,All,NET_OPS,(4),0,1,1,,99\nPrevious year 3P,3P,NET_OPS,0\nBest sellers\n"
)
OTHER_FILES = {
    "weekly/performance/V0003-W49-2026-headers.csv": "ASIN,GV(Week 49 )",
    "weekly/performance/V0003-W49-open.csv": 'ASIN,GV(Week 49 )\nB000000001,"1\n',
    "weekly/performance/V0003-W49-escaped.csv": 'ASIN,GV(Week 49 )\nB000000001,"1""',
    "weekly/performance/V0003-W49-long.csv": "ASIN,GV(Week 49 )\nB000000001,1,\n",
    "weekly/performance/V0004-W49-lower.csv": "asin|GV(Week 49 )|Day\nB000000001|1|soon\n",
    "weekly/performance/V0001-W48-2026-quirks.csv": (
        '\r\n\n"ASIN",Product Title,GV(Week 48 )\r\nB000000001,11" wide,1\n\n""\n \n'
        'B000000002,"a ""b"",\r\nc"d"e,2\nB000000003,lone\rreturn\nB000000004,x,3\r'
    ),
    "weekly/performance/V0005-W49.json": '{"ASIN": "B000000001", "GV(Week 49 )": 4}',
    "weekly/performance/V0006-W49.csv": None,
    "weekly/performance/V0007-W49.xlsx": b"\x00\x01",
    "weekly/performance/.V0008-W49.csv": "ASIN\nB000000001\n",
    "weekly/performance/empty.csv": "",
    "weekly/performance/old/V0009-W01.csv": "ASIN,Product GMS($)(T12M )\nB000000001,5\n,5\n",
    "weekly/ratings/V0001-ratings_202613.csv": b"ASIN\tItem Name\nB000000001\tCaf\xe9\n",
    "daily/V0001-Daily_202612060630.csv": DAILY_REPORT_CSV.format(10, 6),
    "daily/V0001-DAILY_202612070630.csv": DAILY_REPORT_CSV.format(20, "N/A"),
    "daily/shop-daily.csv": DAILY_REPORT_CSV.format(30, 1),
    "daily/V0002-daily-notes.csv": "Orders by day\n",
    "daily/V0002-daily-empty.csv": "\r\n",
    "daily/V0002-daily.json": '[{"SKU": "S1", "NET_UNITS": 2.9}]',
    "historical/T12M_20261399_2026-11-05.csv": (
        "CCOGS %, product gms ,Total Product Sales,Child ASIN,asin,Lead Days,Date\n"
        "5,(2.5),9,B000000009,B000000001,3,2026-01-01\n5,1,9,B000000009,,3,2026-01-01\n"
    ),
    "historical/orders.csv": (
        "Order Day;ASIN;Seller SKU;Ordered Units;CP\n2026-12-01;B000000001;;-1,9;1\n"
        "2026-12-01T23:59:59;B000000001;S;2\n2026-02-30;B000000002\n12/5/2026;B000000002\n"
        "2026-12-01 24:00:00;B000000003\n2026-1-1;B000000003\n0000-01-01;B000000003\n"
    ),
    "historical/lines.json": (
        '\ufeff{"ASIN": "B000000001", "Title": "a \\"b\\" }, \\u00e9\\ud83d\\ude00", "CP": 1.10}'
        '\r\n \n{}\n{"gift": true, "CP": "2", "ASIN": 12, "CP": -1e2, "Title": null, "": ""}'
    ),
    "historical/array.json": '[\n {"SKU": 1.50, "Date": "2026-12-02"},\n {"a\\/b": false}\n]\n',
    "historical/keyless.json": "[{}]",
    "historical/none.json": "[]",
    "historical/blank.json": " \n",
    "historical/nested.json": '{"ASIN": {"id": 1}}',
    "historical/pretty.json": '{\n"ASIN": "B000000001"\n}',
    "historical/two-on-a-line.json": '{"a": 1} {"a": 2}',
    "historical/trailing.json": '[{"a": 1},]',
    "historical/cut.json": '{"a": 1}\n{"a": ',
    "historical/scalar.json": '{"a": 1}\n"text"',
    "readme.txt": "not data",
    "csv": "no suffix",
    "top.csv": "Name\nx\n",
}
SELECTION_FILES = {
    "vendors/Alder.csv": "Note,Matched_ASIN,ASIN\nx,B000000001,B9\n,B000000001\n,, \n, b1\n",
    "vendors/Birch.json": '{"asin": "B000000002"}\n{"asin": null}',
    "vendors/padded.csv": " ASIN\nB000000003\n",
    "vendors/broken.csv": 'ASIN\n"B000000003\n',
    "vendors/.hidden.csv": "ASIN\nB000000003\n",
    "vendors/unreadable.csv": None,
}
VENDOR_MAP = [
    (1, "V0002", "Birch"),
    (2, "V0001", "Alder"),
    (3, "00123", "Alder Home"),
    (4, "V0010", "Alder"),
    (5, "1E234", "Cèdre"),
    (6, "V0011", None),
    (7, "V0012", ""),
    (8, "V0002", None),
    (9, "V0001", "Alder, Ltd"),
    (10, "a/b=c", "Q"),
]
WATCH_LIST_FILES = [
    "ALDER HOME-list.csv",
    "birch-alder.csv",
    "CÈDRE.json",
    "PROMO7-picks.csv",
    "X-q.CSV",
    "",
]
ARRIVAL_TIMES = [
    datetime(2026, 12, 15, 9),
    datetime(2026, 12, 28),
    datetime(2027, 1, 5, 12),
]


def _make_file_rows(rng, contents_by_path):
    return [
        (
            path,
            rng.choice(ARRIVAL_TIMES),
            content.encode() if isinstance(content, str) else content,
        )
        for path, content in contents_by_path.items()
    ]


def _random_product(rng):
    return HOT_PRODUCT if rng.random() < 1 / 3 else rng.choice(PRODUCTS)


def _make_export_csv(rng, periods):
    headers = [
        h.format(p) for h in METRIC_HEADERS for p in periods if rng.random() < 0.8
    ]
    headers += ["ASIN", *rng.sample(OTHER_HEADERS, 5)]
    rng.shuffle(headers)
    value_pools = [
        rng.choice([CELLS, CELLS[:5], ["0.1", "0.03", "1", "20%"]]) for _ in headers
    ]
    columns = list(zip(headers, value_pools, strict=True))
    rows = [
        [
            _random_product(rng) if name == "ASIN" else rng.choice(pool)
            for name, pool in columns
        ]
        for _ in range(14)
    ]
    rows[3] = rows[3][: len(headers) // 2]
    delimiter = rng.choice(",;|")
    line_ending = rng.choice(["\n", "\r\n"])
    lines = (
        delimiter.join(f'"{cell}"' if delimiter in cell else cell for cell in record)
        + line_ending
        for record in (headers, *rows)
    )
    return rng.choice(["", "\ufeff"]) + "".join(lines)


def _random_metric_value(rng):
    boundary_values = [
        None,
        0.0,
        -0.1,
        0.05,
        0.1,
        0.15,
        0.2,
        0.3,
        0.7,
        0.8,
        0.9,
        0.95,
        1.0,
        1.05,
    ]
    return rng.choice([*boundary_values, round(rng.lognormvariate(0, 3), 2)])


def _make_weekly_rows(rng):
    metric_columns = [
        name for name, dtype in SCHEMAS["weekly_metrics"].items() if dtype == "double"
    ]
    rows = []
    for row_id in rng.sample(range(-50, 5000), 330):
        year, week = rng.choice(WEEKS)
        rows.append(
            {name: _random_metric_value(rng) for name in metric_columns}
            | {
                "row_id": row_id,
                "asin": None if rng.random() < 0.08 else _random_product(rng),
                "vendor_code": rng.choice(VENDORS),
                "week_year": year,
                "week_number": week,
                "source_file": rng.choice(
                    ["V0001-W1.csv", "V0003-W1.csv", "V0001--x.csv", "x"]
                ),
                "loaded_at": rng.choice(ARRIVAL_TIMES),
            }
        )
    isolated_row = rows[0] | {
        "row_id": 6000,
        "asin": "LONE",
        "week_year": 2024,
        "week_number": 9,
    }
    null_row = (
        isolated_row
        | dict.fromkeys(metric_columns)
        | {"row_id": 6001, "week_number": 10}
    )
    constant_row = (
        isolated_row | dict.fromkeys(metric_columns, 0.1) | {"week_number": 11}
    )
    return [
        *rows,
        isolated_row,
        null_row,
        *(constant_row | {"row_id": 6002 + n} for n in range(12)),
    ]


def _make_history_row(rng):
    year, week = rng.choice(WEEKS)
    metric = rng.choice(
        ["Ordered_Revenue", "Ordered_Units", "Net_PPM", "PPM", "Sessions"]
    )
    value = _random_metric_value(rng) or 0.0
    processed_at = rng.choice(ARRIVAL_TIMES)
    asin = _random_product(rng)
    vendor = rng.choice(VENDORS)
    return asin, vendor, week, year, metric, value, processed_at, rng.choice("ab")


def _make_sales_row(rng):
    sold_at = datetime(2026, 10, 20) + timedelta(
        rng.randrange(30) * 4, rng.choice([0, 0, 86399])
    )
    off_calendar_dates = [
        None,
        datetime(1970, 1, 1),
        datetime(2024, 1, 31),
        datetime(2032, 2, 29),
    ]
    return (
        _random_product(rng),
        rng.choice(["", "S1", "S2"]),
        rng.choice([sold_at] * 8 + off_calendar_dates),
        rng.choice(["", "Tea", "tea", "\uffee", "😀"]),
        rng.choice([0.0, 0.1, 0.2, -0.3, 19.99, 200.0]),
        rng.choice([0, 1, -1, 4]),
        rng.choice([None, 0.1, 120.0]),
        rng.choice([None, 0.0, 0.1]),
        "orders.csv",
    )
