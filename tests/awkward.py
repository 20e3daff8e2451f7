"""Synthetic input data for a small retail chain, covering every input edge case."""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support import friday

LARGE_STORE_ID = 2**40 + 3
STORES = [
    (1, "A", 150_000),
    (2, "a", 90_000),
    (3, "B", 90_000),
    (4, "Café, kiosk", 800),
    (5, "", 12_000),
    (6, "D", 30_000),
    (12, " A", 70_000),
    (-7, "C", 41_000),
    (LARGE_STORE_ID, "B", 2**31 - 1),
]
UNKNOWN_STORE_ID = 99
PLANNERS = ["head_office", "Head Office", "équipe/北 50%+" * 30, "", "007", "a=b*"]

# Deliberately malformed CSV files.
HISTORY_CSV_TEXTS = [
    "\ufeffStore,Dept,Date,Weekly_Sales,IsHoliday\r\n1,2,2010-02-05,10.5,FALSE\r\n\r\n"
    '007, "3" ,2010-02-12," 1.25E4 ",tRuE\r1,2,2010-02-05,NA,false\n1,2,2010-02-05,,false',
    '\n\nnote,ISHOLIDAY,date,dept,store,weekly_sales,Store\n"a, b",true,2012-02-29,4,-5,.5,x\n'
    "Store,Dept\n ,true,2011-02-29,4,5,1,x\n,true,2012-2-9,4,5,1,x\n,yes,2012-02-29,4,5,5.,x\n \n",
    "Store,Dept,Date,Weekly_Sales,IsHoliday\n9223372036854775807,1,2010-01-01,1e-400,true\n"
    "9223372036854775808,1,2010-01-01,1,true\n1,١٢,2010-01-01,1,true\n1,1.0,2010-01-01,1,true\n"
    "1,1,2010-01-01,1e999,true\n1,1,2010-01-01,NaN,true\n1,1,2010-01-01,1.5d,true\n"
    '1,1,2010-01-01,"1,204.50",true\n1,1,2010-01-01,na,true\n1,1,2010-01-01,1,NA\n'
    "1\t,1,2010-01-01,1,true\n1,1,2010-01-01 ,1,true\n1,1,0000-01-01,1,true\n"
    "1,1,2010-01-01,1,true,\nStore,Dept,Date,Weekly_Sales,IsHoliday\n\ufeff1,1,2010-01-01,1,true",
    "Store,Dept,Date,IsHoliday\n1,2,2010-02-05,false\n1,2,2010-02-05,false\n",
    "Store,Dept,Date,Weekly_Sales,IsHoliday",
    "\ufeff\r\n",
    "",
]
OTHER_CSV_TEXTS = [
    ("History", 'Store,NA,,"x, y"\n1,2.0,TRUE,\n01,3,false,NA\n1,2'),
    (
        "features",
        "h\r1,2010-02-05,1,2,NA,,-3,4e1,5,6,7,True\r1,2010-02-05,1°,2,3,4,5,6,7,8,9,true",
    ),
    (
        "stores",
        'Store,Type,Size\r1,A,10\r2,"Café, kiosk",20\r1,b,11\r3,NA,5\r4,C,2147483648',
    ),
    ("stores", "1,Z,1\r2,B,x\r5, C ,-0\r1,A"),
    (
        "requests",
        "\n\n1,1,2013-01-04,true\n01,2,2013-01-04,false\n1,002,2013-01-04,TRUE\n1,2",
    ),
    (
        "requests",
        "\ufeff\rhead\r1,2,2013-01-04,false\r\r-3,2,2013-02-01,false\r3,NA,2013-02-01,N",
    ),
    ("requests", "site,department,week,holiday\r\n1,2,2013-01-04,false\r\n"),
    ("requests", ""),
    ("forecast", '"Id", Weekly_Sales\n1_2_2013-01-04,-1\n01_2_2013-01-04,-0.0\n'),
    (
        "forecast",
        "ID,Weekly_Sales\n1_2_2013-01-04,1\n1_2_2013-01-04,2\n1_2_2013-02-30,1\n1_2,inf",
    ),
    (
        "forecast",
        "id,weekly_sales\n1_2_2013-01-04,inf\n-1_2_2013-01-04,1\n1_2_2013-01-04,NA\nx",
    ),
    ("forecast", "ID,Weekly_Sales\n"),
    ("forecast", ""),
    (
        "forecast",
        "x,WEEKLY_SALES,id\n,1,07_3_2010-02-12\n,9,7_03_2010-02-12\n,2,1_9_2010-02-05",
    ),
    (
        "forecast",
        "ID,Weekly_Sales\n1_2_2010-02-05,8\n1_99999999999999999999_2010-01-01,1",
    ),
    ("odd/kind", "É,é,File_ID,n,N\n1,x,true,1,a\n2,,FALSE,2,b"),
    ("odd/kind", "n,file_id\n1.5,7\n1"),
    ("odd/kind", "n\n3"),
]


def _generate_conditions(rng: Random) -> list[tuple]:
    def sample_measurement(low: float, high: float, null_rate: float) -> float | None:
        return None if rng.random() < null_rate else round(rng.uniform(low, high), 2)

    rows = [
        (
            store,
            friday(week),
            sample_measurement(-5, 95, 0.03),
            sample_measurement(2, 4, 0.03),
            *(sample_measurement(-300, 4_000, 0.4) for _ in range(5)),
            sample_measurement(120, 220, 0.1),
            sample_measurement(4, 11, 0.1),
            (week % 9 == 0) != (rng.random() < 0.05),
        )
        for store in [*(store for store, _, _ in STORES), UNKNOWN_STORE_ID, 100]
        for week in range(-55, 20)
        if rng.random() < 0.95
    ]
    return rows + rng.sample(rows, 60)


def _generate_history(rng: Random) -> list[tuple]:
    def sample_sales(store: int, dept: int, week: int) -> float | None:
        baseline = round(
            1_000 * (store % 5 + 1) * (dept % 4 + 1) * rng.uniform(0.8, 1.2) + week, 2
        )
        return rng.choices([baseline, None, 0.0, -baseline / 9], [30, 1, 1, 1])[0]

    active_stores = (1, 2, 3, 4, 5, 12, -7, LARGE_STORE_ID, UNKNOWN_STORE_ID)
    weeks_by_series = {
        (store, dept): range(-55, 14) for store in active_stores for dept in (3, 23)
    }
    weeks_by_series |= {(1, 100 + length): range(length) for length in range(1, 9)}
    rows = [
        (store, dept, friday(week), sample_sales(store, dept, week), week % 9 == 0)
        for (store, dept), weeks in weeks_by_series.items()
        for week in weeks
        if len(weeks) < 9 or rng.random() < 0.9
    ]
    restated_rows = [(*row[:3], 77.0, not row[4]) for row in rng.sample(rows, 30)]
    non_friday_rows = [(1, 3, date(2012, 9, day), 5.0, False) for day in (25, 26)]
    hot_key_rows = [(2, 3, friday(-3), 4_321.0, False)] * 400
    return rows + rng.sample(rows, 60) + restated_rows + non_friday_rows + hot_key_rows


def _generate_reports(rng: Random) -> list[tuple]:
    start = datetime(2012, 12, 1, tzinfo=UTC)
    rows = [
        (
            report_id,
            start + timedelta(seconds=rng.randrange(4)),
            rng.choice([1, 2, 6, UNKNOWN_STORE_ID]),
            rng.choice([3, 23, 105]),
            friday(rng.choice([-60, -3, 5, 6, 7, 15])),
            rng.choices([round(rng.uniform(-500, 9_000), 2), None], [6, 1])[0],
            rng.random() < 0.2,
        )
        for report_id in rng.sample(range(10_000), 200)
    ]
    return rows + rng.sample(rows, 50) + [(10_001, start, 3, 3, friday(5), None, False)]


def _generate_plans(rng: Random) -> list[tuple]:
    rows = [
        (
            planner,
            store,
            dept,
            friday(week),
            rng.choice([None, *[rng.uniform(-9, 9e3)] * 9]),
        )
        for planner in PLANNERS[1:5]
        for store in (1, 2, 5, -7, UNKNOWN_STORE_ID)
        for dept in (3, 23)
        for week in (-3, 0, 5, 6, 15)
        if rng.random() < 0.7
    ]
    copied_rows = [(PLANNERS[0], *row[1:]) for row in rows if row[0] == PLANNERS[1]]
    unmatched_rows = [(PLANNERS[5], 1, 3, friday(99), 1.2345678901234567e19)]
    return rows + rng.sample(rows, 20) + copied_rows + unmatched_rows


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(11)
    csv_files = [*(("history", text) for text in HISTORY_CSV_TEXTS), *OTHER_CSV_TEXTS]
    tables = {
        "stores": list(STORES),
        "store_weeks": _generate_conditions(rng),
        "sales_history": _generate_history(rng),
        "forecast_requests": [
            (store, dept, friday(week), week % 9 == 0)
            for store in (1, 2, 4, 5, 6, -7, LARGE_STORE_ID, UNKNOWN_STORE_ID, 101)
            for dept in (3, 23, 105, 106, 500)
            for week in range(14, 22)
        ],
        "sales_reports": _generate_reports(rng),
        "sales_plans": _generate_plans(rng),
        "csv_files": [(file_id, *file) for file_id, file in enumerate(csv_files, 1)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
