"""A tiny hand-written shop, small enough to check results by hand."""

import datetime as dt
from decimal import Decimal

CUSTOMS_DDL = (
    "cust_id bigint, active int, company string, province_id int, city_id int, district_id int, sex int, "
    "marital_status int, education_id int, vocation int, post int, membership_level int, biz_point int, "
    "login_count int, create_at timestamp_ntz, last_login_time timestamp_ntz, idno string"
)


def customs_rows():
    t = dt.datetime(2019, 1, 1, 8, 0, 0)
    # The identity number is made up for the test.
    base = (1, 1, 1, 1, 1, 1, 1, 1, 100, 100, 100, t, t, "110101199001011234")
    return [
        (1, 1, "acme") + base,
        (2, 1, "acme") + base,
        (3, 0, "beta") + base,
        (4, 1, "beta") + base,
    ]


GOODS = [(1, Decimal("10.00"), 1), (2, Decimal("5.00"), 1), (3, Decimal("2.00"), 0), (4, Decimal("7.00"), 1)]
ORDERS = [(100, 1), (101, 1), (102, 2), (103, 3), (104, 2)]
ITEMS = [(100, 1, 2), (100, 3, 5), (101, 1, 1), (102, 2, 3), (103, 2, 1), (103, 4, 3)]
# Made-up click-log lines.
LOG = [
    "BROWSE t 1 1 x",
    "BUYCAR t 1 1 x",
    "BUY t 1 1 x",
    "COLLECT t 2 4 x",
    "browse t 3 2 x",
    "BUY t 2 3 x",
    "BROWSE t 9 1 x",
]


def tables(spark):
    customs = spark.createDataFrame(customs_rows(), CUSTOMS_DDL)
    goods = spark.createDataFrame(
        [(g, f"good {g}", 1, p, s, dt.datetime(2019, 1, 1)) for g, p, s in GOODS],
        "good_id bigint, good_name string, cat_id int, price decimal(12,2), is_sale int, shelf_at timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [(o, c, dt.datetime(2020, 1, 1), "paid") for o, c in ORDERS],
        "ord_id bigint, cust_id bigint, ord_time timestamp_ntz, ord_status string",
    )
    items = spark.createDataFrame(ITEMS, "ord_id bigint, good_id bigint, buy_num int")
    log = spark.createDataFrame([("web00-20200601.log", s) for s in LOG], "log_file string, line string")
    return customs, goods, orders, items, log
