"""Customer features for segmentation: 17 numbers per active customer.

Profile columns are bucketed with column expressions; purchase statistics
come from partial aggregates keyed by customer; whole-table minima and maxima
are scalar subqueries (Spark runs each as one small job and folds the value
into the plan as a constant) instead of unpartitioned windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.identity import age_on
from shelfwise.functions.tiers import age_band, login_tier, membership_tier, points_tier
from shelfwise.operators.catalogue import active_customers, catalogue_keys
from shelfwise.operators.numbering import global_row_number
from shelfwise.session import stored

# The 16 customer columns the feature job reads, in its order.
PROFILE_COLUMNS = (
    "cust_id", "company", "province_id", "city_id", "district_id", "membership_level",
    "create_at", "last_login_time", "idno", "biz_point", "sex", "marital_status",
    "education_id", "login_count", "vocation", "post",
)

# Integer columns of the customer table (everything but key, text and times).
CUSTOMER_INT_COLUMNS = (
    "active", "province_id", "city_id", "district_id", "sex", "marital_status", "education_id",
    "vocation", "post", "membership_level", "biz_point", "login_count",
)

# The 17 features, in vector order.
FEATURES = (
    "province_id", "city_id", "district_id", "sex", "marital_status", "education_id",
    "vocation", "post", "compId", "mslevel", "reg_date", "lasttime", "age", "user_score",
    "logincount", "buycount", "pay",
)

PAY_TYPE = "decimal(38,2)"


def project_columns(customs: DataFrame) -> DataFrame:
    """The 16 profile columns in the feature job's order (``active`` dropped)."""
    return customs.select(*PROFILE_COLUMNS)


def fill_numeric_nulls(df: DataFrame, columns=None, value: int = 0) -> DataFrame:
    """Nulls in the numeric columns become ``value``; text, times and order unchanged."""
    numeric = {"int", "bigint", "smallint", "tinyint", "double", "float"}
    cols = columns or [
        f.name for f in df.schema.fields if f.dataType.simpleString() in numeric or f.dataType.typeName() == "decimal"
    ]
    return df.fillna(value, subset=list(cols))


def cast_features_double(customs: DataFrame, key: str = "cust_id") -> DataFrame:
    """The key with its own type, then every integer column as double."""
    return customs.select(key, *[F.col(c).cast("double").alias(c) for c in CUSTOMER_INT_COLUMNS])


def customer_order_count(orders: DataFrame) -> DataFrame:
    """``(cust_id, buycount)``: order headers per customer, with or without lines."""
    return (
        orders.filter(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("buycount"))
    )


def priced_order_lines(orders: DataFrame, order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """Order lines of known orders whose good is on sale, with buyer and current price."""
    return (
        order_items.select("ord_id", "good_id", "buy_num")
        .join(orders.select("ord_id", "cust_id"), "ord_id")
        .join(catalogue_keys(goods), "good_id")
        .select("ord_id", "cust_id", "good_id", "buy_num", "price")
    )


def customer_spend(orders: DataFrame, order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """``(cust_id, pay)``: sum of quantity x current price over catalogue lines.

    Lines are first summed per order (the catalogue side is small and joins
    without shuffling the lines), so the join with order headers and the
    shuffle by customer carry one row per order instead of one per line; a
    customer with very many orders is spread by the partial aggregate.
    """
    return (
        _spend_per_order(order_items, goods).join(orders.select("ord_id", "cust_id"), "ord_id")
        .filter(F.col("cust_id").isNotNull())
        .groupBy("cust_id")
        .agg(F.sum("pay").cast(PAY_TYPE).alias("pay"))
    )


def _spend_per_order(order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """``(ord_id, pay)`` of the orders with catalogue lines."""
    return (
        order_items.select("ord_id", "good_id", "buy_num")
        .join(catalogue_keys(goods), "good_id")
        .groupBy("ord_id")
        .agg(F.sum(F.col("buy_num") * F.col("price")).alias("pay"))
    )


def _orders_and_spend(orders: DataFrame, order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """``(cust_id, buycount, pay)``: order count and spend from one pass over the order headers."""
    return (
        orders.select("ord_id", "cust_id")
        .filter(F.col("cust_id").isNotNull())
        .join(_spend_per_order(order_items, goods), "ord_id", "left")
        .groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("buycount"), F.sum("pay").cast(PAY_TYPE).alias("pay"))
    )


def customer_good_purchases(orders: DataFrame, order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """``(cust_id, good_id, lines, priced_lines, pay)`` per customer and good.

    One pass over the order lines serves both the spend feature (catalogue
    lines at current price) and the segment lists (order lines per good), so a
    job that needs both shuffles the order lines once.  ``lines`` counts every
    line, ``priced_lines`` the lines whose good is in the catalogue, and
    ``pay`` sums quantity x price over those (null when none has both).
    """
    priced = catalogue_keys(goods).select("good_id", "price", F.lit(True).alias("_in"))
    return (
        order_items.filter(F.col("good_id").isNotNull())
        .select("ord_id", "good_id", "buy_num")
        .join(orders.select("ord_id", "cust_id").filter(F.col("cust_id").isNotNull()), "ord_id")
        .join(priced, "good_id", "left")
        .groupBy("cust_id", "good_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_in").isNotNull()).alias("priced_lines"),
            F.sum(F.col("buy_num") * F.col("price")).alias("pay"),
        )
    )


def spend_from_purchases(purchases: DataFrame) -> DataFrame:
    """``(cust_id, pay)`` from :func:`customer_good_purchases`, as :func:`customer_spend`."""
    return (
        purchases.filter(F.col("priced_lines") > 0)
        .groupBy("cust_id")
        .agg(F.sum("pay").cast(PAY_TYPE).alias("pay"))
    )


def customer_purchase_stats(
    customs: DataFrame, orders: DataFrame, order_items: DataFrame, goods: DataFrame
) -> DataFrame:
    """``(cust_id, buycount, pay)`` for every active customer; 0 for non-buyers."""
    ids = active_customers(customs).select("cust_id")
    return _with_purchases(ids, orders, order_items, goods).select(
        "cust_id",
        F.coalesce(F.col("buycount"), F.lit(0).cast("bigint")).alias("buycount"),
        F.coalesce(F.col("pay"), F.lit(0).cast(PAY_TYPE)).alias("pay"),
    )


def _with_purchases(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    goods: DataFrame,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """``customers`` left-joined with order counts and spend (null for non-buyers).

    The statistics come out hash-partitioned by ``cust_id``, so joins reuse
    that partitioning instead of shuffling again.  Spend comes from
    ``purchases`` when a job has already computed them.
    """
    if purchases is None:
        return customers.join(_orders_and_spend(orders, order_items, goods), "cust_id", "left")
    return customers.join(customer_order_count(orders), "cust_id", "left").join(spend_from_purchases(purchases), "cust_id", "left")


def earliest_dates(active: DataFrame) -> DataFrame:
    """Each active customer's dates plus the smallest of each over all of them."""
    dates = active.select("cust_id", "create_at", "last_login_time")
    firsts = dates.agg(F.struct(F.min("create_at").alias("c"), F.min("last_login_time").alias("l"))).scalar()
    return dates.select("*", firsts.alias("_e")).select(
        "cust_id", "create_at", "last_login_time", F.col("_e.c").alias("min_create_at"), F.col("_e.l").alias("min_last_login")
    )


def days_since_earliest(active: DataFrame) -> DataFrame:
    """``(cust_id, reg_date, lasttime)``: calendar days since the earliest dates."""
    e = earliest_dates(active)
    return e.select(
        "cust_id",
        F.datediff(F.to_date("create_at"), F.to_date("min_create_at")).alias("reg_date"),
        F.datediff(F.to_date("last_login_time"), F.to_date("min_last_login")).alias("lasttime"),
    )


def company_index(active: DataFrame) -> DataFrame:
    """``(company, n, compId)``: 0-based code by customers descending, ties by name.

    Names compare exactly (binary, i.e. code-point order).  A null company, if
    any active customer has one, gets the code after all names.
    """
    counts = active.groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    named = counts.filter(F.col("company").isNotNull())
    coded = global_row_number(named, [F.col("n").desc(), F.col("company").asc()], name="_pos")
    coded = coded.select("company", "n", (F.col("_pos") - 1).cast("int").alias("compId"))
    nulls = counts.filter(F.col("company").isNull()).select(
        "company", "n", named.agg(F.count(F.lit(1))).scalar().cast("int").alias("compId")
    )
    return coded.unionByName(nulls)


def raw_customer_features(
    customs: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    goods: DataFrame,
    as_of: dt.date | str | Column | None = None,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """The 17 features before rescaling, one row per active customer; nulls are 0.

    Ages are those on ``as_of`` (the current date if not given).  ``purchases`` (from :func:`customer_good_purchases`) may be passed by a job
    that also needs them elsewhere.  Active customers are stored once, for the company codes, the earliest dates and the profiles.
    """
    active = stored(active_customers(customs).select(*PROFILE_COLUMNS), "active_customers")
    codes = company_index(active).select("company", "compId")
    firsts = active.agg(F.struct(F.min("create_at").alias("c"), F.min("last_login_time").alias("l"))).scalar()
    min_create, min_login = F.col("_e.c"), F.col("_e.l")
    prof = active.select("*", firsts.alias("_e"), age_on("idno", as_of).alias("_age")).select(
        "cust_id",
        "company",
        *FEATURES[:8],
        membership_tier("membership_level").alias("mslevel"),
        F.datediff(F.to_date("create_at"), F.to_date(min_create)).alias("reg_date"),
        F.datediff(F.to_date("last_login_time"), F.to_date(min_login)).alias("lasttime"),
        age_band("_age").alias("age"),
        points_tier("biz_point").alias("user_score"),
        login_tier("login_count").alias("logincount"),
    )
    joined = prof.join(codes, prof["company"].eqNullSafe(codes["company"]), "left").drop(codes["company"])
    joined = _with_purchases(joined, orders, order_items, goods, purchases)
    out = [F.col("cust_id")]
    for c in FEATURES:
        if c == "buycount":
            out.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        elif c == "pay":
            out.append(F.coalesce(F.col(c), F.lit(0).cast(PAY_TYPE)).cast(PAY_TYPE).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
    return joined.select(*out)


def minmax_columns(df: DataFrame, columns, key: str = "cust_id") -> DataFrame:
    """Each column rescaled to ``(x - min) / (max - min)`` as double; 0.5 if constant.

    All minima and maxima come from one scalar subquery (a single aggregate job
    whose one-row result is folded into the projection).
    """
    src = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns])
    bounds = src.agg(
        F.struct(
            *[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
            *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)],
        )
    ).scalar()
    out = [F.col(key)]
    for i, c in enumerate(columns):
        lo, hi = F.col(f"_b.lo{i}"), F.col(f"_b.hi{i}")
        scaled = F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))
        out.append(scaled.alias(c))
    return src.select("*", bounds.alias("_b")).select(*out)


def customer_features(raw: DataFrame) -> DataFrame:
    """The 17 raw features of every row rescaled to [0, 1]."""
    return minmax_columns(raw, FEATURES)


def assemble_features(raw: DataFrame, name: str = "orign_feature") -> DataFrame:
    """``(cust_id, orign_feature)``: the 17 features as one array of doubles."""
    return raw.select("cust_id", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias(name))


def minmax_scale(assembled: DataFrame, input_col: str = "orign_feature", output_col: str = "feature") -> DataFrame:
    """Per position of the feature array, ``(x - min) / (max - min)``; 0.5 if constant."""
    width = len(FEATURES)
    flat = assembled.select("cust_id", *[F.col(input_col)[i].alias(f"_f{i}") for i in range(width)])
    scaled = minmax_columns(flat, [f"_f{i}" for i in range(width)])
    return scaled.select("cust_id", F.array(*[F.col(f"_f{i}") for i in range(width)]).alias(output_col))
