import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import (
    action_weight,
    age_band,
    age_on,
    decimal_key,
    field_count,
    login_tier,
    membership_tier,
    parse_lines,
    points_tier,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def mapped(spark, values, ddl, expr):
    df = one_col(spark, values, ddl).select("x", expr(F.col("x")).alias("y"))
    return {r["x"]: r["y"] for r in df.collect()}


def test_membership_tier_bounds(spark):
    got = mapped(spark, [99, 100, 499, 500, 999, 1000, None], "int", membership_tier)
    assert got == {99: 1, 100: 2, 499: 2, 500: 3, 999: 3, 1000: 4, None: None}


def test_points_tier_bounds(spark):
    got = mapped(spark, [-5, 99, 100, 499, 500, None], "int", points_tier)
    assert got == {-5: 1, 99: 1, 100: 2, 499: 2, 500: 3, None: None}


def test_login_tier_bounds(spark):
    assert mapped(spark, [499, 500, None], "int", login_tier) == {499: 1, 500: 2, None: None}


def test_age_band_bounds(spark):
    values = [-1, 9, 10, 17, 18, 22, 23, 34, 35, 49, 50, 69, 70, None]
    got = mapped(spark, values, "int", age_band)
    assert [got[v] for v in values] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, None]


def ages(spark, ids, as_of):
    df = one_col(spark, ids, "string").select("x", age_on("x", as_of).alias("age"))
    return [r["age"] for r in df.collect()]


# Identity numbers in these tests are made up: a 6-digit area, a birth date, 4 more characters.


def test_age_leap_day_birth(spark):
    born = "110101" + "20000229" + "1234"
    assert ages(spark, [born], dt.date(2018, 2, 28)) == [17]
    assert ages(spark, [born], dt.date(2018, 3, 1)) == [18]


def test_age_on_birthday(spark):
    assert ages(spark, ["110101" + "20000615" + "123X"], "2018-06-15") == [18]


def test_age_invalid_ids_are_null(spark):
    # Made-up identity numbers: null, short, junk and a non-digit in the date part.
    ids = [None, "1101012000", "N/A", "110101200a06151234", "ID-0000000000"]
    assert ages(spark, ids, "2020-06-30") == [None] * 5


def test_age_digits_are_not_checked_as_a_date(spark):
    # Made-up id whose date part is all zeros: year 0, so the age is 2020.
    assert ages(spark, ["ID-000000000000000"], "2020-06-30") == [2020]


def test_age_reads_digits_as_stored(spark):
    # Made-up ids: a padded id shifts the digits; an old 15-digit id has no century.
    assert ages(spark, [" 110101200006151234 "], "2020-06-30") == [2020 - 1200]
    assert ages(spark, ["425037851224422"], "2020-06-30") == [2020 - 8512 - 1]


def fields(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [(r["n_fields"], r["act"], r["cust_id"], r["good_id"], r["browse"]) for r in parse_lines(df).collect()]


def test_split_positional_fields(spark):
    got = fields(spark, [
        "BROWSE t 1 2 x extra",
        "BROWSE  t 1 2 x",
        "BROWSE t 1 2",
        "BROWSE t 1 2 ",
        " BROWSE t 1 2",
        "BROWSE\tt\t1\t2\tx",
        "",
        "BROWSE t 1 2 x   ",
    ])
    assert got == [
        (6, "BROWSE", "1", "2", "x"),
        (6, "BROWSE", "t", "1", "2"),
        (4, "BROWSE", "1", "2", None),
        (4, "BROWSE", "1", "2", None),
        (5, "", "t", "1", "2"),
        (1, "BROWSE\tt\t1\t2\tx", None, None, None),
        (1, "", None, None, None),
        (5, "BROWSE", "1", "2", "x"),
    ]


def test_field_count_matches_split(spark):
    df = spark.createDataFrame([("a b c d e",), ("a b",), ("   ",)], "line string")
    assert [r[0] for r in df.select(field_count("line")).collect()] == [5, 2, 1]


def test_decimal_key(spark):
    values = ["123", "00123", "+7", "-4", "u123", "-", "", "1.0", "99999999999999999999", "12 ", None]
    got = mapped(spark, values, "string", decimal_key)
    assert [got[v] for v in values] == [123, 123, 7, -4, None, None, None, None, None, None, None]


def test_action_weight_exact_match(spark):
    values = ["BROWSE", "COLLECT", "BUYCAR", "BUY", "browse", "Browse", "SHARE", ""]
    got = mapped(spark, values, "string", action_weight)
    assert [got[v] for v in values] == [1, 2, 3, 8, 8, 8, 8, 8]


def java_style_split(line: str) -> list[str]:
    """Brute-force positional split: cut at every space, drop trailing empty fields."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_brute_force_on_random_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", " ", "\t", "a", "B", "7", "-", "+", "é", "x"])
    lines = st.lists(st.text(alphabet, max_size=16), min_size=40, max_size=40)

    @settings(max_examples=5, deadline=None)
    @given(lines)
    def check(batch):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
        got = {r.i: r for r in parse_lines(df, keep=("i",)).collect()}
        for i, s in enumerate(batch):
            parts = java_style_split(s)
            assert (got[i].n_fields >= 5) == (len(parts) >= 5), repr(s)
            if len(parts) >= 5:
                assert got[i].n_fields == len(parts), repr(s)
                assert (got[i].act, got[i].act_time, got[i].cust_id, got[i].good_id, got[i].browse) == tuple(parts[:5])

    check()
