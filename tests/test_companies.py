"""Employer names of one company, against a comparison of all names, and connected components."""

import random

import pytest

from shelfwise.operators.companies import company_name_matches
from shelfwise.operators.components import connected_components


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def by_comparing_all(rows):
    customers = {}
    for cust, name in rows:
        if name and name.strip():
            customers.setdefault(name, set()).add(cust)
    form = {name: " ".join(name.lower().split()) for name in customers}
    names = sorted(customers)
    linked = [(a, b) for a in names for b in names if a < b and 10 * distance(form[a], form[b]) <= max(len(form[a]), len(form[b]))]
    root = roots(names, linked)
    usual = {r: min((n for n in names if root[n] == r), key=lambda n: (-len(customers[n]), n)) for r in set(root.values())}
    return sorted((n, len(customers[n]), usual[root[n]]) for n in names)


def test_names_equal_a_comparison_of_all(spark):
    # Made-up employer names with typing errors.
    rng = random.Random(4)
    alphabet = "abcdeé 公𝒳"
    names = ["Acme", "acme", "acne", " ", "", None, "　 ACME ", "a" * 40, "a" * 44, "a" * 45, "ab" * 30, "青岚科技股份有限公司", "青岚科技股份有艰公司"]
    for size in (8, 9, 10, 11, 19, 20, 21, 60):
        for _ in range(3):
            name = "".join(rng.choice(alphabet) for _ in range(size))
            names.append(name)
            for _ in range(8):
                typed = list(name)
                for _ in range(rng.randint(1, size // 8 + 1)):
                    at = rng.randrange(len(typed))
                    typed[at : at + rng.randint(0, 1)] = rng.choice(["", rng.choice(alphabet)])
                names += ["".join(typed), "".join(typed).upper().replace(" ", "\t ")]
    rows = [(rng.randrange(50), rng.choice(names)) for _ in range(900)] + [(1, n) for n in names]
    got = company_name_matches(spark.createDataFrame(rows, "cust_id bigint, company string"))
    assert sorted(map(tuple, got.collect())) == by_comparing_all(rows)


def test_no_names(spark):
    assert company_name_matches(spark.createDataFrame([(1, None), (2, " ")], "cust_id bigint, company string")).count() == 0


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(9)
    order = rng.sample(range(300), 300)
    links = {
        "chain": list(zip(order, order[1:])),
        "star": [(order[0], n) for n in order],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
    }[shape]
    rows = [*links, (None, 5), (7, None)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a int, b int"), "a", "b").collect()}
    expected = roots(range(300), links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    # The smallest node of each component has no row of its own.
    assert got == {n: expected[n] for n in linked if expected[n] != n}
