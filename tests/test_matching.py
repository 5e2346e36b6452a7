"""Customer numbers with typing errors, against all pairs compared."""

from __future__ import annotations

import random

from tiermart.plans.matching import match_erp_customers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_every_near_number_is_found(spark):
    # Made-up numbers that share most characters, each mistyped in up to three places.
    pick = random.Random(6)
    crm = {f"CU0000{pick.randrange(10**5):05d}" for _ in range(150)} | {"", "A", "AB"}
    erp = {"B", "  ", "ABCD"}
    for number in sorted(crm)[20:120]:
        letters = list(number)
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(letters) + 1)
            letters[at : at + pick.randint(0, 1)] = pick.choice(["", "7", "O"])
        erp.add("".join(letters))
    frame = lambda numbers, name: spark.createDataFrame([(n,) for n in [*numbers, *sorted(numbers)[:5], None]], f"{name} string")
    known = {n.upper().rstrip(" ") for n in crm}
    asked = {n.upper().rstrip(" ") for n in erp}
    expected = set()
    for cid in asked - known:
        near = {k: edits(cid, k) for k in known - asked}
        best = {k for k, n in near.items() if n == min(near.values()) and n <= 2}
        expected |= {(cid, k, near[k], len(best)) for k in best}
    found = match_erp_customers(frame({n.lower() for n in erp}, "cid"), frame(crm, "cst_key"))
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
