"""Linking, indexing, deleting and coarsening patients, against plain Python over the same rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from tablecare.operators.cascade import dependent_rows, without_rows
from tablecare.operators.likeness import link_by_likeness
from tablecare.operators.references import Reference
from tablecare.queries import integrity
from tablecare.sources.tables import read_table, read_tables

PERSON = "id long, given_name string, family_name string, gender string, birthdate date"


def register(spark, rows, id_col):
    return spark.createDataFrame(rows, PERSON.replace("id", id_col, 1))


def made_up_people(rng, n, names):
    pick = lambda: "".join(rng.choices(names, k=3))
    return [(i, pick(), pick(), rng.choice(["F", "M", None]), dt.date(1930, 1, 1) + dt.timedelta(rng.randrange(30_000))) for i in range(n)]


def test_links_people_in_spite_of_errors(spark):
    rng = random.Random(4)
    people = made_up_people(rng, 3000, ["ma", "ri", "to", "ka", "lu", "sen"])
    errors = [lambda r: r, lambda r: (*r[:2], r[2][:1] + r[2][2:], *r[3:]), lambda r: (r[0], r[1] + "x", *r[2:]),
              lambda r: (r[0], r[2], r[1], *r[3:]), lambda r: (*r[:4], r[4] + dt.timedelta(rng.choice([-2, 1, 3])))]
    a, b = people[:2000], [rng.choice(errors)(r) for r in people[1000:]]
    got = link_by_likeness(register(spark, a, "a_id"), register(spark, b, "b_id")).collect()
    right = [r["a_id"] == r["b_id"] for r in got]
    assert len({r["a_id"] for r in got}) == len({r["b_id"] for r in got}) == len(got)
    assert sum(right) >= 0.95 * len(got) and sum(right) >= 0.9 * 1000
    assert abs(sum(r["probability"] for r in got) - sum(right)) <= 0.05 * len(got)


def test_does_not_guess_between_people_alike(spark):
    born = dt.date(1980, 5, 5)
    twins = [(1, "Ana", "Lima", "F", born), (2, " ana", "LIMA ", "f", born), (3, "Bo", "Ek", "M", born), (4, "Cy", "Ash", None, None)]
    others = made_up_people(random.Random(1), 300, ["qu", "wo", "ex", "zi"])
    others = [(r[0] + 100, *r[1:]) for r in others]
    rows = twins + others + [(900, None, None, None, None)] * 2
    got = {r["b_id"]: r["a_id"] for r in link_by_likeness(register(spark, rows, "a_id"), register(spark, rows, "b_id")).collect()}
    assert 1 not in got and 2 not in got and got[3] == 3 and all(a == b for a, b in got.items())
    assert link_by_likeness(register(spark, [], "a_id"), register(spark, rows, "b_id")).isEmpty()


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_patient_index_equals_plain_grouping(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = {n: read_table(spark, root, n).collect() for n in ("person", "patient_identifier", "lab_patient", "lab_identity", "res_partner")}
    marks = defaultdict(set)
    patients = {r["patient_id"] for r in rows["patient_identifier"]}
    marks |= {(1, p): set() for p in patients} | {(2, r["id"]): {("u", r["uuid"])} for r in rows["lab_patient"]}
    marks |= {(3, r["id"]): {("n", r["ref"])} for r in rows["res_partner"] if r["ref"] is not None}
    for r in rows["patient_identifier"]:
        marks[1, r["patient_id"]].add(("n", r["identifier"]))
    for r in rows["person"]:
        if r["person_id"] in patients:
            marks[1, r["person_id"]].add(("u", r["uuid"]))
    for r in rows["lab_identity"]:
        if r["identity_type_id"] == 1 and (2, r["patient_id"]) in marks:
            marks[2, r["patient_id"]].add(("n", r["identity_data"]))
    root_of = {m: m for m in marks}

    def find(m):
        while root_of[m] != m:
            m = root_of[m]
        return m
    holders = defaultdict(list)
    for record, values in marks.items():
        for kind, value in values:
            if value and value.strip(" "):
                holders[kind, value.strip(" ").lower()].append(record)
    for records in holders.values():
        for r in records:
            low, high = sorted((find(records[0]), find(r)))
            root_of[high] = low
    sizes = Counter((find(m), m[0]) for m in marks)
    source = {1: "emr", 2: "lab", 3: "erp"}
    expected = {(source[m[0]], m[1], source[g[0]], g[1], sizes[g, 1], sizes[g, 2], sizes[g, 3]) for m in marks for g in [find(m)]}
    got = [tuple(r) for r in integrity.indexed_patients(spark, root).collect()]
    assert len(got) == len(marks) and set(got) == expected


def plain_deletion(tables, references, chosen, protected):
    """Go over all rows again and again until none must go; tables are lists of rows with an id first."""
    keep = {n: list(rows) for n, rows in tables.items()}
    gone = {(n, i) for n, ids in chosen.items() for i in ids if i not in protected.get(n, ())}
    held = {r: {row[r.key] for row in tables[r.parent]} for r in references}
    while True:
        keep = {n: [row for row in rows if (n, row[0]) not in gone] for n, rows in keep.items()}
        left = {r: {row[r.key] for row in keep[r.parent]} for r in references}
        more = {(r.table, row[0]) for r in references for row in keep[r.table]
                if row[r.column] is not None and row[r.column] in held[r] and row[r.column] not in left[r] and row[0] not in protected.get(r.table, ())}
        if not more:
            return gone
        gone |= more


@pytest.mark.parametrize("folder", FOLDERS)
def test_deletes_dependents_and_nothing_else(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    references = integrity.REFERENCES + integrity.LINKS
    names = dict.fromkeys(n for r in references for n in (r.parent, r.table))
    tables = read_tables(spark, root, names)
    rows = {n: df.collect() for n, df in tables.items()}
    chosen = {"person": {r["person_id"] for r in rows["person"] if r["voided"] == 1}}
    expected = plain_deletion(rows, references, chosen, {"person": integrity.SYSTEM_ACCOUNTS})
    assert {tuple(r) for r in integrity.deleted_with_dependents(spark, root).collect()} == expected


def test_deletion_follows_circles_and_shared_values(spark):
    tables = {
        "person": spark.createDataFrame([(i, i - 1 if i > 1 else 9, f"u{i // 2}") for i in range(1, 10)], "id long, creator long, uuid string"),
        "login": spark.createDataFrame([(i, i) for i in range(1, 8)] + [(9, None), (20, 77)], "id long, person long"),
        "note": spark.createDataFrame([(1, "u1"), (2, "u2"), (3, None), (4, "none")], "id long, about string")}
    references = [Reference("login", "person", "person", "id"), Reference("person", "creator", "login", "id"), Reference("note", "about", "person", "uuid")]
    for start, protected in ((5, ()), (3, ()), (3, (6,)), (1, (1,))):
        rows = {n: df.collect() for n, df in tables.items()}
        chosen = {"person": spark.createDataFrame([(start,)], "row_id long")}
        gone = dependent_rows(tables, references, chosen, {"person": protected})
        got = {(n, r["row_id"]) for n, df in gone.items() for r in df.collect()}
        assert got == plain_deletion(rows, references, {"person": {start}}, {"person": protected})
        left = without_rows(tables, gone)
        assert sum(df.count() for df in left.values()) == sum(map(len, rows.values())) - len(got)
        assert start in protected or not dependent_rows(left, references, chosen, {"person": protected})


def test_released_groups_are_large_enough(spark, data_dir):
    rows = integrity.coarsened_release(spark, os.path.join(data_dir, "sf0.01")).collect()
    groups = Counter(tuple(r)[1:] for r in rows)
    assert min(groups.values()) >= 5 and all(n == group[-1] for group, n in groups.items())
