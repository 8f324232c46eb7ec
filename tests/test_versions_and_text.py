"""Versions of a database, restoring parts of it, names in text, and the daily sales trend."""

import os
import re

import pytest
from pyspark.sql import functions as F

from compare import duck
from tablecare.operators.names_in_text import hide_names, name_phrases
from tablecare.operators.restore import publish_in_parts, restore_changed_rows
from tablecare.queries import sales
from tablecare.session import run_dir
from tablecare.sources.versions import create_store, current, go_back, publish


@pytest.fixture
def store(spark):
    path = run_dir(spark, "store")
    create_store(spark, path)
    return path


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, size int")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_keep_their_version(spark, store):
    with pytest.raises(LookupError):
        current(spark, store)
    one, two = [(1, "a", 1), (1, "a", 1)], []
    assert publish(spark, store, {"t": table(spark, one), "u": table(spark, one)}) == 1
    reader = current(spark, store)
    fails = table(spark, one).withColumn("size", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        publish(spark, store, {"t": table(spark, two), "u": fails})
    assert current(spark, store).version == 1
    assert publish(spark, store, {"t": table(spark, two), "u": table(spark, two)}) == 2
    assert current(spark, store).table(spark, "t").schema == table(spark, two).schema
    assert [rows_of(df) for df in reader.tables(spark).values()] == [one, one]
    assert [rows_of(df) for df in current(spark, store).tables(spark).values()] == [[], []]
    go_back(spark, store, 1)
    assert rows_of(current(spark, store).table(spark, "u")) == one
    assert publish(spark, store, {"t": table(spark, two)}) == 3


def test_restore_writes_only_parts_that_differ(spark, store):
    used = [(i, f"n{i}", i) for i in range(1000)] + [(-5, None, 1), (5001, None, None)]
    wanted = [r for r in used if r[0] not in (150, 5001)] + [(-7, "new", 2), (2001, "x", None)]
    wanted = [(i, None if i == 151 else name, size) for i, name, size in wanted]
    publish_in_parts(spark, store, {"t": table(spark, used), "empty": table(spark, []), "other": table(spark, used[:3])}, 100)
    before = current(spark, store)
    snapshot = {"t": table(spark, wanted).repartition(3), "empty": table(spark, [])}
    changes = restore_changed_rows(spark, store, snapshot, 100)
    assert rows_of(changes) == sorted([("t", 150, "extra"), ("t", 5001, "extra"), ("t", 151, "changed"), ("t", -7, "missing"), ("t", 2001, "missing")], key=str)
    after = current(spark, store)
    assert rows_of(after.table(spark, "t")) == sorted(wanted, key=str) and after.table(spark, "t").schema == snapshot["t"].schema
    assert len(set(before.folders["t"]) & set(after.folders["t"])) == 10  # nine of twelve parts, and the empty folder
    assert after.folders["other"] == before.folders["other"]
    assert restore_changed_rows(spark, store, snapshot, 100).isEmpty() and current(spark, store).version == after.version
    assert restore_changed_rows(spark, store, {"t": table(spark, [])}, 100).count() == len(wanted)
    assert rows_of(current(spark, store).table(spark, "t")) == []


def test_restore_sees_values_that_change_places(spark, store):
    schema = "id long, a string, b string"
    publish_in_parts(spark, store, {"t": spark.createDataFrame([(1, "x", None), (2, "", None)], schema)})
    snapshot = spark.createDataFrame([(1, None, "x"), (2, None, "")], schema)
    assert rows_of(restore_changed_rows(spark, store, {"t": snapshot})) == [("t", 1, "changed"), ("t", 2, "changed")]


def plain_hidden(text, names):
    word = re.compile(r"[^\W_]+")  # enough for the made-up texts below
    found = [(m[0].lower(), m.span()) for m in word.finditer(text)]
    hidden = {i + k for name in names for i in range(len(found)) if [w for w, _ in found[i:i + len(name)]] == name for k in range(len(name))}
    for i in sorted(hidden, reverse=True):
        text = text[:found[i][1][0]] + "XXX" + text[found[i][1][1]:]
    return text, len(hidden)


def test_hides_names_of_several_words(spark):
    names = [("Ana", None, "Lima"), ("Lima", "", "Costa Rey"), ("Bo", "X.", "Ek"), ("Solo", None, None), (None, None, None), ("Zoë", "de", "la Cruz")]
    texts = ["ANA (lima), costa-rey and Bo Ek.", "ana ana lima lima costa rey", "Bo x Ek; Bo X", "Solo Ana", "", "Zoë\nde la CRUZ!", "zoe de la cruz", "Analima Lima",
             "bo ek " * 3000]
    notes = spark.createDataFrame(list(enumerate(texts)) + [(None, "Ana Lima"), (None, "Ana Ana"), (50, None), (0, texts[0])], "id long, text string").withColumn("hidden", F.lit("old"))
    phrases = name_phrases(spark.createDataFrame(names, "g string, m string, f string"), [["g", "f"], ["g", "m", "f"]])
    words = [["ana", "lima"], ["lima", "costa", "rey"], ["bo", "ek"], ["bo", "x", "ek"], ["zoë", "la", "cruz"], ["zoë", "de", "la", "cruz"]]
    assert sorted(r["phrase"] for r in phrases.collect()) == sorted(map(" ".join, words))
    got = hide_names(notes, phrases, "id").collect()
    expected = [(i, *plain_hidden(t, words)) for i, t in enumerate(texts)] + [(None, "XXX XXX", 2), (None, "Ana Ana", 0), (50, None, 0), (0, *plain_hidden(texts[0], words))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert hide_names(notes, phrases.limit(0), "id").agg(F.sum("hidden")).first()[0] == 0


def test_sales_trend_is_exact_in_money_and_close_in_numbers(spark, data_dir):
    for name in ("sf0.01", "odd"):
        root = os.path.join(data_dir, name)
        got = {r["as_of"]: r for r in sales.sales_trend(spark, root).collect()}
        exact = duck(root).execute(sales.EXACT_SALES_TREND_SQL).fetchall()
        assert len(got) == len(exact) == 3287
        for day, revenue, orders, customers in exact:
            assert got[day]["revenue"] == revenue
            assert abs(got[day]["orders"] - orders) <= 0.05 * orders and abs(got[day]["customers"] - customers) <= 0.05 * customers
