"""Find documents that contain benchmark questions, also with other numbers, names or units.

Both sides are turned into templates: numbers (also in words), names and units
after a number become typed slots, other words are lower case.  Any capitalised
word counts as a name, since the first word of a sentence may be one.  Windows of template words are hash-joined, and matches are grouped by
alignment, that is, by how far apart the two texts stand.  Alignments that
differ by a few words are joined, since a word added or left out shifts the
rest of a copy.  Together they must cover enough of the question.  Windows do
not count if a value in them stands for two different new values elsewhere in
the document's version; different values may become the same.

Where a template says too little, words are compared as written: in windows
that are mostly slots, such as headlines, and for most questions shorter than a
window.

Questions may share an instruction.  Windows that many items hold are compared
only where an item and a document share a window that few items hold, unless an
item has hardly any of those.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.session import materialize

WINDOW = 8
MIN_SHARE = 0.5
MAX_DRIFT = 8  # words that a copy may gain or lose in all
MIN_WORDS_IN_WINDOW = 4  # words that are not slots
MIN_WORDS = 3  # one or two words stand in any text
MIN_TEMPLATE_WORDS, MIN_TEMPLATE_ORDINARY = 6, 2  # for an item shorter than a window to be found with other values
COMMON = 16  # items that hold a window
NUMBER_WORDS = ["two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
                "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety", "hundred", "thousand"]
ROWS_PER_BROADCAST = 200_000  # about 30 MB

UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "g", "mg", "kg", "t", "lb", "oz", "ml", "l", "s", "min", "h", "kmh", "mph",
         "inches", "feet", "yards", "miles", "metres", "meters", "kilometres", "kilometers", "grams", "kilograms", "pounds",
         "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "degrees",
         "dollars", "euros", "cents"]
UNIT_PATTERN = rf"(\p{{N}}) ?((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words; each letter counts as one.
UNSPACED = r"\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}"
LETTER = rf"[\p{{L}}&&[^{UNSPACED}]]"
NUMBER_PATTERN = r"\p{N}++(?:[.,]\p{N}++)*+"
# Private-use characters that mark a word as a name or a unit.
NAME, UNIT = "\ue000", "\ue001"
NAME_PATTERN = rf"(?<![\p{{L}}{UNIT}])(\p{{Lu}}\p{{Ll}}{LETTER}*+)"
WORD_PATTERN = rf"[{NAME}{UNIT}]?{LETTER}++|{NUMBER_PATTERN}|\p{{L}}"
# Any eight words in a row hold six that start at a multiple of three.
PROBE, PROBE_STEP = 6, 3


def _words(text: Column, names: bool = True) -> Column:
    """The words as written, names and units with their mark in front."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), UNIT_PATTERN, f"$1 {UNIT}$2")
    if names:
        marked = F.regexp_replace(marked, NAME_PATTERN, f"{NAME}$1")
    return F.regexp_extract_all(marked, F.lit(WORD_PATTERN), F.lit(0))


def _slot(word: Column) -> Column:
    """The slot's type, or null for an ordinary word."""
    return (F.when(word.startswith(NAME), "name").when(word.startswith(UNIT), "unit")
            .when(word.rlike(r"^\p{N}") | F.lower(word).isin(NUMBER_WORDS), "number"))


def _form(word: Column) -> Column:
    """A word's hash in the template and as written, and whether it is an ordinary word (1) or a slot (0)."""
    slot = _slot(word)
    return F.struct(F.xxhash64(F.coalesce(slot, F.lower(word)), slot.isNull()).alias("template"),
                    F.xxhash64(F.lower(F.translate(word, NAME + UNIT, ""))).alias("written"), slot.isNull().cast("int").alias("ordinary"))


def _windows(df: DataFrame, both: bool = False) -> DataFrame:
    """``pos``, ``window`` (a hash) and ``values`` (the words as written) for each full window of ``words``.

    A window that is mostly slots is hashed as written; with ``both`` every window is, besides.
    """
    def window(_: Column, i: Column) -> Column:  # get(), as slice() would copy the whole array every time
        forms = [F.get("forms", i + k) for k in range(WINDOW)]
        telling = reduce(Column.__add__, [f["ordinary"] for f in forms]) >= MIN_WORDS_IN_WINDOW
        template, written = [F.xxhash64(*[f[kind] for f in forms]) for kind in ("template", "written")]
        return F.struct((F.array(F.when(telling, template).otherwise(written), written) if both else F.when(telling, template).otherwise(written)).alias("window"),
                        F.array(*[F.get("words", i + k) for k in range(WINDOW)]).alias("values"))

    hashed = df.withColumn("forms", F.transform("words", _form))
    held = [c for c in df.columns if c != "words"]
    found = (hashed.select(*held, F.size("words").alias("n_words"), F.posexplode(F.transform("forms", window)).alias("pos", "w"))
             .filter(F.col("pos") <= F.col("n_words") - WINDOW).select(*held, "n_words", "pos", "w.window", "w.values"))
    return found.withColumn("window", F.explode("window")) if both else found


def _probe_words(text: Column) -> Column:
    """The text's words with their case, at little cost: numbers and units are overwritten before it is split."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), UNIT_PATTERN, "$1 unit")
    plain = F.regexp_replace(plain, NUMBER_PATTERN, " 0 ")
    plain = F.regexp_replace(plain, f"([{UNSPACED}])", " $1 ")
    return F.split(plain, r"[^\p{L}\p{N}]+")


def _probes(df: DataFrame, step: int, both: bool = False) -> DataFrame:
    """``probe``, a hash of six words in a row of ``words``, from every ``step``-th word on.

    Names are slots unless most of the six are; with ``both`` there is a probe for either reading.
    """
    def form(word: Column) -> Column:
        lower = F.lower(word)
        plain = F.when(lower.isin(NUMBER_WORDS), "0").otherwise(lower)
        return F.struct(plain.alias("written"), ((word != lower) & (word != F.upper(word))).cast("int").alias("name"))

    def probe(i: Column) -> Column:
        forms = [F.get("forms", i + k) for k in range(PROBE)]
        template = F.xxhash64(*[F.when(f["name"] == 1, "name").otherwise(f["written"]) for f in forms])
        written = F.xxhash64(*[f["written"] for f in forms])
        names = reduce(Column.__add__, [F.coalesce(f["name"], F.lit(0)) for f in forms])
        return F.array(template, written) if both else F.when(names > PROBE // 2, written).otherwise(template)

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - PROBE, F.lit(0)), F.lit(step))
    hashes = F.transform(starts, probe)
    held = [c for c in df.columns if c != "words"]
    return df.withColumn("forms", F.transform("words", form)).select(*held, F.explode(F.flatten(hashes) if both else hashes).alias("probe"))


def _suspects(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, version)`` of all documents that may share eight template words in a row with an item."""
    asked = materialize(_probes(benchmark.select(_probe_words(F.col("text")).alias("words")), 1, both=True).distinct(), "benchmark-probes")
    probes = _probes(docs.select("doc_id", F.xxhash64("text").alias("version"), _probe_words(F.col("text")).alias("words")), PROBE_STEP)
    return _in_blocks(asked, "probe", lambda part: probes.join(part, "probe", "left_semi").select("doc_id", "version")).distinct()


def _in_blocks(small: DataFrame, key: str, join: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``join`` applied to broadcast blocks of ``small``, as many as its size asks for, and united."""
    blocks = max(1, -(-small.count() // ROWS_PER_BROADCAST))
    return reduce(DataFrame.unionByName, [join(F.broadcast(small.filter(F.pmod(key, F.lit(blocks)) == b))) for b in range(blocks)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of ``benchmark(item_id, text)``, with names as slots and, for texts in other case, as words.

    Items of fewer than eight words have none; ``_short_leaks`` finds those.
    """
    readings = [_windows(benchmark.select("item_id", _words(F.col("text"), names).alias("words")).distinct(), both=not names) for names in (True, False)]
    return readings[0].unionByName(readings[1]).select("item_id", F.col("pos").alias("item_pos"), "window", F.col("values").alias("item_values"),
                                 (F.col("n_words") - WINDOW + 1).alias("item_windows")).distinct()


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> list[DataFrame]:
    """Leaks of items that are shorter than a window; no table if there are no such items.

    They are found word for word, and with other values if their template says enough.
    """
    def formed(df: DataFrame, *held: str | Column) -> DataFrame:
        return df.select(*held, _words(F.col("text")).alias("words")).withColumn("forms", F.transform("words", _form))

    def runs(i: Column | int, n: int) -> Column:
        forms = [F.get("forms", F.lit(i) + k) for k in range(n)]
        telling = reduce(Column.__add__, [f["ordinary"] for f in forms]) >= MIN_TEMPLATE_ORDINARY
        template = F.when(telling, F.xxhash64(F.lit("template"), *[f["template"] for f in forms])) if n >= MIN_TEMPLATE_WORDS else F.lit(None).cast("long")
        values = F.array(*[F.get("words", F.lit(i) + k) for k in range(n)])
        # Beyond the end of a text words are null, which hashes skip; the number of words keeps such runs apart.
        return F.array(*[F.struct(F.when(F.get("forms", F.lit(i) + n - 1).isNotNull(), run).alias("run"), values.alias("values"))
                         for run in (F.xxhash64(F.lit(n), *[f["written"] for f in forms]), template)])

    items = formed(benchmark, "item_id").filter(F.size("words").between(MIN_WORDS, WINDOW - 1))
    lengths = sorted(r[0] for r in items.select(F.size("words")).distinct().collect())
    if not lengths:
        return []
    whole = F.coalesce(*[F.when(F.size("words") == n, runs(0, n)) for n in lengths])
    asked = materialize(items.select("item_id", F.explode(whole).alias("r")).select("item_id", "r.run", F.col("r.values").alias("item_values"))
                        .filter("run IS NOT NULL").distinct(), "short-items")
    found = formed(docs, "doc_id", F.xxhash64("text").alias("version")).select("doc_id", "version", F.explode(F.flatten(F.flatten(
        F.transform("forms", lambda _, i: F.array(*[runs(i, n) for n in lengths]))))).alias("r")).select("doc_id", "version", "r.run", "r.values")
    changed = F.size(F.filter(F.arrays_zip("item_values", "values"), lambda v: _slot(v["item_values"]).isNotNull() & (F.lower(v["item_values"]) != F.lower(v["values"]))))
    hits = _in_blocks(asked, "run", lambda part: found.join(part, "run").select("doc_id", "version", "item_id", changed.cast("long").alias("changed")))
    return [hits.groupBy("doc_id", "version", "item_id").agg(F.lit(1.0).alias("share"), F.min("changed").alias("changed_slots"))]


def _covered(places: Column, reach: int) -> Column:
    """The number of windows at ``places``, with those between two that are at most ``reach`` apart."""
    def step(seen: Column, place: Column) -> Column:
        gap = place - seen["last"]
        return F.struct(place.alias("last"), (seen["n"] + F.when(gap <= reach, gap).otherwise(1)).alias("n"))
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(F.array_distinct(places)), start, step, lambda seen: seen["n"])


def _share(matched: Column) -> Column:
    """The part of the item's windows whose words were all found.

    The document must hold as many windows, or one short passage would answer
    for every repeat of it in the item.
    """
    in_document = F.transform(matched, lambda m: m["item_pos"] + m["shift"])
    return F.least(_covered(matched["item_pos"], WINDOW), _covered(in_document, WINDOW + MAX_DRIFT)) / F.col("item_windows")


def _consistent(matched: Column) -> Column:
    """The windows without a value that became different new values at different places of the item."""
    def in_turn(changes: Column) -> Column:
        # Next to a name of other length, one place can answer to two words; the first stands for both.
        single = F.filter(changes, lambda c: ~F.exists(changes, lambda d: (d["place"] == c["place"]) & (d["new"] < c["new"])))
        return F.transform(F.array(single), lambda held: F.filter(held, lambda c: F.exists(
            held, lambda d: (d["old"] == c["old"]) & (d["new"] != c["new"]))))[0]["old"]
    clashing = F.transform(F.array(F.array_distinct(F.flatten(matched["changes"]))), in_turn)  # a list of one, so that it is computed once
    return F.flatten(F.transform(clashing, lambda old: F.filter(matched, lambda m: ~F.arrays_overlap(m["changes"]["old"], old))))


def _same_row(version: Column) -> Column:
    return F.col("doc_id").eqNullSafe(F.col("_id")) & (version == F.col("_version"))


def _own_and_shared(items: DataFrame, min_share: float) -> tuple[DataFrame, DataFrame]:
    """The windows to look up in all documents, and those to compare only where one of the first was found.

    The second are held by many items each.  An item that they could cover by
    ``min_share`` without any other window has all of its windows in the first.
    """
    holders = items.groupBy("window").agg(F.count_distinct("item_id").alias("holders"))
    common = items.join(holders.filter(F.col("holders") > COMMON).select("window"), "window", "left_semi")
    by_item = common.groupBy("item_id", "item_windows").agg(F.count_distinct("item_pos").alias("n"))
    apart = by_item.filter(F.col("n") < F.col("item_windows") * min_share).select("item_id").distinct()
    shared = materialize(common.join(apart, "item_id", "left_semi").select(items.columns), "shared-windows")
    return items.join(shared.select("item_id", "window").distinct(), ["item_id", "window"], "left_anti").select(items.columns), shared


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``(doc_id, version, item_id, share, changed_slots)`` for each benchmark item found in a document.

    ``share`` is the part of the item's windows that the best alignments
    cover together, ``changed_slots`` how many of its slot values differ from the
    item's.  ``version`` hashes the text and tells rows that share an id (or
    have none) apart.  Null and empty texts hold no leak; repeated rows give
    one result; an empty benchmark gives none.

    A cheap pass over all texts finds the documents that share any eight
    template words in a row with the benchmark; only those are compared in
    full.  The benchmark is broadcast in blocks of bounded size, each held
    against all documents.  Items of three to five words are found only word
    for word, shorter ones not at all.
    """
    suspects = materialize(_suspects(docs, benchmark), "suspects").withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    held = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").join(suspects, _same_row(F.col("version")), "left_semi")
    windows = _windows(held.select("doc_id", "version", _words(F.col("text")).alias("words")))
    items = materialize(benchmark_windows(benchmark), "benchmark-windows")
    windows = windows.withColumnRenamed("values", "doc_values")
    changes = F.filter(F.transform("item_values", lambda v, i: F.struct(
        (F.col("item_pos") + i).alias("place"), v.alias("old"), F.get("doc_values", i).alias("new"))),
        lambda c: _slot(c["old"]).isNotNull() & (c["old"] != c["new"]))
    matched = ["doc_id", "version", "item_id", "item_windows", (F.col("pos") - F.col("item_pos")).alias("shift"), "item_pos", changes.alias("changes")]
    own, shared = _own_and_shared(items, min_share)
    hits = _in_blocks(own, "window", lambda part: windows.join(part, "window").select(*matched))
    if not shared.isEmpty():
        hits = materialize(hits, "own-windows")
        pairs = hits.select("doc_id", "version", "item_id").distinct().join(shared, "item_id").withColumnsRenamed({"doc_id": "_id", "version": "_version"})
        same = _same_row(F.col("version")) & (windows["window"] == pairs["window"])
        hits = hits.unionByName(windows.join(pairs, same).select(*matched))
    near = Window.partitionBy("doc_id", "version", "item_id").orderBy("shift").rangeBetween(0, MAX_DRIFT)
    aligned = (hits.groupBy("doc_id", "version", "item_id", "shift")
               .agg(F.max("item_windows").alias("item_windows"), F.collect_set(F.struct("item_pos", "shift", "changes")).alias("matched"))
               .withColumn("matched", F.flatten(F.collect_list("matched").over(near)))
               .withColumn("matched", _consistent(F.col("matched"))).withColumn("share", _share(F.col("matched"))))
    changed = F.size(F.array_distinct(F.flatten("matched.changes")["old"])).cast("long")
    long = (aligned.filter(F.col("share") >= min_share).groupBy("doc_id", "version", "item_id")
            .agg(F.max(F.struct("share", (-changed).alias("kept"))).alias("best"))
            .select("doc_id", "version", "item_id", "best.share", (-F.col("best.kept")).alias("changed_slots")))
    return reduce(DataFrame.unionByName, _short_leaks(docs, benchmark), long)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, unchanged."""
    leaked = materialize(find_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
                         .distinct(), "leaks")
    return docs.join(leaked, _same_row(F.xxhash64("text")), "left_anti")
