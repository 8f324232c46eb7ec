import random
from collections import Counter

import xxhash

from tablecare.llm import line_dedup, simhash
from tablecare.llm.cuckoo import CuckooFilter
from tablecare.operators.components import connected_components


def plain_components(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_near_fingerprints_in_sparse_and_crowded_places(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(prints)[:6] + [0] * 3:
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for bits in (1, 2):
        wanted = plain_components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
        got = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), bits).collect()
        assert {**{p: p for p in signed}, **{r["fp"]: r["root"] for r in got}} == wanted


def test_fingerprint_counts_each_bit():
    text = b"One two  THREE\tfour two three four \xc3\x89"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) % (1 << 64) == wanted
    assert simhash.text_fingerprint(b"a b", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(None, 3) == simhash.text_fingerprint(b" \n", 3) == 0


def test_groups_and_survivors_of_odd_documents(spark, odd_docs, no_docs):
    groups = simhash.duplicate_groups(odd_docs, 3, 2).collect()
    assert len(groups) == odd_docs.count()
    by_id = {r["doc_id"]: r["component_id"] for r in groups}
    assert by_id[30] == by_id[3] and by_id[33] == by_id[32] == by_id[31]
    kept = simhash.keep_one_per_group(odd_docs, 3, 2)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({r["component_id"] for r in groups})
    assert simhash.duplicate_groups(no_docs, 3, 2).count() == simhash.keep_one_per_group(no_docs, 3, 2).count() == 0


def test_cuckoo_filter_forgets_what_is_removed():
    keys = [xxhash.xxh128_digest(str(i)) for i in range(3000)]
    held = CuckooFilter.sized_for(1000)
    held.add(keys[:2000])  # more than it was made for
    assert held.has(keys[:2000]).all() and held.has(keys[2000:]).mean() < 0.01
    held.remove(keys[:1000])
    assert held.has(keys[1000:2000]).all() and held.has(keys[:1000]).mean() < 0.01


def plain_line_dedup(texts, min_docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    return ["\n".join(x for x in (t or "").split("\n") if seen[key(x)] < min_docs) for t in texts]


def test_lines_come_and_go_with_their_documents(spark, no_docs):
    texts = ["a\n Shared \nb", "shared\r\nc", "SHARED", None, "", "\n\n", "d\nd\nshared\nd", "two\nx", "two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").cache()
    index = line_dedup.add_documents(line_dedup.new_index(spark, 4, min_docs=3), docs)

    def cleaned(index):
        return [r["text"] for r in line_dedup.drop_repeated_lines(index, docs).orderBy("doc_id").collect()]

    assert cleaned(index) == plain_line_dedup(texts, 3)
    more = spark.createDataFrame([(90, "two\nc"), (91, "c")], "doc_id long, text string")
    grown = line_dedup.add_documents(index, more)
    assert cleaned(grown) == plain_line_dedup(texts + ["two\nc", "c"], 3)[:len(texts)]
    back = line_dedup.remove_documents(grown, more)
    assert cleaned(back) == cleaned(index)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    assert line_dedup.drop_repeated_lines(index, no_docs).count() == 0


def test_line_dedup_of_odd_documents(spark, odd_docs):
    index = line_dedup.add_documents(line_dedup.new_index(spark, 4, min_docs=3), odd_docs)
    out = line_dedup.drop_repeated_lines(index, odd_docs).collect()
    assert len(out) == odd_docs.count()
    assert {r["n_dropped"] for r in out if r["doc_id"] == 4} == {1}


def test_filters_grow_with_their_keys(spark):
    texts = {i: "\n".join(f"line {k}" for k in range(8 if i < 3 else 4000)) for i in range(6)}
    docs = [spark.createDataFrame([(i, t) for i, t in texts.items() if first <= i < first + 3], "doc_id long, text string") for first in (0, 3)]
    index = line_dedup.new_index(spark, 2, min_docs=3)
    for part in docs:
        index = line_dedup.add_documents(index, part)
    filters = [CuckooFilter.from_bytes(r["slots"], r["spare"]) for r in index.filters.collect()]
    assert sum((f.table > 0).sum() for f in filters) == 4000 and all(0.2 < (f.table > 0).mean() < 0.8 and not f.spare for f in filters)
    assert {r["n_dropped"] for r in line_dedup.drop_repeated_lines(index, docs[1]).collect()} == {4000}
    back = line_dedup.remove_documents(index, docs[1])
    assert {r["n_dropped"] for r in line_dedup.drop_repeated_lines(back, docs[1]).collect()} == {8}


def test_lightly_edited_copies_go_and_others_stay(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(4000)]
    texts = [[rng.choice(words) for _ in range(300)] for _ in range(150)]
    copies = [t[:] for t in texts[:100]]
    for t in copies:
        t[rng.randrange(300)] = "edited"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    one, several = ({r["doc_id"] for r in simhash.keep_one_per_group(docs, 3, 2, count).collect()} for count in (1, 4))
    assert set(range(150)) <= several <= one
    assert len(several) <= 160 < len(one)
