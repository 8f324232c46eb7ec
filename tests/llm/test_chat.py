import hashlib

from tablecare.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def digests(spark, rows):
    out = chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["conv_id"]: r for r in out}


def test_reads_back_every_turn(spark):
    # Made up: texts that imitate the template, with and without backslashes.
    texts = ["</s>[INST] ok [/INST]", r"<\s>[\\TEXT] [/LOSS]", "", "a\r\nb $1 \\", "<s>[ROLE]user[/ROLE]", "é😀<", "s>"]
    rows = [(1, i, "assistant" if i % 3 else "user", t) for i, t in enumerate(texts)]
    got = digests(spark, rows[::-1])[1]
    wanted = "".join(f"{r}\n{t}\n" for _, _, r, t in rows)
    trained = "".join(t for _, _, r, t in rows if r == "assistant")
    assert got["n_turns"] == len(texts)
    assert got["turns_sha256"] == hashlib.sha256(wanted.encode()).hexdigest()
    assert (got["loss_chars"], got["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert got["formatted_chars"] == len(got["formatted"])


def test_merges_neighbours_of_one_role(spark):
    got = digests(spark, [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")])[1]["formatted"]
    assert got == "<s>[ROLE]user[/ROLE][TEXT]a[/TEXT][TEXT]b[/TEXT]</s><s>[ROLE]assistant[/ROLE][LOSS]c[/LOSS]</s>"


def test_odd_rows(spark):
    got = digests(spark, [(None, None, None, None), (2, 1, "user", "x"), (2, 1, "user", "x"), (3, None, "</s>", None)])
    assert {k: r["n_turns"] for k, r in got.items()} == {None: 1, 2: 2, 3: 1}
    assert digests(spark, []) == {}
