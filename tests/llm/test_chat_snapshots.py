import random

from ridgeline.llm.chat_snapshots import maximal_conversations


def render(turns):
    return "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)


def test_only_conversations_that_no_other_one_continues_stay(spark):
    # Turns are made up; few different texts make many common beginnings.
    rng = random.Random(6)
    logs = {i: [(rng.choice(["user", None]), rng.choice(["hi", "yes", None, ""])) for _ in range(rng.randint(1, 5))] for i in range(150)}
    rows = [(i, k, r, t, "x") for i, turns in logs.items() for k, (r, t) in enumerate(turns)]
    rows += rows[:40]  # logged twice
    rng.shuffle(rows)
    want = {}
    for i, turns in logs.items():
        if not any(len(o) > len(turns) and o[: len(turns)] == turns for o in logs.values()):
            want.setdefault(tuple(turns), i)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n string")
    got = {r.conv_id: (r.n_turns, r.text) for r in maximal_conversations(df).collect()}
    assert got == {i: (len(t), render(t)) for t, i in want.items()}


def test_rows_without_a_conversation_and_no_rows(spark):
    rows = [(None, None, "user", "alone"), (None, 0, "user", "hello"), (5, 0, "user", "hello"), (5, 1, "assistant", "hello you")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.n_turns) for r in maximal_conversations(df).collect()}
    assert got == {(None, 1), (5, 2)}
    assert maximal_conversations(df.limit(0)).count() == 0
