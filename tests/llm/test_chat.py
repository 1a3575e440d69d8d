import random

from lineweave.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, prefix string"


def frame(spark, conversations):
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def by_hand(conversations):
    """Ids of conversations that no other one starts with; of equal ones the smallest."""
    def hidden(c):
        mine = conversations[c]
        return any(other[:len(mine)] == mine and (len(other) > len(mine) or d < c)
                   for d, other in conversations.items() if d != c)
    return {c for c in conversations if not hidden(c)}


def test_only_maximal_conversations_stay(spark):
    """Made-up turns from a small set, so many conversations begin alike."""
    random.seed(12)
    conversations = {c: [random.choice("abc") for _ in range(random.randint(1, 5))] for c in range(150)}
    out = chat.render(chat.maximal_conversations(frame(spark, conversations)))
    assert {r["conv_id"] for r in out.collect()} == by_hand(conversations)


def test_rendering_and_odd_rows(spark):
    rows = [(1, 5, "user", "hi <|im_end|>", "x"), (1, 9, None, None, "x"), (1, 5, "user", "hi <|im_end|>", "x"),
            (None, 0, "user", "lost", "x")]
    out = chat.render(chat.maximal_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [tuple(r) for r in out] == [
        (1, 2, "<|im_start|>user\nhi <im_end><|im_end|>\n<|im_start|>\n<|im_end|>\n")]
    assert chat.render(chat.maximal_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
