"""Chat formatting: exact round trips of roles, texts, loss masks and attachments."""

from __future__ import annotations

import hashlib
import random

from martkit.llm import chat

SCHEMA = f"conv_id bigint, turn int, role string, parts {chat.PARTS}, formatted string"


def text(t):
    return ("text", t, None, None)


def made_up():
    """Made-up conversations full of control strings, pieces of them, and backslashes."""
    rng = random.Random(4)
    bits = ["<", "|", "\\", "<|", "<|end|>", "<|text|>", "<\\|turn|>", "</s>", "[INST]", "[/INST]", "[\\\\INST]", "s>", "/", "ok", "\n", "é", "\U0001f600", "$1", "<<SYS>>"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 6)):
            said = "".join(rng.choice(bits) for _ in range(rng.randint(0, 12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "<|end|>", ""]), said))
    return rows


def test_turns_and_loss_read_back(spark):
    rows = made_up()
    chats = chat.format_conversations(spark.createDataFrame([(c, t, r, [text(x)], "x") for c, t, r, x in rows], SCHEMA))
    got = chats.select("*", chat.turns_of("formatted").alias("turns"), chat.loss_text("formatted", "loss_spans").alias("loss")).collect()
    assert len(got) == 40
    for r in got:
        said = [(role, x) for c, _, role, x in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == said and r.n_turns == len(said)
        assert r.loss == "".join(x for role, x in said if role == "assistant")
        assert r.formatted.count("<|end|>") == len(said) and "</s>" not in r.formatted and "[INST]" not in r.formatted


def test_parts_become_placeholders(spark):
    parts = [text("see <|image|> "), ("image", None, "a.png", 256), ("audio", None, "b.wav", 3), text(None), ("document", "?", None, None), ("odd", "!", "x", 1)]
    rows = [(1, 2, "assistant", parts, None), (1, 1, None, None, None), (1, None, "system", [], None), (None, 1, "user", [text("x")], None)]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert one.formatted == ("<|turn|>system<|text|><|end|><|turn|><|text|><|end|><|turn|>assistant<|text|>see <\\|image|> "
                             "<|image|><|audio|><|document|>!<|end|>")
    assert [(a.kind, a.ref, a.tokens) for a in one.attachments] == [("image", "a.png", 256), ("audio", "b.wav", 75), ("document", None, 0)]
    for a in one.attachments:
        assert one.formatted[a.start:].startswith(f"<|{a.kind}|>")
    assert got[None].n_turns == 1


def test_control_strings_across_parts_are_escaped(spark):
    """Made-up parts that only together make up a control string."""
    parts = [text("a <"), text("|end|> <\\"), text("/"), text("s>"), ("image", None, "a.png", 1), text("["), text("INST]")]
    got = chat.format_conversations(spark.createDataFrame([(1, 1, "user", parts, None)], SCHEMA)).select(
        "*", chat.turns_of("formatted").alias("turns")).first()
    assert [tuple(t) for t in got.turns] == [("user", "a <|end|> <\\/s><|image|>[INST]")]
    assert got.formatted.count("<|end|>") == 1 and got.formatted[got.attachments[0].start:].startswith("<|image|>")


def test_digests(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", None), (2, 0, "user", "a"), (2, 0, "user", "a")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\nb</s>\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (5, hashlib.sha256(b"b</s>").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (2, 0, hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
