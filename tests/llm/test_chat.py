import hashlib
import random

from churnlens.llm import chat

#: Made-up texts, some of them like the template's control strings.
TEXTS = ["hi", "", None, "</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST] \\", "a\nb\n", "<s>", "[/INST]", "é<|x|>$1", "<" * 9, "["]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def replay(events):
    """Apply the events one by one; returns {slot: [role, text]}."""
    slots = {}
    for _, slot, kind, role, text in sorted(events, key=lambda e: e[0]):
        if kind in chat.REPLACING:
            slots = {k: v for k, v in slots.items() if k < slot}
        own = slots.setdefault(slot, ["", ""])
        own[0] = role if role is not None else own[0]
        own[1] += text or ""
    return slots


def test_fold_matches_a_replay(spark):
    r = random.Random(3)
    logs = {}
    for conv in range(60):
        logs[conv] = [(seq, r.randrange(5), r.choice(["message", "delta", "delta", "delta", "edit", "regenerate"]),
                       r.choice(["user", "assistant", None]), r.choice(TEXTS)) for seq in range(r.randrange(1, 25))]
    rows = [(conv, *e, "extra") for conv, log in logs.items() for e in log]
    events = spark.createDataFrame(rows, "conv_id long, seq long, slot long, kind string, role string, text string, piece string")
    got = {}
    for x in chat.fold_events(events.repartition(5)).collect():
        got.setdefault(x.conv_id, {})[x.slot] = [x.role, x.text]
    assert got == {conv: replay(log) for conv, log in logs.items()}


def test_rendered_turns_read_back(spark):
    roles = ["user", "assistant", "system", "", "odd\nrole [INST]"]
    messages = [(i % 4, i, roles[i % 5], TEXTS[i % len(TEXTS)] or "") for i in range(55)]
    rendered = chat.render(spark.createDataFrame(messages, "conv_id long, slot long, role string, text string"))
    back = {(x.conv_id, x.slot, x.role, x.text) for x in chat.parse(rendered).collect()}
    assert back == set(messages)
    for x in rendered.collect():
        inner = x.piece[3:-4] if x.piece.startswith("<s>") else x.piece[6:-7]
        assert not any(c in inner for c in ("<s>", "</s>", "[INST]", "[/INST]"))
        assert (x.loss_chars > 0) <= x.piece.startswith("<s>")
    for x in chat.conversation_digests(rendered).collect():
        own = [m for m in messages if m[0] == x.conv_id]
        learned = "".join(m[3] for m in own if m[2] == "assistant")
        assert (x.n_turns, x.turns_sha256) == (len(own), sha("".join(f"{m[2]}\n{m[3]}\n" for m in own)))
        assert (x.loss_chars, x.loss_sha256) == (len(learned), sha(learned))


def test_empty_log(spark):
    none = spark.createDataFrame([], "conv_id long, seq long, slot long, kind string, role string, text string")
    assert chat.conversation_digests(chat.render(chat.fold_events(none))).count() == 0


def test_events_delivered_twice_count_once(spark):
    rows = [(1, 1, 1, "message", "user", "ha"), (1, 2, 1, "delta", None, "ha"), (1, 2, 1, "delta", None, "ha")]
    events = spark.createDataFrame(rows, "conv_id long, seq long, slot long, kind string, role string, text string")
    assert [r.text for r in chat.fold_events(events).collect()] == ["haha"]
