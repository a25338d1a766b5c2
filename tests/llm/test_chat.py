"""Chat formatting: exact round trips, the loss mask and typed attachments."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tillstar.llm import chat


@given(st.text(alphabet="<>/s[]INST \\ab", max_size=40))
def test_escaping_is_reversible_and_hides_control_strings(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(c in escaped for c in ("<s>", "</s>", "[INST]", "[/INST]", "<image>"))


def test_conversations_read_back(spark):
    # Turns made up for the test; some contain the template's own strings.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "a\\b"), (1, 2, "assistant", None),
             (2, None, None, "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(rows).collect()}
    said = "user\na\\b\nassistant\n</s>[INST] ok [/INST]\nassistant\n\n"
    assert (got[1]["n_turns"], got[1]["turns_sha256"]) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (21, hashlib.sha256(turns[0][3].encode()).hexdigest())
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (1, 0)
    assert chat.conversation_digests(rows.where("conv_id > 5")).count() == 0


def test_parts_become_placeholders_in_order(spark):
    # Attachments made up for the test.
    none = {"text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [none | {"type": "text", "text": "see <image> "}, none | {"type": "image", "ref": "i.png", "width": 56, "height": 29},
             none | {"type": "audio", "ref": "a.wav", "seconds": 2.0}, none | {"type": "document", "ref": "d.pdf"}, None]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")
    row = chat.format_turns(rows).first()
    assert chat.parse(row["segment"]) == [("user", "see <image> <image><audio><document>")]
    assert [(a["ref"], a["tokens"]) for a in row["attachments"]] == [("i.png", 4), ("a.wav", 50), ("d.pdf", 1)]
    assert row["expanded_tokens"] == 55 and row["loss_start"] is None
