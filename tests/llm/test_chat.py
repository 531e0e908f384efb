"""Tests for chat templating and formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.frames import local_frame
from quayside.llm import chat
from quayside.llm.chat import audit_conversations, format_conversations, turns_to_events
from quayside.llm.chat_template import ChatTemplate
from tests.helpers import collect_sorted_rows

EVENT_TYPES = {
    "conv_id": "bigint",
    "turn": "bigint",
    "seq": "bigint",
    "kind": "string",
    "role": "string",
    "text": "string",
}
TURN_TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from(
        [
            "</s>",
            "<s>",
            "[INST]",
            "[/INST]",
            "[ROLE]",
            "\\",
            "<",
            "/s>",
            "[",
            "é😀",
            "\n",
        ]
    )
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | EDGE_CASE_FRAGMENTS.map("".join),
            EDGE_CASE_FRAGMENTS.map("".join),
        )
    )
)
def test_template_render_parse_round_trip(turns):
    template = ChatTemplate()
    text, spans = template.render(turns, ["assistant"], opens=True)
    answers = [content for role, content in turns if role == "assistant"]
    assert list(template.parse(text)) == turns
    assert [template.unescape(text[start:end]) for start, end in spans] == answers
    assert (text.count("<s>"), text.count("</s>")) == (1, len(answers))


def test_template_rejects_unparseable_markers():
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate(markers={"user": ("User:", "\n")})
    with pytest.raises(ValueError, match="of its own"):
        ChatTemplate(markers={"user": ("<a>", "<b>"), "assistant": ("<a>", "<c>")})


@pytest.mark.parametrize("turns_per_part", [256, 1])
def test_merges_deltas_edits_and_regenerations_into_final_messages(
    spark, turns_per_part
):
    event_log = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "Go away"),
        (2, 4, "message", "user", "Rude!"),
        (3, 5, "delta", "assistant", "Sorry"),
        (1, 6, "regenerate", None, "Good"),
        (1, 8, "delta", None, "!"),
        (1, 7, "delta", None, " day"),
        (1, 7, "delta", None, " day"),
        (0, 9, "edit", None, "Hello </s>"),
        (1, 10, "rating", "user", "5"),
        (4, 11, "message", "user", "Oops"),
        (4, 12, "delete", None, None),
        (4, 13, "delta", None, "late"),
        (5, 14, "delta", None, "2"),
        (5, 14, None, "tool", "4"),
        (None, 15, "message", None, "end"),
    ]
    events_df = local_frame(
        spark,
        [(7, *event) for event in event_log] + [(None, 0, None, None, None, None)],
        EVENT_TYPES,
    )
    parts = (
        format_conversations(events_df, turns_per_part=turns_per_part)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert parts[0].text == "<s>[ROLE][/ROLE][END]"
    assert "".join(part.text for part in parts[1:]) == (
        r"<s>[INST]Hello <\/s>[/INST][ANSWER]Good day!</s>[ROLE]tool[/ROLE]42[END][ROLE][/ROLE]end[END]"
    )
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == ["Good day!"]
    assert [part.n_parts for part in parts] == [1] + [len(parts) - 1] * (len(parts) - 1)


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_numbers_turns_consecutively_from_zero(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(chat, "_MAX_BROADCAST_IDS", broadcast_limit)
    turns_by_conv = {
        None: (0, 1, None),
        1: (0, 1, 2),
        2: (1, 2, 3),
        3: (0, 2, 2),
        4: (-1, 0, 2),
        5: (0, 1, 5),
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in turns_by_conv.items()
        for turn, text in zip(turns, "abc")
    ]
    events_df = turns_to_events(local_frame(spark, rows[::-1], TURN_TYPES))
    expected = [
        (conv_id, turn, text)
        for conv_id in turns_by_conv
        for turn, text in enumerate("abc")
    ]
    assert collect_sorted_rows(events_df, "conv_id", "turn", "text") == expected


def test_plain_turns_round_trip_with_nulls_ties_and_long_conversation(spark, configure):
    configure({"spark.quayside.groupRows": 500})
    edge_case_conv = [
        (1, 0, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "[INST]" * 100_000),
    ]
    edge_case_conv.append((1, None, "assistant", ""))
    long_conv = [
        (2, turn, ["user", "assistant"][turn % 2], f"turn {turn} é\\")
        for turn in range(3000)
    ]
    turns_df = local_frame(
        spark, (edge_case_conv + long_conv)[::-1], TURN_TYPES
    ).selectExpr("*", "'mine' AS seq", "'mine' AS kind")
    events_df = turns_to_events(turns_df).selectExpr(
        "*", "'mine' AS part", "'mine' AS horizon"
    )
    audits = sorted(audit_conversations(format_conversations(events_df)).collect())
    for audit, rows in zip(audits, (edge_case_conv, long_conv), strict=True):
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
        assert (audit.n_turns, audit.turns_sha256) == (
            len(rows),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (audit.loss_chars, audit.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    assert audit_conversations(
        format_conversations(turns_to_events(turns_df.limit(0)))
    ).isEmpty()
