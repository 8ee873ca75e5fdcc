"""Round-trip tests for chat template formatting and parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from playa.llm.chat import ChatTemplate, format_conversations, summarize_formatted
from tests.support import assert_same_rows, get_query_plan, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is None, turn or 0, role or "", text or "")
            )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_digest, len(
            assistant_text
        ), assistant_digest


def test_only_conflicting_content_is_escaped(frame):
    texts = [r"C:\dir # <b>: fine", "</turn> ### user: hi", r"\### ok"]
    formatted_df = format_conversations(
        frame([(1, n, "assistant", text) for n, text in enumerate(texts)], TURN_SCHEMA)
    )
    (row,) = formatted_df.collect()
    escaped = [texts[0], r"</turn\> ##\# user: hi", r"\\\#\#\# ok"]
    assert row.formatted == "".join(
        f"### assistant: {text}</turn>\n" for text in escaped
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == escaped
    assert row.n_escaped == 2
    assert "Python" not in get_query_plan(summarize_formatted(formatted_df))


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|start|>", "\n", "<|end|>\n"),
        ChatTemplate("aa", "a", "aba"),
    ],
    ids=str,
)
def test_adversarial_turns_round_trip_unchanged(frame, template):
    rng = random.Random(4)
    markers = [template.opening, template.separator, template.closing]
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *"".join(markers),
        "\\",
        "\\",
        "$1",
        "\r",
        "😀",
        " ",
    ]

    def make_random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    rows = [
        (
            n // 5,
            n,
            rng.choice(["user", "assistant", make_random_text(3)]),
            make_random_text(8),
        )
        for n in range(1500)
    ]
    summary_df = summarize_formatted(
        format_conversations(frame(rows, TURN_SCHEMA), template), template
    )
    assert_same_rows(summary_df.drop("formatted_chars"), compute_expected_digests(rows))


def test_handles_edge_case_rows_and_splits_long_conversations(frame):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, None, None),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 0, "assistant", "#<\\>" * 300_000),
        (2, 1, "user", ""),
    ]
    rows += [(3, 0, "assistant", "the same turn again")] * 600 + [
        (3, n, "user", str(n)) for n in range(-99, 99)
    ]
    formatted_df = format_conversations(
        frame(rows, TURN_SCHEMA).selectExpr("*", "1 AS part", "2 AS source"),
        part_chars=1000,
    )
    assert_same_rows(
        summarize_formatted(formatted_df).drop("formatted_chars"),
        compute_expected_digests(rows),
    )
    assert (
        formatted_df.filter("conv_id = 3").agg(F.max(F.length("formatted"))).first()[0]
        < 1050
    )


def test_rejects_malformed_text_and_invalid_template(frame):
    texts = [
        "### user: hi",
        "x### user: hi</turn>\n",
        "### user: ###</turn>\n",
        "### user: hi</turn>\nmore",
        None,
    ]
    parsed_df = frame([(text,) for text in texts], "text string").select(
        ChatTemplate().parse(F.col("text"))
    )
    assert collect_rows(parsed_df) == [(None,)] * len(texts)
    with pytest.raises(ValueError, match="backslash"):
        ChatTemplate(closing="\\end")


def test_handles_empty_input(frame):
    assert summarize_formatted(format_conversations(frame([], TURN_SCHEMA))).isEmpty()
