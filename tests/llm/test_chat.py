"""Round-trip tests for conversation formatting. All turns and attachments are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, when
from tokenizers import Tokenizer

from affinity.llm.chat.flatten import TurnFlattener, MediaCosts
from affinity.llm.chat.formatting import format_conversations
from affinity.llm.chat.parts import Audio, Document, Image, Text, make_part, parse_parts
from affinity.llm.chat.template import ChatTemplate
from affinity.llm.corpus import SCHEMAS
from affinity.llm.tokens import read_tokenizer
from tests.helpers import get_final_plan, create_df
from tests.llm.samples import prose

TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\<>/|[s\n🎬", "</", "s>"])
).map("".join)


@given(ADVERSARIAL_TEXT | st.text())
def test_escape_removes_control_strings_and_round_trips(text):
    escaped = TEMPLATE.escape(text)
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT, st.booleans())
    )
)
def test_roles_and_text_cannot_inject_turns(turns):
    flattener = TurnFlattener(TEMPLATE, MediaCosts())
    for role, first, second, in_loss in turns:
        flattener.add_turn(
            role,
            parse_parts([{"kind": "text", "text": first}, {"text": second}]),
            in_loss,
        )
    assert TEMPLATE.read_turns(flattener.text) == [
        (role, first + second) for role, first, second, _ in turns
    ]
    loss_text = "".join(
        TEMPLATE.unescape(flattener.text[start:end])
        for start, end in flattener.loss_spans
    )
    assert loss_text == "".join(
        first + second for _, first, second, in_loss in turns if in_loss
    )


def test_attachments_with_invalid_size_use_default_token_cost():
    flattener = TurnFlattener(TEMPLATE, MediaCosts())
    flattener.add_turn(
        "user",
        [Image(None, None, -1), Audio("a", math.nan), Text(""), Document("d", 0)],
        False,
    )
    assert [attachment.tokens for attachment in flattener.attachments] == [
        256,
        750,
        256,
    ]


@pytest.mark.parametrize(
    "markers",
    [{"turn_end": "<s>"}, {"turn_end": "##"}, {"image": "x"}, {"role_end": "a<s>b"}],
)
def test_rejects_unparseable_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_typed_parts_become_ordered_placeholders(spark):
    question = array(
        make_part("text", text=lit("See <|image|>")),
        make_part("image", uri=lit("cat.png"), width=lit(57), height=lit(28)),
        lit(None),
        make_part("audio", uri=lit("purr.wav"), seconds=lit(1.5)),
    )
    answer = array(
        make_part("text", text=lit("Read")),
        make_part("spreadsheet", uri=lit("cats.ods"), pages=lit(2)),
        make_part("text", text=lit("first")),
    )
    turns_df = create_df(
        spark,
        [(1, 1, "assistant", None), (1, 0, "user", None)],
        SCHEMAS["conversations"],
    )
    [row] = format_conversations(
        turns_df, when(col("turn") == 0, question).otherwise(answer)
    ).collect()

    assert row.text == (
        "<s>user<|says|>See <\\|image|><|image|><|audio|></s><s>assistant<|says|>Read<|document|>first</s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Read",
        "first",
    ]
    assert [
        (attachment.kind, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.ods", 512),
    ]
    assert all(
        row.text.startswith(f"<|{attachment.kind}|>", attachment.offset)
        for attachment in row.attachments
    )
    encodings = Tokenizer.from_str(read_tokenizer()).encode_batch(
        ["user", "See <\\|image|>", "assistant", "Read", "first"]
    )
    assert (
        row.n_tokens
        == sum(len(encoding.ids) for encoding in encodings) + 6 + 3 + 38 + 512
    )


def test_formats_edge_case_turns_and_paginates_long_conversations(spark):
    long_text = prose("long", 60_000)
    edge_cases = [
        (1, 0, None, "a"),
        (1, 1, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
    ]
    edge_cases += [
        (1, None, "user", "late"),
        (None, 0, "user", ""),
        (2, -1, "assistant", long_text),
    ]
    many_turns = [(3, turn, "user", str(turn)) for turn in reversed(range(1_000))]
    many_turns += [(4, None, "user", f"{n % 300:03}") for n in range(600)]
    clashing_cols = dict.fromkeys(
        ["page", "parts", "turns", "n_turns", "is_whole", "conversation"],
        lit("not this"),
    )
    pages_df = format_conversations(
        create_df(spark, edge_cases + many_turns, SCHEMAS["conversations"]).withColumns(
            clashing_cols
        )
    )
    rows = pages_df.orderBy(col("page").asc_nulls_last(), "sheet").collect()

    def parse_conversation(conv_id):
        return TEMPLATE.read_turns(
            "".join(row.text for row in rows if row.conv_id == conv_id)
        )

    assert parse_conversation(1) == [
        ("", "a"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", ""),
        ("user", "late"),
    ]
    assert parse_conversation(None) == [("user", "")]
    assert parse_conversation(2) == [("assistant", long_text)]
    assert parse_conversation(3) == [("user", str(turn)) for turn in range(1_000)]
    assert parse_conversation(4) == [("user", f"{n // 2:03}") for n in range(600)]
    assert max(row.n_turns for row in rows) == 128
    assert all(row.is_whole == (row.conv_id in (None, 2)) for row in rows)
    assert get_final_plan(pages_df.filter("is_whole")).count("MapInArrow") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(create_df(spark, [], SCHEMAS["conversations"])).collect()
        == []
    )
