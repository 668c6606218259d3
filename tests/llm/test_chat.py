import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm.chat import ChatTemplate, format_conversations, decode_masked_tokens
from barloom.llm.vocabulary import OffsetTokenizer
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_dataframe,
    add_conflicting_columns,
)

# All conversation turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = st.lists(
    st.sampled_from([*TEMPLATE.controls, "\\", "[", "<", "/s>", "INST]", "user", " "])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return OffsetTokenizer(vocabulary, TEMPLATE.controls)


def decode_loss_spans(tokenizer, row: dict) -> list[str]:
    return decode_masked_tokens(
        tokenizer, TEMPLATE, np.array(row["token_ids"]), np.array(row["loss_mask"])
    )


@given(st.lists(st.tuples(FRAGMENTS, FRAGMENTS)))
def test_render_and_parse_round_trip(turns):
    assert TEMPLATE.parse(TEMPLATE.render(turns)[0]) == turns
    assert not any(
        control in TEMPLATE.escape(text)
        for _, text in turns
        for control in TEMPLATE.controls
    )


def test_only_control_strings_are_escaped():
    formatted, spans = TEMPLATE.render(
        [("user", r"C:\dir [x] </s>"), ("assistant", r"[\INST]"), ("tool", "")]
    )
    assert (
        formatted
        == r"<s>[INST]C:\dir [x] <\/s>[/INST][REPLY][\\INST]</s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert [formatted[span.start : span.end] for span in spans] == [
        r"C:\dir [x] <\/s>",
        r"[\\INST]",
        "",
    ]


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(begin="<<s>>")


def test_loss_mask_covers_exactly_the_assistant_text(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", generate_text(1, 100_000)]
    roles = ["system", "user", "assistant", "assistant", "user"]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate(roles)
    ]
    turns_df = add_conflicting_columns(
        make_dataframe(spark, rows[::-1], TURN_SCHEMA), "part", "first", "formatted"
    )
    formatted = records(format_conversations(turns_df, vocabulary))
    assert len(formatted) == len(texts)
    for row in formatted:
        text = texts[row["conv_id"]] or ""
        assert tokenizer.decode(row["token_ids"]) == row["formatted"]
        assert TEMPLATE.parse(row["formatted"]) == [(role, text) for role in roles]
        assert decode_loss_spans(tokenizer, row) == ([text, text] if text else [])


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(
    spark, vocabulary, tokenizer
):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "assistant", "z"),
        (None, None, None, "a"),
        (None, 1, "user", "b"),
    ]
    (row,) = records(
        format_conversations(
            make_dataframe(spark, rows, TURN_SCHEMA), vocabulary, train_on_end=True
        )
    )
    assert TEMPLATE.parse(row["formatted"]) == [
        ("", "a"),
        ("assistant", "z"),
        ("user", "b"),
        ("user", "b"),
    ]
    assert decode_loss_spans(tokenizer, row) == ["z</s>"]
    assert format_conversations(
        make_dataframe(spark, [], TURN_SCHEMA), vocabulary
    ).isEmpty()


def test_concatenated_parts_match_unsplit_conversation(spark, vocabulary):
    turns_df = make_dataframe(
        spark,
        [
            (1, 10 * n - 50, ["user", "assistant"][n % 2], generate_text(n, 5))
            for n in range(40)
        ],
        TURN_SCHEMA,
    )
    (unsplit_row,) = records(format_conversations(turns_df, vocabulary))
    parts = records(
        format_conversations(turns_df, vocabulary, turns_per_part=8).orderBy("part")
    )
    assert len(parts) == 5
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_row[column]
        )


def test_parts_have_equal_sizes_regardless_of_turn_numbers(spark, vocabulary):
    conversations = {
        1: [(n if n < 39 else 10**15, "user", generate_text(n, 5)) for n in range(40)],
        2: [
            (7, ["user", "assistant", None][n % 3], generate_text(n, 5))
            for n in range(40)
        ],
        None: [(None, "assistant", "again")] * 40,
        3: [(n, "user", None) for n in range(8)],
    }
    turns_df = make_dataframe(
        spark,
        [(conv_id, *turn) for conv_id, rows in conversations.items() for turn in rows],
        TURN_SCHEMA,
    )
    all_parts = records(
        format_conversations(turns_df, vocabulary, turns_per_part=8).orderBy("part")
    )
    for unsplit_row in records(format_conversations(turns_df, vocabulary)):
        parts = [
            part for part in all_parts if part["conv_id"] == unsplit_row["conv_id"]
        ]
        num_parts = len(conversations[unsplit_row["conv_id"]]) // 8
        assert [(len(part["turn_spans"]), part["is_cut"]) for part in parts] == [
            (8, num_parts > 1)
        ] * num_parts
        for column in ("formatted", "token_ids", "loss_mask"):
            assert [item for part in parts for item in part[column]] == list(
                unsplit_row[column]
            )
