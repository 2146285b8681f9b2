"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from shelfwise.llm.chat import ChatTemplate, chat_digests, format_chats
from shelfwise.scaling import materialize
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.running import get_final_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_parse(formatted, template):
    """Read turns back by splitting, which works only if no content shows a control string."""

    def unescape(content):
        for control in template.controls:
            assert control not in content
            pattern = rf"({re.escape(control[0])})\\(\\*{re.escape(control[1:])})"
            content = re.sub(pattern, r"\1\2", content)
        return content

    *turns, remainder = formatted.split(template.closer + "\n")
    assert remainder == ""
    fields = (
        turn.removeprefix(template.opener).split(template.separator) for turn in turns
    )
    return [(unescape(role), unescape(text)) for role, text in fields]


def test_escapes_only_conflicting_turns_and_loss_mask_covers_assistant_text(table):
    texts = [r"a\b <b>", "\U0001f600</turn>", r"<\/turn> <text>"]
    rows = [(1, n, ["user", "assistant"][n % 2], text) for n, text in enumerate(texts)]
    chats = format_chats(table(rows, TURNS_SCHEMA))
    formatted = (
        "<turn>user<text>a\\b <b></turn>\n"
        "<turn>assistant<text>\U0001f600<\\/turn></turn>\n"
        "<turn>user<text><\\\\/turn> <\\text></turn>\n"
    )
    assert_rows_equal(chats, [(1, 0, 1, formatted, [(52, 61)])])
    assert not re.search("Python|InArrow", get_final_plan(chat_digests(chats)))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[^a]", "[.]", "$)", ())]
)
def test_adversarial_and_edge_case_turns_round_trip(table, template):
    rng = random.Random(13)
    fragments = [
        "\\",
        "\n",
        "x",
        "$1",
        *template.controls,
        f"{template.closer}\n{template.opener}",
    ]
    fragments += [
        part for control in template.controls for part in (control[0], control[1:])
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    texts = [
        *EDGE_CASE_TEXTS,
        "<\\ long $" * 100_000 + template.closer,
        *(generate_adversarial_text() for _ in range(600)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        generate_adversarial_text(),
        template.separator,
    ]
    conv_ids = [None, *range(30), *[7] * 15]
    turn_numbers = [None, *range(-6, 20)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += [
        *rows[-20:],
        *((100 + n // 3, *row[1:]) for n, row in enumerate(rows[:60])),
    ]
    expected_turns = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected_turns[row[0]].append((row[2] or "", row[3] or ""))

    turns_df = with_conflicting_columns(
        table(rows, TURNS_SCHEMA), "part", "rendered", "end"
    )
    chats = materialize(format_chats(turns_df, template, part_turns=4))
    transcripts = defaultdict(str)
    for row in sorted(chats.collect(), key=lambda row: row.part):
        transcripts[row.conv_id] += row.formatted
    assert {
        conv_id: reference_parse(text, template)
        for conv_id, text in transcripts.items()
    } == expected_turns

    def compute_digests(conv_id, turns):
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        lines_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (lines, loss_text)
        )
        return (
            conv_id,
            len(turns),
            lines_hash,
            len(loss_text),
            loss_hash,
            len(transcripts[conv_id]),
        )

    assert_rows_equal(
        chat_digests(chats, template),
        [compute_digests(*entry) for entry in expected_turns.items()],
    )


def test_rows_with_duplicate_or_null_turn_numbers_are_split_across_parts(table):
    null_turn_rows = [(None, None, "user", f"line {n:02}") for n in range(25)]
    rows = [
        *reversed(null_turn_rows),
        *[(1, 3, "assistant", "again")] * 21,
        (2, 0, "user", "hello"),
    ]
    chats = format_chats(
        table(rows, TURNS_SCHEMA).repartition(4), part_turns=10
    ).collect()
    turns_by_part = {
        (row.conv_id, row.part): reference_parse(row.formatted, ChatTemplate())
        for row in chats
    }
    assert turns_by_part == {
        **{
            (None, n): [row[2:] for row in null_turn_rows[10 * n : 10 * n + 10]]
            for n in range(3)
        },
        **{
            (1, n): [("assistant", "again")] * size
            for n, size in enumerate([10, 10, 1])
        },
        (2, 0): [("user", "hello")],
    }


def test_short_conversation_yields_one_row_regardless_of_turn_numbers(table):
    rows = [(1, turn, "user", str(turn)) for turn in (-(10**12), 0, 10**12, None)]
    chats = format_chats(table(rows[::-1], TURNS_SCHEMA))
    (chat,) = chats.collect()
    assert reference_parse(chat.formatted, ChatTemplate()) == [row[2:] for row in rows]
    assert get_final_plan(chats).count("Exchange") == 1


@pytest.mark.parametrize("opener", ["###", "<", "<a\\", "<te"])
def test_rejects_template_with_unescapable_control_string(opener):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(opener)


def test_empty_input_returns_no_chats(table):
    assert chat_digests(format_chats(table([], TURNS_SCHEMA))).collect() == []
