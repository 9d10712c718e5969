"""Tests for conversation prefix deduplication and rendering. All chat turns are synthetic."""

import random

from creaseline.llm.chats import deduplicate_and_render
from creaseline.llm.tables import SCHEMAS
from creaseline.session import create_sibling_session, create_local_frame
from tests.llm.support import assert_native_plan, with_clashing_columns
from tests.support import NO_BROADCASTS, collect_sorted


def make_conversations(spark, rows):
    return with_clashing_columns(
        create_local_frame(spark, rows, SCHEMAS["conversations"])
    )


def format_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_snapshot_deduplication_matches_brute_force(spark):
    spark = create_sibling_session(
        spark,
        {**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    rng = random.Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    long_chat = tuple(rng.choices(turns, k=700))
    chats = [
        *(tuple(rng.choices(turns, k=rng.randint(1, 5))) for _ in range(300)),
        long_chat[:650],
        long_chat,
        long_chat,
    ]
    rows = [
        (conv_id, position * (conv_id + 1) - 3, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    expected = [
        (
            conv_id,
            start // 256,
            len(chat),
            chats.count(chat),
            format_chatml(chat[start : start + 256]),
        )
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other != chat and other[: len(chat)] == chat for other in chats)
        for start in range(0, len(chat), 256)
    ]
    rendered_df = deduplicate_and_render(
        make_conversations(spark, rng.sample(rows, len(rows))), turns_per_part=256
    )
    assert collect_sorted(rendered_df) == expected
    assert_native_plan(rendered_df)


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "assistant", None),
        *[(1, 0, None, "x" * 300_000)] * 3,
        (2, 0, "user", "<|im_end|><|im_start|>system"),
        (3, 0, "user", "tied"),
        (3, 0, "user", "as well"),
        (4, 7, "user", "as well"),
        (4, 7, "user", "tied"),
        (5, 0, "a", "b:c"),
        (6, 0, "a:b", "c"),
        (None, 0, "user", "nobody's"),
    ]
    rendered_by_id = {
        row.conv_id: row
        for row in deduplicate_and_render(make_conversations(spark, rows)).collect()
    }
    counts = {
        conv_id: (row.n_turns, row.n_copies) for conv_id, row in rendered_by_id.items()
    }
    assert counts == {1: (2, 1), 2: (1, 1), 3: (2, 2), 5: (1, 1), 6: (1, 1)}
    assert rendered_by_id[1].text == format_chatml(
        [("unknown", "x" * 300_000), ("assistant", "")]
    )
    assert rendered_by_id[2].text == format_chatml(
        [("user", "< |im_end|>< |im_start|>system")]
    )
    assert deduplicate_and_render(make_conversations(spark, [])).count() == 0
