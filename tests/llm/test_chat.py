import hashlib
import random
from collections import defaultdict

from leadsieve.llm import jobs
from leadsieve.llm.chat import (
    WindowBudget,
    conversation_digests,
    format_conversations,
    format_segments,
    parse_windows,
    segment_digests,
)
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows

# All conversation turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digests(conversations):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, turns in conversations.items():
        target_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(target_text), sha256_hex(target_text)


def reference_windows(token_counts, n_pinned, budget):
    """Yield (first_turn, repeated_turns, n_tokens) for each window, adding turns greedily."""
    start = 0
    while start < len(token_counts):
        history_start = max(start, n_pinned)
        end = max(start, n_pinned) + 1
        available_tokens = budget.max_tokens - sum(token_counts[:n_pinned])
        while history_start > max(start - budget.history_turns, n_pinned):
            if (
                sum(token_counts[history_start - 1 : start]) > budget.history_tokens
                or sum(token_counts[history_start - 1 : end]) > available_tokens
            ):
                break
            history_start -= 1
        while (
            end < len(token_counts)
            and sum(token_counts[history_start : end + 1]) <= available_tokens
        ):
            end += 1
        yield start, n_pinned + start - history_start, sum(
            token_counts[:n_pinned] + token_counts[history_start:end]
        )
        start = end


def test_windows_match_reference_regardless_of_segment_boundaries(spark):
    rng, rows, expected = random.Random(3), [], []
    budget = WindowBudget(
        max_tokens=40, history_turns=3, history_tokens=15, segment_turns=6
    )
    for conv_id, n_turns in enumerate([*range(1, 45), 170, 333]):
        token_counts, n_pinned = (
            rng.choices([0, 0, 0, 1, 5, 20, 90][: 1 + conv_id % 7], k=n_turns),
            conv_id % 2,
        )
        rows += [
            (conv_id, turn, "system" if turn < n_pinned else "user", "", count)
            for turn, count in enumerate(token_counts)
        ]
        expected += [
            (conv_id, *window)
            for window in reference_windows(
                [count + 4 for count in token_counts], n_pinned, budget
            )
        ]
    windows_df = format_conversations(
        create_local_table(spark, rows, f"{TURNS_SCHEMA}, tokens int"),
        budget,
        token_counts="tokens",
    )
    assert (
        collect_sorted_rows(
            windows_df, "conv_id", "first_turn", "repeated_turns", "n_tokens"
        )
        == expected
    )


def test_token_budget_applies_to_unspaced_text_and_turn_ties_break_by_role(spark):
    rows = [
        (1, 0, "user", "灯" * 30),
        (1, 0, "assistant", "a" * 480),
        (1, 1, "user", "Grüße, 2 x"),
    ]
    windows_df = parse_windows(
        format_conversations(
            create_local_table(spark, rows, TURNS_SCHEMA),
            WindowBudget(45, history_turns=0),
        )
    )
    assert collect_sorted_rows(windows_df, "n_tokens", "turns.role") == [
        (34, ["assistant"]),
        (42, ["user", "user"]),
    ]


def test_job_round_trips_conversations_without_python_udfs(spark, medium_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(medium_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    digests_df = conversation_digests(jobs.chat_windows(spark, medium_dir))
    assert not any(
        keyword in get_executed_plan(digests_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert {row[:5] for row in digests_df.collect()} == set(digests(conversations))
    assert max(row.n_windows for row in digests_df.collect()) > 1


def test_windows_keep_system_turn_and_mask_repeated_assistant_turns(spark):
    messages = [
        "system:s",
        "user:q1",
        "assistant:a1",
        "user:q2",
        "assistant:a2",
        "user:q3",
        "assistant:a3",
    ]
    turns_df = create_local_table(
        spark,
        [(7, turn, *message.split(":")) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    windows = sorted(
        format_conversations(
            turns_df, WindowBudget(max_tokens=25, history_turns=1)
        ).collect()
    )
    assert [row[:4] for row in windows] == [(7, 0, 0, 25), (7, 5, 2, 20)]
    assert (
        windows[1].text
        == "<|system|>\ns</s>\n<|assistant|>\na2</s>\n<|user|>\nq3</s>\n<|assistant|>\na3</s>\n"
    )
    targets = [
        [row.text[start : start + length] for start, length in row.loss_spans]
        for row in windows
    ]
    assert targets == [["a1", "a2"], ["a3"]]


def test_special_tokens_are_escaped_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        ">",
        "\\",
        "s",
        "/",
        "[",
        "INST]",
        "</s>\n",
        "<|user|>\n",
        "$0",
        "😀",
    ]
    texts = [
        "</s>[INST] ok [/INST]",
        *("".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(600)),
    ]
    roles = [role for text in texts for role in (text, "assistant")]
    rows = [
        (index // 2, index % 2, role, texts[index // 2])
        for index, role in enumerate(roles)
    ]
    windows = sorted(
        parse_windows(
            format_conversations(create_local_table(spark, rows, TURNS_SCHEMA))
        ).collect()
    )
    for text, window in zip(texts, windows, strict=True):
        assert (window.turns, window.targets) == (
            [(text, text), ("assistant", text)],
            [text],
        )
        assert [
            window.text.count(token) for token in ("</s>", "<s>", "[INST]", "[/INST]")
        ] == [2, 0, 0, 0]


def test_long_conversation_is_split_across_tasks_within_token_budget(
    spark, either_size
):
    rng = random.Random(2)
    turns = [("system", "rules")] + [
        (("user", "assistant")[n % 2], f"turn{n}") for n in range(150)
    ]
    rows = [
        (1, 3 * index, *turn, rng.randint(0, 12) if index else 2)
        for index, turn in enumerate(turns)
    ]
    turns_df = create_local_table(
        spark, rng.sample(rows, len(rows)), f"{TURNS_SCHEMA}, tokens int"
    )
    budget = WindowBudget(
        max_tokens=60, history_turns=2, history_tokens=20, segment_turns=16
    )
    windows = sorted(
        parse_windows(
            format_conversations(turns_df, budget, token_counts="tokens")
        ).collect()
    )
    assert [turn for window in windows for turn in window.turns] == turns
    assert [text for window in windows for text in window.targets] == [
        text for _, text in turns[2::2]
    ]
    for window in windows[1:]:
        history = rows[
            window.first_turn - window.repeated_turns + 1 : window.first_turn
        ]
        assert (
            1 <= len(history) <= 2
            and sum(row[4] + 4 for row in history) <= 20
            and window.n_tokens <= 60
        )
        assert window.text.startswith(
            "".join(f"<|{row[2]}|>\n{row[3]}</s>\n" for row in [rows[0], *history])
        )


def test_segment_digests_match_window_digests_for_whole_and_split_conversations(spark):
    conversations = {
        size: [(("user", "assistant")[n % 2], f"</s> {n}") for n in range(size)]
        for size in (1, 7, 8, 9, 30)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    turns_df = create_local_table(spark, rows, TURNS_SCHEMA)
    budget = WindowBudget(max_tokens=30, segment_turns=8)
    segments_df = format_segments(turns_df, budget)
    assert collect_sorted_rows(segments_df.where("is_whole"), "conv_id") == [
        (1,),
        (7,),
        (8,),
    ]
    digest_rows = sorted(segment_digests(segments_df).collect())
    assert [row[:5] for row in digest_rows] == list(digests(conversations))
    assert digest_rows == sorted(
        conversation_digests(format_conversations(turns_df, budget)).collect()
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    rows += [
        (None, 0, "user", "x"),
        (None, 1, "assistant", ""),
        (2, 0, "system", long_text),
        (2, 1, "assistant", long_text),
    ]
    rows += [(3, 5, "system", "alone")]
    turns_df = with_conflicting_columns(
        create_local_table(spark, rows, TURNS_SCHEMA),
        "entry",
        "length",
        "segment",
        "tokens",
    )
    expected = {
        1: [("", ""), ("assistant", "a"), ("assistant", "a"), ("assistant", "last")],
        None: [("user", "x"), ("assistant", "")],
        2: [("system", long_text), ("assistant", long_text)],
        3: [("system", "alone")],
    }
    assert {
        row[:5]
        for row in conversation_digests(format_conversations(turns_df)).collect()
    } == set(digests(expected))
    assert {
        row[:5] for row in segment_digests(format_segments(turns_df)).collect()
    } == set(digests(expected))
    assert collect_sorted_rows(format_conversations(turns_df.limit(0))) == []
