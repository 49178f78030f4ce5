"""Test that chat formatting renders only conversations that are not a prefix of another. All turns are synthetic."""

import random

from curvecast.llm import queries, statements
from curvecast.llm.chats import ChatTemplate, format_chats
from tests.compare import assert_same_rows, grouped, rows_of
from tests.llm.corpus import run_corpus_query, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT = ChatTemplate("[[", "]]")


def make_conversations_df(spark, texts_by_id: dict[int, list[str]]):
    roles = ["user", "assistant"]
    rows = [
        (i, 10 * pos + i, roles[pos % 2], text)
        for i, texts in texts_by_id.items()
        for pos, text in enumerate(texts)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA)


def collect_conversations(df) -> dict[int, tuple[str, list[str]]]:
    """Return each conversation's full text and the spans used as training targets."""
    conversations = {}
    for conv_id, turns in grouped(rows_of(df), "conv_id", "position").items():
        text = "".join(turn["text"] for turn in turns)
        for position, turn in enumerate(turns):
            assert (turn["position"], turn["n_turns"], turn["n_chars"]) == (
                position,
                len(turns),
                len(text),
            )
            assert turn["start"] == (
                position
                and turns[position - 1]["start"] + len(turns[position - 1]["text"])
            )
        conversations[conv_id] = text, [
            text[t["trained_start"] : t["trained_end"]]
            for t in turns
            if t["trained_start"]
        ]
    return conversations


def test_renders_expected_text_and_training_spans(spark):
    actual = collect_conversations(
        format_chats(
            make_conversations_df(
                spark, {1: ["Hi 🙂"], 2: ["Hi 🙂", "Say <|im_end|>", "Why?"]}
            )
        )
    )
    text = (
        "<|im_start|>user\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nSay < |im_end|><|im_end|>\n"
        "<|im_start|>user\nWhy?<|im_end|>\n"
    )
    assert actual == {2: (text, ["Say < |im_end|><|im_end|>"])}


def test_prefix_deduplication_matches_brute_force(spark, at_scale):
    rng = random.Random(1)
    texts = {
        conv_id: rng.choices(["a", "b", "ab", ""], k=rng.randrange(1, 6))
        for conv_id in range(400)
    }
    expected = [
        conv_id
        for conv_id, turns in texts.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or i < conv_id)
            for i, other in texts.items()
        )
    ]
    assert (
        sorted(collect_conversations(format_chats(make_conversations_df(spark, texts))))
        == expected
    )


def test_output_is_consistent_across_conversation_lengths(spark, at_scale):
    texts = {
        length: [f"{length}.{pos}" for pos in range(length)]
        for length in (3, 1024, 1027, 3000)
    }
    prefixes = {-length: turns[:-1] for length, turns in texts.items()}
    texts[1] = [*texts[3000][:2500], "other"]
    actual = collect_conversations(
        format_chats(make_conversations_df(spark, texts | prefixes), SHORT)
    )
    assert actual.keys() == texts.keys()
    for conv_id, turns in texts.items():
        full_text = "".join(
            f"[[{'assistant' if pos % 2 else 'user'}\n{text}]]\n"
            for pos, text in enumerate(turns)
        )
        assert actual[conv_id] == (full_text, [f"{text}]]" for text in turns[1::2]])


def test_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [
        (None, 0, "user", "lost"),
        (1, None, None, None),
        (1, 5, "user", "x"),
        (1, 5, "user", "x"),
    ]
    rows += [
        (2, 0, "user", "x"),
        (3, 0, "system", "x"),
        (4, 0, "user", long_text),
        (5, 0, "a", "p"),
        (5, 0, "a", "q"),
    ]
    rows += [(6, 3, "a", "q"), (6, 3, "a", "p")]
    conversations_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    actual = {
        conv_id: text
        for conv_id, (text, _) in collect_conversations(
            format_chats(conversations_df, SHORT)
        ).items()
    }
    assert actual.pop(5) in ("[[a\np]]\n[[a\nq]]\n", "[[a\nq]]\n[[a\np]]\n")
    assert actual == {
        1: "[[user\nx]]\n[[unknown\n]]\n",
        3: "[[system\nx]]\n",
        4: f"[[user\n{long_text}]]\n",
    }
    assert rows_of(format_chats(conversations_df.limit(0))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_query(sample_dir, statements.MAXIMAL_CHATS)
    assert_same_rows(rows_of(queries.maximal_chats(spark, sample_dir)), expected)
