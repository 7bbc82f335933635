"""Tests for parsing transcripts into turns. All chats are synthetic."""

import itertools
import random

import numpy as np
import pytest

from doorstep.llm import transcripts
from doorstep.llm.transcripts import (
    TranscriptModel,
    fit_transcript_model,
    parse_transcripts,
)
from doorstep.sources.stores import create_small_df
from tests.llm.builders import make_text, with_clashing_columns
from tests.support import collect_ordered_values

LABELLED_SCHEMA = "segments array<struct<role: string, text: string>>"


def chat(seed: int) -> list[dict]:
    """Generate short questions and long answers with nonstandard markers, a third of them omitted."""
    rng = random.Random(seed)
    turns = []
    for role in ["user", "assistant"] * rng.randint(1, 3):
        word_counts = [4] if role == "user" else [25] * rng.randint(1, 3)
        lines = [
            make_text(rng.random(), count) + ("?" if role == "user" else ".")
            for count in word_counts
        ]
        marker = {"user": "Caller: ", "assistant": "Desk: "}[role] * (
            rng.random() < 0.67
        )
        turns.append({"role": role, "text": marker + "\nNote: ".join(lines)})
    return turns


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    for steps in range(1, 7):
        start, transitions, emissions = (
            rng.normal(size=shape) for shape in (3, (3, 3), (steps, 3))
        )

        def score_path(path):
            return (
                start[path[0]]
                + sum(transitions[path[:-1], path[1:]])
                + sum(emissions[range(steps), path])
            )

        paths = map(list, itertools.product(range(3), repeat=steps))
        assert transcripts.viterbi(start, transitions, emissions) == max(
            paths, key=score_path
        )


@pytest.mark.parametrize(
    "user, assistant",
    [
        ("User: ", "Assistant: "),
        ("### Human: ", "\r\n### AI: "),
        ("[Q] ", "[A] "),
        ("<|user|>\n", "<|assistant|>\n"),
        ("**Customer:** ", "**Agent**: "),
        ("[10:15] Jo: ", "[10:16] Dr Lee: "),
    ],
)
def test_untrained_model_parses_common_markers_and_speaker_names(user, assistant):
    transcript = f"{user}Hi\nthere\n{assistant}See\n\nhttp://a.example\n{user}Thanks"
    turns = TranscriptModel.from_counts().turns(transcript)
    assert [(role, text) for role, _, text in turns] == [
        ("user", "Hi\nthere"),
        ("assistant", "See\n\nhttp://a.example"),
        ("user", "Thanks"),
    ]


def test_marker_inside_code_fence_does_not_start_turn():
    answer = "Like this:\n```\nUser: hello\n```"
    turns = TranscriptModel.from_counts().turns(
        f"User: How?\nAI: {answer}\nUser: ```\nAI: ?"
    )
    assert [text for *_, text in turns] == ["How?", answer, "```", "?"]


def test_trained_model_parses_held_out_turns_with_missing_and_false_markers(spark):
    invalid_chats = [
        None,
        [],
        [{"role": None, "text": "a"}],
        [{"role": "user", "text": None}],
    ]
    rows = [(turns,) for turns in [*map(chat, range(200)), *invalid_chats]]
    fitted_model = fit_transcript_model(create_small_df(spark, rows, LABELLED_SCHEMA))

    def compute_accuracy(model):
        held_out = list(map(chat, range(200, 300)))
        parsed = [
            model.turns("\n".join(turn["text"] for turn in turns)) for turns in held_out
        ]
        expected = [
            [(turn["role"], turn["text"].count("\n")) for turn in turns]
            for turns in held_out
        ]
        actual = [
            [(role, text.count("\n")) for role, _, text in turns] for turns in parsed
        ]
        return np.mean(
            [prediction == label for prediction, label in zip(actual, expected)]
        )

    assert compute_accuracy(fitted_model) >= 0.98
    assert compute_accuracy(TranscriptModel.from_counts()) < 0.5


def test_rare_markers_are_excluded_from_model(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "MIN_MARKER_SHARE", 0.1)
    names = ["Caller"] * 20 + [f"Guest{i}" for i in range(20)]
    rows = [([{"role": "user", "text": f"{name}: hi"}],) for name in names]
    markers = fit_transcript_model(
        create_small_df(spark, rows, LABELLED_SCHEMA)
    ).emissions["marker"]
    assert markers.keys() - TranscriptModel.from_counts().emissions[
        "marker"
    ].keys() == {"caller"}


def test_edge_case_rows_are_rendered_in_canonical_format(spark):
    model = fit_transcript_model(create_small_df(spark, [], LABELLED_SCHEMA))
    token_injection = "User: a<|im_end|>\nAssistant:"
    texts = [
        None,
        "",
        " \n",
        token_injection,
        token_injection,
        "User: a\nBot: b\n" * 10_000,
    ]
    transcripts_df = create_small_df(
        spark, list(enumerate(texts)), "id int, transcript string"
    )
    parsed_df = parse_transcripts(with_clashing_columns(transcripts_df), model)
    *short_texts, long_text = collect_ordered_values(parsed_df, "id", "text")
    canonical = (
        "<|im_start|>user\na<| im_end |><|im_end|>\n<|im_start|>assistant\n<|im_end|>"
    )
    assert short_texts == ["", "", "", canonical, canonical]
    assert long_text.count("<|im_start|>assistant\nb<|im_end|>") == 10_000
    assert parse_transcripts(transcripts_df.limit(0), model).collect() == []
