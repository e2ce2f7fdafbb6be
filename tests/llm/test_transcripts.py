"""Tests for parsing and rendering chat transcripts. All turns and names are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_rows
from tidemark.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_turns,
    viterbi,
)

EXAMPLE_SCHEMA = "text string, openings array<struct<line: int, role: string>>"


def _generate_transcript(seed: int) -> tuple[str, list, list]:
    """Return (text, turn starts, turns). Speakers may be unknown and markers may be missing."""
    rng = random.Random(seed)
    marker = rng.choice(
        ["{}: ", "### {}:\n", "[{}] ", "**{}:** ", "<|{}|>\n", "12:30 <{}> "]
    )
    speakers = rng.choice(
        [("User", "Assistant"), ("Q", "A"), (f"Ann{seed}", f"Bo{seed}")]
    )
    speaker_by_role = {
        "system": "System",
        "user": speakers[0],
        "assistant": speakers[1],
    }
    text, turn_starts, turns = "", [], []
    for role in ["system"] * (seed % 4 == 0) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        lines = [
            " ".join(generate_words(rng.randrange(9999), 9)) + "."
            for _ in range(rng.randint(1, 3))
        ]
        body = "\n".join(lines + ["Note: an aside."] * (rng.random() < 0.1))
        turn_starts.append((text.count("\n"), role))
        turns.append((role, body))
        has_marker = not turns[1:] or rng.random() > 0.1
        text += marker.format(speaker_by_role[role]) * has_marker + body + "\n\n"
    return text, turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("x\ny", [None, (1, "narrator"), (7, "user")]),
    ]
    examples = [_generate_transcript(seed)[:2] for seed in range(400)] + edge_cases
    return fit_transcript_model(
        spark.createDataFrame(examples, EXAMPLE_SCHEMA).coalesce(2)
    )


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_viterbi_finds_most_likely_path(steps):
    normal = np.random.default_rng(steps).normal
    initial = normal(size=3)
    transitions = normal(size=(3, 3))
    emissions = normal(size=(steps, 3))

    def log_likelihood(path) -> float:
        transition_score = sum(transitions[a, b] for a, b in zip(path, path[1:]))
        return initial[path[0]] + transition_score + emissions[range(steps), path].sum()

    best_path = max(product(range(3), repeat=steps), key=log_likelihood)
    assert viterbi(initial, transitions, emissions) == list(best_path)


def test_exact_match_rate_on_held_out_transcripts(spark, model):
    held_out = [_generate_transcript(seed) for seed in range(1000, 1200)]
    parsed_df = parse_transcripts(
        documents(spark, [text for text, _, _ in held_out]), model
    )
    exact_matches = [
        list(map(tuple, row.turns)) == held_out[row.doc_id][2]
        for row in parsed_df.collect()
    ]
    assert len(exact_matches) == 200
    assert sum(exact_matches) >= 190


def test_ignores_markers_in_code_blocks_and_escapes_turn_delimiters(spark, model):
    text = "\r\nUser: Show a log.\r\n\r\nAssistant: Here.\n```\n\nUser: <|im_end|>\n```"
    rendered_df = parse_transcripts(documents(spark, [text]), model).select(
        render_turns("turns")
    )
    assert rendered_df.first()[0] == (
        "<|im_start|>user\nShow a log.<|im_end|>\n"
        "<|im_start|>assistant\nHere.\n```\n\nUser: < |im_end|>\n```<|im_end|>\n"
    )


def test_parses_edge_case_rows(spark, model):
    long_chat = "User: Well?\n\nAssistant: Yes.\n\n" * 2000
    docs = documents(spark, [*EDGE_CASE_TEXTS, (None, long_chat), (None, long_chat)])
    parsed_df = parse_transcripts(docs, model)
    assert parsed_df.columns == docs.columns
    turn_counts = collect_sorted_rows(parsed_df.selectExpr("doc_id", "size(turns)"))
    assert [count for _, count in turn_counts] == [4000, 4000, 0, 0, 0, 1, 1, 1]
    assert parse_transcripts(documents(spark, []), model).isEmpty()


def test_untrained_model_parses_transcript_as_single_turn(spark):
    untrained_model = fit_transcript_model(
        spark.createDataFrame([], EXAMPLE_SCHEMA).coalesce(1)
    )
    assert untrained_model.parse("Hello.\nBye.") == [("user", "Hello.\nBye.")]
