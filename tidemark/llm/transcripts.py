"""Parse plain-text chat transcripts into turns and render them in a canonical format.

A hidden Markov model (HMM) has two states per role: a line either *opens* a turn of that role or
*continues* one. Each line emits its speaker marker and a few layout features. The model is fitted
by counting over labelled transcripts and decoded with Viterbi, so unknown speaker names, missing
markers and lines that only resemble markers are resolved from context.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    format_string,
    lit,
    replace,
    transform,
    when,
)

from tidemark.llm.arrays import split_batches, make_text_udf
from tidemark.llm.corpus import clean_text, stage
from tidemark.workspace import scratch_scope

ROLES = ("user", "assistant", "system")

_SPEAKER_NAME_PATTERN = r"[^\W\d_]\w{0,19}(?: \d{1,3})?"
_MARKER_PATTERN = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:"
    rf"<\|(?P<token>{_SPEAKER_NAME_PATTERN})\|>"
    rf"|<(?P<angle>{_SPEAKER_NAME_PATTERN})>"
    rf"|\[(?P<bracket>{_SPEAKER_NAME_PATTERN})\]:?"
    rf"|\*\*(?P<bold>{_SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:)"
    rf"|#{{1,4}} (?P<heading>{_SPEAKER_NAME_PATTERN})(?::|$)"
    rf"|(?P<colon>{_SPEAKER_NAME_PATTERN}):"
    r")(?: |$)"
)
_CODE_FENCE = "```"
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

# The feature name used for transition counts, and the bucket for rare feature values.
_PREVIOUS = "previous"
_OTHER = ""
_PRIOR_OPENINGS = 0.125

# Emission probability mass spread uniformly for smoothing, so unseen values favour no state.
_NOISE = 0.001


class Line(NamedTuple):
    """A transcript line: its full text, its text without the speaker marker, and its features."""

    whole: str
    body: str
    is_code: bool
    features: dict[str, str]


def parse_lines(transcript: str) -> list[Line]:
    """Split a transcript into lines with features. Markers in fenced code blocks are plain text."""
    raw_lines = re.split("\r?\n", transcript)
    remaining_fences = sum(text.startswith(_CODE_FENCE) for text in raw_lines)
    lines = []
    speaker_order = {}
    in_code = False
    prev_kind = "blank"
    for text in raw_lines:
        marker = None if in_code else _MARKER_PATTERN.match(text)
        body = text[marker.end() :] if marker else text
        is_blank = not text.strip()
        style = marker.lastgroup if marker else "blank" if is_blank else "text"
        features = {"layout": f"{style} after {prev_kind}"}
        if marker:
            speaker = marker[marker.lastgroup].lower()
            features["speaker"] = speaker
            features["entrance"] = str(
                min(speaker_order.setdefault(speaker, len(speaker_order)), 3)
            )
        if body.strip():
            features["length"] = str(min(len(body).bit_length(), 10))
            features["ending"] = (
                last_char if (last_char := body.rstrip()[-1]) in ".?!:" else "none"
            )
        lines.append(Line(text, body, in_code, features))

        if body.startswith(_CODE_FENCE):
            remaining_fences -= marker is None
            in_code = not in_code and remaining_fences > 0
        prev_kind = "blank" if is_blank else "text" if body.strip() else "marker"
    return lines


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence given log-probabilities. Ties go to the lower state."""
    scores = start + emissions[0]
    backpointers = np.zeros(emissions.shape, np.intp)
    for step in range(1, len(emissions)):
        candidate_scores = scores[:, None] + transitions
        backpointers[step] = candidate_scores.argmax(axis=0)
        scores = candidate_scores.max(axis=0) + emissions[step]
    path = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1].tolist():
        path.append(prev_states[path[-1]])
    return path[::-1]


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities. State `2 * r` opens a turn of role `r`; `2 * r + 1` continues it."""

    roles: Sequence[str]
    start: np.ndarray
    moves: np.ndarray
    emissions: dict[str, dict[str, np.ndarray]]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Return the role and text of each turn in the transcript."""
        if not transcript.strip():
            return []
        lines = parse_lines(transcript.lstrip())
        emissions = np.zeros((len(lines), len(self.start)))
        for line, emission in zip(lines, emissions):
            for feature, value in line.features.items():
                if table := self.emissions.get(feature):
                    emission += table.get(value, table[_OTHER])
            if line.is_code:
                emission[0::2] = -np.inf
        turns = []
        for line, state in zip(lines, viterbi(self.start, self.moves, emissions)):
            if state % 2:
                turns[-1][1].append(line.whole)
            else:
                turns.append((self.roles[state // 2], [line.body]))
        return [(role, "\n".join(turn_lines).strip()) for role, turn_lines in turns]


@scratch_scope()
def fit_transcript_model(
    examples: DataFrame,
    roles: Sequence[str] = ROLES,
    *,
    min_count: int = 5,
    max_values: int = 10_000,
) -> TranscriptModel:
    """Fit the HMM on all `examples`, each with a `text` and `openings` of (0-based `line`, `role`).

    Feature values seen fewer than `min_count` times, or outside the `max_values` most frequent, are
    pooled into a bucket that is also used for unseen values. Lines before the first opening, or in
    a turn whose role is not in `roles`, are ignored. With no examples, the model parses a
    transcript as a single turn of the first role.
    """

    def count_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counter = Counter(
                obs for row in batch.to_pylist() for obs in _facts(roles=roles, **row)
            )
            if counter:
                columns = [*map(list, zip(*counter)), list(counter.values())]
                yield pa.record_batch(columns, ["feature", "value", "state", "n"])

    counts = stage(
        examples.select(clean_text().alias("text"), "openings")
        .mapInArrow(
            count_observations, "feature string, value string, state long, n long"
        )
        .groupBy("feature", "value", "state")
        .agg(F.sum("n").alias("n"))
    )
    frequent_values = (
        counts.groupBy("feature", "value")
        .agg(F.sum("n").alias("total"))
        .where(col("total") >= min_count)
        .orderBy(desc("total"), "feature", "value")
        .limit(max_values)
    )
    keep_value = col("total").isNotNull() | (col("feature") == _PREVIOUS)
    pooled_counts = (
        counts.join(broadcast(frequent_values), ["feature", "value"], "left")
        .groupBy("feature", when(keep_value, col("value")).otherwise(_OTHER), "state")
        .agg(F.sum("n"))
    )
    return _estimate_model(pooled_counts.collect(), roles)


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse the `text` column into (`role`, `text`) structs, adding or replacing `turns`.

    Speaker markers and whitespace around each turn are stripped. Null or blank text yields no
    turns. Rows are parsed independently and all other columns are preserved.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.parse, texts.to_pylist()), _TURNS_TYPE)

    parse_udf = make_text_udf(parse_batch, "array<struct<role: string, text: string>>")
    return transcripts.withColumn("turns", parse_udf(clean_text()))


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping delimiters in the text so that it cannot inject a turn."""

    def render_turn(turn: Column) -> Column:
        text = replace(coalesce(turn["text"], lit("")), lit("<|im_"), lit("< |im_"))
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def _facts(
    text: str, openings: list[dict] | None, roles: Sequence[str]
) -> Iterator[tuple]:
    """Yield (feature, value, state) for each transition and emission in a labelled transcript."""
    role_by_line = {
        opening["line"]: opening["role"] for opening in openings or () if opening
    }
    state, prev_state = None, "start"
    for line_no, line in enumerate(parse_lines(text)):
        if line_no in role_by_line:
            state = (
                2 * roles.index(role_by_line[line_no])
                if role_by_line[line_no] in roles
                else None
            )
        elif state is not None:
            state |= 1
        if state is not None:
            yield _PREVIOUS, prev_state, state
            yield from (
                (feature, value, state) for feature, value in line.features.items()
            )
        prev_state = str(state)


def _estimate_model(counts: list[tuple], roles: Sequence[str]) -> TranscriptModel:
    states = np.arange(2 * len(roles))
    tables: dict[str, dict[str, np.ndarray]] = {}
    for feature, value, state, n in counts:
        table = tables.setdefault(feature, {_OTHER: np.zeros(len(states))})
        table.setdefault(value, np.zeros(len(states)))[state] = n
    transition_counts = tables.pop(_PREVIOUS, {})

    def estimate_transitions(
        prev_state: str, continuation_state: int | None
    ) -> np.ndarray:
        prior = _PRIOR_OPENINGS * (states % 2 == 0) + (states == continuation_state)
        weights = prior + transition_counts.get(prev_state, 0)
        with np.errstate(divide="ignore"):
            return np.log(weights / weights.sum())

    def estimate_emissions(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        total = sum(table.values())
        noise = np.where(total > 0, _NOISE, 1.0)
        probs = {value: n / np.maximum(total, 1) for value, n in table.items()}
        return {
            value: np.log((1 - noise) * p + noise / len(table))
            for value, p in probs.items()
        }

    transitions = np.stack(
        [estimate_transitions(str(state), state | 1) for state in states]
    )
    emissions = {
        feature: estimate_emissions(table) for feature, table in tables.items()
    }
    return TranscriptModel(
        roles, estimate_transitions("start", None), transitions, emissions
    )
