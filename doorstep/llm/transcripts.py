"""Parse raw chat transcripts into canonical turns with a line-level hidden Markov model.

A line's hidden state is its speaker's role and whether it starts a turn. The observed features are
its speaker marker, if any, its length, its last character and whether a blank line precedes it.
Viterbi decoding combines these with the transition probabilities, so it handles missing markers,
names used as markers, and text that only looks like a marker.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.corpus import sanitize_text
from doorstep.llm.steps import store

# State 2r starts a turn of role r, and state 2r + 1 continues it.
ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)

# Markers that are recognised without any training.
DEFAULT_ROLE_MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
}
# Markers found on a smaller fraction of lines are treated as unknown, to bound the model size.
MIN_MARKER_SHARE = 1e-4

_MARKER = re.compile(
    r"""\s*+ (?: \[ [\d:./ -]{4,25} \] \s*+ )?                        # a time stamp
        (?: <\| (\w{1,20}) \|> | \[ (\w{1,20}) \] :?                  # <|user|> or [user]
          | (?:\#{1,6}\ )? \*{0,2} (\w{1,20} (?:\ \w{1,20})?) \*{0,2} : \*{0,2} (?=\s|$)
        ) \ ?""",
    re.VERBOSE,
)
_UNMARKED, _UNKNOWN = "", "?"
_LENGTH_BINS = 11
_FEATURE_VALUES = {
    "marker": (_UNMARKED, _UNKNOWN),
    "gap": ("False", "True"),
    "length": tuple(map(str, range(_LENGTH_BINS + 1))),
    "ending": ("", ".", "?", ":"),
}
_TURNS_TYPE = pa.list_(
    pa.struct([(name, pa.string()) for name in ("role", "speaker", "text")])
)


class _Line(NamedTuple):
    """A non-blank line with its ``number``, the text after any marker, and its features."""

    number: int
    speaker: str | None
    spoken: str
    features: dict[str, str]


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission log probabilities. The last transition row is for the start."""

    transitions: np.ndarray
    emissions: dict[str, dict[str, np.ndarray]]

    @classmethod
    def from_counts(
        cls, counts: Iterable[tuple[str, str, int, int]] = ()
    ) -> "TranscriptModel":
        """Build a model from a weak prior plus any (feature, value, state) counts."""
        transitions, emission_counts = _prior_counts()
        for feature, value, state, count in counts:
            if feature == "previous":
                transitions[int(value), state] += count
            else:
                emission_counts[feature].setdefault(value, np.full(STATES, 0.01))[
                    state
                ] += count
        emissions = {}
        for feature, table in emission_counts.items():
            totals = sum(table.values())
            emissions[feature] = {
                value: np.log(freqs / totals) for value, freqs in table.items()
            }
        with np.errstate(divide="ignore"):
            return cls(
                np.log(transitions / transitions.sum(axis=1, keepdims=True)), emissions
            )

    def turns(self, transcript: str) -> list[tuple[str, str | None, str]]:
        """Return the role, speaker label and text of each turn in a transcript."""
        raw_lines = transcript.replace("\r\n", "\n").split("\n")
        lines = list(_extract_line_features(raw_lines))
        log_likelihoods = np.zeros((len(lines), STATES))
        for feature, table in self.emissions.items():
            rows = [
                table.get(line.features[feature], table.get(_UNKNOWN)) for line in lines
            ]
            log_likelihoods += np.reshape(rows, log_likelihoods.shape)
        states = viterbi(
            self.transitions[STATES], self.transitions[:STATES], log_likelihoods
        )
        starts = [
            (line, ROLES[state // 2])
            for line, state in zip(lines, states)
            if not state % 2
        ]
        ends = [line.number for line, _ in starts[1:]] + [len(raw_lines)]
        return [
            (
                role,
                line.speaker,
                "\n".join([line.spoken, *raw_lines[line.number + 1 : end]]).strip(),
            )
            for (line, role), end in zip(starts, ends)
        ]


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit a model by counting transitions and emissions over all rows of ``labelled``.

    The ``segments`` column is an array of ``role`` and ``text`` structs: the raw turns, markers
    included, which form the transcript when joined by newlines. Rows that are null or have a role
    outside ``ROLES`` are skipped. An empty DataFrame yields the prior.
    """
    batch_counts = labelled.select("segments").mapInArrow(
        lambda batches: map(_count_events, batches),
        "feature string, value string, state int, n bigint",
    )
    counts = store(
        batch_counts.groupBy("feature", "value", "state").agg(F.sum("n").alias("n"))
    )
    markers = counts.where("feature = 'marker'")
    min_count = markers.agg(F.sum("n") * MIN_MARKER_SHARE).scalar()
    frequent = (
        markers.groupBy("value")
        .agg(F.sum("n").alias("lines"))
        .where(F.col("lines") >= min_count)
    )
    is_rare = (F.col("feature") == "marker") & F.col("lines").isNull()
    grouped = counts.join(F.broadcast(frequent), "value", "left").groupBy(
        "feature", F.when(is_rare, _UNKNOWN).otherwise(F.col("value")), "state"
    )
    return TranscriptModel.from_counts(grouped.sum("n").collect())


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each row's ``transcript`` into ``turns`` and render them as ``text``.

    Existing ``turns`` and ``text`` columns are replaced. Each turn has a ``role``, the ``speaker``
    from its marker, if any, and a trimmed ``text``. Null or blank transcripts have no turns, and
    long ones are never truncated. Ties go to the role that comes first in ``ROLES``. Rows are
    processed independently, so duplicates, nulls in other columns and empty inputs pass through.
    """

    @F.arrow_udf("array<struct<role: string, speaker: string, text: string>>")
    def decode(batch: pa.Array) -> pa.Array:
        return pa.array(
            [model.turns(transcript.as_py()) for transcript in batch], _TURNS_TYPE
        )

    parsed = transcripts.withColumn("turns", decode(sanitize_text("transcript")))
    return parsed.withColumn("text", render_turns(F.col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the text to prevent turn injection."""

    def render(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1 |>")
        return F.concat(
            F.lit("<|im_start|>"), turn["role"], F.lit("\n"), text, F.lit("<|im_end|>")
        )

    return F.array_join(F.transform(turns, render), "\n")


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely states, given log probabilities and one ``emissions`` row per step."""
    if not len(emissions):
        return []
    scores, backpointers = start + emissions[0], []
    for emission in emissions[1:]:
        candidate_scores = scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0) + emission
    path = [int(scores.argmax())]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _extract_line_features(lines: list[str]) -> Iterator[_Line]:
    """Yield non-blank lines with features, ignoring markers and gaps inside closed code fences."""
    fences = [line_no for line_no, line in enumerate(lines) if line.count("```") % 2]
    spans = zip(fences[::2], fences[1::2])
    fenced_lines = {
        line_no for start, end in spans for line_no in range(start + 1, end + 1)
    }
    for line_no, line in enumerate(lines):
        if not line.strip():
            continue
        marker = None if line_no in fenced_lines else _MARKER.match(line)
        speaker = marker[marker.lastindex] if marker else None
        content = line[marker.end() :] if marker else line
        last_char = content.rstrip()[-1:]
        features = {
            "marker": speaker.lower() if speaker else _UNMARKED,
            "gap": str(
                line_no not in fenced_lines
                and not (line_no and lines[line_no - 1].strip())
            ),
            "length": str(min(len(content).bit_length(), _LENGTH_BINS)),
            "ending": last_char if last_char in _FEATURE_VALUES["ending"] else "",
        }
        yield _Line(line_no, speaker, content, features)


def _count_events(labelled: pa.RecordBatch) -> pa.RecordBatch:
    event_counts: Counter[tuple[str, str, int]] = Counter()
    for row in labelled["segments"]:
        segments = row.as_py() or []
        if not all(segment and segment["role"] in ROLES for segment in segments):
            continue
        segment_lines = [(segment["text"] or "").split("\n") for segment in segments]
        line_to_turn = [turn for turn, lines in enumerate(segment_lines) for _ in lines]
        prev_state, prev_turn = STATES, None
        for line in _extract_line_features(
            [text for lines in segment_lines for text in lines]
        ):
            turn = line_to_turn[line.number]
            state = 2 * ROLES.index(segments[turn]["role"]) + (turn == prev_turn)
            features = {**line.features, "previous": str(prev_state)}
            event_counts.update(
                (feature, value, state) for feature, value in features.items()
            )
            prev_state, prev_turn = state, turn
    types = {
        "feature": pa.string(),
        "value": pa.string(),
        "state": pa.int32(),
        "n": pa.int64(),
    }
    rows = [(*event, count) for event, count in event_counts.items()]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


def _prior_counts() -> tuple[np.ndarray, dict[str, dict[str, np.ndarray]]]:
    """Return pseudocounts worth a few dozen transcripts: markers start turns, roles alternate."""
    next_role_counts = {
        "system": (0.1, 10, 1),
        "user": (0.1, 0.5, 10),
        "assistant": (0.1, 10, 0.5),
    }
    transitions = np.zeros((STATES + 1, STATES))
    transitions[STATES, ::2] = 2, 8, 0.5
    emissions = {
        name: {value: np.ones(STATES) for value in _FEATURE_VALUES[name]}
        for name in _FEATURE_VALUES
    }
    emissions["marker"][_UNMARKED] = np.tile([1.0, 50.0], len(ROLES))
    emissions["marker"][_UNKNOWN] = np.tile([5.0, 1.0], len(ROLES))
    for role_index, role in enumerate(ROLES):
        start_state = 2 * role_index
        continue_state = 2 * role_index + 1
        transitions[[start_state, continue_state], ::2] = next_role_counts[role]
        transitions[[start_state, continue_state], continue_state] = 10
        for marker in DEFAULT_ROLE_MARKERS[role]:
            emissions["marker"][marker] = np.where(
                np.arange(STATES) == start_state, 10, 0.01
            )
    return transitions, emissions
