"""Chat formatting with a loss mask aligned to tokens.

A conversation is rendered as a whole and encoded once, with the characters each
token covers. The spans of the assistant's texts, sorted as they are, are then
met with the tokens' spans by binary search. Markers are tokens of their own, so
no token holds both a marker and a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, SPEAKER, SPOKEN, END = "<s>", "[INST]", "[/INST]", "</s>"
MARKERS = (TURN, SPEAKER, SPOKEN, END)

# A backslash goes after the first character of a marker, and after a backslash.
_ESCAPE = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])")
_UNESCAPE = re.compile(r"([\\<\[])\\")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)

FORMATTED_SCHEMA = ("conv_id long, formatted string, input_ids array<int>, token_starts array<int>, "
                    "token_ends array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    """The text with no marker in it; ``unescape`` gives it back."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation of (role, text) as one string, and where its texts lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{SPEAKER}{escape(role)}{SPOKEN}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by their characters' spans in order, lie in one of ``spans``."""
    if not spans:
        return np.zeros(len(starts), bool)
    first, last = np.array(spans).T
    span = np.searchsorted(first, starts, side="right") - 1
    return (span >= 0) & (starts < last[span]) & (ends <= last[span]) & (ends > starts)


def masked_text(formatted: str, starts, ends, mask) -> str:
    """The characters under the loss mask. Tokens that are parts of one character count it once."""
    parts, done = [], 0
    for start, end, on in zip(starts, ends, mask):
        if on and end > done:
            parts.append(formatted[max(start, done):end])
            done = end
    return unescape("".join(parts))


def _format(path: str, trained_role: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in MARKERS])
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                said = [(t["role"] or "", t["text"] or "") for t in turns.as_py()]
                text, spans = render(said)
                coded = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(coded.offsets, np.int32).reshape(-1, 2).T
                trained = [s for s, (role, _) in zip(spans, said) if role == trained_role]
                yield pa.record_batch([pa.array([conv_id], pa.int64()), pa.array([text]), *(
                    pa.array([x], t) for x, t in ((coded.ids, pa.list_(pa.int32())), (starts, pa.list_(pa.int32())),
                                                  (ends, pa.list_(pa.int32())),
                                                  (loss_mask(starts, ends, trained), pa.list_(pa.bool_()))))],
                    ["conv_id", "formatted", "input_ids", "token_starts", "token_ends", "loss_mask"])
    return encode


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """Render, encode and mask every conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``tokenizer`` is the path, on every machine, of a tokenizers file; the four
    markers get ids after its own. Returns one row per conversation: conv_id,
    formatted, input_ids, token_starts and token_ends (characters of formatted),
    and loss_mask, true for tokens of the ``trained_role``'s texts. Turns go by
    number, null last, equal numbers by role and text. A null role or text is
    empty. Rows without conv_id form one conversation. An empty table gives an
    empty result.
    """
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(_format(tokenizer, trained_role), FORMATTED_SCHEMA)


READ_BACK_SCHEMA = "conv_id long, formatted string, role array<string>, text array<string>, loss_text string"


def read_back(formatted: DataFrame) -> DataFrame:
    """From formatted conversations alone, what was said and what is trained on:
    conv_id, formatted, role and text (arrays, by turn) and loss_text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                said = parse(r["formatted"])
                rows.append((r["conv_id"], r["formatted"], [a for a, _ in said], [b for _, b in said],
                             masked_text(r["formatted"], r["token_starts"], r["token_ends"], r["loss_mask"])))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                  ["conv_id", "formatted", "role", "text", "loss_text"])
    return formatted.mapInArrow(read, READ_BACK_SCHEMA)
