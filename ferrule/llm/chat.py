"""Format conversations as training text that a deterministic parser reads back exactly.

The template is ``<s>answer</s>`` for assistant turns and ``[INST]role``, a line feed, the text and
``[/INST]`` for all others. A turn is rendered, reparsed and compared with its source; content
that does not come back, or that holds one of the template's control strings, gets a backslash
inside each such string until it does. The loss mask covers the assistants' texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORMATTED = "conv_id long, n_turns long, formatted string, loss_spans array<array<int>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
CONTROL = re.compile(r"</?s>|\[/?INST\]")
_PLAIN = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(?P<answer>.*?)</s>|\[INST\](?P<role>.*?)\n(?P<text>.*?)\[/INST\]", re.DOTALL)
# Line feeds may not stand in a role's line.
_ROLE_OUT, _ROLE_IN = {"\\": "\\\\", "\n": "\\n"}, {"\\\\": "\\", "\\n": "\n"}


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and where the text's escaped form stands."""
    turns, at = [], 0
    while at < len(formatted):
        m = _TURN.match(formatted, at)
        if not m:
            raise ValueError(f"no turn at character {at}")
        field = "text" if m["answer"] is None else "answer"
        if CONTROL.search(m[field]) or m["role"] and CONTROL.search(m["role"]):
            raise ValueError(f"bare control string in the turn at character {at}")
        role = "assistant" if m["role"] is None else re.sub(
            r"\\[\\n]", lambda x: _ROLE_IN[x[0]], unescape(m["role"]))
        turns.append((role, unescape(m[field]), *m.span(field)))
        at = m.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn, escaped only if the plain rendering does not read back as the same turn."""
    name = re.sub(r"[\\\n]", lambda x: _ROLE_OUT[x[0]], role)
    for head, body in ((name, text), (escape(name), escape(text))):
        formatted = f"<s>{body}</s>" if role == "assistant" else f"[INST]{head}\n{body}[/INST]"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
    raise ValueError("the turn cannot be rendered")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, formatted and loss_spans, the [start, end) code points of each
    assistant text in ``formatted``. Rows go by turn, null turns first, ties by role and text; repeated
    rows stay; a null role or text is empty; rows without conv_id form one conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(render_turn(t["role"], t["text"]) for t in c.as_py()) for c in batch["turns"]]
            spans = [[[a, b] for role, _, a, b in parse(text) if role == "assistant"] for text in texts]
            yield pa.record_batch([batch["conv_id"], batch["n_turns"], pa.array(texts, pa.string()),
                                   pa.array(spans, pa.list_(pa.list_(pa.int32())))],
                                  ["conv_id", "n_turns", "formatted", "loss_spans"])

    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(run, FORMATTED))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Hashes of what the parser and the loss mask read back from formatted conversations.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss mask.
    """
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse(row["formatted"])
                loss = "".join(unescape(row["formatted"][a:b]) for a, b in row["loss_spans"])
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": sha("".join(f"{t[0]}\n{t[1]}\n" for t in turns)),
                             "loss_chars": len(loss), "loss_sha256": sha(loss),
                             "formatted_chars": len(row["formatted"])})
            schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                ("formatted_chars", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return formatted.mapInArrow(run, DIGESTS)
