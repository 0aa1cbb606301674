"""Conversations as training text: a chat template marks the turns and what a model shall learn.

Control strings inside the texts are broken up reversibly, so that nothing a person wrote can pass
for a turn mark, and `read_turns` gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from metricforge.llm.session import ship_package
from metricforge.llm.template import compile_template

TURN, END = "<|turn|>", "<|end|>"
#: Strings with a meaning for common chat formats; texts must not contain them once formatted.
CONTROL_STRINGS = (
    TURN, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
    "<|startoftext|>", "<|endoftext|>",
)
#: The assistant's texts are what a model shall learn.
CHAT_TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role|escape }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% endgeneration %}"
    "{% else %}{{ turn.text|escape }}{% endif %}<|end|>\n{% endfor %}"
)
#: Characters after which the output of a long conversation goes on in another row.
CHUNK_CHARS = 1 << 20

_CONTROL_START = re.compile("(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")(.)", re.DOTALL)
_ESCAPED = re.compile(r"\\(\\|-)")


def escape(text: str) -> str:
    """`text` without any control string: each is broken up after its first character by `\\-`; backslashes are doubled."""
    return _CONTROL_START.sub(r"\1\\-", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The inverse of `escape`."""
    return _ESCAPED.sub(lambda m: "\\" if m[1] == "\\" else "", text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Each conversation rendered by `template`, which reads its `turns`, each with `role` and `text`.

    Returns rows (conv_id, chunk, text, learn): the text of a conversation in order of chunk, and the
    ranges of it, as code points from the start of the chunk, that stand in generation blocks. Turns
    are taken by number, then role and text; repeated rows are turns of their own. NULL roles and
    texts count as empty, a NULL id is a conversation, and roles may not contain a line break. Turns
    are streamed, so a conversation of any length needs little memory.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, escape)
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns_ = ({"role": (r[1] or "").replace("\n", " "), "text": r[2] or ""} for r in rows)
            parts, learn, size, chunk = [], [], 0, 0
            for piece, generated in chain(run({"turns": turns_}), [(None, False)]):
                if piece is None or size >= CHUNK_CHARS:
                    yield pa.RecordBatch.from_pylist(
                        [{"conv_id": conv_id, "chunk": chunk, "text": "".join(parts), "learn": learn}], schema
                    )
                    parts, learn, size, chunk = [], [], 0, chunk + 1
                if piece:
                    if generated:
                        learn.append({"start": size, "end": size + len(piece)})
                    parts.append(piece)
                    size += len(piece)

    ship_package(turns.sparkSession)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("text", pa.string()), ("learn", pa.list_(span))])
    ordered = turns.select(turns[conversation].cast("long").alias("conv_id"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        render, "conv_id long, chunk long, text string, learn array<struct<start: long, end: long>>"
    )


def read_turns(chunks: Iterator[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    rest = ""
    for chunk in chunks:
        *turns, rest = (rest + chunk).split(END + "\n")
        for turn in turns:
            role, _, text = turn.removeprefix(TURN).partition("\n")
            yield unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of `format_conversations` holds, read back from it: turns and learned text, as counts and digests.

    Reads the rows in the order in which `format_conversations` returns them, so it must follow it directly.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            turns, learned, n_turns, n_learned, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

            def texts(rows=rows) -> Iterator[str]:
                nonlocal n_learned, n_chars
                for _, _, text, learn in rows:
                    n_chars += len(text)
                    for span in learn:
                        part = unescape(text[span["start"] : span["end"]])
                        n_learned += len(part)
                        learned.update(part.encode())
                    yield text

            for role, text in read_turns(texts()):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (n_turns, turns.hexdigest(), n_learned, learned.hexdigest(), n_chars)], names[1:]
            ).add_column(0, names[0], pa.array([conv_id], pa.int64()))

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
