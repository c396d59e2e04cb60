r"""Chat formatting: every assistant reply becomes a training example of its own.

An example is the conversation up to and including one reply; all turns before
it are context, and only the reply is trained on.  Each turn is formatted once
and then repeated for every example that it belongs to.  An example stays a run
of rows, one per turn, so no row grows with the conversation; what follows the
last reply forms an example without a trained part, and nothing is lost.

Turns are marked by control strings.  The same strings inside a text get a
backslash after their first character, and one more for each they already have
there, which parsing takes away again.

Defined results: a null text is empty and a null role is an empty role; rows
that share a turn number are ordered by role and text; rows without a
conversation id form one conversation; an empty table gives an empty result;
other columns take no part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Control strings: [INST] user text [/INST], reply</s>, and [ROLE name] text [/ROLE] for all other roles.
_TAIL = r"(?=/?(?:s>|INST\]|ROLE[\x20\]]))"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _TAIL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _TAIL)
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE (?P<role>[^\n]*)\n(?P<other>.*?) \[/ROLE\]|(?P<reply>.*?)</s>", re.DOTALL)
_ROWS = 2048


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> str:
    if role == "user":
        return f"[INST] {escape(text)} [/INST]"
    if role == "assistant":
        return f"{escape(text)}</s>"
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"[ROLE {name}\n{escape(text)} [/ROLE]"


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted transcript."""
    for m in _TURN.finditer(transcript):
        if m["user"] is not None:
            yield "user", unescape(m["user"])
        elif m["reply"] is not None:
            yield "assistant", unescape(m["reply"])
        else:
            name = re.sub(r"\\(.)", lambda x: "\n" if x[1] == "n" else x[1], unescape(m["role"]))
            yield name, unescape(m["other"])


def expand_examples(turns: DataFrame) -> DataFrame:
    """One row per example and turn: conv_id, ``example`` (from 0), ``position``, ``formatted`` text.

    ``trainable`` marks the example's reply; ``final`` marks the conversation's
    last example, which holds all its turns.  Rows are in order within a partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    group = Window.partitionBy("conv_id")
    order, reply = group.orderBy("turn", "role", "text"), (F.col("role") == "assistant").cast("long")
    so_far = F.sum(reply).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.select("conv_id", "role", "text", (F.row_number().over(order) - 1).cast("long").alias("position"), (so_far - reply).alias("before"))
    # turns after the last reply have as many replies before them as there are
    placed = placed.withColumn("last", F.max("before").over(group))

    def formatted(batches):
        for batch in batches:
            said = [format_turn(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            yield pa.record_batch([*(batch.column(c) for c in ("conv_id", "role", "position", "before", "last")), pa.array(said, pa.string())],
                                  names=["conv_id", "role", "position", "before", "last", "formatted"])

    once = placed.mapInArrow(formatted, f"conv_id {kind}, role string, position long, before long, last long, formatted string")
    return once.withColumn("example", F.explode(F.sequence("before", "last"))).select(
        "conv_id", "example", "position", "formatted", ((F.col("role") == "assistant") & (F.col("example") == F.col("before"))).alias("trainable"),
        (F.col("example") == F.col("last")).alias("final")).sortWithinPartitions("conv_id", "example", "position")


def write_out_examples(examples: DataFrame) -> DataFrame:
    """Examples with their full ``context`` and ``reply`` in one row each, for conversations short enough for that."""
    pieces = F.array_sort(F.collect_list(F.struct("position", "formatted", "trainable")))
    joined = lambda wanted: F.array_join(F.transform(F.filter("turns", lambda t: t["trainable"] == wanted), lambda t: t["formatted"]), "")
    texts = examples.groupBy("conv_id", "example").agg(pieces.alias("turns"))
    return texts.where(F.exists("turns", lambda t: t["trainable"])).select("conv_id", "example", joined(False).alias("context"), joined(True).alias("reply"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trained text, and characters of all examples."""
    kind = examples.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long"
    names = [x.split()[0] for x in schema.split(", ")]

    def digests(batches):
        done, current, state = [], None, None

        def close():
            n, turns, chars, loss, total, replies = state
            done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), total, replies))

        def rows():
            types = (ids, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            out = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
            done.clear()
            return out

        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for conv, text, trainable, final in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "trainable", "final")), strict=True):
                if state is None or conv != current:
                    if state:
                        close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                state[4] += len(text)
                if final or trainable:
                    for role, said in parse_turns(text):
                        if final:
                            state[0] += 1
                            state[1].update(f"{role}\n{said}\n".encode())
                        if trainable:
                            state[2] += len(said)
                            state[3].update(said.encode())
                            state[5] += 1
            if len(done) >= _ROWS:
                yield rows()
        if state:
            close()
            yield rows()

    return examples.mapInArrow(digests, schema)
