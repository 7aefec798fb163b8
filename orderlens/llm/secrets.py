"""Secrets in texts: credentials are linked from their parts.

Three strict patterns always count: assigned secrets, cloud access keys and long hexadecimal strings. Much else
looks like part of a credential (user names, tokens without a label, short passwords, addresses of services)
and is harmless alone. These weak parts are reported only where the parts that complete them stand
in the same scope: the same paragraph, at most ``REACH`` characters away. An identifier needs a secret,
a secret needs an identifier, and an endpoint needs both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import slices, stored

#: Strict kinds in the order that settles ties, then the kinds that only linking reports.
STRICT = ("assign", "access", "hex")
LINKED = ("identifier", "secret", "endpoint")
#: What a part of each kind does in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "secret": "secret", "endpoint": "endpoint"}
#: Characters from the beginning of a part to that of a part that completes it, at most.
REACH = 300

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_PATTERNS = {
    "assign": re.compile(rf"(?:password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
    "identifier": re.compile(
        rf"(?<![A-Za-z0-9])(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?){_ASSIGNED}[A-Za-z0-9+/_.@-]{{3,}}",
        re.I | re.A,
    ),
    # A token without a label mixes capital letters, small ones and digits.
    "secret": re.compile(
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,200}={0,2}(?![A-Za-z0-9+/_=-])"
    ),
    "endpoint": re.compile(
        rf"(?:(?<![A-Za-z0-9+.-])[a-z][a-z0-9+.-]{{1,15}}://|(?<![A-Za-z0-9])(?:host(?:_?name)?|endpoint|server){_ASSIGNED})[A-Za-z0-9.-]{{3,}}(?::[0-9]+)?",
        re.I | re.A,
    ),
}
_PARAGRAPH_END = re.compile(r"\n[ \t\r]*\n")
#: Characters of an assigned secret that is strict, and of one that is weak.
_LEAST_ASSIGNED, _LEAST_WEAK = 12, 4

_SPAN = pa.struct([("start", pa.int64()), ("place", pa.int32()), ("kind", pa.string()), ("stop", pa.int64()), ("paragraph", pa.int64())])
_SPAN_TYPE = "struct<start: long, place: int, kind: string, stop: long, paragraph: long>"


class Span(NamedTuple):
    start: int
    place: int
    kind: str
    stop: int


def credential_parts(text: str) -> tuple[list[Span], list[Span]]:
    """The strict spans of a text, and weak ones that overlap neither those nor each other.

    Without an identifier nothing weak can be completed, so there are no weak spans then.
    """
    assigns = ":" in text or "=" in text
    span = lambda kind, match: Span(match.start(), (STRICT + LINKED).index(kind), kind, match.end())
    assigned = [(len(match[1]), match) for match in _PATTERNS["assign"].finditer(text)] if assigns else []
    strict = [span("assign", match) for length, match in assigned if length >= _LEAST_ASSIGNED]
    strict += [span(kind, match) for kind in ("access", "hex") for match in _PATTERNS[kind].finditer(text)]
    strict.sort()
    weak = [span("identifier", match) for match in _PATTERNS["identifier"].finditer(text)] if assigns else []
    if not weak and all(one.kind != "access" for one in strict):
        return strict, []
    weak += [span("secret", match) for length, match in assigned if _LEAST_WEAK <= length < _LEAST_ASSIGNED]
    weak += [span(kind, match) for kind in ("secret", "endpoint") for match in _PATTERNS[kind].finditer(text)]
    starts, reached = [one.start for one in strict], list(accumulate((one.stop for one in strict), max))
    apart, last = [], 0
    for one in sorted(weak):
        before = bisect_left(starts, one.stop)
        if one.start >= last and (before == 0 or reached[before - 1] <= one.start):
            apart.append(one)
            last = one.stop
    return strict, apart


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(spans: list[Span], ends: list[int]) -> list[dict]:
        return [{**one._asdict(), "paragraph": bisect_left(ends, one.start)} for one in spans]

    for batch in slices(batches):
        strict, weak = [], []
        for text in batch["text"].to_pylist():
            always, apart = credential_parts(text or "")
            ends = [match.start() for match in _PARAGRAPH_END.finditer(text)] if apart else []
            strict.append(rows(always, ends))
            weak.append(rows(apart, ends))
        columns = {"row_id": batch["row_id"], "id": batch["id"]}
        yield pa.record_batch({**columns, "strict": pa.array(strict, pa.list_(_SPAN)), "weak": pa.array(weak, pa.list_(_SPAN))})


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text; one row per input row.

    Returns ``(id_col, strict, linked)``, two arrays of ``(start, place, kind, stop, paragraph)`` by start and then by
    kind; positions are code points, the stop exclusive. Strict spans of different kinds may overlap; linked ones overlap
    nothing. Null and empty texts have no spans, and repeated rows their own results. Other columns are not read.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(_parts, f"row_id long, id {id_type}, strict array<{_SPAN_TYPE}>, weak array<{_SPAN_TYPE}>"), "credential-parts")

    # A window over positions joins every part with those in its reach, without writing out their pairs.
    parts = found.where(F.size("weak") > 0).select("row_id", F.explode(F.concat("strict", "weak")).alias("part"))
    parts = parts.select("row_id", "part", "part.paragraph", "part.start", F.create_map(*(F.lit(word) for pair in ROLES.items() for word in pair))[F.col("part.kind")].alias("role"))
    scope = Window.partitionBy("row_id", "paragraph").orderBy("start").rangeBetween(-REACH, REACH)
    near = {role: F.max(F.col("role") == role).over(scope).alias(f"near_{role}") for role in ("identifier", "secret")}
    linked = parts.select("row_id", "part", *near.values()).where(F.col("part.kind").isin(*LINKED) & F.col("near_identifier") & F.col("near_secret"))
    linked = linked.groupBy("row_id").agg(F.array_sort(F.collect_list("part")).alias("linked"))
    return found.join(linked, "row_id", "left").select(
        F.col("id").alias(id_col), "strict", F.coalesce("linked", F.array().cast(f"array<{_SPAN_TYPE}>")).alias("linked")
    )
