"""Secret scan: a trigram index narrows each rule to the texts that can match it.

For every rule's regular expression a Boolean trigram query is derived: the trigrams that any match
must contain. Each step of a map task indexes its texts by the trigrams that the rules ask for,
intersects the postings, and runs the regular expression only on the texts that are left. A rule
whose matches need no trigram (a run of hex digits) scans every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from re import _constants as sre
from re import _parser as sre_parse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.text import read_documents, steps, utf8_bytes

#: A trigram query is a list of clauses that must all hold; a clause is a list of trigram sets, one
#: of which must be in the text as a whole.
Query = list[list[frozenset[bytes]]]


class Rule(NamedTuple):
    """A match counts if its group ``measured`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    measured: int = 0
    any_case: bool = False


#: The first three are the general shapes of credentials, the others are published token formats.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{20,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def compiled(rule: Rule) -> re.Pattern[str]:
    """A plain run of characters is asked for at its full length at once, which finds the same matches."""
    pattern = re.sub(r"^(\[[^]]+\])\+$", rf"\1{{{rule.least},}}", rule.pattern)
    return re.compile(pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))


def _spellings(node: tuple, most: int = 32) -> set[str] | None:
    """Every string that a part of a pattern matches, if there are few."""
    kind, value = node
    if kind is sre.LITERAL:
        return {chr(value).lower()}
    if kind is sre.IN and all(k is sre.LITERAL for k, _ in value) and len(value) <= most:
        return {chr(v).lower() for _, v in value}
    if kind is sre.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    if kind is sre.SUBPATTERN:
        return _joined(value[-1])
    if kind is sre.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    return None


def _joined(nodes: list[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _spellings(node)
        if more is None or len(found) * len(more) > 256:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of the pattern contains; [] if there are none."""
    clauses: Query = []

    def close(run: set[str]) -> None:
        if min(map(len, run)) >= 3:
            clauses.append([frozenset(x[i : i + 3].encode() for i in range(len(x) - 2)) for x in sorted(run)])

    run = {""}
    for node in sre_parse.parse(pattern):
        spelled = _spellings(node)
        if spelled is None or len(run) * len(spelled) > 256:
            close(run)
            run = {""}
        else:
            run = {a + b for a in run for b in spelled}
    close(run)
    return clauses


class TrigramIndex:
    """Postings of the wanted trigrams over a run of texts."""

    def __init__(self, wanted: set[bytes]) -> None:
        self.number = {t: i + 1 for i, t in enumerate(sorted(wanted))}
        self.table = np.zeros(1 << 24, np.uint8 if len(wanted) < 255 else np.uint16)
        for trigram, i in self.number.items():
            self.table[int.from_bytes(trigram, "big")] = i

    def postings(self, texts: pa.Array) -> dict[int, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        if len(data) < 3:
            return {}
        low = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        code = low[:-2].astype(np.uint32)
        for part in (low[1:-1], low[2:]):
            code <<= np.uint32(8)
            code |= part
        found = self.table[code]
        at = np.flatnonzero(found)
        rows, number = np.searchsorted(offsets, at, "right") - 1, found[at]
        return {i: np.unique(rows[number == i]) for i in np.unique(number).tolist()}

    def candidates(self, query: Query, postings: dict[int, np.ndarray], n_texts: int) -> np.ndarray:
        """Rows that satisfy the query; all rows for a query without clauses."""
        left = np.ones(n_texts, bool)
        for clause in query:
            some = np.zeros(n_texts, bool)
            for trigrams in clause:
                hits = np.zeros(n_texts, np.int32)
                for trigram in trigrams:
                    hits[postings.get(self.number[trigram], [])] += 1
                some |= hits == len(trigrams)
            left &= some
        return np.flatnonzero(left)


def find_secrets(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...] = RULES) -> Iterator[tuple[pa.RecordBatch, list[list[tuple[int, int, int]]]]]:
    """With each run of rows, the spans of each text as (start, number of the rule, end), sorted."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    patterns = [compiled(rule) for rule in rules]
    index = TrigramIndex({t for query in queries for clause in query for x in clause for t in x})
    for batch in steps(batches):
        texts = batch.column("text")
        postings = index.postings(texts)
        strings = texts.to_pylist()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in strings]
        for number, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
            for row in index.candidates(query, postings, len(strings)).tolist():
                for match in pattern.finditer(strings[row] or ""):
                    start, end = match.span(rule.measured)
                    if end - start >= rule.least:
                        spans[row].append((match.start(), number, match.end()))
        for found in spans:
            found.sort()
        yield batch, spans


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{RULES[number].kind}:{start}:{end}" for start, number, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, spans in find_secrets(batches):
        base = [[x for x in found if x[1] < len(BASE_KINDS)] for found in spans]
        columns = {"doc_id": batch.column("doc_id")}
        for number, kind in enumerate(BASE_KINDS):
            columns[f"n_{kind}"] = pa.array([sum(x[1] == number for x in found) for found in base], pa.int64())
        columns["base_sha256"] = pa.array([hashlib.sha256(_written(found).encode()).hexdigest() for found in base], pa.string())
        columns["spans"] = pa.array([_written(found) for found in spans], pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the general kinds, their digest, and all spans as text.

    Spans are ``kind:start:end`` in code points, end exclusive. A null or empty text has none.
    Repeated documents give repeated rows; other columns of the input are not read.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, schema)


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, spans in find_secrets(batches):
        if any(spans):
            columns = {name: batch.column(name).to_pylist() for name in ("text", "n_chars") if name in batch.schema.names}
            for row, found in enumerate(spans):
                if not found:
                    continue
                text, kept, at = columns["text"][row], [], 0
                for start, _, end in found:
                    if start >= at:
                        kept += [text[at:start], "[secret]"]
                    at = max(at, end)
                columns["text"][row] = "".join([*kept, text[at:]])
                if "n_chars" in columns:
                    columns["n_chars"][row] = len(columns["text"][row])
            for name, values in columns.items():
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, batch.schema.field(place), pa.array(values, batch.schema.field(place).type))
        yield batch


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, each secret in ``text`` replaced by ``[secret]``.

    Overlapping spans are replaced as one. ``n_chars``, if there is one, is set anew for texts that
    change; all else stays as it is.
    """
    return docs.mapInArrow(_mask, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_documents(spark, base_dir))
