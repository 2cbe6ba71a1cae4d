"""Find credentials in texts by their form and by their randomness.

Known forms (assignments to password-like names, access key ids, long
hexadecimal strings) are found by patterns.  Other long strings are scanned
with a sliding window: the Shannon entropy of the characters in it, measured
per character class and updated as one character enters and one leaves, marks
strings too random to be written by a person.  Known forms and harmless strings
are cut out of a longer string, and the rest of it is scanned.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import takewhile
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from reelcat.llm.common import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes from narrow to wide, and the bits per character above which a window of each is random.
CLASSES = ((frozenset("0123456789"), 3.2), (frozenset("0123456789abcdefABCDEF"), 3.4),
           (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 3.7),
           (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 3.8))
#: Harmless strings: UUIDs, and the secret key that cloud documentation gives as an example.
HARMLESS = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                      r"|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY)(?![0-9A-Za-z])")
PART = re.compile(r"[A-Za-z0-9]+")
_CASED = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_WEIGHT = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_windows(string: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Parts of ``string`` covered by windows whose entropy is high for their character class."""
    counts: dict[str, int] = {}
    outside = [sum(c not in members for c in string[:window - 1]) for members, _ in CLASSES]
    weight, spans = 0.0, []
    for c in string[:window - 1]:
        n = counts.get(c, 0)
        counts[c], weight = n + 1, weight + _WEIGHT[n + 1] - _WEIGHT[n]
    for end in range(window, len(string) + 1):
        c = string[end - 1]
        n = counts.get(c, 0)
        counts[c], weight = n + 1, weight + _WEIGHT[n + 1] - _WEIGHT[n]
        outside = [k + (c not in members) for k, (members, _) in zip(outside, CLASSES)]
        entropy = log2(window) - weight / window
        limit = next((least for k, (_, least) in zip(outside, CLASSES) if not k), None)
        if limit is not None and entropy >= limit:
            if spans and spans[-1][1] >= end - window:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - window, end))
        c = string[end - window]
        n = counts[c]
        counts[c], weight = n - 1, weight + _WEIGHT[n - 1] - _WEIGHT[n]
        outside = [k - (c not in members) for k, (members, _) in zip(outside, CLASSES)]
    return spans


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """(start, rank of kind, end, kind) of each credential of a known form, in order."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found)


def is_plain(part: str) -> bool:
    """Whether a part between signs is a number, or reads as words: few changes of case, and no word as long as a key."""
    if part.isdigit() or "EXAMPLE" in part:
        return True
    words = _CASED.findall(part)
    return part.isalpha() and len(part) >= 4 * len(words) and max(map(len, words)) < WINDOW or len(part) < 3


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for a, b in spans:
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def random_strings(text: str, known: list[tuple]) -> list[tuple[int, int, int, str]]:
    """Random strings outside the ``known`` credentials and the harmless strings."""
    found, taken, at = [], _joined([(a, b) for a, _, b, _ in known]), 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        cuts = list(takewhile(lambda span: span[0] < m.end(), map(taken.__getitem__, range(at, len(taken)))))
        cuts += [h.span() for h in HARMLESS.finditer(text, m.start(), m.end())]
        start = m.start()
        for a, b in [*sorted(cuts), (m.end(), m.end())]:
            rest = text[start:a]
            odd = [p.span() for p in PART.finditer(rest) if not is_plain(p[0])] if len(rest) >= WINDOW else []
            ends = [q for _, q in odd]
            for x, y in random_windows(rest) if odd else []:
                next_odd = bisect_right(ends, x)
                if next_odd < len(odd) and odd[next_odd][0] < y:
                    found.append((start + x, 3, start + y, "entropy"))
            start = max(start, b)
    return found


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = known_forms(text)
            kinds = [kind for *_, kind in base]
            rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                         hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + random_strings(text, base)))))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.record_batch([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                              names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    spans lists every find as kind:start:end in code points (end exclusive),
    comma-joined in text order; base_sha256 is the SHA-256 of that list without
    the kind ``entropy``.  Null and empty texts have no finds.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """The credentials in all documents; see :func:`find_secrets`."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
