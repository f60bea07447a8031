"""Detect license statements using prioritized signature rules.

Signatures are the hand-written patterns in ``license_signatures.txt``. A single Aho-Corasick pass prefilters them by
keyword, so only signatures whose keyword occurs in the text are evaluated. Matches can overlap, as with "Lesser General
Public License" and "General Public License", so the weaker ones are then marked as suppressed.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, cached_property
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kitchenclock.llm.batches import map_texts, to_bytes

# Match confidence by signature kind, in ascending priority order. An exclusion matches a false positive that resembles
# a license statement; it suppresses overlapping matches and is not reported.
CONFIDENCE = {
    "name": 0.6,
    "edition": 0.8,
    "link": 0.9,
    "wording": 0.95,
    "tag": 1.0,
    "exclusion": 0.0,
}
PRIORITY = {kind: priority for priority, kind in enumerate(CONFIDENCE, start=1)}

PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<licence>": "licen[cs]e",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?",
    "<spdx>": "spdx license identifier ",
}

SCAN_TYPE = """struct<n_words: long, detections: array<struct<
    label: string, signature: string, first_word: long, last_word: long, confidence: double, suppressed: boolean>>>"""

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class LicenseSignature(NamedTuple):
    kind: str
    label: str
    keyword: str
    pattern: str

    def regex(self) -> str:
        """Return the regex with macros expanded. It expects text with a space before and after every word."""
        return f" (?:{re.sub('<[a-z]+>', lambda macro: PATTERN_MACROS[macro[0]], self.pattern)})(?= )"


class SignatureMatch(NamedTuple):
    first_word: int
    last_word: int
    signature: LicenseSignature


@cache
def standard_signatures() -> tuple[LicenseSignature, ...]:
    signatures, kind = [], ""
    for line in (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            signatures.append(LicenseSignature(kind, *line.split(" ; ")))
    return tuple(signatures)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] | None = None
) -> DataFrame:
    """Return doc_id, n_words, detections, labels and score for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. ``detections`` lists all matches
    in text order. A match is suppressed if it overlaps an unsuppressed match of higher priority or is contained in one
    of equal priority. ``labels`` and ``score`` are the sorted labels and maximum confidence of the unsuppressed matches.

    A null or empty text has no words, detections or labels, and a score of 0.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(signatures or standard_signatures())
    )
    arrow_type = to_arrow_type(DataType.fromDDL(SCAN_TYPE))
    scan = map_texts(
        lambda texts: pa.array(map(scanner.value.scan, to_bytes(texts)), arrow_type),
        "text",
        SCAN_TYPE,
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    scanned = docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
    score = F.zeroifnull(F.array_max(unsuppressed["confidence"]))
    return scanned.withColumns(
        {"labels": distinct_license_labels(unsuppressed), "score": score}
    )


def distinct_license_labels(detections: Column) -> Column:
    return F.array_sort(F.array_distinct(detections["label"]))


class LicenseScanner:
    """Scans one text at a time. The automaton and regexes are compiled lazily, once per worker."""

    def __init__(self, signatures: Sequence[LicenseSignature]):
        self._signatures = signatures

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(BYTE_NORMALIZATION_TABLE).split()
        matches = self._match(b" ".join([b"", *words, b""]).decode())
        suppressed = _find_suppressed_matches(matches, len(words))
        return len(words), [
            (
                signature.label,
                signature.pattern,
                first,
                last,
                CONFIDENCE[signature.kind],
                index in suppressed,
            )
            for index, (first, last, signature) in enumerate(matches)
            if signature.kind != "exclusion"
        ]

    def _match(self, text: str) -> list[SignatureMatch]:
        """Return all matches sorted by start position, breaking ties by signature order."""
        candidates = {
            index for _, indices in self._keywords.iter(text) for index in indices
        }
        spans = [
            (match.start(), index, match.end())
            for index in candidates
            for match in self._regexes[index].finditer(text)
        ]
        matches, word_index, prev_start = [], 0, 0
        for start, index, end in sorted(spans):
            word_index = word_index + text.count(" ", prev_start, start)
            prev_start = start
            matches.append(
                SignatureMatch(
                    word_index,
                    word_index + text.count(" ", start + 1, end),
                    self._signatures[index],
                )
            )
        return matches

    @cached_property
    def _regexes(self) -> list[re.Pattern]:
        return [re.compile(signature.regex()) for signature in self._signatures]

    @cached_property
    def _keywords(self) -> Automaton:
        indices_by_keyword = defaultdict(list)
        for index, signature in enumerate(self._signatures):
            indices_by_keyword[f" {signature.keyword}"].append(index)
        automaton = Automaton()
        for keyword, indices in indices_by_keyword.items():
            automaton.add_word(keyword, indices)
        automaton.make_automaton()
        return automaton


def _find_suppressed_matches(
    matches: Sequence[SignatureMatch], n_words: int
) -> set[int]:
    """Return the indices of suppressed matches. Matches are processed by descending priority, then left to right,
    then longest first, and each accepted match marks its words with its priority."""
    sort_keys = [
        (-PRIORITY[signature.kind], first, -last, i)
        for i, (first, last, signature) in enumerate(matches)
    ]
    word_priorities = bytearray(n_words)
    max_end_by_priority = {}
    suppressed = set()
    for *_, index in sorted(sort_keys):
        first, last, signature = matches[index]
        priority = PRIORITY[signature.kind]
        if (
            last <= max_end_by_priority.get(priority, -1)
            or max(word_priorities[first : last + 1]) > priority
        ):
            suppressed.add(index)
        else:
            max_end_by_priority[priority] = last
            word_priorities[first : last + 1] = [priority] * (last + 1 - first)
    return suppressed
