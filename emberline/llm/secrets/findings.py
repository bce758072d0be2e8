"""Candidate detection and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARS = 40
# Documented key prefixes of some well-known issuers.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Nearby keywords that indicate a secret, and those that indicate a harmless digest or identifier.
SECRET_KEYWORD_PATTERN = re.compile(
    "pass|pwd|secret|token|key|auth|bearer|credential|senha"
)
BENIGN_KEYWORD_PATTERN = re.compile(
    r"\b(sha|md|hash|commit|checksum|digest|etag|uuid|id|version|integrity|example|public)\b"
)
# Path patterns for tests and documentation, generated files, and configuration, in that order.
PATH_PATTERNS = (
    re.compile("test|example|sample|mock|fixture|docs"),
    re.compile(r"lock|\.sum|\.min\."),
    re.compile("env|conf|secret|deploy"),
)
# Common words in identifiers and placeholders, always included in the dictionary.
CODE_WORDS = (
    "access",
    "account",
    "api",
    "change",
    "client",
    "config",
    "default",
    "dummy",
    "environ",
    "example",
    "factory",
    "get",
    "handler",
    "here",
    "insert",
    "key",
    "manager",
    "name",
    "none",
    "password",
    "placeholder",
    "redacted",
    "replace",
    "request",
    "required",
    "secret",
    "service",
    "settings",
    "string",
    "token",
    "user",
    "value",
    "your",
)

_ASSIGNED_VALUE_PATTERN = r"""[=:][ \t]{0,8}(?:"([^\s"]{6,}+)"|'([^\s']{6,}+)'|(?!//)([^\s"',;:=@&()]{6,}+={0,2}))"""
_CANDIDATE_PATTERN = re.compile(
    _ASSIGNED_VALUE_PATTERN
    + r"|(?<![A-Za-z0-9_+/-])([A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![\w\"']))?)"
)
_NON_PROSE_PATTERN = re.compile("[0-9]|[a-z][A-Z]|[A-Z]{20}")
# A text that does not match this pattern cannot contain a candidate.
PREFILTER_PATTERN = "[=:]|" + _NON_PROSE_PATTERN.pattern

_ASSIGNMENT_PATTERN = re.compile(r"""[=:]\s*["']?$""")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CHAR_CLASSES = "aA0_"


class Finding(NamedTuple):
    """A candidate secret with its surrounding context on the same line and its file path."""

    candidate: str
    before: str
    after: str
    path: str

    @property
    def kind(self) -> str:
        """The candidate type: ``issued_key``, ``assigned_value`` or ``bare_token``."""
        if self.candidate.startswith(ISSUER_PREFIXES):
            return "issued_key"
        return (
            "assigned_value"
            if _ASSIGNMENT_PATTERN.search(self.before)
            else "bare_token"
        )


class Lexicon:
    """An Aho-Corasick matcher that finds dictionary words anywhere in a string."""

    def __init__(self, words: Iterable[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            self._automaton.add_word(word)
        self._automaton.make_automaton()

    def coverage(self, text: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        covered = bytearray(len(text := text.lower()))
        for end_idx, length in self._automaton.iter(text):
            covered[end_idx + 1 - length : end_idx + 1] = b"\1" * length
        return covered.count(1) / len(text)


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield ``(start, finding)`` for every assigned value and every long token that does not look like a word."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        if match[4] and not _NON_PROSE_PATTERN.search(match[4]):
            continue
        start, end = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        yield start, Finding(
            text[start:end],
            before,
            text[end : end + CONTEXT_CHARS].partition("\n")[0],
            path,
        )


def extract_features(finding: Finding, lexicon: Lexicon) -> list[float]:
    """Build a feature vector from length, entropy, character transitions, dictionary coverage, path and context."""
    candidate = finding.candidate
    length = len(finding.candidate)
    char_classes = [
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "_"
        for c in candidate
    ]
    transitions = Counter(pairwise(char_classes))
    code_point_deltas = Counter(
        second - first for first, second in pairwise(map(ord, candidate))
    )
    words_before = _WORD_PATTERN.findall(finding.before.lower())
    words_after = _WORD_PATTERN.findall(finding.after.lower())
    contexts = [
        " ".join(words)
        for words in (words_before[-1:], words_before[-3:], words_after[:2])
    ]
    features = (
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(candidate).values()
        ),
        *(transitions[pair] / length for pair in product(_CHAR_CLASSES, repeat=2)),
        sum(count for (first, second), count in transitions.items() if first != second)
        / length,
        code_point_deltas[0] / length,
        code_point_deltas[1] / length,
        lexicon.coverage(candidate),
        candidate.startswith(ISSUER_PREFIXES),
        *(
            pattern.search(finding.path.lower()) is not None
            for pattern in PATH_PATTERNS
        ),
        *(
            pattern.search(context) is not None
            for context in contexts
            for pattern in (SECRET_KEYWORD_PATTERN, BENIGN_KEYWORD_PATTERN)
        ),
        _ASSIGNMENT_PATTERN.search(finding.before) is not None,
        finding.after.startswith("@"),
    )
    return [float(feature) for feature in features]
