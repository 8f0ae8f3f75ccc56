"""Detect credentials in text using regex patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary averages several characters per token on natural language, but close to one
on random strings. This ratio identifies keys that match no known pattern. No shuffle is required.
"""

import base64
import re
from bisect import bisect_right
from functools import partial
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tagtide.llm.relations import select_texts
from tagtide.llm.tasks import Batches, map_partitions, split_text_batches


class SecretPattern(NamedTuple):
    """A regex whose last capture group is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class Span(NamedTuple):
    """The offsets of a match. ``secret_start`` may be after ``start``, e.g. for the value in an assignment."""

    kind: str
    start: int
    end: int
    secret_start: int


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM_KIND = "random"

# GPT-2 pre-tokenisation regex, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# High-entropy strings that are not credentials: hex MD5 and SHA digests, subresource and package integrity
# hashes, UUIDs, ULIDs and IPFS content ids.
_DIGEST_OR_ID = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
        | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}={0,2}
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"""(?i)(?:md5|sha-?\d+|checksum|digest|etag)["']? *[:=] *["']?\Z"""
)
# An uppercase, lowercase or camel-case word with an optional numeric suffix, or a plain number.
_IDENTIFIER_PART = re.compile(r"(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})*)\d{0,4}|\d+")
_SEPARATORS = re.compile(r"[+/_=-]")

# BPE merging is quadratic in word length, so long strings are tokenised in chunks.
_TOKEN_COUNT_CHUNK_SIZE = 1024
_LABEL_LOOKBEHIND_CHARS = 16


def find_secrets(
    documents: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = 1.9,
    min_length: int = 20,
) -> DataFrame:
    """Return each document's ``doc_id``, detected secret ``spans`` and ``redacted`` text.

    :class:`Span` offsets are in code points, with an exclusive end. Spans are ordered by start, then by kind:
    :data:`KNOWN_PATTERNS` first, which may overlap each other, then ``random``. A random span is a run of at least
    ``min_length`` base64 characters that is not covered by another span, is not a digest or an identifier, and
    averages at most ``max_chars_per_token``. ``vocabulary_path`` is a tiktoken rank file on the submitting machine.

    Null or empty text yields no spans and an empty ``redacted`` string. Each row is scanned in full and
    independently, so null ids, duplicate ids and duplicate rows are preserved. Other columns are ignored.
    """
    lines = map(bytes.split, Path(vocabulary_path).read_bytes().splitlines())
    ranks = documents.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    candidate_pattern = SecretPattern(
        RANDOM_KIND, rf"([A-Za-z0-9+/_-]{{{min_length},}}={{0,2}})", min_length
    )
    return map_partitions(
        select_texts(documents).withColumn(
            "text", make_valid_utf8(coalesce("text", lit("")))
        ),
        partial(_scan, ranks, candidate_pattern, max_chars_per_token),
        "doc_id long, spans array<struct<kind: string, start: int, end: int, secret_start: int>>, redacted string",
    )


def _scan(
    ranks: Broadcast,
    suspects: SecretPattern,
    max_chars_per_token: float,
    batches: Batches,
):
    encoding = tiktoken.Encoding(
        "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}
    )

    def is_random(text: str, span: Span) -> bool:
        candidate = text[span.start : span.end]
        if _is_false_positive(candidate) or _DIGEST_LABEL.search(
            text[max(0, span.start - _LABEL_LOOKBEHIND_CHARS) : span.start]
        ):
            return False
        chunks = (
            candidate[i : i + _TOKEN_COUNT_CHUNK_SIZE]
            for i in range(0, len(candidate), _TOKEN_COUNT_CHUNK_SIZE)
        )
        return len(candidate) <= max_chars_per_token * sum(
            len(encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        spans = [[] for _ in texts]
        for rule in KNOWN_PATTERNS:
            for row, matches in _find_pattern_matches(rule, batch["text"], texts):
                spans[row] += matches
        for row, matches in _find_pattern_matches(suspects, batch["text"], texts):
            spans[row] += [
                span
                for span in _filter_uncovered_spans(matches, spans[row])
                if is_random(texts[row], span)
            ]
        sorted_spans = [
            sorted(row_spans, key=lambda span: span.start) for row_spans in spans
        ]
        yield batch["doc_id"], sorted_spans, list(map(_redact, texts, sorted_spans))


def _find_pattern_matches(rule: SecretPattern, column: pa.Array, texts: list[str]):
    """Yield the index and spans of each matching row. Arrow's regex engine prefilters rows at a tenth of the cost."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(column, rule.pattern).to_numpy(zero_copy_only=False)
    ):
        spans = (
            Span(rule.kind, *match.span(), match.start(pattern.groups))
            for match in pattern.finditer(texts[row])
        )
        yield row, [
            span for span in spans if span.end - span.secret_start >= rule.min_length
        ]


def _filter_uncovered_spans(
    candidates: list[Span], known_spans: list[Span]
) -> list[Span]:
    known_spans = sorted(known_spans, key=lambda span: span.start)
    starts = [span.start for span in known_spans]
    max_ends = list(accumulate((span.end for span in known_spans), max, initial=0))
    return [
        span
        for span in candidates
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _is_false_positive(candidate: str) -> bool:
    """Return whether a string contains only digests, ids, words and numbers, like a path or code identifier."""
    return all(
        map(
            _IDENTIFIER_PART.fullmatch,
            _SEPARATORS.split(_DIGEST_OR_ID.sub("", candidate)),
        )
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.secret_start):
        if span.secret_start >= cursor:
            parts += [text[cursor : span.secret_start], "[SECRET]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
