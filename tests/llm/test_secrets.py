"""Test secret detection and redaction. All keys, passwords and digests here are synthetic test data."""

import base64
import hashlib
import random
import re

from tagtide.llm import queries, secrets
from tests.llm.corpus import SCHEMA, Document, create_documents_df, edge_case_documents
from tests.support import assert_same_rows, rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *[
        "password",
        "PassWD",
        "ſecret",
        "token",
        "API_KEY",
        "apikey",
        "AKIA",
        "EXAMPLE0",
        "0123abcdef45",
        "x.y",
        "é😀",
    ],
    *["=", ":", " = ", '"', "'", " ", "\n"],
]


def expected_pattern_matches(doc_id, text):
    spans = sorted(
        (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
        for pattern_idx, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == pattern_idx for span in spans) for pattern_idx in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def redact_texts(spark, texts):
    documents_df = create_documents_df(
        spark, [Document(*pair) for pair in enumerate(texts)]
    )
    result_df = secrets.find_secrets(
        documents_df, queries.vocabulary_file("byte_bpe_50k.tiktoken")
    )
    return [
        redacted for _, redacted in sorted(rows(result_df.select("doc_id", "redacted")))
    ]


def test_known_secret_formats_match_reference_regexes(spark, dataset, medium_rows):
    fuzzed_docs = [
        Document(500 + n, "".join(random.Random(n).choices(FRAGMENTS, k=300)))
        for n in range(300)
    ]
    sample_docs = [
        Document(1000 + doc_id, text)
        for doc_id, text in medium_rows("documents", "doc_id", "text")
    ]
    documents = [
        *edge_case_documents(),
        *fuzzed_docs,
        *sample_docs,
        Document(99, "é " * 200_000 + "token=" + "ab12" * 50_000),
    ]

    actual = rows(queries.secret_scan(spark, dataset(documents=(SCHEMA, documents))))

    assert_same_rows(
        [row[:5] for row in actual],
        [expected_pattern_matches(*row[:2]) for row in documents],
    )
    for *_, digest, spans, _ in actual:
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == digest
    assert not any(n_random for doc_id, *_, n_random in actual if (doc_id or 0) >= 1000)


def test_detects_random_strings_of_unknown_format(spark):
    keys = [
        base64.urlsafe_b64encode(random.Random(n).randbytes(24 + n % 20)).decode()
        for n in range(200)
    ]

    redacted = redact_texts(spark, [f"é😀 use {key} to log in" for key in keys])

    assert redacted.count("é😀 use [SECRET] to log in") >= 197


def test_digests_identifiers_and_words_are_not_redacted(spark):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        f"integrity=sha256-{base64.b64encode(digest.digest()).decode()}",
        f"sha1:{base64.b32encode(digest.digest()[:20]).decode()}",
        "/items/123E4567-E89B-12D3-A456-426614174000/edit",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "getElementsByTagNameOrClass2 MAX_RETRY_COUNT_FOR_UTF8 src/main/resources/log4j2",
        "Donaudampfschifffahrtsgesellschaft 3141592653589793238462",
    ]

    assert redact_texts(spark, non_secrets) == non_secrets


def test_overlapping_secrets_are_redacted_once(spark):
    assert redact_texts(spark, [f"token: 'x{'ab' * 14}y', next", None]) == [
        "token: '[SECRET]', next",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert redact_texts(spark, []) == []
