"""Test credential detection against a Python reference scanner. All keys, passwords and addresses here are fake."""

import hashlib
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load
from yearloom.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SCOPE_DELIMITER,
    SECRET,
    find_credentials,
    redact_credentials,
)
from yearloom.llm.queries import credential_spans

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp/Key+0" * 3 + "Test"
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

# Strong patterns, defined independently of the library: (regex, capture group of the span, minimum span length).
STRONG_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_scan(text: str, max_distance: int) -> list[tuple[str, int, int]]:
    """Find credential spans by brute force, comparing each weak match with every other match."""
    scope_boundaries = [match.start() for match in re.finditer(SCOPE_DELIMITER, text)]
    candidates = [
        (
            *match.span(group),
            rule_index,
            rule,
            sum(boundary <= match.start(group) for boundary in scope_boundaries),
        )
        for rule_index, rule in enumerate(CREDENTIAL_PATTERNS)
        for pattern, group, min_length in [
            STRONG_PATTERNS.get(rule.kind, (rule.pattern, rule.group, rule.shortest))
        ]
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    strong_spans = {
        (start, end) for start, end, _, rule, _ in candidates if not rule.weak
    }
    candidates = [
        candidate
        for candidate in candidates
        if not candidate[3].weak or candidate[:2] not in strong_spans
    ]
    reported = [
        (start, rule_index, rule.kind, end)
        for start, end, rule_index, rule, scope in candidates
        if not rule.weak
        or any(
            (other_rule.role == SECRET) != (rule.role == SECRET)
            and other_scope == scope
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, other_end, _, other_rule, other_scope in candidates
        )
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(reported)]


def reference_scan_whole_matches(
    text: str, max_distance: int
) -> list[tuple[str, int, int]]:
    """Like ``reference_scan``, but strong spans cover the whole regex match instead of the capture group."""
    spans = [
        span
        for span in reference_scan(text, max_distance)
        if span[0] not in STRONG_PATTERNS
    ]
    for kind, (pattern, group, min_length) in STRONG_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        spans += [
            (kind, *match.span())
            for match in matches
            if len(match[group]) >= min_length
        ]
    kinds = [rule.kind for rule in CREDENTIAL_PATTERNS]
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f'😀 Token = "{FAKE_HEX_TOKEN}"': [
            ("assign", FAKE_HEX_TOKEN),
            ("hex", FAKE_HEX_TOKEN),
        ],
        "secret=token '=abcdefg": [],
        f"{FAKE_ACCESS_KEY[:-1]} {FAKE_HEX_TOKEN[:23]} api_key: short": [],
        f"{FAKE_SECRET_KEY} stands alone": [],
        "user: ann, see https://example.invalid/help.": [],
        f"{FAKE_SECRET_KEY} beside another secret, pwd=hunter2": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        f"[test]\nid {FAKE_ACCESS_KEY}\n[live]\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY)
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        "host=a.invalid:1;user=ann;pwd=x!yz": [
            ("host", "a.invalid:1"),
            ("account", "ann"),
            ("passphrase", "x!yz"),
        ],
    }
    rows = find_credentials(create_documents_df(spark, cases)).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in rows
    } == cases


def test_spans_match_reference_on_random_edge_case_duplicate_and_long_texts(
    spark, chance
):
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        "token=",
        "PassWord: '",
        "user=ann",
        "pwd=",
        "ftp://b.invalid",
        "host: a.invalid",
    ]
    fragments += [
        "\n\n",
        "\n[part]\n",
        "é😀",
        " ",
        " ",
        " ",
        " some words between ",
        "-" * 29 + " ",
    ]
    texts = ["".join(chance.choice(fragments, 25)) for _ in range(300)]
    texts += [
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN[:24],
        "token:abcdef",
        "user=ann pwd=x!yz",
        f"ftp://b.invalid {FAKE_SECRET_KEY}",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(chance, 100_000)} {FAKE_ACCESS_KEY}",
        f"{FAKE_HEX_TOKEN} " * 5000,
        *[texts[0]] * 150,
    ]
    rows = [(i % 400 or None, text) for i, text in enumerate(texts)]
    documents = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string")
    )
    spans_df = find_credentials(documents, reach=30)
    assert spans_df.columns == documents.columns
    results = spans_df.collect()
    assert sorted((row[:2] for row in results), key=repr) == sorted(rows, key=repr)
    assert all(row.spans == reference_scan(row.text or "", 30) for row in results)
    assert {span.kind for row in results for span in row.spans} == {
        rule.kind for rule in CREDENTIAL_PATTERNS
    }


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    cases = {
        f'é token = "x{FAKE_HEX_TOKEN}x" and {FAKE_HEX_TOKEN}': 'é token = "#" and #',
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY} 😀": "# # 😀",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted = redact_credentials(
        add_conflicting_columns(create_documents_df(spark, cases)), mask="#"
    )
    assert sorted(redacted.select("doc_id", "text", "spans").collect()) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(cases.values())
    ]


def test_redacts_random_texts_and_long_text_with_many_spans(spark, chance):
    def reference_redact(text: str) -> str:
        segments, cursor = [], 0
        for _, start, end in reference_scan(text, 200):
            segments += [text[cursor:start], "#"] * (start >= cursor)
            cursor = max(cursor, end)
        return "".join(segments) + text[cursor:]

    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        "token=",
        "user=ann",
        "pwd=é😀é😀",
        "ftp://ü.invalid",
        "\ufeff",
        "é😀",
        " ",
        " ",
    ]
    texts = ["".join(chance.choice(fragments, 12)) for _ in range(300)]
    checksums = "".join(f"{i:032x}  größe😀{i}.txt\n" for i in range(60_000))
    redacted = redact_credentials(
        create_documents_df(spark, [*texts, checksums]), mask="#"
    )
    assert sorted(redacted.collect()) == list(
        enumerate(
            [*map(reference_redact, texts), re.sub("[0-9a-f]{32}", "#", checksums)]
        )
    )


def test_empty_input_returns_no_rows(spark):
    spans_df = find_credentials(create_documents_df(spark, []))
    assert spans_df.columns == ["doc_id", "text", "spans"] and spans_df.isEmpty()


def test_report_uses_no_python_udfs_and_matches_reference(spark, sample_dir, capsys):
    expected = []
    for document in load(sample_dir, "documents").itertuples():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_scan_whole_matches(document.text, 200)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        strong_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        expected.append(
            (
                document.doc_id,
                *counts,
                hashlib.sha256(strong_spans.encode()).hexdigest(),
                ",".join(spans),
            )
        )
    report = credential_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report, capsys))
    assert sorted(report.collect()) == sorted(expected)
    assert any(row[1] for row in expected)


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'😀 Token = "{FAKE_HEX_TOKEN}"': "assign:2:43,hex:11:43",
        f"my_api_key:{FAKE_ACCESS_KEY}": "assign:3:31,access:11:31",
        "password=short": "",
        None: "",
    }
    create_documents_df(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    report = (
        credential_spans(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
    )
    assert report.collect() == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
