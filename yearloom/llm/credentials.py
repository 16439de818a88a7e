"""Credential detection and redaction, including multi-part credentials that are only detectable by proximity.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are always reported.
Weak matches, such as a user name or an address, are common in harmless text, so they are reported only when a
complementary match occurs nearby in the same scope. Everything runs as Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from yearloom.llm.frames import unwrap_columns, sanitize_text, wrap_columns
from yearloom.sources.scratch import stage, staged

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A Java regular expression whose leftmost, non-overlapping matches identify one kind of credential part.

    The span is that of capture ``group``, which must end the match. Spans shorter than ``shortest`` are dropped.
    ``clue`` is a cheaper prefilter regex that occurs in every match. Texts without it are not searched for the pattern.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    shortest: int = 1
    weak: bool = False
    clue: str = ""


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SIGN, _LONG_RUN = r"[:=]", r"[A-Za-z0-9+/]{24}"
_ASSIGNED_SECRET = rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_ASSIGNED_PASSPHRASE = rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret|_key){_ASSIGNMENT_OPERATOR}([^\s"',;]+)"""

STRONG_PATTERNS = (
    CredentialPattern(
        "assign", SECRET, _ASSIGNED_SECRET, group=2, shortest=6, clue=_SIGN
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", clue="AKIA"),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", clue=_LONG_RUN),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i:user_?name|user|login|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}([\w.@+-]+)",
        1,
        weak=True,
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        _ASSIGNED_PASSPHRASE,
        group=1,
        shortest=4,
        weak=True,
        clue=_SIGN,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![\w+/.:-])[A-Za-z0-9+/]{40}(?![\w+/=-])",
        weak=True,
        clue=_LONG_RUN,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]*[^\s"'<>.,;)]""",
        weak=True,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w-]++\.[\w.-]*\w(?::\d+)?)",
        1,
        weak=True,
    ),
)
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# Matches a blank line, or the newline before a section header such as "[production]".
SCOPE_DELIMITER = r"\n[\x20\t\r]*(?=\n|\[[^\[\]\n]+\][\x20\t\r]*\n)"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_credentials(
    documents: DataFrame,
    *,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    scope_delimiter: str = SCOPE_DELIMITER,
    whole_matches: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end) in code points, sorted by start and then by ``patterns`` order.

    A weak secret is corroborated by an identifier or endpoint, and a weak identifier or endpoint by any secret. Both
    matches must be in the same scope and at most ``reach`` characters apart. A weak match with the same span as a
    strong one is dropped. With ``whole_matches``, strong spans start at the beginning of the full regex match, so an
    assigned secret includes its key name. This option does not change which matches are found.

    All rows are preserved, regardless of their other columns. Null and empty texts have no spans, identical texts
    have identical spans, and texts are never truncated. An existing ``spans`` column is replaced. Empty input
    returns no rows.
    """
    start = expr("IF(weak, start, match_start)" if whole_matches else "start").alias(
        "start"
    )
    sorted_spans = array_sort(collect_set(struct(start, "listed", "kind", "end")))
    spans = transform(
        sorted_spans, lambda span: struct(span["kind"], span["start"], span["end"])
    ).cast(_SPANS_SCHEMA)
    annotated = _with_spans(
        documents, spans, patterns, reach, scope_delimiter, text_column
    )
    return unwrap_columns(
        annotated.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA))),
        "spans",
    )


def redact_credentials(
    documents: DataFrame,
    *,
    mask: str = "[REDACTED]",
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    scope_delimiter: str = SCOPE_DELIMITER,
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans detected by ``find_credentials`` with ``mask``, merging overlapping spans.

    Texts without spans, including null and empty texts, are unchanged. Runtime is linear in text length regardless
    of the number of spans. All rows and columns are preserved, and empty input returns no rows.
    """
    spans = collect_set(struct("first_byte", "end_byte"))
    annotated = _with_spans(
        documents, spans, patterns, reach, scope_delimiter, text_column
    )
    # Bind the text to a lambda argument so it is cast to binary once rather than once per gap.
    gaps = transform(
        array(col("text").cast("binary")),
        lambda text_bytes: _split_around_spans(text_bytes, col("spans")),
    )[0]
    redacted_text = when(col("spans").isNotNull(), array_join(gaps, mask)).otherwise(
        col("row")[text_column]
    )
    return unwrap_columns(
        annotated.withColumn("row", col("row").withField(text_column, redacted_text))
    )


def _split_around_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans, with null where two spans overlap.

    Starts and ends are sorted independently. A gap begins at the n-th end unless the next start precedes it.
    """
    gap_starts = concat(array(lit(0)), sort_array(spans["end_byte"]))
    gap_ends = concat(sort_array(spans["first_byte"]), array(length(text_bytes)))

    def extract_gap(start: Column, end: Column) -> Column:
        return when(
            start <= end, substring(text_bytes, start + 1, end - start).cast("string")
        )

    return zip_with(gap_starts, gap_ends, extract_gap)


def _with_spans(
    documents: DataFrame,
    spans: Column,
    patterns: Sequence[CredentialPattern],
    reach: int,
    scope_delimiter: str,
    text_column: str,
) -> DataFrame:
    """Aggregate the strong and corroborated matches per distinct text, then join them back to the rows by digest."""
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    texts = wrap_columns(documents, text=sanitize_text(text_column)).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    with staged(
        documents.sparkSession, _locate_matches(texts, patterns, scope_delimiter)
    ) as matches:
        confirmed = matches.filter("NOT weak").unionByName(
            _filter_corroborated_matches(matches, reach)
        )
        spans_by_digest = stage(confirmed.groupBy("digest").agg(spans.alias("spans")))
    return texts.join(spans_by_digest, "digest", "left")


def _locate_matches(
    texts: DataFrame, patterns: Sequence[CredentialPattern], scope_delimiter: str
) -> DataFrame:
    """Return one row per match, with its span and scope, for each distinct text that may contain a credential.

    Spark does not expose match offsets, so they are computed as a cumulative sum of gap and match lengths.
    """
    matches = [
        _match_offsets(pattern, i)
        for i, pattern in enumerate(
            [*patterns, CredentialPattern("break", None, scope_delimiter)]
        )
    ]
    pattern_window = Window.partitionBy("digest", "listed").orderBy("number")
    text_window = Window.partitionBy("digest").orderBy("start")
    offset_columns = ["match_start", "start", "end", "first_byte", "end_byte"]
    return (
        texts.filter(
            _matches_any(
                [
                    pattern
                    for pattern in patterns
                    if pattern.role == SECRET or not pattern.weak
                ]
            )
        )
        .select("digest", inline(concat(*matches)))
        .distinct()
        .repartition("digest")
        .withColumns(
            {
                "end": F.sum("advance").over(pattern_window),
                "end_byte": F.sum("advance_bytes").over(pattern_window),
            }
        )
        .withColumns(
            {
                "start": col("end") - col("length"),
                "first_byte": col("end_byte") - col("bytes"),
            }
        )
        .filter("length >= shortest")
        .withColumn("scope", count_if(col("role").isNull()).over(text_window))
        .withColumn(
            "only_weak",
            bool_and("weak").over(Window.partitionBy("digest", "start", "end")),
        )
        .filter("role IS NOT NULL AND weak = only_weak")
        .withColumn("secret", col("role") == SECRET)
        .withColumn("match_start", col("end") - col("match_length"))
        .select("digest", "scope", "kind", "listed", "secret", "weak", *offset_columns)
    )


def _matches_any(patterns: Sequence[CredentialPattern]) -> Column:
    text = col("text")
    regex_by_prefilter = {
        p.clue: "|".join(other.pattern for other in patterns if other.clue == p.clue)
        for p in patterns
    }
    return reduce(
        or_,
        (
            text.rlike(prefilter) & text.rlike(regex)
            for prefilter, regex in regex_by_prefilter.items()
        ),
        lit(False),
    )


def _match_offsets(pattern: CredentialPattern, pattern_index: int) -> Column:
    """For each match in ``text``, return its span length and its end offset relative to the previous match's end."""
    matches = arrays_zip(
        split("text", pattern.pattern).alias("gap"),
        regexp_extract_all("text", lit(pattern.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(pattern.pattern), pattern.group).alias("span"),
    )
    metadata = {
        "kind": pattern.kind,
        "listed": pattern_index,
        "role": pattern.role,
        "weak": pattern.weak,
        "shortest": pattern.shortest,
    }
    return transform(
        F.filter(matches, lambda item: item["match"].isNotNull()),
        lambda item, match_index: struct(
            *(lit(value).alias(name) for name, value in metadata.items()),
            match_index.alias("number"),
            (length(item["gap"]) + length(item["match"])).alias("advance"),
            (octet_length(item["gap"]) + octet_length(item["match"])).alias(
                "advance_bytes"
            ),
            length(item["match"]).alias("match_length"),
            length(item["span"]).alias("length"),
            octet_length(item["span"]).alias("bytes"),
        ),
    )


def _filter_corroborated_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches within ``reach`` of a complementary match, using a range join on ``reach``-sized bins.

    A span padded by ``reach`` is longer than a bin, so it covers an edge of every bin it overlaps. It therefore
    overlaps a match in that bin if and only if it overlaps their bounding interval, so the join needs one row per bin.
    """

    def explode_bins(df: DataFrame, padding: int) -> DataFrame:
        first_bin = floor((col("start") - padding) / reach)
        last_bin = floor((col("end") + padding) / reach)
        return df.withColumn("stretch", explode(sequence(first_bin, last_bin)))

    join_keys = ["digest", "scope", "stretch", "secret"]
    bin_bounds = (
        explode_bins(matches.withColumn("secret", ~col("secret")), 0)
        .groupBy(join_keys)
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    in_range = f"hull_start <= end + {reach} AND hull_end >= start - {reach}"
    return (
        explode_bins(matches.filter("weak"), reach)
        .join(bin_bounds, join_keys)
        .filter(in_range)
        .select(matches.columns)
    )
