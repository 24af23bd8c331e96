"""Detect and redact credentials, including multi-part ones, using only built-in Spark functions.

A credential has up to three components: an *identifier*, a *secret* and an *endpoint*. Strong
matches are always reported. A weak match, such as a user name or a random-looking token, is
reported only if a complementary component is nearby in the same *scope*: a secret requires an
identifier or an endpoint, and vice versa. Scopes are delimited by blank lines, config file section
headers and document separators.

Pattern matching runs map-side. Only match offsets are shuffled, not the text.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwatch.functions.rows import with_column_evaluated_once
from syncwatch.llm.frames import unique_column_name
from syncwatch.scratch import checkpoint_dataframe


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of span. Matches are leftmost and non-overlapping.

    Attributes:
        role: `identifier`, `secret` or `endpoint`.
        pattern: A Java regular expression. Must not match the empty string.
        must_hold: A validation regex. Matches that do not contain it are dropped.
        is_weak: Whether a match is reported only when a complementary component is nearby.
        hints: Lowercase substrings used as a prefilter. Every match must contain at least one,
            because the regex is skipped for texts that contain none.
    """

    kind: str
    role: str
    pattern: str
    must_hold: str = ""
    is_weak: bool = False
    hints: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"

# Matches user:password in a URL. The endpoint span then covers only the scheme, to avoid overlap.
_URL_CREDENTIALS_PATTERN = r"""[^\s/?#:"'<>]*+:[^\s/?#"'<>]+(?=@)"""

STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        must_hold=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}",
        hints=("passw", "secret", "token", "key"),
    ),
    Detector("access", "identifier", r"AKIA[A-Z0-9]{14,}", hints=("akia",)),
    Detector("hex", "secret", r"[0-9a-f]{16,}"),
)

WEAK_DETECTORS = (
    Detector(
        "account",
        "identifier",
        rf"(?i:user(?:_?name|_?id)?|login|client_?id|access_?key_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        is_weak=True,
        hints=("user", "login", "client", "access"),
    ),
    Detector(
        "password",
        "secret",
        rf"""(?i:password|passwd|pwd|secret(?:_?access)?(?:_?key)?){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        is_weak=True,
        hints=("passw", "pwd", "secret"),
    ),
    Detector(
        "random",
        "secret",
        r"[A-Za-z0-9+/_-]{20,}={0,2}",
        must_hold=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        is_weak=True,
        hints=tuple("0123456789"),
    ),
    Detector(
        "login",
        "secret",
        rf"(?<=://){_URL_CREDENTIALS_PATTERN}",
        is_weak=True,
        hints=("://",),
    ),
    Detector(
        "endpoint",
        "endpoint",
        rf"(?<![A-Za-z0-9+])[A-Za-z0-9+]++://(?={_URL_CREDENTIALS_PATTERN})"
        r"""|(?i:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
        rf"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}\w[\w.:/-]{{2,}}",
        is_weak=True,
        hints=("://", "host", "server", "endpoint"),
    ),
)

DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_END_DETECTOR = Detector(
    "scope", "", r"\n[\x20\t]*+(?:---+|\[[\w .-]+\])?[\x20\t\r]*+(?=\n)"
)

SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint, is_weak: boolean>"

_CHUNK_CHARS = 1024


def _text_key() -> Column:
    """Build the join key between rows and spans. Including the id avoids skew on duplicate texts."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _match_offsets(detector_index: int, detector: Detector) -> Column:
    """Return each match's `length` and `advance`, its end offset relative to the previous match's.

    Spark has no function that returns all match positions, so they are derived from the gaps
    between matches.
    """
    pattern = F.lit(detector.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)

    def to_offset_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            match.rlike(detector.must_hold).alias("holds"),
        )

    offsets = F.zip_with(matches, F.split("text", pattern), to_offset_struct)
    hint_checks = [F.contains("lowered", F.lit(hint)) for hint in detector.hints] or [
        F.lit(True)
    ]
    has_match = reduce(operator.or_, hint_checks) & F.regexp_like("text", pattern)
    return F.when(has_match, offsets).otherwise(F.array())


def _find_candidate_spans(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate span, with its text `key`, `detector`, `scope`, `start` and `end`."""
    matches = F.concat(
        *(_match_offsets(index, detector) for index, detector in enumerate(detectors))
    )
    texts = with_column_evaluated_once(
        docs.select("doc_id", "text"), "lowered", F.lower("text")
    )
    matched = with_column_evaluated_once(texts, "found", matches)
    with_scopes = F.concat("found", _match_offsets(-1, _SCOPE_END_DETECTOR)).alias(
        "found"
    )
    keyed = matched.filter(F.size("found") > 0).select(
        _text_key().alias("key"), with_scopes
    )
    exploded = keyed.select("key", F.posexplode("found")).select("key", "pos", "col.*")

    # Deduplicate repeated rows before the shuffle.
    exploded = exploded.filter("length IS NOT NULL").distinct().repartition("key")
    end = F.sum("advance").over(Window.partitionBy("key", "detector").orderBy("pos"))
    scope = F.count_if(F.col("detector") < 0).over(
        Window.partitionBy("key").orderBy("end")
    )
    candidates = (
        exploded.withColumn("end", end)
        .withColumn("scope", scope)
        .filter("holds AND detector >= 0")
    )
    return candidates.select(
        "key", "detector", "scope", F.expr("end - length AS start"), "end"
    )


def _filter_reported_spans(
    candidates: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Keep all strong spans, and weak spans with a complementary span within `reach`.

    The range join is implemented as an equi-join on bins of `reach` code points. A partner span
    ends shortly before the weak span starts or starts shortly after it ends, so four bins cover
    all possible partners.
    """

    def lookup_by_detector(values: list) -> Column:
        return F.get(F.lit(values), "detector")

    def explode_bins(df: DataFrame, *offsets: Column) -> DataFrame:
        bins = F.array_distinct(
            F.array(*(F.floor(offset / reach) for offset in offsets))
        )
        return df.withColumn("bin", F.explode(bins))

    candidates = candidates.withColumns(
        {
            "kind": lookup_by_detector([detector.kind for detector in detectors]),
            "is_weak": lookup_by_detector([detector.is_weak for detector in detectors]),
            "is_secret": lookup_by_detector(
                [detector.role == "secret" for detector in detectors]
            ),
        }
    )
    start, end = F.col("start"), F.col("end")
    weak = explode_bins(
        candidates.filter("is_weak"), start - reach, start, end, end + reach
    ).alias("weak")
    partners = explode_bins(candidates, start, end).alias("partner")
    join_condition = F.expr(
        f"""weak.key = partner.key AND weak.scope = partner.scope AND weak.bin = partner.bin
        AND weak.is_secret != partner.is_secret
        AND greatest(partner.start - weak.end, weak.start - partner.end) BETWEEN 0 AND {reach:d}"""
    )
    confirmed = weak.join(partners, join_condition, "left_semi").drop("bin").distinct()
    return candidates.filter("NOT is_weak").unionByName(confirmed)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    *,
    reach: int = 256,
    name: str = "spans",
) -> DataFrame:
    """Add an array column of the spans reported in each text, sorted by start, then detector order.

    A span has `kind`, `start` and `end` (code points, end exclusive) and `is_weak`. Spans of
    different kinds may overlap, but overlapping spans do not confirm each other.

    Null and empty texts have no spans. Each row gets the spans of its own text, even if its id is
    duplicated or null.

    Args:
        reach: Maximum distance, in code points, between two components of one credential.
    """
    if reach < 1 or not detectors:
        raise ValueError("a scan needs detectors and a positive reach")
    reported = _filter_reported_spans(
        checkpoint_dataframe(_find_candidate_spans(docs, detectors)), detectors, reach
    )
    span = F.struct(
        "start", "detector", F.struct("kind", "start", "end", "is_weak").alias("span")
    )
    key_col = unique_column_name(docs, f"{name}_key")
    spans = reported.groupBy(F.col("key").alias(key_col))
    spans = spans.agg(F.sort_array(F.collect_list(span))["span"].alias(name))
    joined = (
        docs.drop(name)
        .withColumn(key_col, _text_key())
        .join(checkpoint_dataframe(spans), key_col, "left")
    )
    return joined.withColumn(
        name, F.coalesce(name, F.array().cast(f"array<{SPAN_SCHEMA}>"))
    ).drop(key_col)


def _stretch(chunks: Column, start: Column, end: Column) -> Column:
    """Extract the substring between two code point offsets from the chunks that cover it.

    `substr` scans from the first character, so on the full text it would cost O(text length) per span.
    """
    first_chunk, last_chunk = (
        F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    covering_text = F.array_join(
        F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
    )
    return F.substr(covering_text, start % _CHUNK_CHARS + 1, end - start)


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    *,
    reach: int = 256,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping or adjacent reported spans with a single mask.

    All rows and columns are preserved. Texts with no spans, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    chunks_col = unique_column_name(docs, "chunks")
    spans, text = F.col(spans_col), F.col("text")

    # With starts and ends sorted independently, a gap exists wherever an end precedes the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0).alias("start")
    starts = F.array_append(spans["start"], F.length(text)).alias("end")
    gaps = F.filter(
        F.arrays_zip(ends, starts),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )
    unmasked_segments = F.transform(
        gaps, lambda gap: _stretch(F.col(chunks_col), gap.start, gap.end)
    )
    redacted = F.when(
        F.size(spans) > 0, F.array_join(unmasked_segments, mask)
    ).otherwise(text)
    scanned = find_secrets(docs, detectors, reach=reach, name=spans_col)
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    chunked = with_column_evaluated_once(
        scanned, chunks_col, F.when(F.size(spans) > 0, chunks)
    )
    return chunked.withColumn("text", redacted).drop(spans_col, chunks_col)
