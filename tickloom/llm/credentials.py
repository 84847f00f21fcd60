"""Secret scanning that links the parts of a credential, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns, such as `user=anna` or a random-looking token, are reported
only when an interval join finds a complementary part nearby in the same scope. A scope ends at a
blank line or before a `[section]` header.

Only match positions are shuffled, and reports never contain the secret values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    evaluate_once,
    document_id,
    document_key,
    to_keyed_rows,
    text_or_empty,
    unpack_with_new_text,
)
from tickloom.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of credential part. `group` captures the value and must end the match.

    Matches are leftmost and non-overlapping; values shorter than `min_length` are dropped.
    `hints` is an optional substring prefilter that skips the regex for most texts, so every match
    must contain at least one hint.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    hints: tuple[str, ...] = ()

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in `text`."""
        passes_prefilter = reduce(
            or_, map(text.contains, self.hints), F.lit(not self.hints)
        )
        return passes_prefilter & text.rlike(self.pattern)


def _make_setting_detector(
    kind: str, role: str, name_pattern: str, value_pattern: str
) -> Detector:
    """Build a weak detector for `name = value` assignments in configuration files and code."""
    pattern = rf"""(?i)(?<![a-z])(?:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""
    return Detector(
        kind, role, pattern, group=1, min_length=3, weak=True, hints=(":", "=")
    )


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_TOKEN_PATTERN = (
    rf"""(?<![^\s"'=:(,])(?={_BASE64_CHAR}{{20}})(?!/)"""
    rf"(?={_BASE64_CHAR}*[a-z])(?={_BASE64_CHAR}*[A-Z])(?={_BASE64_CHAR}*[0-9]){_BASE64_CHAR}+={{0,2}}"
)
# Service URLs, distinguished from web pages by their scheme, an API host, a login or a port.
_SERVICE_URL_PATTERN = (
    r"\b(?:amqps?|s?ftp|ldaps?|mongodb(?:\+srv)?|mysql|postgres(?:ql)?|rediss?|s3|ssh"
    r"""|https?(?=://(?:api\.|[^\s/]*[@:])))://[^\s"'<>]+"""
)

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)",
        2,
        6,
        hints=(":", "="),
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector("opaque", SECRET, _MIXED_TOKEN_PATTERN, weak=True),
    Detector(
        "login",
        SECRET,
        r"(?<=://)[^\s:/@]*:([^\s/@]+)(?=@)",
        1,
        weak=True,
        hints=("://",),
    ),
    _make_setting_detector(
        "passcode",
        SECRET,
        "auth|key|pass(?:phrase|wd|word)?|pin|pwd",
        r"""[^\s"',;\[]+""",
    ),
    _make_setting_detector(
        "user",
        IDENTIFIER,
        "account|client_?id|login|uid|user(?:_?id|_?name)?",
        r"[\w.@-]+",
    ),
    _make_setting_detector(
        "host", ENDPOINT, "endpoint|host(?:name)?|server", r"[\w.:/-]+"
    ),
    Detector("service", ENDPOINT, _SERVICE_URL_PATTERN, weak=True, hints=("://",)),
)

_SCOPE_END_DETECTOR = Detector(
    "scope_end", "boundary", r"\n(?=[\x20\t\r]*\n|\[[\w .-]+\][\r\n])"
)


def scan_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return `doc_id` and `findings` for each row, with findings sorted by start, then detector.

    Each finding has the `start` and `end` of its match (code points, end exclusive), its `kind`
    and `role`, and the flags `weak` and `linked`. It is linked if it is within `reach` characters
    of a complementary part in the same scope. A secret complements an identifier or an endpoint.

    Null or empty text has no findings. Duplicate rows and rows with a null id each get their own
    output row. Long texts are not truncated, other columns are ignored, and empty input produces
    no rows.
    """
    fields = ["start", "detector", "end", "kind", "role", "weak", "linked"]
    grouped = _detect_findings(documents, detectors, reach).groupBy("doc_key")
    findings_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("findings")
    )
    joined_df = documents.select(document_key(), document_id()).join(
        findings_df, "doc_key", "left"
    )
    return joined_df.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return all rows with each detected secret and identifier value replaced by `placeholder`.

    Overlapping or adjacent values share one placeholder. Rows without findings, including those
    with null text, are unchanged. Only texts with a candidate match are checkpointed and shuffled.
    """
    is_candidate = _may_have_findings(text_or_empty(), detectors)
    candidates_df = materialize(documents.filter(is_candidate))
    redactions_df = _detect_findings(candidates_df, detectors, reach).filter(
        F.col("role") != ENDPOINT
    )
    ranges_df = redactions_df.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("value_start_byte")).alias("starts"),
        F.sort_array(F.collect_list("end_byte")).alias("ends"),
    )
    joined_df = to_keyed_rows(candidates_df).join(ranges_df, "doc_key", "left")
    segments = _text_outside_ranges(F.col("row.text"), F.col("starts"), F.col("ends"))
    return unpack_with_new_text(joined_df, F.array_join(segments, placeholder)).union(
        documents.filter(~is_candidate)
    )


def _detect_findings(
    documents: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return all strong matches, plus the weak matches linked to a complementary part."""
    if reach < 1:
        raise ValueError("reach must be at least 1")
    parts_df = materialize(_parts(documents, detectors))
    flagged_df = parts_df.join(
        _filter_linked_parts(parts_df, reach), ["doc_key", "detector", "start"], "left"
    )
    return flagged_df.fillna(False, "linked").filter(~F.col("weak") | F.col("linked"))


def _filter_linked_parts(parts_df: DataFrame, reach: int) -> DataFrame:
    """Return the parts that have a complementary part within `reach` characters.

    The interval join is implemented as an equi-join on bins of `reach` characters. Each bin is
    pre-aggregated to the min/max bounds of its secrets and of its other parts, so a part joins to
    at most one row per bin regardless of match density.
    """

    def explode_bins(margin: int) -> DataFrame:
        lower = F.col("start") - margin
        upper = F.col("end") + margin
        bins = F.sequence(F.floor(lower / reach), F.floor(upper / reach))
        return parts_df.withColumn("cell", F.explode(bins))

    join_keys = ["doc_key", "scope", "cell", "of_secrets"]
    bounds_df = (
        explode_bins(0)
        .withColumn("of_secrets", F.col("role") == SECRET)
        .groupBy(*join_keys)
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    probe_df = explode_bins(reach).withColumn("of_secrets", F.col("role") != SECRET)
    is_in_range = (F.col("first") <= F.col("end") + reach) & (
        F.col("last") >= F.col("start") - reach
    )
    linked_df = probe_df.join(bounds_df, join_keys).filter(is_in_range)
    return linked_df.select(
        "doc_key", "detector", "start", F.lit(True).alias("linked")
    ).distinct()


def _parts(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every match in the candidate documents, with its offsets and scope index."""
    text = text_or_empty()
    match_arrays = [
        _find_matches(text, *indexed)
        for indexed in enumerate([*detectors, _SCOPE_END_DETECTOR])
    ]
    matches_df = (
        documents.filter(_may_have_findings(text, detectors))
        .select(document_key(), F.concat(*match_arrays).alias("matches"))
        .select("doc_key", F.inline_outer("matches"))
        .repartition("doc_key")
        .distinct()
    )
    cumulative_window = Window.partitionBy("doc_key", "detector").orderBy("ordinal")
    offsets_df = matches_df.withColumns(
        {
            "end": F.sum("advance").over(cumulative_window),
            "end_byte": F.sum("advance_bytes").over(cumulative_window),
        }
    ).withColumn("start", F.col("end") - F.col("length"))
    is_scope_end = F.col("detector") == len(detectors)
    scope = F.count_if(is_scope_end).over(
        Window.partitionBy("doc_key").orderBy("start")
    )
    scoped_df = offsets_df.withColumn("scope", scope).filter(
        F.col("long_enough") & ~is_scope_end
    )
    return scoped_df.select(
        *[
            "doc_key",
            "scope",
            "detector",
            "kind",
            "role",
            "weak",
            "start",
            "end",
            "end_byte",
        ],
        (F.col("end_byte") - F.col("value_bytes")).alias("value_start_byte"),
    )


def _may_have_findings(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return whether `text` has a strong match or a secret, without which it has no findings."""
    conditions = [
        d.occurs_in(text) for d in detectors if d.role == SECRET or not d.weak
    ]
    return reduce(or_, conditions, F.lit(False))


def _find_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches, each with its end offset relative to the previous match's end.

    Spark's regex functions do not return these offsets, so they are derived from the text between
    matches.
    """

    def to_match_struct(entry: Column, ordinal: Column) -> Column:
        consumed_text = F.concat(entry["gap"], entry["match"])
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.weak).alias("weak"),
            ordinal.alias("ordinal"),
            F.length(consumed_text).alias("advance"),
            F.octet_length(consumed_text).alias("advance_bytes"),
            F.length(entry["match"]).alias("length"),
            F.octet_length(entry["value"]).alias("value_bytes"),
            (F.length(entry["value"]) >= detector.min_length).alias("long_enough"),
        )

    pattern = F.lit(detector.pattern)
    zipped = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    return F.transform(
        F.filter(zipped, lambda entry: entry["match"].isNotNull()), to_match_struct
    )


def _text_outside_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Return the text before, between and after byte ranges, given sorted starts and ends."""
    gaps = F.arrays_zip(
        F.array_prepend(ends, F.lit(0).cast("long")).alias("first"),
        F.array_append(starts, F.octet_length(text).cast("long")).alias("stop"),
    )

    def is_nonempty_or_edge(gap: Column, index: Column) -> Column:
        return (gap["first"] < gap["stop"]) | (index == 0) | (index == F.size(starts))

    def extract_segments(utf8: Column) -> Column:
        def extract_segment(gap: Column) -> Column:
            return F.substring(utf8, gap["first"] + 1, gap["stop"] - gap["first"]).cast(
                "string"
            )

        return F.transform(F.filter(gaps, is_nonempty_or_edge), extract_segment)

    return evaluate_once(text.cast("binary"), extract_segments)
