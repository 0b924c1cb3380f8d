"""Secret scanning that links the parts of a credential, using only built-in DataFrame functions.

Some secrets can be identified by pattern alone. Other strings, such as a short password, a user
name or a database host, are too common to report on their own. These *weak* candidates are
reported only when a complementary part appears nearby in the same paragraph.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.corpus import row_key, unique_column_name, whole_text, attach_findings
from gridcast.operators.frames import map_lookup
from gridcast.sources.storage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of candidate.

    The reported span is capture group ``group``, which must end where the full match ends. A span
    of at least ``strong_from`` characters is reported on its own. Otherwise, a span of at least
    ``weak_from`` characters is a weak candidate, and its kind is prefixed with ``linked_``.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    strong_from: int | None = None
    weak_from: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Detector order breaks ties between findings with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        strong_from=12,
        weak_from=4,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong_from=18),
    Detector("hex", SECRET, r"[0-9a-f]{16,}", strong_from=16),
    Detector(
        "key",
        SECRET,
        r"(?<![\w+/.])(?=[\w+/]{32})(?=[a-zA-Z+/]*+\d)[A-Za-z0-9+/]{32,}+=*",
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
        group=1,
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?:\w++://)?[\w-]++[.:][\w.:/-]++)",
        group=1,
    ),
    Detector(
        "service",
        ENDPOINT,
        r"""(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh)://[^\s"'<>]++""",
    ),
)

_SCOPE_END_DETECTOR = Detector("scope_end", "scope_end", r"\n[ \t\r]*+\n")
_PAGE_CHARS = 512


def scan_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_distance: int = 200
) -> DataFrame:
    """Add or replace ``findings``, an array of ``(start, end, kind, role, match_start)``.

    Findings are sorted by ``start``. Offsets are 0-based code points, and ``end`` is exclusive.
    ``start`` is the offset of the value; ``match_start`` is the offset of the full match, including
    any name that the value is assigned to.

    A weak secret requires an identifier or endpoint within ``max_distance`` characters, with no
    blank line in between. A weak identifier or endpoint likewise requires a secret.

    All rows are returned, including duplicates and rows with a null id. Null or empty texts have no
    findings, and long texts are scanned without truncation.
    """
    return attach_findings(
        docs,
        _aggregate_findings(_detect_spans(docs, detectors, max_distance), detectors),
        "findings",
    )


def redact_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = 200,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the spans found by :func:`scan_credentials`; overlapping findings share one mask.

    All rows and columns are preserved. Null texts and texts without findings are unchanged.
    """
    ranges_col = unique_column_name(docs, "clear")
    with_ranges = attach_findings(
        docs, _unmasked_ranges(_detect_spans(docs, detectors, max_distance)), ranges_col
    )
    masked_text = F.when(
        F.size(ranges_col) > 0, _mask_text(F.col("text"), F.col(ranges_col), mask)
    )
    return with_ranges.withColumn("text", F.coalesce(masked_text, "text")).drop(
        ranges_col
    )


def _detect_spans(
    docs: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    candidates = materialize(_candidates(docs, detectors), "credential-parts")
    return candidates.filter("strong").unionByName(
        _find_linked_candidates(candidates, max_distance)
    )


def _aggregate_findings(spans: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    kind = map_lookup(
        {rank: detector.kind for rank, detector in enumerate(detectors)},
        F.col("detector"),
    )
    label = F.when(F.col("strong"), kind).otherwise(F.concat(F.lit("linked_"), kind))
    finding = F.struct(
        "start", "end", label.alias("kind"), "role", "match_start"
    ).alias("finding")
    sorted_findings = F.array_sort(
        F.collect_set(F.struct("start", "detector", finding))
    )
    return spans.groupBy("row").agg(sorted_findings["finding"])


def _candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return strong and weak candidates with their span and scope, shuffling lengths, not text."""
    detectors_by_rank = dict(enumerate([*detectors, _SCOPE_END_DETECTOR]))

    def lookup_attr(name: str) -> Column:
        values = {
            rank: getattr(detector, name)
            for rank, detector in detectors_by_rank.items()
        }
        return map_lookup(values, F.col("detector"))

    texts = docs.select(row_key().alias("row"), whole_text().alias("text"))
    all_matches = F.concat(
        *(
            _extract_matches(detector, rank)
            for rank, detector in detectors_by_rank.items()
        )
    )
    matches = (
        texts.select("row", F.inline_outer(all_matches))
        .dropna(subset="detector")
        .distinct()
    )
    end = F.sum("advance").over(
        Window.partitionBy("row", "detector").orderBy("ordinal")
    )
    with_offsets = matches.withColumns({"end": end, "role": lookup_attr("role")})
    is_scope_end = F.col("role") == _SCOPE_END_DETECTOR.role
    scope = F.count_if(is_scope_end).over(Window.partitionBy("row").orderBy("end"))
    return (
        with_offsets.withColumn("scope", scope)
        .filter(~is_scope_end & (F.col("length") >= lookup_attr("weak_from")))
        .select(
            "row",
            "scope",
            "detector",
            "role",
            (F.col("end") - F.col("length")).alias("start"),
            (F.col("end") - F.col("match_length")).alias("match_start"),
            "end",
            F.coalesce(
                F.col("length") >= lookup_attr("strong_from"), F.lit(False)
            ).alias("strong"),
        )
    )


def _extract_matches(detector: Detector, rank: int) -> Column:
    """Return each match's length, span length and end offset relative to the previous match end."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("span"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment, ordinal: F.struct(
            F.lit(rank).alias("detector"),
            ordinal.alias("ordinal"),
            (F.length(segment["before"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["span"]).alias("length"),
            F.length(segment["whole"]).alias("match_length"),
        ),
    )
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _find_linked_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak candidates within ``max_distance`` characters of a complementary candidate.

    This is a binned range join: spans are joined on the bins of about ``max_distance`` characters
    that they overlap, so each candidate is compared only with its neighbours, however many
    candidates a document has.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = F.floor((F.col("start") - margin) / (max_distance + 1))
        last_bin = F.floor((F.col("end") + margin) / (max_distance + 1))
        return df.withColumn("stretch", F.explode(F.sequence(first_bin, last_bin)))

    weak = explode_bins(candidates.filter("NOT strong"), max_distance).alias("weak")
    other = explode_bins(candidates, 0).alias("other")
    join_conditions = [
        *(
            F.col(f"weak.{key}") == F.col(f"other.{key}")
            for key in ("row", "scope", "stretch")
        ),
        (F.col("weak.role") == SECRET) != (F.col("other.role") == SECRET),
        F.col("other.start") <= F.col("weak.end") + max_distance,
        F.col("weak.start") <= F.col("other.end") + max_distance,
    ]
    return weak.join(other, join_conditions, "left_semi").drop("stretch")


def _unmasked_ranges(spans: DataFrame) -> DataFrame:
    """Return each row's ``(start, end)`` ranges before, between and after its findings."""
    window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.struct(F.col("reached").alias("start"), F.col("start").alias("end"))
    gaps = F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("reached"), gap)))
    tail = F.struct(F.max("end").alias("start"), F.lit(None).cast("long").alias("end"))
    with_prev_end = spans.withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
    return with_prev_end.groupBy("row").agg(F.concat(gaps, F.array(tail)))


def _mask_text(text: Column, ranges: Column, mask: str) -> Column:
    """Concatenate ranges of a text, separated by ``mask``. A null ``end`` means end of text.

    Seeking to a code point requires scanning everything before it, so ranges are read from
    fixed-size pages. Otherwise a log full of hashes would be rescanned once per finding.
    """

    def extract_range(paged_text: Column, bounds: Column) -> Column:
        start = bounds["start"]
        end = F.coalesce(bounds["end"], paged_text["length"])
        first_page, last_page = (
            F.floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
        )
        chunk = F.array_join(
            F.slice(paged_text["pages"], first_page + 1, last_page - first_page + 1), ""
        )
        return F.substring(chunk, start % _PAGE_CHARS + 1, end - start)

    def concat_ranges(paged_text: Column) -> Column:
        return F.array_join(
            F.transform(ranges, lambda bounds: extract_range(paged_text, bounds)), mask
        )

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    # Bind the pages to a lambda argument so they are computed once rather than once per range.
    paged_text = F.struct(pages.alias("pages"), F.length(text).alias("length"))
    return F.transform(F.array(paged_text), concat_ranges)[0]
