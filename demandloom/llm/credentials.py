"""Detection of leaked credentials, including those only recognisable from several matches together.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are always reported.
Weak patterns, such as a user name, a short password or a host, are common in harmless text, so they are reported
only when a complementary match occurs nearby in the same scope.
"""

import re
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandloom.llm.runtime import checkpoint, select_id_and_text, ship_package


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential part. A weak rule requires one of the kinds in ``needs`` nearby."""

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    needs: tuple[str, ...] = ()


def _looks_random(match: re.Match) -> bool:
    unique_chars = set(match[0])
    return len(unique_chars) >= 14 and all(
        any(map(check, unique_chars))
        for check in (str.islower, str.isupper, str.isdigit)
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_LOGIN_NAMES = r"user(?:_?name|[_\x20]?id)?|login|uid|(?:client|app|key)_?id|account_?(?:name|s?id)"
_PASSWORD_NAMES = (
    r"pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|secret)_?key"
)
_HOST_PATTERN = r"[\w-]+(?:\.[\w-]+)*(?::\d+)?"
_URL_USER = r"[\w.%-]{1,64}"
_URL_PASSWORD = r"[^\s/@]{1,128}"

# Strong rules come first. A match's span is its named group if it has one, otherwise the whole match.
# Weak matches that overlap a match from an earlier rule are discarded.
RULES = (
    CredentialRule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 8,
    ),
    CredentialRule("access", "identifier", r"AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", "secret", r"[0-9a-f]{32,}"),
    CredentialRule(
        "password",
        "secret",
        rf"""(?i)(?<![a-z])(?:{_PASSWORD_NAMES}){_ASSIGNMENT_PATTERN}[^\s"',;&]{{4,}}|://{_URL_USER}:(?P<part>{_URL_PASSWORD})@""",
        needs=("access", "login", "endpoint"),
    ),
    CredentialRule(
        "login",
        "identifier",
        rf"(?i)(?<![a-z])(?:{_LOGIN_NAMES}){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}|://(?P<part>{_URL_USER}):{_URL_PASSWORD}@",
        needs=("assign", "hex", "password", "opaque"),
    ),
    CredentialRule(
        "endpoint",
        "endpoint",
        rf"(?i)(?:(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://)|://(?:{_URL_PASSWORD}@)?)"
        rf"(?P<part>{_HOST_PATTERN})",
        needs=("assign", "access", "password"),
    ),
    CredentialRule(
        "opaque",
        "secret",
        r"[A-Za-z0-9+/_~-]{20,}={0,2}",
        accepts=_looks_random,
        needs=("access", "login"),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)
STRONG_KINDS = tuple(rule.kind for rule in RULES if not rule.needs)

# A scope is a paragraph, a section of a configuration file or a YAML document.
_SCOPE_BOUNDARY = re.compile(r"\n(?=[\x20\t\r]*\n|\[[^\]\n]{1,80}\]|---)")
# Every text with a reportable credential matches this pattern. Most texts do not and can be skipped.
_PREFILTER_PATTERN = r"[:=]|AKIA|[0-9a-f]{32}"
_MATCHES_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("start", "rule", "end", "scope")])
)


def find_credentials(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return ``doc_id`` and credential ``spans`` for every row, including duplicates. Null or empty text has no spans.

    Each span has the ``kind`` and ``role`` from ``RULES`` and code point offsets ``start`` and ``end`` (exclusive).
    For a weak match, ``linked_to`` lists the complementary kinds within ``max_distance`` characters in its scope.
    Spans are ordered by start, then by rule. Only offsets are stored or shuffled, never the secrets themselves.
    """
    if max_distance < 1:
        raise ValueError("The reach is one character at least.")
    ship_package(docs.sparkSession)
    match_rules_udf = F.arrow_udf(_match_rules_batch, from_arrow_type(_MATCHES_TYPE))
    scanned = select_id_and_text(docs).select(
        "doc_id", match_rules_udf("text").alias("parts")
    )
    scanned = checkpoint(
        scanned.withColumn("row", F.monotonically_increasing_id()), "credential-parts"
    )

    matches = scanned.select("row", F.inline("parts"))
    strong_matches = matches.where(
        _lookup_by_rule(KINDS).isin(*STRONG_KINDS)
    ).withColumn("linked_to", F.array().cast("array<string>"))
    confirmed_matches = strong_matches.drop("scope").unionByName(
        _confirm_weak_matches(matches, max_distance)
    )
    roles = [rule.role for rule in RULES]
    span = F.struct(
        _lookup_by_rule(KINDS).alias("kind"),
        _lookup_by_rule(roles).alias("role"),
        "start",
        "end",
        "linked_to",
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", "rule", span.alias("span")))
    )
    spans = confirmed_matches.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _confirm_weak_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Keep weak matches that have a required kind within ``max_distance``, using a binned range join.

    The text is split into bins of ``max_distance`` characters, and matches of the same kind in a bin are reduced to
    their bounding interval. Gaps in that interval are narrower than any search range, so a range that overlaps it
    also overlaps a match. A dump with thousands of matches thus yields a few rows per match instead of all pairs.
    """

    def explode_bins(margin: int) -> Column:
        return F.explode(
            F.expr(
                f"sequence((start - {margin}) DIV {max_distance}, (end + {margin}) DIV {max_distance})"
            )
        )

    bounding_intervals = (
        matches.withColumn("bin", explode_bins(0))
        .groupBy("row", "scope", "bin", _lookup_by_rule(KINDS).alias("partner"))
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    required_kinds = F.array(
        *[F.lit(list(rule.needs)).cast("array<string>") for rule in RULES]
    )[F.col("rule")]
    search_ranges = matches.withColumn("partner", F.explode(required_kinds)).withColumn(
        "bin", explode_bins(max_distance)
    )
    return (
        search_ranges.join(bounding_intervals, ["row", "scope", "bin", "partner"])
        .where(
            (F.col("hull_start") <= F.col("end") + max_distance)
            & (F.col("hull_end") >= F.col("start") - max_distance)
        )
        .groupBy("row", "start", "rule", "end")
        .agg(F.array_sort(F.collect_set("partner")).alias("linked_to"))
    )


def _lookup_by_rule(values: tuple[str, ...] | list[str]) -> Column:
    return F.lit(list(values))[F.col("rule")]


def _match_rules_batch(texts: pa.Array) -> pa.Array:
    binary_texts = texts.cast(pa.large_binary())
    prefilter_mask = pc.match_substring_regex(
        binary_texts, _PREFILTER_PATTERN
    ).to_pylist()
    matches = [
        _match_rules(text.as_py().decode(errors="replace")) if should_scan else []
        for text, should_scan in zip(binary_texts, prefilter_mask)
    ]
    return pa.array(matches, _MATCHES_TYPE)


def _match_rules(text: str) -> list[tuple[int, int, int, int]]:
    scope_starts = [match.end() for match in _SCOPE_BOUNDARY.finditer(text)]
    matched_mask, matches = bytearray(len(text)), []
    for rule_index, rule in enumerate(RULES):
        for match in filter(rule.accepts, re.finditer(rule.pattern, text, re.ASCII)):
            start, end = match.span(match.lastgroup or 0)
            if not rule.needs or matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                matches.append(
                    (start, rule_index, end, bisect_right(scope_starts, start))
                )
    return matches
