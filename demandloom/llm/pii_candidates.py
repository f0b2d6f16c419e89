"""Generation of candidate PII spans and extraction of their format and context features.

The patterns use possessive quantifiers and are anchored at the start of a character run, so they match in linear
time and do not overflow the stack when a text is one long run of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``. ``check`` validates their format.

    For a rule-based generator (``is_certain``), a match is PII if and only if it passes the check. For the others,
    the check is one model feature, and proximity to ``cues``, the context keywords for the kind, is another.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    cues: str | None = None

    @property
    def is_certain(self) -> bool:
        """Whether the format check alone determines if a match is PII."""
        return self.cues is None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def iban_remainder(value: Column) -> Column:
    """Compute the ISO 13616 mod-97 remainder of an IBAN, which is 1 if the check digits are valid."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).try_cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"\x20?[\[(]at[\])]\x20?"
_DOT = r"\x20?[\[(]dot[\])]\x20?|\x20dot\x20"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "masked_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++){{1,4}}"
        rf"|\x20at\x20[\w-]++(?:(?:{_DOT})[\w-]++){{1,4}})",
        lambda value: value.rlike(r"\W(?:com|org|net|edu|gov|info|[a-z]{2})$"),
        cues="e-?mail|mail|write|contact|reach|courriel|correo",
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]?[0-9]{2,5}){1,4}(?!\w)",
        lambda value: F.length(_extract_digits(value)).between(9, 12),
        cues="phone|tel|telephone|call|mobile|cell|fax|telefon|handy|téléphone|teléfono",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])(?:[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?|[0-9]{8}[A-Z])(?![\w-])",
        lambda value: value.rlike(
            "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"
        ),
        cues="ssn|social security|passport|insurance|tax id|ausweis|reisepass|passeport|pasaporte|dni",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        lambda value: iban_remainder(value) == 1,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "device_address",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        lambda value: value.rlike(
            r"^(?:(?:\w+:){7}\w+|(?:\w\w:){5}\w\w|\w{4}(?::\w+)*::.+)$"
        ),
        cues="ip|ipv6|mac|address|client|device|from",
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![\w/-])",
        lambda value: value.rlike("(?:19|20)[0-9]{2}"),
        cues="born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)
CERTAIN_KINDS = tuple(
    generator.kind for generator in GENERATORS if generator.is_certain
)

# Context keywords before or after a number that indicate it is not PII.
_NON_PII_PREFIX_PATTERN = (
    "order|invoice|ticket|serial|part|item|sku|isbn|version|build|release|released|published|updated|total|price"
    "|pages|years|ref|tracking|rechnung|commande|pedido"
)
_NON_PII_SUFFIX_PATTERN = (
    r"^\x20?(?:[%€$]|(?:usd|eur|km|kg|ms|bytes|units|people|views|am|pm|utc)\b)"
)


def may_contain_pii(text: Column) -> Column:
    """Build a cheap prefilter with no false negatives, so texts that fail it can skip candidate generation.

    Every candidate contains a digit or ``@``, is an obfuscated email address, or is a letters-only device address.
    """
    has_obfuscated_email = reduce(
        or_,
        [text.contains(marker) for marker in ("at]", "at)", "dot]", "dot)", " dot ")],
    )
    has_hex_address = text.contains(":") & text.rlike("[A-Fa-f]:[A-Fa-f:]")
    return F.coalesce(
        text.rlike("[0-9@]") | has_obfuscated_email | has_hex_address, F.lit(False)
    )


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Extract candidate spans from ``texts`` (``key``, ``text``). Rows with the same key must have the same text.

    Returns ``key``, ``generator`` (its index), code point offsets ``start`` and ``end``, ``value``, and the context
    ``before`` and ``after`` it. Only these small rows are shuffled, and the output is partitioned by key.
    """
    text = F.col("text")
    matches = [
        F.struct(
            F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values"),
            F.split(text, generator.pattern).alias("gaps"),
        )
        for generator in GENERATORS
    ]
    values = F.col("found.values")
    gaps = F.col("found.gaps")
    matches_with_context = F.arrays_zip(
        F.slice(gaps, 1, F.size(values)).alias("gap"),
        values.alias("value"),
        F.slice(gaps, 2, F.size(values)).alias("next_gap"),
    )
    candidates = (
        texts.filter(may_contain_pii(text))
        .select("key", F.posexplode(F.array(*matches)).alias("generator", "found"))
        .select(
            "key",
            "generator",
            F.posexplode(matches_with_context).alias("number", "match"),
        )
        .select(
            "key",
            "generator",
            "number",
            "match.value",
            (F.length("match.gap") + F.length("match.value")).alias("advance"),
            F.right("match.gap", F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left("match.next_gap", F.lit(_CONTEXT_CHARS)).alias("after"),
        )
    )
    # Spark does not return the offsets of all matches, so derive them from a running sum of gap and match lengths.
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "generator").orderBy("number"))
        .cast("int")
    )
    with_offsets = candidates.distinct().repartition("key").withColumn("end", end)
    return with_offsets.withColumn("start", F.col("end") - F.length("value")).drop(
        "number", "advance"
    )


def features() -> dict[str, Column]:
    """Return small-integer feature columns, keyed by name, for the output of ``generate_candidates``."""
    value = F.col("value")
    left_context = F.lower("before")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def score_proximity(keywords: str) -> Column:
        """Return 8 if a keyword directly precedes the value, decreasing with distance to 0 if the context has none."""
        gap = F.regexp_extract(
            F.concat(left_context, F.lit(" ")),
            rf"(?s)^.*(?<!\pL)(?:{keywords})(\PL.*)$",
            1,
        )
        return F.when(gap == "", 0).otherwise(
            8 - F.floor(F.length(gap) * 8 / (_CONTEXT_CHARS + 1))
        )

    feature_columns = {
        **{
            f"is_{g.kind}": F.col("generator") == index
            for index, g in enumerate(GENERATORS)
            if not g.is_certain
        },
        "passes_check": dispatch_by_generator(lambda generator: generator.check(value)),
        "n_characters": F.least(F.length(value), F.lit(64)),
        "n_digits": count_matches("[0-9]"),
        "n_letters": count_matches("[A-Za-z]"),
        "n_groups": count_matches("[0-9A-Za-z]+"),
        "n_hyphens": count_matches("-"),
        "n_dots": count_matches(r"\."),
        "n_brackets": count_matches(r"[\[(]"),
        "first_group": F.length(F.regexp_extract(value, "[0-9A-Za-z]+", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), "[0-9A-Za-z]+", 0)),
        "leading_zero": value.rlike(r"^\(?0"),
        "cue": dispatch_by_generator(
            lambda generator: (
                F.lit(0) if generator.is_certain else score_proximity(generator.cues)
            )
        ),
        "impersonal_before": score_proximity(_NON_PII_PREFIX_PATTERN),
        "impersonal_after": F.lower("after").rlike(_NON_PII_SUFFIX_PATTERN),
        "after_sign": left_context.rlike(r"[#$€£=]\x20?\z"),
    }
    return {
        name: F.coalesce(column.cast("int"), F.lit(0))
        for name, column in feature_columns.items()
    }


def dispatch_by_generator(
    build_expression: Callable[[CandidateGenerator], Column],
) -> Column:
    """Build one expression per generator and select the one matching each row's ``generator`` index."""
    return F.coalesce(
        *[
            F.when(F.col("generator") == index, build_expression(g))
            for index, g in enumerate(GENERATORS)
        ]
    )
