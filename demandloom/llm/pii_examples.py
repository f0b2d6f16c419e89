"""Labelled sentences for training the PII model when users have no training data of their own.

All data is synthetic. In a format string, ``#`` is a placeholder for a random digit, ``A`` for an uppercase letter,
``x`` for a hexadecimal digit and ``z`` for a lowercase letter.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.llm.pii_candidates import iban_remainder
from demandloom.llm.runtime import checkpoint


class _SentenceTemplate(NamedTuple):
    """Template combining one each of ``leads``, ``formats`` and ``tails``. Negative examples have no ``kind``."""

    kind: str | None
    leads: Sequence[str]
    formats: Sequence[str]
    tails: Sequence[str] = ("", ".", ", thanks.", " and so on", "\n")


_ALPHABETS = {
    "#": string.digits,
    "A": string.ascii_uppercase,
    "x": string.hexdigits[:16],
    "z": string.ascii_lowercase,
}
_OPENINGS = (
    "",
    "Hello. ",
    "As we said before, ",
    "That was all for today.\n",
    "Danke sehr. ",
    "Voici la suite: ",
)
_NEUTRAL_PREFIXES = ("", "it is ", "see ", "and then ", "here: ")

_UNAMBIGUOUS_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "(0##) #### ####",
    "0# ## ## ## ##",
)
_PHONE_FORMATS = (
    *_UNAMBIGUOUS_PHONE_FORMATS,
    "###-####",
    "##########",
    "0### #######",
    "0###/######",
    "### ### ###",
    "### ### ####",
)
_ID_FORMATS = (
    "###-##-####",
    "### ## ####",
    "#########",
    "A########",
    "AA#######",
    "AA######A",
    "########A",
)
_IBAN_FORMATS = (
    "DE00 #### #### #### #### ##",
    "GB00AAAA##############",
    "FR00 #### #### #### #### #### ###",
    "BE00############",
)
_DEVICE_ADDRESS_FORMATS = (
    "2001:xxx:xxxx:xxxx:xxxx:xxxx:xxx:xxxx",
    "2001:xxx::xxxx:xxxx",
    "fe80::xxxx",
    "xx:xx:xx:xx:xx:xx",
)
_DATE_FORMATS = (
    "1#.0#.19##",
    "0#/1#/19##",
    "19##-0#-1#",
    "#/#/200#",
    "2#-0#-201#",
    "20##-1#-2#",
)

_SENTENCE_TEMPLATES = (
    _SentenceTemplate(
        "masked_email",
        ("email ", "write to ", "contact: ", *_NEUTRAL_PREFIXES),
        (
            "zzzz [at] zzzzz [dot] com",
            "zzz.zzzz(at)zzzzzz.org",
            "zzzz##[at]zzzz[dot]de",
            "zzzzz at zzzzzz dot net",
        ),
    ),
    _SentenceTemplate(
        None,
        ("we ", "they "),
        ("look at the dot above", "stare at one dot until", "point at a dot which"),
    ),
    _SentenceTemplate(
        "local_phone",
        (
            "Phone: ",
            "call me on ",
            "Tel. ",
            "my mobile number is ",
            "Telefon ",
            "téléphone : ",
            "fax ",
            "call ",
        ),
        _PHONE_FORMATS,
    ),
    _SentenceTemplate(
        "local_phone",
        ("to order, call ", "about your invoice, phone ", *_NEUTRAL_PREFIXES),
        _UNAMBIGUOUS_PHONE_FORMATS,
    ),
    _SentenceTemplate(
        "national_id",
        (
            "SSN: ",
            "social security number ",
            "passport no. ",
            "my tax id is ",
            "Ausweis ",
            "DNI ",
            "insurance number ",
        ),
        _ID_FORMATS,
    ),
    _SentenceTemplate("national_id", _NEUTRAL_PREFIXES, ("1##-1#-##1#", "4##-#1-1###")),
    _SentenceTemplate(
        "iban",
        ("IBAN ", "transfer it to ", "Konto: ", "bank account ", *_NEUTRAL_PREFIXES),
        _IBAN_FORMATS,
    ),
    _SentenceTemplate(
        "device_address",
        ("client ", "MAC address ", "login from ", "IPv6: ", *_NEUTRAL_PREFIXES),
        _DEVICE_ADDRESS_FORMATS,
    ),
    _SentenceTemplate(
        "birth_date",
        (
            "born on ",
            "DOB: ",
            "date of birth ",
            "my birthday is ",
            "geboren am ",
            "fecha de nacimiento: ",
        ),
        _DATE_FORMATS,
    ),
    _SentenceTemplate(
        None,
        (
            "order ",
            "Invoice no. ",
            "ticket #",
            "serial number ",
            "part ",
            "ISBN ",
            "tracking: ",
            "call about order ",
        ),
        (*_PHONE_FORMATS, *_ID_FORMATS, "AA## #### #### ####", "AA##############"),
    ),
    _SentenceTemplate(
        None,
        (
            "published ",
            "updated on ",
            "the meeting of ",
            "released ",
            "until ",
            *_NEUTRAL_PREFIXES,
        ),
        _DATE_FORMATS,
    ),
    _SentenceTemplate(
        None,
        ("at ", "from ", "elapsed ", *_NEUTRAL_PREFIXES),
        ("1#:2#:3#", "#:1#:5#", "0#:0#:0#:##"),
        ("", " pm", " UTC"),
    ),
    _SentenceTemplate(
        None,
        ("about ", "total ", "$", "version ", "pages ", *_NEUTRAL_PREFIXES),
        (
            "####",
            "#####",
            "#######",
            "#########",
            "##########",
            "### ### ###",
            "###.###.###",
            "###.##",
            "19##-201#",
        ),
        ("", ".", " bytes", " EUR", " people", "%", " and so on"),
    ),
    _SentenceTemplate(
        None,
        ("the phone costs ", "a call in ", "born in ", "the account has "),
        ("201#", "19##", "###.##", "##.##"),
    ),
)


def generate_labelled_sentences(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate deterministic examples of ``text`` with its PII ``spans`` (``kind``, ``start``, ``end``)."""

    def choose_by_hash(choices: Column, *salts: Column) -> Column:
        return F.get(
            choices, F.pmod(F.xxhash64("id", *salts), F.size(choices)).cast("int")
        )

    alphabets = F.create_map(
        *[
            F.lit(item)
            for symbol, alphabet in _ALPHABETS.items()
            for item in (symbol, list(alphabet))
        ]
    )
    templates = F.array(*map(_template_to_struct, _SENTENCE_TEMPLATES))
    examples = spark.range(count, numPartitions=4).withColumn(
        "family", choose_by_hash(templates, F.lit("family"))
    )
    format_chars = F.split(choose_by_hash(F.col("family.formats"), F.lit("format")), "")
    value_chars = F.transform(
        format_chars,
        lambda char, index: F.coalesce(
            choose_by_hash(F.try_element_at(alphabets, char), index), char
        ),
    )
    examples = examples.select(
        "family.kind",
        F.concat(
            choose_by_hash(F.lit(list(_OPENINGS))),
            choose_by_hash(F.col("family.leads"), F.lit("lead")),
        ).alias("lead"),
        F.array_join(value_chars, "").alias("value"),
        choose_by_hash(F.col("family.tails"), F.lit("tail")).alias("tail"),
    )
    check_digits = F.format_string("%02d", 98 - iban_remainder(F.col("value")))
    value = F.when(
        F.col("kind") == "iban", F.overlay("value", check_digits, 3)
    ).otherwise(F.col("value"))
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        (F.length("lead") + F.length("value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda s: s["kind"].isNotNull())
    # Checkpoint the sentences so downstream filters do not each duplicate the expressions that generate them.
    return checkpoint(
        examples.select(
            F.concat("lead", value, "tail").alias("text"), spans.alias("spans")
        ),
        "sentences",
    )


def _template_to_struct(family: _SentenceTemplate) -> Column:
    array_fields = [
        F.lit(list(getattr(family, name))).alias(name)
        for name in ("leads", "formats", "tails")
    ]
    return F.struct(F.lit(family.kind).cast("string").alias("kind"), *array_fields)
