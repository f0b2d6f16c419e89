"""Benchmark contamination detection using an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and words (runs of ASCII letters,
digits and non-ASCII characters) are joined by single spaces. The automaton holds every word n-gram of the items,
so one scan matches a document against all of them without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from demandloom.llm.arrays import lengths_to_offsets
from demandloom.llm.runtime import (
    all_columns,
    checkpoint,
    hash_bucket,
    select_id_and_text,
    compute_num_partitions,
    release_memory,
    row_key,
    ship_package,
    count_text_bytes,
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_FINDING_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 512 << 10,
) -> DataFrame:
    """Find the spans in each row's text that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and the text columns in ``fields``, such as a question and its answer. A field
    shorter than ``window`` words is matched as a single n-gram, and a field with no words is ignored.

    Returns ``doc_id``, ``n_words``, ``item_ids`` (distinct, as sorted strings) and ``spans``: the maximal runs of
    matched words, given as ``first_word`` and ``n_words`` and as code point offsets ``start`` and ``end`` in the
    original text. Null text has no words, and duplicate rows are each reported. An item with a null id still
    matches but is omitted from ``item_ids``. An empty benchmark matches nothing.

    In each Python worker, an automaton uses about 400 times as much memory as its source text. A benchmark larger
    than ``automaton_bytes`` is therefore matched in multiple passes, with the same result.
    """
    scanned = _with_findings(
        select_id_and_text(docs), benchmark, window, fields, automaton_bytes
    )
    return scanned.select("row.doc_id", "finding.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 512 << 10,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    scanned = _with_findings(docs, benchmark, window, fields, automaton_bytes)
    return scanned.where(~_is_contaminated()).select("row.*")


def _with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    fields: Sequence[str],
    automaton_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has one word at least.")
    ship_package(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    items = items.where(F.col("text") != "")
    num_passes = compute_num_partitions(count_text_bytes(items), automaton_bytes)
    first_shard, *other_shards = (
        items.where(hash_bucket(num_passes, "item_id", "text") == i)
        for i in range(num_passes)
    )

    # Extra passes keep only their matches. The final pass returns all rows and merges those matches with its own.
    rows = docs.select(
        F.struct(*all_columns(docs)).alias("row"), row_key().alias("key")
    )
    hits = [
        checkpoint(
            _scan_rows(rows, shard, window).drop("row").where(_is_contaminated()),
            "benchmark-hits",
        )
        for shard in other_shards
    ]
    if hits:
        prior_findings = (
            reduce(DataFrame.union, hits)
            .groupBy("key")
            .agg(F.collect_set("finding").alias("earlier"))
        )
        rows = rows.join(prior_findings, "key", "left")
    return _scan_rows(rows, first_shard, window)


def _is_contaminated() -> Column:
    return F.size("finding.spans") > 0


def _scan_rows(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add a ``finding`` column with each row's matches against ``items``, merged with any ``earlier`` findings."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        _BenchmarkItems(items.distinct().collect(), window)
    )

    @F.arrow_udf(from_arrow_type(_FINDING_TYPE))
    def scan(texts: pa.Array, findings: pa.Array) -> pa.Array:
        release_memory()
        automaton = broadcast_items.value.automaton
        pairs = zip(texts, findings.to_pylist())
        return pa.array(
            [
                _scan_text(automaton, text.as_py() or b"", prior or [])
                for text, prior in pairs
            ],
            _FINDING_TYPE,
        )

    prior_findings = (
        F.col("earlier")
        if "earlier" in rows.columns
        else F.lit(None).cast(from_arrow_type(pa.list_(_FINDING_TYPE)))
    )
    return rows.withColumn(
        "finding", scan(F.col("row.text").cast("binary"), prior_findings)
    )


@dataclass
class _BenchmarkItems:
    """Benchmark ids and texts to broadcast. Each Python worker builds the much larger automaton once, locally."""

    items: list[tuple[str | None, str]]
    window: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        """The automaton mapping each n-gram to its word count and item ids, or None if there are no n-grams."""
        item_ids_by_ngram: dict[str, set[str | None]] = defaultdict(set)
        for item_id, text in self.items:
            for ngram in _iter_word_ngrams(_words(text.encode()), self.window):
                item_ids_by_ngram[ngram].add(item_id)
        if not item_ids_by_ngram:
            return None
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in item_ids_by_ngram.items():
            automaton.add_word(ngram, (ngram.count(" ") - 1, tuple(item_ids - {None})))
        automaton.make_automaton()
        return automaton


def _iter_word_ngrams(words: list[bytes], window: int) -> Iterator[str]:
    num_ngrams = max(1, len(words) - window + 1) if words else 0
    return (
        _to_search_string(words[start : start + window]) for start in range(num_ngrams)
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALISATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Join words into a string with one character per byte, padded with spaces so that only whole words match."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _scan_text(
    automaton: ahocorasick.Automaton | None, text: bytes, prior_findings: list[dict]
) -> dict:
    words = _words(text)
    matches = list(automaton.iter(_to_search_string(words))) if automaton else []
    if not matches and not prior_findings:
        return {"n_words": len(words), "spans": [], "item_ids": []}

    is_matched = np.zeros(len(words), bool)
    for span in (span for finding in prior_findings for span in finding["spans"]):
        is_matched[span["first_word"] : span["first_word"] + span["n_words"]] = True
    space_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    end_words = np.searchsorted(
        space_offsets, [end_offset for end_offset, _ in matches]
    )
    for end_word, (_, (n_words, _)) in zip(end_words, matches):
        is_matched[end_word - n_words : end_word] = True

    word_spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    runs = (
        np.flatnonzero(np.diff(is_matched, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    spans = [
        {
            "first_word": start,
            "n_words": end - start,
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
        }
        for start, end in runs
    ]
    item_ids = set().union(
        *{ids for _, (_, ids) in matches},
        *[finding["item_ids"] for finding in prior_findings]
    )
    return {"n_words": len(words), "spans": spans, "item_ids": sorted(item_ids)}
