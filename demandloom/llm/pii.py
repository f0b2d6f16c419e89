"""PII detection and redaction using regex candidate generators and gradient-boosted trees.

Generators produce candidate spans, which may overlap. Email addresses, IP addresses, card numbers and international
phone numbers are rule-based: their format alone identifies them. All other candidates are scored by the trees on
format and context features, then filtered by a per-kind threshold calibrated on held-out examples. The model is
compiled to a column expression, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm import boosting
from demandloom.llm.pii_candidates import (
    GENERATORS,
    KINDS,
    features,
    may_contain_pii,
    dispatch_by_generator,
    generate_candidates,
)
from demandloom.llm.runtime import (
    all_columns,
    fingerprint,
    hash_bucket,
    select_id_and_text,
    row_key,
    step_settings,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """Candidate classifier with log odds ``slope * trees + intercept``. Kinds without a threshold are never predicted."""

    trees: Sequence[boosting.ObliviousTree] = ()
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: Mapping[str, float] | None = None


def train_pii_model(
    labelled_df: DataFrame,
    precision: float = 0.97,
    n_trees: int = 30,
    depth: int = 4,
    max_candidates: int = 100_000,
) -> PiiModel:
    """Train on ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``), as produced by ``pii_examples``.

    Up to ``max_candidates`` candidates are sampled by hash and aggregated by feature vector in Spark. The trees are
    fitted on 75% of the texts; the rest are used to calibrate each kind's threshold to the target ``precision``.
    If there are no candidates, the model detects only the rule-based kinds.
    """
    keyed_df = labelled_df.select(fingerprint("text").alias("key"), "text", "spans")
    true_spans = keyed_df.select("key", F.inline("spans")).select(
        "key", "kind", "start", "end", F.lit(1).alias("is_true")
    )
    feature_columns = features()
    counts_df = (
        _build_candidate_features(keyed_df)
        .filter(~F.col("is_certain"))
        .join(true_spans.distinct(), ["key", "kind", "start", "end"], "left")
        .orderBy(F.xxhash64("key", "generator", "start"))
        .limit(max_candidates)
        .groupBy(hash_bucket(4, "key"), "generator", *feature_columns)
        .agg(F.count("*"), F.count("is_true"))
    )
    with step_settings(labelled_df.sparkSession):
        table = np.array(sorted(counts_df.collect()), np.float64).reshape(
            -1, len(feature_columns) + 4
        )

    def select_examples(mask: np.ndarray) -> boosting.AggregatedExamples:
        return boosting.AggregatedExamples(
            table[mask, 2:-2], table[mask, -2], table[mask, -1]
        )

    is_held_out = table[:, 0] == 0
    if is_held_out.all():
        return PiiModel()
    trees = boosting.fit_trees(
        select_examples(~is_held_out), n_trees, depth, learning_rate=0.4
    )
    margins = boosting.predict_margins(trees, table[:, 2:-2])
    slope, intercept = boosting.fit_calibration(
        margins[is_held_out], select_examples(is_held_out)
    )
    probabilities = boosting.sigmoid(slope * margins + intercept)
    masks_by_kind = {
        g.kind: is_held_out & (table[:, 1] == index)
        for index, g in enumerate(GENERATORS)
        if not g.is_certain
    }
    thresholds = {
        kind: boosting.find_precision_threshold(
            probabilities[mask], select_examples(mask), precision
        )
        for kind, mask in masks_by_kind.items()
    }
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, including duplicates. Null or empty text has no spans.

    Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and a ``probability`` (1 for
    rule-based spans). Spans are sorted by start, then in ``KINDS`` order. Rule-based spans are always reported; a
    predicted span is dropped if another span contains it. Ties between predicted spans with the same offsets go to
    the higher probability, then the earlier kind.
    """
    keyed_df = select_id_and_text(docs).withColumn("key", row_key())
    spans = F.arrays_zip(
        *[
            F.col("spans")[name].alias(name)
            for name in ("kind", "start", "end", "probability")
        ]
    )
    spans_df = keyed_df.select("key", "doc_id").join(
        _select_spans(keyed_df, model), "key", "left"
    )
    return spans_df.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_pii(
    docs: DataFrame, model: PiiModel, length_column: str | None = None
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder, named after the first. Text without spans, including null, is
    left unchanged. If given, ``length_column`` is updated to the new character count in redacted rows.
    """
    passes_prefilter = may_contain_pii(F.col("text"))
    keyed_df = docs.filter(passes_prefilter).select(
        row_key().alias("key"), F.struct(*all_columns(docs)).alias("row")
    )
    result_df = keyed_df.join(
        _select_spans(keyed_df.select("key", "row.text"), model), "key", "left"
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _redact_spans(F.col("row.text"), F.col("spans"))
    )
    result_df = result_df.withColumn("row", F.col("row").withField("text", text))
    if length_column:
        length = F.when(F.col("spans").isNull(), F.col("row")[length_column]).otherwise(
            F.length("row.text")
        )
        result_df = result_df.withColumn(
            "row", F.col("row").withField(length_column, length)
        )
    return result_df.select("row.*").union(docs.filter(~passes_prefilter))


def _build_candidate_features(keyed_df: DataFrame) -> DataFrame:
    metadata_columns = {
        "kind": F.lit(list(KINDS))[F.col("generator")],
        "is_certain": dispatch_by_generator(
            lambda generator: F.lit(generator.is_certain)
        ),
    }
    return generate_candidates(keyed_df.select("key", "text")).withColumns(
        metadata_columns | features()
    )


def _select_spans(keyed_df: DataFrame, model: PiiModel) -> DataFrame:
    """Return the ``spans`` for each key. A span's ``covered`` is the maximum end offset of those redacted before it."""
    log_odds = (
        model.slope * boosting.margin_column(model.trees, list(features()))
        + model.intercept
    )
    probability = F.when(F.col("is_certain"), F.col("passes_check")).otherwise(
        1 / (1 + F.exp(-log_odds))
    )
    thresholds = model.thresholds or {}
    threshold = dispatch_by_generator(
        lambda g: F.lit(1.0 if g.is_certain else thresholds.get(g.kind)).cast("double")
    )
    # Wrap the score in an array so it is evaluated once; a plain filter would duplicate every feature expression.
    passing_scores = F.filter(F.array(probability), lambda score: score >= threshold)
    selected_df = _build_candidate_features(keyed_df).withColumn(
        "probability", F.explode(passing_scores)
    )

    span_order = [
        "start",
        F.desc("end"),
        F.desc("is_certain"),
        F.desc("probability"),
        "generator",
    ]
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*span_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = F.zeroifnull(F.max("end").over(preceding_window))
    spans_df = selected_df.withColumn("covered", max_previous_end).filter(
        "is_certain OR end > covered"
    )
    span = F.struct("start", "generator", "end", "kind", "probability", "covered")
    return spans_df.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices UTF-32 bytes for random access; slicing a string scans from its start."""

    def redact_encoded(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column) -> Column:
            return F.concat(
                decode_slice(span["covered"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        segments = F.transform(
            F.filter(spans, lambda span: span["start"] >= span["covered"]),
            build_segment,
        )
        return F.concat(
            F.array_join(segments, ""),
            decode_slice(F.array_max(spans["end"]), F.length(text)),
        )

    return F.transform(F.array(F.encode(text, "UTF-32")), redact_encoded)[0]
