"""Filters that restrict a store to selected runs, to avoid scanning its full history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.functions.dates import is_timestamp_in
from demandloom.functions.keys import get_plant_code_variants
from demandloom.functions.parsing import parse_utc_timestamp
from demandloom.model import (
    CARRIER_ID_COLUMN,
    MAIN_TYPE,
    RECORD_ID_COLUMN,
    RUN_KEY,
    RUN_TIME_FORMAT,
)
from demandloom.operators.rebuild import get_carriers_with_days
from demandloom.operators.relational import keep_first_per_key
from demandloom.operators.runs import clean_run_keys, list_runs, get_latest_runs
from demandloom.sources.lookup import LookupTable
from demandloom.sources.store import Store


def filter_store(
    store: Store,
    *,
    rechnung: str | None = None,
    plant: str | None = None,
    run_time: datetime | None = None,
    article: str | None = None,
) -> Store:
    """Filter the store by calculation type, plant, run time or article (exact match)."""
    if rechnung is not None:
        store = _apply_filter(store, F.col("rechnung") == rechnung)
    if plant is not None:
        store = _filter_by_plants(store, [plant.rjust(2, "0")])
    if run_time is not None:
        store = _filter_by_run_times(store, [run_time])
    if article is not None:
        store = replace(
            store, carriers=store.carriers.filter(F.col("sachnr_karte") == article)
        )
    return store


def filter_main_runs(store: Store) -> Store:
    """Filter the store to the weekly main runs."""
    return filter_store(store, rechnung=MAIN_TYPE)


def filter_by_runs(store: Store, runs: LookupTable) -> Store:
    """Filter the store to the given runs.

    Literal filters on the key values prune partitions and files, then a semi join selects the exact headers.
    A few daily rows from other runs may pass the filters, but have no matching header and are ignored downstream.
    """
    type_filtered = _apply_filter(
        store, F.col("rechnung").isin(runs.values("rechnung"))
    )
    filtered = _filter_by_run_times(
        _filter_by_plants(type_filtered, runs.values("werk")),
        runs.values("laufdatum_ts"),
    )
    return replace(
        filtered,
        runs=clean_run_keys(filtered.runs).join(runs.side, list(RUN_KEY), "left_semi"),
        folders=None,
    )


def filter_known_carrier_days(store: Store) -> Store:
    """Drop daily rows whose carrier is not in the store before aggregation. Worthwhile when few carriers remain."""
    record_ids = LookupTable(
        store.runs.join(store.carriers, CARRIER_ID_COLUMN, "left_semi")
        .select(RECORD_ID_COLUMN)
        .distinct()
    )
    return replace(
        store,
        quantities=store.quantities.join(
            record_ids.side, RECORD_ID_COLUMN, "left_semi"
        ),
    )


def is_in_run(rechnung: str, plant: str, run_time: datetime) -> Column:
    """Return a predicate matching a run's headers or daily rows, accepting any variant of its plant code."""
    matches_plant = F.col("werk").isin(get_plant_code_variants([plant.rjust(2, "0")]))
    return (
        (F.col("rechnung") == rechnung)
        & matches_plant
        & is_timestamp_in("laufdatum_ts", [run_time])
    )


def get_current_plan(store: Store) -> Store:
    """Filter the store to each plant's latest main run that has a known carrier with daily rows.

    This is almost always one of the plant's two latest runs, so those are checked first. Older runs
    are read only for plants where neither qualifies.
    """
    main_store = filter_main_runs(store)
    recent_runs = LookupTable(
        keep_first_per_key(
            list_runs(main_store.run_names), ["werk"], ["laufdatum_ts DESC"], count=2
        )
    )
    selected_runs = LookupTable(_get_latest_runs_with_days(main_store, recent_runs))
    if selected_runs.values("werk") != recent_runs.values("werk"):
        fallback_runs = LookupTable(
            list_runs(main_store.run_names).join(
                selected_runs.side, "werk", "left_anti"
            )
        )
        selected_runs = LookupTable(
            selected_runs.rows.unionByName(
                _get_latest_runs_with_days(main_store, fallback_runs)
            )
        )
    return filter_by_runs(main_store, selected_runs)


def _get_latest_runs_with_days(store: Store, candidates: LookupTable) -> DataFrame:
    return get_latest_runs(get_carriers_with_days(filter_by_runs(store, candidates)))


def _filter_by_plants(store: Store, plants: Sequence[str]) -> Store:
    matches_plant = F.col("werk").isin(get_plant_code_variants(plants))
    return replace(
        _apply_filter(store, matches_plant),
        carriers=store.carriers.filter(matches_plant),
    )


def _filter_by_run_times(store: Store, run_times: Sequence[datetime]) -> Store:
    """Filter by run time, skipping files by their statistics and pruning partitions where these are known."""

    def filter_by_partition_time(df: DataFrame) -> DataFrame:
        parsed = df.withColumn(
            "_folder_time", parse_utc_timestamp("laufdatum", RUN_TIME_FORMAT)
        )
        return parsed.filter(is_timestamp_in("_folder_time", run_times)).drop(
            "_folder_time"
        )

    store = _apply_filter(store, is_timestamp_in("laufdatum_ts", run_times))
    if store.folders is not None:
        return _apply_filter(
            store,
            LookupTable(store.folders).covers("laufdatum")
            | F.col("laufdatum").isNull(),
        )
    if store.folders_name_times:
        return replace(
            store,
            runs=filter_by_partition_time(store.runs),
            quantities=filter_by_partition_time(store.quantities),
        )
    return store


def _apply_filter(store: Store, condition: Column) -> Store:
    partitions = None if store.folders is None else store.folders.filter(condition)
    runs = store.runs.filter(condition)
    quantities = store.quantities.filter(condition)
    return replace(store, runs=runs, quantities=quantities, folders=partitions)
