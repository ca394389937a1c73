"""Streaming jobs for dispensing events, enriched from the stored claims and drugs.

Each ``start_*`` function starts a query that writes to the store at ``root``; see
:func:`~claimloom.streaming.runner.start_stream` for ``root`` and ``every``. ``get_lookups`` is
called for every micro-batch, so a long-running stream can see claims loaded after it started. Each
micro-batch reads only the partitions that contain the claims it references.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.terms import ADHERENT_FILLS, LATE_AFTER_DAYS, is_approved
from claimloom.operators.joins import lookup_join
from claimloom.schema import CLAIMS, DRUGS
from claimloom.sources.scratch import materialize
from claimloom.sources.store import Change, Snapshot, TableStore
from claimloom.sources.tables import Tables
from claimloom.streaming.runner import start_stream

LATE_DELIVERIES = "late_deliveries"
PATIENT_ADHERENCE = "patient_adherence"
WAITING_EVENTS = "waiting_events"

_PATIENT_AREA_KEYS = ["patient_id", "therapy_area"]


def late_deliveries(events_df: DataFrame, tables: Tables, late_after: int) -> DataFrame:
    """Return one alert per late delivery, with null lookup columns for an unknown claim or drug."""
    late_df = events_df.filter(F.col("days_to_deliver") > late_after)
    claim_ids_df = late_df.select("claim_id").distinct()
    # An outer join cannot broadcast its preserved side, so prefilter claims to avoid their shuffle.
    claims_df = tables.around(CLAIMS, claim_ids_df).join(
        claim_ids_df, "claim_id", "left_semi"
    )
    return (
        lookup_join(
            late_df, claims_df.select("claim_id", "patient_id", "drug_id"), ["claim_id"]
        )
        .join(
            tables.drugs.select("drug_id", "brand_name", "is_cold_chain"),
            "drug_id",
            "left",
        )
        .selectExpr(
            "dispense_id",
            "claim_id",
            "delivery_method",
            "delivery_date",
            f"int(days_to_deliver) - {late_after} AS days_late",
            "patient_id",
            "brand_name",
            "is_cold_chain",
        )
    )


def start_late_deliveries(
    events_df: DataFrame,
    get_lookups: Callable[[], Tables],
    root: str,
    late_after: int = LATE_AFTER_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert to ``late_deliveries`` for each late delivery, exactly once."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> dict[str, Snapshot]:
        alerts_df = late_deliveries(batch_df, get_lookups(), late_after)
        return store.write(store.appending(LATE_DELIVERIES, alerts_df))

    empty_snapshot = Snapshot.like(
        late_deliveries(_create_empty_df(events_df), get_lookups(), late_after)
    )
    return start_stream(
        events_df, root, {LATE_DELIVERIES: empty_snapshot}, process_batch, every
    )


def start_patient_adherence(
    events_df: DataFrame,
    get_lookups: Callable[[], Tables],
    root: str,
    min_fills: int = ADHERENT_FILLS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain fill counts per patient and therapy area in ``patient_adherence``.

    ``adherent_since`` is the date of the fill that reached ``min_fills``. A late-arriving event can
    move it earlier, so each row also stores up to ``min_fills`` dates in ``earliest_dates``. These
    rows are mergeable partial aggregates, so the stored table is the only state needed.

    Events whose claim is not yet loaded, not yet approved, or for an unknown drug are buffered in
    ``waiting_events``. They are retried with the next micro-batch or on restart whenever the claims
    or drugs have changed.
    """

    def aggregate_daily_fills(enriched_df: DataFrame) -> DataFrame:
        return (
            enriched_df.filter("is_fill")
            .groupBy(*_PATIENT_AREA_KEYS, F.col("service_date").alias("last_fill_date"))
            .agg(F.sum("fills").alias("total_fills"))
            .withColumn(
                "earliest_dates",
                F.expr(
                    f"array_repeat(last_fill_date, int(least(total_fills, {min_fills})))"
                ),
            )
        )

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        sorted_dates = F.sort_array(F.flatten(F.collect_list("earliest_dates")))
        return (
            partials_df.groupBy(*_PATIENT_AREA_KEYS)
            .agg(
                F.sum("total_fills").alias("total_fills"),
                F.max("last_fill_date").alias("last_fill_date"),
                F.slice(sorted_dates, 1, min_fills).alias("earliest_dates"),
            )
            .withColumn("is_adherent", F.col("total_fills") >= min_fills)
            .withColumn("adherent_since", F.get("earliest_dates", min_fills - 1))
        )

    def process_batch(batch_df: DataFrame, store: TableStore) -> dict[str, Snapshot]:
        tables = get_lookups()
        pending_df = store.read(WAITING_EVENTS)
        lookup_version = tables.version(CLAIMS, DRUGS)
        should_retry = lookup_version is None or _lookups_changed(pending_df, tables)
        counts_df = batch_df.selectExpr("claim_id", "1L AS fills")
        counts_df = (
            counts_df.union(pending_df.drop("tried_at")) if should_retry else counts_df
        )
        enriched_df = materialize(_match_claims(counts_df, tables), "fills")
        unmatched_df = enriched_df.filter("is_fill IS NULL").select(
            "claim_id", "fills", F.lit(lookup_version).cast("bigint").alias("tried_at")
        )
        fills_df = aggregate_daily_fills(enriched_df)
        key_lookup = store.locate(
            PATIENT_ADHERENCE, enriched_df.filter("is_fill").select(*_PATIENT_AREA_KEYS)
        )
        return store.write(
            key_lookup.replaced_by(
                merge_aggregates(
                    key_lookup.rows.select(*fills_df.columns).unionByName(fills_df)
                )
            ),
            (Change if should_retry else store.appending)(WAITING_EVENTS, unmatched_df),
        )

    empty_events_df = _create_empty_df(events_df)
    store = TableStore(events_df.sparkSession, root)
    is_resumed = WAITING_EVENTS in store.snapshots
    if is_resumed and _lookups_changed(store.read(WAITING_EVENTS), get_lookups()):
        store.commit(process_batch(empty_events_df, store))
    empty_fills_df = aggregate_daily_fills(
        _match_claims(empty_events_df.withColumn("fills", F.lit(1)), get_lookups())
    )
    initial_snapshots = {
        PATIENT_ADHERENCE: Snapshot.like(merge_aggregates(empty_fills_df)),
        WAITING_EVENTS: Snapshot("claim_id string, fills bigint, tried_at bigint"),
    }
    return start_stream(events_df, root, initial_snapshots, process_batch, every)


def _match_claims(counts_df: DataFrame, tables: Tables) -> DataFrame:
    """Sum ``fills`` per claim and left join the patient, therapy area and service date.

    ``is_fill`` is true for approved claims with a known drug, and null otherwise.
    """
    claim_fills_df = counts_df.groupBy("claim_id").agg(F.sum("fills").alias("fills"))
    approved_claims_df = (
        tables.around(CLAIMS, counts_df.select("claim_id"))
        .filter(is_approved())
        .join(tables.drugs.select("drug_id", "therapy_area"), "drug_id")
        .select(
            "claim_id",
            *_PATIENT_AREA_KEYS,
            "service_date",
            F.lit(True).alias("is_fill"),
        )
    )
    return claim_fills_df.join(approved_claims_df, "claim_id", "left")


def _lookups_changed(pending_df: DataFrame, tables: Tables) -> bool:
    """Return whether claims or drugs have changed since the pending events were last tried.

    All pending events were last tried against the same version, so checking one is enough.
    """
    event = pending_df.first()
    return event is not None and event.tried_at != tables.version(CLAIMS, DRUGS)


def _create_empty_df(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet()
