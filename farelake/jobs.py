"""Runnable jobs: each takes a Spark session and a warehouse folder.

The folder holds the RAW trip table, the RAW zone table and the audit
inputs as Parquet datasets (see :mod:`farelake.sources.tables`).  Each job
returns a DataFrame; jobs whose purpose is to maintain stored tables write
them first and return what they report.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from farelake.config import DEFAULT_CONFIG, RunConfig
from farelake.plans import approx, audits, drift, enrichment, fleet, graph, learning, loading, marts, quality, reissues, reports, runs, upkeep
from farelake.plans.model import StoredTripModel, TripModel
from farelake.session import checkpoint_root, configure
from farelake.sources.store import Warehouse
from farelake.sources.tables import TableFolder


# A folder of RAW tables to derive everything from, or a warehouse to read as stored.
Source = str | Warehouse


def trip_model(spark: SparkSession, source: Source, config: RunConfig = DEFAULT_CONFIG) -> TripModel:
    """The trip model of a source.

    A folder of RAW tables is flagged and deduplicated lazily.  A
    :class:`Warehouse` is read as its runs stored it; months of the project
    range that RAW holds but no run has flagged are an error, since reports
    would silently lack them.
    """
    if not isinstance(source, Warehouse):
        return derived_model(spark, source, config)
    configure(spark)
    model = StoredTripModel(spark, source, config)
    loaded = quality.gate_month_loaded(spark, model.raw_trips, config.months()).where("passed")
    flagged = {row["source_file_month"] for row in model.flagged.select("source_file_month").distinct().collect()}
    missing = sorted(str(row["month"]) for row in loaded.collect() if row["month"] not in flagged)
    if missing:
        raise ValueError(f"these months are loaded but not processed: {', '.join(missing)}")
    return model


def derived_model(spark: SparkSession, source: Source, config: RunConfig = DEFAULT_CONFIG) -> TripModel:
    """The trip model derived from RAW, whatever is stored."""
    configure(spark)
    if isinstance(source, Warehouse):
        return TripModel(spark, source.read("raw_trips"), source.read("raw_zones"), config)
    tables = TableFolder(spark, source)
    return TripModel(spark, tables.raw_trips(), tables.raw_zones(), config)


def stage_trips(spark: SparkSession, folder: Source) -> DataFrame:
    """Every RAW trip row renamed and typed."""
    return trip_model(spark, folder).staged


def stage_zones(spark: SparkSession, folder: Source) -> DataFrame:
    """Every RAW zone row renamed and typed."""
    return trip_model(spark, folder).staged_zones


def dim_zone(spark: SparkSession, folder: Source) -> DataFrame:
    """The zone dimension."""
    return trip_model(spark, folder).dim_zone


def top_demand(spark: SparkSession, folder: Source) -> DataFrame:
    """The ten busiest pickup zone, hour and payment groups over the project range."""
    m = trip_model(spark, folder)
    return marts.top_demand(m.fact, m.dim_zone, m.dim_payment_type, m.config.start_month, m.config.end_month)


def mart_daily_revenue(spark: SparkSession, folder: Source) -> DataFrame:
    """Daily revenue by payment label; replaces the stored mart."""
    m = trip_model(spark, folder)
    return _replaced(spark, folder, "mart_daily_revenue", marts.mart_daily_revenue(m.fact, m.dim_date, m.dim_payment_type))


def mart_zone_hourly_demand(spark: SparkSession, folder: Source) -> DataFrame:
    """Demand per pickup zone, hour and weekend flag; replaces the stored mart."""
    m = trip_model(spark, folder)
    return _replaced(spark, folder, "mart_zone_hourly_demand", marts.mart_zone_hourly_demand(m.fact, m.dim_zone))


def mart_data_quality(spark: SparkSession, folder: Source) -> DataFrame:
    """Rows per file and status; replaces the stored mart."""
    return _replaced(spark, folder, "mart_data_quality", marts.mart_data_quality(trip_model(spark, folder).flagged))


def duplicate_trip_groups(spark: SparkSession, folder: Source) -> DataFrame:
    """Groups of valid twins with copy, file and load counts."""
    return reports.duplicate_trip_groups(trip_model(spark, folder).flagged)


def late_pickup_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Rows rejected for a pickup outside their file's month, by actual month."""
    return reports.late_pickup_report(trip_model(spark, folder).flagged)


def unknown_code_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Fact trips whose codes have no dimension row."""
    m = trip_model(spark, folder)
    return reports.unknown_code_report(m.fact, m.dim_vendor, m.dim_rate_code, m.dim_payment_type, m.dim_zone)


def total_amount_reconciliation(spark: SparkSession, folder: Source) -> DataFrame:
    """Valid trips whose total differs from the sum of its parts."""
    return reports.total_amount_reconciliation(trip_model(spark, folder).enriched)


def zone_pair_flows(spark: SparkSession, folder: Source) -> DataFrame:
    """Origin-destination matrix over the fact."""
    return reports.zone_pair_flows(trip_model(spark, folder).fact)


def revenue_by_vendor_month(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips and money per month and vendor."""
    m = trip_model(spark, folder)
    return reports.revenue_by_vendor_month(m.fact, m.dim_vendor)


def revenue_by_rate_code(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips and money per rate code."""
    m = trip_model(spark, folder)
    return reports.revenue_by_rate_code(m.fact, m.dim_rate_code)


def dropoff_zone_hourly_demand(spark: SparkSession, folder: Source) -> DataFrame:
    """Arrivals per drop-off zone, hour and weekend flag."""
    m = trip_model(spark, folder)
    return reports.dropoff_zone_hourly_demand(m.fact, m.dim_zone)


def hour_of_week_demand(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips per weekday and hour."""
    return reports.hour_of_week_demand(trip_model(spark, folder).fact)


def monthly_kpis(spark: SparkSession, folder: Source) -> DataFrame:
    """Headline figures per month."""
    return reports.monthly_kpis(trip_model(spark, folder).fact)


def airport_trip_summary(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips from and to airports per month."""
    m = trip_model(spark, folder)
    return reports.airport_trip_summary(m.fact, m.dim_zone)


def top_zones_per_hour(spark: SparkSession, folder: Source) -> DataFrame:
    """The three busiest pickup zones of each hour."""
    m = trip_model(spark, folder)
    return reports.top_zones_per_hour(m.fact, m.dim_zone)


def daily_revenue_running_total(spark: SparkSession, folder: Source) -> DataFrame:
    """Daily revenue with running totals."""
    return reports.daily_revenue_running_total(trip_model(spark, folder).fact)


def month_over_month_zone_demand(spark: SparkSession, folder: Source) -> DataFrame:
    """Per zone and month, trips beside the previous month's."""
    m = trip_model(spark, folder)
    return reports.month_over_month_zone_demand(m.fact, m.config.start_month, m.config.end_month)


def trip_duration_histogram(spark: SparkSession, folder: Source) -> DataFrame:
    """Five-minute duration bins per month."""
    return reports.trip_duration_histogram(trip_model(spark, folder).fact)


def passenger_count_mix(spark: SparkSession, folder: Source) -> DataFrame:
    """Share of trips by passenger count per month."""
    return reports.passenger_count_mix(trip_model(spark, folder).fact)


def payment_mix_by_borough(spark: SparkSession, folder: Source) -> DataFrame:
    """Payment mix per pickup borough."""
    m = trip_model(spark, folder)
    return reports.payment_mix_by_borough(m.fact, m.dim_zone, m.dim_payment_type)


def speed_outliers(spark: SparkSession, folder: Source) -> DataFrame:
    """Valid trips faster than 60 miles per hour."""
    return reports.speed_outliers(trip_model(spark, folder).fact)


# Audit parameters of the monthly trip project.
AUDIT_AS_OF = dt.datetime(2025, 4, 22)
LOAD_HISTORY_DAYS = 14
MONTH_FILE_PATTERN = r".*yellow_tripdata_2025-0[123][.]parquet"
METERED_WAREHOUSE = "TRIPS_WH"
METERING_DAYS = 365
AUDITED_FILE = "yellow_tripdata_2025-01.parquet"


def gate_months(config: RunConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """The project's months plus the month after, whose file may be waiting."""
    return config.months() + [config.end_month]


def gate_month_loaded(spark: SparkSession, folder: Source) -> DataFrame:
    """Whether RAW holds each month's exact file."""
    m = trip_model(spark, folder)
    return quality.gate_month_loaded(spark, m.raw_trips, gate_months(m.config))


def gate_reject_rate(spark: SparkSession, folder: Source) -> DataFrame:
    """Each month's rejected share against the limit."""
    m = trip_model(spark, folder)
    return quality.gate_reject_rate(spark, m.flagged, gate_months(m.config), m.config.max_rejected_pct)


def gate_unique_trip_key(spark: SparkSession, folder: Source) -> DataFrame:
    """Trip key uniqueness over the fact and per month."""
    m = trip_model(spark, folder)
    return quality.gate_unique_trip_key(spark, m.fact.select("trip_sk", "source_file_month").checkpoint(), gate_months(m.config))


def rule_hit_counts(spark: SparkSession, folder: Source) -> DataFrame:
    """Independent rule hits per month."""
    m = trip_model(spark, folder)
    return quality.rule_hit_counts(spark, m.staged, m.config.months(), m.config)


def rule_overlap_matrix(spark: SparkSession, folder: Source) -> DataFrame:
    """How often pairs of rules hold on the same row."""
    m = trip_model(spark, folder)
    return quality.rule_overlap_matrix(m.staged, m.config)


def file_quality(spark: SparkSession, folder: Source) -> DataFrame:
    """The audited file's statuses from the quality mart."""
    return quality.file_quality(marts.mart_data_quality(trip_model(spark, folder).flagged), AUDITED_FILE)


def compare_rule_counts(spark: SparkSession, folder: Source) -> DataFrame:
    """Independent against exclusive rule counts per month."""
    m = trip_model(spark, folder)
    return quality.compare_rule_counts(spark, m.staged, m.flagged, m.config.months(), m.config)


def file_inventory(spark: SparkSession, folder: Source) -> DataFrame:
    """Files in RAW with row counts and load times."""
    return quality.file_inventory(trip_model(spark, folder).raw_trips)


def load_history(spark: SparkSession, folder: Source) -> DataFrame:
    """Recent load attempts of the monthly files."""
    configure(spark)
    ledger = TableFolder(spark, folder).load_ledger()
    return quality.load_history(ledger, quality.RAW_TRIPS_TABLE, MONTH_FILE_PATTERN, AUDIT_AS_OF, LOAD_HISTORY_DAYS)


def check_raw_contract(spark: SparkSession, folder: Source) -> DataFrame:
    """Contract checks of the RAW tables."""
    m = trip_model(spark, folder)
    return quality.check_raw_contract(m.raw_trips, m.raw_zones)


def profile_source(spark: SparkSession, folder: Source) -> DataFrame:
    """Column profile of the RAW trip table and the incoming file."""
    configure(spark)
    tables = TableFolder(spark, folder)
    return quality.profile_source({"taxi_trips": tables.raw_trips(), "trip_file_drift": tables.incoming_file()})


def code_domains(spark: SparkSession, folder: Source) -> DataFrame:
    """Observed values of the code columns."""
    return quality.code_domains(trip_model(spark, folder).raw_trips)


def profile_anomalies(spark: SparkSession, folder: Source) -> DataFrame:
    """Per-file anomaly counts."""
    return quality.profile_anomalies(trip_model(spark, folder).raw_trips)


def usage_rollup(spark: SparkSession, folder: Source) -> DataFrame:
    """Trailing-year credits of the trip warehouse."""
    configure(spark)
    metering = TableFolder(spark, folder).metering()
    return quality.usage_rollup(metering, METERED_WAREHOUSE, AUDIT_AS_OF, METERING_DAYS)


def reconcile_volumes(spark: SparkSession, folder: Source) -> DataFrame:
    """Row counts of the main tables beside expected counts."""
    m = trip_model(spark, folder)
    counts = {
        "raw_trips": m.raw_trips,
        "raw_zones": m.raw_zones,
        "flagged": m.flagged,
        "fact": m.fact,
        "mart_zone_hourly_demand": marts.mart_zone_hourly_demand(m.fact, m.dim_zone),
        "mart_data_quality": marts.mart_data_quality(m.flagged),
    }
    return quality.reconcile_volumes(counts, {"raw_zones": 265})


def _warehouse(spark: SparkSession, source: Source, kind: str = "derived") -> Warehouse:
    """The warehouse that a job's tables go to, always the same one for the same source and kind.

    Tables that no gate has checked are ``derived``, and kept apart from
    ``published`` ones.  For a folder both lie under the cluster's shared
    checkpoint folder; a given warehouse is the published one itself.
    """
    if isinstance(source, Warehouse):
        root = source.root if kind == "published" else f"{source.root}/{kind}"
    else:
        name = hashlib.md5(source.rstrip("/").encode()).hexdigest()[:12]
        root = f"{checkpoint_root(spark)}/{kind}-of-{name}"
    wh = Warehouse(spark, root)
    wh.ensure_tables()
    return wh


def _replaced(spark: SparkSession, source: Source, table: str, rows: DataFrame) -> DataFrame:
    """Replace a stored table in full and read it back."""
    wh = _warehouse(spark, source, "published" if isinstance(source, Warehouse) else "derived")
    wh.replace_table(rows, table)
    return wh.read(table)


def flag_trips(spark: SparkSession, folder: Source) -> DataFrame:
    """Flag every named month and store it in the month-partitioned flagged table."""
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    wh.replace_table(m.flagged, "flagged")
    return wh.read("flagged")


def enrich_trips(spark: SparkSession, folder: Source) -> DataFrame:
    """Flag, then store the deduplicated, enriched valid trips by month."""
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    wh.replace_table(m.flagged, "flagged")
    wh.replace_table(enrichment.enrich_trips(wh.read("flagged")), "enriched")
    return wh.read("enriched")


def trip_fact(spark: SparkSession, folder: Source) -> DataFrame:
    """Build and store the flagged, enriched and fact tables; return the fact."""
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    runs.write_all_months(wh, m.raw_trips, m.config)
    return wh.read("fact")


def rejected_trip_quarantine(spark: SparkSession, folder: Source) -> DataFrame:
    """Store every rejected row with its reason in the quarantine table."""
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    wh.replace_table(reports.rejected_trips(m.flagged), "quarantine")
    return wh.read("quarantine")


def backfill_months(spark: SparkSession, folder: Source) -> DataFrame:
    """Process the project's months in one job, gating each month on its own."""
    m = derived_model(spark, folder)
    return runs.backfill(_warehouse(spark, folder, "published"), m.raw_trips, m.raw_zones, m.config)


def rebuild_dimensions_and_marts(spark: SparkSession, folder: Source) -> DataFrame:
    """Store all months' flagged and fact rows, then rebuild the dimensions and marts."""
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    runs.write_all_months(wh, m.raw_trips, m.config)
    return runs.rebuild_dimensions_and_marts(wh, m.raw_zones, m.config)


# The name under which the not yet loaded monthly file is published.
INCOMING_FILE_NAME = "yellow_tripdata_2025-04.parquet"
ZONE_FILE_NAME = "taxi_zone_lookup.csv"
TRIP_TABLES = ["flagged", "enriched", "fact"]


def conform_drifted_file(spark: SparkSession, folder: Source) -> DataFrame:
    """The incoming monthly file bound to the RAW schema, with lineage."""
    configure(spark)
    tables = TableFolder(spark, folder)
    return loading.read_trip_file(
        spark, tables.path("trip_file_drift"), loading.load_time_now(), file_name=INCOMING_FILE_NAME
    )


def schema_drift_report(spark: SparkSession, folder: Source) -> DataFrame:
    """Column comparison of the incoming file with the RAW trip schema."""
    configure(spark)
    tables = TableFolder(spark, folder)
    return loading.schema_drift_report(tables.raw_trips(), tables.incoming_file())


def approx_fare_quantiles_by_zone(spark: SparkSession, folder: Source) -> DataFrame:
    """Median and 90th percentile fare per pickup zone from a quantile sketch."""
    return approx.approx_fare_quantiles_by_zone(trip_model(spark, folder).fact)


def approx_distinct_trip_keys(spark: SparkSession, folder: Source) -> DataFrame:
    """Estimated distinct valid trips per month."""
    return approx.approx_distinct_trip_keys(trip_model(spark, folder).flagged)


def approx_heavy_zone_pairs(spark: SparkSession, folder: Source) -> DataFrame:
    """Zone pairs carrying at least one percent of trips."""
    return approx.heavy_zone_pairs(trip_model(spark, folder).fact, 0.01)


def sampled_trip_audit(spark: SparkSession, folder: Source) -> DataFrame:
    """A reproducible one-percent sample of fact trips."""
    return approx.sample_trips(trip_model(spark, folder).fact, 0.01)


def zone_flow_rank(spark: SparkSession, folder: Source) -> DataFrame:
    """Zones ranked by PageRank over trip flows."""
    return graph.zone_flow_rank(trip_model(spark, folder).fact)


def zone_demand_clusters(spark: SparkSession, folder: Source) -> DataFrame:
    """Pickup zones clustered by 24-hour demand shape."""
    m = trip_model(spark, folder)
    return learning.zone_demand_clusters(m.fact, m.dim_zone)


def demand_forecast_zone_hour(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips per pickup zone and hour forecast for the month after the project range."""
    m = trip_model(spark, folder)
    return learning.demand_forecast(m.fact, m.dim_zone, m.config.months(), m.config.end_month)


def trip_duration_model(spark: SparkSession, folder: Source) -> DataFrame:
    """Durations of the last month predicted from the earlier months."""
    m = trip_model(spark, folder)
    months = m.config.months()
    return learning.duration_model(m.fact_checkpoint, months[:-1], months[-1])


def tip_rate_model(spark: SparkSession, folder: Source) -> DataFrame:
    """Expected card tips of the last month learned from the earlier months."""
    m = trip_model(spark, folder)
    months = m.config.months()
    return learning.tip_model(m.fact_checkpoint, months[:-1], months[-1])


def fare_anomaly_scores(spark: SparkSession, folder: Source) -> DataFrame:
    """Robust fare anomaly score of every valid trip."""
    return learning.fare_anomaly_scores(trip_model(spark, folder).fact_checkpoint)


def vendor_reject_reasons(spark: SparkSession, folder: Source) -> DataFrame:
    """Flagged rows per month, vendor and status with shares."""
    m = trip_model(spark, folder)
    return reports.vendor_reject_reasons(m.flagged, m.dim_vendor)


def zone_pair_flows_by_hour(spark: SparkSession, folder: Source) -> DataFrame:
    """Origin-destination trips per pickup hour."""
    return reports.zone_pair_flows_by_hour(trip_model(spark, folder).fact)


def zone_net_flow(spark: SparkSession, folder: Source) -> DataFrame:
    """Departures, arrivals and net arrivals per zone and hour."""
    return reports.zone_net_flow(trip_model(spark, folder).fact)


def speed_by_borough_hour(spark: SparkSession, folder: Source) -> DataFrame:
    """Mean speed and duration per pickup borough and hour."""
    m = trip_model(spark, folder)
    return reports.speed_by_borough_hour(m.fact, m.dim_zone)


def trips_in_progress(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips under way at once in every hour, on average and at the peak."""
    return fleet.trips_in_progress(trip_model(spark, folder).fact)


def fleet_placement(spark: SparkSession, folder: Source) -> DataFrame:
    """Where 180 cabs should wait in each hour of weekdays and weekends."""
    m = trip_model(spark, folder)
    return fleet.fleet_placement(m.fact, m.dim_zone, cabs=180)


def unusual_demand_days(spark: SparkSession, folder: Source) -> DataFrame:
    """Each pickup zone's trips of every project day beside its weekday's median."""
    m = trip_model(spark, folder)
    return fleet.unusual_demand_days(m.fact, m.config.start_month, m.config.end_month - dt.timedelta(days=1))


def zone_earning_potential(spark: SparkSession, folder: Source) -> DataFrame:
    """What a driver can earn from each zone on, later trips counting 0.9 as much as the one before."""
    return fleet.zone_earning_potential(trip_model(spark, folder).fact, weight=0.9)


def reissue_corrections(spark: SparkSession, folder: Source) -> DataFrame:
    """Trips that a re-issued file corrects, with what it changes."""
    return reissues.reissue_corrections(trip_model(spark, folder).flagged)


def new_file_value_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the incoming file's values have moved from the loaded ones, per column."""
    configure(spark)
    tables = TableFolder(spark, folder)
    return drift.value_shift(tables.raw_trips().drop("_source_file", "_loaded_at"), tables.incoming_file())


def refresh_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the loaded zone lookup by the file's next version and report every zone's change."""
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    runs.write_all_months(wh, m.raw_trips, m.config)
    wh.replace_table(m.raw_zones, "raw_zones")
    return upkeep.refresh_zones(wh, TableFolder(spark, folder).next_zones(), ZONE_FILE_NAME)


def table_catalogue(spark: SparkSession, folder: Source) -> DataFrame:
    """What the stored trip tables hold; those of a folder are built first."""
    if isinstance(folder, Warehouse):
        return upkeep.table_catalogue(folder, TRIP_TABLES)
    m = derived_model(spark, folder)
    wh = _warehouse(spark, folder)
    runs.write_all_months(wh, m.raw_trips, m.config)
    return upkeep.table_catalogue(wh, TRIP_TABLES)


def revenue_bridge(spark: SparkSession, folder: Source) -> DataFrame:
    """Each month's rows and revenue from all loaded rows to the published trips."""
    return audits.revenue_bridge(derived_model(spark, folder).flagged)


def vendor_feed_gaps(spark: SparkSession, folder: Source) -> DataFrame:
    """Stretches of the project range for which a vendor delivered no trips."""
    m = trip_model(spark, folder)
    return audits.vendor_feed_gaps(m.flagged, m.config.start_month, m.config.end_month)
