"""Report jobs: each reads a data folder and returns the report as a lazy DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file
per table (``domestic_market.parquet``, ``airports.parquet`` and so on), and
binds the published report's parameters. The underlying operators take those
parameters as arguments for other periods, carriers or thresholds.

Published parameters:

* merger screens: Bluefin Airways acquiring Zephyr Air Lines, scheduled passenger
  service (class F) from 2021 Q3 to 2022 Q2;
* carrier ranking: top ten of scheduled service in 2019 Q1 to Q3, checked against
  a filing;
* airport throughput: airport HBA in 2019.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromarket.functions.exact import mean_round2
from aeromarket.functions.periods import scope
from aeromarket.operators import concentration as conc
from aeromarket.operators import approx, curation, fares, margins, merger, merger_effect, network, overlap, quality, ranking, requests, shifts, traffic, trends
from aeromarket.operators.joins import checked_broadcast
from aeromarket.plans import incremental, views
from aeromarket.sources.storage import materialize, new_run_dir, new_version_dir, path_exists, spread_for, write_table
from aeromarket.sources.tables import market_stream, read_market, read_table
from aeromarket import streaming

ACQUIRER = "Bluefin Airways"
TARGET = "Zephyr Air Lines"
SCREEN_START, SCREEN_END = (2021, 3), (2022, 2)
SCHEDULED = "F"


def screen_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled lines of the screened period."""
    return scope(read_market(spark, data_dir), SCREEN_START, SCREEN_END, SCHEDULED)


def scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scheduled passenger lines (class exactly 'F')."""
    return read_market(spark, data_dir).where(F.col("class") == SCHEDULED)


# Airport traffic ------------------------------------------------------------


def airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departing passengers per origin airport label and carrier, all years and classes, saved as a table."""
    df = traffic.airport_volume(read_market(spark, data_dir), "origin")
    table = write_table(df, new_run_dir(spark, "airport_departures"), "airport_departures")
    return table.orderBy("origin_airport_id", "airline_id")


def airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving passengers per destination airport label and carrier, all years and classes, saved as a table."""
    df = traffic.airport_volume(read_market(spark, data_dir), "dest")
    table = write_table(df, new_run_dir(spark, "airport_arrivals"), "airport_arrivals")
    return table.orderBy("destination_airport_id", "airline_id")


def airport_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departing plus arriving passengers per carrier at airport HBA in 2019, largest first."""
    return traffic.airport_throughput(read_market(spark, data_dir), 2019, "HBA")


def airport_throughput_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_throughput_all(read_market(spark, data_dir))


def airport_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_ranking(read_market(spark, data_dir))


def carrier_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.carrier_top_airports(read_market(spark, data_dir), 10)


def hub_share_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hub_share_by_carrier(read_market(spark, data_dir), read_table(spark, data_dir, "airports"))


def airport_carrier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_carrier_concentration(scheduled(spark, data_dir))


def bidirectional_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.bidirectional_route_totals(scheduled(spark, data_dir))


def distance_band_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.distance_band_traffic(scheduled(spark, data_dir), 500)


def route_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.route_monthly_seasonality(scheduled(spark, data_dir))


def quarterly_passenger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.quarterly_passenger_totals(read_market(spark, data_dir))


def class_mix_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.class_mix_by_carrier(read_market(spark, data_dir))


# Rankings -------------------------------------------------------------------


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten carriers (code and name as stored) by scheduled passengers in 2019 Q1 to Q3."""
    lines = scope(read_market(spark, data_dir), (2019, 1), (2019, 3), SCHEDULED)
    return ranking.rank_by_volume(lines, n=10)


def carrier_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.carrier_ranking_by_year(scheduled(spark, data_dir), 10)


def carrier_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.carrier_rank_changes(scheduled(spark, data_dir))


def merged_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten carrier names by scheduled passengers in 2022 with Zephyr Air Lines folded into Bluefin Airways."""
    lines = scheduled(spark, data_dir).where(F.col("year") == 2022)
    name = merger.relabel(F.col("unique_carrier_name"), ACQUIRER, TARGET).alias("carrier_name")
    return ranking.rank_by_volume(lines, [name], 10, total_alias="passengers", rank_alias="rank")


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.busiest_routes(scheduled(spark, data_dir), 20)


def national_carrier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.national_carrier_shares(scheduled(spark, data_dir))


# Route overlap ----------------------------------------------------------------


def carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes Bluefin Airways flew in the screened period."""
    return overlap.carrier_routes(screen_scope(spark, data_dir), ACQUIRER)


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes on which both parties have lines in the screened period."""
    return overlap.route_overlap(screen_scope(spark, data_dir), ACQUIRER, TARGET)


def head_to_head_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shared routes; publishes each party's routes and the shared routes as views."""
    published = views.overlap_views(screen_scope(spark, data_dir), ACQUIRER, TARGET)
    return overlap.overlap_count(published["route_overlap"])


def pairwise_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    # Pairs and each carrier's own count both start from the served routes, so these are written once.
    served = materialize(overlap.served_routes(scheduled(spark, data_dir)), "served_routes")
    return overlap.pairwise_route_overlap(served)


def carrier_pair_overlap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter and carrier pair: shared scheduled routes, passengers on them and the change."""
    lines = scheduled(spark, data_dir).where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    volume = lines.groupBy("year", "quarter", "airline_id", *overlap.AIRPORT_ROUTE).agg(F.sum("passengers").alias("passengers"))
    volume = materialize(volume, "quarterly_route_volume")
    return overlap.carrier_pair_overlap_trend(volume, volume.select("year", "quarter"))


def carrier_route_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.carrier_route_footprint(scheduled(spark, data_dir))


def monopoly_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlap.monopoly_routes(screen_scope(spark, data_dir))


# Concentration ------------------------------------------------------------------


def route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.route_volume(screen_scope(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.market_share(conc.route_volume(screen_scope(spark, data_dir)))


def route_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.route_hhi(conc.route_volume(screen_scope(spark, data_dir)))


def overlap_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded HHI of each shared route, highest first."""
    routes = merger.merger_routes(screen_scope(spark, data_dir), ACQUIRER, TARGET)
    return routes.select("origin", "dest", F.col("pre_hhi").alias("hhi")).orderBy(F.desc_nulls_last("hhi"))


def concentration_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared routes above HHI 2500 and their percentage; publishes the screen's tables as views."""
    published = views.concentration_views(screen_scope(spark, data_dir), ACQUIRER, TARGET)
    return conc.concentration_summary(published["overlap_hhi"], 2500)


def hhi_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.hhi_band_distribution(screen_scope(spark, data_dir))


def market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.market_leaders(screen_scope(spark, data_dir))


def passenger_weighted_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.passenger_weighted_hhi(scheduled(spark, data_dir))


def route_hhi_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.route_hhi_by_quarter(scheduled(spark, data_dir))


def route_hhi_by_airport_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return conc.route_hhi_by_airport_pair(scheduled(spark, data_dir))


def route_hhi_host_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-route HHI with shares rounded to four places before squaring, as a SQL host computes it.

    Reproduces the figures of a screen run on a database whose integer division
    yields four-place decimals; compare with ``overlap_hhi``, which is exact.
    """
    vol = merger.on_shared_routes(conc.route_volume(screen_scope(spark, data_dir)), ACQUIRER, TARGET)
    return conc.host_rounded_hhi(vol).orderBy(F.desc_nulls_last("hhi"))


# Merger screens -------------------------------------------------------------------


def merged_route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.merge_carriers(screen_scope(spark, data_dir), ACQUIRER, TARGET)


def merged_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merger.merge_carriers(screen_scope(spark, data_dir), ACQUIRER, TARGET)
    return conc.market_share(merged)


def merged_route_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.merged_route_hhi(screen_scope(spark, data_dir), ACQUIRER, TARGET)


def hhi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.hhi_change(screen_scope(spark, data_dir), ACQUIRER, TARGET)


def merger_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen of Bluefin Airways acquiring Zephyr Air Lines; publishes the merger's tables as views."""
    published = views.merger_views(screen_scope(spark, data_dir), ACQUIRER, TARGET)
    return merger.merger_screen(published["hhi_change"], merger.HHI_LEVEL, merger.DELTA_LEVEL)


def merger_screen_by_airport_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bluefin Airways and Zephyr Air Lines screen with both directions of a city pair as one market."""
    change = merger.hhi_change(overlap.airport_pairs(screen_scope(spark, data_dir)), ACQUIRER, TARGET)
    return merger.merger_screen(change, merger.HHI_LEVEL, merger.DELTA_LEVEL)


def merger_affected_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.merger_affected_passengers(screen_scope(spark, data_dir), ACQUIRER, TARGET)


def merger_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    change = merger.hhi_change(screen_scope(spark, data_dir), ACQUIRER, TARGET)
    return merger.threshold_grid(change, (1800, 2500), (100, 200))


def merger_screen_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen run separately for every quarter of the table."""
    lines = scheduled(spark, data_dir).where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    routes = merger.merger_routes(lines, ACQUIRER, TARGET, group=("year", "quarter"))
    return merger.grouped_screen(routes, ["year", "quarter"])


def shared_route_hhi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: shared routes, their mean rounded HHI and the routes above 2500."""
    lines = scheduled(spark, data_dir).where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    routes = merger.merger_routes(lines, ACQUIRER, TARGET, group=("year", "quarter"))
    return routes.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("shared_routes"),
        mean_round2(F.col("pre_hhi")).alias("avg_hhi"),
        F.count_if(F.col("pre_hhi") > 2500).alias("routes_above_2500"),
    )


def pairwise_merger_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.pairwise_screen(screen_scope(spark, data_dir))


def _proposal_routes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    proposals = read_table(spark, data_dir, "merger_proposals")
    lines = merger.requested_lines(read_market(spark, data_dir), proposals)
    quarterly = materialize(merger.quarterly_carrier_volume(lines), "quarterly_carrier_volume")
    return merger.proposal_routes(quarterly, checked_broadcast(proposals)), proposals


def merger_screen_all_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merger screen for every request, each with its own parties, period, class and thresholds."""
    routes, proposals = _proposal_routes(spark, data_dir)
    return merger.proposal_screens(routes, proposals)


def proposal_route_hhi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's shared routes with HHI before, after and the change; saved partitioned by request."""
    routes, _ = _proposal_routes(spark, data_dir)
    out = routes.select(
        "proposal_id", "origin", "dest", "pre_hhi", "post_hhi", "delta_hhi",
        merger.flagged(F.col("hhi_level"), F.col("delta_level")).alias("above"),
    )
    path = new_run_dir(spark, "proposal_route_hhi_change")
    return write_table(out, path, "proposal_route_hhi_change", partition_by=["proposal_id"])


def carrier_exit_after_merger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merger request, the routes that the merged carrier gave up within four quarters."""
    quarterly = merger.quarterly_carrier_volume(read_market(spark, data_dir))
    return requests.abandoned_routes(
        materialize(quarterly, "quarterly_carrier_volume"), read_table(spark, data_dir, "merger_proposals")
    )


def merger_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merger request with its parties' carrier ids and its first problem.

    Sound requests are saved as the table ``merger_requests_accepted``, the others with
    their problem as ``merger_requests_quarantine``.
    """
    checked = requests.request_problems(
        read_table(spark, data_dir, "merger_proposals"), read_table(spark, data_dir, "carriers")
    )
    run = new_run_dir(spark, "merger_request_intake")
    sound = F.col("problem").isNull()
    accepted = write_table(checked.where(sound), f"{run}/accepted", "merger_requests_accepted")
    rejected = write_table(checked.where(~sound), f"{run}/quarantine", "merger_requests_quarantine")
    return accepted.unionByName(rejected).select("proposal_id", "acquirer_id", "target_id", "problem")


# Fares ------------------------------------------------------------------------------


def merger_low_fare_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merger request, both parties' fares on shared routes and the rise if the target disappeared."""
    return fares.low_fare_loss(
        read_table(spark, data_dir, "fare_survey"),
        read_table(spark, data_dir, "merger_proposals"),
        read_table(spark, data_dir, "carriers"),
    )


def revenue_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's estimated revenue and revenue share per route and year."""
    return fares.revenue_market_share(scheduled(spark, data_dir), read_table(spark, data_dir, "fare_survey"))


def carrier_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's revenue per passenger-mile and fare coverage per year."""
    return fares.carrier_yield(scheduled(spark, data_dir), read_table(spark, data_dir, "fare_survey"))


def fare_concentration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how fares move with concentration once distance is accounted for."""
    return fares.fare_concentration(scheduled(spark, data_dir), read_table(spark, data_dir, "fare_survey"))


def merger_fare_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merger request, how fares on shared routes changed afterwards, against similar routes it didn't touch.

    The affected routes and their matches are saved as the view ``merger_route_matches``.
    """
    carriers = read_table(spark, data_dir, "carriers")
    quarters = merger_effect.request_quarters(read_table(spark, data_dir, "merger_proposals"), carriers)
    changes = merger_effect.route_changes(scheduled(spark, data_dir), read_table(spark, data_dir, "fare_survey"), quarters, carriers)
    matches = merger_effect.match_routes(materialize(changes, "route-changes"))
    return merger_effect.fare_effect(write_table(matches, new_run_dir(spark, "merger_route_matches"), "merger_route_matches"))


def fare_error_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's mean fare per route and year with its 95% error margins."""
    return margins.fare_margins(read_table(spark, data_dir, "fare_survey"))


def traffic_latest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's traffic per route and quarter with the latest fare known by then."""
    return fares.latest_fares(scheduled(spark, data_dir), read_table(spark, data_dir, "fare_survey"))


def route_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters in which a route's traffic moved to a lastingly different level."""
    return shifts.level_shifts(scheduled(spark, data_dir))


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by year, carrier and class with all subtotals and the grand total."""
    return traffic.traffic_subtotals(read_market(spark, data_dir))


# Data quality -----------------------------------------------------------------------


def carrier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carrier_name_variants(read_market(spark, data_dir), read_table(spark, data_dir, "carriers"))


def airport_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.airport_label_conflicts(read_market(spark, data_dir), read_table(spark, data_dir, "airports"))


def carrier_code_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carrier_code_reuse(read_market(spark, data_dir))


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reference_check(
        read_market(spark, data_dir),
        read_table(spark, data_dir, "carriers"),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "load_batches"),
    )


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_report(read_market(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_line_report(read_market(spark, data_dir), 180)


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_reconciliation(read_market(spark, data_dir), read_table(spark, data_dir, "load_batches"))


def quarter_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each quarter's scheduled passengers changed as late and corrected files were loaded."""
    return quality.quarter_revisions(scheduled(spark, data_dir))


# Trends -------------------------------------------------------------------------------


def route_passenger_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.route_passenger_growth(scheduled(spark, data_dir))


def rolling_four_quarter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_four_quarter_volume(scheduled(spark, data_dir))


def route_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.route_entry_exit(scheduled(spark, data_dir), 2016, 2023)


def route_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-quarter scheduled passengers per carrier and airport-id route."""
    return trends.route_volume_forecast(scheduled(spark, data_dir), 8)


# Approximate reports ---------------------------------------------------------------


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_routes(scheduled(spark, data_dir))


def approx_carrier_airport_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_carrier_airport_reach(read_market(spark, data_dir))


def approx_route_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_route_volume_quantiles(scheduled(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_routes(scheduled(spark, data_dir), 0.001)


# Curation ---------------------------------------------------------------------------


def market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered market lines: valid lines to the curated table, the rest to quarantine.

    The delivered files are read with the declared schema (a mismatch fails the
    load) and written in one pass to a new folder of this run, partitioned by load
    status, year and quarter: ``load_status=valid`` is the curated table and
    ``load_status=rejected`` the quarantine, with the reason of each rejection. A
    stopped run leaves an uncommitted folder that no reader is handed, so a rerun
    loads every line exactly once. Returns the curated table read back.
    """
    lines = read_market(spark, data_dir)
    tagged = lines.withColumn("reason", curation.rejection_reason()).withColumn(
        "load_status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
    run = new_run_dir(spark, "market_load")
    folders = ["load_status", "year", "quarter"]
    spread_for(tagged, folders).write.mode("errorifexists").partitionBy(*folders).parquet(run)
    if path_exists(spark, f"{run}/load_status=valid"):
        curated = spark.read.schema(lines.schema).parquet(f"{run}/load_status=valid").select(*lines.columns)
    else:  # no line is valid
        curated = spark.createDataFrame([], lines.schema)
    curated.createOrReplaceTempView("market_curated")
    stored = tagged.drop("load_status").schema
    if path_exists(spark, f"{run}/load_status=rejected"):
        rejected = spark.read.schema(stored).parquet(f"{run}/load_status=rejected")
    else:
        rejected = spark.createDataFrame([], stored)
    rejected.createOrReplaceTempView("market_quarantine")
    return curated


def market_conformed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every line conformed to the carrier and airport lookups, written partitioned by year.

    With ``target``, a folder of the caller's, the table there is replaced: each run writes
    a new version, and readers take the newest complete one (``storage.versions``).
    Without it the table lies in a new folder below the shared one.
    """
    conformed = curation.conform(
        read_market(spark, data_dir),
        read_table(spark, data_dir, "carriers"),
        read_table(spark, data_dir, "airports"),
    )
    path = new_version_dir(target) if target else new_run_dir(spark, "market_conformed")
    return write_table(conformed, path, "market_conformed", ["year"])


def current_market_snapshot(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The market table as currently stated: restated lines replaced by the latest batch's.

    The snapshot is a stored table. With the ``state_dir`` of an earlier run, only batches
    delivered since are read in full, and their lines replace the stored ones of their keys.
    """
    lines = read_market(spark, data_dir)
    state = state_dir or new_run_dir(spark, "current_market_snapshot")
    batches = read_table(spark, data_dir, "load_batches")
    if incremental.BatchLedger(spark, state).committed_runs():
        ledger = incremental.apply_batches(spark, lines, batches, state, build=lambda tagged: tagged)
        incremental.compact(ledger, lines.schema, curation.current_snapshot, min_groups=1)
    else:  # all batches are one group, stored as the snapshot that it is
        ledger = incremental.apply_batches(spark, lines, batches, state, build=curation.current_snapshot, group_size=incremental.ONE_GROUP)
    return incremental.read_applied(ledger, lines.schema)


def corrected_merger_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bluefin Airways and Zephyr Air Lines screen over the current snapshot instead of all lines."""
    # Year and class belong to the key of a restatement, so both can be chosen first; quarter doesn't.
    years = F.col("year").between(SCREEN_START[0], SCREEN_END[0])
    snapshot = curation.current_snapshot(scheduled(spark, data_dir).where(years))
    scoped = scope(snapshot, SCREEN_START, SCREEN_END, SCHEDULED)
    change = merger.hhi_change(scoped, ACQUIRER, TARGET)
    return merger.merger_screen(change, merger.HHI_LEVEL, merger.DELTA_LEVEL)


# Incremental loading ----------------------------------------------------------------


def incremental_batch_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_groups: int | None = None
) -> DataFrame:
    """Apply every delivered batch to a curated table once, in load order; report each listed batch.

    The curated table is published as the view ``market_curated_batches``. A run that is
    given the ``state_dir`` of an earlier one goes on where that one stopped.
    """
    lines = read_market(spark, data_dir)
    batches = read_table(spark, data_dir, "load_batches")
    state = state_dir or new_run_dir(spark, "incremental_batch_merge")
    ledger = incremental.apply_batches(
        spark, lines, batches, state, build=lambda tagged: tagged, max_groups=max_groups
    )
    incremental.read_applied(ledger, lines.schema).createOrReplaceTempView("market_curated_batches")
    return incremental.batch_report(ledger, batches)


def route_volume_refresh(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_groups: int | None = None
) -> DataFrame:
    """The route, carrier and quarter passenger table after every delivered batch has been applied.

    A run that is given the ``state_dir`` of an earlier one goes on where that one stopped.
    """
    lines = read_market(spark, data_dir)
    state = state_dir or new_run_dir(spark, "route_volume_refresh")
    # A run's batches are committed together, so without a limit a touched key is stored once for all of them.
    ledger = incremental.apply_batches(
        spark, lines, read_table(spark, data_dir, "load_batches"), state, build=incremental.route_volume_delta,
        group_size=incremental.ONE_GROUP if max_groups is None else incremental.GROUP_SIZE, max_groups=max_groups,
    )
    schema = incremental.route_volume_delta(lines).schema
    incremental.compact(ledger, schema, incremental.route_volume_fold)
    folded = len(incremental.applied_folders(ledger)) == 1
    return incremental.route_volume_table(incremental.read_applied(ledger, schema), folded=folded)


# Route network -----------------------------------------------------------------------


def airport_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the groups of airports joined by scheduled routes in either direction."""
    return network.connected_airports(network.flown_links(read_market(spark, data_dir)))


def hub_leg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the fewest scheduled legs from each hub to every airport it reaches."""
    links = network.flown_links(read_market(spark, data_dir))
    hubs = read_table(spark, data_dir, "airports").where(F.col("is_hub"))
    return network.hub_legs(links, hubs)


# Streaming monitors ------------------------------------------------------------------
# Each reads the market table as a stream, runs until it has caught up with it and
# returns the monitor's current table; its checkpoint and sinks live in ``state_dir``, from
# which a later run goes on, or in a new folder.


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # A glob, so that the table stored as one file or as a folder of parts both stream.
    return market_stream(spark, f"{data_dir.rstrip('/')}/domestic_market*.parquet")


def streaming_carrier_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or new_run_dir(spark, "streaming_carrier_totals")
    return streaming.carrier_totals(_lines_stream(spark, data_dir), state)


def streaming_route_hhi(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or new_run_dir(spark, "streaming_route_hhi")
    return streaming.route_hhi(_lines_stream(spark, data_dir), state)


def streaming_merger_screen(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or new_run_dir(spark, "streaming_merger_screen")
    return streaming.merger_screen(
        _lines_stream(spark, data_dir), state, ACQUIRER, TARGET, SCREEN_START, SCREEN_END, SCHEDULED
    )


def streaming_route_volume_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or new_run_dir(spark, "streaming_route_volume_refresh")
    return streaming.route_volume(_lines_stream(spark, data_dir), state)


def streaming_batch_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or new_run_dir(spark, "streaming_batch_monitor")
    batches = read_table(spark, data_dir, "load_batches")
    return streaming.batch_monitor(_lines_stream(spark, data_dir), batches, state)


def streaming_load_month_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or new_run_dir(spark, "streaming_load_month_totals")
    return streaming.load_month_totals(_lines_stream(spark, data_dir), state)

