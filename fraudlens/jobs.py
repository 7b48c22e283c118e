"""Runnable jobs: each takes a session and the folder holding the raw tables
and returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls. They only read
inputs and hand them to the plan functions in ``fraudlens.plans``; jobs that
write tables put them in a new folder under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datetime import date

from pyspark.sql import functions as F

from fraudlens.plans import (
    activity,
    amounts,
    card_features,
    cleaning,
    gate,
    hotspots,
    label_updates,
    layout,
    live_scores,
    merchants,
    mix_drift,
    model,
    quality,
    refresh,
    reports,
    restatement,
    rings,
    sketches,
    training_table,
)
from fraudlens.session import work_dir
from fraudlens.sources import warehouse
from fraudlens.streaming import jobs as streams
from fraudlens.sources.tables import RAW_TABLES, REFRESH_TABLES, read_table, table_path


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Fraud-rate reports.


def fraud_rate_overall(spark: SparkSession, root: str) -> DataFrame:
    """Overall labelled count, fraud count and fraud rate."""
    return reports.fraud_rate_overall(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 merchant categories by rate, 1000+ labelled rows each."""
    return reports.fraud_rate_by_category(*_t(spark, root, "transactions", "fraud_labels", "mcc_codes"))


def fraud_rate_by_category_code(spark: SparkSession, root: str) -> DataFrame:
    """Rate per category code with its description."""
    return reports.fraud_rate_by_category_code(*_t(spark, root, "transactions", "fraud_labels", "mcc_codes"))


def fraud_rate_by_card(spark: SparkSession, root: str) -> DataFrame:
    """Rate per card brand and type."""
    return reports.fraud_rate_by_card(*_t(spark, root, "transactions", "fraud_labels", "cards"))


def fraud_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 merchant states by rate, 1000+ labelled rows each."""
    return reports.fraud_rate_by_state(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rate per hour of day."""
    return reports.fraud_rate_by_hour(*_t(spark, root, "transactions", "fraud_labels"))


def monthly_fraud_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rate with a running fraud count."""
    return reports.monthly_fraud_trend(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 merchants by rate, 1000+ labelled rows each."""
    return reports.fraud_rate_by_merchant(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 merchant cities by rate, 1000+ labelled rows each."""
    return reports.fraud_rate_by_city(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_use_chip(spark: SparkSession, root: str) -> DataFrame:
    """Rate per payment method."""
    return reports.fraud_rate_by_use_chip(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_error_type(spark: SparkSession, root: str) -> DataFrame:
    """Rate per authorisation error kind."""
    return reports.fraud_rate_by_error_type(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rate per weekday and hour."""
    return reports.fraud_rate_by_weekday_hour(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_amount_band(spark: SparkSession, root: str) -> DataFrame:
    """Rate per amount band."""
    return reports.fraud_rate_by_amount_band(*_t(spark, root, "transactions", "fraud_labels"))


def fraud_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Rate per holder age band and gender."""
    return reports.fraud_rate_by_age_band(*_t(spark, root, "transactions", "fraud_labels", "users"))


def fraud_rate_by_credit_score_band(spark: SparkSession, root: str) -> DataFrame:
    """Rate per holder credit score band."""
    return reports.fraud_rate_by_credit_score_band(*_t(spark, root, "transactions", "fraud_labels", "users"))


def fraud_rate_by_card_traits(spark: SparkSession, root: str) -> DataFrame:
    """Rate per chip presence, dark-web exposure and card type."""
    return reports.fraud_rate_by_card_traits(*_t(spark, root, "transactions", "fraud_labels", "cards"))


def fraud_rate_by_pin_age(spark: SparkSession, root: str) -> DataFrame:
    """Rate per years since the PIN was last changed."""
    return reports.fraud_rate_by_pin_age(*_t(spark, root, "transactions", "fraud_labels", "cards"))


def fraud_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rate per calendar year."""
    return reports.fraud_rate_by_year(*_t(spark, root, "transactions", "fraud_labels"))


def daily_fraud_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled and fraud counts per day."""
    return reports.daily_fraud_counts(*_t(spark, root, "transactions", "fraud_labels"))


def category_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts by category and month with subtotals and a grand total."""
    return reports.category_month_rollup(*_t(spark, root, "transactions", "fraud_labels", "mcc_codes"))


def state_use_chip_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per state, counts pivoted by payment method."""
    return reports.state_use_chip_pivot(*_t(spark, root, "transactions", "fraud_labels"))


def amount_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Amount profile per flag with an approximate median."""
    return amounts.amount_by_label(*_t(spark, root, "transactions", "fraud_labels"))


def amount_by_label_exact(spark: SparkSession, root: str) -> DataFrame:
    """Amount profile per flag with the exact lower median."""
    return amounts.amount_by_label_exact(*_t(spark, root, "transactions", "fraud_labels"))


# Data quality.


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Labelled, unlabelled and orphan id counts with the coverage rate."""
    return quality.label_coverage(*_t(spark, root, "transactions", "fraud_labels"))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once and whether their copies agree."""
    return quality.duplicate_transactions(*_t(spark, root, "transactions"))


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id."""
    return quality.dedupe_transactions(*_t(spark, root, "transactions"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions dated over a week before earlier arrivals."""
    return quality.late_arrivals(*_t(spark, root, "transactions"))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with disagreeing or unreadable labels."""
    return quality.label_conflicts(*_t(spark, root, "fraud_labels"))


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled ids that match no transaction."""
    return quality.orphan_labels(*_t(spark, root, "transactions", "fraud_labels"))


def unknown_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card ids missing from the card table, with their activity."""
    return quality.unknown_cards(*_t(spark, root, "transactions", "cards"))


def unknown_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category codes missing from the category table."""
    return quality.unknown_categories(*_t(spark, root, "transactions", "mcc_codes"))


def card_expiry_violations(spark: SparkSession, root: str) -> DataFrame:
    """Charges after a card's expiry or before its account opened."""
    return quality.card_expiry_violations(*_t(spark, root, "transactions", "cards"))


def profile_raw_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values and text lengths of every raw column."""
    return quality.profile_raw_columns({n: read_table(spark, root, n) for n in RAW_TABLES})


# Card behaviour features.


def card_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Each charge's card activity in the preceding 24 hours."""
    return card_features.card_velocity(*_t(spark, root, "transactions"))


def card_time_since_previous(spark: SparkSession, root: str) -> DataFrame:
    """Each charge's previous charge on the card and the gap in seconds."""
    return card_features.card_time_since_previous(*_t(spark, root, "transactions"))


def card_amount_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Standard score of each amount against the card's previous 30 charges."""
    return card_features.card_amount_deviation(*_t(spark, root, "transactions"))


def card_new_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Whether each charge is the card's first at that merchant."""
    return card_features.card_new_merchant(*_t(spark, root, "transactions"))


def refund_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    """Each refund with the latest earlier purchase it refunds."""
    return card_features.refund_purchase_match(*_t(spark, root, "transactions"))


def card_fraud_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive fraud-labelled charges on a card."""
    return card_features.card_fraud_streaks(*_t(spark, root, "transactions", "fraud_labels"))


# Activity summaries.


def client_monthly_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per holder and month, net spend and its running total."""
    return activity.client_monthly_running_spend(*_t(spark, root, "transactions"))


def client_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per holder totals, active period and distinct cards and merchants."""
    return activity.client_spend_summary(*_t(spark, root, "transactions"))


def card_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per card span, active days, net amount and fraud count."""
    return activity.card_activity_summary(*_t(spark, root, "transactions", "fraud_labels"))


def merchant_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant first and last charge, count and distinct cards."""
    return activity.merchant_first_last_seen(*_t(spark, root, "transactions"))


def top_merchants_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The 100 busiest merchants with net amount and rank."""
    return activity.top_merchants_by_volume(*_t(spark, root, "transactions"))


# Quality gate, curated layout and warehouse loads.


def fraud_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    """Overall fraud rate with the gate verdict; fails outside 0.10-0.20 percent."""
    return gate.fraud_rate_gate(*_t(spark, root, "transactions", "fraud_labels"))


def _curated(spark: SparkSession, root: str) -> DataFrame:
    table = work_dir(spark, "transactions_curated")
    return spark.read.parquet(layout.build_curated(spark, read_table(spark, root, "transactions"), table))


def build_curated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Build the day-partitioned, clustered curated table and return its rows."""
    return _curated(spark, root)


def date_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """All-history range read of the curated table (no bounds given)."""
    return layout.read_range(_curated(spark, root))


def curated_matches_raw(spark: SparkSession, root: str) -> DataFrame:
    """Multiset check that the curated table holds exactly the raw rows."""
    return layout.curated_matches_raw(read_table(spark, root, "transactions"), _curated(spark, root))


def _last_year(txns: DataFrame) -> int:
    return txns.agg(F.max(F.year("date")).alias("y")).first()["y"]


def scan_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes a one-year query opens on raw against curated rows;
    the year is the latest calendar year in the data."""
    raw_path = table_path(root, "transactions")
    table = work_dir(spark, "transactions_curated")
    txns = read_table(spark, root, "transactions")
    curated_path = layout.build_curated(spark, txns, table)
    year = _last_year(txns)
    return layout.scan_footprint(spark, raw_path, curated_path, date(year, 1, 1), date(year + 1, 1, 1))


def incremental_day_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the curated table, then reload the days of the latest month."""
    txns = read_table(spark, root, "transactions")
    table = work_dir(spark, "transactions_curated")
    path = layout.build_curated(spark, txns, table)
    last = txns.agg(F.max(F.to_date("date")).alias("d")).first()["d"]
    start = date(last.year, last.month, 1)
    end = date.fromordinal(last.toordinal() + 1)
    return layout.incremental_day_load(spark, txns, path, start, end)


def publish_curated_version(spark: SparkSession, root: str) -> DataFrame:
    """Stage, gate and publish a curated version."""
    table = work_dir(spark, "transactions_curated")
    return layout.publish_curated_version(spark, *_t(spark, root, "transactions", "fraud_labels"), table)


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy the five raw inputs into a warehouse, reporting rows loaded."""
    manifest = [(table_path(root, n), n) for n in REFRESH_TABLES]
    return refresh.load_raw_tables(spark, manifest, work_dir(spark, "warehouse"))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh: load, curate and gate."""
    return refresh.refresh_warehouse(spark, root, work_dir(spark, "warehouse"))


def run_fraud_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the seven core reports as tables from one shared label join."""
    return refresh.run_fraud_reports(
        spark, *_t(spark, root, "transactions", "fraud_labels", "cards", "mcc_codes"), work_dir(spark, "warehouse")
    )


def fraud_rate_by_zip_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Rate per first three digits of the merchant's zip."""
    return reports.fraud_rate_by_zip_prefix(*_t(spark, root, "transactions", "fraud_labels"))


def monthly_fraud_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's fraud as first reported and as known after later label deliveries."""
    return restatement.monthly_fraud_restatement(*_t(spark, root, "transactions", "fraud_labels", "label_updates"))


# Label deliveries.


def flatten_label_updates(spark: SparkSession, root: str) -> DataFrame:
    """Typed label rows of the JSON deliveries; invalid payloads are written
    to a quarantine table in the work folder."""
    entries, quarantine = label_updates.flatten_label_updates(read_table(spark, root, "label_updates"))
    quarantine.write.parquet(f"{work_dir(spark, 'label_updates_quarantine')}")
    return entries


def merge_label_updates(spark: SparkSession, root: str) -> DataFrame:
    """Current label per transaction after upserting the deliveries into a
    label table that starts from the training labels."""
    labels, updates = _t(spark, root, "fraud_labels", "label_updates")
    table = work_dir(spark, "labels_current")
    label_updates.start_label_table(labels, table)
    label_updates.apply_delivery(updates, table)
    return label_updates.current_labels(spark, table)


def label_update_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch, matched entries and days from charge to delivery."""
    return label_updates.label_update_latency(*_t(spark, root, "label_updates", "transactions"))


# Typing and enrichment.


def clean_currency(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned copies of the money columns and count rejects per column."""
    out = work_dir(spark, "clean_currency")
    rows = []
    for name, cols in cleaning.MONEY_COLUMNS.items():
        rows += cleaning.write_clean_copy(read_table(spark, root, name), name, cols, f"{out}/{name}")
    return spark.createDataFrame(
        rows, "table_name string, column_name string, non_null bigint, parsed bigint, rejected bigint"
    )


def typed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions; rows with unreadable amounts go to a quarantine
    table in the work folder."""
    typed, quarantine = cleaning.typed_transactions(read_table(spark, root, "transactions"))
    quarantine.write.parquet(work_dir(spark, "transactions_quarantine"))
    return typed


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The analyst table: one typed row per transaction with its label, card,
    category and holder, written to the work folder and read back."""
    df = cleaning.enriched_transactions(*_t(spark, root, "transactions", "fraud_labels", "cards", "users", "mcc_codes"))
    path = work_dir(spark, "enriched_transactions")
    df.write.parquet(path)
    return spark.read.parquet(path)


def card_testing_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of five or more online charges minutes apart on one card."""
    return card_features.card_testing_bursts(*_t(spark, root, "transactions", "fraud_labels"))


def compromised_merchant_detection(spark: SparkSession, root: str) -> DataFrame:
    """Merchants many cards visited in the 30 days before their first fraud."""
    return card_features.compromised_merchant_detection(*_t(spark, root, "transactions", "fraud_labels"))


def card_in_two_states(spark: SparkSession, root: str) -> DataFrame:
    """Charges made in person within an hour of one in another state."""
    return card_features.card_in_two_states(read_table(spark, root, "transactions"))


def fraud_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of every alert rule against the fraud labels."""
    tables = _t(spark, root, "transactions", "fraud_labels", "cards")
    return restatement.fraud_rule_backtest(*tables, work_dir(spark, "rule_backtest"))


def fraud_rings(spark: SparkSession, root: str) -> DataFrame:
    """Defrauded cards, grouped by the merchants they shared before their first fraud."""
    return rings.fraud_rings(*_t(spark, root, "transactions", "fraud_labels"), work_dir(spark, "fraud_rings"))


def fraud_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of category, card, state and hour with far more fraud than each attribute explains."""
    tables = _t(spark, root, "transactions", "fraud_labels", "cards", "mcc_codes")
    return hotspots.fraud_hotspots(*tables, work_dir(spark, "hotspots"))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """The training table: labelled transactions with what was known when they were charged."""
    return training_table.point_in_time_features(*_t(spark, root, "transactions", "fraud_labels"), work_dir(spark, "training_table"))


def transaction_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month and attribute, how far the transactions moved away from the year before."""
    return mix_drift.transaction_mix_drift(read_table(spark, root, "transactions"))


# Merchants over time.


def build_merchant_table(spark: SparkSession, root: str) -> DataFrame:
    """The merchants' usual places and categories, stored as a warehouse table that is replaced whole."""
    found = merchants.merchant_table(*_t(spark, root, "transactions", "mcc_codes"))
    table = work_dir(spark, "merchants")
    warehouse.replace_table(spark, table, lambda path: found.write.parquet(path))
    return warehouse.read_current(spark, table)


def merchant_category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a merchant's usual category code changed."""
    return merchants.merchant_category_drift(read_table(spark, root, "transactions"))


def merchant_active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cards per merchant, month and year, from stored daily sketches."""
    path = f"{work_dir(spark, 'merchant_cards')}/daily"
    merchants.store_daily_cards(read_table(spark, root, "transactions"), path)
    return merchants.merchant_active_cards(spark, path)


# Sketches and the classifier.


def approx_distinct_cards_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, transactions and an estimate of its distinct cards."""
    return sketches.approx_distinct_cards_by_merchant(read_table(spark, root, "transactions"))


def approx_amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per merchant category."""
    return sketches.approx_amount_quantiles_by_category(*_t(spark, root, "transactions", "mcc_codes"))


def approx_heavy_hitter_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants with at least one percent of all transactions."""
    return sketches.approx_heavy_hitter_merchants(read_table(spark, root, "transactions"))


def fraud_classifier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train the fraud classifier, store it with its held-out report, and
    score every transaction."""
    tables = _t(spark, root, "transactions", "fraud_labels", "cards", "users", "mcc_codes")
    return model.fraud_classifier_scores(*tables, work_dir(spark, "fraud_model"))


# Streaming jobs, drained over the transactions (or deliveries) as they stand.


def _arrivals(root: str, name: str) -> str:
    """The stream source for a table stored as ``<name>.parquet`` in ``root``."""
    return f"{root.rstrip('/')}::{name}.parquet"


def stream_curated_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream transactions into the day-partitioned curated table, each id once."""
    work = work_dir(spark, "stream_curated")
    return streams.run_curated_ingest(spark, _arrivals(root, "transactions"), f"{work}/table", f"{work}/_checkpoint")


def stream_hourly_fraud_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly labelled and fraud counts from the transaction stream."""
    labels = read_table(spark, root, "fraud_labels")
    return streams.run_hourly_fraud_counts(spark, _arrivals(root, "transactions"), labels, work_dir(spark, "stream_hourly"))


def stream_card_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Cards with five or more charges in one ten-minute window."""
    return streams.run_card_velocity_alerts(spark, _arrivals(root, "transactions"), work_dir(spark, "stream_velocity"))


def stream_daily_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions and net amount per merchant state."""
    return streams.run_daily_state_counts(spark, _arrivals(root, "transactions"), work_dir(spark, "stream_states"))


def stream_label_update_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current delivered label per transaction, upserted as deliveries arrive."""
    return streams.run_label_update_merge(spark, _arrivals(root, "label_updates"), work_dir(spark, "stream_labels"))


def stream_fraud_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fraud scores of the charges from 2018 on, given as they arrive by a model of the years before."""
    txns, labels, cards, users = _t(spark, root, "transactions", "fraud_labels", "cards", "users")
    work, cutoff = work_dir(spark, "stream_scores"), date(2018, 1, 1)
    live_scores.train_before(txns, labels, cards, users, cutoff, f"{work}/trained")
    return streams.run_fraud_scores(spark, _arrivals(root, "transactions"), cards, users, f"{work}/trained", cutoff, f"{work}/stream")
