"""Named jobs: each takes ``(spark, base_dir)`` and returns its result DataFrame.

``base_dir`` holds the recorded input tables as ``{name}.parquet``.  The jobs
read whole tables; Catalyst prunes the columns each job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import bars, history, membership, prices, provider, records, topic_stats, universe
from tickvault.plans import archive as archive_plan
from tickvault.plans import backfill as backfill_plan
from tickvault.plans import publish as publish_plan
from tickvault.session import prepare
from tickvault.sources import listing
from tickvault.sources.tables import balanced, read_table


def _topic(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return balanced(read_table(spark, base_dir, "quote_topic"))


def _typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.typed_bars(_topic(spark, base_dir))


# --- topic decoding -------------------------------------------------------

def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight wire fields of every record as text, as the archive consumer reads them."""
    return records.decode_messages(_topic(spark, base_dir))


def typed_archive_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable record as a typed bar row."""
    return _typed(spark, base_dir)


def quarantine_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot become a bar, with the first reason.

    The run routes the topic once: usable bars and dead letters (with their
    raw text) are written to separate stores in the work folder, and the
    dead-letter store is read back.
    """
    from tickvault.session import fresh_dir

    _bars, dead = archive_plan.route_records(spark, _topic(spark, base_dir), fresh_dir(spark, "routed"))
    return spark.read.parquet(dead).select("topic", "partition", "offset", "reason")


def replay_offset_range(spark: SparkSession, base_dir: str,
                        ranges: dict[tuple[str, int], tuple[int, int]] | None = None) -> DataFrame:
    """Typed bars of chosen offset ranges; by default every partition's whole range.

    The replayed rows are written into a bar-time store, where a replay
    replaces rows of the same record and leaves all others alone; the rows
    are returned read back from that store.
    """
    topic = _topic(spark, base_dir)
    if ranges is None:
        ranges = default_replay_ranges(topic)
    from tickvault.session import fresh_dir, join_path

    store = join_path(fresh_dir(spark, "replay-target"), "store")
    replayed = F.lit(False)
    for (name, partition), (low, high) in ranges.items():
        replayed |= (F.col("topic") == name) & (F.col("partition") == partition) & F.col("offset").between(low, high - 1)
    archive_plan.write_by_bar_time(spark, records.replay_offset_range(topic, ranges), store, replayed)
    return archive_plan.read_bar_time_store(spark, store).drop("bar_date", "bar_hour")


def default_replay_ranges(topic: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
    """Each partition's whole offset range; only one summary row per partition is collected."""
    rows = topic.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    return {(r["topic"], r["partition"]): (r["lo"], r["hi"] + 1) for r in rows}


# --- analytics over typed bars -----------------------------------------------

def dedupe_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current version of each bar, the most recently ingested one."""
    return bars.dedupe_bars(_typed(spark, base_dir))


def latest_bar_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's most recent bar from the deduplicated archive."""
    return bars.latest_bar_per_symbol(bars.dedupe_bars(_typed(spark, base_dir)))


def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: spans of bar and ingest times, records and distinct bars."""
    return bars.symbol_coverage(_typed(spark, base_dir))


def conflicting_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars that the topic carries with different values."""
    return bars.conflicting_versions(_typed(spark, base_dir))


def ingest_lag(spark: SparkSession, base_dir: str, late_after: float = 86400.0) -> DataFrame:
    """Per ingest day: lag of ingest behind bar start and late arrivals."""
    return bars.ingest_lag(_typed(spark, base_dir), late_after)


def bars_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market hour: records, distinct bars and distinct symbols."""
    return bars.bars_per_hour(_typed(spark, base_dir))


def invalid_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose values contradict each other."""
    return bars.invalid_bars(_typed(spark, base_dir))


def approx_distinct_symbols_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct symbols per market hour."""
    return bars.approx_distinct_symbols_hourly(_typed(spark, base_dir))


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of ingest lag per day."""
    return bars.approx_lag_quantiles(_typed(spark, base_dir))


def approx_hot_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols carrying at least one percent of the records."""
    return bars.approx_hot_symbols(_typed(spark, base_dir))


def symbol_lookup(spark: SparkSession, base_dir: str, symbol: str = "kxq") -> DataFrame:
    """Archived bars of one symbol, the request upper-cased (default: the hot symbol)."""
    topic = records.may_carry_symbol(_topic(spark, base_dir), symbol.upper())
    return bars.symbol_lookup(records.type_wire_text(records.decode_messages(topic)), symbol)


# --- record-level views ------------------------------------------------------

def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range, count, gaps and time range per topic partition."""
    return topic_stats.partition_offsets(_topic(spark, base_dir))


def hourly_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly archive key of each record's send time."""
    return topic_stats.hourly_key(_topic(spark, base_dir))


def retry_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-identical resends and their originals."""
    return topic_stats.retry_copies(_topic(spark, base_dir))


def symbol_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols spelled more than one way."""
    return topic_stats.symbol_variants(_topic(spark, base_dir))


def field_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level field names of the messages and the kinds of their values."""
    return topic_stats.field_census(_topic(spark, base_dir))


def decode_any_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of every message parsed without a schema."""
    return topic_stats.decode_any_json(_topic(spark, base_dir))


# --- symbol universe ------------------------------------------------------------

def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "listing_pages")


def _watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "watchlist")


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base_dir, "ledger_lines")


def constituents_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each listing page's first HTML table as header -> cell maps."""
    return listing.constituents_table(_pages(spark, base_dir))


def symbol_universe(spark: SparkSession, base_dir: str, list_name: str | None = None) -> DataFrame:
    """The universe in order: a named watchlist, or the listing pages' Symbol column."""
    if list_name is not None:
        return universe.watchlist_universe(_watchlist(spark, base_dir), list_name)
    return universe.page_universe(_pages(spark, base_dir))


def normalize_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every watchlist symbol in provider form."""
    return universe.normalize_watchlist(_watchlist(spark, base_dir))


def distinct_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each watchlist's distinct symbols in first-seen order."""
    return universe.distinct_symbols(_watchlist(spark, base_dir))


def symbol_chunks(spark: SparkSession, base_dir: str, size: int = universe.DEFAULT_CHUNK) -> DataFrame:
    """Each watchlist cut into request chunks."""
    return universe.symbol_chunks(_watchlist(spark, base_dir), size)


def chunk_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request text of every watchlist chunk."""
    return universe.chunk_request(universe.symbol_chunks(_watchlist(spark, base_dir)), ["list_name"])


def universe_chunks(spark: SparkSession, base_dir: str, size: int = universe.DEFAULT_CHUNK) -> DataFrame:
    """The listed universe cut into request chunks."""
    return universe.universe_chunks(_pages(spark, base_dir), size)


def pending_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols not yet in the ledger."""
    return universe.pending_symbols(_pages(spark, base_dir), _ledger(spark, base_dir))


def ledger_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger as a set of cleaned symbols."""
    return universe.ledger_symbols(_ledger(spark, base_dir))


def watchlist_unknown_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist entries that are blank or name no listed symbol."""
    return universe.watchlist_unknown_symbols(_watchlist(spark, base_dir), _pages(spark, base_dir))


# --- provider answers -------------------------------------------------------------

def _provider_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return provider.wide_to_long(read_table(spark, base_dir, "provider_frames"), read_table(spark, base_dir, "fetch_requests"))


def provider_wide_to_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar row per quotes element of every provider answer."""
    return _provider_bars(spark, base_dir)


def drop_empty_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider bars with at least one value."""
    return provider.drop_empty_bars(_provider_bars(spark, base_dir))


def latest_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, the whole series of its latest answer."""
    return provider.latest_fetch(_provider_bars(spark, base_dir), read_table(spark, base_dir, "fetch_requests"))


def missing_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested symbols an answer did not return."""
    return provider.missing_symbols(read_table(spark, base_dir, "fetch_requests"), _provider_bars(spark, base_dir))


def fetch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: symbols requested and returned, bars with and without values."""
    return provider.fetch_counts(read_table(spark, base_dir, "fetch_requests"), _provider_bars(spark, base_dir))


def provider_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars that different answers give with different values."""
    return provider.provider_conflicts(provider.drop_empty_bars(_provider_bars(spark, base_dir)))


def publish_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each answered bar reached the topic with the same values."""
    return provider.publish_audit(provider.drop_empty_bars(_provider_bars(spark, base_dir)), _typed(spark, base_dir))


# --- history backfill --------------------------------------------------------------

def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return balanced(read_table(spark, base_dir, "chart_responses"))


def fetch_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recorded history response classified as ok, empty or error."""
    return history.fetch_outcome(_responses(spark, base_dir))


def chart_to_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar rows of every ok history response."""
    return history.chart_to_bars(_responses(spark, base_dir))


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.backfill_history(_pages(spark, base_dir), _ledger(spark, base_dir), _responses(spark, base_dir))


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span and completeness of every saved symbol's history."""
    return history.history_coverage(_history(spark, base_dir))


def ledger_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger lines the recorded runs append, in save order."""
    return history.ledger_append(_pages(spark, base_dir), _ledger(spark, base_dir), _responses(spark, base_dir))


def backfill_progress(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's progress report; by default the first recorded run."""
    responses = _responses(spark, base_dir)
    if run_id is None:
            run_id = responses.agg(F.min("run_id")).first()[0]
    return history.backfill_progress(_pages(spark, base_dir), _ledger(spark, base_dir), responses, run_id)


def history_archive_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved history against the deduplicated live archive, per symbol."""
    return history.reconcile(_history(spark, base_dir), bars.dedupe_bars(_typed(spark, base_dir)))


def backfill_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """About two years of hourly bars for every listed symbol not yet in the ledger.

    The run writes one CSV per saved symbol, then appends the saved symbols
    to a ledger and writes an i/N progress report, all in the work folder.
    """
    from tickvault.session import fresh_dir

    return backfill_plan.save_history(
        spark, _pages(spark, base_dir), _ledger(spark, base_dir), _responses(spark, base_dir), fresh_dir(spark, "backfill")
    )


def backfill_until_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay every recorded run with a persistent ledger; final state of each listed symbol."""
    return backfill_plan.backfill_until_complete(
        spark, _pages(spark, base_dir), _ledger(spark, base_dir), _responses(spark, base_dir)
    )


def symbol_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CSV per saved symbol, read back line by line."""
    return backfill_plan.symbol_csv_export(spark, _pages(spark, base_dir), _ledger(spark, base_dir), _responses(spark, base_dir))


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watchlist exported as CSV with a header and a row-index column, read back."""
    from tickvault.session import fresh_dir, join_path
    from tickvault.sinks import files

    path = join_path(fresh_dir(spark, "csv-export"), "watchlist")
    files.write_csv_with_index(_watchlist(spark, base_dir), path, ["entry_id"])
    return files.read_csv_with_index(spark, path, "entry_id bigint, list_name string, pos bigint, symbol string")


# --- producer ----------------------------------------------------------------------

def publish_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recorded provider answers as the bar messages a publish run sends (one per bar).

    The run publishes the messages (keyless) to a topic folder in the work
    folder and writes its reports beside it: requested symbols the provider
    did not return, and bar counts per request and per run.
    """
    from tickvault.session import fresh_dir, join_path

    prepare(spark)
    run = publish_plan.prepare_run(read_table(spark, base_dir, "provider_frames"), read_table(spark, base_dir, "fetch_requests"))
    out = fresh_dir(spark, "publish")
    publish_plan.publish_folder(run.messages, join_path(out, "topic"))
    run.missing.write.parquet(join_path(out, "missing_symbols"))
    run.per_request.write.parquet(join_path(out, "per_request"))
    run.per_run.write.parquet(join_path(out, "per_run"))
    return run.messages


# --- streaming ----------------------------------------------------------------------

def _topic_path(base_dir: str) -> str:
    from tickvault.sources.tables import table_path

    return table_path(base_dir, "quote_topic")


def archive_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into the hourly JSON + Parquet archive and read the Parquet copy back."""
    prepare(spark)
    return archive_plan.archive_bars(spark, _topic_path(base_dir))


def archive_batch_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive with one folder per micro-batch named by consumer and batch id."""
    prepare(spark)
    return archive_plan.archive_batch_keyed(spark, _topic_path(base_dir))


def archive_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop and restart the archive on one checkpoint; count both copies against the topic."""
    return archive_plan.archive_resume(spark, _topic(spark, base_dir))


def archive_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null message archived as compact JSON arrays, read back."""
    prepare(spark)
    return archive_plan.archive_raw(spark, _topic_path(base_dir))


def preview_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records as untruncated text, streamed from the earliest offset."""
    prepare(spark)
    return archive_plan.preview_topic(spark, _topic_path(base_dir))


def stream_typed_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed bars appended by a checkpointed stream."""
    prepare(spark)
    return archive_plan.stream_typed_bars(spark, _topic_path(base_dir))


def stream_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable records diverted by a checkpointed stream into a dead-letter store."""
    prepare(spark)
    return archive_plan.stream_quarantine(spark, _topic_path(base_dir))


def stream_dedupe_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """A bar table kept current by merging every micro-batch."""
    prepare(spark)
    return archive_plan.stream_dedupe_bars(spark, _topic_path(base_dir))


def stream_symbol_hour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running records and distinct bars per symbol and market hour."""
    prepare(spark)
    return archive_plan.stream_symbol_hour_counts(spark, _topic_path(base_dir))


def archive_by_bar_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed bars reorganised by UTC bar date and hour, read back with text partition values."""
    return archive_plan.archive_by_bar_time(spark, _topic(spark, base_dir))


# --- prices and members -----------------------------------------------------------------

def daily_price_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of prices per symbol and UTC day, from saved history where there is any, else from the archive."""
    return prices.daily_prices(_history(spark, base_dir), dedupe_bars(spark, base_dir))


def point_in_time_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each bar with the time span in which it was the known one."""
    return prices.known_versions(_typed(spark, base_dir))


def stray_bars(spark: SparkSession, base_dir: str, tolerance: float = 0.2) -> DataFrame:
    """Archived bars whose close lies far from the bars around it."""
    return prices.stray_bars(dedupe_bars(spark, base_dir), tolerance)


def sector_daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily return of each sector of the listed universe."""
    return prices.sector_returns(membership.sectors(_pages(spark, base_dir)), dedupe_bars(spark, base_dir))


def membership_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who belonged to which member list from when to when."""
    prepare(spark)
    return membership.membership_spans(read_table(spark, base_dir, "listing_snapshots"))


def bars_by_listing_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of each added or removed member before and after the change."""
    changes = membership.listing_changes(_pages(spark, base_dir), read_table(spark, base_dir, "listing_snapshots"))
    return membership.bars_around(changes, _typed(spark, base_dir))


def refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider requests that would fill the market days which listed symbols lack."""
    return membership.refetch_plan(universe.listed_symbols(_pages(spark, base_dir)), _typed(spark, base_dir))


def index_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily level of each member list as an equally weighted index of its members at the time."""
    archive = dedupe_bars(spark, base_dir)
    clean = archive.join(prices.stray_bars(archive).select("symbol", "bar_ts"), ["symbol", "bar_ts"], "left_anti")
    returns = prices.daily_returns(prices.daily_prices(_history(spark, base_dir), clean).where("close > 0"))
    return prices.index_levels(returns, membership_history(spark, base_dir))


# --- monitoring ---------------------------------------------------------------------

def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition (records lost or never written)."""
    return topic_stats.offset_gaps(_topic(spark, base_dir))


def universe_archive_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols without archived bars and archived symbols no page lists."""
    return universe.universe_archive_gaps(_pages(spark, base_dir), _typed(spark, base_dir))
