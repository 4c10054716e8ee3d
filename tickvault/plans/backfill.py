"""History backfill runs with a persistent ledger and one CSV per saved symbol.

One run: read the ledger the previous run left, take the listed symbols not
in it, pick each one's first ok response of this run, write its CSV
(replacing an older file of that symbol), then append the new symbols to the
ledger.  The ledger is appended only after the CSV write has committed, so a
failed run leaves those symbols pending and the next run requests them again.

Responses are recorded answers of the history endpoint; decoding them is a
Spark job, so runs never re-fetch (a task retry cannot cause a second request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.operators import history, universe
from tickvault.session import fresh_dir, join_path
from tickvault.sinks import files

CSV_VALUES = ["open", "high", "low", "close", "volume"]
CSV_SCHEMA = "timestamp string, open double, high double, low double, close double, volume bigint, symbol string"


def write_symbol_csvs(bars: DataFrame, base: str) -> None:
    """One CSV per symbol under ``symbol=<s>``: bar time first, header, no symbol column.

    All rows of a symbol go to one task and are sorted by bar time; dynamic
    partition overwrite replaces a symbol's older file and leaves others alone.
    """
    out = bars.select(
        "symbol",
        F.date_format("bar_ts", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        *CSV_VALUES,
        "bar_ts",
    )
    ordered = out.repartition("symbol").sortWithinPartitions("symbol", "bar_ts").drop("bar_ts")
    files.write_partitions(ordered, base, ["symbol"], "csv", {"header": "true", "nullValue": "", "emptyValue": ""})


def read_symbol_csvs(spark: SparkSession, base: str) -> DataFrame:
    """CSV files read back: symbol from the folder name, line numbered from 1 per file."""
    rows = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("basePath", base)
        .csv(join_path(base, "symbol=*"))
        .withColumn("_file", F.input_file_name())
        .withColumn("_n", F.monotonically_increasing_id())
    )
    line = F.row_number().over(Window.partitionBy("symbol", "_file").orderBy("_n"))
    return rows.select("symbol", line.cast("bigint").alias("line"), "timestamp", *CSV_VALUES)


def ledger_path(state_dir: str) -> str:
    return join_path(state_dir, "ledger")


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """All ledger lines written so far (initial lines and every run's appends)."""
    return spark.read.schema("line string").text(join_path(ledger_path(state_dir), "*"))


def seed_ledger(ledger_lines: DataFrame, state_dir: str) -> None:
    """Start a ledger from existing lines, in line order."""
    ordered = ledger_lines.orderBy("line_no").select(F.col("line").alias("value"))
    ordered.write.mode("overwrite").text(join_path(ledger_path(state_dir), "run=initial"))


def run_once(spark: SparkSession, pages: DataFrame, outcome: DataFrame, responses: DataFrame, state_dir: str,
             csv_base: str, run_id: int) -> DataFrame:
    """Execute one backfill run; returns the symbols it saved with their response."""
    ledger = read_ledger(spark, state_dir)
    pending = universe.pending_symbols(pages, ledger)
    this_run = outcome.where(F.col("run_id") == run_id)
    chosen = history.first_ok_per_symbol(this_run, pending)
    picked = responses.join(chosen.select("response_id"), "response_id", "left_semi")
    bars = history.chart_to_bars(picked).select("symbol", "bar_ts", *CSV_VALUES)
    write_symbol_csvs(bars, csv_base)
    appended = chosen.orderBy("requested_at", "response_id").select(F.col("symbol").alias("value"))
    appended.write.mode("overwrite").text(join_path(ledger_path(state_dir), f"run={run_id}"))
    return chosen.withColumn("saved_in", F.lit(run_id))


def backfill_until_complete(spark: SparkSession, pages: DataFrame, ledger_lines: DataFrame,
                            responses: DataFrame) -> DataFrame:
    """Replay every recorded run in order with a persistent ledger; final state per listed symbol."""
    state_dir = fresh_dir(spark, "backfill")
    csv_base = join_path(state_dir, "csv")
    seed_ledger(ledger_lines, state_dir)
    outcome = history.outcomes(responses).cache()
    run_ids = [r[0] for r in outcome.select("run_id").distinct().orderBy("run_id").collect()]
    for run_id in run_ids:
        run_once(spark, pages, outcome, responses, state_dir, csv_base, run_id)
    outcome.unpersist()
    initial = universe.ledger_symbols(ledger_lines).withColumn("in_ledger", F.lit(True))
    saved = spark.read.schema("value string").text(join_path(ledger_path(state_dir), "run=*")).withColumn(
        "_run", F.regexp_extract(F.input_file_name(), r"run=([^/]+)", 1)
    ).where(F.col("_run") != "initial").select(F.col("value").alias("symbol"), F.col("_run").cast("bigint").alias("run_id"))
    listed = universe.listed_symbols(pages).select("symbol")
    joined = listed.join(initial, "symbol", "left").join(saved, "symbol", "left")
    state = F.when(F.col("in_ledger"), "ledger").when(F.col("run_id").isNotNull(), "saved").otherwise("pending")
    return joined.select(
        "symbol", state.alias("state"),
        F.when(~F.coalesce(F.col("in_ledger"), F.lit(False)), F.col("run_id")).alias("run_id"),
    )


def symbol_csv_export(spark: SparkSession, pages: DataFrame, ledger_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Write the backfilled history as one CSV per symbol and return the files read back."""
    base = join_path(fresh_dir(spark, "history-csv"), "csv")
    write_symbol_csvs(history.backfill_history(pages, ledger_lines, responses), base)
    return read_symbol_csvs(spark, base)


def save_history(spark: SparkSession, pages: DataFrame, ledger_lines: DataFrame, responses: DataFrame,
                 state_dir: str) -> DataFrame:
    """Backfill every listed, unfinished symbol from its first ok response, with side effects.

    Writes one CSV per saved symbol under ``{state_dir}/csv``, then appends the
    saved symbols to the ledger under ``{state_dir}/ledger`` (after the CSVs
    have committed), and writes an ``i/N`` report per listed symbol under
    ``{state_dir}/report``.  The bars are decoded once, into ``{state_dir}/bars``;
    the files and the returned rows come from there.
    """
    seed_ledger(ledger_lines, state_dir)
    outcome = history.outcomes(responses)
    pending = universe.pending_symbols(pages, ledger_lines)
    chosen = history.first_ok_per_symbol(outcome, pending).cache()
    picked = responses.join(chosen.select("response_id"), "response_id", "left_semi")
    bars = history.chart_to_bars(picked).select("symbol", "bar_ts", *CSV_VALUES)
    bars_path = join_path(state_dir, "bars")
    bars.write.mode("overwrite").parquet(bars_path)
    bars = spark.read.schema(bars.schema).parquet(bars_path)
    write_symbol_csvs(bars, join_path(state_dir, "csv"))
    appended = chosen.orderBy("requested_at", "response_id").select(F.col("symbol").alias("value"))
    appended.write.mode("overwrite").text(join_path(ledger_path(state_dir), "run=all"))
    listed = universe.listed_symbols(pages)
    finished = universe.ledger_symbols(ledger_lines).withColumn("in_ledger", F.lit(True))
    saved = chosen.select("symbol", F.lit(True).alias("saved"))
    n = listed.agg(F.count(F.lit(1))).scalar()
    report = listed.join(finished, "symbol", "left").join(saved, "symbol", "left").select(
        F.concat((F.col("pos") + 1).cast("string"), F.lit("/"), n.cast("string")).alias("progress"),
        "symbol",
        F.when(F.col("in_ledger"), "skipped").when(F.col("saved"), "saved").otherwise("no_data").alias("outcome"),
    )
    report.write.mode("overwrite").json(join_path(state_dir, "report"))
    chosen.unpersist()
    return bars


def live_run(spark: SparkSession, pages: DataFrame, state_dir: str, fetch, run_id: int,
             pause_seconds: float = 5.0, parallelism: int | None = None) -> DataFrame:
    """One live backfill run: fetch the pending symbols, save the answers, then save history.

    The answers are written once to ``responses/run_id=<id>`` and everything
    else (CSV files, ledger append, report) is derived from that saved copy,
    so a task retry that fetches again cannot change what was saved.  The
    ledger must exist (see :func:`seed_ledger`); symbols already in it are
    not requested.  Returns this run's report: symbol and outcome.
    """
    from tickvault.sources import live

    pending = universe.pending_symbols(pages, read_ledger(spark, state_dir))
    fetched = live.fetch_charts(pending, fetch, pause_seconds, parallelism)
    saved_path = join_path(state_dir, "responses", f"run_id={run_id}")
    fetched.withColumn(
        "response_id", F.lit(run_id).cast("bigint") * F.lit(1 << 40) + F.monotonically_increasing_id()
    ).write.mode("overwrite").parquet(saved_path)
    responses = spark.read.parquet(saved_path).withColumn("run_id", F.lit(run_id).cast("bigint"))
    outcome = history.outcomes(responses)
    chosen = run_once(spark, pages, outcome, responses, state_dir, join_path(state_dir, "csv"), run_id)
    return outcome.select("symbol", "status").join(chosen.select("symbol", "saved_in"), "symbol", "left").select(
        "symbol", F.when(F.col("saved_in").isNotNull(), "saved").otherwise("no_data").alias("outcome")
    )
