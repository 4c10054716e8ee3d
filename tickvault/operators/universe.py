"""Symbol universe: watchlists, listing pages, the finished-symbol ledger and request chunks.

Order matters in these inputs (the producer requests symbols in first-seen
order), so order is carried as a column and never relies on how rows are
partitioned.  Windows here are per list or run over per-page summaries;
none of them runs over bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import symbols
from tickvault.sources import listing

DEFAULT_CHUNK = 50


# --- watchlists ---------------------------------------------------------------

def normalize_watchlist(watchlist: DataFrame) -> DataFrame:
    """Every stored symbol in provider form ('.' -> '-'); null stays null."""
    return watchlist.select("entry_id", symbols.normalize_symbol(F.col("symbol")).alias("symbol"))


def distinct_symbols(watchlist: DataFrame) -> DataFrame:
    """Per list, each normalised symbol once with its first position and first-seen rank."""
    norm = watchlist.select(
        "list_name", "pos", symbols.normalize_symbol(F.col("symbol")).alias("symbol")
    ).where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    firsts = norm.groupBy("list_name", "symbol").agg(F.min("pos").alias("first_pos"))
    rank = F.row_number().over(Window.partitionBy("list_name").orderBy("first_pos", "symbol")) - 1
    return firsts.withColumn("rank", rank.cast("bigint"))


def symbol_chunks(watchlist: DataFrame, size: int = DEFAULT_CHUNK) -> DataFrame:
    """Cut each list's distinct symbols, in first-seen order, into chunks of ``size``."""
    ranked = distinct_symbols(watchlist)
    return ranked.select(
        "list_name", "symbol",
        F.floor(F.col("rank") / F.lit(size)).cast("bigint").alias("chunk_no"),
        (F.col("rank") % F.lit(size)).cast("bigint").alias("slot"),
    )


def chunk_request(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Request text per chunk: symbols joined by one space in slot order.

    ``collect_list`` is bounded by the chunk size, so no group grows with the data.
    """
    agg = chunks.groupBy(*keys, "chunk_no").agg(
        F.array_sort(F.collect_list(F.struct("slot", "symbol"))).alias("members")
    )
    return agg.select(
        *keys, "chunk_no",
        F.array_join(F.transform("members", lambda m: m["symbol"]), " ").alias("tickers"),
        F.size("members").cast("bigint").alias("n_symbols"),
    )


def watchlist_universe(watchlist: DataFrame, list_name: str) -> DataFrame:
    """A named watchlist in position order, symbols as stored, nulls left out."""
    rows = watchlist.where((F.col("list_name") == list_name) & F.col("symbol").isNotNull())
    order = F.row_number().over(Window.partitionBy("list_name").orderBy("pos", "entry_id")) - 1
    return rows.select(order.cast("bigint").alias("pos"), "symbol")


# --- listing pages --------------------------------------------------------------

def listed_cells(pages: DataFrame) -> DataFrame:
    """Symbol cells of every page's first table, numbered from 0 in page then row order."""
    cells = listing.symbol_cells(pages)
    return listing.ordinal(cells, "page_id", "pos", "pos_all").select(
        F.col("pos_all").alias("pos"), "symbol", "page_id", F.col("pos").alias("row")
    )


def page_universe(pages: DataFrame) -> DataFrame:
    """The listed universe in order; repeats, case and dots are kept."""
    return listed_cells(pages).select("pos", "symbol")


def listed_symbols(pages: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Distinct provider-form symbols of the listing pages with their first-listing position.

    Returns (symbol, pos) where pos is the 0-based rank of the symbol's first
    occurrence among the distinct listed symbols.
    """
    cells = listing.symbol_cells(pages).select(
        "page_id", "pos", symbols.normalize_symbol(F.col("symbol")).alias("symbol")
    )
    if drop_empty:
        cells = cells.where(F.col("symbol") != "")
    firsts = cells.groupBy("symbol").agg(F.min(F.struct("page_id", "pos")).alias("first"))
    flat = firsts.select("symbol", F.col("first.page_id").alias("page_id"), F.col("first.pos").alias("row"))
    return listing.ordinal(flat, "page_id", "row", "pos").select("symbol", "pos")


def universe_chunks(pages: DataFrame, size: int = DEFAULT_CHUNK) -> DataFrame:
    """Listed universe cut into request chunks; each symbol with its chunk's request text."""
    listed = listed_symbols(pages)
    chunks = listed.select(
        "symbol",
        F.floor(F.col("pos") / F.lit(size)).cast("bigint").alias("chunk_no"),
        (F.col("pos") % F.lit(size)).cast("bigint").alias("slot"),
    )
    requests = chunk_request(chunks, []).select("chunk_no", "tickers")
    return chunks.join(requests, "chunk_no").select("symbol", "chunk_no", "slot", "tickers")


def watchlist_unknown_symbols(watchlist: DataFrame, pages: DataFrame) -> DataFrame:
    """Watchlist entries that are blank or name no listed symbol (compared in canonical form)."""
    listed = listing.symbol_cells(pages).select(symbols.canonical_symbol(F.col("symbol")).alias("canon")).distinct()
    entries = watchlist.select(
        "entry_id", "list_name", "symbol", symbols.canonical_symbol(F.col("symbol")).alias("canon")
    )
    empty = entries.where(F.col("canon").isNull() | (F.col("canon") == "")).select(
        "entry_id", "list_name", "symbol", F.lit("empty").alias("reason")
    )
    named = entries.where(F.col("canon") != "")
    unknown = named.join(listed, "canon", "left_anti").select(
        "entry_id", "list_name", "symbol", F.lit("unknown").alias("reason")
    )
    return empty.unionByName(unknown)


# --- ledger ---------------------------------------------------------------------

def read_ledger_file(spark, path: str) -> DataFrame:
    """Ledger lines from a text file or folder; a ledger that does not exist yet has no lines."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], "line string")
    return spark.read.schema("line string").text(path)


def ledger_symbols(lines: DataFrame, column: str = "line") -> DataFrame:
    """Finished symbols: lines stripped of white space, blanks dropped, distinct, case kept."""
    cleaned = lines.select(symbols.strip_space(F.col(column)).alias("symbol"))
    return cleaned.where(F.col("symbol") != "").distinct()


def pending_symbols(pages: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Listed symbols the ledger does not mark as finished, with their listing position."""
    listed = listed_symbols(pages)
    return listed.join(ledger_symbols(ledger_lines), "symbol", "left_anti").select("symbol", "pos")


def universe_archive_gaps(pages: DataFrame, typed_bars: DataFrame) -> DataFrame:
    """Symbols listed but never archived, and archived symbols that no page lists.

    Both sides are reduced to one row per symbol before the outer join (bars
    by a partial aggregate), so the join is between two small tables.
    """
    listed = listed_symbols(pages).select("symbol", F.lit(True).alias("listed"))
    archived = typed_bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"), F.max("bar_ts").alias("last_bar_ts")
    )
    both = listed.join(archived, "symbol", "full_outer")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    gap = F.when(is_listed & F.col("records").isNull(), "no_bars").when(~is_listed, "not_listed")
    return both.select(
        "symbol", is_listed.alias("listed"), F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        "last_bar_ts", gap.alias("gap"),
    ).where(F.col("gap").isNotNull())
