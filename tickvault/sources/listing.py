"""Listing pages -> rows of their first HTML table.

Pages are parsed where they sit: ``mapInPandas`` runs the tolerant HTML
parser on each partition's pages and emits one row per table row, so no page
travels through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import ship_package

ROWS_SCHEMA = "page_id bigint, pos bigint, cells map<string,string>"


def _explode_pages(batches: Iterator[pd.DataFrame], table: int) -> Iterator[pd.DataFrame]:
    from tickvault.functions.html_table import table_records

    for batch in batches:
        page_ids, positions, cells = [], [], []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for pos, mapping in table_records(html, table):
                page_ids.append(page_id)
                positions.append(pos)
                cells.append(mapping)
        yield pd.DataFrame({"page_id": pd.Series(page_ids, dtype="int64"),
                            "pos": pd.Series(positions, dtype="int64"),
                            "cells": cells})


def constituents_table(pages: DataFrame, table: int = 0) -> DataFrame:
    """One row per data row of each page's first table: (page_id, pos, header -> cell).

    ``table`` 1 reads the second table instead, which lists recent changes.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "html").mapInPandas(lambda batches: _explode_pages(batches, table), ROWS_SCHEMA)


def symbol_cells(pages: DataFrame) -> DataFrame:
    """(page_id, pos, symbol) from the Symbol column; tables without one give nothing."""
    rows = constituents_table(pages)
    return rows.where(F.col("cells")["Symbol"].isNotNull()).select(
        "page_id", "pos", F.col("cells")["Symbol"].alias("symbol")
    )


def ordinal(df: DataFrame, group_col: str, order_col: str, name: str = "ordinal") -> DataFrame:
    """0-based position of every row in (group_col, order_col) order, without a global sort.

    Rows are numbered inside each group, and each group's starting offset is a
    running sum over the per-group counts, a table with one row per group.
    """
    inner = Window.partitionBy(group_col).orderBy(order_col)
    numbered = df.withColumn("_i", F.row_number().over(inner) - 1)
    sizes = numbered.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(group_col, "_start")
    return numbered.join(starts, group_col).withColumn(name, (F.col("_start") + F.col("_i")).cast("bigint")).drop(
        "_i", "_start"
    )
