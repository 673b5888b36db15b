"""Tables of landed HTML pages.

Pages are parsed on the executors, a batch of pages per Arrow call, with the
standard library's forgiving ``html.parser``: it copes with unclosed cells,
links inside cells and entities, where ``xpath`` would reject ordinary HTML.
The result is nested per page (tables > rows > cells), so callers that need a
table's first row (headers, team labels) read it from the same row without a
shuffle; :func:`html_tables` explodes it to one row per table row.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The page parser runs in the executors' Python workers.  Shipping this
# module's code with the task (by value) means executors need only PySpark
# and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# array<struct<table_pos:int, rows:array<array<string>>>>, built as a type
# object so that importing the module needs no running session.
PAGE_TABLES_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("table_pos", T.IntegerType()),
            T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
        ]
    )
)


class _TableCollector(HTMLParser):
    """Collects the visible cell text of every table, in start-tag order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._open: list[tuple[int, list | None, list | None]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _close_cell(self):
        if self._cell is not None:
            if self._row is None:
                self._row = []
            self._row.append(" ".join("".join(self._cell).split()))
            self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None and self._open:
            self.tables[self._open[-1][0]].append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open.append((len(self.tables), self._row, self._cell))
            self.tables.append([])
            self._row, self._cell = None, None
        elif not self._open:
            return
        elif tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            self._cell = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table":
            self._close_row()
            _, self._row, self._cell = self._open.pop()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self._open:
            self.handle_endtag("table")
        return [{"table_pos": i + 1, "rows": rows} for i, rows in enumerate(self.tables)]


def page_tables_of(html: str | None) -> list[dict] | None:
    """Tables of one page as ``[{table_pos, rows: [[cell, ...], ...]}]``."""
    if html is None:
        return None
    collector = _TableCollector()
    collector.feed(html)
    return collector.finish()


@F.pandas_udf(PAGE_TABLES_TYPE)
def _page_tables_udf(pages: pd.Series) -> pd.Series:
    return pages.map(page_tables_of)


def page_tables(html: Column | str) -> Column:
    """Column of ``array<struct<table_pos, rows>>``; rows padded with NULL to the table's widest row."""
    parsed = _page_tables_udf(F.col(html) if isinstance(html, str) else html)
    return F.transform(
        parsed,
        lambda t: F.struct(
            t["table_pos"].alias("table_pos"),
            _pad_rows(t["rows"]).alias("rows"),
        ),
    )


def _pad_rows(rows: Column) -> Column:
    width = F.coalesce(F.array_max(F.transform(rows, lambda r: F.size(r))), F.lit(0))
    return F.transform(
        rows,
        lambda r: F.concat(r, F.array_repeat(F.lit(None).cast("string"), width - F.size(r))),
    )


def html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per table row of every page: ``id_col, table_pos, row_pos, cells``."""
    tables = pages.select(id_col, F.inline(page_tables(html_col)))
    return tables.select(
        id_col,
        "table_pos",
        F.posexplode("rows").alias("row_pos", "cells"),
    ).select(id_col, "table_pos", (F.col("row_pos") + 1).cast("int").alias("row_pos"), "cells")
