"""Reading of CSV exports whose whole text is a column, one row per file.

Every file is parsed where its row lies, and lines leave in bounded batches, so
files are read in parallel. One file's text must fit one task.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.sources.exports import BOM, ORDER_EXPORT, REFUND_EXPORT
from spendlens.sources.tables import ORDER_COLUMNS, REFUND_COLUMNS

BATCH_LINES = 10_000
FIELDS = sorted((set(ORDER_COLUMNS) | set(REFUND_COLUMNS)) - {"account_id", "export_row"})
REQUIRED = {ORDER_EXPORT: ["Order ID"],
            REFUND_EXPORT: ["Order ID", "Refund Date", "Creation Date", "Refund Amount"]}
LINE_SCHEMA = ("account_id long, file_id long, name string, line long, header array<string>, "
               + ", ".join("%s string" % c for c in FIELDS))


def header_of(column: str) -> str:
    """The retailer's header for a column: ``order_id`` is ``Order ID``."""
    return " ".join(w.upper() if w in ("id", "asin") else w.capitalize() for w in column.split("_"))


def choose_exports(files: DataFrame) -> DataFrame:
    """Per account, its order and its refund export: the first path, then the smallest ``file_id``."""
    named = files.withColumn("name", F.element_at(F.split("path", "/"), -1)).where(F.col("name").isin(*REQUIRED))
    first = (named.groupBy("account_id", "name").agg(F.min(F.struct("path", "file_id")).alias("first"))
             .select("account_id", "name", "first.*"))
    return (named.join(first, ["account_id", "name", "path", "file_id"], "left_semi")
            .dropDuplicates(["account_id", "name"]))


def _parsed(text: str | None):
    """``(line, header, values by FIELDS)``; line 0 is the header itself, also of an empty file."""
    rows = (row for row in csv.reader(io.StringIO((text or "").removeprefix(BOM), newline="")) if row)
    header = next(rows, [])
    places = [header.index(h) if h in header else sys.maxsize for h in map(header_of, FIELDS)]
    yield 0, header, [None] * len(FIELDS)
    for line, row in enumerate(rows, 1):
        yield line, None, [row[p] if p < len(row) else None for p in places]


def read_lines(files: DataFrame) -> DataFrame:
    """Every line of every file as text columns, absent ones null; blank lines don't count.

    Line 0 of a file carries its ``header`` and no values.
    """
    names = ["account_id", "file_id", "name", "line", "header", *FIELDS]

    def run(batches):
        csv.field_size_limit(sys.maxsize)
        out = []
        for batch in batches:
            for account, file, name, content in batch.itertuples(index=False):
                for line, header, values in _parsed(content):
                    out.append((account, file, name, line, header, *values))
                    if len(out) == BATCH_LINES:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        yield pd.DataFrame(out, columns=names)

    return files.select("account_id", "file_id", "name", "content").mapInPandas(run, LINE_SCHEMA)


def export_problems(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``account_id, name, missing`` for each export that is absent or lacks a required header."""
    required = F.create_map(*[x for name, headers in REQUIRED.items()
                              for x in (F.lit(name), F.array(*map(F.lit, headers)))])
    expected = files.select("account_id").distinct().select("account_id", F.explode(required).alias("name", "needs"))
    headers = lines.where("line = 0").select("account_id", "name", "header")
    missing = (F.when(F.col("header").isNull(), F.array(F.lit("file")))
               .otherwise(F.array_except("needs", "header")))
    return (expected.join(headers, ["account_id", "name"], "left")
            .select("account_id", "name", missing.alias("missing")).where(F.size("missing") > 0))
