"""Finding and reading the retailer's CSV exports.

An export is ``Order History.csv`` or ``Refund Details.csv`` somewhere under a
folder, either one file or a folder of CSV parts under that name. Every value is
read as a string and columns are picked by header name, so files whose columns
come in another order read the same; a UTF-8 byte-order mark on the first
header is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources import fs

ORDER_EXPORT = "Order History.csv"
REFUND_EXPORT = "Refund Details.csv"
BOM = "\ufeff"


def discover_exports(spark: SparkSession, root: str, filename: str, all_matches: bool = False) -> list[str]:
    """Paths named ``filename`` at any depth under ``root``, in sorted order.

    By default only the first match is returned; ``all_matches`` returns every
    one. Only file names are listed (on the driver, as Spark's own reader does);
    no data is read. Raises ``FileNotFoundError`` when nothing matches.
    """
    hits = set()
    for path in fs.list_files(spark, root, recursive=True):
        parts = path.split("/")
        if filename in parts:
            hits.add("/".join(parts[:parts.index(filename) + 1]))
    if not hits:
        raise FileNotFoundError("no %s under %s" % (filename, root))
    ordered = sorted(hits)
    return ordered if all_matches else ordered[:1]


def _clean_name(name: str) -> str:
    return name.replace(BOM, "").strip()


def read_one(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str],
             multi_line: bool = True) -> DataFrame:
    """One export: string columns ``columns`` by header name.

    Empty fields read as ``''``; a column missing from the header is null.

    ``multi_line`` allows quoted newlines; such files are read whole per file,
    so large exports split into many part files keep the read parallel.
    """
    raw = (spark.read.option("header", True).option("multiLine", multi_line)
           .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "PERMISSIVE").csv(path))
    renamed = raw.toDF(*[_clean_name(c) for c in raw.columns])
    present = set(renamed.columns)
    # A CSV field is never null, only empty; Spark reads empty fields as null,
    # so they are turned back into empty strings.
    return renamed.select(*[(F.coalesce(F.col("`%s`" % c), F.lit("")) if c in present
                             else F.lit(None).cast("string")).alias(c) for c in columns])


def read_export_csv(spark: SparkSession, paths: list[str], columns: tuple[str, ...] | list[str],
                    multi_line: bool = True) -> DataFrame:
    """Every export in ``paths`` read by header name and stacked by column name."""
    frames = [read_one(spark, p, columns, multi_line) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)


def export_file_rows(spark: SparkSession, paths: list[str], multi_line: bool = True) -> DataFrame:
    """Per CSV file behind ``paths``: its path and how many data rows it holds."""
    raw = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').csv(paths)
    return raw.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
