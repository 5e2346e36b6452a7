"""Reading comma-separated feed files by position with a declared schema.

Feeds arrive as text files with one header line. Fields bind by position, so
header names are ignored; padding is kept; an empty field reads as NULL;
quotes are data. A line with the wrong number of fields, or text where a
number is due, is malformed: it is kept out of the rows and reported with its
text, never silently dropped. Files are split and parsed in parallel by the
executors, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tiermart.sources.schemas import BRONZE

_CORRUPT = "_malformed_line"

# Where each feed's file lies in a drop folder, as the source systems deliver them.
CSV_FEED_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}


@dataclass(frozen=True)
class CsvFeed:
    """Parsed rows in declared order and types, and the malformed lines with their file."""

    rows: DataFrame
    malformed: DataFrame


def csv_ingest(spark: SparkSession, path: str, schema: StructType) -> CsvFeed:
    """Read ``path`` (a file or folder of files) by position with ``schema``.

    The parse is checkpointed once with every column, because Spark's CSV
    reader only converts the columns a query asks for: without it, a bad
    number in a column that a later query does not read, or a short line,
    would pass as a good row.
    """
    with_corrupt = StructType([*schema.fields, StructField(_CORRUPT, StringType(), True)])
    parsed = (
        spark.read.schema(with_corrupt)
        .options(
            header=True,
            enforceSchema=True,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_CORRUPT,
            quote="\u0000",
            escape="\u0000",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue="",
        )
        .csv(path)
    )
    names = [f.name for f in schema.fields]
    checked = parsed.select(
        *names, _CORRUPT, F.col("_metadata.file_path").alias("source_file")
    ).checkpoint(eager=True)
    rows = checked.filter(F.col(_CORRUPT).isNull()).select(*names)
    malformed = checked.filter(F.col(_CORRUPT).isNotNull()).select(
        F.regexp_replace(F.col(_CORRUPT), "\r$", "").alias("line"), "source_file"
    )
    return CsvFeed(rows, malformed)


def case_insensitive(path: str) -> str:
    """A file-system glob matching ``path`` whatever the case of its letters."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in path)


def read_csv_feed(spark: SparkSession, drop_dir: str, name: str) -> CsvFeed:
    """Feed ``name`` from a CSV drop folder; its file name is matched ignoring case."""
    path = f"{drop_dir.rstrip('/')}/{case_insensitive(CSV_FEED_FILES[name])}"
    return csv_ingest(spark, path, BRONZE[name])
