"""Ingest-time cleaning: header normalisation, validation, date parsing.

``clean_lines`` defines the "clean lines" every later job reads: rows whose
order date is a real date in one of the accepted layouts.  Repeated rows are
kept (each counts), group values are kept exactly as stored, and measures are
left as they are so that null measures simply add nothing to sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import parse_date

REQUIRED_COLUMNS = ["order_date", "sales", "profit", "region", "category", "order_id"]
DATE_COLUMNS = ["order_date", "ship_date"]
MEASURES = ["sales", "profit", "quantity", "discount"]
LOAD_COLUMNS = ["batch_file", "ingested_at"]
SNAPSHOT_COLUMNS = [
    "line_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "segment", "region", "city", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit", "order_year", "order_month",
]


class MissingColumnsError(ValueError):
    """Raised when required sales columns are absent from the input schema."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name; values are untouched."""
    return df.toDF(*[name.strip() for name in df.columns])


def validate_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """One row per required column with whether it is present (after trimming)."""
    required = required or REQUIRED_COLUMNS
    present = {name.strip() for name in df.columns}
    rows = [(name, name in present) for name in required]
    return df.sparkSession.createDataFrame(rows, "column string, present boolean")


def require_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Fail the job when a required column is missing; return ``df`` unchanged."""
    required = required or REQUIRED_COLUMNS
    present = {name.strip() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def parse_order_dates(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per date column: total rows, valid, invalid (non-null, unparseable), missing."""
    columns = [c for c in (columns or DATE_COLUMNS) if c in raw.columns]
    return date_count_rows(raw.agg(*date_counts(columns)), columns)


def date_counts(columns: list[str]) -> list[Column]:
    """Aggregates behind ``parse_order_dates``; a job that reads the lines anyway can observe them."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in columns:
        parsed = parse_date(F.col(c))
        aggs += [
            F.count_if(parsed.isNotNull()).alias(f"{c}__valid"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__invalid"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
        ]
    return aggs


def date_count_rows(counts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per date column from the single row of ``date_counts``."""
    rows = [
        F.struct(F.lit(c).alias("column"), F.col("total"),
                 F.col(f"{c}__valid").alias("valid"),
                 F.col(f"{c}__invalid").alias("invalid"),
                 F.col(f"{c}__missing").alias("missing"))
        for c in columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def clean_lines(raw: DataFrame, keep_load_columns: bool = False, keep_undated: bool = False) -> DataFrame:
    """Clean order lines: typed dates, derived year and month, bad dates dropped.

    With ``keep_undated``, lines whose order date is bad stay, and it is null.
    """
    require_columns(raw)
    order_date = parse_date(F.col("order_date"))
    out = []
    for name in raw.columns:
        if name in LOAD_COLUMNS and not keep_load_columns:
            continue
        if name in DATE_COLUMNS:
            out.append(parse_date(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    out += [F.year(order_date).alias("order_year"), F.month(order_date).alias("order_month")]
    dated = raw if keep_undated else raw.where(order_date.isNotNull())
    return dated.select(*out)


def fill_measures(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Null measures become 0 (other values and columns stay)."""
    measures = [m for m in (measures or MEASURES) if m in df.columns]
    filled = {m: F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType)) for m in measures}
    return df.withColumns(filled)


DIMENSIONS = ("region", "segment", "category", "sub_category", "ship_mode", "city")


def unify_names(lines: DataFrame, columns: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """One spelling for each name: column_name, value, name and lines, for every distinct value of ``columns``.

    Values that differ only in white space or case are spellings of one name; the most
    frequent one stands for all (ties: the first in code-point order).
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")
    counts = lines.select(values).select("v.*").where("value is not null").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("lines"))
    bare = F.lower(F.btrim(F.regexp_replace("value", r"(?U)\s+", " "))).alias("bare")
    spelt = counts.select("*", bare)
    names = spelt.groupBy("column_name", "bare").agg(F.min_by("value", F.struct(-F.col("lines"), "value")).alias("name"))
    return spelt.join(names, ["column_name", "bare"]).select("column_name", "value", "name", "lines")


def with_unified_names(lines: DataFrame, names: DataFrame, columns: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Replace every value of ``columns`` by its name; other columns and nulls stay."""
    out = lines
    for column in columns:
        own = names.where((F.col("column_name") == column) & (F.col("value") != F.col("name"))).select(F.col("value").alias(column), "name")
        out = out.join(own, column, "left").withColumn(column, F.coalesce("name", column)).drop("name")
    return out.select(*lines.columns)
