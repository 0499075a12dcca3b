"""The usage exports: five text columns, a header, ``", "`` separators, no quoting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattline.functions.formatting import EXPORT_HEADER, EXPORT_SEPARATOR, SOURCE_DATE_FORMAT, csv_line
from wattline.operators.ordering import number_rows

# Text columns produced by ``export_fields``, in export order.
FIELD_COLUMNS = ["date_key_text", "period_date_text", "usage_text", "avg_temp_text", "account_text"]


def write_usage_csv(
    fields: DataFrame,
    path: str,
    group_cols: list[str] | None = None,
    by_account: bool = True,
    per_meter: bool = True,
    header: list[str] | None = None,
    date_pattern: str | None = None,
    name_meter: bool = False,
) -> int:
    """Write usage rows as CSV, oldest first within a meter, replacing earlier output.

    ``fields`` has ``esiid``, ``account_id``, ``period_date`` and the five text
    columns. With ``per_meter`` each meter has its own folder,
    ``<path>/[<group>=…/][account=…/]meter=…/``; that suits small exports. Without it the rows are
    range-partitioned by account, meter and date into files whose number follows the data volume; with ``name_meter`` a
    first column ``Meter`` then tells the meters of an account apart. ``header`` renames the five columns and ``date_pattern``
    sets the period's text form. A rerun replaces whole ``group_cols`` folders (such as an anchor date)
    and leaves the others; per-meter folders of a group are only replaced one by one.
    Returns the number of rows written, counted during the write.
    """
    groups = group_cols or []
    names = header or EXPORT_HEADER
    texts = [F.col(c) for c in FIELD_COLUMNS]
    if date_pattern:
        texts[FIELD_COLUMNS.index("period_date_text")] = F.date_format("period_date", date_pattern)
    out = fields.select(
        *groups,
        F.col("account_id").alias("_account"),
        F.col("esiid").alias("_meter"),
        F.col("period_date").alias("_day"),
        *[c.alias(f"_text{i}") for i, c in enumerate(texts)],
    )
    order = [*groups, *(["_account"] if by_account else []), "_meter"]
    out = out.repartition(*order) if per_meter else out.repartitionByRange(*order, "_day")
    meter_folders = [F.col(c).alias(c[1:]) for c in order[len(groups) :]]
    folders = [*groups, *([c[1:] for c in order[len(groups) :]] if per_meter else [])]
    rows = Observation(f"usage_export_{uuid.uuid4().hex}")
    writer = (
        out.sortWithinPartitions(*order, "_day")
        .observe(rows, F.count(F.lit(1)).alias("rows"))  # after the exchange, whose range sampling reads its input twice
        .select(
            *groups,
            *(meter_folders if per_meter else [F.col("_meter").alias("Meter")] if name_meter else []),
            *[F.col(f"_text{i}").alias(name) for i, name in enumerate(names)],
        )
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", EXPORT_SEPARATOR)
        .option("quote", "")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("partitionOverwriteMode", "dynamic" if groups else "static")
    )
    (writer.partitionBy(*folders) if folders else writer).csv(path)
    return int(rows.get.get("rows") or 0)


def write_usage_lines(
    fields: DataFrame, path: str, header: list[str] | None = None, date_pattern: str = SOURCE_DATE_FORMAT
) -> DataFrame:
    """Write usage rows as one ordered text file in parts, and return its lines as (line_no, line).

    ``fields`` is as for ``write_usage_csv``. The header comes first, then the rows by account, meter and date; the parts follow
    each other by name, so they can be joined into one file. Lines are sorted and numbered in parallel. ``header`` renames
    the five columns and ``date_pattern`` sets the period's text form; neither changes values or order. An earlier file
    at ``path`` is replaced as a whole.
    """
    texts = {c: F.col(c) for c in FIELD_COLUMNS} | {"period_date_text": F.date_format("period_date", date_pattern)}
    order = ["section", "account_id", "esiid", "period_date"]
    rows = fields.select(F.lit(1).alias("section"), *order[1:], csv_line(list(texts.values())).alias("line"))
    title = fields.sparkSession.range(1).select(
        F.lit(0).alias("section"), *[F.lit(None).cast(fields.schema[c].dataType).alias(c) for c in order[1:]], F.lit(EXPORT_SEPARATOR.join(header or EXPORT_HEADER)).alias("line")
    )
    numbered = number_rows(title.unionByName(rows), order, "line_no").select("line_no", "line")
    numbered.select("line").write.mode("overwrite").text(path)
    return numbered


def read_usage_csv(spark, path: str, by_account: bool = True) -> DataFrame:
    """Read a per-meter export back as text, with the meter and account taken from the directories."""
    folders = "account STRING, meter STRING" if by_account else "meter STRING"
    return (
        spark.read.option("header", True)
        .option("sep", EXPORT_SEPARATOR)
        .option("recursiveFileLookup", False)
        .schema(f"DateKey STRING, PeriodDate STRING, Usage STRING, AvgTemp STRING, AccountID STRING, {folders}")
        .csv(path)
    )
