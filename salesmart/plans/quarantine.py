"""The quarantine of CSV lines that cannot be read: filling it, and loading lines that can be mended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.plans.pipeline import bronze_rows
from salesmart.sources.csv import accepted_rows, mark_lines, mend_lines, quarantined_lines
from salesmart.sources.warehouse import Warehouse

REPAIR_LOG = "quarantine_repair"


def load_with_quarantine(wh: Warehouse, raw_csv: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Store readable lines as bronze and the others as the quarantine, which is returned."""
    marked = wh.read("checked_lines", wh.write("checked_lines", mark_lines(raw_csv)))
    version = wh.write("quarantine", quarantined_lines(marked))
    wh.write("bronze", bronze_rows(accepted_rows(marked), load_ts), schemas.TABLES["bronze"].partition_by,
             spread_by=("invoice",))
    return wh.read("quarantine", version)


def repair_quarantine(wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Move the lines that can be mended from the quarantine to bronze, and return them typed.

    The other lines stay in quarantine as they were. Where nothing can be mended, no table is written,
    so a second run adds nothing. A log names the tables that a repair started from. After a stop, run it
    again before the next load: it starts from the same tables, so no line is added twice. Bronze gets
    a new version whose stored rows are copied without a shuffle.
    """
    quarantine, bronze = wh.latest("quarantine"), wh.latest("bronze")
    started = wh.read(REPAIR_LOG).first() if wh.exists(REPAIR_LOG) else None
    if started is not None and started["quarantine"] == quarantine:
        bronze = started["bronze"]
    mended = wh.read("mended_lines", wh.write("mended_lines", mend_lines(wh.read("quarantine", quarantine))))
    repaired = mended.where(F.col("fault").isNull()).select("batch_id", "line_no", *schemas.LINE_FIELDS)
    if repaired.isEmpty():
        return repaired
    wh.write(REPAIR_LOG, wh.spark.createDataFrame([(quarantine, bronze)], "quarantine bigint, bronze bigint"))
    stored = wh.read("bronze", bronze, schema=schemas.BRONZE)
    wh.write("bronze", stored.unionByName(bronze_rows(repaired, load_ts)),
             schemas.TABLES["bronze"].partition_by, in_place=True)
    wh.write("quarantine", quarantined_lines(mended.where(F.col("fault").isNotNull())))
    return repaired
