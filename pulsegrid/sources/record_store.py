"""The store's field rows: a base table and the updates written since.

Updates lie over the base table and are merged on reading: an update has a
higher write_seq than all before it, so it replaces the fields that it carries
and no others. They count once committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.constants import ENVELOPE_FIELD, MEASUREMENT
from pulsegrid.sources.commits import CommittedTables

POINT_SCHEMA = ("measurement string, time timestamp, device_id string, final_label string, field string, "
                "value_double double, value_string string, write_seq bigint")
POINT_COLUMNS = [c.split(" ")[0] for c in POINT_SCHEMA.split(", ")]


class RecordStore:
    """Field rows of a base table plus the updates under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.base = base
        self.tables = CommittedTables(spark, root)

    def points(self) -> DataFrame:
        """All field rows, updates included."""
        return self.base.select(*POINT_COLUMNS).unionByName(self.tables.read("updates", POINT_SCHEMA))

    def next_write_seq(self) -> int:
        version, facts = self.tables.last()
        if version >= 0:
            return facts["next_write_seq"]
        top = self.base.agg(F.max("write_seq")).first()[0]
        return 0 if top is None else int(top) + 1

    def write(self, records: DataFrame, fields: list[str], order: str | None = None) -> DataFrame:
        """Write the given fields of wide records as one update; return the records as written.

        Of records with the same time, device and label the one with the highest ``order`` counts in the store;
        without it all rows of the update have the same write_seq.
        """
        version, first = self.tables.last()[0] + 1, self.next_write_seq()
        seq = F.lit(first).cast("long") if order is None else F.lit(first) + F.col(order)
        # ciphertext is random, so the field rows are made from what was written
        written = self.tables.write(records.withColumn("write_seq", seq.cast("long")), "records", version)
        values = F.array(*[F.struct(
            F.lit(f).alias("field"), (F.lit(None) if f == ENVELOPE_FIELD else F.col(f)).cast("double").alias("value_double"),
            (F.col(f) if f == ENVELOPE_FIELD else F.lit(None)).cast("string").alias("value_string")) for f in fields])
        rows = written.select("time", "device_id", "final_label", "write_seq", F.explode(values).alias("v")).select(
            F.lit(MEASUREMENT).alias("measurement"), "time", "device_id", "final_label", "v.*", "write_seq")
        top = self.tables.write(rows.where("value_double is not null or value_string is not null").select(*POINT_COLUMNS),
                                "updates", version).agg(F.max("write_seq")).first()[0]
        self.tables.commit(version, next_write_seq=first if top is None else top + 1)
        return written
