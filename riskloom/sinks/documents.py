"""Fetched documents filed by their address, so that a few addresses are looked up without reading all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.events import latest_documents
from riskloom.sinks.lake import Lake

DOCUMENT_SCHEMA = "filing_url string, raw_payload string, content_type string, fetched_at timestamp"


class DocumentStore:
    """Documents in a lake, in ``shelves`` folders by a hash of the address.

    Documents may be added while a stream looks others up; every lookup sees what has been added by then.
    """

    TABLE = "documents/by_address"

    def __init__(self, lake: Lake, shelves: int = 32):
        self.lake = lake
        self.shelves = shelves

    def shelf(self) -> Column:
        return F.pmod(F.xxhash64("filing_url"), F.lit(self.shelves)).cast("int")

    def add(self, documents: DataFrame) -> None:
        """File the fetches that aren't there yet."""
        run = self.lake.next_run(self.TABLE)
        if run:
            fetch = ["filing_url", "fetched_at"]
            documents = documents.join(self.lake.read(self.TABLE).select(*fetch), fetch, "left_anti").select(*documents.columns)
        if documents.isEmpty():
            return
        shelved = documents.withColumn("shelf", self.shelf()).repartition("shelf")
        self.lake.put(shelved, self.TABLE, run, partition_by=["shelf"])

    def lookup(self, addresses: DataFrame) -> DataFrame:
        """The latest document of each ``filing_url`` in ``addresses``; only the shelves they lie on are read."""
        if not self.lake.exists(self.TABLE):
            return latest_documents(self.lake.spark.createDataFrame([], DOCUMENT_SCHEMA))
        wanted = addresses.where("filing_url is not null").distinct()
        shelves = [r.shelf for r in wanted.select(self.shelf().alias("shelf")).distinct().collect()]
        stored = self.lake.read(self.TABLE).where(F.col("shelf").isin(shelves))
        return latest_documents(stored.join(wanted, "filing_url", "left_semi"))
