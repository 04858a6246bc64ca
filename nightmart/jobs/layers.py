"""Data access for audits, reports and models, backed by a live warehouse or an extract."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightmart.feeds import Feed
from nightmart.plans.mart import get_mart_table
from nightmart.plans.star import FACT, MartTable, buyers, purchases
from nightmart.sources.extract import ExtractReader
from nightmart.sources.scratch import materialize_if_large
from nightmart.warehouse import Warehouse


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Open the layers of the warehouse in ``folder``, or treat it as an extract if no warehouse exists."""
    warehouse = Warehouse(spark, folder)
    return (
        StoredLayers(warehouse)
        if warehouse.exists()
        else DerivedLayers(ExtractReader(spark, folder))
    )


class Layers(ABC):
    """Read access to RAW, CORE and the mart."""

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return the feed's rows as received from the source."""

    @abstractmethod
    def core(self, feed: Feed) -> DataFrame:
        """Return the feed's cleaned, typed rows."""

    @abstractmethod
    def mart(self, table: MartTable) -> DataFrame:
        """Return the rows of a mart table."""

    def sales(self) -> DataFrame:
        """Return all fact rows, possibly with duplicates."""
        return self.mart(FACT)

    def purchases(self) -> DataFrame:
        """Return each order in the fact table with its customer and nation, possibly with duplicates."""
        return self.mart(FACT).select("l_orderkey", "c_custkey", "n_nationkey")

    def buyers(self) -> DataFrame:
        """Return each customer in the fact table with its nation, possibly with duplicates."""
        return self.mart(FACT).select("c_custkey", "n_nationkey")

    def at_rest(self, df: DataFrame) -> DataFrame:
        """Return ``df``, read from these layers, materializing it if needed to make repeated scans cheap."""
        return df

    def raws(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in feeds}

    def cores(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {feed: self.core(feed) for feed in feeds}


@dataclass(frozen=True)
class StoredLayers(Layers):
    """Layers backed by the warehouse tables that the nightly runs wrote."""

    warehouse: Warehouse

    def raw(self, feed: Feed) -> DataFrame:
        return self.warehouse.feed(feed).raw.read()

    def core(self, feed: Feed) -> DataFrame:
        return self.warehouse.feed(feed).core.read()

    def mart(self, table: MartTable) -> DataFrame:
        return get_mart_table(self.warehouse, table).read()


@dataclass(frozen=True)
class DerivedLayers(Layers):
    """Layers that derive CORE and a full mart build from an extract's RAW tables."""

    extract: ExtractReader

    def raw(self, feed: Feed) -> DataFrame:
        return self.extract.raw(feed)

    def core(self, feed: Feed) -> DataFrame:
        return self.extract.core(feed)

    def mart(self, table: MartTable) -> DataFrame:
        return table.rows(self.cores(*table.feeds), census=self.raw(table.base))

    def sales(self) -> DataFrame:
        return FACT.rows(
            self.cores(*FACT.feeds), distinct=True, census=self.raw(FACT.base)
        )

    def purchases(self) -> DataFrame:
        return purchases(self.cores(*FACT.feeds))

    def buyers(self) -> DataFrame:
        return buyers(self.cores(*FACT.feeds))

    def at_rest(self, df: DataFrame) -> DataFrame:
        return materialize_if_large(df, "derived")
