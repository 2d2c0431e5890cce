"""Writing layer tables.

A run writes its tables to a folder of its own and then publishes them all at
once, by adding one small file that says where each table lies. Readers follow
these files, so they see the tables of finished runs only, and a run that was
stopped halfway changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_TIME_COL = "carregado_em"


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Overwrite a table given by path (contains ``/``) or by catalog name."""
    writer = df.write.mode("overwrite").format(fmt).option("compression", "zstd")
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Add one load time per run; rows that already carry one keep it."""
    stamp = F.lit(loaded_at).cast("timestamp")
    if LOAD_TIME_COL in df.columns:
        return df.withColumn(LOAD_TIME_COL, F.coalesce(F.col(LOAD_TIME_COL), stamp))
    return df.withColumn(LOAD_TIME_COL, stamp)


@dataclass
class Lake:
    """Layer tables under one root folder, as one run writes them or one reader sees them.

    A lake reads the tables that it wrote itself, and else those published when
    it first looked. Open a new one to see later runs. Folders of earlier runs
    stay; the storage's own expiry rules may remove them.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _run: str = field(default_factory=lambda: uuid.uuid4().hex, repr=False)
    _written: dict[tuple[str, str], str] = field(default_factory=dict, repr=False)
    _published: dict[tuple[str, str], str] | None = field(default=None, repr=False)

    def _at(self, place: str) -> str:
        return f"{self.root.rstrip('/')}/{place}"

    def write(self, layer: str, table: str, df: DataFrame, parquet_copy: bool = False) -> DataFrame:
        """Write the table to this run's folder and return it read back from storage."""
        place = f"execucoes/{self._run}/{layer}/{table}"
        overwrite_table(df, self._at(place), self.fmt)
        self._written[layer, table] = place
        stored = self.read(layer, table)
        if parquet_copy:
            overwrite_table(stored, self._at(f"execucoes/{self._run}/copias/{layer}/{table}"), "parquet")
        return stored

    def adopt(self, layer: str, table: str, place: str) -> None:
        """Take a table that another job keeps at ``place`` under the root as this one, from the next ``publish`` on."""
        self._written[layer, table] = place

    def publish(self) -> None:
        """Let readers see all tables written so far, in one step."""
        rows = [(layer, table, place) for (layer, table), place in self._written.items()]
        places = self.spark.createDataFrame(rows, "camada string, tabela string, lugar string")
        places = places.coalesce(1).withColumn("publicado_em", F.current_timestamp())
        places.write.mode("append").parquet(self._at("publicado"))

    def read(self, layer: str, table: str) -> DataFrame:
        """The table as this run wrote it, or else as last published."""
        place = self._written.get((layer, table)) or self._places()[layer, table]
        return self.spark.read.format(self.fmt).load(self._at(place))

    def has(self, layer: str, table: str) -> bool:
        """Whether this run wrote the table or an earlier one published it."""
        return (layer, table) in self._written or (layer, table) in self._places()

    def _places(self) -> dict[tuple[str, str], str]:
        if self._published is None:
            try:
                latest = self.spark.read.parquet(self._at("publicado")).groupBy("camada", "tabela")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._published = {}  # nothing was published here yet
                return self._published
            latest = latest.agg(F.max_by("lugar", "publicado_em").alias("lugar"))
            self._published = {(row.camada, row.tabela): row.lugar for row in latest.collect()}
        return self._published
