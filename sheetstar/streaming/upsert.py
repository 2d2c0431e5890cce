"""Merge landed workbooks into the bronze instalment table by file.

The target is partitioned by ``arquivo`` and written with dynamic partition
overwrite, so a write replaces exactly the partitions of the files it
carries and leaves every other file's rows alone: Spark's own
replace-partitions write, with no row-level merge and no read of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sheetstar.plans.bronze import INSTALMENT_SALES_TABLE, instalment_sales
from sheetstar.sources.sinks import Lake

WORKBOOK_KIND = "vendas_consig"
_COLUMNS = [
    "arquivo",
    "linha",
    "data_do_pagamento",
    "tipo_produto",
    "nome",
    "whatsapp",
    "quantidade_de_vezes",
    "valor_parcela",
    "vendedor",
    "comentarios",
    "id_carga",
    "recebido_em",
]


def _progress_path(target_dir: str) -> str:
    return target_dir.rstrip("/") + "_progresso"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def pending_landings(spark: SparkSession, landing_log: DataFrame, target_dir: str) -> DataFrame:
    """Workbook landings after the last processed one, in landing order."""
    landings = landing_log.filter(F.col("tipo") == WORKBOOK_KIND).select("id_carga", "arquivo", "recebido_em")
    progress = _read_or_none(spark, _progress_path(target_dir))
    if progress is None:
        return landings
    last = progress.select(F.col("recebido_em").alias("__t"), F.col("id_carga").alias("__id"))
    later = (F.col("recebido_em") > F.col("__t")) | (
        (F.col("recebido_em") == F.col("__t")) & (F.col("id_carga") > F.col("__id"))
    )
    return landings.crossJoin(F.broadcast(last)).filter(later).drop("__t", "__id")


def upsert_landed_workbooks(
    spark: SparkSession, landing_log: DataFrame, workbook_rows: DataFrame, target_dir: str
) -> DataFrame:
    """Process pending workbook landings and return the merged table.

    Landings replace whole files, so processing the pending ones in order is
    the same as writing each landed file once, tagged with its latest
    landing. The last processed landing is then recorded, so a rerun resumes
    after it; a rerun that repeats a landing rewrites the same rows.
    """
    pending = pending_landings(spark, landing_log, target_dir)
    latest = (
        pending.withColumn(
            "__r", F.row_number().over(Window.partitionBy("arquivo").orderBy(F.desc("recebido_em"), F.desc("id_carga")))
        )
        .filter(F.col("__r") == 1)
        .drop("__r")
    )
    # As text, since a timestamp would pass through the driver's own time zone.
    last = pending.agg(F.max(F.struct("recebido_em", "id_carga")).alias("__m"))
    marker = last.select(F.col("__m.recebido_em").cast("string").alias("recebido_em"), "__m.id_carga").first()
    if marker["recebido_em"] is not None:
        rows = instalment_sales(workbook_rows.join(latest.select("arquivo"), "arquivo", "left_semi"))
        # A file without rows leaves one row without a line number, which replaces its earlier rows.
        merged = latest.join(rows, "arquivo", "left").select(*_COLUMNS)
        (
            merged.repartition("arquivo")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arquivo")
            .parquet(target_dir)
        )
        progress = spark.range(1).select(
            F.lit(marker["recebido_em"]).cast(landing_log.schema["recebido_em"].dataType).alias("recebido_em"),
            F.lit(marker["id_carga"]).cast("bigint").alias("id_carga"),
        )
        progress.write.mode("overwrite").parquet(_progress_path(target_dir))
    stored = _read_or_none(spark, target_dir)
    if stored is None:
        empty = instalment_sales(workbook_rows.limit(0)).join(latest.limit(0), "arquivo")
        return empty.select(*_COLUMNS)
    return stored.filter("linha IS NOT NULL").withColumn("arquivo", F.col("arquivo").cast("string")).select(*_COLUMNS)


def merge_workbooks(lake: Lake, landing_log: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Merge pending landings and publish the result as the lake's bronze instalment table."""
    place = f"incremental/{INSTALMENT_SALES_TABLE}"
    merged = upsert_landed_workbooks(lake.spark, landing_log, workbook_rows, f"{lake.root.rstrip('/')}/{place}")
    if _read_or_none(lake.spark, f"{lake.root.rstrip('/')}/{place}") is not None:
        lake.adopt("bronze", INSTALMENT_SALES_TABLE, place)
        lake.publish()
    return merged
