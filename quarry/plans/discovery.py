"""Reports that help to declare what the raw tables leave open: keys, references, department names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.discovery import minimal_keys, nearest_names, possible_references
from quarry.sources.catalog import checkpoint_dir
from quarry.sources.tables import ALL_TABLES, SHOP_TABLES, STAFF_TABLES, read_table


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest column sets that could be the primary key of each table."""
    found = minimal_keys({name: read_table(spark, data_dir, name) for name in ALL_TABLES})
    return spark.createDataFrame([(name, ",".join(c), len(c)) for name, c in found],
                                 "table_name string, key_columns string, column_count int")


def foreign_key_discovery(spark: SparkSession, data_dir: str, max_orphans: float = 0.05) -> DataFrame:
    """Which id columns could be foreign keys to which tables, with the rows that have no parent."""
    checkpoint_dir(spark)
    tables = {name: read_table(spark, data_dir, name) for name in STAFF_TABLES + SHOP_TABLES}
    return possible_references(spark, tables, [t for t in tables if t != "assignments"], max_orphans)


def department_name_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest department name for each department text on staff rows that no department carries."""
    names = read_table(spark, data_dir, "departments").select(F.col("dept_name").alias("name"))
    unknown = (read_table(spark, data_dir, "employees").where("department is not null")
               .groupBy(F.col("department").alias("text")).agg(F.count("*").alias("staff_rows"))
               .join(names.withColumnRenamed("name", "text"), "text", "left_anti"))
    return (unknown.join(nearest_names(unknown, names), "text", "left")
            .select(F.col("text").alias("department"), "staff_rows", F.col("name").alias("proposed_name"), "distance"))
