"""Element names and employees of the staff XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.xml import xml_element_names, xml_employees
from streamtables.session import new_run_dir, ship_package
from streamtables.sinks.tables import read_table, write_table

STAFF_TABLE = "staff_xml"


def element_names(documents: DataFrame, shuffle_partitions: int | None = None) -> DataFrame:
    """``doc_id, names`` per distinct document. Copies of a document are
    equal rows, so a whole-row ``distinct`` (a hash aggregate combining
    map-side) keeps one of each."""
    ship_package(documents.sparkSession)
    distinct = documents.select("doc_id", "xml").distinct()
    if shuffle_partitions:
        distinct = distinct.repartition(shuffle_partitions, "doc_id")
    return distinct.select("doc_id", xml_element_names(F.col("xml")).alias("names"))


def read_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed staff documents, copies included."""
    path = f"{tables_dir.rstrip('/')}/{STAFF_TABLE}.parquet"
    return spark.read.schema("doc_id bigint, xml string, received_at timestamp").parquet(path)


def xml_element_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element names of every distinct staff XML document."""
    return element_names(read_staff(spark, tables_dir))


def staff_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per employee of every well-formed document, numbered by start tag;
    null and malformed documents go to a reject table."""
    run = new_run_dir(spark, "staff_records")
    distinct = read_staff(spark, tables_dir).select("doc_id", "xml").distinct()
    parsed = distinct.select("*", xml_employees(F.col("xml")).alias("employees"))
    kept_xml = F.when(F.col("employees").isNull(), F.col("xml")).alias("xml")
    parsed = read_table(spark, write_table(parsed.select("doc_id", kept_xml, "employees"), f"{run}/parsed"))
    write_table(parsed.where("employees is null").select("doc_id", "xml"), f"{run}/rejects")
    rows = parsed.select("doc_id", F.posexplode("employees").alias("pos", "employee"))
    return rows.select("doc_id", (F.col("pos") + 1).alias("pos"), "employee.*")
