"""Reading the managed tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.partitioning import spread

# The managed tables, in the order the operations overview lists them.
MANAGED_TABLES = (
    "dim_org_unit",
    "dim_product",
    "dim_customer",
    "proc_inst_data",
    "proc_gl_data",
    "ref_static_allocation",
    "ref_static_distribution",
    "ref_interest_rate",
    "ftp_model_rule",
    "upload_batch",
    "batch_execution_step",
    "inbox_lines",
)

# Amount columns of the instrument table and the financial element each carries.
INSTRUMENT_ELEMENTS = (
    ("BAL", "balance"),
    ("II", "interest_income"),
    ("COF", "cost_of_fund"),
    ("LP", "lp_amount"),
    ("CLP", "clp_amount"),
    ("BUF", "buffer_amount"),
)


def table_path(folder: str, name: str) -> str:
    """Location of one table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


# Fact tables: the large sources of the heavy jobs.  Lookup and dimension
# tables are read as they are (they are broadcast or aggregated directly).
FACT_TABLES = ("proc_inst_data", "proc_gl_data", "inbox_lines", "inbox_fixed_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections reach the parquet reader.

    A fact table stored in fewer splits than the cluster has cores is
    spread over all cores (see :func:`ledgerloom.plans.partitioning.spread`).
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in FACT_TABLES else df


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, f).proc_inst_data``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
