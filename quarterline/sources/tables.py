"""The landed tables and how their rows map to pull records.

Each landed extract is one Parquet table whose ``source_file`` column names
the landed file a row came from. Pull records name those files in
``output_file``; the pull spec ``name`` is ``<dataset>_a<area group>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PULL_LOG = "pull_log"
CUBE_LABELS = "cube_labels"
SURVEY = "survey_extract"
GDP_GROWTH = "gdp_growth_wide"
GDP_LEVEL = "gdp_level_wide"
CPI_CURRENT = "cpi_current_wide"
CPI_HISTORY = "cpi_history_wide"
INFLATION = "inflation_wide"
# A second delivery of pull records, and the survey rows that it landed.
PULL_LOG_NEXT = "pull_log_next"
SURVEY_NEXT = "survey_extract_next"

# The six data tables, in the order reports list them.
DATA_TABLES = (SURVEY, GDP_GROWTH, GDP_LEVEL, CPI_CURRENT, CPI_HISTORY, INFLATION)

# Pull-spec name prefix of the dataset that lands in each data table.
DATASET_PREFIX = {
    SURVEY: "lfs",
    GDP_GROWTH: "qna_gdp_growth",
    GDP_LEVEL: "qna_gdp_levels",
    CPI_CURRENT: "cpi_index_2018",
    CPI_HISTORY: "cpi_index_backcast",
    INFLATION: "cpi_yoy",
}

# Label (non-measure) column of each wide table besides geolocation.
SERIES_LABEL = {
    GDP_GROWTH: "industry",
    GDP_LEVEL: "industry",
    CPI_CURRENT: "commodity_description",
    CPI_HISTORY: "commodity_description",
    INFLATION: "commodity_description",
}

# Survey measure columns, the four labour rates.
SURVEY_RATES = ("lfpr", "employment_rate", "unemployment_rate", "underemployment_rate")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
