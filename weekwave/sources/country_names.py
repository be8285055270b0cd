"""Default country display names, used when a job is given no lookup table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# English names of the EU aggregate and of European states by ISO 3166 code. Statistical releases use
# EL for Greece and UK for the United Kingdom; those codes have no entry and are displayed unchanged.
EUROPEAN_NAMES = {
    "EU27_2020": "EU",
    "AL": "Albania",
    "AD": "Andorra",
    "AT": "Austria",
    "BY": "Belarus",
    "BE": "Belgium",
    "BA": "Bosnia and Herzegovina",
    "BG": "Bulgaria",
    "HR": "Croatia",
    "CY": "Cyprus",
    "CZ": "Czech Republic",
    "DK": "Denmark",
    "EE": "Estonia",
    "FI": "Finland",
    "FR": "France",
    "DE": "Germany",
    "GR": "Greece",
    "HU": "Hungary",
    "IS": "Iceland",
    "IE": "Ireland",
    "IT": "Italy",
    "LV": "Latvia",
    "LI": "Liechtenstein",
    "LT": "Lithuania",
    "LU": "Luxembourg",
    "MT": "Malta",
    "MD": "Moldova",
    "MC": "Monaco",
    "ME": "Montenegro",
    "NL": "Netherlands",
    "MK": "North Macedonia",
    "NO": "Norway",
    "PL": "Poland",
    "PT": "Portugal",
    "RO": "Romania",
    "RU": "Russia",
    "SM": "San Marino",
    "RS": "Serbia",
    "SK": "Slovakia",
    "SI": "Slovenia",
    "ES": "Spain",
    "SE": "Sweden",
    "CH": "Switzerland",
    "TR": "Turkey",
    "UA": "Ukraine",
    "GB": "United Kingdom",
    "VA": "Vatican City",
}


def create_european_names_df(spark: SparkSession) -> DataFrame:
    """Return ``EUROPEAN_NAMES`` as a DataFrame, built from Arrow so Spark knows its size and broadcasts it in joins."""
    names_table = pa.table(
        {"country": list(EUROPEAN_NAMES), "country_name": list(EUROPEAN_NAMES.values())}
    )
    return spark.createDataFrame(names_table)
