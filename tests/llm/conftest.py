import pytest
from pyspark.sql import SparkSession


@pytest.fixture()
def frame(spark: SparkSession):
    """Makes a DataFrame whose schema has columns that the operators don't ask for, with names they use inside."""
    def make(rows, schema):
        extra = ", row long, size int, key string, words string, component long"
        return spark.createDataFrame([(*r, 1, 2, "k", "w", 3) for r in rows], schema + extra)
    return make
