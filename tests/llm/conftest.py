import pytest
from pyspark.sql import functions as F

from tests.llm.samples import ODD


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd rows with extra columns whose names the operators also use inside."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.select("*", F.lit("en").alias("lang"), F.lit(0).alias("size"), F.lit(1).alias("key"), F.lit("f").alias("fingerprint"),
                       F.lit(2).alias("words"), F.lit(3).alias("range"), F.lit(4).alias("kept"), F.lit(5).alias("document"), F.lit(6).alias("ids"))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
