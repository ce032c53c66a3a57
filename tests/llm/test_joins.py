"""No corpus job may pair all rows of two tables: joins without a condition are refused while they run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import manifest, packing, phrases, quality, simhash


@pytest.fixture
def no_cross_joins(spark):
    spark.conf.set("spark.sql.crossJoin.enabled", "false")
    yield
    spark.conf.unset("spark.sql.crossJoin.enabled")


@pytest.mark.parametrize("job", [quality.document_quality, simhash.document_groups, phrases.document_phrases, packing.packed_documents])
def test_joins_have_conditions(spark, data_root, no_cross_joins, job):
    job(spark, os.path.join(data_root, "sf0.001")).write.format("noop").mode("overwrite").save()


def test_manifest_joins_have_conditions(spark, data_root, no_cross_joins):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    assert manifest.check_copies(docs.withColumn("found", F.col("text")), "found").where("not verified").isEmpty()
