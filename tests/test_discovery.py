"""Role discovery, checked as held-out accuracy: documents that declare a map
are classified without it and compared with what they declare."""

import os

import pytest
from pyspark.sql import functions as F

from casebook.plans import queries as q


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_inferred_roles_match_declared_maps(spark, data_dir, sub):
    root = os.path.join(data_dir, sub)
    inferred = q.discover_roles(spark, root).filter("has_declared_map")
    declared = q.classified_sections(spark, root).select("uniform_resource_id", "ordinal",
                                                         F.col("role").alias("declared"))
    j = inferred.join(declared, ["uniform_resource_id", "ordinal"])
    r = j.agg(F.count(F.lit(1)).alias("n"),
              F.sum(F.col("role").eqNullSafe(F.col("declared")).cast("int")).alias("ok")).first()
    assert r["n"] > 100
    assert r["ok"] / r["n"] >= 0.99


def test_documents_without_map_get_roles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    d = q.discover_roles(spark, root).filter(~F.col("has_declared_map"))
    roles = {r["role"] for r in d.select("role").distinct().collect()}
    assert {"project", "case", "evidence"} <= roles
