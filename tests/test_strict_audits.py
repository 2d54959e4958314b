"""Key audits that fail the job."""

import pytest

from reviewlake.operators import quality


def test_strict_audit_fails_on_a_repeated_key(spark):
    # made up for the test: two businesses with one id
    tables = {"business": spark.createDataFrame([("b1", "x"), ("b1", "y")], "business_id string, name string")}
    keys = {"business": ["business_id"]}
    assert quality.audit_primary_keys(tables, keys).count() == 1
    with pytest.raises(Exception, match="audit"):
        quality.audit_primary_keys(tables, keys, strict=True)
