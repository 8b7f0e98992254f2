"""Monitoring queries: late sensor readings, late-landing orders, vendor-name spellings, ages."""

from __future__ import annotations

import pytest

from meadowlark.plans import employees as E
from meadowlark.plans import sales as S
from meadowlark.plans import sensors as Z
from tests.oracle import assert_same_rows


@pytest.fixture(params=["sf", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (Z.sensor_late_readings, Z.SENSOR_LATE_READINGS_SQL),
    (S.vendor_name_variants_job, S.VENDOR_NAME_VARIANTS_SQL),
    (E.staff_invalid_ages, E.STAFF_INVALID_AGES_SQL),
    (S.product_name_variants_job, S.PRODUCT_NAME_VARIANTS_SQL),
])
def test_against_reference_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), sql, tables)


def test_vendor_spellings_found_at_larger_scale(spark, data_root):
    tables = f"{data_root}/sf0.1"
    df = S.vendor_name_variants_job(spark, tables)
    assert df.count() > 0
    assert_same_rows(df, S.VENDOR_NAME_VARIANTS_SQL, tables)
