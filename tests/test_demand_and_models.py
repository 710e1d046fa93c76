"""Demand at city peaks, and how a new model moves the estimates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise import models
from meterwise.plans import compare, demand
from meterwise.profiles import FEATURES, WINDOW_SLOTS
from tests.conftest import duck_result, spark_rows, tables_dir


def assert_near(found, folder, sql, columns):
    """Rows are equal but for the order in which ``columns`` were added up."""
    rounded = spark_rows(found.withColumns({c: F.round(c, 6) for c in columns}))
    again = ", ".join(f"round({c}, 6) AS {c}" for c in columns)
    names, wanted = duck_result(folder, f"SELECT * REPLACE ({again}) FROM ({sql})")
    assert found.columns == names
    assert rounded == wanted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_at_peak(spark, folder):
    found = demand.appliance_demand_at_peak(spark, tables_dir(folder))
    assert_near(found, tables_dir(folder), demand.DEMAND_AT_PEAK_SQL, ["load_kw", "appliance_kw"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_change(spark, folder):
    found = compare.model_change_report(spark, tables_dir(folder))
    assert_near(found, tables_dir(folder), compare.MODEL_CHANGE_SQL, ["mean_current", "mean_new", "p95_change"])


def test_models_must_give_the_right_shape(spark):
    windows = spark.createDataFrame([([[1.0] * len(FEATURES)] * WINDOW_SLOTS,)], "feature_vector array<array<float>>")

    def nine_appliances(artifact):
        return lambda x: np.zeros((len(x), WINDOW_SLOTS, 9), np.float32)

    with pytest.raises(Exception, match="96 x 9 predictions; expected 96 x 10"):
        compare.model_change(windows, models.share_model(), b"", new_loader=nine_appliances)
    assert compare.model_change(windows.limit(0), models.share_model(), models.share_model()).count() == 0
