import os
import tempfile

import pytest
from pyspark.sql import types as T
from tallyhawk.sources.tables import read_table


def test_missing_table_is_empty(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "model_calls").count() == 0
