import datetime as dt

import pyarrow.parquet as pq
import pytest
from quarry.sources.publishing import read_published


def test_nothing_published(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path), "ranked_prices")
