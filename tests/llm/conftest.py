import random

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_size(request):
    """Run a test with both the broadcast (small data) and shuffle (large data) plans."""
    if request.param == "shuffled":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def without_python(monkeypatch, capsys):
    """Fail if a Parquet write's plan uses executor-side Python or a Cartesian product."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plan = capsys.readouterr().out
        assert not any(
            operator in plan for operator in ("Python", "Pandas", "Arrow", "Cartesian")
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
