"""Shared fixtures for the corpus tests."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.llm.inputs import many_small_tasks


class IsolatedExecutor(pickle.Unpickler):
    """Unpickler that simulates an executor without this library installed."""

    def find_class(self, module, name):
        assert not module.startswith(
            "macroloom"
        ), f"a task imports {name} from {module}"
        # Stub out broadcast variables, which can only be loaded on a real executor.
        return (
            str
            if module == "pyspark.core.broadcast"
            else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def _spread_work(spark):
    with many_small_tasks(spark):
        yield


@pytest.fixture(autouse=True)
def _tasks_carry_their_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        IsolatedExecutor(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
