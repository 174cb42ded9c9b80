import pytest

from wayfarer.session import build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[8]", shuffle_partitions=8)
