import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from reelstat.session import local_session

    session = local_session("reelstat-tests", cores="*", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    folder = data_root / "odd"
    if not folder.is_dir():
        pytest.skip("no odd-row tables next to the scale folders")
    return str(folder)
