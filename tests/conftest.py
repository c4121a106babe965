import os
import tempfile

import pandas as pd
import pytest

from songbook.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8, "songbook-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="songbook-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def read_pandas(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)
