import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from signalbook.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = build_session(
        "local[*]",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
           "signalbook.output.dir": f"{scratch}/out"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
