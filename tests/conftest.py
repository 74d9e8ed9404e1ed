import pytest

from cotally.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Small jobs run faster without the C2 JIT compiler, jspawnhelper or call-site tracking.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)
