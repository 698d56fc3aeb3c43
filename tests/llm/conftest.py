"""Spark settings for tests that run many steps on very small inputs."""

from __future__ import annotations

import pytest

from tests.settings import temporary_settings


@pytest.fixture(scope="package", autouse=True)
def no_code_generation(spark):
    """Disable code generation, which takes far longer than interpreted execution on these inputs."""
    settings = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with temporary_settings(spark, settings):
        yield
