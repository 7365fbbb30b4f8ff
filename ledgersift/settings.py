"""Deployment paths and warehouse settings, loaded from a TOML file."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from ledgersift.sources.catalog import CatalogWarehouse
from ledgersift.sources.jdbc import JdbcWarehouse
from ledgersift.sources.warehouse import Warehouse

# The database password is read from the environment to keep it out of settings files.
PASSWORD_ENV_VAR = "LEDGERSIFT_JDBC_PASSWORD"


@dataclass(frozen=True)
class Settings:
    """Settings for the source CSV path, the data layer root and the target warehouse.

    A ``jdbc`` section (``url``, and optionally ``user``, ``connections`` and ``options``) selects a
    JDBC warehouse; otherwise ``database`` in the Spark catalog is used. Saved fraud models are
    immutable, so each training run needs a new ``model`` name.
    """

    source: str
    root: str
    strict: bool = False
    model: str = "first"
    database: str = "bank"
    jdbc: dict = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Settings:
        try:
            settings = cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from None
        if "password" in settings.jdbc:
            raise ValueError(f"{path}: give the password in {PASSWORD_ENV_VAR} instead")
        return settings

    @property
    def model_folder(self) -> str:
        return f"{self.root}/models/{self.model}"

    def warehouse(self, spark: SparkSession) -> Warehouse:
        if self.jdbc:
            return JdbcWarehouse(
                spark, password=os.environ.get(PASSWORD_ENV_VAR), **self.jdbc
            )
        return CatalogWarehouse(spark, self.database, f"{self.root}/warehouse")
