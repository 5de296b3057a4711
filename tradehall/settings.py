"""Deployment settings. Storage locations and credentials come only from environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

from tradehall.accounts.registration import DEFAULT_ACCOUNTS
from tradehall.sources.database import AccountDatabase
from tradehall.sources.topic import Topic
from tradehall.sources.warehouse import IcebergWarehouse, Warehouse

ENV_PREFIX = "TRADEHALL_"
DEFAULT_NAMESPACE = "db"


class SettingsError(ValueError):
    """Raised when a required setting is missing."""


@dataclass(frozen=True)
class Settings:
    """Settings read from environment variables named ``TRADEHALL_<FIELD_NAME>``."""

    warehouse: str | None = None
    namespace: str | None = None
    iceberg_namespace: str | None = None
    s3_endpoint: str | None = None
    kafka_brokers: str | None = None
    database_url: str | None = field(default=None, repr=False)
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)
    token_secret: str | None = field(default=None, repr=False)
    password_hashes: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        values = {
            item.name: environment.get(ENV_PREFIX + item.name.upper()) or None
            for item in fields(cls)
        }
        hashes = {
            login: environment.get(f"{ENV_PREFIX}PASSWORD_HASH_{login.upper()}")
            for login in DEFAULT_ACCOUNTS
        }
        values["password_hashes"] = {
            login: value for login, value in hashes.items() if value
        }
        return cls(**values)

    def spark_settings(self) -> dict[str, str]:
        """Return Spark settings for the Hive metastore, Iceberg catalog and object store, where configured."""
        settings = {}
        if self.warehouse:
            settings["spark.sql.catalogImplementation"] = "hive"
            settings["spark.sql.warehouse.dir"] = self.warehouse
        if self.iceberg_namespace:
            catalog_key = (
                f"spark.sql.catalog.{self.iceberg_namespace.partition('.')[0]}"
            )
            settings[catalog_key] = "org.apache.iceberg.spark.SparkCatalog"
            settings[f"{catalog_key}.type"] = "hadoop"
            settings[f"{catalog_key}.warehouse"] = self.needed("warehouse")
        if self.s3_endpoint:
            settings["spark.hadoop.fs.s3a.endpoint"] = self.s3_endpoint
            settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
        return settings

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        if self.iceberg_namespace:
            return IcebergWarehouse(spark, self.iceberg_namespace)
        return Warehouse(
            spark, self.namespace or DEFAULT_NAMESPACE, self.folder("tables")
        )

    def open_topic(self, spark: SparkSession) -> Topic:
        store = Warehouse(
            spark,
            f"{self.namespace or DEFAULT_NAMESPACE}_topics",
            self.folder("topics"),
        )
        return Topic(store, self.kafka_brokers)

    def open_database(self, spark: SparkSession) -> AccountDatabase:
        credentials = {"user": self.database_user, "password": self.database_password}
        return AccountDatabase(
            spark,
            self.needed("database_url"),
            {k: v for k, v in credentials.items() if v},
        )

    def folder(self, name: str) -> str:
        """Return the path of a directory under the warehouse root."""
        return f"{self.needed('warehouse').rstrip('/')}/{name}"

    def needed(self, name: str) -> str:
        value = getattr(self, name)
        if value is None:
            raise SettingsError(f"{ENV_PREFIX}{name.upper()} is not set")
        return value
