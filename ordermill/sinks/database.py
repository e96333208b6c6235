"""JDBC access to the four base tables in a SQL database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from ordermill.model import (
    DATE,
    INTEGER,
    MONEY,
    TEXT,
    TIMESTAMP,
    DuplicateKeyError,
    Entity,
)
from ordermill.session import is_local, new_scratch_path
from ordermill.sinks.files import Folder

URL_SETTING = "spark.ordermill.jdbc.url"
LOGIN_SETTINGS = {
    "user": "spark.ordermill.jdbc.user",
    "password": "spark.ordermill.jdbc.password",
}
TEXT_TYPE_SETTINGS = ("spark.ordermill.jdbc.keyType", "spark.ordermill.jdbc.textType")

_COLUMN_TYPES = {
    DATE: "DATE",
    TIMESTAMP: "TIMESTAMP",
    INTEGER: "INTEGER",
    MONEY: "DECIMAL(18, 2)",
}

# SQL types for (text keys, other text columns), by JDBC subprotocol.
_TEXT_TYPES = {"derby": ("VARCHAR(32672)", "CLOB"), "postgresql": ("TEXT", "TEXT")}
_DEFAULT_TEXT_TYPES = ("VARCHAR(256)", "VARCHAR(65535)")

_UNIQUE_VIOLATION = "23505"
_UPLOAD_ATTEMPTS = 3
_BATCH_ROWS = 10_000


class Database:
    """JDBC client that reads and writes over at most `connections` concurrent connections.

    Credentials come from `properties`, falling back to the session's `LOGIN_SETTINGS`. Set
    `TEXT_TYPE_SETTINGS` on the session to override the SQL types of key and other text columns.
    With `foreign_keys`, new tables get foreign key constraints that reject orphan rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        foreign_keys: bool = False,
    ):
        self.spark = spark
        self.url = url
        self.dialect = url.split(":")[1]
        credentials = {
            name: spark.conf.get(key, None) for name, key in LOGIN_SETTINGS.items()
        }
        self._properties = {name: value for name, value in credentials.items() if value}
        self._properties.update(properties or {})
        self._connections = connections
        self._foreign_keys = foreign_keys
        defaults = _TEXT_TYPES.get(self.dialect, _DEFAULT_TEXT_TYPES)
        self._key_type, self._text_type = map(
            spark.conf.get, TEXT_TYPE_SETTINGS, defaults
        )

    def append(self, entity: Entity, df: DataFrame) -> None:
        """Insert `df` atomically. If any key already exists, nothing is inserted."""
        with self._uploaded(entity, df) as staging_table:
            self.execute(f"INSERT INTO {entity.name} SELECT * FROM {staging_table}")

    def upsert(self, entity: Entity, df: DataFrame) -> None:
        """Atomically insert rows with new keys and update rows with existing keys."""
        with self._uploaded(entity, df) as staging_table:
            build_sql = (
                _build_on_conflict_sql
                if self.dialect == "postgresql"
                else _build_update_insert_sql
            )
            self.execute(*build_sql(entity, staging_table))

    def count_fitting(self, entity: Entity, df: DataFrame) -> int:
        """Return the row count, raising `ValueError` if any text exceeds its column's length limit.

        Lengths are measured in bytes to match the strictest databases; some others would truncate.
        """
        limits = {
            name: int(match[1])
            for name, sql_type in self._column_types(entity).items()
            if name in entity.columns_of(TEXT)
            and (match := re.search(r"\((\d+)\)", sql_type))
        }
        count, *max_lengths = df.select(
            F.count("*"), *(zeroifnull(F.max(octet_length(name))) for name in limits)
        ).first()
        for (name, limit), length in zip(limits.items(), max_lengths):
            if length > limit:
                raise ValueError(
                    f"{entity.name}.{name} has text of {length} bytes, but room for {limit};"
                    f" name a wider type in {' or '.join(TEXT_TYPE_SETTINGS)}"
                )
        return count

    @contextmanager
    def _uploaded(self, entity: Entity, df: DataFrame) -> Iterator[str]:
        """Load `df` into a staging table and yield its name, to be applied in one transaction.

        Tasks commit independently, so a task retried after executor loss may commit twice.
        The staged row count is therefore verified, and the upload is retried on a mismatch.
        """
        expected_count = self.count_fitting(entity, df)
        self.create_if_absent(entity)
        writer = df.write.options(
            numPartitions=self._connections, batchsize=_BATCH_ROWS
        )
        for _ in range(_UPLOAD_ATTEMPTS):
            with self.side_table(entity) as staging_table:
                writer.jdbc(self.url, staging_table, "append", self._properties)
                if self.count(staging_table) == expected_count:
                    yield staging_table
                    return
        raise RuntimeError(
            f"could not upload exactly the {expected_count} rows of {entity.name}"
        )

    def read(self, entity: Entity) -> DataFrame:
        """Read a table in parallel, partitioned by key range."""
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=_BATCH_ROWS)
        df = reader.jdbc(
            self.url,
            entity.name,
            predicates=self._key_ranges(entity),
            properties=self._properties,
        )
        return df.toDF(*entity.columns)

    def create_if_absent(self, entity: Entity) -> None:
        if self._count_metadata("getTables", entity, None):
            return
        clauses = [
            _build_column_ddl(self._column_types(entity)),
            f"PRIMARY KEY ({entity.key})",
        ]
        for parent in self._referenced(entity):
            self.create_if_absent(parent)
            clauses.append(
                f"FOREIGN KEY ({parent.key}) REFERENCES {parent.name} ({parent.key})"
            )
        self.execute(f"CREATE TABLE {entity.name} ({', '.join(clauses)})")

    def count_foreign_keys(self, entity: Entity) -> int:
        return self._count_metadata("getImportedKeys", entity)

    def _count_metadata(self, method_name: str, entity: Entity, *args) -> int:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = (
                entity.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else entity.name
            )
            result_set = getattr(metadata, method_name)(
                None, connection.getSchema(), name, *args
            )
            with closing(result_set):
                return sum(iter(result_set.next, False))

    @contextmanager
    def side_table(self, entity: Entity) -> Iterator[str]:
        """Create an empty staging table for `entity`, yield its name and drop it on exit."""
        name = f"{entity.name}_incoming_{uuid.uuid4().hex[:8]}"
        types = self._column_types(entity)
        if self.dialect == "derby":
            # Spark binds null strings as CLOB on Derby, which other column types reject.
            types |= dict.fromkeys(entity.columns_of(TEXT)[1:], "CLOB")
        self.execute(f"CREATE TABLE {name} ({_build_column_ddl(types)})")
        try:
            yield name
        finally:
            self.execute(f"DROP TABLE {name}")

    def count(self, table: str) -> int:
        return int(self._value(f"SELECT COUNT(*) FROM {table}"))

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    cursor.execute(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                if error.java_exception.getSQLState() == _UNIQUE_VIOLATION:
                    raise DuplicateKeyError(error.java_exception.getMessage()) from None
                raise

    def _key_ranges(self, entity: Entity) -> list[str]:
        """Build predicates that split a table into equal key ranges, in the database's sort order."""
        key = entity.key
        row_count = self.count(entity.name)
        offsets = sorted(
            {row_count * i // self._connections for i in range(self._connections)}
        )
        nth_key_sql = f"SELECT {key} FROM {entity.name} ORDER BY 1 OFFSET {{}} ROWS FETCH NEXT ROW ONLY"
        bounds = [
            self._value(nth_key_sql.format(offset)).replace("'", "''")
            for offset in offsets[1:]
        ]
        lower_bound_predicates = [
            "1 = 1",
            *(f"{key} >= '{bound}'" for bound in bounds),
            "1 = 0",
        ]
        return [
            f"{start} AND NOT ({end})"
            for start, end in pairwise(lower_bound_predicates)
        ]

    def _column_types(self, entity: Entity) -> dict[str, str]:
        """Map each column to its SQL type. A foreign key must match the type of its parent key."""
        types = {
            f.name: _COLUMN_TYPES.get(f.dataType, self._text_type)
            for f in entity.schema
        }
        types |= {parent.key: self._key_type for parent in self._referenced(entity)}
        return types | {entity.key: f"{self._key_type} NOT NULL"}

    def _referenced(self, entity: Entity) -> tuple[Entity, ...]:
        return entity.parents if self._foreign_keys else ()

    def _value(self, query: str) -> str:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            result_set.next()
            return result_set.getString(1)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _build_column_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def _build_on_conflict_sql(entity: Entity, incoming: str) -> list[str]:
    updates = ", ".join(f"{name} = excluded.{name}" for name in entity.attributes)
    insert = f"INSERT INTO {entity.name} SELECT * FROM {incoming}"
    return [f"{insert} ON CONFLICT ({entity.key}) DO UPDATE SET {updates}"]


def _build_update_insert_sql(entity: Entity, incoming: str) -> list[str]:
    """Build a portable upsert from UPDATE and INSERT, since Derby's MERGE corrupts long text."""
    table, key = entity.name, entity.key
    key_match = f"WHERE {incoming}.{key} = {table}.{key}"
    updates = ", ".join(
        f"{c} = (SELECT {c} FROM {incoming} {key_match})" for c in entity.attributes
    )
    return [
        f"CREATE UNIQUE INDEX {incoming}_key ON {incoming} ({key})",
        f"UPDATE {table} SET {updates} WHERE {key} IN (SELECT {key} FROM {incoming})",
        f"""INSERT INTO {table} SELECT * FROM {incoming}
            WHERE NOT EXISTS (SELECT 1 FROM {table} {key_match})""",
    ]


def get_configured_database(
    spark: SparkSession, foreign_keys: bool = False
) -> Database:
    """Return the configured database, falling back to a new embedded Derby one in local mode.

    An embedded database opens no port, so only tasks in the driver JVM can connect to it.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url, foreign_keys=foreign_keys)
    folder = Folder(spark, new_scratch_path(spark, "database"))
    if not (is_local(spark) and folder.is_on_local_disk):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    path = urlparse(folder.location).path
    folder.create()
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return Database(
        spark, f"jdbc:derby:{path}/shop;create=true", foreign_keys=foreign_keys
    )
