"""A catalog namespace that holds the tables a maintenance job reads and writes.

Plain Parquet tables cannot be updated in place, and Spark refuses to
overwrite a table that the same plan is reading.  A ``Workspace`` therefore
keeps each table as a *version* with a name of its own and publishes it
through a view under the table's name.  A change writes the next version,
declared like the current one (columns, types, defaults, partitioning and
properties), and then points the view at it in one catalog operation, so
readers always find the table, either the old state or the new.

Source data enters a workspace as *external* tables over existing Parquet
locations (``attach``).  Dropping an external table removes metadata only, so
its files are never touched.  Replaced managed versions are dropped if they
were made in the same run; older ones are left for their owner to inspect.

Table properties written by the library use the ``quarry.`` prefix:

* ``quarry.high_water.<column>`` -- the highest key ever handed out, so that
  deleted keys are never reused;
* ``quarry.populated`` and ``quarry.definition`` -- state of a materialized
  result and the SQL that defines it;
* ``quarry.version`` -- on a published view, the table that holds its rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PROPERTY_PREFIX = "quarry."
VERSION = PROPERTY_PREFIX + "version"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When a
    session has none (a bare local session), one is placed under the
    session's warehouse directory, which is where its tables live anyway.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _properties_sql(properties: dict[str, str]) -> str:
    return "(" + ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in properties.items()) + ")"


def schema_ddl(df_or_schema, defaults: dict[str, str] | None = None) -> str:
    """Column list DDL (``a bigint, b string, ...``) from a schema."""
    schema = df_or_schema.schema if hasattr(df_or_schema, "schema") else df_or_schema
    defaults = defaults or {}
    parts = []
    for field in schema.fields:
        part = f"`{field.name}` {field.dataType.simpleString()}"
        if field.name in defaults:
            part += f" DEFAULT {defaults[field.name]}"
        parts.append(part)
    return ", ".join(parts)


class Workspace:
    """Tables of one namespace in the session catalog."""

    _made: set[str] = set()  # managed tables made in this run, by qualified name

    def __init__(self, spark: SparkSession, namespace: str, create: bool = True):
        self.spark = spark
        self.namespace = _check_name(namespace)
        if create:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Workspace":
        """A new, empty namespace whose name starts with ``prefix``."""
        return cls(spark, f"{_check_name(prefix)}_{uuid.uuid4().hex[:12]}")

    # -- names -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{_check_name(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.namespace)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def stored(self, name: str) -> str:
        """The table that holds the rows of ``name``: its current version, or itself if it has none."""
        return self._own_properties(name).get(VERSION, name)

    def _version(self, name: str) -> str:
        return f"{_check_name(name)}__{uuid.uuid4().hex[:10]}"

    def publish(self, name: str, version: str, select_sql: str | None = None) -> None:
        """Let readers of ``name`` see ``version`` from now on."""
        select_sql = select_sql or f"SELECT * FROM {self.qualified(version)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} "
                       f"TBLPROPERTIES {_properties_sql({VERSION: version})} AS {select_sql}")

    # -- creating tables ---------------------------------------------------
    def attach(self, name: str, path: str, columns_ddl: str | None = None) -> DataFrame:
        """Register existing Parquet data as an external table."""
        self._refuse_existing(name)
        cols, version = f"({columns_ddl}) " if columns_ddl else "", self._version(name)
        self.spark.sql(f"CREATE TABLE {self.qualified(version)} {cols}USING parquet LOCATION {_sql_text(path)}")
        self.publish(name, version)
        return self.table(name)

    def attach_tables(self, data_dir: str, names) -> None:
        """Attach several declared tables from a data directory."""
        from quarry.sources.tables import TABLE_SCHEMAS, table_path

        for name in names:
            self.attach(name, table_path(data_dir, name), TABLE_SCHEMAS[name])

    def _refuse_existing(self, name: str) -> None:
        if self.exists(name):
            raise ValueError(f"{self.qualified(name)} already exists")

    def _make(self, version: str, declaration: str) -> str:
        self.spark.sql(f"CREATE TABLE {self.qualified(version)} {declaration}")
        self._made.add(self.qualified(version))
        return version

    def create(self, name: str, columns_ddl: str, properties: dict[str, str] | None = None,
               partitioned_by: list[str] | None = None) -> None:
        """Create an empty managed table from a column list DDL."""
        self._refuse_existing(name)
        version = self._make(self._version(name), self._declaration(columns_ddl, partitioned_by))
        if properties:
            self.set_properties(version, properties)
        self.publish(name, version)

    @staticmethod
    def _declaration(columns_ddl: str, partitioned_by: list[str] | None = None) -> str:
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
        return f"({columns_ddl}) USING parquet{parts}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store a DataFrame as a new managed table and return the stored rows."""
        self.create(name, schema_ddl(df))
        df.write.insertInto(self.qualified(self.stored(name)))
        return self.table(name)

    def stage(self, hint: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame under a fresh name; the result no longer
        depends on the tables it was computed from."""
        return self.table(self._stage(hint, df))

    def _stage(self, hint: str, df: DataFrame) -> str:
        staged = self._make(self._version(hint), self._declaration(schema_ddl(df)))
        df.write.insertInto(self.qualified(staged))
        return staged

    @contextmanager
    def staged(self, hint: str, df: DataFrame) -> Iterator[DataFrame]:
        """Like ``stage``, but only for the length of a ``with`` block."""
        version = self._stage(hint, df)
        try:
            yield self.table(version)
        finally:
            self._discard(version)

    def _kind(self, name: str) -> str:
        return self.spark.catalog.getTable(f"{self.namespace}.{name}").tableType

    def is_attached(self, name: str) -> bool:
        """Whether a table is external data registered with ``attach``."""
        return self._kind(self.stored(name)) == "EXTERNAL"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name.

        A managed table gets the rows in one write job.  Attached data is
        never written to: the first append copies it, with the new rows, into
        a managed table that takes its place.
        """
        current = self.table(name)
        rows = df.select(*current.columns)
        if self.is_attached(name):
            self.replace(name, current.unionByName(rows))
        else:
            rows.write.insertInto(self.qualified(self.stored(name)))

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace the partitions of a managed table that ``df`` has rows of; all others stay as they are."""
        setting = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            df.write.insertInto(self.qualified(self.stored(name)), overwrite=True)
        finally:
            self.spark.conf.set(setting, previous)

    def prepare(self, name: str, df: DataFrame, columns_ddl: str | None = None,
                partitioned_by: list[str] | None = None) -> str:
        """Write the next version of table ``name`` and return the version's
        name; ``commit`` puts it in place.

        It is declared like the current one (columns, types, defaults and
        partitioning) unless a new column list is given (schema migration).
        """
        declaration = (f"LIKE {self.qualified(self.stored(name))} USING parquet" if columns_ddl is None
                       else self._declaration(columns_ddl, partitioned_by))
        staged = self._make(self._version(name), declaration)
        df.select(*self.table(staged).columns).write.insertInto(self.qualified(staged))
        return staged

    def commit(self, name: str, staged: str) -> DataFrame:
        """Carry the table's properties over to the version ``staged`` and publish it."""
        props = self.properties(name)
        props.update(self._raised_high_water(name, props))
        if props:
            self.set_properties(staged, props)
        old = self.stored(name)
        if old == name:  # made outside the workspace, so its name has to be freed first
            old = self._version(name)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(old)}")
        self.publish(name, staged)
        self._discard(old)
        return self.table(name)

    def replace(self, name: str, df: DataFrame, columns_ddl: str | None = None,
                partitioned_by: list[str] | None = None) -> DataFrame:
        """Make ``df`` the new content of table ``name`` (prepare, then commit)."""
        return self.commit(name, self.prepare(name, df, columns_ddl, partitioned_by))

    def _discard(self, version: str) -> None:
        """Drop a version nobody is led to any more, unless its data is older than this run."""
        if self.qualified(version) in self._made or self._kind(version) == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualified(version)}")
            self._made.discard(self.qualified(version))

    def drop(self, name: str) -> None:
        """Drop a table; managed data is deleted only if it was made in this run."""
        if not self.exists(name):
            return
        version = self.stored(name)
        if version != name:
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
        elif self.qualified(name) not in self._made:
            version = self._version(name)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(version)}")
        self._discard(version)

    # -- generated keys ------------------------------------------------------
    HIGH_WATER = PROPERTY_PREFIX + "high_water."

    def declare_key(self, name: str, column: str) -> int:
        """Declare a generated key column and record its high-water mark.

        From then on every rewrite of the table keeps the mark at least as
        high as any key the table has held, so deleted keys are never handed
        out again.
        """
        mark = self._raised_high_water(name, {self.HIGH_WATER + column: "0"})
        self.set_properties(name, mark)
        return int(next(iter(mark.values())))

    def _raised_high_water(self, name: str, props: dict[str, str]) -> dict[str, str]:
        keys = [k[len(self.HIGH_WATER):] for k in props if k.startswith(self.HIGH_WATER)]
        if not keys:
            return {}
        from pyspark.sql import functions as F

        row = self.table(self.stored(name)).agg(*[F.max(F.col(k)).alias(k) for k in keys]).first()
        raised = {}
        for k in keys:
            stored = int(props.get(self.HIGH_WATER + k, "0"))
            current = row[k]
            raised[self.HIGH_WATER + k] = str(max(stored, int(current) if current is not None else 0))
        return raised

    # -- properties and defaults ------------------------------------------
    def _own_properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r.key: r.value for r in rows if r.key.startswith(PROPERTY_PREFIX)}

    def properties(self, name: str) -> dict[str, str]:
        return self._own_properties(self.stored(name))

    def set_properties(self, name: str, props: dict[str, str]) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(self.stored(name))} SET TBLPROPERTIES {_properties_sql(props)}")

    def set_default(self, name: str, column: str, sql_value: str) -> None:
        """Declare a column default for later inserts (existing rows keep theirs)."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(self.stored(name))} ALTER COLUMN `{_check_name(column)}` "
            f"SET DEFAULT {sql_value}"
        )

    def defaults(self, name: str) -> dict[str, str]:
        """Column defaults as SQL expression text."""
        out = {}
        for field in self.table(self.stored(name)).schema.fields:
            text = field.metadata.get("CURRENT_DEFAULT")
            if text is not None:
                out[field.name] = text
        return out

    def column_types(self, name: str) -> dict[str, str]:
        """Column types as declared, with the length limits of text."""
        return {f.name: f.metadata.get("__CHAR_VARCHAR_TYPE_STRING", f.dataType.simpleString())
                for f in self.table(self.stored(name)).schema.fields}

    def partition_columns(self, name: str) -> list[str]:
        columns = self.spark.catalog.listColumns(f"{self.namespace}.{self.stored(name)}")
        return [c.name for c in columns if c.isPartition]

    def redefine(self, name: str, rows: DataFrame, types: dict[str, str], defaults: dict[str, str]) -> DataFrame:
        """Replace a table by ``rows`` with the columns in ``types``; other defaults and the partitioning are kept."""
        kept = self.defaults(name) | defaults
        ddl = ", ".join(f"`{c}` {t}" + (f" DEFAULT {kept[c]}" if c in kept else "") for c, t in types.items())
        return self.replace(name, rows, ddl, [c for c in self.partition_columns(name) if c in types])

    # -- views -------------------------------------------------------------
    def view_name(self, name: str) -> str:
        return self.qualified(name)

    def create_view(self, name: str, select_sql: str, replace: bool = False) -> None:
        verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
        self.spark.sql(f"{verb} {self.qualified(name)} AS {select_sql}")

    def views(self) -> list[str]:
        """Names of the views that are not tables published by ``publish``."""
        return [t.name for t in self.spark.catalog.listTables(self.namespace)
                if t.tableType == "VIEW" and self.stored(t.name) == t.name]
