"""Reading the portfolio tables with their declared schemas.

Each table is read from a Parquet location (or taken from a DataFrame the caller already
has), its source columns are mapped to the declared names, every declared column is checked
for presence and a compatible type, and the frame is projected and cast to the declared
schema. No row is dropped or changed. Column pruning and filter pushdown still reach the
Parquet scan, since the conformance step is a plain projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import IDENTIFIER_COLUMNS, TABLE_SCHEMAS

TABLE_NAMES = tuple(TABLE_SCHEMAS)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it in an incompatible type."""


class PortfolioTables:
    """The seven conformed input tables, as attributes named after the tables.

    Tables read from storage are opened on first use, so a job touching two tables never
    lists or reads the footers of the other five.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            if loader is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = loader(name)
        return frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def replace(self, **frames: DataFrame) -> PortfolioTables:
        """A copy with some tables swapped for other frames."""
        return PortfolioTables(self._loader, **{**self._frames, **frames})


def _compatible(source: T.DataType, target: T.DataType, identifier: bool) -> bool:
    if identifier and isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, *_INTEGRAL))
    if isinstance(target, _INTEGRAL):
        return isinstance(source, _INTEGRAL) and (
            _INTEGRAL_RANK[type(source)] <= _INTEGRAL_RANK[type(target)]
        )
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return (source.scale <= target.scale
                    and source.precision - source.scale <= target.precision - target.scale)
        if isinstance(source, _INTEGRAL):
            return _INTEGRAL_DIGITS[type(source)] <= target.precision - target.scale
        return False
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType))
    return type(source) is type(target)


def conform(df: DataFrame, name: str, column_map: Mapping[str, str] | None = None,
            id_type: T.DataType | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    ``column_map`` maps source column names to declared names. Identifier columns
    stay strings if they are strings in the source, so ``007`` and ``7`` remain two ids, and are
    long integers otherwise; ``id_type`` sets one type for all tables, where integers may become
    strings but not the reverse. A missing or mistyped column raises :class:`SchemaMismatch`.
    """
    schema = TABLE_SCHEMAS[name]
    renames = dict(column_map or {})
    source_types = {renames.get(f.name, f.name): (f.name, f.dataType) for f in df.schema.fields}
    columns, problems = [], []
    for field in schema.fields:
        if field.name not in source_types:
            problems.append(f"missing column {field.name}")
            continue
        source_name, source_type = source_types[field.name]
        identifier = field.name in IDENTIFIER_COLUMNS
        own_type = source_type if isinstance(source_type, T.StringType) else T.LongType()
        target = (id_type or own_type) if identifier else field.dataType
        if not _compatible(source_type, target, identifier):
            problems.append(f"column {field.name} is {source_type.simpleString()}, "
                            f"expected {target.simpleString()}")
            continue
        col = F.col(f"`{source_name}`")
        if source_type != target:
            col = col.cast(target)
        columns.append(col.alias(field.name))
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*columns)


def read_table(spark: SparkSession, location: str, name: str,
               column_map: Mapping[str, str] | None = None,
               id_type: T.DataType | None = None, file_format: str = "parquet") -> DataFrame:
    """Read one table stored as ``<location>/<name>.<file_format>`` and conform it.

    The stored names and types are checked against the declared ones first. The table is then read
    with a schema of the declared columns alone, each in its declared type, or in the compatible
    stored type that :func:`conform` casts.
    """
    path, renames = f"{location.rstrip('/')}/{name}.{file_format}", dict(column_map or {})
    stored = spark.read.format(file_format).load(path)
    conform(stored, name, column_map, id_type)
    declared = T.StructType([field for field in stored.schema if renames.get(field.name, field.name) in TABLE_SCHEMAS[name].names])
    return conform(spark.read.schema(declared).format(file_format).load(path), name, column_map, id_type)


def load_tables(spark: SparkSession, location: str,
                column_maps: Mapping[str, Mapping[str, str]] | None = None,
                id_type: T.DataType | None = None, file_format: str = "parquet") -> PortfolioTables:
    """The seven portfolio tables under ``location``, each read with its declared schema
    on first use."""
    maps = column_maps or {}

    def loader(name: str) -> DataFrame:
        return read_table(spark, location, name, maps.get(name), id_type, file_format)

    return PortfolioTables(loader)


def tables_from_frames(frames: Mapping[str, DataFrame],
                       column_maps: Mapping[str, Mapping[str, str]] | None = None,
                       id_type: T.DataType | None = None) -> PortfolioTables:
    """Conform DataFrames the caller already holds (for example catalog tables)."""
    maps = column_maps or {}
    return PortfolioTables(**{name: conform(frames[name], name, maps.get(name), id_type)
                              for name in TABLE_NAMES})


def table_row_counts(tables: PortfolioTables) -> DataFrame:
    """One row per input table with the number of rows read, repeats and nulls included."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.as_dict().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
