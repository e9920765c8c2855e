"""Declared schemas for the input tables, and typed readers.

Readers check the file's own schema first and fail when a declared column is
missing, then project exactly the declared columns with their declared types.
The projection lets Catalyst prune every other column at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BORROWERS = _schema(
    ("client_uuid", _S), ("company_type", _S), ("company_size", _S), ("industry", _S)
)

REPAYMENTS = _schema(
    ("loan_id", _L), ("client_uuid", _S),
    ("start_date", _S), ("original_due_date", _S), ("current_due_date", _S),
    ("deleted_date", _S), ("paid_date", _S),
    ("current_principal", _MONEY), ("current_interest", _MONEY),
    ("paid_principal", _MONEY), ("paid_interest", _MONEY),
    ("times_rescheduled", _I),
)

PANEL_AREAS = _schema(("area_code", _S), ("area_name", _S), ("region", _S), ("income_group", _S))

INDICATOR_SERIES = _schema(
    ("indicator_code", _S), ("indicator_name", _S), ("topic", _S), ("first_year", _I), ("source_note", _S)
)

PANEL_YEARS = tuple(range(2010, 2021))

INDICATOR_PANEL = _schema(
    ("area_name", _S), ("area_code", _S), ("indicator_name", _S), ("indicator_code", _S),
    *[(f"y{year}", _D) for year in PANEL_YEARS],
)

TRANSITIONS = _schema(
    ("env_id", _L), ("state", _L), ("action", _I), ("next_state", _L), ("prob", _D), ("reward", _D)
)

GRID_STEPS = _schema(
    ("step_id", _L), ("actor_id", _L), ("env_id", _L), ("ts", T.TimestampType()),
    ("state", _L), ("action", _I), ("reward", _D), ("next_state", _L), ("done", T.BooleanType()),
)

POLE_FRAMES = _schema(
    ("frame_id", _L), ("run_name", _S), ("actor_id", _L), ("batch_no", _L), ("ts", T.TimestampType()),
    ("obs", T.ArrayType(T.FloatType())), ("action", _I), ("reward", _D),
    ("next_obs", T.ArrayType(T.FloatType())), ("step_count", _I), ("done", T.BooleanType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "borrowers": BORROWERS,
    "repayments": REPAYMENTS,
    "panel_areas": PANEL_AREAS,
    "indicator_series": INDICATOR_SERIES,
    "indicator_panel": INDICATOR_PANEL,
    "transitions": TRANSITIONS,
    "grid_steps": GRID_STEPS,
    "pole_frames": POLE_FRAMES,
}


class MissingColumnsError(ValueError):
    """An input lacks a column that its declared schema requires."""


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail fast when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``: same names, declared types, declared order."""
    require_columns(df, schema.names, what)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from ``data_dir/<name>.parquet`` with its declared types."""
    schema = SCHEMAS[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: tuple[str, ...] = ("NA",)) -> DataFrame:
    """Header CSV scan; empty cells and the given tokens become null.

    Without a schema the column types are inferred from the data (one extra
    pass over the file); production jobs should pass a schema.  The first
    token is also left out of the inference, so numbers stay numbers.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if null_tokens:
        reader = reader.option("nullValue", null_tokens[0])
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    tokens = list(null_tokens)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType) and tokens:
            c = F.when(F.trim(c).isin(tokens) | (F.trim(c) == ""), F.lit(None)).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(out)


def read_export(spark: SparkSession, path: str, name: str, missing: tuple[str, ...] = ()) -> DataFrame:
    """One of the declared tables from a CSV export with a header line.

    Columns are found by their header names, in any order; one that is absent
    is an error.  Empty cells and those that equal a ``missing`` mark are null.
    All other text stays as it is, with its quotes, line breaks and outer
    blanks, and numbers are read from their text without loss.
    """
    text = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    marks = ["", *missing]
    cells = text.select([F.when(~F.col(f"`{c}`").isin(marks), F.col(f"`{c}`")).alias(c) for c in text.columns])
    return conform(cells, SCHEMAS[name], name)


def write_matrix(df: DataFrame, path: str, id_cols: list[str], fmt: str = "csv") -> None:
    """Write a completed matrix with its row labels first.

    Labels may hold commas, quotes and outer blanks; CSV output keeps them all.
    The target path must not exist yet: the writer never replaces data.
    """
    ordered = df.select(*id_cols, *[c for c in df.columns if c not in id_cols])
    writer = ordered.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    else:
        writer.format(fmt).save(path)
