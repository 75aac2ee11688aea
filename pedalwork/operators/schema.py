"""Data-dependent schema operators: type discovery, mixed-type resolution, null pruning.

A Spark plan's schema is fixed when it is analysed, so operators whose output schema
depends on the data run one census aggregate first (a single pass over all columns that
returns one row) and then build the plan from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwork.functions.text import text_kind, text_to_bigint, text_to_double


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _kind_columns(columns: list[str]) -> dict[str, Column]:
    return {f"__kind_{i}": text_kind(_q(name)) for i, name in enumerate(columns)}


def schema_census(columns: list[str]) -> list[Column]:
    """Aggregate expressions counting, per text column, its rows, values and value kinds.

    They read the kind columns added by ``with_kinds`` (each value is classified once)
    and can run as an ordinary aggregate or be observed while another action (such as a
    curation write) passes over the same rows, so discovery costs no extra pass.
    """
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i in range(len(columns)):
        kind = F.col(f"__kind_{i}")
        exprs += [
            F.count(kind).alias(f"v{i}"),
            F.count_if(kind == "string").alias(f"s{i}"),
            F.count_if(kind == "double").alias(f"d{i}"),
        ]
    return exprs


def with_kinds(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with one value-kind column per text column, for ``schema_census``."""
    return df.withColumns(_kind_columns(columns))


def observe_schema(df: DataFrame, columns: list[str], observation) -> DataFrame:
    """``df`` unchanged, with the schema census of ``columns`` observed as it is read."""
    kinds = _kind_columns(columns)
    return with_kinds(df, columns).observe(observation, *schema_census(columns)).drop(*kinds)


def infer_schema(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per text column: ``(ordinal, column_name, inferred_type, n_values, n_null)``.

    Every non-NULL value is classified as long, double or string (blanks around it
    ignored). ``bigint`` when every value is long; ``double`` when every value is a number
    and at least one is not long; ``string`` otherwise, including columns with no values.
    The whole census is one aggregate and stays distributed: the result rows are built
    from the aggregate row inside Spark.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    census = with_kinds(df.select(*[_q(c) for c in columns]), columns).agg(*schema_census(columns))
    cells = []
    for i, name in enumerate(columns):
        n_values, n_string, n_double = F.col(f"v{i}"), F.col(f"s{i}"), F.col(f"d{i}")
        inferred = (
            F.when((n_values == 0) | (n_string > 0), F.lit("string"))
            .when(n_double > 0, F.lit("double"))
            .otherwise(F.lit("bigint"))
        )
        cells.append(
            F.struct(
                F.lit(i + 1).cast("int").alias("ordinal"),
                F.lit(name).alias("column_name"),
                inferred.alias("inferred_type"),
                n_values.cast("bigint").alias("n_values"),
                (F.col("rows") - n_values).cast("bigint").alias("n_null"),
            )
        )
    return census.select(F.inline(F.array(*cells)))


def schema_report(spark: SparkSession, columns: list[str], census) -> DataFrame:
    """The ``infer_schema`` rows built from a collected ``schema_census`` result."""
    c = census.asDict() if hasattr(census, "asDict") else dict(census)
    rows = []
    for i, name in enumerate(columns):
        n_values, n_string, n_double = c[f"v{i}"], c[f"s{i}"], c[f"d{i}"]
        inferred = "string" if n_values == 0 or n_string > 0 else ("double" if n_double > 0 else "bigint")
        rows.append((i + 1, name, inferred, n_values, c["rows"] - n_values))
    return spark.createDataFrame(rows, "ordinal int, column_name string, inferred_type string, n_values bigint, n_null bigint")


def describe_schema(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Column names and simple SQL type names of a DataFrame, one row per top-level column."""
    spark = spark or df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
    schema = "ordinal int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def _variant_kind(c: Column) -> Column:
    t = F.upper(F.schema_of_variant(c))
    return (
        F.when(c.isNull() | (t == "NULL"), F.lit(None).cast("string"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("long"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def _kind_expr(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.VariantType):
        return _variant_kind(_q(name))
    return text_kind(_q(name))


def _number(df: DataFrame, name: str, kind: str) -> Column:
    c = _q(name)
    if isinstance(df.schema[name].dataType, T.VariantType):
        return F.try_variant_get(c, "$", "bigint" if kind == "long" else "double")
    return text_to_bigint(c) if kind == "long" else text_to_double(c)


def _text(df: DataFrame, name: str) -> Column:
    c = _q(name)
    if isinstance(df.schema[name].dataType, T.VariantType):
        return F.coalesce(F.try_variant_get(c, "$", "string"), F.to_json(c))
    return c


def resolve_choice(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Resolve mixed-type columns by making a struct with one field per observed kind.

    Examines the named columns (text or VARIANT), or every VARIANT column by default.
    Values are classified as long, double or string; long widens to double when both
    occur. One kind gives a plain column of that type; numbers and text give
    ``struct<long|double, string>`` with exactly one field set per non-NULL row (the number
    for numeric values, the original text otherwise). NULL stays a NULL struct.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.VariantType)]
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    census = []
    for name in columns:
        kind = _kind_expr(df, name)
        for k in ("long", "double", "string"):
            census.append(F.count_if(kind == k).alias(f"{name}\u0000{k}"))
    counts = df.agg(*census).first().asDict()

    replaced = {}
    for name in columns:
        has = {k: counts[f"{name}\u0000{k}"] > 0 for k in ("long", "double", "string")}
        number_kind = "double" if has["double"] else ("long" if has["long"] else None)
        kind = _kind_expr(df, name)
        if number_kind and has["string"]:
            number_type = "bigint" if number_kind == "long" else "double"
            is_number = kind.isin("long", "double")
            value = F.when(
                _q(name).isNotNull(),
                F.struct(
                    F.when(is_number, _number(df, name, number_kind)).cast(number_type).alias(number_kind),
                    F.when(kind == "string", _text(df, name)).cast("string").alias("string"),
                ),
            )
        elif number_kind:
            value = F.when(kind.isNotNull(), _number(df, name, number_kind))
        else:
            value = _text(df, name).cast("string")
        replaced[name] = value
    return df.withColumns(replaced)


def _non_null_census(df: DataFrame) -> tuple[int, dict[str, int]]:
    exprs = [F.count(F.lit(1)).alias("\u0000rows")]
    for f in df.schema.fields:
        exprs.append(F.count(_q(f.name)).alias(f.name))
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                exprs.append(F.count(_q(f.name).getField(sub.name)).alias(f"{f.name}.{sub.name}"))
    row = df.agg(*exprs).first().asDict()
    return row.pop("\u0000rows"), row


def drop_null_fields(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop columns (and struct fields) that are NULL in every row; keep every row.

    Empty strings, zero and NaN are values. An empty input keeps its schema. Dropping
    every column is an error, since a Parquet file cannot have an empty schema. This is a
    column operation, not ``dropna``.
    """
    n_rows, counts = _non_null_census(df)
    if n_rows == 0:
        return df
    drop = [f.name for f in df.schema.fields if counts[f.name] == 0 and f.name not in keep]
    if len(drop) == len(df.columns):
        raise ValueError("every column is NULL in every row; nothing would remain")
    out = df.drop(*drop) if drop else df
    for f in out.schema.fields:
        if isinstance(f.dataType, T.StructType):
            empty = [s.name for s in f.dataType.fields if counts.get(f"{f.name}.{s.name}", 1) == 0]
            if empty and len(empty) < len(f.dataType.fields):
                out = out.withColumn(f.name, _q(f.name).dropFields(*empty))
    return out
