"""JSON lines of uneven quality: typed loads that set broken lines aside, and loads without a schema.

Both take ``lines``, a DataFrame of ``value`` (a line of text) and
``source_file`` (the file it stands in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TooManyRejected(RuntimeError):
    """A load met more broken lines than allowed; the table it fills is unchanged."""


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with ``row``, of ``schema``, and ``reason``, why the line is rejected, or NULL.

    Each key fills the column of exactly its name; other keys are ignored and
    missing ones give NULL. A line is rejected if it is no complete JSON
    object, or for the first column whose value doesn't fit its type.
    """
    as_text = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema), T.StructField("_corrupt_record", T.StringType())])
    # Exploded, so that a line is parsed once: a filter on ``reason`` would otherwise parse it for every column again.
    parsed = lines.select("value", "source_file", F.explode(F.array(F.from_json("value", as_text))).alias("_text"))
    typed = {f.name: F.col("_text")[f.name].try_cast(f.dataType) for f in schema}
    reason = F.lit(None).cast("string")
    for name, value in reversed(typed.items()):
        reason = F.when(F.col("_text")[name].isNotNull() & value.isNull(), F.lit(f"value of {name}")).otherwise(reason)
    whole = F.col("value").rlike(r"^\s*\{") & F.col("_text._corrupt_record").isNull() & F.col("_text").isNotNull()
    return parsed.select(
        "value", "source_file", F.struct(*(v.alias(n) for n, v in typed.items())).alias("row"),
        F.when(whole, reason).otherwise("no JSON object").alias("reason"),
    )


def load_typed_lines(
    lines: DataFrame, schema: T.StructType, staging_path: str, quarantine_path: str, max_errors: int | None = None
) -> DataFrame:
    """Replace the staging table by the accepted ``lines`` and return it.

    Rejected ones are stored first, with file and reason. If they are more
    than ``max_errors``, ``TooManyRejected`` is raised and the staging table
    stays as it was.
    """
    spark = lines.sparkSession
    tagged = parse_lines(lines, schema)
    tagged.where("reason is not null").select("source_file", "reason", "value").write.mode("overwrite").parquet(quarantine_path)
    if max_errors is not None:
        rejected = spark.read.parquet(quarantine_path).count()
        if rejected > max_errors:
            raise TooManyRejected(f"{rejected} lines rejected, {max_errors} allowed; see {quarantine_path}")
    tagged.where("reason is null").select("row.*").write.mode("overwrite").parquet(staging_path)
    return spark.read.schema(schema).parquet(staging_path)


def field_report(lines: DataFrame) -> DataFrame:
    """Every field of the JSON ``lines`` by type of value (text, number, or another JSON type).

    Columns: field, value_type, value_count (lines with such a value),
    file_count, first_file, last_file, and changed, whether the field has
    values of several types. Nulls are no values; names are case-sensitive.
    """
    fields = lines.select("source_file", F.explode(F.from_json("value", "map<string, variant>")).alias("field", "_value"))
    kind = F.schema_of_variant("_value")
    value_type = (
        F.when(kind == "STRING", "text").when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), "number").otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))
    )
    by_file = fields.where(kind != "VOID").groupBy("field", value_type.alias("value_type"), "source_file").agg(F.count(F.lit(1)).alias("n"))
    found = by_file.groupBy("field", "value_type").agg(
        F.sum("n").alias("value_count"), F.count(F.lit(1)).alias("file_count"), F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file")
    )
    types = found.groupBy("field").agg((F.count(F.lit(1)) > 1).alias("changed"))
    return found.join(types, "field").select("field", "value_type", "value_count", "file_count", "first_file", "last_file", "changed")


def load_inferred_lines(spark: SparkSession, lines: DataFrame, table_path: str, report_path: str) -> DataFrame:
    """Store ``lines`` as one table with a column per field found, and return the stored ``field_report``.

    Fields that only hold numbers become doubles, and all others text, so that
    a value is kept whatever type its file gives it. Fields whose names differ
    only in case share a column name but for a number at its end.
    """
    field_report(lines).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    types: dict[str, set[str]] = {}
    for r in report.select("field", "value_type").collect():  # one row per field and type
        types.setdefault(r["field"], set()).add(r["value_type"])
    columns, taken = [], {"source_file"}
    for field in sorted(types):
        name, n = field, 2
        while name.lower() in taken:
            name, n = f"{field}_{n}", n + 1
        taken.add(name.lower())
        value = F.try_element_at("_fields", F.lit(field))
        columns.append(F.try_variant_get(value, "$", "double" if types[field] == {"number"} else "string").alias(name))
    parsed = lines.select("source_file", F.from_json("value", "map<string, variant>").alias("_fields"))
    parsed.select("source_file", *columns).write.mode("overwrite").parquet(table_path)
    return report
