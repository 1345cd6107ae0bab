"""Parse an extract's string fields into typed columns and report validation errors."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, VarcharType

from adloom.functions.parsing import empty_to_null, parse_as
from adloom.operators.reshape import evaluate_once
from adloom.schemas import EXTRACT_FIELDS, ExtractField


def fact_value(field: ExtractField) -> Column:
    """Parse an extract field as a fact column. Empty or invalid values become null; dates are timestamped midnight."""
    raw = F.col(field.name)
    value = parse_as(
        empty_to_null(raw) if isinstance(field.data_type, VarcharType) else raw,
        field.data_type,
    )
    return (
        value.cast("timestamp_ntz") if isinstance(field.data_type, DateType) else value
    )


def to_fact(
    extract: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[ExtractField] = EXTRACT_FIELDS,
) -> DataFrame:
    """Rename and cast extract fields to the fact schema. Invalid values become null and no rows are rejected."""
    return extract.select(
        *keep, *[fact_value(field).alias(field.fact_name) for field in fields]
    )


def validate_fields(
    extract: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[ExtractField] = EXTRACT_FIELDS,
) -> DataFrame:
    """Convert fields as in :func:`to_fact` and add an ``errors`` column that is null for valid rows.

    For invalid rows, it lists ``(columnname, rawfieldvalue, errorcode, errorreason)`` for each invalid field.
    The codes are ``NOT_NULL``, ``LENGTH`` and ``TYPE``. If the extract has a ``malformed`` column, flagged
    rows get the single code ``MALFORMED``. Rejected rows retain their raw values as JSON in ``raw_record``.
    """
    typed = extract.withColumns(
        {f"_typed_{field.name}": fact_value(field) for field in fields}
    )
    invalid_flags = F.array(
        *[_is_invalid(field, F.col(f"_typed_{field.name}")) for field in fields]
    )
    typed = evaluate_once(typed, "_bad", invalid_flags)

    errors = F.when(
        F.array_contains("_bad", True), _describe_invalid_fields(F.col("_bad"), fields)
    )
    if "malformed" in extract.columns:
        reason = f"the line is not {len(fields)} well-formed CSV fields"
        malformed_error = _build_error_struct(
            F.lit("*"), F.lit(None).cast("string"), F.lit("MALFORMED"), F.lit(reason)
        )
        errors = F.when(F.col("malformed"), F.array(malformed_error)).otherwise(errors)
    fact_columns = [
        F.col(f"_typed_{field.name}").alias(field.fact_name) for field in fields
    ]
    raw_record = F.when(
        F.col("errors").isNotNull(),
        F.to_json(F.struct(*[field.name for field in fields])),
    )
    return typed.withColumn("errors", errors).select(
        *keep, *fact_columns, "errors", raw_record.alias("raw_record")
    )


def _is_invalid(field: ExtractField, value: Column) -> Column:
    return (
        value.isNull() if field.required else value.isNull() & (F.col(field.name) != "")
    )


def _build_error_struct(
    column: Column, raw: Column, code: Column, reason: Column
) -> Column:
    return F.struct(
        column.alias("columnname"),
        raw.alias("rawfieldvalue"),
        code.alias("errorcode"),
        reason.alias("errorreason"),
    )


def _describe_invalid_fields(
    invalid_flags: Column, fields: Sequence[ExtractField]
) -> Column:
    names = F.lit([field.name for field in fields])
    types = F.lit([field.data_type.simpleString() for field in fields])

    def build_field_error(raw: Column, i: Column) -> Column:
        raw = empty_to_null(raw)
        code = (
            F.when(raw.isNull(), "NOT_NULL")
            .when(types[i].startswith("varchar"), "LENGTH")
            .otherwise("TYPE")
        )
        message = F.when(raw.isNull(), " is required").otherwise(
            F.concat(F.lit(" is not a valid "), types[i])
        )
        return F.when(
            invalid_flags[i],
            _build_error_struct(names[i], raw, code, F.concat(names[i], message)),
        )

    return F.array_compact(
        F.transform(F.array(*[field.name for field in fields]), build_field_error)
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("errors").isNull()).drop("errors")


def get_rejected_records(validated: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per rejected record, with the ``keep`` columns and its concatenated error reasons."""
    reason = F.array_join(F.col("errors")["errorreason"], "; ")
    return validated.filter(F.col("errors").isNotNull()).select(
        *keep, reason.alias("reason")
    )


def explode_load_errors(validated: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per field error, prefixed with the ``keep`` columns that identify its source."""
    return validated.select(*keep, F.inline("errors"))


def load_tracker(
    validated: DataFrame,
    files: DataFrame,
    file_key: str,
    keys: Sequence[str],
    max_error_rate: float = 0.0,
) -> DataFrame:
    """Add record counts to each row of ``files`` and flag files whose error rate exceeds ``max_error_rate``.

    The processed count always equals loaded plus rejected. Distinct ``keys`` are counted over loaded records only.
    """
    is_valid = F.col("errors").isNull()
    counts = validated.groupBy(file_key).agg(
        F.count("*").alias("noofprocessedrecs"),
        F.count_if(is_valid).alias("noofloadedrecs"),
        F.count_if(~is_valid).alias("nooferrorrecs"),
        F.count_distinct(F.when(is_valid, F.struct(*keys))).alias("noofuniquekeys"),
    )
    threshold = Fraction(str(max_error_rate))
    is_bad_file = (
        F.col("nooferrorrecs") * threshold.denominator
        > F.col("noofprocessedrecs") * threshold.numerator
    )
    reason = F.format_string(
        f"%d of %d records were rejected, over the limit of {float(100 * threshold):g} percent",
        "nooferrorrecs",
        "noofprocessedrecs",
    )
    return (
        files.join(counts, file_key, "left")
        .fillna(0, counts.columns[1:])
        .withColumns(
            {"isbadfile": is_bad_file, "badfilereason": F.when(is_bad_file, reason)}
        )
    )
