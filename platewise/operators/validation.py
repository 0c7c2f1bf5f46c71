"""Schema validation rules as column expressions, so a table can be validated in a single scan."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions import documents
from platewise.sources.schema import Field, Table


def column_rules(table: Table) -> dict[tuple[str, str], Column]:
    """Map each ``(column_name, rule)`` to a predicate that is true when a row violates the rule.

    The rules are 'required', 'length', 'json' and 'value'. A null can only violate 'required'.
    """
    return {
        (field.name, rule): is_violated
        for field in table.fields
        for rule, is_violated in _field_rules(field)
    }


def rule_violations(rules: Mapping[tuple[str, str], Column]) -> Column:
    """Return an array of ``(column_name, rule)`` structs for the row's violations, or null if there are none."""
    violations = (
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for (name, rule), is_violated in rules.items()
    )
    return F.when(violates_any_rule(rules), F.array_compact(F.array(*violations)))


def violates_any_rule(rules: Mapping[tuple[str, str], Column]) -> Column:
    return reduce(operator.or_, rules.values())


def _field_rules(field: Field) -> Iterator[tuple[str, Column]]:
    value = F.col(field.name)
    if field.required:
        yield "required", value.isNull()
    if field.max_length is not None:
        yield "length", F.length(value) > field.max_length
    if field.is_json:
        yield "json", value.isNotNull() & ~documents.is_valid_json(value)
    value_violations = [~value.isin(*field.allowed)] if field.allowed else []
    if field.at_least is not None:
        value_violations.append(value < field.at_least)
    if field.at_most is not None:
        value_violations.append(value > field.at_most)
    if value_violations:
        yield "value", reduce(operator.or_, value_violations)
