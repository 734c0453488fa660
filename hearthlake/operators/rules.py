"""Row-level validation rules, with per-row failures and per-rule failure counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, count, count_if, expr, lit, when


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should meet. On a null result, a required rule fails and an optional one passes."""

    name: str
    condition: str
    required: bool = True

    def fails(self) -> Column:
        """Return whether a row fails the rule. Never null."""
        return expr(f"({self.condition}) IS {'NOT TRUE' if self.required else 'FALSE'}")


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that a row fails, in rule order."""
    empty = array().cast("array<string>")
    return concat(
        empty,
        *(when(rule.fails(), array(lit(rule.name))).otherwise(empty) for rule in rules),
    )


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule. Never null."""
    passes = lit(True)
    for rule in rules:
        passes &= ~rule.fails()
    return passes


def failure_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregate expressions for `checked_rows` and each rule's failure count, aliased to the rule name."""
    return [
        count("*").alias("checked_rows"),
        *(count_if(rule.fails()).alias(rule.name) for rule in rules),
    ]
