"""Relabel values using ordered substring rules. The first matching rule applies."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, expr

from staygrid.functions.text import quoted, text_literal
from staygrid.runtime import materialize

RULES_PER_PASS = 200


@dataclass(frozen=True)
class Rule:
    """Matches labels that contain every substring in ``all_of`` and at least one in ``any_of``, if non-empty.

    A matching label is replaced by all of ``new_labels``, or dropped if ``new_labels`` is empty.
    """

    new_labels: tuple[str, ...]
    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()


def _rule_match_sql(rule: Rule, label_sql: str) -> str:
    def contains_sql(substrings: Iterable[str], operator: str) -> str:
        return (
            f" {operator} ".join(
                f"contains({label_sql}, {text_literal(text)})" for text in substrings
            )
            or "true"
        )

    return (
        f"({contains_sql(rule.all_of, 'AND')}) AND ({contains_sql(rule.any_of, 'OR')})"
    )


def _first_match_sql(
    label_sql: str, branches: Iterable[tuple[Rule, str]], default_sql: str
) -> str:
    cases = " ".join(
        f"WHEN {_rule_match_sql(rule, label_sql)} THEN {result_sql}"
        for rule, result_sql in branches
    )
    return f"CASE {cases} ELSE {default_sql} END" if cases else default_sql


def _new_labels_sql(rule: Rule) -> str:
    return (
        f"CAST(array({', '.join(map(text_literal, rule.new_labels))}) AS ARRAY<STRING>)"
    )


def relabel_sql(label_sql: str, rules: Sequence[Rule]) -> str:
    """Return SQL that maps the expression ``label_sql`` to its array of replacement labels."""
    return _first_match_sql(
        label_sql,
        ((rule, _new_labels_sql(rule)) for rule in rules),
        f"array({label_sql})",
    )


def relabel(df: DataFrame, column: str, rules: Sequence[Rule]) -> DataFrame:
    """Explode each row into one row per replacement label. Unmatched labels and nulls are unchanged."""
    return df.withColumn(column, explode(expr(relabel_sql(quoted(column), rules))))


def relabel_set(column: str, rules: Sequence[Rule] = ()) -> Column:
    """Relabel an array column and return its distinct non-null labels in byte order. Null arrays become empty."""
    labels_sql = f"coalesce(array_compact({quoted(column)}), array())"
    if rules:
        labels_sql = (
            f"flatten(transform({labels_sql}, label -> {relabel_sql('label', rules)}))"
        )
    return expr(f"sort_array(array_distinct({labels_sql}))")


def _paginate_rules(rules_df: DataFrame, page_size: int) -> Iterator[dict[int, Rule]]:
    def clean_list(values: Iterable[str | None]) -> tuple[str, ...]:
        return tuple(dict.fromkeys(value for value in values if value is not None))

    for offset in itertools.count(step=page_size):
        page = rules_df.orderBy("rule_no").offset(offset).limit(page_size).collect()
        yield {
            r.rule_no: Rule(
                clean_list(r.new_labels), clean_list(r.all_of), clean_list(r.any_of)
            )
            for r in page
        }
        if len(page) < page_size:
            return


def match_rule_table(
    labels_df: DataFrame,
    column: str,
    rules_df: DataFrame,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``rule_no`` and ``new_labels`` of the lowest-numbered matching rule in ``rules_df``.

    ``rules_df`` has a unique ``rule_no`` and the three ``Rule`` fields as arrays. Unmatched rows get a null
    ``rule_no`` and keep their label. Rules are compiled to SQL in bounded batches, one per pass over the
    labels, so a rule table of any size needs neither a broadcast nor a cross join.
    """
    label_sql = quoted(column)
    no_match_sql = "CAST(NULL AS STRUCT<rule_no: BIGINT, new_labels: ARRAY<STRING>>)"
    df = labels_df.withColumn("_match", expr(no_match_sql))
    for page_index, page in enumerate(_paginate_rules(rules_df, rules_per_pass)):
        branches = (
            (
                rule,
                f"named_struct('rule_no', {rule_no}L, 'new_labels', {_new_labels_sql(rule)})",
            )
            for rule_no, rule in page.items()
        )
        input_df = materialize(df) if page_index else df
        df = input_df.withColumn(
            "_match",
            coalesce("_match", expr(_first_match_sql(label_sql, branches, "NULL"))),
        )
    return df.selectExpr(
        "* EXCEPT (_match)",
        "_match.rule_no",
        f"coalesce(_match.new_labels, array({label_sql})) AS new_labels",
    )
