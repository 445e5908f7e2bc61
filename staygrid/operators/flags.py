"""Boolean flag columns generated dynamically from labels in the data.

Each flag column stores its family, label and original name in column metadata. The metadata is preserved
through joins and writes, so downstream steps can look up a flag by label even after it is renamed.

There can be thousands of flags, so expressions are built as SQL strings. Each takes one call to Spark,
whereas the Column API would take dozens.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat, lit, lower, regexp_replace, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from staygrid.functions.text import quoted, text_literal
from staygrid.runtime import collect_at_most, local_table

# All columns must fit in the query plan, so more labels than this is an error unless the caller raises the limit.
MAX_FLAGS = 10_000

# Character replacements that sanitize a label into a column name. Characters in the last group are removed.
_NAME_TRANSLATION_TABLE = str.maketrans(
    {**dict.fromkeys(" -/\\", "_"), "&": "and", **dict.fromkeys(",.:;’'\"()[]{}", "")}
)

# A packed column is a 64-bit integer with the sign bit unused.
_WORD_BITS = 63


@dataclass(frozen=True)
class Flag:
    """The boolean column for a label. ``column`` differs from ``name`` after a name collision in a wider table."""

    family: str
    label: str
    name: str
    column: str

    def as_field(self) -> StructField:
        metadata = {
            "flag": {"family": self.family, "label": self.label, "name": self.name}
        }
        return StructField(self.column, BooleanType(), metadata=metadata)


def _resolve_name_collisions(
    base_names: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    used_names = {"", *map(str.lower, reserved_names)}
    names = []
    for base in base_names:
        candidates = itertools.chain(
            [base], (f"{base}_{suffix}" for suffix in itertools.count(1))
        )
        names.append(next(name for name in candidates if name not in used_names))
        used_names.add(names[-1])
    return names


def name_flags(
    family: str,
    labels: Sequence[str],
    reserved_names: Iterable[str] = (),
    known: Sequence[Flag] = (),
) -> list[Flag]:
    """Return the ``known`` flags unchanged, followed by a flag named after each new label.

    An empty or colliding name gets the first available suffix: ``_1``, ``_2`` and so on.
    """
    known_labels = {flag.label for flag in known}
    new_labels = [label for label in labels if label not in known_labels]
    base_names = (
        label.lower().translate(_NAME_TRANSLATION_TABLE) for label in new_labels
    )
    names = _resolve_name_collisions(
        base_names, [*reserved_names, *(flag.column for flag in known)]
    )
    return [
        *known,
        *(Flag(family, label, name, name) for label, name in zip(new_labels, names)),
    ]


def with_column_names(
    labels_df: DataFrame, reserved_names: Sequence[str] = ()
) -> DataFrame:
    """Add the ``column_name`` that ``name_flags`` would assign. Expects distinct ``family`` and ``label`` pairs.

    Scales to any number of labels. Names can collide only if they match apart from numeric suffixes, so labels
    are grouped on that basis and only groups with a collision are named sequentially.
    """
    base_name = lower("label")
    for code_point, replacement in _NAME_TRANSLATION_TABLE.items():
        base_name = F.replace(base_name, lit(chr(code_point)), lit(replacement))
    groups_df = (
        labels_df.select(
            struct("label", base_name.alias("base"), struct("*").alias("row")).alias(
                "member"
            ),
            "family",
        )
        .groupBy("family", regexp_replace("member.base", r"(_[0-9]+)++\z", ""))
        .agg(F.expr("sort_array(collect_list(member)) AS members"))
        .withColumn("reserved", lit(["", *map(str.lower, reserved_names)]))
        .withColumn("wanted", concat("reserved", "members.base"))
    )
    candidates_sql = (
        "transform(sequence(1, size(used)), number -> base || '_' || number)"
    )
    unique_name_sql = (
        f"if(array_contains(used, base), array_except({candidates_sql}, used)[0], base)"
    )
    resolved_names_sql = f"aggregate(members.base, reserved, (used, base) -> array_append(used, {unique_name_sql}))"
    names_sql = (
        f"if(size(array_distinct(wanted)) = size(wanted), wanted, {resolved_names_sql})"
    )
    return (
        groups_df.selectExpr(
            "members",
            f"slice({names_sql}, size(reserved) + 1, size(members)) AS column_name",
        )
        .selectExpr("inline(arrays_zip(members, column_name))")
        .select("members.row.*", "column_name")
    )


def resolve_flag_collisions(
    flags: Sequence[Flag], reserved_names: Iterable[str]
) -> list[Flag]:
    """Return the flags with their columns renamed as needed to avoid collisions with ``reserved_names``."""
    columns = _resolve_name_collisions((flag.column for flag in flags), reserved_names)
    return [replace(flag, column=column) for flag, column in zip(flags, columns)]


def get_flags(df: DataFrame, family: str | None = None) -> list[Flag]:
    """Return the DataFrame's flags in column order, optionally filtered by family."""
    flags = [
        Flag(column=f.name, **f.metadata["flag"])
        for f in df.schema
        if "flag" in f.metadata
    ]
    return [flag for flag in flags if family in (None, flag.family)]


def get_non_flag_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-flag columns."""
    return [field.name for field in df.schema if "flag" not in field.metadata]


def discover_labels(df: DataFrame, column: str, limit: int = MAX_FLAGS) -> list[str]:
    """Collect the distinct non-null labels in byte order, raising if there are more than ``limit``."""
    labels = collect_at_most(
        df.select(column).dropna().distinct(), limit, f"distinct values of {column}"
    )
    return sorted(label for (label,) in labels)


def _combine_balanced(terms: Sequence[str], operator: str) -> str:
    """Combine terms into a balanced expression tree; chaining thousands would overflow the planner's stack."""
    if len(terms) <= 2:
        return f"({f' {operator} '.join(terms) or 0})"
    middle = len(terms) // 2
    return f"({_combine_balanced(terms[:middle], operator)} {operator} {_combine_balanced(terms[middle:], operator)})"


def _label_predicates(df: DataFrame, family: str, labels: Iterable[str]) -> list[str]:
    columns_by_label = {
        flag.label: quoted(flag.column) for flag in get_flags(df, family)
    }
    # A family's flags are either all null or all non-null, so any one shows whether a row's labels are known.
    default_sql = (
        f"if({next(iter(columns_by_label.values()), 'NULL')} IS NULL, NULL, false)"
    )
    return [columns_by_label.get(label, default_sql) for label in labels]


def _assign_bit_masks(flags: Sequence[Flag]) -> dict[str, list[tuple[Flag, int]]]:
    """Map each packed column name to its (flag, bit mask) pairs, for flags of a single family."""
    masks = [1 << bit for bit in range(_WORD_BITS)]
    offsets = range(0, len(flags), _WORD_BITS)
    return {
        f"{flags[offset].family}-{offset}": list(zip(flags[offset:], masks))
        for offset in offsets
    }


def packed_columns(flags: Sequence[Flag]) -> list[str]:
    """Return the names of the columns that ``pack_flags`` creates for flags of a single family."""
    return list(_assign_bit_masks(flags))


def packing_sql(df: DataFrame, flags: Sequence[Flag]) -> list[str]:
    """Build the aliased SQL expressions that ``pack_flags`` uses to pack flags of a single family."""
    packed_exprs = []
    for packed_column, flag_masks in _assign_bit_masks(flags).items():
        predicates = _label_predicates(
            df, flags[0].family, (flag.label for flag, _ in flag_masks)
        )
        bits = _combine_balanced(
            [
                f"if({pred}, {mask}L, 0L)"
                for pred, (_, mask) in zip(predicates, flag_masks)
            ],
            "|",
        )
        packed_exprs.append(
            f"if({predicates[0]} IS NULL, NULL, {bits}) AS {quoted(packed_column)}"
        )
    return packed_exprs


def unpacking_sql(flags: Sequence[Flag]) -> dict[Flag, str]:
    """Map each flag, of any family, to the SQL expression that extracts it from its packed column."""
    return {
        flag: f"{quoted(packed_column)} & {mask}L > 0L"
        for family in {flag.family for flag in flags}
        for packed_column, flag_masks in _assign_bit_masks(
            [flag for flag in flags if flag.family == family]
        ).items()
        for flag, mask in flag_masks
    }


def pack_flags(df: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Replace a family's flag columns with integers holding one bit for each of ``flags``, matched by label.

    Each column takes eight bytes per row, so flags should be packed before a shuffle or sort.
    """
    flag_columns = (
        {flag.column for flag in get_flags(df, flags[0].family)} if flags else ()
    )
    passthrough_columns = (
        quoted(name) for name in df.columns if name not in flag_columns
    )
    return df.selectExpr(*passthrough_columns, *packing_sql(df, flags))


def unpack_flags(df: DataFrame, columns: Sequence[str | Flag]) -> DataFrame:
    """Select ``columns`` in order, resolving strings by name and extracting flags from their packed columns."""
    flags = [column for column in columns if isinstance(column, Flag)]
    if not flags:
        return df.selectExpr(*map(quoted, columns))
    projections = {field.name: (quoted(field.name), field) for field in df.schema}
    projections |= {
        flag: (expr, flag.as_field()) for flag, expr in unpacking_sql(flags).items()
    }
    exprs, fields = zip(*(projections[column] for column in columns))
    # Attach metadata by position, because ``to`` treats names such as i and ı as the same column.
    positional_schema = StructType(
        [
            StructField(f"_{i}", f.dataType, metadata=f.metadata)
            for i, f in enumerate(fields)
        ]
    )
    selected_df = df.selectExpr(*(f"{expr} AS _{i}" for i, expr in enumerate(exprs)))
    return selected_df.to(positional_schema).toDF(*(field.name for field in fields))


def pivot_flags(
    df: DataFrame, keys: Sequence[str], column: str, flags: Sequence[Flag]
) -> DataFrame:
    """Pivot to one row per key, with a flag per label that is true if any of the key's rows has that label.

    All flags are null for a key with only null labels. Labels are aggregated as bit masks, so flags are
    shuffled in packed form and each input row needs one lookup instead of one comparison per flag.
    """
    if not flags:
        return df.select(*keys).distinct()
    bit_layout = _assign_bit_masks(flags)
    lookup_rows = [
        (flag.label, i, mask)
        for i, flag_masks in enumerate(bit_layout.values())
        for flag, mask in flag_masks
    ]
    lookup_df = local_table(
        df.sparkSession,
        lookup_rows,
        f"{quoted(column)} string, _word int, _mask bigint",
    )
    packed_df = (
        df.selectExpr("*", f"if({quoted(column)} IS NULL, NULL, 0L) AS _none")
        .join(broadcast(lookup_df), column, "left")
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"bit_or(if(_word = {i}, _mask, _none)) AS {quoted(name)}")
                for i, name in enumerate(bit_layout)
            )
        )
    )
    return unpack_flags(packed_df, [*keys, *flags])


def has_label(df: DataFrame, family: str, label: str) -> Column:
    """Return the label's flag. A label with no column is false if the row's labels are known, otherwise null."""
    return F.expr(_label_predicates(df, family, [label])[0])


def pack_like(df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Pack flags using the bit layout of ``template_df``, and add any missing non-flag columns as nulls."""
    missing_fields = (
        template_df.schema[name]
        for name in get_non_flag_columns(template_df)
        if name not in get_non_flag_columns(df)
    )
    for family in dict.fromkeys(flag.family for flag in get_flags(template_df)):
        df = pack_flags(df, get_flags(template_df, family))
    return df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in missing_fields
        ),
    )


def unpack_like(df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Unpack the result of ``pack_like`` into exactly the columns of ``template_df``."""
    flags_by_column = {flag.column: flag for flag in get_flags(template_df)}
    return unpack_flags(
        df, [flags_by_column.get(name, name) for name in template_df.columns]
    )


def align_flag_names(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Rename the flags in ``source_df`` to match ``target_df``, giving new flags non-colliding names."""
    flag_columns = {
        (flag.family, flag.label): flag.column for flag in get_flags(target_df)
    }
    new_flags = [
        flag
        for flag in get_flags(source_df)
        if (flag.family, flag.label) not in flag_columns
    ]
    flag_columns |= {
        (flag.family, flag.label): flag.column
        for flag in resolve_flag_collisions(
            new_flags, target_df.columns + get_non_flag_columns(source_df)
        )
    }
    renames = {
        flag.column: flag_columns[flag.family, flag.label]
        for flag in get_flags(source_df)
    }
    names = [renames.get(name, name) for name in source_df.columns]
    return source_df if names == source_df.columns else source_df.toDF(*names)


def new_flag_defaults(target_df: DataFrame, source_df: DataFrame) -> dict[str, str]:
    """Return SQL expressions to backfill ``target_df`` with the flag columns that exist only in ``source_df``."""
    existing_columns = set(target_df.columns)
    new_flags = [
        flag for flag in get_flags(source_df) if flag.column not in existing_columns
    ]
    return {
        flag.column: _label_predicates(target_df, flag.family, [flag.label])[0]
        for flag in new_flags
    }


def count_true(df: DataFrame, family: str) -> Column:
    """Count each row's true flags in the given family."""
    return F.expr(
        _combine_balanced(
            [f"if({quoted(flag.column)}, 1, 0)" for flag in get_flags(df, family)], "+"
        )
    )


def collapse_flags(df: DataFrame, by_label: bool = False) -> DataFrame:
    """Replace all flag columns with a fixed set of summary columns.

    These are the sorted names of the true flags (``true_flags``, or their labels as ``true_labels`` if
    ``by_label`` is set) and the counts ``false_flags`` and ``null_flags``.
    """
    flag_columns = {
        (flag.label if by_label else flag.name): quoted(flag.column)
        for flag in get_flags(df)
    }
    true_names_sql = ", ".join(
        f"if({flag_columns[name]}, {text_literal(name)}, NULL)"
        for name in sorted(flag_columns)
    )
    alias = "true_labels" if by_label else "true_flags"
    non_flag_columns = [quoted(column) for column in get_non_flag_columns(df)]
    return df.selectExpr(
        *non_flag_columns,
        f"array_compact(CAST(array({true_names_sql}) AS ARRAY<STRING>)) AS {alias}",
        _combine_balanced(
            [f"int({column} IS NULL)" for column in flag_columns.values()], "+"
        )
        + " AS null_flags",
    ).selectExpr(
        *non_flag_columns,
        alias,
        f"{len(flag_columns)} - size({alias}) - null_flags AS false_flags",
        "null_flags",
    )
