"""Checks for key constraints that Parquet does not enforce, and column profiling."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import DoubleType, StringType

from spikeyard.operators.keyed import count_by, build_key_filter, lookup, union_by_name
from spikeyard.runtime import run_concurrently
from spikeyard.sources.tables import RawTables, StoredTables

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"
NATURAL_KEY = "natural_key"

# Child table -> parent table. The foreign key references the parent's first column.
_PARENT_TABLES = {"sessions": "subjects", "neurons": "sessions", "trials": "sessions"}
_MAX_ERROR_EXAMPLES = 5

ViolationsByRule = dict[tuple[str, str], DataFrame]


class KeyViolationError(ValueError):
    """Raised when a write would violate a primary or foreign key constraint."""


def find_violations(stored: StoredTables, raw: RawTables) -> ViolationsByRule:
    """Return the violating keys and their row counts for each table and rule.

    Rows are aggregated by key before any join, which reduces a hot key to a single row.
    """
    subjects, sessions, neurons, trials = stored
    return {
        ("subjects", PRIMARY_KEY): _find_primary_key_violations(subjects, "subject_id"),
        ("sessions", PRIMARY_KEY): _find_primary_key_violations(sessions, "session_id"),
        ("neurons", PRIMARY_KEY): _find_primary_key_violations(neurons, "neuron_id"),
        ("trials", PRIMARY_KEY): _find_primary_key_violations(trials, "trial_id"),
        ("sessions", FOREIGN_KEY): _find_orphan_keys(sessions, subjects, "subject_id"),
        ("neurons", FOREIGN_KEY): _find_orphan_keys(neurons, sessions, "session_id"),
        ("trials", FOREIGN_KEY): _find_orphan_keys(trials, sessions, "session_id"),
        ("neurons", NATURAL_KEY): _find_duplicate_keys(
            neurons, ["session_id", "unit_index"]
        ),
        ("trials", NATURAL_KEY): _find_duplicate_keys(
            trials, ["session_id", "trial_index"]
        ),
        ("raw_sessions", PRIMARY_KEY): _find_identifier_conflicts(
            raw.sessions, sessions
        ),
        ("raw_electrodes", FOREIGN_KEY): _find_orphan_keys(
            raw.electrodes, raw.sessions, "asset_path"
        ),
        ("raw_units", FOREIGN_KEY): _find_orphan_keys(
            raw.units, raw.sessions, "asset_path"
        ),
        ("raw_trials", FOREIGN_KEY): _find_orphan_keys(
            raw.trials, raw.sessions, "asset_path"
        ),
    }


def find_staged_violations(
    stored: StoredTables, staged: Mapping[str, DataFrame]
) -> ViolationsByRule:
    """Find primary and foreign key violations in the `staged` rows, which `stored` must include.

    Only the staged keys are looked up in the stored tables, so the cost scales with the size of
    the write and existing violations on other keys are not reported.
    """

    def matching_keys(df: DataFrame, staged_df: DataFrame, key: str) -> DataFrame:
        if staged_df.schema[key].dataType == StringType():
            return build_key_filter(staged_df, key)(df).select(key)
        # New ids are greater than existing ones, so a range filter lets Parquet skip older files.
        min_id, max_id = staged_df.agg(F.min(key), F.max(key)).first()
        in_range = df.select(key).filter(col(key).between(min_id, max_id))
        return lookup(in_range, staged_df.select(key), [key], "left_semi")

    def check_pk(name: str) -> DataFrame:
        df, key = staged[name], staged[name].columns[0]
        null_keys = df.select(key).filter(isnull(key))
        return _find_primary_key_violations(
            matching_keys(getattr(stored, name), df, key).union(null_keys), key
        )

    def check_fk(name: str) -> DataFrame:
        df = staged[name]
        parent = getattr(stored, _PARENT_TABLES[name])
        return _find_orphan_keys(
            df, matching_keys(parent, df, parent.columns[0]), parent.columns[0]
        )

    checks = {(name, PRIMARY_KEY): partial(check_pk, name) for name in staged}
    checks |= {
        (name, FOREIGN_KEY): partial(check_fk, name)
        for name in staged
        if name in _PARENT_TABLES
    }
    return dict(
        zip(checks, run_concurrently(stored.sessions.sparkSession, checks.values()))
    )


def validate_keys(stored: StoredTables, staged: Mapping[str, DataFrame]) -> None:
    """Raise KeyViolationError if `find_staged_violations` reports any violations."""
    if staged:
        raise_on_violations(list_violations(find_staged_violations(stored, staged)))


def raise_on_violations(violations: DataFrame) -> None:
    """Raise KeyViolationError with a few examples if the `list_violations` output is not empty."""
    examples = violations.orderBy(*violations.columns).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise KeyViolationError(
            "; ".join("{} {} {} in {} row(s)".format(*row) for row in examples)
        )


def _find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    return count_by(df, [key], "n_violations").filter(
        f"{key} IS NULL OR n_violations > 1"
    )


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return count_by(df.dropna(subset=keys), keys, "n_violations").filter(
        "n_violations > 1"
    )


def _find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    key_counts = count_by(child.dropna(subset=[key]), [key], "n_violations")
    return key_counts.join(parent.select(key), key, "left_anti")


def _find_identifier_conflicts(
    raw_sessions: DataFrame, sessions: DataFrame
) -> DataFrame:
    raw_ids = raw_sessions.groupBy("identifier").agg(
        expr("count(*) AS n_violations"),
        expr("min(asset_path) < max(asset_path) AS shared"),
    )
    stored_ids = sessions.selectExpr(
        "session_id AS identifier", "true AS stored"
    ).distinct()
    return (
        raw_ids.join(stored_ids, "identifier", "left")
        .filter("identifier IS NULL OR shared OR stored")
        .select("identifier", "n_violations")
    )


def list_violations(violations: ViolationsByRule) -> DataFrame:
    """Union all violations into one DataFrame, serializing each key as a JSON object."""
    parts = []
    for (table, rule), df in violations.items():
        key_cols = ", ".join(name for name in df.columns if name != "n_violations")
        parts.append(
            df.selectExpr(
                f"'{table}' AS table_name",
                f"'{rule}' AS rule",
                f"to_json(struct({key_cols}), map('ignoreNullFields', 'false')) AS offending_key",
                "n_violations",
            )
        )
    return union_by_name(parts)


def count_violations(
    tables: Mapping[str, DataFrame], rules: list[tuple[str, str]], violations: DataFrame
) -> DataFrame:
    """Count total and violating rows for each table and rule, including rules that pass."""
    row_counts = []
    for name, df in tables.items():
        table_rules = ", ".join(f"'{rule}'" for table, rule in rules if table == name)
        row_counts.append(
            df.selectExpr("count(*) AS n_rows").selectExpr(
                f"'{name}' AS table_name",
                f"explode(array({table_rules})) AS rule",
                "n_rows",
            )
        )
    return (
        union_by_name([*row_counts, violations])
        .groupBy("table_name", "rule")
        .agg(
            expr("max(n_rows) AS n_rows"),
            expr("nvl(sum(n_violations), 0) AS n_violations"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position and row, null and NaN counts, scanning each table once."""
    profiles = []
    for name, df in tables.items():
        column_exprs = []
        for position, field in enumerate(df.schema, start=1):
            is_nan = (
                f"isnan({field.name})"
                if isinstance(field.dataType, DoubleType)
                else "false"
            )
            column_exprs.append(
                f"struct('{field.name}' AS column_name, {position} AS position, "
                f"count(*) AS n_rows, count_if({field.name} IS NULL) AS n_nulls, "
                f"count_if({is_nan}) AS n_nan)"
            )
        stats = df.selectExpr(f"array({', '.join(column_exprs)}) AS profile")
        profiles.append(stats.selectExpr(f"'{name}' AS table_name", "inline(profile)"))
    return union_by_name(profiles)
