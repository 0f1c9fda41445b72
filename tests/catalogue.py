"""Registry of built-in queries and their test oracles (DuckDB SQL or brute-force Python)."""

import importlib
import importlib.util
import inspect
import pkgutil
import re
from collections.abc import Callable
from dataclasses import dataclass

import shelfpulse.queries
from tests.brute_force.world import world_of
from tests.support import assert_same_rows, run_duckdb_query, get_executed_plan, rows_of

# Columns excluded from the oracle comparison; they only have to be non-empty.
UNCHECKED_COLUMNS = (
    "commentary",
    "next_actions",
    "insight_text",
    "rules_applied",
    "generated_at",
)
FORBIDDEN_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython"


@dataclass(frozen=True)
class Query:
    run: Callable
    sql: str | None
    brute_force: Callable | None

    def check(self, spark, data_dir):
        result_df = self.run(spark, data_dir)
        assert not re.search(FORBIDDEN_OPERATORS, get_executed_plan(result_df))
        actual = rows_of(result_df)
        if self.sql:
            expected = run_duckdb_query(self.sql, data_dir)
        else:
            expected = list(self.brute_force(world_of(data_dir)))
        assert_same_rows(actual, expected, ignoring=UNCHECKED_COLUMNS)
        assert all(
            row[column]
            for row in actual
            for column in UNCHECKED_COLUMNS
            if column in row
        )


def _discover_queries():
    for module_info in pkgutil.iter_modules(shelfpulse.queries.__path__):
        if module_info.name in ("inputs", "shared_sql"):
            continue
        module = importlib.import_module(f"shelfpulse.queries.{module_info.name}")
        reference_name = f"tests.brute_force.{module_info.name}"
        reference_module = importlib.util.find_spec(
            reference_name
        ) and importlib.import_module(reference_name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                sql = getattr(module, f"{name.upper()}_SQL", None)
                yield name, Query(function, sql, getattr(reference_module, name, None))


QUERIES = dict(_discover_queries())
QUERIES_WITH_ORACLE = [
    name for name, query in QUERIES.items() if query.sql or query.brute_force
]
