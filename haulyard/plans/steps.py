"""Derived table definitions and incremental refresh in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from haulyard.operators.expectations import RuleSet
from haulyard.operators.joins import join_aggregate
from haulyard.operators.lineage import materialize, temporary_results
from haulyard.rules import validate_rows
from haulyard.session import measured_broadcasts, run_concurrently
from haulyard.sources.editions import StoredTable
from haulyard.sources.warehouse import Source, Table, Warehouse, new_run_id

# An input is either a warehouse table with change tracking or an externally populated source.
Input = StoredTable | Source


@dataclass(frozen=True)
class Step:
    """A pipeline step: its target table, build function, inputs and data quality rules.

    `keyed_by` maps each input whose rows affect only one target key to the column holding that
    key. `referred_by` lists the columns that downstream steps read, so that changes to other
    columns do not trigger a downstream refresh.
    """

    table: Table
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    rules: RuleSet | None = None
    keyed_by: Mapping[str, str] = field(default_factory=dict)
    referred_by: Sequence[str] = ()


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[Step],
    sources: Mapping[str, Input],
    run_id: str | None = None,
) -> None:
    """Refresh each step's table in dependency order, running independent steps concurrently.

    Each table records the input versions it was built from. It is skipped if they are current,
    upserted if only keyed inputs changed, each by a single upsert, and fully rebuilt otherwise.
    An interrupted run is safe to rerun.
    """
    steps_by_name = {step.table.name: step for step in steps}
    tables, run_id = dict(sources), run_id or new_run_id()

    def refresh_table(step: Step) -> None:
        inputs = {name: tables[name] for name in step.inputs}
        with temporary_results():
            tables[step.table.name] = _run_step(warehouse, step, inputs, run_id)

    dag = TopologicalSorter(
        {name: set(step.inputs) - set(sources) for name, step in steps_by_name.items()}
    )
    dag.prepare()
    with measured_broadcasts(warehouse.spark):
        while ready := dag.get_ready():
            run_concurrently(
                warehouse.spark,
                [partial(refresh_table, steps_by_name[name]) for name in ready],
            )
            dag.done(*ready)


def _run_step(
    warehouse: Warehouse, step: Step, inputs: Mapping[str, Input], run_id: str
) -> StoredTable:
    target = warehouse.stored(step.table)
    input_versions = {name: source.version or run_id for name, source in inputs.items()}
    processed_versions = target.latest.stamp if target.latest else {}
    changed_inputs = [
        name for name in inputs if processed_versions.get(name) != input_versions[name]
    ]
    if not changed_inputs:
        target.publish()
        return target

    input_dfs = {name: source.read() for name, source in inputs.items()}
    affected_keys = None
    if all(
        name in step.keyed_by
        and processed_versions.get(name, "") == inputs[name].latest.previous_version
        for name in changed_inputs
    ):
        key_dfs = [
            _get_changed_values(inputs[name], step.keyed_by[name])
            for name in changed_inputs
        ]
        affected_keys = materialize(
            reduce(DataFrame.union, key_dfs).dropna().distinct()
        )
        for name, column in step.keyed_by.items():
            if changed_inputs == [name] and inputs[name].table.key == (column,):
                input_dfs[name] = inputs[name].changed_rows()
            else:
                input_dfs[name] = join_aggregate(
                    input_dfs[name], affected_keys.toDF(column), [column], "semi"
                )

    df = step.build(*input_dfs.values())
    record_counts = None
    if step.rules:
        df, record_counts = validate_rows(warehouse, df, step.rules, run_id)
    if affected_keys is not None:
        target.add(
            df, affected_keys.toDF(*step.table.key), record_counts, stamp=input_versions
        )
    elif (
        step.referred_by
        and target.latest
        and _rows_match(df, target.read(), step.referred_by)
    ):
        target.replace(
            df, record_counts, stamp=input_versions, version=target.latest.version
        )
    else:
        target.replace(df, record_counts, stamp=input_versions)
    return target


def _get_changed_values(source: StoredTable, column: str) -> DataFrame:
    """Return the old and new values of `column` for rows changed by the last upsert."""
    if source.table.key == (column,):
        return source.changed_keys()
    previous_df = source.read(
        source.latest.previous_layers, matching=source.changed_keys()
    )
    return previous_df.select(column).union(source.changed_rows().select(column))


def _rows_match(new_df: DataFrame, old_df: DataFrame, columns: Sequence[str]) -> bool:
    new_df = new_df.select(*columns)
    old_df = old_df.select(*columns)
    return new_df.exceptAll(old_df).union(old_df.exceptAll(new_df)).isEmpty()
