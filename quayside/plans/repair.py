"""Table repair: backfill a date range, roll back a bad source file and reprocess rejected orders."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.datasets import SOURCE_FILE
from quayside.functions import conversions
from quayside.operators.dedup import keep_first_per_key
from quayside.operators.joins import skew_join, union_all
from quayside.operators.validation import validate_deliveries, filter_valid
from quayside.plans.load import (
    LoadReport,
    WriteMode,
    LoadTarget,
    load,
    prepare_rows_for_write,
)
from quayside.sinks.upsert import replace_rows
from quayside.sinks.versions import Version

_LENIENT_PARSERS = {
    conversions.to_exact_time: conversions.to_loose_time,
    conversions.to_exact_day: conversions.to_loose_day,
}


def backfill(
    deliveries_df: DataFrame, target: LoadTarget, start_date: date, end_date: date
) -> LoadReport:
    """Upsert the keys whose highest-precedence row falls between ``start_date`` and ``end_date``, inclusive.

    The date filter runs after deduplication, so a stale row is not restored when a later delivery has moved its key
    out of the range.
    """
    if not target.dataset.partition_by:
        raise ValueError(f"the rows of {target.dataset.name} have no day")
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    in_range = col(target.dataset.partition_by).between(start_date, end_date)
    refine = target.refine or (lambda df: df)
    return load(
        deliveries_df,
        replace(
            target, mode=WriteMode.MERGE, refine=lambda df: refine(df.filter(in_range))
        ),
    )


def roll_back_source_file(
    target: LoadTarget,
    source_file: str,
    deliveries_df: DataFrame,
    baseline: Version = Version(),
) -> Version:
    """Remove the rows of ``source_file`` from a merged table and restore the rows they replaced, in one commit.

    ``deliveries_df`` holds everything loaded into the table since the ``baseline`` version, usually its archive. Each
    key whose row came from the file reverts to its highest-precedence valid row from the other files, falling back to
    its row in ``baseline``, and is deleted if it has neither. Other rows are untouched, preserving later corrections.
    """
    dataset, table = target.dataset, target.table
    candidates_df = filter_valid(
        validate_deliveries(
            deliveries_df.filter(col("source_file") != source_file),
            dataset,
            target.rules,
        )
    )

    def get_replacement_rows(keys_df: DataFrame, _: DataFrame) -> DataFrame:
        deduped_df = keep_first_per_key(
            skew_join(candidates_df, keys_df, dataset.key, "left_semi"),
            [dataset.key],
            dataset.precedence(),
        )
        replacements_df = prepare_rows_for_write(deduped_df, target)
        if not baseline.number:
            return replacements_df
        baseline_df = table.read(baseline).join(keys_df, dataset.key, "left_semi")
        return union_all(
            [
                replacements_df,
                baseline_df.join(replacements_df, dataset.key, "left_anti"),
            ]
        )

    is_from_file = col(SOURCE_FILE) == source_file
    return table.commit(
        replace_rows(
            "withdraw",
            table,
            dataset.key,
            lambda df: df.filter(is_from_file),
            get_replacement_rows,
        )
    )


def recover_rejects(target: LoadTarget) -> DataFrame:
    """Insert and return the stored rejects that pass validation with lenient date and timestamp parsing.

    Keys already in the table are skipped, so existing rows never change and a second call inserts nothing. The reject
    store is not modified.
    """
    dataset, table = target.dataset, target.table
    columns = tuple(
        replace(column, convert=_LENIENT_PARSERS.get(column.convert, column.convert))
        for column in dataset.columns
    )
    lenient_target = replace(
        target,
        dataset=replace(dataset, columns=columns),
        rejects=None,
        mode=WriteMode.INSERT_MISSING,
    )
    return table.added_rows(load(target.rejects.read(), lenient_target).version)
