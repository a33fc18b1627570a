"""Erasure of user data from the order and item tables, their version history and their reject stores."""

from copy import copy
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from quayside.operators.joins import skew_join
from quayside.plans.load import LoadTarget
from quayside.plans.maintenance import expire_versions
from quayside.session import run_concurrently
from quayside.sinks.upsert import replace_rows
from quayside.storage.scratch import materialize, temporary_steps


def erase(users_df: DataFrame, orders: LoadTarget, items: LoadTarget) -> list[str]:
    """Erase all rows for the given users, plus all items of their stored orders regardless of the item's ``user_id``.

    Each table is updated in a single commit, after which all its earlier versions are expired. Loads must not run
    concurrently, because their uncommitted files are indistinguishable from the orphan files of a failed run. Items
    are erased first because they are looked up through the orders, so an interrupted erasure can safely be rerun.

    Returns the paths written by earlier runs that may still contain erased rows. They are no longer read, and the
    erasure is complete once the storage owner has deleted them.
    """
    with temporary_steps():
        users_df = materialize(users_df.select("user_id").distinct())
        order_ids_df = (
            skew_join(orders.table.read(), users_df, "user_id", "left_semi")
            .select("order_id")
            .distinct()
        )
        return [
            *_erase_from(items, users_df, materialize(order_ids_df)),
            *_erase_from(orders, users_df),
        ]


def _erase_from(target: LoadTarget, *id_dfs: DataFrame) -> list[str]:
    """Erase the rows matching an ID in any of ``id_dfs``, each of which must be a single column of distinct values."""

    def flag_rows(df: DataFrame) -> DataFrame:
        df = df.withColumn("is_marked", lit(False))
        for id_df in id_dfs:
            joined_df = skew_join(
                df, id_df.withColumn("is_listed", lit(True)), id_df.columns, "left"
            )
            df = joined_df.withColumn(
                "is_marked", col("is_marked") | isnotnull("is_listed")
            ).drop("is_listed")
        return df

    def erase_from_table() -> list[str]:
        # Disable change data capture, which would otherwise retain the erased rows.
        table = copy(target.table)
        table.keeps_changes = False
        table.commit(
            replace_rows(
                "erase",
                table,
                target.dataset.key,
                lambda df: flag_rows(df).filter("is_marked"),
            )
        )
        return expire_versions(table, keep_versions=1, grace_days=0)

    table_paths, reject_paths = run_concurrently(
        target.table.spark, erase_from_table, partial(target.rejects.remove, flag_rows)
    )
    return [*table_paths, *reject_paths]
