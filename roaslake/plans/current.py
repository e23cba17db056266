"""Maintain a table of each record's current version by incrementally merging new loads."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roaslake.frames import broadcast_if_small, create_empty_df, materialize, union_all
from roaslake.functions.loads import LOAD_ID
from roaslake.functions.money import round_money
from roaslake.functions.sql import literal, named_columns
from roaslake.operators.staging import build_staging_exprs
from roaslake.operators.versions import version_struct_sql
from roaslake.settings import DEFAULT_TIME_ZONE
from roaslake.sources.changelog import ChangeLog
from roaslake.sources.raw import ADS, SchemaError, Source


class CurrentRecords:
    """An incremental table of one source's staged rows that avoids rescanning its raw history.

    A merge shuffles and writes only the records in the batch. It stores both the new version
    (``winner``) and the previous one (``replaced``), so downstream aggregates can be updated
    incrementally. Versions are stored raw because later ties must be broken on unrounded values.
    A null ``winner`` is a tombstone for a record removed by a withdrawal.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        location: str,
        time_zone: str = DEFAULT_TIME_ZONE,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._source = source
        self._time_zone = time_zone
        self._log = ChangeLog(spark, location, source.keys, self._condense, buckets)

    def version(self) -> int:
        """Return the number of merges and withdrawals that have changed the table."""
        return self._log.version()

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert raw rows: only a newer version replaces a stored one, and nothing is deleted.

        Merges are idempotent and order-independent. A merge that changes no records writes
        nothing.
        """
        incoming_df = self._offered(raw_df)
        table_version = self.version()
        if table_version:
            if self._log.read().drop("replaced").dtypes != incoming_df.dtypes:
                raise SchemaError(
                    f"'{self._source.name}' rows differ in type from the stored ones"
                )
            self._log.make_room(raw_df)
            candidates_df = self._beside_stored(incoming_df)
        else:
            latest_df = incoming_df.groupBy(*self._source.keys).agg(
                *named_columns(winner="max(winner)")
            )
            candidates_df = latest_df.select(
                "*", *named_columns(replaced="if(false, winner, NULL)")
            )
        changes_df = candidates_df.filter(
            "winner > replaced OR (replaced IS NULL AND winner IS NOT NULL)"
        )
        self._log.append(
            changes_df, table_version + 1, even_if_empty=False, has_room=True
        )

    def withdraw(self, load_ids: Collection[str], remaining_raw_df: DataFrame) -> None:
        """Roll back records from these loads to their latest remaining version, or remove them."""
        keys = self._source.keys
        current_df = self._condense(self._versions())
        withdrawn_df = current_df.filter(col(f"winner.{LOAD_ID}").isin(list(load_ids)))
        withdrawn_df = materialize(withdrawn_df.selectExpr(*keys, "winner AS replaced"))
        withdrawn_keys_df = broadcast_if_small(withdrawn_df.select(*keys))
        candidates_df = self._offered(remaining_raw_df)
        join_condition = [
            candidates_df[key].eqNullSafe(withdrawn_keys_df[key]) for key in keys
        ]
        changes_df = (
            union_all(
                [
                    candidates_df.join(withdrawn_keys_df, join_condition, "left_semi"),
                    withdrawn_df,
                ]
            )
            .groupBy(*keys)
            .agg(*named_columns(winner="max(winner)", replaced="max(replaced)"))
        )
        self._log.append(changes_df, self.version() + 1, even_if_empty=False)

    def read(self) -> DataFrame:
        """Return the current staged rows, each with its source ``load_id``."""
        return self._condense(self._versions()).select(
            *named_columns(**self._with_load_id("winner"))
        )

    def read_with_change(self, since: int) -> DataFrame:
        """Return the rows of ``read`` with a ``change`` column relative to table version ``since``.

        The value is ``inserted``, ``updated`` if a staged column differs, or ``unchanged``.
        """
        current_values, previous_values = (
            ", ".join(self._staged(column).values())
            for column in ("winner", "replaced")
        )
        change_expr = f"""
            CASE
                WHEN replaced IS NULL THEN 'inserted'
                WHEN winner = replaced OR ({current_values}) = ({previous_values}) THEN 'unchanged'
                ELSE 'updated'
            END"""
        records_df = self._before_and_after(self._versions(since)).filter(
            "winner IS NOT NULL"
        )
        return records_df.select(
            *named_columns(**self._with_load_id("winner"), change=change_expr)
        )

    def signed_changes(self, since: int) -> DataFrame:
        """Return staged rows added (``sign`` 1) or retracted (-1) after table version ``since``."""
        return (
            self._versions(since)
            .filter("is_recent")
            .selectExpr(
                *self._source.keys,
                "stack(2, 1, winner, -1, replaced) AS (sign, version)",
            )
            .filter("version IS NOT NULL")
            .select(*named_columns(**self._with_load_id("version")), "sign")
        )

    def withdrawals(self, since: int = 0) -> DataFrame:
        """Return records rolled back (``restored``) or ``removed`` after table version ``since``."""
        amount_column = self._source.amount_column
        return (
            self._versions(since)
            .filter("is_recent AND (winner IS NULL OR winner < replaced)")
            .select(
                *named_columns(
                    source=literal(self._source.name),
                    record_id=f"string({self._source.id_column})",
                    spend_date="date" if self._source is ADS else "date(NULL)",
                    change="if(winner IS NULL, 'removed', 'restored')",
                    withdrawn_load_id=f"replaced.{LOAD_ID}",
                    withdrawn_amount_eur=round_money(f"replaced.{amount_column}"),
                    load_id=f"winner.{LOAD_ID}",
                    amount_eur=round_money(f"winner.{amount_column}"),
                )
            )
        )

    def _versions(self, since: int | None = None) -> DataFrame:
        if self.version():
            return self._log.read(since)
        empty_df = self._offered(create_empty_df(self._spark, self._source.schema))
        return empty_df.selectExpr("*", "winner AS replaced")

    def _offered(self, raw_df: DataFrame) -> DataFrame:
        version_expr = version_struct_sql(raw_df, self._source, keep_load_id=True)
        log_columns = named_columns(
            winner=version_expr,
            log_version=literal(self.version() + 1),
            is_recent="true",
        )
        return raw_df.select(*self._source.keys, *log_columns)

    def _beside_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Pair each key's latest incoming version (``winner``) with its stored one (``replaced``).

        Keys containing nulls never match in an equi-join, so their stored versions are unioned
        with the batch instead.
        """
        keys = list(self._source.keys)
        stored_df, null_key_df = self._log.near(incoming_df)
        current_null_key_df = self._condense(null_key_df).selectExpr(
            *keys, "winner AS replaced"
        )
        latest_df = (
            union_all([incoming_df, current_null_key_df])
            .groupBy(*keys)
            .agg(*named_columns(winner="max(winner)", replaced="max(replaced)"))
        )
        latest_stored_expr = (
            "max_by(coalesce(stored, replaced), ifnull(log_version, 0))"
        )
        return (
            self._log.by_bucket(latest_df)
            .join(
                stored_df.selectExpr(*keys, "winner AS stored", "log_version"),
                keys,
                "left",
            )
            .groupBy(*keys)
            .agg(*named_columns(winner="first(winner)", replaced=latest_stored_expr))
        )

    def _staged(self, version_column: str) -> dict[str, str]:
        return build_staging_exprs(self._source, version_column, self._time_zone)

    def _with_load_id(self, version_column: str) -> dict[str, str]:
        return self._staged(version_column) | {"load_id": f"{version_column}.{LOAD_ID}"}

    def _before_and_after(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(*self._source.keys).agg(
            *named_columns(
                winner="max(struct(log_version, winner)).winner",
                replaced="max_by(winner, log_version) FILTER (WHERE NOT is_recent)",
            )
        )

    def _condense(self, versions_df: DataFrame) -> DataFrame:
        agg_columns = named_columns(
            winner="max_by(winner, log_version)", replaced="NULL"
        )
        return (
            versions_df.groupBy(*self._source.keys)
            .agg(*agg_columns)
            .filter("winner IS NOT NULL")
        )
