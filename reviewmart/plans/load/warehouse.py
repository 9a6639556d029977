"""Read, count, sample and validate the ten tables of the persisted star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, shiftright, struct, to_json

from reviewmart.operators.joins import join_lookup_tables
from reviewmart.operators.sampling import sample_rows
from reviewmart.operators.unions import row_counts, union_all
from reviewmart.schemas import FOREIGN_KEYS, WAREHOUSE_TABLES, id_column, quoted
from reviewmart.sources.folders import Folder
from reviewmart.sources.store import Layout, TableStore

LOADED_REVIEWS = "loaded_review"
CATALOG_ENTRIES = "catalog_entry"

# Partition and sort the tables that grow with review volume to match how reports and incremental loads query them.
_LAYOUTS = {
    "fact_review": Layout("year", ["game_id"]),
    "dim_date": Layout(sort_by=["second"]),
    "dim_author": Layout(sort_by=["steam_id"]),
    LOADED_REVIEWS: Layout(sort_by=["written_second", "fingerprint"]),
}

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


class IntegrityError(RuntimeError):
    """Raised when a primary key is duplicated or a foreign key references a missing row."""


class Warehouse(TableStore):
    """Table store for the two fact tables and eight dimensions at ``location``, each readable by name."""

    def read(self, table: str, since: int = 0) -> DataFrame:
        """Read a table, selecting only the declared columns if it is part of the star schema."""
        df = super().read(table, since)
        return (
            df.selectExpr(*WAREHOUSE_TABLES[table]) if table in WAREHOUSE_TABLES else df
        )

    def read_with_layout(self, table: str) -> DataFrame:
        """Like :meth:`read`, but keep the pruning columns: ``year`` and ``month`` of review facts, ``second`` of dates."""
        return super().read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = Layout(),
        in_ranges: bool = False,
    ) -> DataFrame:
        """Append rows to a table. The table's predefined layout, if any, overrides ``layout``."""
        return super().append(table, df, _LAYOUTS.get(table, layout), in_ranges)

    def declare_star(self) -> None:
        """Declare the schemas of the ten tables so they can be read before any reviews are loaded."""
        self.declare(
            "fact_review",
            {**WAREHOUSE_TABLES["fact_review"], "year": "int", "month": "int"},
        )
        for table, fields in WAREHOUSE_TABLES.items():
            self.declare(table, fields)

    def name_in_catalog(self, database: str) -> None:
        """Register each table's current snapshot as a permanent view ``<database>.<table>`` that any session can read."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for table, fields in WAREHOUSE_TABLES.items():
            if folders := [
                folder.removeprefix(f"{self.location}/{table}/")
                for folder in self.folders(table)
            ]:
                path_glob = f"{Folder(self.spark, self.location).uri}/{table}/{{{','.join(folders)}}}"
                select_body = f"{', '.join(fields)} FROM parquet.{quoted(path_glob)}"
            else:
                select_body = f"{', '.join(f'CAST(NULL AS {data_type}) AS {name}' for name, data_type in fields.items())} LIMIT 0"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{table} AS SELECT {select_body}"
            )

    def star(self) -> dict[str, DataFrame]:
        """Return the ten star schema tables, keyed by name."""
        return {table: self.read(table) for table in WAREHOUSE_TABLES}

    def joined_facts(self, since: int = 0) -> DataFrame:
        """Left join review facts to playtime facts. Playtime columns are null if the game has no catalog entry."""
        playtime = self.read("fact_playtime", since).withColumnRenamed(
            "author_playtime_id", "review_id"
        )
        return self.read("fact_review", since).join(
            playtime.drop("author_id", "game_id"), "review_id", "left"
        )

    def describe(self, facts: DataFrame, **attributes: list[str]) -> DataFrame:
        """Enrich stored facts with dimension attributes, given as a list of columns for each foreign key."""
        table_by_key = {**FOREIGN_KEYS["fact_review"], **FOREIGN_KEYS["fact_playtime"]}
        dimensions = [
            (self.read(table_by_key[key]).selectExpr(f"id AS {key}", *columns), [key])
            for key, columns in attributes.items()
        ]
        return join_lookup_tables(
            facts, dimensions, spread_by=facts.columns[0], stored=True
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of the ten tables."""
        return row_counts(self.star(), "table_name")

    def preview(self, sample_size: int = 10, seed: int = 42) -> DataFrame:
        """Return a reproducible random sample of each table, serializing rows as JSON so they share one schema."""
        return union_all(
            sample_rows(df, id_column(table), sample_size, seed).select(
                lit(table).alias("table_name"),
                "draw_no",
                df.agg(count("*")).scalar().alias("table_rows"),
                col(id_column(table)).alias("row_id"),
                to_json(struct(*df.columns), _JSON_OPTIONS).alias("row_json"),
            )
            for table, df in self.star().items()
        )

    def key_audit(self) -> DataFrame:
        """Return ``row_count``, ``repeated_ids`` and ``missing_ids`` for each non-empty or referenced table.

        An id is missing if a foreign key references it but no row has it. Primary and foreign keys of all
        tables are aggregated together into bitmaps of 64 consecutive ids, which avoids joins and keeps the shuffle small.
        """

        def unpivot_keys(table: str, df: DataFrame) -> DataFrame:
            key_specs = [(table, id_column(table), "true")]
            key_specs += [
                (target, column, "false")
                for column, target in FOREIGN_KEYS.get(table, {}).items()
            ]
            stack_args = ", ".join(
                f"{table_names.index(target)}, {column}, {is_id}"
                for target, column, is_id in key_specs
            )
            return df.selectExpr(
                f"stack({len(key_specs)}, {stack_args}) AS (target, id, is_id)"
            )

        table_names = list(WAREHOUSE_TABLES)
        bit_mask = "shiftleft(1L, coalesce(int(id & 63), 0))"
        bitmaps = (
            union_all(unpivot_keys(table, df) for table, df in self.star().items())
            .groupBy("target", shiftright("id", 6))
            .agg(
                expr("count_if(is_id) AS row_count"),
                expr(f"bit_or(IF(is_id, {bit_mask}, 0)) AS present"),
                expr(f"bit_or(IF(is_id, 0, {bit_mask})) AS wanted"),
            )
        )
        audit = bitmaps.groupBy("target").agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(row_count - bit_count(present)) AS repeated_ids"),
            expr("sum(bit_count(wanted & ~present)) AS missing_ids"),
        )
        return audit.withColumn(
            "target", lit(table_names)[col("target")]
        ).withColumnRenamed("target", "table_name")

    def check_keys(self) -> dict[str, int]:
        """Return row counts per table, raising :class:`IntegrityError` on duplicate ids or orphaned foreign keys."""
        audit = {row.table_name: row for row in self.key_audit().collect()}
        violations = [
            f"{table} has {row.repeated_ids} repeated and {row.missing_ids} missing ids"
            for table, row in sorted(audit.items())
            if row.repeated_ids or row.missing_ids
        ]
        if violations:
            raise IntegrityError("; ".join(violations))
        return {
            table: audit[table].row_count if table in audit else 0
            for table in WAREHOUSE_TABLES
        }
