"""Wide-column data as a cell table: one row per (tbl, rowkey, family, qualifier) version.

Gets, scans, puts and deletes are joins and aggregations over that table, so they run as bulk
jobs: every change produces a new version of the cell table rather than mutating files in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weave.operators import messages as M
from weave.schemas import CELL_KEY

CURRENT_COLUMNS = [*CELL_KEY, "value"]


def current_cells(cells: DataFrame) -> DataFrame:
    """The highest version of every cell; a version exported twice counts once."""
    latest = F.max_by(F.struct("value", "version"), "version")
    return cells.groupBy(*CELL_KEY).agg(latest.alias("c")).select(*CELL_KEY, "c.value", "c.version")


def prune_versions(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Keep each cell's newest ``max_versions`` versions, as declared for its (tbl, family); a
    version exported twice counts once, and cells of undeclared families are kept whole.

    Versions are ranked within each cell key, so even the very wide row spreads over tasks by
    qualifier."""
    limits = families.groupBy("tbl", "family").agg(F.max("max_versions").alias("_keep"))
    distinct = cells.select(*CELL_KEY, "value", "version").distinct()
    ranked = distinct.join(limits, ["tbl", "family"], "left").withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.desc("version"), F.desc("value")))
    )
    return ranked.filter(F.col("_keep").isNull() | (F.col("_rank") <= F.col("_keep"))).select(
        *CELL_KEY, "value", "version"
    )


def declared(families: DataFrame, replicated_only: bool = False) -> DataFrame:
    """Distinct declared (tbl, family) pairs, optionally only those delivered to subscribers."""
    if replicated_only:
        families = families.filter(F.col("replicated"))
    return families.select("tbl", "family").distinct()


def select_column(current: DataFrame, tbl: str, family: str, qualifier: str, name: str) -> DataFrame:
    """One row per row key of ``tbl`` with the value of ``family:qualifier`` as ``name`` (null if absent).

    The qualifier is tested inside the aggregate, not filtered first, so rows lacking the cell stay.
    """
    match = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return (
        current.filter(F.col("tbl") == tbl)
        .groupBy("rowkey")
        .agg(F.max(F.when(match, F.col("value"))).alias(name))
    )


def nest_rows(current: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of current cells as ``families``: map of family to map of qualifier to value.

    The cells are shuffled once by row; both map levels are then built in that partitioning.
    """
    by_row = current.repartition(*keys)
    families = by_row.groupBy(*keys, "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("q")
    )
    return families.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("families"))


def scan(current: DataFrame, tbl: str) -> DataFrame:
    """Every row of ``tbl`` as (rowkey, families)."""
    return nest_rows(current.filter(F.col("tbl") == tbl), ["rowkey"])


def get_rows(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows named by ``keys`` (tbl, rowkey) as (tbl, rowkey, families); unknown keys give no row."""
    wanted = keys.select("tbl", "rowkey").distinct()
    return nest_rows(current.join(wanted, ["tbl", "rowkey"], "left_semi"), ["tbl", "rowkey"])


def upsert_cells(current: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Replace or add the cells of ``new_cells`` (unique per cell key); other cells are unchanged."""
    kept = current.select(*CURRENT_COLUMNS).join(new_cells.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.unionByName(new_cells.select(*CURRENT_COLUMNS))


def applying_puts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """Puts to declared families with a non-null value."""
    return puts.filter(F.col("value").isNotNull()).join(declared(families), ["tbl", "family"], "left_semi")


def put(current: DataFrame, puts: DataFrame, families: DataFrame) -> DataFrame:
    """Upsert cell by cell; per cell the latest put (put_ts, then put_id) wins."""
    winners = (
        applying_puts(puts, families)
        .groupBy(*CELL_KEY)
        .agg(F.max_by("value", F.struct("put_ts", "put_id")).alias("value"))
    )
    return upsert_cells(current, winners)


def put_counts(puts: DataFrame, families: DataFrame) -> DataFrame:
    """puts, written, undeclared and null_value counts of a put batch in one pass."""
    flagged = puts.join(declared(families).withColumn("_declared", F.lit(True)), ["tbl", "family"], "left")
    is_declared = F.coalesce(F.col("_declared"), F.lit(False))
    return flagged.agg(
        F.count(F.lit(1)).alias("puts"),
        F.count_if(is_declared & F.col("value").isNotNull()).alias("written"),
        F.count_if(~is_declared).alias("undeclared"),
        F.count_if(is_declared & F.col("value").isNull()).alias("null_value"),
    )


def delete_rows(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every cell of the rows named by ``keys`` (tbl, rowkey); unknown keys change nothing."""
    return current.select(*CURRENT_COLUMNS).join(keys.select("tbl", "rowkey").distinct(), ["tbl", "rowkey"], "left_anti")


def rows_to_cells(records: DataFrame, tbl: str, family: str, rowkey: Column, columns: list[str]) -> DataFrame:
    """Records to string cells of one family: one cell per non-null column, integers in decimal."""
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return (
        records.select(rowkey.alias("rowkey"), F.expr(f"stack({len(columns)}, {stacked}) AS (qualifier, value)"))
        .filter(F.col("value").isNotNull())
        .select(F.lit(tbl).alias("tbl"), "rowkey", F.lit(family).alias("family"), "qualifier", "value")
    )


def _int_text(c: Column) -> Column:
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def stored_fragments(current: DataFrame, tbl: str = "mgs", family: str = "info") -> DataFrame:
    """Fragments stored as wide rows: key, value, sort, len per row; invalid rows are skipped."""
    def cell(q: str) -> Column:
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == q), F.col("value"))).alias(q)

    rows = current.filter(F.col("tbl") == tbl).groupBy("rowkey").agg(*[cell(q) for q in ("key", "value", "sort", "len")])
    typed = rows.select(
        "rowkey", "key", "value", _int_text(F.col("sort")).alias("sort"), _int_text(F.col("len")).alias("len")
    )
    return typed.filter(
        F.col("key").isNotNull()
        & F.col("value").isNotNull()
        & (F.col("sort") >= 0)
        & (F.col("sort") < F.col("len"))
    ).withColumn("rownum", F.col("rowkey").try_cast("decimal(38,0)"))


def merge_stored_fragments(current: DataFrame, tbl: str = "mgs") -> DataFrame:
    """Complete messages among fragments stored as wide rows; the smallest numeric row key wins a position."""
    return M.complete_messages(stored_fragments(current, tbl), order=["rownum", "rowkey"])


def apply_changes(current: DataFrame, changes: DataFrame, families: DataFrame, since: int | None = None) -> DataFrame:
    """Merge row-change cells into current cells: the last (seq, pos) cell per cell key decides;
    a null value deletes the cell. Only cells of declared families apply. Copies of an event
    carry the same values, so redelivery changes nothing."""
    if since is not None:
        changes = changes.filter(F.col("seq") > since)
    last = (
        changes.join(declared(families), ["tbl", "family"], "left_semi")
        .groupBy(*CELL_KEY)
        .agg(F.max_by("value", F.struct("seq", "pos")).alias("value"))
    )
    kept = current.select(*CURRENT_COLUMNS).join(last.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.unionByName(last.filter(F.col("value").isNotNull()))


def declared_families(spark: SparkSession, name: str) -> list[tuple[str, bool, int]]:
    """Families of wide table ``name`` with their replication flags and version limits, as it declares them."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return [
        (f, props[f"family.{f}.replicated"] == "true", int(props[f"family.{f}.max_versions"]))
        for f in props.get("families", "").split(",") if f
    ]


def create_table(spark: SparkSession, name: str, families: list[tuple[str, bool, int]], location: str) -> bool:
    """Create wide table ``name`` if absent, recording its families and replication flags as table
    properties. Returns whether it was created."""
    if spark.catalog.tableExists(name):
        return False
    props = {"families": ",".join(f for f, _, _ in families)}
    for f, replicated, versions in families:
        props[f"family.{f}.replicated"] = str(bool(replicated)).lower()
        props[f"family.{f}.max_versions"] = str(versions)
    prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (rowkey STRING, qualifier STRING, value STRING, version BIGINT, "
        f"family STRING) USING parquet PARTITIONED BY (family) LOCATION '{location}' TBLPROPERTIES ({prop_sql})"
    )
    return True
