"""Older fact tables: upgrade, merge with newly cleaned transfers, and history KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corridorlens.functions.columns import FACT_COLUMNS
from corridorlens.operators import archive, kpis, periods
from corridorlens.plans import sql_parts as sql
from corridorlens.plans.common import ARCHIVE, facts_of, new_work_path
from corridorlens.sources.facts import publish_facts, published_facts
from corridorlens.sources.tables import read_table


def upgrade_archive_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older fact table brought to the current schema."""
    return archive.upgrade_facts(read_table(spark, base_dir, ARCHIVE))


# What decides which of two fact rows of a transfer stays.
MERGE_KEYS = ("transaction_id", "status", "initiated_at")


def merged_facts(spark: SparkSession, base_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Lazy merge of the newly cleaned transfers into the upgraded older fact table: the id and ``columns``."""
    new = facts_of(spark, base_dir, tuple(dict.fromkeys((*MERGE_KEYS, *columns))))
    return archive.merge_facts(read_table(spark, base_dir, ARCHIVE), new, columns)


def upsert_fact_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged fact table as the upsert job writes it."""
    path = new_work_path(spark, "merged-facts")
    return upsert_job(spark, facts_of(spark, base_dir), path, read_table(spark, base_dir, ARCHIVE))


def upsert_job(spark: SparkSession, new: DataFrame, path: str, first: DataFrame | None = None) -> DataFrame:
    """Merge ``new`` fact rows into the versioned fact table at ``path``, which starts out as ``first``.

    The merged rows become its current version once they are stored, so the job
    can die at any point and be run again; with the same new rows it changes nothing.
    """
    old = published_facts(spark, path)
    old = first if old is None else old
    new = new.select(*FACT_COLUMNS)
    return publish_facts(new if old is None else archive.merge_facts(old, new), path)


def archive_atv_by_payout_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """ATV per payout method over the upgraded older fact table."""
    return kpis.atv_by_payout_method(upgrade_archive_facts(spark, base_dir))


def combined_atv_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corridor ATV trend over the merged history of older and new facts."""
    return periods.atv_trend_by_corridor(
        merged_facts(spark, base_dir, ("corridor", "initiated_at", "amount_usd", "amount_is_valid", "is_completed"))
    )


def late_update_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older fact rows replaced by later snapshots, with status and stage before and after."""
    old = read_table(spark, base_dir, ARCHIVE)
    return archive.replaced_rows(old, facts_of(spark, base_dir, (*MERGE_KEYS, "lifecycle_stage")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FACT_LIST = ", ".join(FACT_COLUMNS)

UPGRADE_ARCHIVE_FACTS_SQL = (
    "SELECT " + _FACT_LIST.replace("amount_is_valid", "amount_usd IS NOT NULL AS amount_is_valid")
    + " FROM transfer_archive"
)

_MERGED = sql.FACTS + f""", old AS ({UPGRADE_ARCHIVE_FACTS_SQL}),
u AS (SELECT {_FACT_LIST}, 0 AS src FROM old UNION ALL SELECT {_FACT_LIST}, 1 AS src FROM facts),
w AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.rank('status')} DESC,
        (initiated_at IS NULL) DESC, initiated_at DESC, src DESC) AS rn FROM u),
merged AS (SELECT {_FACT_LIST} FROM w WHERE rn = 1)
"""

UPSERT_FACT_ARCHIVE_SQL = _MERGED + "SELECT * FROM merged"

ARCHIVE_ATV_BY_PAYOUT_METHOD_SQL = f"""WITH old AS ({UPGRADE_ARCHIVE_FACTS_SQL})
SELECT payout_method, count(*) AS completed_count, {sql.rnd(sql.mean('amount_usd'), 2)} AS atv_usd
FROM old WHERE is_completed AND amount_is_valid GROUP BY payout_method"""

COMBINED_ATV_TREND_SQL = _MERGED + f", {sql.anchored('merged')},\n" + sql.trend_body("a", "corridor")

LATE_UPDATE_AUDIT_SQL = _MERGED + """, won AS (SELECT transaction_id, src FROM w WHERE rn = 1)
SELECT o.transaction_id, o.status AS old_status, f.status AS new_status,
  o.lifecycle_stage AS old_stage, f.lifecycle_stage AS new_stage
FROM old o JOIN facts f USING (transaction_id) JOIN won USING (transaction_id) WHERE won.src = 1"""
