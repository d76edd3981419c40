"""Identity-matching jobs: owner filters, labelled pairs and candidate pairs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables, and returns a DataFrame. Jobs that store tables keep them in the
``matching`` stage store, so later jobs (encoding, training, scoring) and
reruns read the stored tables instead of recomputing them.

The ``*_SQL`` constants state what a job returns in plain SQL over the input
tables (DuckDB dialect); the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkprep.functions.columns import ALLOWED_DEVICE_TYPES, sample_hash
from linkprep.operators import entities, pairs
from linkprep.operators.tables import add_column, delete_where, insert_rows, update_from_lookup, update_where
from linkprep.plans.common import load, stages
from linkprep.sources.catalog import create_table, insert_partitions
from linkprep.sources.store import Stages, fingerprint
from linkprep.sources.tables import table_path


def matching_stages(spark: SparkSession, data_dir: str) -> Stages:
    return stages(spark, "matching", data_dir, ["devices", "cookies"])


# ---------------------------------------------------------------- owner filters

OWNERLESS_DEVICES_SQL = """
SELECT DISTINCT device_id, device_type, device_os, country
FROM devices WHERE handle IS NULL OR handle = '-1'
"""


def ownerless_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices whose owner is unknown: the devices to be matched."""
    (devices,) = load(spark, data_dir, "devices")
    return entities.one_per_id(
        entities.unknown_owner(devices).select("device_id", "device_type", "device_os", "country"), "device_id"
    )


OWNERLESS_COOKIES_SQL = """
SELECT DISTINCT cookie_id, computer_os_type, browser_version, country
FROM cookies WHERE handle IS NULL OR handle = '-1'
"""


def ownerless_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cookies whose owner is unknown, with the attributes used for scoring."""
    (cookies,) = load(spark, data_dir, "cookies")
    return entities.one_per_id(
        entities.unknown_owner(cookies).select("cookie_id", "computer_os_type", "browser_version", "country"),
        "cookie_id",
    )


HANDLE_CONTAINS_FILTER_SQL = """
SELECT DISTINCT cookie_id, handle FROM cookies
WHERE handle IS NOT NULL AND contains(handle, '-1')
"""


def handle_contains_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies whose handle contains '-1' anywhere: the loose missing-owner test."""
    (cookies,) = load(spark, data_dir, "cookies")
    return entities.one_per_id(entities.containing(cookies, "handle", "-1").select("cookie_id", "handle"), "cookie_id")


KEY_VIOLATIONS_SQL = """
SELECT 'devices' AS table_name, device_id AS entity_id, count(*) AS n_rows
FROM devices WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1
UNION ALL
SELECT 'cookies', cookie_id, count(*)
FROM cookies WHERE cookie_id IS NOT NULL GROUP BY cookie_id HAVING count(*) > 1
"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and cookie IDs carried by more than one row (the declared key broken)."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")

    def report(df: DataFrame, table: str, key: str) -> DataFrame:
        return entities.key_violations(df.select(key), key).select(
            F.lit(table).alias("table_name"), F.col(key).alias("entity_id"), "n_rows"
        )

    return report(devices, "devices", "device_id").unionByName(report(cookies, "cookies", "cookie_id"))


INVALID_DEVICE_TYPES_SQL = """
SELECT * FROM devices
WHERE device_type IS NOT NULL
  AND device_type NOT IN ('-1', 'devtype_1', 'devtype_2', 'devtype_3', 'devtype_4', 'devtype_5', 'devtype_6', 'devtype_7')
"""


def invalid_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows whose type is outside the allowed list (exact text; NULL not reported)."""
    (devices,) = load(spark, data_dir, "devices")
    return entities.outside_domain(devices, "device_type", ALLOWED_DEVICE_TYPES)


# ---------------------------------------------------------------- pairs

_KNOWN = "handle IS NOT NULL AND handle <> '-1'"
_H = "CAST(concat('0x', substr(md5(concat('{seed}:', {key})), 1, 8)) AS BIGINT)"

POSITIVE_PAIRS_SQL = f"""
WITH d AS (SELECT DISTINCT handle, device_id, device_type, device_os FROM devices WHERE {_KNOWN}),
     c AS (SELECT DISTINCT handle, cookie_id, computer_os_type, browser_version, country FROM cookies WHERE {_KNOWN})
SELECT d.handle, d.device_id, d.device_type, d.device_os,
       c.cookie_id, c.computer_os_type, c.browser_version, c.country
FROM d JOIN c ON d.handle = c.handle
"""


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matching device-cookie pairs: same known owner, whole input, no cap."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return pairs.positive_pairs(devices, cookies)


POSITIVE_PAIRS_SAME_COUNTRY_SQL = f"""
WITH d AS (SELECT DISTINCT handle, device_id, country FROM devices WHERE {_KNOWN}),
     c AS (SELECT DISTINCT handle, cookie_id, country FROM cookies WHERE {_KNOWN})
SELECT d.handle, d.device_id, c.cookie_id
FROM d JOIN c ON d.handle = c.handle AND d.country = c.country
"""


def positive_pairs_same_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching pairs whose device and cookie also report the same country."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return pairs.positive_pairs_same_country(devices, cookies)


_NEGATIVE_CTES = f"""
d AS (SELECT DISTINCT handle, device_id, device_type, device_os FROM devices WHERE {_KNOWN}),
c AS (SELECT DISTINCT handle AS cookie_handle, cookie_id, computer_os_type, browser_version, country
      FROM cookies WHERE {_KNOWN})"""

NEGATIVE_PAIRS_SQL = f"""
WITH {_NEGATIVE_CTES}
SELECT d.handle, d.device_id, d.device_type, d.device_os,
       c.cookie_handle, c.cookie_id, c.computer_os_type, c.browser_version, c.country
FROM d JOIN c ON d.handle <> c.cookie_handle
ORDER BY d.device_id, c.cookie_id
LIMIT 2000000
"""


def negative_pairs(spark: SparkSession, data_dir: str, limit: int = 2_000_000) -> DataFrame:
    """The first two million non-matching pairs in (device_id, cookie_id) order."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return pairs.negative_pairs(devices, cookies, limit)


def _negative_sampled_sql(seed: int) -> str:
    return f"""
WITH {_NEGATIVE_CTES},
ds AS (SELECT * FROM d WHERE {_H.format(seed=seed, key='device_id')} % 100 = 0
       ORDER BY {_H.format(seed=seed, key='device_id')}, device_id LIMIT 200),
cs AS (SELECT * FROM c WHERE {_H.format(seed=seed, key='cookie_id')} % 100 = 0
       ORDER BY {_H.format(seed=seed, key='cookie_id')}, cookie_id LIMIT 1000)
SELECT ds.handle, ds.device_id, ds.device_type, ds.device_os,
       cs.cookie_handle, cs.cookie_id, cs.computer_os_type, cs.browser_version, cs.country
FROM ds JOIN cs ON ds.handle <> cs.cookie_handle
"""


NEGATIVE_PAIRS_SAMPLED_SQL = _negative_sampled_sql(42)


def negative_pairs_sampled(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Non-matching pairs between repeatable 1% samples of known devices (<= 200) and cookies (<= 1,000)."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return pairs.negative_pairs_sampled(devices, cookies, seed=seed)


COUNT_NON_MATCHING_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT handle, device_id FROM devices WHERE handle IS NOT NULL),
     c AS (SELECT DISTINCT handle, cookie_id FROM cookies WHERE handle IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n FROM d JOIN c ON d.handle <> c.handle
"""


def count_non_matching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose handles differ ('-1' an ordinary value), counted without listing them."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return pairs.count_non_matching_pairs(devices, cookies)


HANDLE_PAIR_COUNTS_SQL = f"""
WITH d AS (SELECT handle, count(DISTINCT device_id) AS n FROM devices WHERE {_KNOWN} GROUP BY handle),
     c AS (SELECT handle, count(DISTINCT cookie_id) AS n FROM cookies WHERE {_KNOWN} GROUP BY handle)
SELECT coalesce(d.handle, c.handle) AS handle,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_devices, CAST(coalesce(c.n, 0) AS BIGINT) AS n_cookies,
       CAST(coalesce(d.n, 0) * coalesce(c.n, 0) AS BIGINT) AS n_pairs
FROM d FULL OUTER JOIN c ON d.handle = c.handle
"""


def handle_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known owner: devices, cookies and matching pairs, to show who dominates the pair join."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return pairs.handle_pair_counts(devices, cookies)


# ---------------------------------------------------------------- candidates

def _candidate_sql(sampled: bool) -> str:
    where = f" AND {_H.format(seed=42, key='cookie_id')} % 100 = 0" if sampled else ""
    return f"""
WITH od AS (SELECT DISTINCT device_id, device_type, device_os FROM devices WHERE handle IS NULL OR handle = '-1'),
q AS (SELECT * FROM od ORDER BY {_H.format(seed=42, key='device_id')}, device_id LIMIT 1),
oc AS (SELECT DISTINCT cookie_id, computer_os_type, browser_version, country FROM cookies
       WHERE (handle IS NULL OR handle = '-1'){where})
SELECT q.device_id, q.device_type, q.device_os, oc.cookie_id, oc.computer_os_type, oc.browser_version, oc.country
FROM q CROSS JOIN oc
"""


CANDIDATE_PAIRS_SQL = _candidate_sql(sampled=False)
CANDIDATE_PAIRS_SAMPLED_SQL = _candidate_sql(sampled=True)


def candidate_pairs(spark: SparkSession, data_dir: str, device_id: str | None = None) -> DataFrame:
    """The query device (default: smallest sample hash) with every ownerless cookie; stored."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    st = matching_stages(spark, data_dir)
    return st.table(
        f"candidates/all-{device_id or 'default'}", lambda: pairs.candidate_pairs(devices, cookies, device_id)
    )


def candidate_pairs_sampled(
    spark: SparkSession, data_dir: str, device_id: str | None = None, one_in: int = 100
) -> DataFrame:
    """The query device with a repeatable 1-in-100 hash sample of ownerless cookies; stored."""
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    st = matching_stages(spark, data_dir)
    return st.table(
        f"candidates/sample{one_in}-{device_id or 'default'}",
        lambda: pairs.candidate_pairs(devices, cookies, device_id, one_in=one_in),
    )


SCORING_COLUMNS = ["cookie_id", "computer_os_type", "browser_version", "country", "device_type", "device_os", "device_id"]
FILL_SCORING_TABLE_SQL = f"SELECT {', '.join(SCORING_COLUMNS)} FROM ({CANDIDATE_PAIRS_SQL})"


def fill_scoring_table(spark: SparkSession, data_dir: str, table: str | None = None, device_id: str | None = None) -> DataFrame:
    """Fill a stored table with the rows to be scored for one query device, by default that of ``candidate_pairs``.

    The table is declared first and keeps one partition per query device. Ownerless cookies
    come in without a device; then all three device columns are set from the query device's row
    (NULL if there is no such device). Filling it again replaces that device's rows only.
    """
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    table = table or scoring_table_name(spark, data_dir)
    schema = StructType([StructField(c, StringType()) for c in SCORING_COLUMNS])
    create_table(spark, table, schema, ["device_id"])

    donors = entities.unknown_owner(devices)
    if device_id is not None:
        donors = donors.where(F.col("device_id") == device_id)
    first = [sample_hash("device_id"), F.col("device_id")]
    delivered = entities.one_per_id(entities.unknown_owner(cookies).select(*SCORING_COLUMNS[:4]), "cookie_id")
    rows = insert_rows(spark.createDataFrame([], schema), delivered)
    donated = {c: c for c in ("device_id", "device_type", "device_os")}
    rows = update_from_lookup(rows, donors, donated, F.col("device_id").isNull(), first)
    insert_partitions(rows.select(*SCORING_COLUMNS), table)
    query = donors.agg(F.min_by("device_id", F.struct(*first))).scalar()
    return spark.table(table).where(F.col("device_id").eqNullSafe(query))


def scoring_table_name(spark: SparkSession, data_dir: str) -> str:
    """The default scoring table of these devices and cookies."""
    return "scoring_pairs_" + fingerprint(spark, [table_path(data_dir, t) for t in ("devices", "cookies")])


# ---------------------------------------------------------------- labelled pairs

def _training_sql(seed: int) -> str:
    return f"""
WITH pos AS ({POSITIVE_PAIRS_SQL}), neg AS ({_negative_sampled_sql(seed)})
SELECT handle, device_id, device_type, device_os, cookie_id, computer_os_type, browser_version, country,
       CAST(1 AS INTEGER) AS flag FROM pos
UNION ALL
SELECT handle, device_id, device_type, device_os, cookie_id, computer_os_type, browser_version, country,
       CAST(0 AS INTEGER) FROM neg
"""


TRAINING_PAIRS_SQL = _training_sql(42)
REFRESH_NEGATIVES_SQL = _training_sql(43)

LABELLED = "training_pairs"


def stored_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    return matching_stages(spark, data_dir).table("positive_pairs", lambda: pairs.positive_pairs(devices, cookies))


def training_pairs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The labelled pair table: stored positives given ``flag = 1``, plus sampled negatives with ``flag = 0``.

    It is version 1 of the stored labelled table; ``refresh_negatives`` adds later versions.
    """
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    st = matching_stages(spark, data_dir)
    positives = stored_positive_pairs(spark, data_dir)

    def build() -> DataFrame:
        labelled = update_where(add_column(positives, "flag", "int"), {"flag": F.lit(1)})
        negatives = pairs.negative_pairs_sampled(devices, cookies, seed=seed).drop("cookie_handle")
        return labelled.unionByName(negatives.withColumn("flag", F.lit(0)))

    return st.table(st.version_name(LABELLED, 1, f"seed{seed}"), build)


def refresh_negatives(spark: SparkSession, data_dir: str, seed: int = 43) -> DataFrame:
    """Replace the negatives of the stored labelled table with a fresh sample drawn with ``seed``.

    The new negatives are inserted with a NULL flag, the old ``flag = 0`` rows
    deleted (NULL-flag rows stay), then NULL set to 0, and the result is
    written as the next version of the table. Readers always take the newest
    finished version, so a stop mid-write leaves the previous one in force; a
    rerun finds the finished version by its tag and reuses it.
    """
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    st = matching_stages(spark, data_dir)
    tag = f"refresh-seed{seed}"
    done = [v for v in st.versions(LABELLED) if v[1] == tag]
    if done:
        return st.read(st.version_name(LABELLED, done[-1][0], tag))
    training_pairs(spark, data_dir)  # version 1, built unless stored
    latest_seq, latest_tag = st.versions(LABELLED)[-1]
    base = st.read(st.version_name(LABELLED, latest_seq, latest_tag))

    def build() -> DataFrame:
        fresh = pairs.negative_pairs_sampled(devices, cookies, seed=seed).drop("cookie_handle")
        table = insert_rows(base, fresh)
        table = delete_where(table, F.col("flag") == 0)
        return update_where(table, {"flag": F.lit(0)}, F.col("flag").isNull())

    return st.table(st.version_name(LABELLED, latest_seq + 1, tag), build)


def current_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest finished version of the labelled table (version 1 is built if none exists)."""
    st = matching_stages(spark, data_dir)
    if not st.versions(LABELLED):
        return training_pairs(spark, data_dir)
    seq, tag = st.versions(LABELLED)[-1]
    return st.read(st.version_name(LABELLED, seq, tag))
