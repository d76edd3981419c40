"""Dictionary jobs: fit, save, reload, extend and apply category codes.

The five matching dictionaries (device type and system from devices; cookie
system, browser and country from cookies) are stored once in the
``matching`` stage store and serve both training and scoring, so codes agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import strip_id_prefix
from linkprep.operators import encoding, profiles
from linkprep.operators.entities import one_per_id
from linkprep.operators.joins import bounded_broadcast
from linkprep.plans.common import load, stages
from linkprep.plans.matching import (
    CANDIDATE_PAIRS_SAMPLED_SQL,
    TRAINING_PAIRS_SQL,
    candidate_pairs_sampled,
    matching_stages,
    refresh_negatives,
    training_pairs,
)

DEVICE_FEATURES = ["device_type", "device_os"]
COOKIE_FEATURES = ["computer_os_type", "browser_version", "country"]
ENCODED_COLUMNS = {f: f for f in DEVICE_FEATURES + COOKIE_FEATURES}


def _dictionary_sql(table_features: list[tuple[str, str]]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT DISTINCT '{f}' AS feature, {f} AS value FROM {t} WHERE {f} IS NOT NULL" for t, f in table_features
    )
    return f"""
SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
FROM ({parts})
"""


FIT_DICTIONARIES_SQL = _dictionary_sql([("devices", f) for f in DEVICE_FEATURES] + [("cookies", f) for f in COOKIE_FEATURES])


def fit_matching_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    devices, cookies = load(spark, data_dir, "devices", "cookies")
    stacked = encoding.stack_columns(devices, DEVICE_FEATURES).unionByName(encoding.stack_columns(cookies, COOKIE_FEATURES))
    return encoding.fit_dictionary(stacked)


def fit_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the five matching dictionaries; returns the saved copy."""
    return matching_stages(spark, data_dir).table("dictionaries", lambda: fit_matching_dictionaries(spark, data_dir))


COOKIE_DICTIONARY_LOOKUP_SQL = f"""
WITH d AS ({_dictionary_sql([("cookies", f) for f in COOKIE_FEATURES])})
SELECT feature, value, code, count(*) OVER (PARTITION BY feature) AS n_codes FROM d
"""


def cookie_dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three cookie dictionaries, then reload them and look codes up there."""
    (cookies,) = load(spark, data_dir, "cookies")
    st = stages(spark, "cookie_dictionaries", data_dir, ["cookies"])
    reloaded = st.table("dictionaries", lambda: encoding.fit_dictionary(encoding.stack_columns(cookies, COOKIE_FEATURES)))
    sizes = reloaded.groupBy("feature").agg(F.count(F.lit(1)).alias("n_codes"))
    return reloaded.join(F.broadcast(sizes), "feature").select("feature", "value", "code", "n_codes")


FIT_ANONYMOUS_DICTIONARIES_SQL = _dictionary_sql([("devices", "anonymous_c1"), ("devices", "anonymous_c2")])


def fit_anonymous_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense value-order codes for the two high-cardinality anonymous device columns; saved."""
    (devices,) = load(spark, data_dir, "devices")
    st = stages(spark, "anonymous_dictionaries", data_dir, ["devices"])
    return st.table(
        "dictionaries",
        lambda: encoding.fit_dictionary(encoding.stack_columns(devices, ["anonymous_c1", "anonymous_c2"])),
    )


EXTEND_DEVICE_DICTIONARIES_SQL = f"""
WITH tp AS ({TRAINING_PAIRS_SQL}),
base AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
         FROM (SELECT DISTINCT 'device_type' AS feature, device_type AS value FROM tp WHERE device_type IS NOT NULL
               UNION ALL SELECT DISTINCT 'device_os', device_os FROM tp WHERE device_os IS NOT NULL)),
k AS (SELECT feature, count(*) AS k FROM base GROUP BY feature),
fresh AS (SELECT DISTINCT 'device_type' AS feature, device_type AS value FROM devices WHERE device_type IS NOT NULL
          UNION ALL SELECT DISTINCT 'device_os', device_os FROM devices WHERE device_os IS NOT NULL
          EXCEPT SELECT feature, value FROM base)
SELECT feature, value, code, false AS is_new FROM base
UNION ALL
SELECT f.feature, f.value, coalesce(k.k, 0) + row_number() OVER (PARTITION BY f.feature ORDER BY f.value) - 1, true
FROM fresh f LEFT JOIN k ON f.feature = k.feature
"""


def extend_device_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit device dictionaries on the labelled pairs, save them, then merge in device values never
    seen there with codes after the existing ones (no renumbering); the merged copy is saved too."""
    (devices,) = load(spark, data_dir, "devices")
    st = matching_stages(spark, data_dir)
    labelled = training_pairs(spark, data_dir)
    base = st.table("device_dictionaries/base", lambda: encoding.fit_dictionary(encoding.stack_columns(labelled, DEVICE_FEATURES)))
    return st.table(
        "device_dictionaries/extended",
        lambda: encoding.extend_dictionary(base, encoding.stack_columns(devices, DEVICE_FEATURES).distinct()),
    )


DEVICE_TYPE_VOCABULARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS position, value
FROM (SELECT DISTINCT device_type AS value FROM devices WHERE device_type IS NOT NULL)
"""


def device_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device types in code-point order with a 0-based position."""
    (devices,) = load(spark, data_dir, "devices")
    return profiles.sorted_positions(devices, "device_type")


ONE_HOT_DEVICE_TYPES_SQL = f"""
WITH v AS ({DEVICE_TYPE_VOCABULARY_SQL}),
k AS (SELECT count(*) AS k FROM v),
d AS (SELECT DISTINCT device_id, device_type FROM devices)
SELECT d.device_id, d.device_type,
       CASE WHEN v.position IS NULL THEN NULL
            ELSE list_transform(range(0, k.k), lambda i: CASE WHEN i = v.position THEN 1 ELSE 0 END)::INTEGER[] END
       AS device_type_vector
FROM d LEFT JOIN v ON d.device_type = v.value CROSS JOIN k
"""


def one_hot_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's type as a 0/1 list over the sorted type vocabulary, no category dropped."""
    (devices,) = load(spark, data_dir, "devices")
    vocab = profiles.sorted_positions(devices, "device_type").checkpoint(eager=True)
    k = vocab.count()
    devs = one_per_id(devices.select("device_id", "device_type"), "device_id")
    coded = devs.join(bounded_broadcast(vocab, materialize=False), devs.device_type == vocab.value, "left")
    return coded.select("device_id", "device_type", encoding.one_hot(F.col("position"), k).alias("device_type_vector"))


def _encode_pairs(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    coded = encoding.encode_columns(df, dictionary, ENCODED_COLUMNS)
    return coded.withColumn("device_id", strip_id_prefix("device_id")).withColumn("cookie_id", strip_id_prefix("cookie_id"))


def _encode_sql(source_sql: str, columns: list[str]) -> str:
    dict_sql = FIT_DICTIONARIES_SQL
    joins, selects = [], []
    for i, c in enumerate(columns):
        if c in ENCODED_COLUMNS:
            joins.append(f"LEFT JOIN dict d{i} ON d{i}.feature = '{c}' AND d{i}.value = s.{c}")
            selects.append(f"CASE WHEN s.{c} IS NULL THEN (SELECT count(*) FROM dict WHERE feature = '{c}') ELSE d{i}.code END AS {c}")
        elif c in ("device_id", "cookie_id"):
            selects.append(f"CASE WHEN starts_with(s.{c}, 'id_') THEN substr(s.{c}, 4) ELSE s.{c} END AS {c}")
        else:
            selects.append(f"s.{c}")
    return f"WITH dict AS ({dict_sql}), s AS ({source_sql})\nSELECT {', '.join(selects)}\nFROM s {' '.join(joins)}"


def stage_version(fresh_seed: int | None) -> str:
    """Ending of the names of stages built on refreshed negatives."""
    return "" if fresh_seed is None else f"-seed{fresh_seed}"


ENCODE_TRAINING_PAIRS_SQL = _encode_sql(
    TRAINING_PAIRS_SQL,
    ["handle", "device_id", "cookie_id", "device_type", "device_os", "computer_os_type", "browser_version", "country", "flag"],
)


def encode_training_pairs(spark: SparkSession, data_dir: str, fresh_seed: int | None = None) -> DataFrame:
    """Labelled pairs with the five categories replaced by saved dictionary codes (NULL gets the
    dictionary size) and the ``id_`` prefix stripped; stored as model-ready rows.

    With ``fresh_seed`` the pairs are those whose negatives ``refresh_negatives`` drew with that seed.
    """
    st = matching_stages(spark, data_dir)
    labelled = training_pairs(spark, data_dir) if fresh_seed is None else refresh_negatives(spark, data_dir, fresh_seed)
    dictionary = fit_dictionaries(spark, data_dir)
    return st.table(
        "encoded/training" + stage_version(fresh_seed),
        lambda: _encode_pairs(labelled, dictionary).select(
            "handle", "device_id", "cookie_id", *DEVICE_FEATURES, *COOKIE_FEATURES, "flag"
        ),
    )


ENCODE_CANDIDATE_PAIRS_SQL = _encode_sql(
    CANDIDATE_PAIRS_SAMPLED_SQL,
    ["device_id", "cookie_id", "device_type", "device_os", "computer_os_type", "browser_version", "country"],
)


def encode_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled candidate pairs encoded with the saved dictionaries (never refitted), stored."""
    st = matching_stages(spark, data_dir)
    candidates = candidate_pairs_sampled(spark, data_dir)
    dictionary = fit_dictionaries(spark, data_dir)
    return st.table(
        "encoded/candidates",
        lambda: _encode_pairs(candidates, dictionary).select("device_id", "cookie_id", *DEVICE_FEATURES, *COOKIE_FEATURES),
    )


CLICK_AGENT_DICTIONARY_SQL = """
SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
FROM (SELECT DISTINCT coalesce(user_agent, '') AS value FROM ad_clicks)
"""


def click_agent_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionary of the click log's user-agent column (NULL read as ''), in value order; saved."""
    (clicks,) = load(spark, data_dir, "ad_clicks")
    st = stages(spark, "click_dictionaries", data_dir, ["ad_clicks"])
    dictionary = st.table(
        "user_agent", lambda: encoding.fit_dictionary(encoding.stack_columns(clicks, ["user_agent"], null_as_blank=True))
    )
    return dictionary.select("value", "code")
