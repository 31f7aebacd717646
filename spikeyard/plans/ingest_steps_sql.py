"""DuckDB SQL equivalents of the individual load steps."""

from spikeyard.plans.shared_sql import INCOMING, firing_rate, to_int32

DISCOVER_ASSETS = """
SELECT asset_path, content_url, size_bytes, modified_at,
       min(listed_at) OVER (PARTITION BY asset_path) AS first_listed_at,
       NOT EXISTS (FROM sessions WHERE nwb_asset_path = asset_path) AS pending
FROM assets
WHERE ends_with(asset_path, '.nwb')
QUALIFY row_number() OVER (
    PARTITION BY asset_path
    ORDER BY modified_at DESC, size_bytes DESC NULLS LAST, content_url DESC NULLS LAST) = 1"""

PENDING_ASSETS = f"SELECT * EXCLUDE (pending) FROM ({DISCOVER_ASSETS}) WHERE pending"

VALIDATE_RECORDINGS = f"""
WITH {INCOMING}
SELECT asset_path, reason, count(*) AS n_rows
FROM (
    SELECT asset_path, 'no_header' AS reason
    FROM (SELECT asset_path FROM raw_electrodes UNION SELECT asset_path FROM raw_units
          UNION SELECT asset_path FROM raw_trials EXCEPT SELECT asset_path FROM files)
    UNION ALL SELECT asset_path, 'no_identifier' FROM files WHERE identifier IS NULL
    UNION ALL SELECT asset_path, 'unresolved_electrode' FROM units WHERE NOT resolved
    UNION ALL SELECT asset_path, 'null_train' FROM units WHERE spike_times IS NULL
    UNION ALL SELECT asset_path, 'zero_span' FROM units
    WHERE len(spike_times) > 1 AND spike_times[1] = spike_times[-1] AND NOT isnan(spike_times[1])
    UNION ALL SELECT asset_path, 'bad_cluster_id' FROM units
    WHERE {to_int32("origclusterid")} IS NULL
    UNION ALL SELECT asset_path, 'bad_category' FROM (SELECT DISTINCT * FROM raw_trials)
    WHERE {to_int32("stimcategory")} IS NULL
)
GROUP BY ALL"""

SESSION_METADATA = """
SELECT DISTINCT asset_path, identifier AS session_id, session_start_time AS session_date,
       subject_id, age, sex, species, institution
FROM raw_sessions"""

SKIP_LOADED_SESSIONS = f"""
SELECT * FROM ({SESSION_METADATA}) f
WHERE session_id IS NOT NULL AND NOT EXISTS (FROM neurons n WHERE n.session_id = f.session_id)"""

UNIT_REGIONS = f"""
WITH {INCOMING}
SELECT asset_path, unit_index, electrode_index, resolved, brain_region FROM units"""

SPIKE_TRAINS = """
SELECT DISTINCT asset_path, unit_index, spike_times, len(spike_times)::INTEGER AS n_spikes
FROM raw_units"""

UNIT_MEASURES = f"""
SELECT asset_path, unit_index, len(spike_times)::INTEGER AS n_spikes,
       {firing_rate("spike_times")} AS mean_firing_rate,
       {to_int32("origclusterid")} AS orig_cluster_id,
       CASE WHEN NOT isnan(isolationdist) THEN isolationdist END AS isolation_dist,
       CASE WHEN NOT isnan(snr) THEN snr END AS snr
FROM (SELECT DISTINCT * FROM raw_units)"""

MEAN_FIRING_RATE = (
    f"SELECT asset_path, unit_index, mean_firing_rate FROM ({UNIT_MEASURES})"
)

UNIT_QUALITY = f"SELECT * EXCLUDE (n_spikes, mean_firing_rate) FROM ({UNIT_MEASURES})"

NORMALIZE_TRIALS = f"""
SELECT asset_path, id AS trial_index, stim_phase, start_time, stop_time, stim_on_time,
       stim_off_time, delay1_time, delay2_time, {to_int32("stimcategory")} AS stim_category,
       category_name, external_image_file, new_old_labels_recog, response_value, response_time
FROM (SELECT DISTINCT * FROM raw_trials)"""

ASSIGN_IDS = f"""
WITH {INCOMING}
SELECT (SELECT coalesce(max(neuron_id), 0) FROM neurons)
       + row_number() OVER (ORDER BY asset_path, unit_index) AS neuron_id,
       asset_path, session_id, unit_index, brain_region
FROM units JOIN ({SKIP_LOADED_SESSIONS}) USING (asset_path)"""

APPEND_TRIALS = f"""
SELECT (SELECT coalesce(max(trial_id), 0) FROM trials)
       + row_number() OVER (ORDER BY asset_path, trial_index) AS trial_id,
       session_id, t.* EXCLUDE (asset_path)
FROM ({NORMALIZE_TRIALS}) t JOIN ({SKIP_LOADED_SESSIONS}) USING (asset_path)"""

INSERT_NEW_SUBJECTS = """
SELECT *, false AS is_new FROM subjects
UNION ALL
SELECT subject_id, age, sex, species, institution, true FROM raw_sessions
WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subjects)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY asset_path) = 1"""

INSERT_NEW_SESSIONS = """
SELECT *, (SELECT count(DISTINCT asset_path) FROM raw_sessions WHERE identifier = session_id)
          - is_new::INTEGER AS n_ignored
FROM (
    SELECT *, false AS is_new FROM sessions
    UNION ALL
    SELECT identifier, subject_id, session_start_time, asset_path, true FROM raw_sessions
    WHERE identifier IS NOT NULL AND identifier NOT IN (SELECT session_id FROM sessions)
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY asset_path) = 1
)"""

EXISTING_NEURON_IDS = """
SELECT session_id, unit_index, max(neuron_id) AS neuron_id, count(*) AS n_stored
FROM neurons
WHERE unit_index IS NOT NULL AND session_id IN (SELECT identifier FROM raw_sessions)
GROUP BY ALL
ORDER BY session_id, unit_index"""

REDELIVERY_DIFF = f"""
WITH {INCOMING},
redelivered AS (
    SELECT f.asset_path, s.session_id,
           f.asset_path IS NOT DISTINCT FROM s.nwb_asset_path AS same_path,
           f.subject_id IS DISTINCT FROM s.subject_id AS subject_changed,
           f.session_start_time IS DISTINCT FROM s.session_date AS date_changed
    FROM files f JOIN sessions s ON s.session_id = f.identifier
),
kept AS (
    SELECT asset_path, unit_index, brain_region FROM redelivered JOIN neurons USING (session_id)
    WHERE unit_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_path, unit_index ORDER BY neuron_id DESC) = 1
),
compared AS (
    SELECT asset_path, k.unit_index IS NULL AS added, u.unit_index IS NULL AS missing,
           u.brain_region IS DISTINCT FROM k.brain_region AS moved
    FROM units u FULL JOIN kept k USING (asset_path, unit_index)
)
SELECT r.*, count(*) FILTER (added) AS units_added, count(*) FILTER (missing) AS units_missing,
       count(*) FILTER (moved AND NOT added AND NOT missing) AS regions_changed
FROM redelivered r LEFT JOIN compared USING (asset_path)
GROUP BY ALL"""


def _rule_check_sql(table: str, rule: str, violation_condition: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows,
       count(*) FILTER (offends) AS n_violations
FROM (SELECT {violation_condition} AS offends FROM {table} own)"""


def _primary_key_check_sql(table: str, key: str) -> str:
    return _rule_check_sql(
        table, "primary_key", f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1"
    )


def _foreign_key_check_sql(table: str, key: str, parent_table: str) -> str:
    parent_exists = f"EXISTS (FROM {parent_table} p WHERE p.{key} = own.{key})"
    return _rule_check_sql(
        table, "foreign_key", f"{key} IS NOT NULL AND NOT {parent_exists}"
    )


def _natural_key_check_sql(table: str, index_column: str) -> str:
    is_duplicate = (
        f"count({index_column}) OVER (PARTITION BY session_id, {index_column}) > 1"
    )
    return _rule_check_sql(
        table, "natural_key", f"session_id IS NOT NULL AND {is_duplicate}"
    )


_IDENTIFIER_CONFLICT_CONDITION = """identifier IS NULL OR identifier IN (SELECT session_id FROM sessions)
    OR count(DISTINCT asset_path) OVER (PARTITION BY identifier) > 1"""

CHECK_INTEGRITY = "\nUNION ALL\n".join(
    [
        _primary_key_check_sql("subjects", "subject_id"),
        _primary_key_check_sql("sessions", "session_id"),
        _primary_key_check_sql("neurons", "neuron_id"),
        _primary_key_check_sql("trials", "trial_id"),
        _foreign_key_check_sql("sessions", "subject_id", "subjects"),
        _foreign_key_check_sql("neurons", "session_id", "sessions"),
        _foreign_key_check_sql("trials", "session_id", "sessions"),
        _natural_key_check_sql("neurons", "unit_index"),
        _natural_key_check_sql("trials", "trial_index"),
        _rule_check_sql("raw_sessions", "primary_key", _IDENTIFIER_CONFLICT_CONDITION),
        _foreign_key_check_sql("raw_electrodes", "asset_path", "raw_sessions"),
        _foreign_key_check_sql("raw_units", "asset_path", "raw_sessions"),
        _foreign_key_check_sql("raw_trials", "asset_path", "raw_sessions"),
    ]
)
