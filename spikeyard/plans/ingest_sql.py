"""DuckDB SQL reference queries for the end-to-end ingest jobs."""

from pyspark.sql.types import DoubleType

from spikeyard.plans.shared_sql import INCOMING, firing_rate, round4, to_int32
from spikeyard.schemas import SCHEMAS
from spikeyard.sources.tables import STORED_TABLE_NAMES

_LISTED_FILES_SQL = "SELECT asset_path FROM assets WHERE ends_with(asset_path, '.nwb') GROUP BY asset_path"
_EMPTY_TABLE_CTES = """
sessions AS (SELECT '' AS nwb_asset_path WHERE false),
neurons AS (SELECT '' AS session_id WHERE false)"""


def load_decision_ctes(
    listing_sql: str = _LISTED_FILES_SQL, order_by: str = "asset_path"
) -> str:
    """Build the `decided` (status per listed file) and `loaded` CTEs; `turn` is the load order."""
    return f"""{INCOMING},
incoming_trials AS (SELECT DISTINCT * FROM raw_trials),
judged AS (
    SELECT l.asset_path, f.* EXCLUDE (asset_path), row_number() OVER (ORDER BY {order_by}) AS turn,
           EXISTS (FROM sessions s WHERE s.nwb_asset_path = l.asset_path) AS done,
           f.identifier IS NULL
           OR EXISTS (FROM units u WHERE u.asset_path = l.asset_path AND (
                  NOT resolved OR spike_times IS NULL OR {to_int32("origclusterid")} IS NULL
                  OR len(spike_times) > 1 AND spike_times[1] = spike_times[-1]
                     AND NOT isnan(spike_times[1])))
           OR EXISTS (FROM incoming_trials t WHERE t.asset_path = l.asset_path
                      AND {to_int32("stimcategory")} IS NULL) AS faulty,
           (SELECT count(*) FROM units u WHERE u.asset_path = l.asset_path) AS n_units,
           (SELECT count(*) FROM incoming_trials t WHERE t.asset_path = l.asset_path) AS n_trials
    FROM ({listing_sql}) l LEFT JOIN files f USING (asset_path)
),
decided AS (
    SELECT *, CASE
        WHEN done THEN 'already_loaded'
        WHEN faulty THEN 'rejected'
        WHEN EXISTS (FROM neurons n WHERE n.session_id = j.identifier)
          OR EXISTS (FROM judged e WHERE e.identifier = j.identifier AND e.turn < j.turn
                     AND NOT e.done AND NOT e.faulty AND e.n_units > 0) THEN 'skipped'
        ELSE 'loaded' END AS status
    FROM judged j
),
loaded AS (FROM decided WHERE status = 'loaded')"""


# Selects all sessions after the load, with their row counts. Must follow `load_decision_ctes`.
SESSIONS_AFTER_LOAD = """
SELECT s.*,
       (SELECT count(*) FROM neurons n WHERE n.session_id = s.session_id)
       + (SELECT coalesce(sum(n_units), 0) FROM loaded WHERE identifier = s.session_id)::BIGINT
           AS n_neurons,
       (SELECT count(*) FROM trials t WHERE t.session_id = s.session_id)
       + (SELECT coalesce(sum(n_trials), 0) FROM loaded WHERE identifier = s.session_id)::BIGINT
           AS n_trials
FROM (
    FROM sessions
    UNION ALL
    SELECT identifier, subject_id, session_start_time, asset_path FROM loaded
    WHERE identifier NOT IN (SELECT session_id FROM sessions)
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY turn) = 1
) s"""

_OUTCOMES_SQL = """
SELECT asset_path, status,
       CASE WHEN status IN ('skipped', 'loaded') THEN identifier END AS session_id,
       CASE WHEN status = 'loaded' THEN n_units ELSE 0 END AS n_neurons,
       CASE WHEN status = 'loaded' THEN n_trials ELSE 0 END AS n_trials
FROM decided"""

_DOCUMENT_CTES = """
parsed AS (
    SELECT upload_path, json_type(document) = 'OBJECT' AS readable, json_transform(document, '{
        "identifier": "VARCHAR", "session_start_time": "VARCHAR",
        "subject": {"subject_id": "VARCHAR"}, "electrodes": [{"location": "VARCHAR"}],
        "units": [{"electrodes": ["INTEGER"], "spike_times": ["DOUBLE"],
                   "origclusterid": "DOUBLE"}],
        "trials": [{"id": "INTEGER", "stimcategory": "DOUBLE"}]}') AS doc
    FROM (SELECT DISTINCT upload_path, CASE WHEN json_valid(content) THEN content END AS document
          FROM uploads)
),
documents AS (
    SELECT upload_path, doc FROM parsed
    WHERE readable AND doc.identifier IS NOT NULL AND doc.subject IS NOT NULL
      AND doc.electrodes IS NOT NULL AND doc.units IS NOT NULL
)"""

CREATE_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
       count(*) AS n_rows, count(*) - count({field.name}) AS n_nulls,
       count(*) FILTER ({f"isnan({field.name})" if field.dataType == DoubleType() else "false"})
           AS n_nan
FROM {table}"""
    for table in STORED_TABLE_NAMES
    for position, field in enumerate(SCHEMAS[table], start=1)
)

INCREMENTAL_INGEST = f"WITH {load_decision_ctes()} {SESSIONS_AFTER_LOAD}"

INGEST_REPORT = f"WITH {load_decision_ctes()} {_OUTCOMES_SQL}"

_DECODED_PATHS_SQL = " UNION ".join(
    f"SELECT asset_path FROM raw_{table}"
    for table in ("sessions", "electrodes", "units", "trials")
)

APPEND_SESSIONS = (
    f"WITH {load_decision_ctes(_DECODED_PATHS_SQL)} {_OUTCOMES_SQL} WHERE NOT done"
)

REBUILD_AND_REPORT = f"""
WITH {_EMPTY_TABLE_CTES}, {load_decision_ctes()}
SELECT brain_region, count(*) AS n_neurons, count(DISTINCT identifier) AS n_sessions,
       sum(len(spike_times))::BIGINT AS total_spikes,
       {round4(f"avg({firing_rate('spike_times')})")} AS avg_firing_rate
FROM loaded JOIN units USING (asset_path)
GROUP BY brain_region"""

SCAN_RECORDINGS = f"""
WITH {_DOCUMENT_CTES}
SELECT upload_path,
       CASE WHEN d.doc IS NOT NULL THEN 'ok' WHEN readable THEN 'incomplete'
            ELSE 'unreadable' END AS status,
       d.doc.identifier, d.doc.subject.subject_id,
       TRY_CAST(d.doc.session_start_time AS TIMESTAMPTZ) AS session_start_time,
       len(d.doc.electrodes)::INTEGER AS n_electrodes, len(d.doc.units)::INTEGER AS n_units,
       CASE WHEN d.doc IS NOT NULL THEN coalesce(len(d.doc.trials), 0) END::INTEGER AS n_trials,
       len(flatten([unit.spike_times FOR unit IN d.doc.units])) AS n_spikes
FROM parsed LEFT JOIN documents d USING (upload_path)"""

INGEST_UPLOADS = f"""
WITH {_EMPTY_TABLE_CTES}, {_DOCUMENT_CTES},
raw_sessions AS (SELECT upload_path AS asset_path, doc.identifier FROM documents),
raw_electrodes AS (
    SELECT upload_path AS asset_path, generate_subscripts(doc.electrodes, 1) - 1 AS electrode_index,
           unnest(doc.electrodes).location AS location
    FROM documents
),
raw_units AS (
    SELECT asset_path, unit_index, unit.* FROM (
        SELECT upload_path AS asset_path, generate_subscripts(doc.units, 1) - 1 AS unit_index,
               unnest(doc.units) AS unit
        FROM documents)
),
raw_trials AS (
    SELECT upload_path AS asset_path, unnest(doc.trials).stimcategory AS stimcategory FROM documents
),
{load_decision_ctes("SELECT asset_path FROM raw_sessions")}
SELECT row_number() OVER (ORDER BY asset_path, unit_index) AS neuron_id, identifier AS session_id,
       unit_index::INTEGER AS unit_index, brain_region, len(spike_times)::INTEGER AS n_spikes,
       {firing_rate("spike_times")} AS mean_firing_rate
FROM loaded JOIN units USING (asset_path)"""

REFRESH_GRAPH_AND_REPORT = f"""
WITH {load_decision_ctes()},
latest AS (
    FROM decided WHERE status IN ('loaded', 'skipped')
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY turn DESC) = 1
),
all_neurons AS (
    SELECT session_id, unit_index FROM neurons
    UNION ALL SELECT identifier, unit_index FROM loaded JOIN units USING (asset_path)
),
members AS (
    SELECT session_id, brain_region FROM neurons ANTI JOIN latest ON identifier = session_id
    UNION ALL
    SELECT session_id, brain_region FROM latest JOIN units u USING (asset_path)
    JOIN all_neurons n ON n.session_id = identifier AND n.unit_index = u.unit_index
)
SELECT s.session_id, subject_id, count(m.session_id) AS n_neurons,
       list_sort(list_distinct(list(brain_region))) AS regions
FROM (
    SELECT session_id, subject_id FROM sessions ANTI JOIN latest ON identifier = session_id
    UNION ALL SELECT identifier, subject_id FROM latest
) s LEFT JOIN members m ON m.session_id = s.session_id
GROUP BY ALL"""
