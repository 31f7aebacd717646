"""DuckDB SQL reference queries for the graph jobs."""

from spikeyard.plans.shared_sql import STIMULUS_SPIKES, INCOMING, format_utc

# Defines the CTEs `vertices`, `edges` and `links` (every edge in both directions).
GRAPH_CTES = f"""
vertices AS (
    SELECT 'Subject:' || subject_id AS id, 'Subject' AS label FROM subjects
    UNION ALL BY NAME
    SELECT 'Session:' || session_id AS id, 'Session' AS label, {format_utc("session_date")} AS date
    FROM sessions
    UNION ALL BY NAME
    SELECT 'Neuron:' || neuron_id AS id, 'Neuron' AS label, unit_index, brain_region FROM neurons
    UNION ALL BY NAME
    SELECT DISTINCT 'BrainRegion:' || brain_region AS id, 'BrainRegion' AS label FROM neurons
    WHERE brain_region IS NOT NULL
),
edges AS (
    SELECT * FROM (
        SELECT 'Subject:' || subject_id AS src, 'Session:' || session_id AS dst,
               'HAS_SESSION' AS type
        FROM sessions
        UNION ALL SELECT 'Session:' || session_id, 'Neuron:' || neuron_id, 'HAS_NEURON' FROM neurons
        UNION ALL
        SELECT 'Neuron:' || neuron_id, 'BrainRegion:' || brain_region, 'LOCATED_IN' FROM neurons)
    WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
),
links AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges)"""

LOAD_GRAPH = f"""
WITH {GRAPH_CTES}
SELECT *, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = id) AS out_degree
FROM vertices"""

_CLAIMS_CTE = """
claims AS (
    SELECT asset_path, identifier, neuron_id, u.brain_region
    FROM files JOIN units u USING (asset_path)
    JOIN neurons n ON n.session_id = identifier AND n.unit_index = u.unit_index
),
proposals AS (
    SELECT asset_path, 'Subject:' || subject_id AS src, 'Session:' || identifier AS dst,
           'HAS_SESSION' AS type
    FROM files
    UNION ALL
    SELECT asset_path, 'Session:' || identifier, 'Neuron:' || neuron_id, 'HAS_NEURON' FROM claims
    UNION ALL
    SELECT asset_path, 'Neuron:' || neuron_id, 'BrainRegion:' || brain_region, 'LOCATED_IN'
    FROM claims
)"""

MERGE_VERTICES = f"""
WITH {GRAPH_CTES}, {INCOMING}, {_CLAIMS_CTE},
applied AS (FROM files WHERE identifier IS NOT NULL)
SELECT id, split_part(id, ':', 1) AS label, date, brain_region
FROM (
    SELECT id, date, brain_region FROM vertices
    UNION ALL BY NAME SELECT asset_path, 'Subject:' || subject_id AS id FROM applied
    UNION ALL BY NAME
    SELECT asset_path, 'Session:' || identifier AS id, {format_utc("session_start_time")} AS date
    FROM applied
    UNION ALL BY NAME
    SELECT asset_path, 'BrainRegion:' || brain_region AS id
    FROM applied JOIN units USING (asset_path)
    UNION ALL BY NAME SELECT asset_path, 'Neuron:' || neuron_id AS id, brain_region FROM claims
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY asset_path DESC NULLS LAST) = 1"""

MERGE_EDGES = f"""
WITH {GRAPH_CTES}, {INCOMING}, {_CLAIMS_CTE}
SELECT src, dst, type, bool_and(proposed) AS is_new
FROM (SELECT *, false AS proposed FROM edges UNION ALL SELECT src, dst, type, true FROM proposals)
WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)
GROUP BY ALL"""


def _vertices_to_delete_cte(files_table: str) -> str:
    return f"""
doomed AS (
    SELECT id FROM vertices WHERE id IN (SELECT 'Session:' || identifier FROM {files_table})
    UNION SELECT dst FROM edges WHERE src IN (SELECT 'Session:' || identifier FROM {files_table})
)"""


DETACH_DELETE_SESSIONS = f"""
WITH {GRAPH_CTES}, {_vertices_to_delete_cte("raw_sessions")}
SELECT id, label, count(dst) FILTER (dst NOT IN (FROM doomed)) AS degree,
       count(dst) FILTER (dst IN (FROM doomed)) AS edges_lost
FROM vertices LEFT JOIN links ON src = id
WHERE id NOT IN (FROM doomed)
GROUP BY id, label"""

REPLACE_SESSION_GRAPH = f"""
WITH {GRAPH_CTES}, {INCOMING}, {_CLAIMS_CTE},
redelivered AS (
    SELECT identifier, max(asset_path) AS asset_path FROM files
    WHERE identifier IN (SELECT session_id FROM neurons)
      AND NOT EXISTS (FROM sessions WHERE nwb_asset_path = asset_path)
    GROUP BY identifier
),
{_vertices_to_delete_cte("redelivered")}
SELECT * FROM edges WHERE src NOT IN (FROM doomed) AND dst NOT IN (FROM doomed)
UNION
SELECT src, dst, type FROM proposals JOIN redelivered USING (asset_path)
WHERE src IS NOT NULL AND dst IS NOT NULL"""

STIMULUS_GRAPH = f"""
WITH {STIMULUS_SPIKES}
SELECT neuron_id, external_image_file, count(*) AS n_showings,
       sum(stim_off_time - stim_on_time) AS shown_seconds,
       coalesce(sum(n_fired), 0)::BIGINT AS n_spikes
FROM neurons JOIN showings USING (session_id)
LEFT JOIN (SELECT neuron_id, trial_id, count(*) AS n_fired FROM fired GROUP BY ALL)
     USING (neuron_id, trial_id)
WHERE external_image_file IS NOT NULL
GROUP BY ALL"""

NEURON_NEIGHBORHOOD = """
WITH shown AS (
    SELECT session_id, count(DISTINCT external_image_file) AS n_images,
           list_sort(list_distinct(list(label))) AS labels
    FROM trials LEFT JOIN stimuli USING (external_image_file)
    GROUP BY session_id
)
SELECT neuron_id, brain_region, session_id, subject_id,
       (SELECT count(*) FROM neurons peer
        WHERE peer.session_id = n.session_id AND peer.brain_region = n.brain_region
          AND peer.neuron_id <> n.neuron_id) AS n_peers,
       coalesce(n_images, 0) AS n_images, coalesce(labels, []) AS labels
FROM neurons n LEFT JOIN sessions USING (session_id) LEFT JOIN shown USING (session_id)"""

REGION_PAIRS = """
WITH coverage AS (SELECT brain_region, count(DISTINCT session_id) AS n FROM neurons GROUP BY ALL)
SELECT a.brain_region AS region_a, b.brain_region AS region_b,
       count(DISTINCT session_id) AS n_sessions, count(DISTINCT subject_id) AS n_subjects,
       count(*) AS n_neuron_pairs, n_sessions / (min(ca.n + cb.n) - n_sessions) AS jaccard
FROM neurons a JOIN neurons b USING (session_id) LEFT JOIN sessions USING (session_id)
JOIN coverage ca ON ca.brain_region = a.brain_region
JOIN coverage cb ON cb.brain_region = b.brain_region
WHERE a.brain_region < b.brain_region
GROUP BY region_a, region_b"""

GRAPH_COMPONENTS = f"""
WITH {GRAPH_CTES}
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size
FROM (
    WITH RECURSIVE least_reached(id, component) USING KEY (id) AS (
        SELECT id, id FROM vertices
        UNION ALL
        SELECT dst, min(changed.component)
        FROM least_reached changed JOIN links ON src = changed.id
        JOIN recurring.least_reached known ON known.id = dst
        WHERE changed.component < known.component
        GROUP BY dst
    )
    FROM least_reached
)"""

GRAPH_SHORTEST_PATHS = f"""
WITH {GRAPH_CTES}
FROM (
    WITH RECURSIVE reached(id, hops, previous) USING KEY (id) AS (
        SELECT 'Neuron:' || min(neuron_id), 0, NULL::VARCHAR FROM neurons
        WHERE session_id IS NOT NULL AND brain_region IS NOT NULL
        HAVING count(*) > 0
        UNION ALL
        SELECT dst, min(hops) + 1, min(src) FROM reached JOIN links ON src = id
        WHERE dst NOT IN (SELECT id FROM recurring.reached)
        GROUP BY dst
    )
    FROM reached
)"""

RELATED_STIMULI_RANK = f"""
WITH {STIMULUS_SPIKES},
weights AS (
    SELECT 'image ' || external_image_file AS image, 'neuron ' || neuron_id AS neuron,
           count(*) AS weight
    FROM fired WHERE external_image_file IS NOT NULL
    GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share
    FROM (SELECT image AS src, neuron AS dst, weight FROM weights
          UNION ALL SELECT neuron, image, weight FROM weights)
),
starts AS MATERIALIZED (
    SELECT id, is_seed, is_seed::INTEGER / sum(is_seed::INTEGER) OVER () AS start
    FROM (SELECT DISTINCT src AS id, src IN (
              SELECT 'image ' || external_image_file FROM stimuli WHERE lower(label) = 'cat'
          ) AS is_seed FROM shares)
    QUALIFY bool_or(is_seed) OVER ()
)
SELECT substr(id, 7) AS external_image_file, is_seed, score
FROM (
    WITH RECURSIVE scores(step, id, score) AS (
        SELECT 0, id, start FROM starts
        UNION ALL
        SELECT step + 1, dst, 0.85 * sum(score * share) + 0.15 * start
        FROM scores JOIN shares ON src = scores.id JOIN starts ON starts.id = dst
        WHERE step < 20
        GROUP BY step, dst, start
    )
    FROM scores WHERE step = 20
) JOIN starts USING (id)
WHERE starts_with(id, 'image ')"""
