"""DuckDB SQL equivalent of the example lookups."""

from spikeyard.plans.shared_sql import STIMULUS_SPIKES

LOOKUP_NEURONS = rf"""
WITH {STIMULUS_SPIKES},
example AS (FROM neurons WHERE session_id IS NOT NULL ORDER BY neuron_id LIMIT 1),
images AS (
    SELECT external_image_file FROM stimuli
    WHERE list_contains(
        regexp_extract_all(lower(concat_ws(' ', label, description)), '[\pL\pN]+'), 'cat')
),
asked AS (
    SELECT 'word' AS lookup, * FROM neurons
    UNION ALL SELECT 'neuron', * FROM example
    UNION ALL SELECT 'session', * FROM neurons SEMI JOIN example USING (session_id)
)
SELECT * FROM (
    SELECT lookup, neuron_id, brain_region, session_id, subject_id, mean_firing_rate,
           (SELECT count(*) FROM showings s WHERE s.session_id = a.session_id
            AND (lookup != 'word' OR s.external_image_file IN (FROM images))) AS n_showings,
           (SELECT count(*) FROM fired f WHERE f.neuron_id = a.neuron_id
            AND (lookup != 'word' OR f.external_image_file IN (FROM images))) AS n_spikes
    FROM asked a LEFT JOIN sessions USING (session_id))
WHERE lookup != 'word' OR n_spikes > 0"""
