"""Exact, brute-force DuckDB reference queries for the response jobs."""

from spikeyard.plans.shared_sql import STIMULUS_SPIKES, RESPONSES

STIMULUS_SPIKE_COUNTS = f"""
WITH {STIMULUS_SPIKES}
SELECT neuron_id, trial_id, session_id, external_image_file, count(*) AS n_spikes,
       count(*) / (stim_off_time - stim_on_time) AS rate_hz, min(t) - stim_on_time AS latency
FROM fired
GROUP BY neuron_id, trial_id, session_id, external_image_file, stim_on_time, stim_off_time"""

STIMULUS_REACH = f"""
WITH {STIMULUS_SPIKES}
SELECT category_name, period, count(DISTINCT (neuron_id, trial_id)) AS n_responses,
       count(DISTINCT neuron_id) AS n_neurons, count(DISTINCT subject_id) AS n_subjects
FROM (
    SELECT *, unnest([coalesce(year(make_timestamp(epoch_us(session_date)))::VARCHAR, 'unknown'),
                      'all']) AS period
    FROM fired LEFT JOIN sessions USING (session_id)
)
WHERE category_name IS NOT NULL
GROUP BY ALL"""

PERI_STIMULUS_HISTOGRAM = """
SELECT brain_region, category_name, bin_start, count(*) AS n_pairs,
       coalesce(sum(len([d FOR d IN delays IF d >= bin_start AND d < bin_start + 0.25])), 0)::BIGINT
           AS n_spikes,
       n_spikes / (0.25e0 * n_pairs) AS rate_hz
FROM (
    SELECT brain_region, category_name, delays, unnest(range(-4, 8)) / 4 AS bin_start
    FROM (SELECT *, [t - stim_on_time FOR t IN spike_times IF abs(t - stim_on_time) < 3] AS delays
          FROM neurons JOIN trials USING (session_id)
          WHERE isfinite(stim_on_time))
)
GROUP BY brain_region, category_name, bin_start"""

RESPONSIVE_NEURONS = f"""
WITH {RESPONSES}
SELECT neuron_id, count(*) AS n_trials, avg(baseline) AS mean_baseline,
       avg(response) AS mean_response,
       CASE WHEN count(DISTINCT response - baseline) > 1
            THEN avg(response - baseline) / (stddev_samp(response - baseline) / sqrt(count(*)))
       END AS t_value,
       coalesce(abs(t_value) >= 2.576, false) AS responsive
FROM responses
GROUP BY neuron_id"""

_CENTRED = f"""{RESPONSES},
centred AS (
    SELECT *, avg(response) OVER (PARTITION BY neuron_id, category_name) AS category_mean,
           avg(response) OVER (PARTITION BY neuron_id) AS overall_mean
    FROM responses
    WHERE category_name IS NOT NULL
)"""

CATEGORY_SELECTIVE_NEURONS = f"""
WITH {_CENTRED}
SELECT neuron_id, count(*) AS n_trials, count(DISTINCT category_name) AS n_categories,
       first(category_name ORDER BY category_mean DESC, category_name) AS preferred_category,
       max(category_mean) AS preferred_mean,
       CASE WHEN n_categories > 1 AND bool_or(response <> category_mean) THEN
           (sum(pow(category_mean - overall_mean, 2)) / (n_categories - 1))
           / (sum(pow(response - category_mean, 2)) / (n_trials - n_categories))
       END AS f_value
FROM centred
GROUP BY neuron_id"""

CATEGORY_SIMILARITY = f"""
WITH {_CENTRED},
profiles AS (
    SELECT DISTINCT neuron_id, brain_region, category_name, category_mean - overall_mean AS effect
    FROM centred
)
SELECT brain_region, a.category_name AS category_a, b.category_name AS category_b,
       count(*) AS n_neurons, sqrt(avg(pow(a.effect - b.effect, 2))) AS distance,
       CASE WHEN least(max(a.effect) - min(a.effect), max(b.effect) - min(b.effect)) > 1e-9
            THEN corr(a.effect, b.effect) END AS correlation
FROM profiles a JOIN profiles b USING (neuron_id, brain_region)
WHERE a.category_name < b.category_name
GROUP BY 1, 2, 3
HAVING count(*) >= 3"""

NOISE_CORRELATIONS = f"""
WITH {_CENTRED},
residuals AS (
    SELECT neuron_id, trial_id, brain_region, response - category_mean AS residual FROM centred
    QUALIFY bool_or(residual <> 0) OVER (PARTITION BY neuron_id)
)
SELECT a.neuron_id AS neuron_a, b.neuron_id AS neuron_b, count(*) AS n_trials,
       coalesce(a.brain_region = b.brain_region, false) AS same_region,
       corr(a.residual, b.residual) AS correlation
FROM residuals a JOIN residuals b USING (trial_id)
WHERE a.neuron_id < b.neuron_id
GROUP BY ALL"""

MEMORY_SELECTIVE_NEURONS = f"""
WITH {RESPONSES},
tests AS (FROM responses WHERE stim_phase = 'recognition')
SELECT neuron_id, count(DISTINCT o.trial_id) AS n_old, count(DISTINCT n.trial_id) AS n_new,
       avg(o.response) AS mean_old, avg(n.response) AS mean_new,
       (avg(sign(o.response - n.response)) + 1) / 2 AS auc,
       CASE WHEN auc > 0.5 THEN 'old' WHEN auc < 0.5 THEN 'new' ELSE 'none' END AS prefers
FROM tests o JOIN tests n USING (neuron_id)
WHERE o.new_old_labels_recog = 'old' AND n.new_old_labels_recog = 'new'
GROUP BY neuron_id"""

SUBSEQUENT_MEMORY = f"""
WITH {RESPONSES},
outcomes AS (
    SELECT l.trial_id, first(r.response_value ORDER BY r.stim_on_time, r.trial_id) AS answer
    FROM trials l JOIN trials r USING (session_id, external_image_file)
    WHERE l.stim_phase = 'learn' AND r.stim_phase = 'recognition' AND isfinite(r.stim_on_time)
      AND r.stim_on_time > l.stim_on_time
    GROUP BY l.trial_id
)
SELECT neuron_id, count(*) FILTER (answer > 3) AS n_remembered,
       count(*) FILTER (answer <= 3) AS n_forgotten,
       avg(response) FILTER (answer > 3) AS mean_remembered,
       avg(response) FILTER (answer <= 3) AS mean_forgotten
FROM responses JOIN outcomes USING (trial_id)
WHERE answer IN (1, 2, 3, 4, 5, 6)
GROUP BY neuron_id"""
