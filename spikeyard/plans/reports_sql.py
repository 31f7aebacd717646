"""DuckDB reference queries for the report jobs."""

from spikeyard.plans.shared_sql import round4, format_utc

SCAN_TABLES = """
SELECT 'subjects' AS table_name, count(*) AS n_rows FROM subjects
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'neurons', count(*) FROM neurons
UNION ALL SELECT 'trials', count(*) FROM trials"""

SESSION_SUMMARY = """
SELECT session_id, subject_id, age, sex, institution, session_date,
       (SELECT count(*) FROM neurons n WHERE n.session_id = s.session_id) AS n_neurons,
       (SELECT count(*) FROM trials t WHERE t.session_id = s.session_id) AS n_trials
FROM sessions s LEFT JOIN subjects USING (subject_id)
ORDER BY session_date NULLS LAST, session_id"""

REGION_FIRING_SUMMARY = f"""
SELECT brain_region, count(*) AS n_neurons, count(DISTINCT session_id) AS n_sessions,
       {round4("avg(mean_firing_rate)")} AS avg_firing_rate,
       {round4("min(mean_firing_rate)")} AS min_firing_rate,
       {round4("max(mean_firing_rate)")} AS max_firing_rate
FROM neurons
GROUP BY ALL
ORDER BY 4 DESC NULLS FIRST, 6 DESC NULLS FIRST, 5 DESC NULLS FIRST, 1 NULLS LAST"""

REGION_RANKED_NEURONS = f"""
SELECT brain_region, session_id, neuron_id, {round4("n.mean_firing_rate")} AS mean_firing_rate,
       row_number() OVER fastest_first AS region_rank
FROM neurons n
WINDOW fastest_first AS (
    PARTITION BY brain_region ORDER BY n.mean_firing_rate DESC NULLS FIRST, neuron_id)
QUALIFY region_rank <= 5
ORDER BY brain_region NULLS LAST, region_rank"""

REGION_SPIKE_DISTRIBUTION = f"""
SELECT brain_region, sum(len(spike_times))::BIGINT AS total_spikes, count(*) AS n_neurons,
       {round4("sum(list_sum(spike_times)) / nullif(sum(list_count(spike_times)), 0)")}
           AS avg_spike_time,
       {round4("min(list_min(spike_times))")} AS first_spike_time,
       {round4("max(list_max(spike_times))")} AS last_spike_time
FROM neurons
WHERE len(spike_times) > 0
GROUP BY ALL
ORDER BY brain_region NULLS LAST"""

REGION_SESSION_ZSCORES = f"""
WITH centred AS (
    SELECT brain_region, session_id, avg(mean_firing_rate) AS rate,
           avg(rate) OVER region AS mean, max(rate) OVER region - min(rate) OVER region AS spread
    FROM neurons
    GROUP BY brain_region, session_id
    WINDOW region AS (PARTITION BY brain_region)
),
standardized AS (
    SELECT *, CASE WHEN spread = 0 THEN 0 ELSE
        (rate - mean) / sqrt(avg(pow(rate - mean, 2)) OVER (PARTITION BY brain_region)) END AS z
    FROM centred
)
SELECT brain_region, session_id, {round4("rate")} AS session_avg_rate,
       {round4("mean")} AS region_mean, {round4("z")} AS z_score_within_region
FROM standardized
ORDER BY 1 NULLS LAST, 5 DESC NULLS FIRST, 2 NULLS LAST"""

GRAPH_SUMMARY = """
SELECT * FROM (
    SELECT ['Subject'] AS labels, count(*) AS count FROM subjects
    UNION ALL SELECT ['Session'], count(*) FROM sessions
    UNION ALL SELECT ['Neuron'], count(*) FROM neurons
    UNION ALL SELECT ['BrainRegion'], count(DISTINCT brain_region) FROM neurons
)
WHERE count > 0
ORDER BY count DESC, labels"""

BRAIN_REGIONS = """
SELECT brain_region, count(*) AS n_neurons FROM neurons WHERE brain_region IS NOT NULL
GROUP BY ALL
ORDER BY n_neurons DESC, brain_region"""

_NEURON_PATH_SQL = f"""session_id, {format_utc("session_date")} AS date, neuron_id AS db_id, unit_index,
       brain_region, brain_region AS region_name
FROM (FROM neurons WHERE brain_region IS NOT NULL) JOIN sessions USING (session_id)"""

EXPERIMENT_FLOW_ALL = (
    f"SELECT subject_id, {_NEURON_PATH_SQL} JOIN subjects USING (subject_id)"
)

EXPERIMENT_FLOW = (
    f"{EXPERIMENT_FLOW_ALL} ORDER BY subject_id, session_id, db_id LIMIT 100"
)

NEURON_CLUSTERS = f"SELECT {_NEURON_PATH_SQL} ORDER BY session_id, db_id LIMIT 100"

MULTI_REGION_SESSIONS = """
SELECT session_id, list_sort(list(DISTINCT brain_region)) AS regions, count(*) AS unit_count
FROM neurons JOIN sessions USING (session_id)
WHERE brain_region IS NOT NULL
GROUP BY session_id
HAVING count(DISTINCT brain_region) > 1
ORDER BY unit_count DESC, session_id"""

FILTERED_FIRING_STATS = """
SELECT session_id, count(*) AS n_neurons, coalesce(sum(n_spikes), 0)::BIGINT AS total_spikes,
       avg(mean_firing_rate) AS mean_rate, median(mean_firing_rate) AS median_rate,
       min(mean_firing_rate) AS min_rate, max(mean_firing_rate) AS max_rate
FROM neurons
WHERE contains(lower(brain_region), 'hippocampus') AND isfinite(snr) AND snr >= 2
  AND isfinite(mean_firing_rate)
GROUP BY session_id"""

SUBJECT_HISTORY = """
WITH visits AS (
    SELECT session_id, subject_id, row_number() OVER history AS visit,
           (epoch_us(session_date) - epoch_us(lag(session_date) OVER history)) / 3.6e9
               AS hours_since_previous,
           (SELECT count(*) FROM neurons n WHERE n.session_id = s.session_id) AS n_neurons
    FROM sessions s
    WHERE subject_id IS NOT NULL
    WINDOW history AS (PARTITION BY subject_id ORDER BY session_date NULLS LAST, session_id)
),
debuts AS (
    SELECT subject_id, min(visit) AS visit FROM visits JOIN neurons USING (session_id)
    WHERE brain_region IS NOT NULL
    GROUP BY subject_id, brain_region
)
SELECT *, (sum(n_neurons) OVER (PARTITION BY subject_id ORDER BY visit))::BIGINT AS neurons_so_far,
       (SELECT count(*) FROM debuts d WHERE d.subject_id = v.subject_id AND d.visit = v.visit)
           AS new_regions
FROM visits v"""

COHORT_ROLLUP = """
WITH aged AS (
    SELECT *, CASE WHEN regexp_full_match(age, 'P[0-9]{1,3}Y|[0-9]{1,3}|[0-9]{1,3} years')
                   THEN regexp_extract(age, '[0-9]+')::INTEGER // 10 * 10 END AS age_decade
    FROM subjects
)
SELECT (3 - bit_count(grouping(institution, sex, age_decade)))::INTEGER AS depth,
       institution, sex, age_decade, count(DISTINCT subject_id) AS n_subjects,
       count(DISTINCT session_id) AS n_sessions, count(neuron_id) AS n_neurons
FROM aged LEFT JOIN sessions USING (subject_id) LEFT JOIN neurons USING (session_id)
GROUP BY ROLLUP (institution, sex, age_decade)"""

REGION_NAME_VARIANTS = r"""
WITH spellings AS (
    SELECT spelling,
           trim(regexp_replace(lower(spelling), '[\pZ\t-\r\x{85}]+', ' ', 'g'), ' ') AS folded,
           count(*) FILTER (of_neuron) AS n_neurons, count(*) FILTER (NOT of_neuron) AS n_electrodes
    FROM (SELECT brain_region AS spelling, true AS of_neuron FROM neurons
          UNION ALL SELECT location, false FROM (SELECT DISTINCT * FROM raw_electrodes))
    WHERE spelling IS NOT NULL
    GROUP BY spelling
)
SELECT spelling, folded,
       first(spelling) OVER (PARTITION BY folded ORDER BY n_neurons + n_electrodes DESC, spelling)
           AS standard,
       count(*) OVER (PARTITION BY folded) AS n_variants, n_neurons, n_electrodes
FROM spellings"""
