"""Exact DuckDB reference queries for the spike train jobs."""

from spikeyard.plans.shared_sql import SPIKES

_SPIKE_INTERVALS = f"""{SPIKES},
gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY neuron_id ORDER BY t, position) AS gap FROM spikes
)"""

# `lags`: spike pairs from different neurons in one session, in the same or adjacent 0.5 s bins.
_SPIKE_LAGS = f"""{SPIKES},
sized AS (SELECT *, count(*) OVER (PARTITION BY neuron_id) AS size FROM spikes),
lags AS (
    SELECT session_id, a.neuron_id AS neuron_a, b.neuron_id AS neuron_b, a.position,
           a.size AS size_a, b.size AS size_b, b.t - a.t AS lag
    FROM (SELECT *, floor(2 * t) AS half FROM sized) a
    JOIN (SELECT *, unnest(list_distinct([floor(2 * t) + step FOR step IN [-1, 0, 1]])) AS half
          FROM sized) b USING (session_id, half)
    WHERE a.neuron_id <> b.neuron_id
)"""

EXPORT_SPIKE_EVENTS = f"""
WITH {SPIKES},
starts AS (
    FROM trials WHERE isfinite(start_time)
    QUALIFY row_number() OVER (PARTITION BY session_id, start_time ORDER BY trial_id) = 1
),
tagged AS (
    SELECT s.session_id, neuron_id, trial_id, t - start_time AS elapsed,
           isfinite(stop_time) AND t < stop_time AS inside
    FROM spikes s ASOF LEFT JOIN starts c ON c.session_id = s.session_id AND t >= start_time
)
SELECT session_id, CASE WHEN inside THEN trial_id END AS trial_id, count(*) AS n_spikes,
       count(DISTINCT neuron_id) AS n_neurons, avg(elapsed) FILTER (inside) AS mean_offset
FROM tagged
GROUP BY 1, 2"""

POPULATION_RATE = f"""
WITH {SPIKES}
SELECT *, sum(rate_hz) OVER (
           PARTITION BY session_id ORDER BY time_bin RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING
       ) / 5 AS smoothed_hz
FROM (
    SELECT session_id, floor(t)::BIGINT AS time_bin, count(*) AS n_spikes,
           count(DISTINCT neuron_id) AS n_active, count(*) / min(n_neurons) AS rate_hz
    FROM spikes JOIN (SELECT session_id, count(*) AS n_neurons FROM neurons GROUP BY ALL)
         USING (session_id)
    GROUP BY 1, 2
)"""

INTERSPIKE_INTERVALS = f"""
WITH {_SPIKE_INTERVALS}
SELECT neuron_id, count(gap) AS n_intervals, avg(gap) AS mean_interval,
       median(gap) AS median_interval, max(gap) AS max_interval,
       stddev_pop(gap) / nullif(avg(gap), 0) AS cv
FROM neurons LEFT JOIN gaps USING (neuron_id)
GROUP BY neuron_id"""

UNIT_QUALITY_SCREEN = f"""
WITH {_SPIKE_INTERVALS},
measured AS (
    SELECT neuron_id, snr, isolation_dist, avg((gap < 0.003)::INTEGER) AS violation_share,
           count(DISTINCT floor(t / 10)) / min(n_blocks) AS presence
    FROM neurons n LEFT JOIN gaps USING (neuron_id)
    LEFT JOIN (SELECT session_id, count(DISTINCT floor(t / 10)) AS n_blocks FROM spikes
               GROUP BY ALL) s ON s.session_id = n.session_id
    GROUP BY ALL
)
SELECT neuron_id, violation_share, presence,
       [test FOR test IN [
            IF(snr >= 2 AND NOT isnan(snr), NULL, 'snr'),
            IF(isolation_dist >= 15 AND NOT isnan(isolation_dist), NULL, 'isolation'),
            IF(violation_share < 0.01, NULL, 'refractory'),
            IF(presence >= 0.8, NULL, 'presence')] IF test IS NOT NULL] AS failed,
       len(failed) = 0 AS usable
FROM measured"""

SPIKE_BURSTS = f"""
WITH {_SPIKE_INTERVALS}
SELECT neuron_id, (row_number() OVER (PARTITION BY neuron_id ORDER BY piece))::INTEGER
           AS burst_index,
       min(t) AS start_time, max(t) AS end_time, count(*)::INTEGER AS n_spikes
FROM (SELECT *, count(*) FILTER (gap > 0.01) OVER (PARTITION BY neuron_id ORDER BY t) AS piece
      FROM gaps)
GROUP BY neuron_id, piece
HAVING count(*) >= 3"""

CROSS_CORRELOGRAMS = f"""
WITH {_SPIKE_LAGS}
SELECT neuron_a, neuron_b, session_id,
       [coalesce(bins[bin], 0)::BIGINT FOR bin IN range(-10, 10)] AS counts, n_lags
FROM (
    SELECT neuron_a, neuron_b, session_id, histogram(floor(lag / 0.005)::BIGINT) AS bins,
           count(*) AS n_lags
    FROM lags
    WHERE neuron_a < neuron_b AND floor(lag / 0.005) BETWEEN -10 AND 9
    GROUP BY ALL
)"""

DUPLICATE_UNITS = f"""
WITH {_SPIKE_LAGS}
SELECT neuron_a AS neuron_id, neuron_b AS other_id, size_a AS n_spikes,
       count(DISTINCT position) AS n_matched, n_matched / size_a AS share
FROM lags
WHERE size_a >= 20 AND abs(lag) <= 0.0005
GROUP BY neuron_a, neuron_b, size_a
HAVING share >= 0.5"""

NEURON_ASSEMBLIES = f"""
WITH RECURSIVE {_SPIKE_LAGS},
links AS MATERIALIZED (
    SELECT neuron_a, neuron_b
    FROM lags JOIN (SELECT session_id, max(t) - min(t) AS span FROM spikes GROUP BY ALL)
         USING (session_id)
    WHERE abs(lag) <= 0.003
    GROUP BY neuron_a, neuron_b, size_a, size_b, span
    HAVING count(*) >= 10 AND count(*) * span >= 0.03 * size_a * size_b
),
reached(neuron_id, member) AS (
    SELECT neuron_id, neuron_id FROM neurons
    UNION SELECT neuron_id, neuron_b FROM reached JOIN links ON neuron_a = member
)
SELECT neuron_id, min(member) AS assembly_id, count(*) AS assembly_size,
       (SELECT count(*) FROM links WHERE neuron_a = neuron_id) AS n_links
FROM reached
GROUP BY neuron_id"""
