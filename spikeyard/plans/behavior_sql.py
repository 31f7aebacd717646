"""DuckDB SQL reference queries for the behavior jobs that can be expressed in SQL."""

_ANSWERS_CTE = """
answers AS (
    SELECT *, new_old_labels_recog = 'old' AS is_old FROM trials
    WHERE stim_phase = 'recognition' AND new_old_labels_recog IN ('old', 'new')
      AND response_value IN (1, 2, 3, 4, 5, 6)
)"""

CONFIDENCE_ROC = f"""
WITH {_ANSWERS_CTE},
owned AS (SELECT subject_id, is_old, response_value FROM answers JOIN sessions USING (session_id)),
areas AS (
    SELECT subject_id, (avg(sign(o.response_value - n.response_value)) + 1) / 2 AS auc,
           unnest([1, 2, 3, 4, 5, 6]) AS threshold
    FROM owned o JOIN owned n USING (subject_id)
    WHERE o.is_old AND NOT n.is_old
    GROUP BY subject_id
)
SELECT subject_id, threshold,
       avg((response_value >= threshold)::INTEGER) FILTER (is_old) AS hit_rate,
       avg((response_value >= threshold)::INTEGER) FILTER (NOT is_old) AS false_alarm_rate, auc
FROM areas JOIN owned USING (subject_id)
GROUP BY ALL"""

REACTION_TIMES = f"""
WITH {_ANSWERS_CTE}
SELECT category_name, is_old = (response_value > 3) AS correct,
       ceil(abs(response_value - 3.5))::INTEGER AS confidence, count(*) AS n_answers,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds
FROM (SELECT *, response_time - stim_on_time AS seconds FROM answers)
WHERE isfinite(seconds) AND seconds > 0
GROUP BY ALL"""

STIMULUS_MEMORABILITY = f"""
WITH {_ANSWERS_CTE}
SELECT *, CASE WHEN hit_rate IS NOT NULL THEN
           rank() OVER (PARTITION BY category_name ORDER BY hit_rate DESC NULLS LAST)
       END AS category_rank
FROM (
    SELECT external_image_file, s.category_name, count(*) FILTER (is_old) AS n_old,
           count(*) FILTER (NOT is_old) AS n_new,
           avg((response_value > 3)::INTEGER) FILTER (is_old) AS hit_rate,
           avg((response_value > 3)::INTEGER) FILTER (NOT is_old) AS false_alarm_rate
    FROM stimuli s LEFT JOIN answers USING (external_image_file)
    GROUP BY ALL
)"""

TRIAL_AUDIT = """
WITH timed AS (
    FROM trials
    WHERE isfinite(start_time) AND isfinite(stim_on_time) AND isfinite(stim_off_time)
      AND isfinite(stop_time)
),
placed AS (
    SELECT t.trial_id, t.session_id, t.external_image_file, t.new_old_labels_recog AS label,
           count(*) FILTER (t.start_time < p.stop_time) > 0 AS overlapping,
           count(*) FILTER (t.external_image_file = p.external_image_file) > 0 AS shown_before
    FROM timed t LEFT JOIN timed p
      ON p.session_id = t.session_id AND (p.start_time, p.trial_id) < (t.start_time, t.trial_id)
    WHERE t.session_id IS NOT NULL
    GROUP BY ALL
)
SELECT trial_id, 'missing_time' AS issue, session_id FROM trials ANTI JOIN timed USING (trial_id)
UNION ALL SELECT trial_id, 'bad_order', session_id FROM timed
WHERE start_time > stim_on_time OR stim_on_time >= stim_off_time OR stim_off_time > stop_time
UNION ALL SELECT trial_id, 'unknown_image', session_id
FROM trials ANTI JOIN stimuli USING (external_image_file)
UNION ALL SELECT trial_id, 'overlap', session_id FROM placed WHERE overlapping
UNION ALL SELECT trial_id, 'old_never_shown', session_id FROM placed
WHERE label = 'old' AND external_image_file IS NOT NULL AND NOT shown_before
UNION ALL SELECT trial_id, 'new_shown_before', session_id FROM placed
WHERE label = 'new' AND shown_before"""
