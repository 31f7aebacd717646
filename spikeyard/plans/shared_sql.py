"""DuckDB expressions and CTEs shared by the reference queries."""


def round4(value: str) -> str:
    """Build SQL that rounds to 15 significant digits and then to four decimal places."""
    decimal_expr = f"TRY_CAST(printf('%.15g', {value}) AS DECIMAL(38, 20))"
    return f"coalesce(CAST(round({decimal_expr}, 4) AS DOUBLE), {value})"


def to_int32(value: str) -> str:
    """Build SQL that truncates toward zero, yielding null if the result is not a valid int32."""
    return f"TRY_CAST(trunc({value}) AS INTEGER)"


def format_utc(timestamp: str) -> str:
    """Build SQL that formats a timestamp in UTC, omitting fractional seconds if they are zero."""
    formatted = (
        f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%d %H:%M:%S.%f')"
    )
    return f"replace({formatted}, '.000000', '') || '+00:00'"


def firing_rate(spikes: str) -> str:
    """Build SQL that divides the spike count by the time between the first and last elements."""
    duration = f"nullif({spikes}[-1] - {spikes}[1], 0)"
    return f"CASE WHEN len({spikes}) > 1 THEN len({spikes}) / {duration} ELSE len({spikes}) END"


# `files`: deduplicated raw headers. `units`: deduplicated units joined to their first electrode.
INCOMING = """
files AS (SELECT DISTINCT * FROM raw_sessions),
units AS (
    SELECT u.*, u.electrodes[1] AS electrode_index, e.asset_path IS NOT NULL AS resolved,
           e.location AS brain_region
    FROM (SELECT DISTINCT * FROM raw_units) u
    LEFT JOIN (SELECT DISTINCT * FROM raw_electrodes) e
           ON e.asset_path = u.asset_path AND e.electrode_index = u.electrodes[1]
)"""

# `spikes`: one row per finite spike time.
SPIKES = """
spikes AS (
    SELECT * FROM (
        SELECT neuron_id, session_id, brain_region, unnest(spike_times) AS t,
               generate_subscripts(spike_times, 1) AS position
        FROM neurons)
    WHERE isfinite(t)
)"""

# `showings`: valid stimulus presentations. `fired`: one row per spike and enclosing presentation.
STIMULUS_SPIKES = f"""{SPIKES},
showings AS (
    SELECT * FROM trials
    WHERE session_id IS NOT NULL AND isfinite(stim_on_time) AND isfinite(stim_off_time)
      AND stim_on_time < stim_off_time
),
fired AS MATERIALIZED (
    SELECT * FROM spikes JOIN showings USING (session_id)
    WHERE t >= stim_on_time AND t < stim_off_time
)"""

# `responses`: pre- and post-onset spike counts per neuron and same-session trial with finite onset.
RESPONSES = """
responses AS (
    SELECT neuron_id, brain_region, trials.*,
           coalesce(len([t FOR t IN spike_times IF t >= stim_on_time AND t < stim_on_time + 1]), 0)
               AS response,
           coalesce(len([t FOR t IN spike_times IF t >= stim_on_time - 1 AND t < stim_on_time]), 0)
               AS baseline
    FROM neurons JOIN trials USING (session_id)
    WHERE isfinite(stim_on_time)
)"""
