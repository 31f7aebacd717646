"""Brute-force DuckDB reference queries for the exact search jobs."""

from spikeyard.plans.shared_sql import STIMULUS_SPIKES


def _valid_embeddings_sql(table: str) -> str:
    return f"""(SELECT *, embedding::DOUBLE[] AS vector FROM {table}
        WHERE len([v FOR v IN embedding IF isfinite(v)]) = 32 AND len(embedding) = 32
          AND len([v FOR v IN embedding IF v <> 0]) > 0)"""


# `similarities`: cosine similarity of every search-image pair with valid embeddings.
SIMILARITIES = f"""
asking AS MATERIALIZED {_valid_embeddings_sql("searches")},
offered AS MATERIALIZED {_valid_embeddings_sql("stimuli")},
similarities AS (
    SELECT search_id, external_image_file, label,
           list_cosine_similarity(asking.vector, offered.vector) AS similarity
    FROM asking, offered
)"""

SEARCH_STIMULI = f"""
WITH {SIMILARITIES}
SELECT search_id, (row_number() OVER best_first)::INTEGER AS match_rank, external_image_file,
       label, similarity
FROM similarities
WINDOW best_first AS (PARTITION BY search_id ORDER BY similarity DESC, external_image_file)
QUALIFY match_rank <= 10"""


def _tokenize_sql(text: str) -> str:
    return rf"[lower(word) FOR word IN regexp_extract_all(coalesce({text}, ''), '[\pL\pN]+')]"


SEARCH_STIMULI_BY_WORD = f"""
SELECT search_id, external_image_file, list_has_any(named, asked) AS in_label,
       len([word FOR word IN described IF list_contains(asked, word)]) AS n_occurrences
FROM (SELECT search_id, {_tokenize_sql("search_text")} AS asked FROM searches),
     (SELECT external_image_file, {_tokenize_sql("label")} AS named, {_tokenize_sql("description")} AS described
      FROM stimuli)
WHERE len(asked) > 0 AND list_has_all(named || described, asked)"""

SEARCH_TO_NEURONS = f"""
WITH {STIMULUS_SPIKES},
matches AS ({SEARCH_STIMULI}),
exposure AS (
    SELECT search_id, session_id, count(*) AS n_showings,
           sum(stim_off_time - stim_on_time) AS seconds
    FROM matches JOIN showings USING (external_image_file)
    GROUP BY ALL
)
SELECT search_id, neuron_id, brain_region, session_id, subject_id, n_showings,
       count(*) AS n_spikes, count(*) / min(seconds) AS rate_hz
FROM matches JOIN fired USING (external_image_file) JOIN exposure USING (search_id, session_id)
LEFT JOIN sessions USING (session_id)
GROUP BY ALL"""
