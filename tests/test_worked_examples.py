"""Hand-computed results for a small study covering ties, nulls, NaN and boundary spike times."""

from math import inf, nan, sqrt
from statistics import pstdev

import numpy as np
import pytest

from spikeyard.catalog import JOBS
from spikeyard.sources.warehouse import Warehouse
from tests.building import write_data_dir, recording, utc
from tests.comparing import assert_rows

TICK = 1 / 128


def named(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


STUDY_TABLES = {
    "subjects": named(
        "subject_id age sex institution",
        ("P", "P34Y", "F", "X"),
        ("Q", "34 yrs", None, "X"),
    ),
    "sessions": named(
        "session_id subject_id session_date nwb_asset_path",
        ("A", "P", utc(2020, 1, 1), "a.nwb"),
        ("B", "P", utc(2020, 1, 1, 1, 30), "b.nwb"),
        ("C", "P"),
        ("D", None, utc(2021, 1, 1)),
    ),
    "neurons": named(
        "neuron_id session_id unit_index brain_region spike_times "
        "mean_firing_rate snr isolation_dist",
        (1, "A", 0, "Hip", [11, 10, 10, nan, None, 20.5, 9.5], 2, 2, 15),
        (2, "A", 1, "Amy", [20, 20 + TICK, 20 + 2 * TICK, 30, inf], None, nan, inf),
        (3, "A", 1, "Hip", None, 4, inf),
        (4, "B", 0, "hip ", [-0.5], -1, 3),
        (5, None, 0, "Hip", [10], nan, 2),
        (6, "B", 1, "Amy", []),
    ),
    "trials": named(
        "trial_id session_id stim_phase start_time stim_on_time stim_off_time stop_time "
        "category_name external_image_file new_old_labels_recog response_value response_time",
        (1, "A", "learn", 9.5, 10, 11, 12, "pets", "cat", "NA", 1, 11.5),
        (2, "A", "learn", 19.5, 20, 21, 20.5, "cars", "van", "NA"),
        (3, "A", "recognition", 29.5, 30, 31, 40, "pets", "cat", "old", 6, 32),
        (4, "A", "recognition", 39.5, 40, 41, 42, "cars", "van", "new", 3, 40.5),
        (5, "A", "recognition", 49, nan, 51, 52, "pets", None, "old", 3, 50),
        (6, "B", "recognition", -1, -1, -1, 0, None, "dog", "old", 7, 0),
    ),
    "stimuli": named(
        "external_image_file category_name label description embedding",
        ("cat", "pets", "Cat", "A cat, a CAT!", [1] * 32),
        ("van", "cars", "van", "A catamaran", [0] * 32),
    ),
    "searches": named(
        "search_id search_text embedding", (1, "cat CAT", [2] * 32), (2, " ?! ")
    ),
    **recording(
        "a2.nwb",
        "A",
        [("Amy", [3, 1]), ("Hip", [7]), ("Ctx", [])],
        session_start_time=utc(2020, 1, 1),
    ),
}
EXPECTED_HOPS = {
    "Neuron:1": (0, None),
    "Session:A": (1, "Neuron:1"),
    "BrainRegion:Hip": (1, "Neuron:1"),
    "Subject:P": (2, "Session:A"),
    "Neuron:2": (2, "Session:A"),
    "Neuron:3": (2, "BrainRegion:Hip"),
    "Neuron:5": (2, "BrainRegion:Hip"),
    "Session:B": (3, "Subject:P"),
    "Session:C": (3, "Subject:P"),
    "BrainRegion:Amy": (3, "Neuron:2"),
    "Neuron:4": (4, "Session:B"),
    "Neuron:6": (4, "BrainRegion:Amy"),
    "BrainRegion:hip ": (5, "Neuron:4"),
}
EXPECTED = {
    "stimulus_spike_counts": [
        (1, 1, "A", "cat", 2, 2.0, 0.0),
        (1, 2, "A", "van", 1, 1.0, 0.5),
        (2, 2, "A", "van", 3, 3.0, 0.0),
        (2, 3, "A", "cat", 1, 1.0, 0.0),
    ],
    "export_spike_events": [
        ("A", 1, 4, 1, 0.625),
        ("A", 2, 3, 1, 0.5 + TICK),
        ("A", 3, 1, 1, 0.5),
        ("A", None, 1, 1, None),
        ("B", 6, 1, 1, 0.5),
        (None, None, 1, 1, None),
    ],
    "trial_audit": [
        (2, "bad_order", "A"),
        (4, "overlap", "A"),
        (4, "new_shown_before", "A"),
        (5, "missing_time", "A"),
        (5, "unknown_image", "A"),
        (6, "bad_order", "B"),
        (6, "unknown_image", "B"),
        (6, "old_never_shown", "B"),
    ],
    "subsequent_memory": [
        (1, 1, 1, 2.0, 1.0),
        (2, 1, 1, 0.0, 3.0),
        (3, 1, 1, 0.0, 0.0),
    ],
    "search_to_neurons": [
        (1, 1, "Hip", "A", "P", 2, 2, 1.0),
        (1, 2, "Amy", "A", "P", 2, 1, 0.5),
    ],
    "search_stimuli": [(1, 1, "cat", "Cat", 1.0)],
    "search_stimuli_by_word": [(1, "cat", True, 2)],
    "spike_bursts": [(2, 1, 20.0, 20 + 2 * TICK, 3)],
    "population_rate": [
        ("A", 9, 1, 1, 1 / 3, 4 / 15),
        ("A", 10, 2, 1, 2 / 3, 4 / 15),
        ("A", 11, 1, 1, 1 / 3, 4 / 15),
        ("A", 20, 4, 2, 4 / 3, 4 / 15),
        ("A", 30, 1, 1, 1 / 3, 1 / 15),
        ("B", -1, 1, 1, 0.5, 0.1),
    ],
    "interspike_intervals": [
        (1, 4, 2.75, 0.75, 9.5, pstdev([0.5, 0, 1, 9.5]) / 2.75),
        (2, 3, 10 / 3, TICK, 10 - 2 * TICK, pstdev([TICK, TICK, 10 - 2 * TICK]) * 0.3),
        *((key, 0, None, None, None, None) for key in (3, 4, 5, 6)),
    ],
    "unit_quality_screen": [
        (1, 0.25, 0.75, ["refractory", "presence"], False),
        (2, 0.0, 0.5, ["snr", "presence"], False),
        (3, None, 0.0, ["isolation", "refractory", "presence"], False),
        (4, None, 1.0, ["isolation", "refractory"], False),
        (5, None, None, ["isolation", "refractory", "presence"], False),
        (6, None, 0.0, ["snr", "isolation", "refractory", "presence"], False),
    ],
    "responsive_neurons": [
        (1, 4, 0.25, 0.75, sqrt(3), False),
        (2, 4, 0.0, 1.0, sqrt(2), False),
        (3, 4, 0.0, 0.0, None, False),
        (4, 1, 0.0, 1.0, None, False),
        (6, 1, 0.0, 0.0, None, False),
    ],
    "category_selective_neurons": [
        (1, 4, 2, "pets", 1.0, 0.2),
        (2, 4, 2, "cars", 1.5, 0.4),
        (3, 4, 2, "cars", 0.0, None),
    ],
    "noise_correlations": [(1, 2, 4, False, 0.5 / sqrt(12.5))],
    "memory_selective_neurons": [
        (1, 1, 1, 0.0, 0.0, 0.5, "none"),
        (2, 1, 1, 1.0, 0.0, 1.0, "old"),
        (3, 1, 1, 0.0, 0.0, 0.5, "none"),
    ],
    "stimulus_reach": [
        (category, period, 2, 2, 1)
        for category in ("cars", "pets")
        for period in ("2020", "all")
    ],
    "stimulus_graph": [
        (key, image, 2, 2.0, n_spikes)
        for key, counts in {1: (2, 1), 2: (1, 3), 3: (0, 0)}.items()
        for image, n_spikes in zip(("cat", "van"), counts)
    ],
    "confidence_roc": [
        *(("P", threshold, 1.0, 1.0, 0.75) for threshold in (1, 2, 3)),
        *(("P", threshold, 0.5, 0.0, 0.75) for threshold in (4, 5, 6)),
    ],
    "reaction_times": [
        ("pets", True, 3, 1, 2.0, 2.0, 2.0),
        ("cars", True, 1, 1, 0.5, 0.5, 0.5),
    ],
    "stimulus_memorability": [
        ("cat", "pets", 1, 0, 1.0, None, 1),
        ("van", "cars", 0, 1, None, 0.0, None),
    ],
    "subject_history": [
        ("A", "P", 1, None, 3, 3, 2),
        ("B", "P", 2, 1.5, 2, 5, 1),
        ("C", "P", 3, None, 0, 5, 0),
    ],
    "cohort_rollup": [
        (3, "X", "F", 30, 1, 3, 5),
        (3, "X", None, None, 1, 0, 0),
        (2, "X", "F", None, 1, 3, 5),
        (2, "X", None, None, 1, 0, 0),
        (1, "X", None, None, 2, 3, 5),
        (0, None, None, None, 2, 3, 5),
    ],
    "region_name_variants": [
        ("Hip", "hip", "Hip", 2, 3, 1),
        ("hip ", "hip", "Hip", 2, 1, 0),
        ("Amy", "amy", "Amy", 1, 2, 1),
        ("Ctx", "ctx", "Ctx", 1, 0, 1),
    ],
    "region_pairs": [("Amy", "Hip", 1, 1, 2, 0.5), ("Amy", "hip ", 1, 1, 1, 0.5)],
    "neuron_neighborhood": [
        (1, "Hip", "A", "P", 1, 2, ["Cat", "van"]),
        (2, "Amy", "A", "P", 0, 2, ["Cat", "van"]),
        (3, "Hip", "A", "P", 1, 2, ["Cat", "van"]),
        (4, "hip ", "B", "P", 0, 1, []),
        (5, "Hip", None, None, 0, 0, []),
        (6, "Amy", "B", "P", 0, 1, []),
    ],
    "graph_components": [
        *((node, "BrainRegion:Amy", 13) for node in EXPECTED_HOPS),
        *((node, node, 1) for node in ("Subject:Q", "Session:D")),
    ],
    "graph_shortest_paths": [
        (node, *path_info) for node, path_info in EXPECTED_HOPS.items()
    ],
    "unit_measures": [
        ("a2.nwb", 0, 2, -1.0, 1, None, None),
        ("a2.nwb", 1, 1, 1.0, 1, None, None),
        ("a2.nwb", 2, 0, 0.0, 1, None, None),
    ],
    "existing_neuron_ids": [("A", 0, 1, 1), ("A", 1, 3, 2)],
    "redelivery_diff": [("a2.nwb", "A", False, True, False, 1, 0, 1)],
    "refresh_graph_and_report": [
        ("A", None, 3, ["Amy", "Hip"]),
        ("B", "P", 2, ["Amy", "hip "]),
        ("C", "P", 0, []),
        ("D", None, 0, []),
    ],
    "lookup_neurons": [
        ("word", 1, "Hip", "A", "P", 2.0, 2, 2),
        ("word", 2, "Amy", "A", "P", None, 2, 1),
        ("neuron", 1, "Hip", "A", "P", 2.0, 4, 3),
        ("session", 1, "Hip", "A", "P", 2.0, 4, 3),
        ("session", 2, "Amy", "A", "P", None, 4, 4),
        ("session", 3, "Hip", "A", "P", 4.0, 4, 0),
    ],
}
# For large results, a filter condition and the rows expected to match it.
EXPECTED_SUBSETS = {
    "peri_stimulus_histogram": (
        "brain_region = 'Hip' AND category_name = 'pets' AND n_spikes > 0",
        [
            ("Hip", "pets", start, 4, n, float(n))
            for start, n in ((-0.5, 1), (0.0, 2), (1.0, 1))
        ],
    ),
    "merge_edges": (
        "is_new",
        [
            ("Neuron:1", "BrainRegion:Amy", "LOCATED_IN", True),
            ("Neuron:2", "BrainRegion:Hip", "LOCATED_IN", True),
        ],
    ),
    "detach_delete_sessions": (
        "edges_lost > 0",
        [
            ("Subject:P", "Subject", 2, 1),
            ("BrainRegion:Hip", "BrainRegion", 1, 2),
            ("BrainRegion:Amy", "BrainRegion", 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("study"), STUDY_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected(spark, study, name):
    assert_rows(JOBS[name](spark, study), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_filtered_job_output_matches_expected(spark, study, name):
    condition, expected = EXPECTED_SUBSETS[name]
    assert_rows(JOBS[name](spark, study).filter(condition), expected)


def test_related_stimuli_rank_propagates_scores_through_shared_neurons(spark, study):
    two_step_transitions = np.array([[19 / 36, 17 / 36], [17 / 48, 31 / 48]])
    scores = np.array([1.0, 0.0])
    for _ in range(10):
        scores = 0.85**2 * scores @ two_step_transitions + [0.15, 0]
    expected = list(zip(["cat", "van"], [True, False], scores.tolist()))
    assert_rows(JOBS["related_stimuli_rank"](spark, study), expected)


@pytest.mark.parametrize(
    ("name", "options", "pushed", "expected"),
    [
        (
            "neuron_neighborhood",
            {"neuron_id": 4},
            "session_id,B",
            [(4, "hip ", "B", "P", 0, 1, [])],
        ),
        (
            "lookup_neurons",
            {"neuron_id": 1},
            "neuron_id,1",
            EXPECTED["lookup_neurons"][2:3],
        ),
        (
            "lookup_neurons",
            {"session_id": "A"},
            "session_id,A",
            EXPECTED["lookup_neurons"][3:],
        ),
        (
            "filtered_firing_stats",
            {"region_word": "HIP", "session_id": "B"},
            "session_id,B",
            [("B", 1, 0, -1.0, -1.0, -1.0, -1.0)],
        ),
    ],
)
def test_lookup_uses_predicate_pushdown(
    spark, study, capsys, name, options, pushed, expected
):
    result_df = JOBS[name](spark, study, **options)
    result_df.explain("formatted")
    assert f"({pushed})" in capsys.readouterr().out
    assert_rows(result_df, expected)


def test_parameterized_lookups_write_images_and_rates(spark, study, tmp_path):
    JOBS["lookup_neurons"](spark, study, str(tmp_path), neuron_id=2, session_id="A")
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(
        warehouse.read("looked_up_images"),
        [(2, "cat", 2, 2.0, 1), (2, "van", 2, 2.0, 3)],
    )
    assert_rows(warehouse.read("looked_up_rates"), [(2, 3.0, 3.0, 2.0, 4.0)])
    lookup_df = JOBS["lookup_neurons"](
        spark, study, word="cata", neuron_id=5, session_id="Z"
    )
    assert_rows(lookup_df, [("neuron", 5, "Hip", None, None, nan, 0, 0)])
    search_df = JOBS["search_stimuli_by_word"](spark, study, text="Catamaran, a VAN")
    assert_rows(search_df, [(0, "van", True, 2)])


def test_category_similarity_of_three_neurons(spark, tmp_path):
    trains = [
        (1, "A", "Hip", [0, 0.5, 1]),
        (2, "A", "Hip"),
        (3, "A", "Hip", [0.9, 10, 10]),
    ]
    onsets = [(1, "A", "cars", 0), (2, "A", "pets", 10), (3, "A", "pets", nan)]
    data_dir = write_data_dir(
        tmp_path,
        neurons=named("neuron_id session_id brain_region spike_times", *trains),
        trials=named("trial_id session_id category_name stim_on_time", *onsets),
    )
    expected = [("Hip", "cars", "pets", 3, sqrt(5 / 3), -1.0)]
    assert_rows(JOBS["category_similarity"](spark, data_dir), expected)
