"""Generate a small synthetic test dataset covering all tables, with many edge-case values."""

import json
import math
import random
from datetime import timedelta

from tests.building import Tables, utc

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
REGIONS = [
    "Left Hippocampus",
    "left  hippocampus ",
    "RIGHT HIPPOCAMPUS",
    "Amygdala",
    "Area: 51",
    "Ａ",
    "\U0001f9e0",
    "",
    None,
]
CATEGORIES = ["pets", "Pets", "meals", "tools", None]
IMAGES = [f"images/{number}.jpg" for number in range(24)]
SUBJECTS = ["anonymous", "P1", "P10", "P2", "p2", "", "Zoë"]
SESSIONS = [f"S{number}" for number in range(14)]
AGES = ["P34Y", "34", "7 years", "105", "1000", "P34", "34\n", "٣٤", "", None]
DATES = [
    None,
    utc(2020, 1, 2, 3, 4, 5),
    utc(2020, 1, 2, 3, 4, 5, 120000),
    utc(2020, 3, 8, 2, 30),
    utc(2020, 11, 1, 6, 30),
    utc(2021, 1, 1, 0, 0, 0, 7),
    utc(1969, 12, 31, 23, 59, 59, 500000),
]
WORDS = [
    "cat",
    "CAT",
    "catamaran",
    "café",
    "CAFÉ",
    "red",
    "ねこ",
    "42",
    "dog's",
    "\t",
    "?!",
]


class EdgeCaseTableGenerator:
    """Generate reproducible random tables from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> Tables:
        """Return all tables, each with its rows shuffled."""
        tables = (
            self._stored()
            | self._incoming()
            | self._library()
            | {"uploads": self._uploads()}
        )
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def _rarely(self, default, edge_cases: list, probability: float = 0.06):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 6)

    def _with_ids(self, rows: list[dict], key: str) -> list[dict]:
        ids = self.random.sample(range(-20, 4 * len(rows)), len(rows))
        return [row | {key: row_id} for row, row_id in zip(rows, ids)]

    def _train(self) -> list:
        """Generate spike times with some bursts, on a coarse grid so many hit window boundaries."""
        times = [
            self.random.randrange(-16, 400) / 8
            for _ in range(self.pick([0, 1, 2, 30, 90]))
        ]
        times += [
            start + self.random.randrange(16) / 1024
            for start in times[:8] * self.pick([0, 3])
        ]
        return [
            self._rarely(time, [*EDGE_CASE_NUMBERS, 65537.0, 1e12], 0.005)
            for time in times
        ]

    def _trial(self) -> dict:
        start = self.random.randrange(-4, 100) / 2
        times = {
            "start_time": start,
            "stim_on_time": start + 0.5,
            "stim_off_time": self._rarely(
                start + self.pick([0.5, 1.25, 1.5, 1.5, 0.25]), [40.0, 1e300]
            ),
            "stop_time": start + self.pick([1.5, 3.0, 20.0]),
            "delay1_time": start + 2,
            "response_time": start + self.random.randrange(12) / 4,
            "response_value": self.pick([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 3.5]),
        }
        return {
            name: self._rarely(value, EDGE_CASE_NUMBERS)
            for name, value in times.items()
        } | {
            "stim_phase": self._rarely(
                self.pick(["learn", "recognition", "recognition"]), ["Learn", None]
            ),
            "new_old_labels_recog": self._rarely(
                self.pick(["old", "new"]), ["NA", "OLD", None]
            ),
            "category_name": self.pick(CATEGORIES),
            "external_image_file": self._rarely(
                self.pick(IMAGES[:12]), ["", "gone.jpg", None], 0.1
            ),
        }

    def _stored(self) -> Tables:
        neurons = [
            {
                "session_id": self.pick([*SESSIONS[:8], "S0", "S0", None]),
                "unit_index": self.pick([0, 1, 2, 3, 4, None]),
                "brain_region": self.pick(REGIONS),
                "n_spikes": self.pick([None, 0, 17, -3]),
                "mean_firing_rate": self._rarely(
                    self.random.randrange(1, 30) / 8, EDGE_CASE_NUMBERS, 0.1
                ),
                "spike_times": self._rarely(self._train(), [None, [2.0] * 25]),
                "isolation_dist": self._rarely(
                    self.pick([5.0, 15.0, 40.0]), EDGE_CASE_NUMBERS, 0.3
                ),
                "snr": self._rarely(self.pick([1.0, 2.0, 6.0]), EDGE_CASE_NUMBERS, 0.3),
            }
            for _ in range(70)
        ]
        trials = [
            self._trial()
            | {
                "session_id": self.pick([*SESSIONS[:7], "S0", "S9", None]),
                "trial_index": self._rarely(self.random.randrange(60), [None]),
            }
            for _ in range(220)
        ]
        return {
            "subjects": [
                {"subject_id": subject} | self._details() for subject in SUBJECTS
            ],
            "sessions": [
                {
                    "session_id": session,
                    "subject_id": self.pick(
                        [*SUBJECTS[:6], "anonymous", "anonymous", None]
                    ),
                    "session_date": self.pick(DATES),
                    "nwb_asset_path": self.pick(
                        [f"{self.random.randrange(50)}.nwb", None]
                    ),
                }
                for session in SESSIONS
            ],
            "neurons": self._with_ids(self._with_repeats(neurons), "neuron_id"),
            "trials": self._with_ids(self._with_repeats(trials), "trial_id"),
        }

    def _details(self) -> dict:
        return {
            "age": self.pick(AGES),
            "sex": self.pick(["F", "female", None]),
            "species": self.pick(["Homo sapiens", None]),
            "institution": self.pick(["Clinic", "clinic ", None]),
        }

    def _unit(self) -> dict:
        return {
            "electrodes": self._rarely(
                [self.random.randrange(3), 0], [None, [], [7], [None, 0]], 0.04
            ),
            "spike_times": self._rarely(
                self._train(), [None, [2.0, 5.0, 2.0], [math.nan] * 2, [1.0, None]]
            ),
            "origclusterid": self._rarely(
                self.pick([-3.75, 2.0**31 - 0.5]), [*EDGE_CASE_NUMBERS, 2.0**31]
            ),
            "isolationdist": self.pick([20.5, *EDGE_CASE_NUMBERS]),
            "snr": self.pick([2.5, *EDGE_CASE_NUMBERS]),
        }

    def _document(self) -> dict:
        details = self._details()
        return {
            "identifier": self.pick(
                [*SESSIONS[5:], *(f"N{number}" for number in range(12)), "", None]
            ),
            "institution": details.pop("institution"),
            "subject": {
                "subject_id": self.pick([*SUBJECTS[:3], "Q1", "Q2", None]),
                **details,
            },
            "electrodes": [
                {"location": self.pick([*REGIONS, "Insula"])} for _ in range(3)
            ],
            "units": [self._unit() for _ in range(self.pick([0, 0, 1, 3, 4]))],
            "trials": [
                self._trial()
                | {
                    "id": 9 - 4 * n,
                    "stimcategory": self._rarely(2.5, EDGE_CASE_NUMBERS, 0.04),
                }
                for n in range(self.pick([0, 2, 4]))
            ],
        }

    def _incoming(self) -> Tables:
        tables = {
            f"raw_{entity}": []
            for entity in ("sessions", "electrodes", "units", "trials")
        }
        tables["assets"] = []
        for number in range(60):
            key = {
                "asset_path": f"{number}{self._rarely('.nwb', ['.NWB', '.nwb ', '.json'])}"
            }
            document = self._document()
            header = (
                document
                | document["subject"]
                | {"session_start_time": self.pick(DATES)}
            )
            rows_by_table = {
                "raw_sessions": [header],
                "raw_electrodes": [
                    e | {"electrode_index": i}
                    for i, e in enumerate(document["electrodes"])
                ],
                "raw_units": [
                    unit | {"unit_index": i} for i, unit in enumerate(document["units"])
                ],
                "raw_trials": document["trials"],
                "assets": [self._sighting() for _ in range(self.pick([1, 2, 4]))],
            }
            for name, rows in rows_by_table.items():
                tables[name] += [row | key for row in self._rarely(rows, [[]], 0.04)]
        return {name: self._with_repeats(rows) for name, rows in tables.items()}

    def _sighting(self) -> dict:
        modified_at = utc(2024, 3, self.pick([9, 10]), self.pick([0, 23]))
        return {
            "content_url": self.pick(["a", "b", None]),
            "size_bytes": self.pick([1, 2**40, None]),
            "modified_at": modified_at,
            "listed_at": modified_at
            + timedelta(hours=self.pick([1, 24, 24.001, 200, 500])),
        }

    def _uploads(self) -> list[dict]:
        uploads = []
        for number in range(40):
            start = self.pick(
                ["2020-05-06T08:42:01.9-05:00", "2021-01-01T00:00:00Z", "soon", None]
            )
            document = self._document() | {
                "session_start_time": start,
                "unknown": {"a": [1]},
            }
            document.pop(self._rarely("unknown", ["subject", "units", "trials"], 0.2))
            text = json.dumps(
                document, indent=self.pick([None, 1]), ensure_ascii=number % 2 == 0
            )
            # Deliberately corrupted documents.
            malformed = [
                None,
                "",
                "null",
                text[:-1],
                text[: len(text) // 2],
                f"[{text}]",
                text + "}",
            ]
            content = self._rarely(
                text, [*malformed, text + text, f"{text},{text}"], 0.3
            )
            uploads.append({"upload_path": f"inbox/{number}.json", "content": content})
        return self._with_repeats(uploads)

    def _library(self) -> Tables:
        centroids = [[self.random.gauss(0, 1) for _ in range(32)] for _ in range(3)]
        invalid_vectors = [
            None,
            [],
            [0.0] * 32,
            [1.0] * 31,
            [math.nan] * 32,
            [None, *[1.0] * 31],
        ]

        def make_embedding() -> list | None:
            noise = self.pick([0, 0.3, 0.3])
            scale = self.pick([1, 2])
            vector = [
                scale * self.random.gauss(value, noise)
                for value in self.pick(centroids)
            ]
            return self._rarely(vector, invalid_vectors, 0.2)

        def make_text(n_words: int) -> str | None:
            return self._rarely(
                " ".join(self.random.choices(WORDS, k=n_words)), [None, ""], 0.15
            )

        return {
            "stimuli": [
                {
                    "external_image_file": image,
                    "category_name": self.pick(CATEGORIES),
                    "label": self.pick(["cat", "CAT", "red café", None]),
                    "description": make_text(6),
                    "embedding": make_embedding(),
                }
                for image in IMAGES
            ],
            "searches": [
                {
                    "search_id": n,
                    "search_text": make_text(1 + n % 3),
                    "embedding": make_embedding(),
                }
                for n in range(15)
            ],
        }
