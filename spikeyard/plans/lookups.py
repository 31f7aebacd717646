"""Search job that looks up neurons by keyword, neuron id or session id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spikeyard.operators import lookups
from spikeyard.operators.keyed import lookup, union_by_name
from spikeyard.sources.tables import read_tables
from spikeyard.sources.warehouse import Warehouse

EXAMPLE_WORD = "CAT"


def lookup_neurons(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    word: str | None = None,
    neuron_id: int | None = None,
    session_id: str | None = None,
) -> DataFrame:
    """Find neurons by a keyword describing the images they fired for, by id or by session.

    Accepts any combination of the three. With none, runs an example of each: the word 'CAT', the
    first neuron that has a session, and that session. A neuron lookup also writes
    `looked_up_images`, and a session lookup writes `looked_up_rates`.
    """
    neurons, sessions, trials, stimuli = read_tables(
        spark, data_dir, "neurons", "sessions", "trials", "stimuli"
    )
    if word is None and neuron_id is None and session_id is None:
        first_neuron = (
            neurons.select("neuron_id", "session_id")
            .dropna()
            .orderBy("neuron_id")
            .first()
        )
        word, (neuron_id, session_id) = EXAMPLE_WORD, first_neuron or (None, None)

    matches, output_tables = {}, {}
    if word is not None:
        matches["word"] = lookups.find_neurons_by_word(neurons, trials, stimuli, word)
    if neuron_id is not None:
        neuron = neurons.filter(col("neuron_id") == neuron_id)
        neuron_trials = trials.filter(
            col("session_id") == lookups.get_session_id(neurons, neuron_id)
        )
        matches["neuron"] = lookups.with_activity(neuron, neuron_trials)
        output_tables["looked_up_images"] = lookups.summarize_presented_images(
            neuron, neuron_trials
        )
    if session_id is not None:
        session_neurons, session_trials = (
            df.filter(df.session_id == session_id) for df in (neurons, trials)
        )
        matches["session"] = lookups.with_activity(session_neurons, session_trials)
        output_tables["looked_up_rates"] = lookups.rate_statistics(session_neurons)
    Warehouse(spark, warehouse_dir).publish(**output_tables)

    results = union_by_name(
        df.withColumn("lookup", lit(kind)) for kind, df in matches.items()
    )
    return lookup(results, sessions, ["session_id"], "left").select(
        *("lookup", "neuron_id", "brain_region", "session_id", "subject_id"),
        *("mean_firing_rate", "n_showings", "n_spikes"),
    )
