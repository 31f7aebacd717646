"""Explicit schemas for all input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Join key that identifies an image in both the trials and the image library.
IMAGE_KEY = "external_image_file"

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
SPIKE_TRAIN = ArrayType(DOUBLE)
EMBEDDING = ArrayType(FloatType())


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_UNIT_FIELDS = {
    "electrodes": ArrayType(INT),
    "spike_times": SPIKE_TRAIN,
    "origclusterid": DOUBLE,
    "isolationdist": DOUBLE,
    "snr": DOUBLE,
}
_TRIAL_TIMING = {
    "stim_phase": STRING,
    "start_time": DOUBLE,
    "stop_time": DOUBLE,
    "stim_on_time": DOUBLE,
    "stim_off_time": DOUBLE,
    "delay1_time": DOUBLE,
    "delay2_time": DOUBLE,
}
_TRIAL_OUTCOME = {
    "category_name": STRING,
    "external_image_file": STRING,
    "new_old_labels_recog": STRING,
    "response_value": DOUBLE,
    "response_time": DOUBLE,
}
_TRIAL_FIELDS = {"id": INT, **_TRIAL_TIMING, "stimcategory": DOUBLE, **_TRIAL_OUTCOME}

# Nested schema of a single recording file, shared by all decoders.
RECORDING_SCHEMA = record(
    identifier=STRING,
    session_start_time=STRING,
    institution=STRING,
    subject=record(subject_id=STRING, age=STRING, sex=STRING, species=STRING),
    electrodes=ArrayType(record(location=STRING)),
    units=ArrayType(record(**_UNIT_FIELDS)),
    trials=ArrayType(record(**_TRIAL_FIELDS)),
)

SCHEMAS = {
    "assets": record(
        asset_path=STRING,
        content_url=STRING,
        size_bytes=LONG,
        modified_at=TIMESTAMP,
        listed_at=TIMESTAMP,
    ),
    "uploads": record(upload_path=STRING, content=STRING),
    "blobs": record(content_url=STRING, content=BinaryType()),
    "raw_sessions": record(
        asset_path=STRING,
        identifier=STRING,
        session_start_time=TIMESTAMP,
        subject_id=STRING,
        age=STRING,
        sex=STRING,
        species=STRING,
        institution=STRING,
    ),
    "raw_electrodes": record(asset_path=STRING, electrode_index=INT, location=STRING),
    "raw_units": record(asset_path=STRING, unit_index=INT, **_UNIT_FIELDS),
    "raw_trials": record(asset_path=STRING, **_TRIAL_FIELDS),
    "subjects": record(
        subject_id=STRING, age=STRING, sex=STRING, species=STRING, institution=STRING
    ),
    "sessions": record(
        session_id=STRING,
        subject_id=STRING,
        session_date=TIMESTAMP,
        nwb_asset_path=STRING,
    ),
    "neurons": record(
        neuron_id=LONG,
        session_id=STRING,
        unit_index=INT,
        brain_region=STRING,
        n_spikes=INT,
        mean_firing_rate=DOUBLE,
        spike_times=SPIKE_TRAIN,
        orig_cluster_id=INT,
        isolation_dist=DOUBLE,
        snr=DOUBLE,
    ),
    "trials": record(
        trial_id=LONG,
        session_id=STRING,
        trial_index=INT,
        **_TRIAL_TIMING,
        stim_category=INT,
        **_TRIAL_OUTCOME,
    ),
    "stimuli": record(
        external_image_file=STRING,
        category_name=STRING,
        label=STRING,
        description=STRING,
        embedding=EMBEDDING,
    ),
    "searches": record(search_id=LONG, search_text=STRING, embedding=EMBEDDING),
}
