"""Column names and table schemas shared by all jobs."""

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))

# The 30 raw transaction fields: their table column names and their names in CSV and JSON.
FIELDS = ("tx_time", *COMPONENTS, "amount")
WIRE_NAMES = ("Time", *(name.upper() for name in COMPONENTS), "Amount")

# The 14 derived features, in model input order.
DERIVED = (
    "hour",
    "is_night",
    "amount_log",
    "delta_t",
    "tx_count_30s",
    "tx_count_1min",
    "tx_count_5min",
    "amt_sum_1min",
    "amt_sum_5min",
    "amt_mean_5",
    "amt_std_5",
    "amt_dev",
    "amt_zscore",
    "v_std_5",
)

# Models select only these columns, so IDs and labels cannot leak into their features.
INPUTS = (*COMPONENTS, *DERIVED)

# A stream message is identified by its partition and offset.
POSITION = ("msg_partition", "msg_offset")

FIELDS_DDL = ", ".join(f"{name} DOUBLE" for name in FIELDS)
DERIVED_DDL = ", ".join(
    f"{name} {'BIGINT' if name == 'is_night' else 'DOUBLE'}" for name in DERIVED
)
POSITION_DDL = "msg_partition INT, msg_offset BIGINT"
MESSAGE_DDL = f"{POSITION_DDL}, received_at TIMESTAMP, payload STRING"
HISTORY_DDL = f"tx_id BIGINT, {FIELDS_DDL}, tx_class BIGINT"
ATTEMPT_DDL = f"tx_uid STRING, insert_seq BIGINT, {FIELDS_DDL}"

# Training log schemas, with one row per run, per holdout row and per mini-batch respectively.
RUN_LOGS = {
    "training_runs": "run_id BIGINT, run_name STRING, model_kind STRING, log_prefix STRING, started_at TIMESTAMP",
    "run_scores": "run_id BIGINT, tx_id BIGINT, tx_class BIGINT, score DOUBLE",
    "batch_losses": "run_id BIGINT, epoch_no INT, batch_no BIGINT, batch_rows INT, loss DOUBLE",
}
